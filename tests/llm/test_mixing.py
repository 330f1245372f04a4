"""Budgets and documents of book length."""

from __future__ import annotations

import numpy as np
import pytest

from wirescreen.llm.mixing import fit_budget


@pytest.mark.parametrize(
    "sizes, counts, budget, most",
    [
        ([100_000], [2], 105_000, 100_000),
        ([60_000, 100_000], [1, 2], 105_000, 100_000),
        ([300, 5_000_000], [10, 3], 5_001_000, 5_000_900),
        ([70_000, 90_000, 250_000], [1, 1, 1], 165_000, 160_000),
    ],
)
def test_long_documents_are_taken_where_they_fit(sizes, counts, budget, most):
    sizes, counts = np.array(sizes), np.array(counts)
    taken = fit_budget(sizes, counts, budget)
    assert (taken <= counts).all() and int((taken * sizes).sum()) == most


def test_a_budget_of_many_books_is_met_exactly():
    sizes = np.unique(np.random.default_rng(1).integers(60_000, 300_000, 3_000))
    counts = np.ones_like(sizes)
    for budget in (2_000_003, 50_000_001, 300_000_007):
        assert int((fit_budget(sizes, counts, budget) * sizes).sum()) == budget
