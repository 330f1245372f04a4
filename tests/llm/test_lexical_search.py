"""Ranked lexical search against scores worked out document by document."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import numpy as np

from wirescreen.llm import lexical_search as L

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_terms(text):
    return [t.translate(FOLD) for t in TERM.findall(text or "")]


def plain_search(docs, queries, k):
    texts = [(i, Counter(plain_terms(t))) for i, t in docs]
    texts = [(i, c) for i, c in texts if c]
    n_docs, total = len(texts), sum(sum(c.values()) for _, c in texts)
    held = Counter(t for _, c in texts for t in c)
    out = []
    for name, text in queries:
        scored = []
        for i, c in texts:
            m = 25 + 75 * sum(c.values()) * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in plain_terms(text) if c[t]
            )
            if score > 0:
                scored.append((-score, i is None, i))
        out += [(name, r, i, -s) for r, (s, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


def found(spark, docs, queries, k=3):
    d = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, score string, rank int")
    q = spark.createDataFrame(queries, "item_id long, text string")
    return sorted((tuple(r) for r in L.lexical_search(d.repartition(3), q, k).collect()), key=repr)


def test_matches_plain_search_on_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(L, "DOCUMENTS", 7)
    monkeypatch.setattr(L, "FIRST_READ", 1)
    monkeypatch.setattr(L, "QUERIES", 2)
    words = ["red", "Blue", "ñu", "İx", "a1", "sea", "sky", "of", "_", "x\u0085y"]
    docs = [(i, " ".join(words[(i * j + j) % 10] for j in range(i % 13))) for i in range(60)]
    docs += [(70, None), (71, ""), (72, "red " * 3000), (72, "red sea"), (None, "blue sky of"), (80, "red sea"), (79, "RED-sea")]
    queries = [(1, "red sea"), (2, "Red red ñU a1 none"), (3, None), (4, "!?"), (5, "of of sky x\u0085y"), (5, "blue")]
    assert found(spark, docs, queries) == plain_search(docs, queries, 3)


def test_no_document_is_lost_between_blocks(spark, monkeypatch):
    monkeypatch.setattr(L, "DOCUMENTS", 2)
    docs = [(i, "red " * (1 + i % 4) + "sea" * (i % 3)) for i in range(30)] + [(30, "blue")] * 9
    got = found(spark, docs, [(1, "red")], 50)
    assert [r[2] for r in sorted(got, key=lambda r: r[2])] == list(range(30))
    assert got == plain_search(docs, [(1, "red")], 50)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "red")]) == []
    assert found(spark, [(1, "red")], []) == []
    assert found(spark, [(1, None)], [(1, "red")]) == []


@settings(max_examples=200, deadline=None)
@given(st.lists(st.dictionaries(st.integers(0, 29), st.integers(1, 5)), min_size=1, max_size=6), st.integers(1, 5))
def test_top_is_resolved_whatever_the_lists(lists, k):
    L_first, L.FIRST_READ = L.FIRST_READ, 1
    try:
        sorted_lists = [sorted(x.items(), key=lambda e: -e[1]) for x in lists]
        arrays = [(np.array([d for d, _ in x], np.int64), np.array([s for _, s in x], np.int64)) for x in sorted_lists]
        docs, scores = L.resolve_top(arrays, 30, k)
    finally:
        L.FIRST_READ = L_first
    total = Counter()
    for x in lists:
        total.update(x)
    want = sorted(((-s, d) for d, s in total.items()))[:k]
    got = sorted((-s, d) for d, s in zip(docs.tolist(), scores.tolist()))[:k]
    assert got == want
