"""Repeated passages against comparing all windows of all texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from wirescreen.llm import passages as P


def plain_removal(docs, window):
    words = [(text or "").split() for _, text in docs]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (name, _), w in zip(docs, words):
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((name, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=repr)


def cleaned(spark, docs, window):
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, part int, key string")
    return sorted((tuple(r) for r in P.drop_repeated_passages(table.repartition(3), window=window).collect()), key=repr)


@pytest.mark.parametrize("part_bytes", [200_000, 3_000])
def test_matches_comparing_all_windows(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(P, "PART_BYTES", part_bytes)
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["é", "sea", "Sea", "sky", "red", "of", "the"]) + str(rng.randrange(40)) for _ in range(n))
    shared = [text(n) for n in (11, 12, 13, 30, 60)]
    docs = [(i, f"{text(rng.randrange(40))} {rng.choice(shared)}\n\t{text(rng.randrange(30))}") for i in range(80)]
    cut = shared[4].split()
    docs += [(100 + i, " ".join(cut[i : i + 12 + i % 3])) for i in range(40)]  # parts of a passage, at other places
    docs += [(200, text(20) + " " + (t := text(15)) + " x " + t), (201, "a " * 30), (202, "b " * 12), (203, "c " * 13)]
    docs += [(i % 3 + 300, docs[0][1]) for i in range(9)] + [(None, docs[1][1]), (None, None), (400, ""), (401, None), (401, " \n ")]
    docs += [(500, text(5_000)), (500, text(12))]
    assert cleaned(spark, docs, 12) == plain_removal(docs, 12)


def test_shared_phrase_alone_removes_nothing(spark):
    phrase = " ".join(f"w{i}" for i in range(11))
    docs = [(i, f"{' '.join(f'a{i}{j}' for j in range(20))} {phrase} {' '.join(f'b{i}{j}' for j in range(20))}") for i in range(20)]
    assert cleaned(spark, docs, 12) == plain_removal(docs, 12)
    assert all(removed == 0 for _, _, removed, _ in cleaned(spark, docs, 12))


def test_empty_table(spark):
    assert cleaned(spark, [], 35) == []


def test_known_keys_are_sorted_once_however_many_lookups(monkeypatch):
    rng = np.random.default_rng(3)
    keys = np.zeros(3_000, P.KEY)
    keys["a"], keys["b"] = rng.integers(0, 500, 3_000), rng.integers(0, 9, 3_000)  # many begin alike
    known, held = P.KnownKeys(keys[:1_000]), {tuple(k) for k in keys[:1_000].tolist()}
    monkeypatch.setattr(np, "unique", None)
    monkeypatch.setattr(np, "lexsort", None)
    assert [tuple(k) in held for k in keys.tolist()] == known.holds(keys).tolist()
    assert not known.holds(keys[:0]).size
