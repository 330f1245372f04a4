"""Spelling variants against comparing every pair of words letter by letter."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from wirescreen.llm import spelling as S


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts):
    out = {}
    for w, n in counts.items():
        near = [(-counts[v], v) for v in counts if one_apart(w, v)]
        form = min(near)[1] if near and -min(near)[0] >= 2 * n else None
        out[w] = (form, n, len(near), counts[form] if form else None)
    root = lambda w: root(out[w][0]) if out[w][0] else w
    return sorted(((w, f, root(w), n, k, fn) for w, (f, n, k, fn) in out.items()), key=repr)


@settings(max_examples=150, deadline=None)
@given(st.sets(st.text("abé", min_size=5, max_size=9), min_size=1, max_size=60), st.sets(st.text("abéz", min_size=5, max_size=9), max_size=20))
def test_index_finds_all_words_with_an_error_in_the_first_half(words, others):
    words = sorted(words)
    asked = words + sorted(others)
    place, word = S.WordIndex(words).near(asked)
    got = {(asked[a], words[b]) for a, b in zip(place.tolist(), word.tolist())}
    place, word = S.WordIndex([w[::-1] for w in words]).near([w[::-1] for w in asked])
    got |= {(asked[a], words[b]) for a, b in zip(place.tolist(), word.tolist())}
    assert got == {(a, b) for a in asked for b in words if one_apart(a, b)}


def test_variants_match_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(S, "WORDS", 9)  # several indexes, and endings that need more than one
    monkeypatch.setattr(S, "QUERIES", 5)
    stems = ["water", "wateer", "wter", "later", "latter", "alter", "paper", "papers", "pepper", "éclair", "eclair", "zebra"]
    words = {s + e: 3 + 7 * i % 40 + len(e) * 20 for i, s in enumerate(stems) for e in ("", "s", "ed", "ing") if len(s + e) > 4}
    words |= {"a" * 900: 5, "a" * 901: 10, "a" * 902: 20}
    table = spark.createDataFrame([*words.items()], "word string, n long")
    got = sorted((tuple(r) for r in S.spelling_variants(table).collect()), key=repr)
    assert got == plain_variants(words)
    assert S.spelling_variants(table.where("n < 0")).collect() == []


def test_word_counts_on_odd_rows(spark):
    docs = [(i, f"Water über-all, ÀÉs ×÷×÷× wordsß{i % 3} the {'tiles ' * (i % 5)}") for i in range(300)]
    docs += [(1, docs[1][1]), (None, "Water"), (5, None), (6, ""), (7, "x" * 50_000)]
    want = Counter()
    for _, text in docs:
        want.update("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run) for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    table = spark.createDataFrame(docs, "n long, text string")
    assert {tuple(r) for r in S.word_counts(table).collect()} == {(w, n) for w, n in want.items() if n >= 3 and len(w) >= 5}
    assert S.word_counts(table.where("n < 0")).collect() == []
