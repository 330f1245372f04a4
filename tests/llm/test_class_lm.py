"""Classes of words that are too rare for a unit of their own, in texts made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from wirescreen.llm import class_lm
from wirescreen.llm.batches import OUT_ROWS, map_columns


def test_rare_words_share_a_class_with_words_used_alike(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(9))
    nouns, verbs = [word() for _ in range(900)], [word() for _ in range(900)]
    texts = [(i, " ".join(f"the {draw.choice(nouns)} will {draw.choice(verbs)}" for _ in range(50))) for i in range(400)]
    model = class_lm.train_class_model(spark.createDataFrame(texts, "doc_id long, text string"), classes=8)
    of = {bytes(r.word).decode(): r["class"] for r in model.words.vocabulary.collect()}
    assert len(of) == model.distinct == 1_802 and model.tokens == 400 * 200
    noun, verb = (Counter(of[w] for w in group) for group in (nouns, verbs))
    assert sum(min(noun[c], verb[c]) for c in range(8)) < 50  # no class mixes the two


def test_rare_words_are_looked_up_by_ending_only():
    endings = class_lm.EndingUnits()
    words = [b"%dsame" % i for i in range(1_000)] + [b"the", b"at", b"a"]
    units = class_lm.units_of(words, {b"the": 0}, endings).tolist()
    assert units[1_000] == 0 and len(set(units[:1_000])) == 1 and min(units[:1_000] + units[1_001:]) >= class_lm.OWN
    assert set(endings) == {b"ame", b"at", b"a"}  # not a thousand words


def test_columns_become_rows_in_bounded_batches(spark):
    def columns(part):
        ids = [i for (i,) in part]
        yield np.arange(len(ids)), [b"%d" % i for i in ids]
        yield [], []

    got = map_columns(spark.range(0, 3 * OUT_ROWS + 1, 1, 1), columns, "n int, name binary").collect()
    assert [(r.n, bytes(r.name)) for r in got] == [(i, b"%d" % i) for i in range(3 * OUT_ROWS + 1)]
