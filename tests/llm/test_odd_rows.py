"""Operators and stages over rows made up for the test: nulls, empty and very long texts,
ties, repeated rows, empty tables, and columns named like those that operators add."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wirescreen.llm.class_lm import score_documents, train_class_model
from wirescreen.llm.language_id import identify_languages, train_language_model
from wirescreen.llm.license_scan import scan_licenses
from wirescreen.llm.line_quality import line_frequency_filter
from wirescreen.llm.mixing import fit_budget, mix_sources
from wirescreen.llm.packing import pack_documents, vector_best_fit
from wirescreen.llm.simhash import near_duplicates
from wirescreen.llm.site_lines import drop_site_boilerplate
from wirescreen.llm.token_store import read_document, read_tokens, write_tokens
from wirescreen.llm.vector_search import top_k_inner_product
from wirescreen.session import work_path

SCHEMA = (
    "doc_id long, text string, source string, lang string, n_chars long, size int, target string, repeats int, "
    "n_lines string, dropped_lines string, lang_pred int, lang_score int, component_id string, fingerprint string, "
    "sequence_id string, offset string, piece string, length string, host string, key string, frequent string"
)
LONG = " ".join(f"word{i % 9973}" for i in range(60_000))
TEXTS = [
    (1, "The bank confirms the payment of the invoice.\nThank you for your order.", "a", "en"),
    (2, "Die Bank bestätigt die Zahlung der Rechnung.\nVielen Dank für Ihre Bestellung.", "a", "de"),
    (2, "Die Bank bestätigt die Zahlung der Rechnung.\nVielen Dank für Ihre Bestellung.", "a", "de"),
    (3, None, "a", "en"),
    (4, "", None, None),
    (5, LONG, "b", "en"),
    (6, LONG, "b", "en"),
    (7, " \t\n\r\n ", None, "en"),
    (8, "12345 !!! ☃\U0001f600", "b", None),
    (None, "A text whose row has no id.", None, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    clash = ["x"] * 17
    kinds = SCHEMA.split(", ")[4:]
    rows = [(*t, *(None if "string" not in k else c for k, c in zip(kinds, clash))) for t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ids(df, key="doc_id"):
    return sorted((r[0] is not None, r[0] or 0) for r in df.select(key).collect())


def per_row(spark, docs, tokenizer):
    """Results that have one row per input row."""
    return {
        "lines": line_frequency_filter(docs),
        "site": drop_site_boilerplate(docs),
        "mix": mix_sources(docs),
        "language": identify_languages(docs, train_language_model(docs)),
        "model": score_documents(docs, train_class_model(docs)),
        "groups": near_duplicates(docs),
    }


def test_every_row_gets_its_result(spark, docs, tokenizer):
    for name, result in per_row(spark, docs, tokenizer).items():
        assert ids(result) == ids(docs), name


def test_empty_tables_give_empty_results(spark, docs, tokenizer):
    none = docs.where("false")
    path = work_path(spark, "no-tokens")
    write_tokens(none, path, tokenizer, end_id=0)
    results = per_row(spark, none, tokenizer) | {
        "packing": pack_documents(none, tokenizer),
        "licences": scan_licenses(none),
        "tokens": read_tokens(spark, path),
        "vectors": top_k_inner_product(spark.createDataFrame([], "vec_id long, vector array<long>"), F.lit(True)),
    }
    for name, result in results.items():
        assert result.count() == 0, name


def test_copies_share_a_group_and_a_long_text_counts_whole(spark, docs):
    groups = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert groups[6] == groups[5] == 5 and groups[2] == 2
    assert groups[3] == groups[4] == groups[7] == 3  # without words
    sizes = {r.doc_id: r["size"] for r in mix_sources(docs).collect()}
    assert sizes[5] == 60_000 and sizes[3] == sizes[4] == sizes[7] == 0


def test_stored_tokens_round_trip(spark, docs, tokenizer):
    path = work_path(spark, "odd-tokens")
    write_tokens(docs, path, tokenizer, end_id=0)
    stored = read_tokens(spark, path).orderBy("start").collect()
    assert len(stored) == len(TEXTS) and stored[0].doc_id is None
    at = 0
    for r in stored:
        assert r.start == at and len(r.ids) == 4 * r.n_tokens
        at += r.n_tokens
    twice = read_document(spark, path, 2)
    assert len(twice) == 2 and twice[0] == twice[1] and twice[0][-1] == 0
    assert read_document(spark, path, 99) == []


def test_pieces_of_a_long_document(spark, docs, tokenizer):
    pieces = pack_documents(docs, tokenizer, length=512, max_documents=3)
    total = {r.doc_id: r.n for r in pieces.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    assert total[5] == total[6] > 60_000 and total[3] == total[4] == 1
    assert pieces.groupBy("sequence_id").agg(F.count("*").alias("n"), F.sum("length").alias("t")).where("n > 3 or t > 512").count() == 0


@pytest.mark.parametrize("weights", [None, (1.0, 0.5, 0.5)])
def test_every_capacity_holds(weights):
    lengths = np.random.default_rng(1).integers(1, 100, 2_000)
    capacity = (100, 4, 6_000 + 100 * 100)
    bins, offsets = vector_best_fit(lengths, capacity, weights)
    for b in range(bins.max() + 1):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 4 and (own**2).sum() <= capacity[2]
        order = np.argsort(offsets[bins == b])
        assert (offsets[bins == b][order] == np.concatenate([[0], own[order].cumsum()[:-1]])).all()


def test_budgets_are_met_exactly_where_sizes_allow():
    sizes, counts = np.array([3, 7, 50, 1_000]), np.array([40, 30, 20, 100])
    for budget in (0, 3, 10, 997, 55_555, 10**9):
        taken = fit_budget(sizes, counts, budget)
        assert (taken <= counts).all() and (taken >= 0).all()
        got = int((taken * sizes).sum())
        assert got == min(budget, int((sizes * counts).sum()))


def test_boilerplate_goes_and_copies_stay(spark):
    menu = "Home | About us | Contact"
    pages = [(i, f"{menu}\nPage {i} says something of its own at some length.", "shop") for i in range(40)]
    pages += [(100 + i, "One whole page, copied many times.", "shop") for i in range(20)]
    pages += [(200 + i, f"{menu}\nOther {i}", "blog") for i in range(2)]  # too few pages to tell
    got = {r.doc_id: r for r in drop_site_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()}
    assert got[0].text == "Page 0 says something of its own at some length." and got[0].dropped_lines == 1
    assert got[100].text == "One whole page, copied many times." and got[200].text.startswith(menu)


def test_licence_wordings(spark):
    lines = [
        "Licensed under the Apache License, Version 2.0.",
        "licensed under the  Apache License,\tVersion 2.0",
        "Licensed under the Apache License, Version 1.1.",
        "You need a driving licence to rent a car in most countries.",
        "Licensed under CC BY-SA 4.0.",
    ]
    rows = spark.createDataFrame([(1, "Intro\n" + "\n".join(lines)), (2, None), (3, "")], "doc_id long, text string")
    found = {r.line: r.license for r in scan_licenses(rows).collect()}
    assert found[1] == found[2] == "Apache-2.0" and found[5] == "CC-BY-SA-4.0" and 4 not in found


def test_licence_statements_in_other_words_and_inside_paragraphs(spark):
    around = "The harbour office opens at nine and closes at five on most days of the year. " * 20
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License " \
        "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    cases = [  # made up for the test
        ("Licensed under the MIT License.", {"MIT"}),
        ("Licensed under the Apache License 2.0", {"Apache-2.0"}),
        ("Copyright 2024 Jane Doe. Licensed under CC BY 4.0.", {"CC-BY-4.0"}),
        (around + "This text is licensed under the MIT License. " + around, {"MIT"}),
        (gnu.format("", 3), {"GPL-3.0"}),
        (gnu.format("", 2), {"GPL-2.0"}),
        (gnu.format("Lesser ", 3), {"LGPL-3.0"}),
        ("Licensed under the MIT License or the Apache License, Version 2.0.", {"MIT", "Apache-2.0"}),
        ("// SPDX-License-Identifier: BSD-3-Clause", {"BSD-3-Clause"}),
        ("you may not use this file except in compliance with the License.", {"Apache-2.0"}),
        ("Licensed under the Apache License, Version 1.1.", set()),
        ("Licensed under CC BY-SA 3.0.", set()),
        ("This program is free software: you can redistribute it and/or modify", set()),  # which version?
        ("You need permission to use this software on the ferry.", set()),
        (around + "You need a driving licence and the permission of the owner. " + around, set()),
    ]
    found = {i: set() for i in range(len(cases))}
    for r in scan_licenses(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")).collect():
        found[r.doc_id].add(r.license)
    assert [(t[:60], found[i]) for i, (t, _) in enumerate(cases)] == [(t[:60], names) for t, names in cases]


def test_equal_scores_go_to_the_smaller_id_and_bad_vectors_stay_out(spark):
    rows = [(i, [1, 2]) for i in range(10)] + [(20, None), (21, [1, None]), (22, []), (23, [9, 9, 9])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = top_k_inner_product(vectors, F.col("vec_id").isin(0, 5, 20, 21, 22, 23), k=3, shard_rows=4, block_rows=1)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 5), (0, 2, 2, 5), (0, 3, 3, 5), (5, 1, 0, 5), (5, 2, 1, 5), (5, 3, 2, 5)]


def test_stages_keep_the_columns_of_documents(spark, docs):
    table = docs.select("doc_id", "text", "source", "lang", "n_chars")
    for data in (table, table.where("false")):
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, data, "")
            if name != corpus_pipeline.STAGES[-1][0]:
                assert result.columns == data.columns, name
            result.collect()
    kept = corpus_pipeline.keep_one_of_each_group(spark, table, "")
    assert ids(kept) == [(False, 0), (True, 1), (True, 2), (True, 3), (True, 5), (True, 8)]
