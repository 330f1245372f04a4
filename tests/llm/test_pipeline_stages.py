"""Near copies among rows with shared and missing ids, made up for the test."""

from __future__ import annotations

import pytest

import corpus_pipeline


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    ferry = "The ferry leaves the old harbour at nine and returns with the evening tide."
    bank = "A bank confirms every payment in writing before the end of the working day."
    moon = "Nobody had seen the moon that night, and the owls kept to their tall trees."
    rows = [(1, ferry), (1, bank), (2, ferry), (None, moon), (None, moon), (None, bank)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, ferry), (1, bank), (None, moon)], key=str)


@pytest.mark.parametrize("parts", [1, 9])
def test_texts_stay_in_place_when_near_copies_go(spark, parts):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with lists too long to broadcast
    try:
        docs = spark.range(0, 9_000, 1, parts).selectExpr("id AS doc_id", "repeat(sha2(string(id div 2), 256) || ' ', 3) AS text")
        kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
        assert kept.count() == 4_500 and kept.where("doc_id % 2 = 1").isEmpty()
        plan = kept._jdf.queryExecution().executedPlan().toString().splitlines()
        scan = next(i for i, x in enumerate(plan) if "FileScan" in x and "text" in x)
        join = max(i for i, x in enumerate(plan[:scan]) if "Join" in x)
        assert not any("Exchange" in x for x in plan[join:scan])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
