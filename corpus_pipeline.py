"""From raw documents to packed training sequences.

Run it with ``run(spark, data_dir)``.  Each stage reads what the one before it wrote to
the shared work folder, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirescreen.functions.plan import stored, stored_with_rows, without_rows
from wirescreen.llm.language_id import UNKNOWN, identify_languages, train_language_model
from wirescreen.llm.mixing import mix_sources
from wirescreen.llm.packing import pack_documents
from wirescreen.llm.queries import documents, tokenizer_file
from wirescreen.llm.simhash import near_duplicates
from wirescreen.llm.site_lines import drop_site_boilerplate


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: no letters, or a probability under one half.

    Where no document has a label there is nothing to learn from, and all stay.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    named = identify_languages(docs, model)
    return named.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= 0.5)).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that too many of a site's pages carry out of the texts."""
    clean = drop_site_boilerplate(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows are told apart by a key of their own, so different texts that share an id both
    stay, and of near copies without an id one stays.
    """
    rows = stored_with_rows(docs, "numbered", "_part", "_number")
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col("_part").alias("_part"), F.col("_number").alias("_number"))
    groups = near_duplicates(rows.withColumn("_row", name), id_col="_row", shingle=3, max_bits=3)
    dropped = groups.where(F.col("_row") != F.col("component_id")).select("_row._part", "_row._number")
    return without_rows(rows, dropped, "_part", "_number").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target weights."""
    mixed = mix_sources(docs)
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("repeats").cast("int")))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2,048."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``; the packed pieces."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
