"""Jobs over a data folder with a ``documents`` and an ``embeddings`` table.

Each applies one operator to the whole table with settings fit for production.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirescreen.llm import language_id
from wirescreen.llm.class_lm import train_and_score
from wirescreen.llm.lexical_search import lexical_search
from wirescreen.llm.license_scan import scan_licenses
from wirescreen.llm.line_quality import line_frequency_filter
from wirescreen.llm.mixing import mix_sources
from wirescreen.llm.packing import pack_documents
from wirescreen.llm.passages import drop_repeated_passages
from wirescreen.llm.simhash import near_duplicates
from wirescreen.llm.site_lines import drop_site_boilerplate
from wirescreen.llm.token_store import read_digests, write_tokens
from wirescreen.llm.vector_search import top_k_inner_product
from wirescreen.session import work_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer from the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents written to a compressed store and read back: place,
    number and checksum of each document's ids."""
    path = work_path(spark, "tokens")
    write_tokens(documents(spark, data_dir), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_digests(spark, path)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep by their words and by lines that their host repeats."""
    return line_frequency_filter(documents(spark, data_dir))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that states a licence, with its wording differences."""
    return scan_licenses(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return pack_documents(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that too many of their site's pages carry."""
    return drop_site_boilerplate(documents(spark, data_dir)).select("doc_id", "n_lines", "dropped_lines", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of weighted sources takes from each document."""
    mixed = mix_sources(documents(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs, held_out = documents(spark, data_dir), language_id.in_fold("doc_id", 5)
    model = language_id.train_language_model(docs.where(~held_out))
    return language_id.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a class-based model of nine tenths of them."""
    docs, held_out = documents(spark, data_dir), language_id.in_fold("doc_id", 10)
    scored = train_and_score(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every 50th vector among all others, in steps of 1/256."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = rows.where(finite).select("vec_id", steps.alias("vector"))
    return top_k_inner_product(rows, F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    groups = near_duplicates(documents(spark, data_dir), shingle=3, max_bits=3)
    bits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", bits.alias("fingerprint"), "component_id")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words outside windows of 35 words that occur elsewhere too: how many
    were removed, and a digest of the rest."""
    clean = drop_repeated_passages(documents(spark, data_dir), window=35)
    return clean.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best, by its terms."""
    return lexical_search(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), k=10)
