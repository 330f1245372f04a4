"""Boilerplate lines of a site: lines that too large a share of its pages carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirescreen.functions.plan import stored


def line_key(line: Column) -> Column:
    """Hash of a line without regard to case and outer white space."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(" \t\r\x0b\f"))))


def drop_site_boilerplate(
    docs: DataFrame,
    host_col: str = "source",
    text_col: str = "text",
    max_ratio: float = 0.05,
    min_pages: int = 3,
) -> DataFrame:
    """``docs`` without the lines that exceed ``max_ratio`` of their host's pages.

    For each host, the pages that contain a line are divided by all its pages.  Pages
    with the same lines count as one, so copies don't make their own lines common.  Lines
    above the ratio, and on at least ``min_pages`` pages, are dropped from every page,
    however little is left of it; two pages may share a line by chance or as a quotation.
    ``n_lines`` and ``dropped_lines`` are added.

    Pages meet only as counts per host and line, added up before the shuffle, so a host
    with most of the pages is no burden.  On average a page has few lines, so few lines
    of a host can exceed the ratio; they come back to the pages as one short list.

    Blank lines always stay.  A null text stays null, with null counts.  Pages of a
    null host have no site in common and are left alone.  Columns of ``docs`` named
    like the added ones are replaced.
    """
    lines = F.split(text_col, "\n")
    real = F.filter(lines, lambda x: F.btrim(x, F.lit(" \t\r\x0b\f")) != "")
    pages = docs.where(F.col(host_col).isNotNull()).select(
        F.col(host_col).alias("_host"), F.array_distinct(F.transform(real, line_key)).alias("_keys")
    ).distinct()
    totals = pages.groupBy("_host").agg(F.count("*").alias("_pages"))
    counts = pages.select("_host", F.explode("_keys").alias("_key")).groupBy("_host", "_key").agg(F.count("*").alias("_n"))
    common = (
        counts.where(F.col("_n") >= min_pages)
        .join(totals, "_host")
        .where(F.col("_n") > F.lit(max_ratio) * F.col("_pages"))
        .groupBy("_host")
        .agg(F.collect_set("_key").alias("_common"))
    )
    kept = F.filter(lines, lambda x: ~F.array_contains("_common", line_key(x)) | (F.btrim(x, F.lit(" \t\r\x0b\f")) == ""))
    known = docs.drop("n_lines", "dropped_lines").join(stored(common, "site-lines"), F.col(host_col) == F.col("_host"), "left")
    cut = known.withColumn("_kept", F.when(F.col("_common").isNotNull(), kept))
    rest = F.array_join("_kept", "\n")
    common_found = F.col("_kept").isNotNull()
    dropped = F.when(common_found, F.size(lines) - F.size("_kept")).when(F.col(text_col).isNotNull(), 0)
    return cut.select(
        *[F.when(common_found, rest).otherwise(F.col(c)).alias(c) if c == text_col else F.col(c) for c in docs.columns if c not in ("n_lines", "dropped_lines")],
        F.when(F.col(text_col).isNotNull(), F.size(lines)).cast("long").alias("n_lines"),
        dropped.cast("long").alias("dropped_lines"),
    )
