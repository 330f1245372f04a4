"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirescreen.session import work_path


# A table in at least this many partitions is large enough to be read as it is.
FEW = 16


def computed_once(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    The columns are produced by a one-element ``inline`` generator.  The
    optimizer pushes a filter on a computed column below an ordinary projection
    by substituting the column's whole expression into the filter, so a costly
    expression (a JSON parse, a chain of message checks) would run once in the
    filter and again in the projection.  A filter cannot move below a generator
    whose output it reads, so here the expression runs once and later filters
    read its result.
    """
    packed = F.struct(*[c.alias(name) for name, c in cols.items()])
    return df.select("*", F.inline(F.array(packed)))


def spread(df: DataFrame, times: int = 1) -> DataFrame:
    """Spread rows over the cores when ``df`` is read in very few partitions.

    A table stored as a few large files with one row group each (or a
    micro-batch from one such file) is read by a few tasks, which leaves most
    cores idle in per-row work such as JSON parsing, message checks and
    rendering.  Such input is redistributed round-robin.  So is a table that is cut into
    about a part for each core: it is small, and all its rows may still be in one part, as
    a row group is never divided.  Input of ``FEW`` partitions or more (a few gigabytes) and
    more than there are cores is left untouched, so no shuffle is added at scale.

    Rows so spread go to at least ``times`` as many tasks as they are read in, so a task's part stays small
    however many cores there are.
    """
    cores, parts = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    if parts < max(FEW, cores + 2):
        return df.repartition(max(min(cores, FEW), times * parts))
    return df


def divided(df: DataFrame, *keys: str, times: int = 4) -> DataFrame:
    """Rows dealt evenly, or by ``keys``, to ``times`` as many tasks as ``df`` is read in.

    Spark cuts files by their size, but one task reads a whole row group.  Parsed and kept, its
    records take several times their stored size, so they are shared out before that.
    """
    return df.repartition(times * max(1, df.rdd.getNumPartitions()), *keys)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared work folder and read back.

    This cuts the lineage: what reads the result is not affected when an executor
    that computed it is lost, and no later job computes it again.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_with_rows(df: DataFrame, name: str, part: str = "_part", row: str = "_row") -> DataFrame:
    """``df`` stored with the number of each row's part and its number in there.

    Parts are kept together as buckets of ``part``.  So a join on it leaves the stored rows in place, whatever they hold,
    and only what they meet moves.  Spark does so if there are as many buckets as a shuffle has partitions.
    """
    spark, path, number = df.sparkSession, work_path(df.sparkSession, name), F.monotonically_increasing_id()
    table = path.rsplit("/", 1)[1].replace("-", "_")
    conf = spark.conf.get
    shuffled = max(int(conf("spark.sql.shuffle.partitions")), int(conf("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1")))
    buckets = min(max(2 * df.rdd.getNumPartitions(), shuffled), int(conf("spark.sql.sources.bucketing.maxBuckets")))
    numbered = df.withColumn(row, number).withColumns({part: F.shiftright(row, 33), row: F.col(row).bitwiseAND(F.lit((1 << 33) - 1))})
    numbered.write.option("path", path).bucketBy(buckets, part).format("parquet").saveAsTable(table)
    out = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the name only; the files stay
    return out


def without_rows(stored_rows: DataFrame, dropped: DataFrame, part: str = "_part", row: str = "_row") -> DataFrame:
    """The rows of :func:`stored_with_rows` whose numbers aren't in ``dropped``.

    The numbers go to the parts in short lists, one for every 4,096 rows.
    """
    block = F.expr(f"{row} div 4096")
    lists = dropped.groupBy(part, block.alias("_block")).agg(F.collect_set(row).alias("_rows")).groupBy(part).agg(
        F.map_from_entries(F.collect_list(F.struct("_block", "_rows"))).alias("_dropped")
    )
    gone = F.array_contains(F.try_element_at("_dropped", block), F.col(row))
    return stored_rows.join(lists, part, "left").where(~F.coalesce(gone, F.lit(False))).select(stored_rows.columns)


def ranked(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with ``rank``, the row's place (from 1) in the total ``order``.

    Rows are split by ranges of the order and ranked within each; a range starts after
    the rows of those before it.  No task sees all rows, as it would in a window
    without partitions.
    """
    parts = df.sparkSession.sparkContext.defaultParallelism
    placed = stored(df.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()), name)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = placed.groupBy("_range").agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return placed.withColumn("_place", within).join(starts, "_range").select(
        *df.columns, (F.col("_before") + F.col("_place")).alias("rank")
    )


def running_totals(df: DataFrame, order: list[Column], sums: list[str], name: str) -> DataFrame:
    """``df`` with ``upto_<column>`` and ``all_<column>`` for each of ``sums``: its total over the rows up to
    this one in ``order``, and over all rows.

    Rows equal in ``order`` have one total.  As in :func:`ranked`, totals are taken within ranges of the order,
    and a range continues where those before it end.
    """
    parts = df.sparkSession.sparkContext.defaultParallelism
    placed = stored(df.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()), name)
    every = Window.orderBy("_range")  # one row per range
    earlier, all_ = every.rowsBetween(Window.unboundedPreceding, -1), every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = placed.groupBy("_range").agg(*[F.sum(c).alias(c) for c in sums])
    starts = totals.select(
        F.col("_range").alias("_of"),
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in sums],
        *[F.sum(c).over(all_).alias(f"all_{c}") for c in sums],
    )
    within = Window.partitionBy("_range").orderBy(*order)
    summed = placed.withColumns({f"_upto_{c}": F.sum(c).over(within) for c in sums})
    return summed.join(starts, F.col("_range") == F.col("_of")).select(
        *df.columns,
        *[(F.col(f"_before_{c}") + F.col(f"_upto_{c}")).alias(f"upto_{c}") for c in sums],
        *[F.col(f"all_{c}") for c in sums],
    )
