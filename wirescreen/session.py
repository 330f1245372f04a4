"""Session helpers: a tuned local session for tests and tools, and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: zone-less timestamps are read as is, ANSI
# arithmetic stays on, and adaptive execution re-plans joins and skewed shuffles.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def cluster_conf(input_bytes: int, total_cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Size scans and shuffles for a run over ``input_bytes`` of input on
    ``total_cores`` executor cores, so that every task handles about
    ``partition_bytes`` and fits in its share of executor memory.

    - Scan splits are ``partition_bytes`` (``files.maxPartitionBytes``).
    - The shuffle starts with one partition per ``partition_bytes`` of input and
      at least two per core; adaptive execution then merges small partitions up
      to ``partition_bytes`` and splits partitions over four times that in joins
      (one account or bank holding a large share of the rows).
    - Broadcasts are left to the size checks the jobs make themselves and to
      adaptive execution's runtime statistics.

    Apply the result with ``SparkSession.builder.config(map=...)`` or
    ``spark.conf.set`` before the job is planned.
    """
    if input_bytes < 0 or total_cores < 1 or partition_bytes < 1:
        raise ValueError("input_bytes >= 0, total_cores >= 1 and partition_bytes >= 1 are required")
    shuffle = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.sources.bucketing.maxBuckets": str(max(100_000, shuffle)),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "wirescreen") -> SparkSession:
    """A single-machine session for tests and tools (UI off, tuned for small inputs)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach.  Only when
    it is unset in a single-machine session is a fresh local folder chosen and
    registered, so later calls in the same session agree; a cluster session
    without the setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        # SparkContext appends its own unique sub-folder; work folders sit beside it.
        return existing.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    # A single-machine session only: a fresh local folder is shared by all tasks.
    root = tempfile.mkdtemp(prefix="wirescreen-")
    sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
