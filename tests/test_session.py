"""Cluster sizing: task-sized scan splits and shuffle partitions."""

from __future__ import annotations

import pytest

from wirescreen.session import cluster_conf


def test_shuffle_partitions_follow_input_size_with_a_core_floor():
    tb = 1 << 40
    big = cluster_conf(100 * tb, total_cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * tb // (256 << 20)
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 << 20)
    assert big["spark.sql.adaptive.enabled"] == "true"
    assert int(big["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"]) == 4 * (256 << 20)
    small = cluster_conf(10 << 20, total_cores=64)
    assert small["spark.sql.shuffle.partitions"] == "128"
    assert cluster_conf((256 << 20) * 300 + 1, 8)["spark.sql.shuffle.partitions"] == "301"


def test_rejects_impossible_sizes():
    with pytest.raises(ValueError):
        cluster_conf(1, total_cores=0)
