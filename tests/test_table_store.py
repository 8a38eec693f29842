"""Table replacement, appends and partition rewrites."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arrears.session import fresh_folder
from arrears.sinks.table_store import TableStore
from arrears.sources.database import DataFrameSource, snapshot

from .tables import table


def test_failed_replace_keeps_previous_version(spark):
    store = TableStore(spark, fresh_folder(spark, "store-test"))
    store.replace("bronze", "t", spark.range(3))
    failing = spark.range(5).withColumn("id", F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        store.replace("bronze", "t", failing)
    assert sorted(r.id for r in store.read("bronze", "t").collect()) == [0, 1, 2]
    store.replace("bronze", "t", spark.range(4))
    assert store.read("bronze", "t").count() == 4


def test_append_is_idempotent_per_batch(spark):
    store = TableStore(spark, fresh_folder(spark, "store-test"))
    store.append("bronze", "log", spark.range(2), "b1")
    store.append("bronze", "log", spark.range(2), "b1")
    store.append("bronze", "log", spark.range(3), "b2")
    assert store.read("bronze", "log").count() == 5
    assert store.has_batch("bronze", "log", "b1") and not store.has_batch("bronze", "log", "b9")


def test_replace_partitions_touches_only_batch_keys(spark):
    store = TableStore(spark, fresh_folder(spark, "store-test"))
    df = spark.createDataFrame([("a.csv", 1), ("a.csv", 2), ("b.csv", 3)], "filename string, v int")
    store.replace_partitions("silver", "fact", df, "filename")
    store.replace_partitions("silver", "fact", spark.createDataFrame([("a.csv", 9)], "filename string, v int"),
                             "filename")
    got = sorted(tuple(r) for r in store.read_partitioned("silver", "fact").collect())
    assert got == [("a.csv", 9), ("b.csv", 3)]


def test_missing_names_are_errors(spark):
    store = TableStore(spark, fresh_folder(spark, "store-test"))
    with pytest.raises(ValueError):
        store.replace("bronze", "", spark.range(1))
    with pytest.raises(ValueError):
        snapshot(DataFrameSource({}), "")
    with pytest.raises(FileNotFoundError):
        store.read("bronze", "never_written")


def test_snapshot_keeps_every_row_and_only_listed_columns(spark):
    users = table(spark, "users", [{"id": 1}, {"id": 1}, {"id": 2, "is_active": 0}, {"id": 3, "is_active": None}])
    snap = snapshot(DataFrameSource({"users": users.withColumn("extra", F.lit(1))}), "users")
    assert snap.count() == 4 and "extra" not in snap.columns and snap.columns[:2] == ["id", "is_active"]


def test_a_task_gets_a_small_share_of_large_shuffles(spark):
    # 40 MB of numbers that do not compress: three shares at least, whatever the number of cores.
    rows = spark.range(0, 2_500_000, 1, 4).select(F.xxhash64("id").alias("a"), F.xxhash64("id", "id").alias("b"))
    settings = {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert rows.repartition("a").rdd.getNumPartitions() >= 3
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
