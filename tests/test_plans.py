"""Plan shape: no Cartesian products and no Python evaluation in the models;
filters and projections reach the Parquet scan."""

from __future__ import annotations

import pytest

from arrears import jobs
from arrears.flows.warehouse import publish
from arrears.session import configure
from arrears.sinks.table_store import TableStore

MODELS = ["dim_users", "dim_roles", "dim_campaigns", "dim_user_view", "dim_waba_chat", "mv_waba_chat",
          "mv_agent_status", "message_funnel", "room_reply_counts", "campaign_detail_funnel",
          "viewer_message_totals", "latest_agent_status", "chat_room_summary", "orphan_chat_messages",
          "duplicate_wa_messages"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MODELS)
def test_no_cartesian_product_or_python(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "PythonUDF" not in text and "EvalPython" not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    df = jobs.message_funnel(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(is_active), EqualTo(is_active,1)" in text.replace("\n", " ") or \
        "EqualTo(is_active,1)" in text
    assert "message" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_null_keys_are_spread_and_results_unchanged(spark):
    from collections import Counter

    from arrears.operators.joins import join_spreading_nulls

    left = spark.createDataFrame([(i, None if i % 3 else i % 7) for i in range(300)], "id long, k long")
    right = spark.createDataFrame([(k, f"v{k}") for k in range(7)], "rk long, v string")
    spread = join_spreading_nulls(left, right, [("k", "rk")], "left", spreader=left["id"])
    plain = left.join(right, left["k"] == right["rk"], "left")
    assert Counter(map(tuple, spread.collect())) == Counter(map(tuple, plain.collect()))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(join_spreading_nulls(left, right, [("k", "rk")], "left", spreader=left["id"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "__salt_l" in text.split("hashpartitioning(")[1].split(")")[0]


def test_a_table_that_only_looks_small_is_not_broadcast(spark, tmp_path):
    configure(spark)
    # Repeated texts shrink to almost nothing in a file and take 40 MB in memory.
    names = spark.range(200_000).selectExpr("id", "repeat('x', 200) AS name")
    names.write.parquet(str(tmp_path / "names"))
    joined = spark.range(1000).join(spark.read.parquet(str(tmp_path / "names")).where("length(name) > 1"), "id", "left")
    assert len(joined.collect()) == 1000
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_rows_per_viewer_are_dealt_by_their_own_size(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        view = spark.range(0, 100, 1, 1).selectExpr("id AS user_view_as_id", "explode(sequence(1, 5000)) AS campaign_id")
        stored = publish(store, "gold", "view", view)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
    assert stored.count() == 500_000
    assert len(stored.inputFiles()) > 1
