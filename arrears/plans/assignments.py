"""Agent and debtor assignment reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.operators.joins import active


def latest_agent_status(agents: DataFrame) -> DataFrame:
    """Current status of each agent in each campaign flow.

    Among active rows of a (flow, user), the row with the latest
    ``coalesce(updated_at, created_at)`` wins, ties and missing times going to
    the larger id. Written as a ``max_by`` aggregate so partial results combine
    before the shuffle, even when one agent has a huge status history.
    """
    stamp = F.coalesce("updated_at", "created_at")
    order_key = F.struct(
        stamp.isNotNull().alias("has_time"),
        F.coalesce(stamp, F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")).alias("t"),
        F.col("id").alias("id"),
    )
    chosen = F.max_by(F.struct(F.col("status").alias("status"), stamp.alias("status_at"), F.col("id").alias("source_id")),
                      order_key)
    return (
        active(agents)
        .where(F.col("campaign_flow_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("campaign_flow_id", "user_id")
        .agg(chosen.alias("c"))
        .select("campaign_flow_id", "user_id", "c.status", "c.status_at", "c.source_id")
    )


def viewer_debtor_counts(overview: DataFrame) -> DataFrame:
    """Rows and distinct debtors per viewer and campaign of the overview mart."""
    return overview.groupBy("user_view_as_id", "campaign_id").agg(
        F.count(F.lit(1)).alias("mart_rows"), F.count_distinct("customer_id").alias("debtors")
    )


def agent_assignment_load(assignments: DataFrame) -> DataFrame:
    """Distinct debtors and fact rows per agent and campaign flow."""
    return (
        assignments.where(F.col("agent_id").isNotNull())
        .groupBy("campaign_flow_id", "agent_id")
        .agg(F.count_distinct("customer_id").alias("assigned_debtors"), F.count(F.lit(1)).alias("fact_rows"))
    )


def unassigned_debtors(assignments: DataFrame) -> DataFrame:
    """Debtors of a flow that no agent holds (fact rows with no agent)."""
    return assignments.where(F.col("agent_id").isNull()).select(
        "company_id", "campaign_id", "campaign_flow_id", "customer_id", "customer_status", "expiration_time"
    )


def idle_agents(agents: DataFrame, assignments: DataFrame) -> DataFrame:
    """Active agent rows with no active debtor assigned to that agent in that flow."""
    held = active(assignments).select(
        F.col("campaign_flow_id").alias("h_flow"), F.col("user_id").alias("h_user")
    )
    return (
        active(agents)
        .join(held, (F.col("campaign_flow_id") == F.col("h_flow")) & (F.col("user_id") == F.col("h_user")),
              "left_anti")
        .select("id", "campaign_flow_id", F.col("user_id").alias("agent_id"), F.col("status").alias("agent_status"))
    )
