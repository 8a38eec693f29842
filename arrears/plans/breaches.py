"""Periods in which a messaging account had more chats open than its limit allows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.operators.joins import active


def room_spans(rooms: DataFrame) -> DataFrame:
    """(wa_account_id, agent, begin, end) of every room; a missing end lies 24 hours from the other."""
    begin, end, day_long = F.col("init_by_self_timestamp"), F.col("room_expiration_time"), F.expr("INTERVAL 24 HOURS")
    return rooms.select(
        "wa_account_id", F.col("created_by").alias("agent"), F.coalesce(begin, end - day_long).alias("begin"), F.coalesce(end, begin + day_long).alias("end")
    ).where("end > begin")


def on_each_day(df: DataFrame, begin: str, end: str) -> DataFrame:
    """``df`` once for every day that its half-open period touches."""
    last = F.to_date(F.col(end) - F.expr("INTERVAL 1 MICROSECOND"))
    return df.withColumn("day", F.explode(F.sequence(F.to_date(begin), last)))


def account_limit_breaches(rooms: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per account and unbroken breach, with its peak, its rooms and the agents who opened them.

    Openings and closings are summed per moment. The number of open rooms is the
    sum over all earlier days plus a running sum within the day, and rooms meet
    breaches day by day, so an account with a large share of all rooms is worked
    on by many tasks.
    """
    limits = active(accounts).where("active_chat_limit IS NOT NULL").select(F.col("id").alias("wa_account_id"), "company_id", "active_chat_limit")
    spans = room_spans(rooms).join(limits, "wa_account_id")
    account = ["wa_account_id", "company_id", "active_chat_limit"]
    changes = spans.select(*account, F.explode(F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("e"))
    moments = changes.groupBy(*account, "e.at").agg(F.sum("e.change").alias("change")).withColumn("day", F.to_date("at"))
    past_days = Window.partitionBy("wa_account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily = moments.groupBy("wa_account_id", "day").agg(F.sum("change").alias("net")).withColumn("before", F.coalesce(F.sum("net").over(past_days), F.lit(0)))
    within = F.sum("change").over(Window.partitionBy("wa_account_id", "day").orderBy("at"))
    levels = moments.withColumn("within", within).join(daily.drop("net"), ["wa_account_id", "day"]).withColumn("open", F.col("before") + F.col("within"))

    def over(level: Column) -> Column:
        return (level > 0) & (level > F.col("active_chat_limit"))

    levels = levels.withColumns({"now": over(F.col("open")), "earlier": over(F.col("open") - F.col("change"))})
    # Only the first and last moments of breaches are left; each first is followed by its last.
    next_edge = F.lead("at").over(Window.partitionBy("wa_account_id").orderBy("at"))
    edges = levels.where("now <> earlier").select(*account, F.col("at").alias("breach_start"), next_edge.alias("breach_end"), "now")
    breaches = on_each_day(edges.where("now").drop("now"), "breach_start", "breach_end")
    key = ["wa_account_id", "breach_start"]
    peaks = breaches.join(levels.select("wa_account_id", "day", "at", "open"), ["wa_account_id", "day"]).where("at >= breach_start AND at < breach_end")
    peaks = peaks.groupBy(*key).agg(F.max("open").alias("peak_rooms"))
    held = on_each_day(spans.select("wa_account_id", "agent", "begin", "end"), "begin", "end").join(breaches, ["wa_account_id", "day"])
    # A room and a breach that share several days count on the first of them.
    once = "begin < breach_end AND end > breach_start AND day = to_date(greatest(begin, breach_start))"
    found = held.where(once).groupBy(*account, "breach_start", "breach_end").agg(F.count("*").alias("rooms"), F.sort_array(F.collect_set("agent")).alias("agent_ids"))
    return found.join(peaks, key).select(*account, "breach_start", "breach_end", "peak_rooms", "rooms", "agent_ids")
