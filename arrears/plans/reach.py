"""How many different debtors each campaign channel reached, answered from stored daily summaries.

A day's debtors are kept as a HyperLogLog sketch of a few kilobytes. Sketches of
several days merge into one that counts a debtor reached on more than one of them once,
so any period is answered without reading messages again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.operators.joins import active
from arrears.plans.identities import plain_number
from arrears.sinks.table_store import TableStore

DAILY_REACH = ("silver", "debtor_reach_daily")
PERIODS = ["week", "month", "quarter"]
#: A sketch has 2 to this power registers; its standard error is 1.04 divided by their number's root, 0.8 %.
SKETCH_BITS = 14


def daily_reach(chats: DataFrame, rooms: DataFrame) -> DataFrame:
    """wa_campaign_detail_id, day and sketch of the phone numbers that were sent an active message that day.

    Messages without a channel, a send time or a number with digits don't count.
    Sketches are built before the shuffle, so a busy channel sends one row per task.
    """
    sent = active(chats).where("is_self = 1 AND sent_timestamp IS NOT NULL AND wa_campaign_detail_id IS NOT NULL")
    numbers = rooms.select(F.col("id").alias("wa_chat_room_id"), plain_number("phone_number").alias("debtor")).dropna()
    reached = sent.join(numbers, "wa_chat_room_id").groupBy("wa_campaign_detail_id", F.to_date("sent_timestamp").alias("day"))
    return reached.agg(F.hll_sketch_agg("debtor", SKETCH_BITS).alias("debtors"))


def store_daily_reach(store: TableStore, chats: DataFrame, rooms: DataFrame, since: dt.date | None = None) -> None:
    """Store the daily summaries, or renew those of the months from ``since`` on; earlier messages aren't read then."""
    if since:
        chats = chats.where(F.col("sent_timestamp") >= F.lit(dt.datetime(since.year, since.month, 1)).cast("timestamp_ntz"))
    store.replace_partitions(*DAILY_REACH, daily_reach(chats, rooms).withColumn("month", F.date_format("day", "yyyy-MM")), "month")


def reach_by_period(daily: DataFrame) -> DataFrame:
    """Estimated number of different debtors per channel and calendar week (from Monday), month and quarter."""
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in PERIODS])
    rows = daily.select("wa_campaign_detail_id", "debtors", F.inline(starts))
    merged = rows.groupBy("wa_campaign_detail_id", "period", "period_start").agg(F.hll_union_agg("debtors").alias("debtors"))
    return merged.withColumn("debtors", F.hll_sketch_estimate("debtors").cast("double"))
