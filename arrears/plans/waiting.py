"""Reports on how busy messaging accounts are and how long debtors wait for answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.operators.joins import active
from arrears.plans.outreach import message_key


def account_chat_load(rooms: DataFrame, accounts: DataFrame) -> DataFrame:
    """Open rooms per messaging account and day, against the account's active chat limit.

    A room is open from its first message until it expires; where one of the two
    is missing it lies 24 hours from the other. ``peak_rooms`` is the most rooms open
    at one moment. A room's opening and closing are summed per moment first, so a
    busy account sends one row per distinct moment to its running total.
    """
    begin, end = F.col("init_by_self_timestamp"), F.col("room_expiration_time")
    day_long = F.expr("INTERVAL 24 HOURS")
    spans = rooms.where("wa_account_id IS NOT NULL").select(
        "wa_account_id", F.coalesce(begin, end - day_long).alias("begin"), F.coalesce(end, begin + day_long).alias("end")
    ).where("end > begin")
    last_moment = F.col("end") - F.expr("INTERVAL 1 MICROSECOND")
    days = F.explode(F.sequence(F.to_date("begin"), F.to_date(last_moment)))
    daily = spans.withColumn("day", days).select(
        "wa_account_id",
        "day",
        F.greatest("begin", F.col("day").cast("timestamp_ntz")).alias("begin"),
        F.when(F.to_date("end") == F.col("day"), F.col("end")).alias("end"),
    )
    opened = daily.select("wa_account_id", "day", F.col("begin").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("rooms"))
    closed = daily.where("end IS NOT NULL").select("wa_account_id", "day", F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("rooms"))
    moments = opened.union(closed).groupBy("wa_account_id", "day", "at").agg(F.sum("change").alias("change"), F.sum("rooms").alias("rooms"))
    running = F.sum("change").over(Window.partitionBy("wa_account_id", "day").orderBy("at"))
    load = moments.withColumn("open", running).groupBy("wa_account_id", "day").agg(F.sum("rooms").alias("open_rooms"), F.max("open").alias("peak_rooms"))
    limits = active(accounts).select(F.col("id").alias("account"), "company_id", "active_chat_limit")
    return load.join(limits, F.col("wa_account_id") == F.col("account"), "left").select(
        "wa_account_id", "day", "company_id", "active_chat_limit", "open_rooms", "peak_rooms",
        (F.col("peak_rooms") > F.col("active_chat_limit")).cast("int").alias("over_limit"),
    )


def debtor_reply_waits(chats: DataFrame) -> DataFrame:
    """One row per wait: a room's inbound messages that the same answer ended, or that have none yet.

    The answer is the room's next outbound message sent strictly later. Messages
    are reduced to one row per room and moment before looking ahead.
    """
    sent = active(chats).where("wa_chat_room_id IS NOT NULL AND sent_timestamp IS NOT NULL AND is_self IN (0, 1)")
    outbound = F.col("is_self") == 1
    moments = sent.groupBy("wa_chat_room_id", "sent_timestamp").agg(
        F.bool_or(outbound).alias("answers"), F.min(F.when(outbound, F.col("user_id"))).alias("by")
    )
    # Read backwards, what comes later is a growing frame that is never worked out anew.
    later = Window.partitionBy("wa_chat_room_id").orderBy(F.desc("sent_timestamp")).rowsBetween(Window.unboundedPreceding, -1)
    answer = F.min(F.when(F.col("answers"), F.struct(F.col("sent_timestamp").alias("at"), "by"))).over(later)
    known = moments.withColumn("answer", answer).select("wa_chat_room_id", "sent_timestamp", "answer")
    waits = (
        sent.where(~outbound)
        .join(known, ["wa_chat_room_id", "sent_timestamp"])
        .groupBy("wa_chat_room_id", "answer")
        .agg(F.min("sent_timestamp").alias("waiting_since"), F.count_distinct(message_key()).alias("inbound_messages"))
    )
    return waits.select(
        "wa_chat_room_id", "waiting_since", "inbound_messages",
        F.col("answer.at").alias("answered_at"), F.col("answer.by").alias("answered_by"),
        F.timestamp_diff("SECOND", "waiting_since", "answer.at").alias("wait_seconds"),
    )
