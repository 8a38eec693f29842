"""Reports on how often debtors are contacted and how far messaging has got with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.operators.joins import active


def local_phone(number: str) -> Column:
    """Digits of a phone number, with the country code 62 written as a leading 0."""
    return F.regexp_replace(F.regexp_replace(number, "[^0-9]", ""), "^62", "0")


def message_key() -> Column:
    """What tells messages apart: a message stored twice keeps its provider id; one without is told by its row id."""
    return F.coalesce(F.concat(F.lit("m"), "wa_message_id"), F.concat(F.lit("i"), F.col("id").cast("string")))


def debtor_contact_days(calls: DataFrame, chats: DataFrame, rooms: DataFrame) -> DataFrame:
    """Calls, messages and replies per phone number and day, and attempts over the seven days up to it.

    ``calls`` is the call-result fact; exact copies of a call count once. Calls and
    messages are reduced to one row per number and day before the running
    total, so a number's history is at most one row a day.
    """
    called = calls.where("calldate IS NOT NULL").distinct().select(
        local_phone("contactednumber").alias("phone"), F.col("calldate").alias("day"),
        F.lit(1).alias("calls"), F.lit(0).alias("messages"), F.lit(0).alias("replies"),
    )
    numbers = rooms.select(F.col("id").alias("room_id"), local_phone("phone_number").alias("phone"))
    wrote = (
        active(chats).where("sent_timestamp IS NOT NULL AND is_self IN (0, 1)")
        .join(numbers, F.col("wa_chat_room_id") == F.col("room_id"))
        .select("phone", F.to_date("sent_timestamp").alias("day"), "is_self", message_key().alias("message"))
        .distinct()
        .select("phone", "day", F.lit(0).alias("calls"), F.col("is_self").alias("messages"), (1 - F.col("is_self")).alias("replies"))
    )
    daily = called.unionByName(wrote).where("phone <> ''").groupBy("phone", "day").agg(
        *(F.sum(c).cast("bigint").alias(c) for c in ("calls", "messages", "replies"))
    )
    week = Window.partitionBy("phone").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.withColumn("attempts_7d", F.sum(F.col("calls") + F.col("messages")).over(week))


def debtor_outreach_status(debtors: DataFrame, agent_rooms: DataFrame, flow_customers: DataFrame, flows: DataFrame,
                           chats: DataFrame) -> DataFrame:
    """Messages sent to, read by and received from each debtor of each campaign, and the stage reached.

    ``debtors`` is ``dim_customers``. A room belongs to a debtor and campaign through
    the flow that an agent opened it for. Messages are counted per room first,
    copies once, so that a room shared by several flows is counted from one row.
    """
    sent = (F.col("is_self") == 1) & F.col("sent_timestamp").isNotNull()
    per_message = active(chats).where("wa_chat_room_id IS NOT NULL").groupBy("wa_chat_room_id", "id").agg(
        F.max(sent.cast("int")).alias("sent"),
        F.max((sent & F.col("read_timestamp").isNotNull()).cast("int")).alias("read"),
        F.max((F.col("is_self") == 0).cast("int")).alias("reply"),
        F.max(F.when(sent, F.col("sent_timestamp"))).alias("sent_at"),
    )
    per_room = per_message.groupBy("wa_chat_room_id").agg(
        F.sum("sent").alias("sent"), F.sum("read").alias("read"), F.sum("reply").alias("reply"), F.max("sent_at").alias("sent_at")
    )
    held = flow_customers.select(F.col("id").alias("held_id"), F.col("campaign_flow_id").alias("held_flow"), F.col("customer_id").alias("t_customer"))
    steps = flows.select(F.col("id").alias("flow_id"), F.col("campaign_id").alias("t_campaign"))
    belongs = (
        agent_rooms.join(held, F.col("campaign_flow_customer_id") == F.col("held_id"))
        .join(steps, F.col("held_flow") == F.col("flow_id"))
        .select("wa_chat_room_id", "t_campaign", "t_customer")
        .distinct()
    )
    totals = belongs.join(per_room, "wa_chat_room_id").groupBy("t_campaign", "t_customer").agg(
        F.sum("sent").alias("sent"), F.sum("read").alias("read"), F.sum("reply").alias("reply"), F.max("sent_at").alias("last_sent_at")
    )
    owed = debtors.where("campaign_id IS NOT NULL AND id IS NOT NULL").groupBy("campaign_id", F.col("id").alias("customer_id")).agg(
        F.max("outstanding_amount").alias("outstanding_amount")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(f"num_{c}") for c in ("sent", "read", "reply")]
    stage = F.when(F.col("num_reply") > 0, "replied").when(F.col("num_read") > 0, "read").when(F.col("num_sent") > 0, "sent").otherwise("none")
    return (
        owed.join(totals, (F.col("campaign_id") == F.col("t_campaign")) & (F.col("customer_id") == F.col("t_customer")), "left")
        .select("campaign_id", "customer_id", "outstanding_amount", *counts, "last_sent_at")
        .withColumn("stage", stage)
    )
