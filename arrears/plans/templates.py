"""How well message templates do at getting debtors to answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.operators.joins import active
from arrears.plans.outreach import message_key


def template_replies(chats: DataFrame, details: DataFrame) -> DataFrame:
    """Messages sent with each template, and how many of them drew a reply within 24 hours.

    A reply belongs to the latest outbound message of its room before it. That
    message was sent on the same day or the day before, so rooms are worked on
    day by day, with outbound messages standing in both days.
    """
    sent = active(chats).where("sent_timestamp IS NOT NULL")
    fields = ["id", "wa_chat_room_id", "is_self", "sent_timestamp", "wa_campaign_detail_id"]
    single = sent.groupBy(message_key().alias("message")).agg(F.min_by(F.struct(*fields), "id").alias("m")).select("m.*")
    outbound = single.where("is_self = 1")
    day = F.to_date("sent_timestamp")
    days = F.explode(F.when(F.col("is_self") == 1, F.array(day, F.date_add(day, 1))).otherwise(F.array(day)))
    moments = (
        single.where("is_self IN (0, 1) AND wa_chat_room_id IS NOT NULL").withColumn("day", days)
        .groupBy("wa_chat_room_id", "day", F.col("sent_timestamp").alias("at"))
        .agg(F.max(F.when(F.col("is_self") == 1, F.struct(F.col("sent_timestamp").alias("at"), "id"))).alias("last"), F.bool_or(F.col("is_self") == 0).alias("replied"))
    )
    before = Window.partitionBy("wa_chat_room_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    # An outbound message that stands in for the day before makes no reply of that day count again.
    answered = moments.withColumn("to", F.max("last").over(before)).where("replied AND day = to_date(at) AND to.at >= at - INTERVAL 24 HOURS")
    answered = answered.select(F.col("to.id").alias("id")).distinct().withColumn("answered", F.lit(1))
    templates = details.where("wa_template_id IS NOT NULL").select(F.col("id").alias("wa_campaign_detail_id"), "wa_template_id")
    return (
        outbound.join(answered, "id", "left").groupBy("wa_campaign_detail_id").agg(F.count("*").alias("messages"), F.count("answered").alias("replied"))
        .join(templates, "wa_campaign_detail_id").groupBy("wa_template_id").agg(F.sum("messages").alias("messages"), F.sum("replied").alias("replied"))
    )
