"""Message funnel and room-reply aggregates over chat messages.

Both are plain grouped aggregates, so Spark combines partial counts on the
map side before the shuffle: a campaign detail or room holding a large share
of all messages reaches the final aggregate as one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def message_funnel(messages: DataFrame) -> DataFrame:
    """Cumulative funnel per (wa_campaign_detail_id, user_id).

    Only messages with a user count. Sent needs a send time, delivered also a
    delivery time, read all three; direction and time order are not tested.
    Every row counts, copies included; a NULL detail forms its own group.
    """
    sent = F.col("sent_timestamp").isNotNull()
    delivered = sent & F.col("delivered_timestamp").isNotNull()
    read = delivered & F.col("read_timestamp").isNotNull()
    return (
        messages.where(F.col("user_id").isNotNull())
        .groupBy("wa_campaign_detail_id", "user_id")
        .agg(
            F.count("sent_timestamp").alias("num_sent"),
            F.count_if(delivered).alias("num_delivered"),
            F.count_if(read).alias("num_read"),
        )
    )


def room_summary(messages: DataFrame) -> DataFrame:
    """Per room (all NULL room ids together): largest detail, largest user and
    smallest ``is_self``, each taken on its own, so they may come from
    different messages. ``has_reply`` 0 means the room has an inbound message."""
    return messages.groupBy("wa_chat_room_id").agg(
        F.max("wa_campaign_detail_id").alias("wa_campaign_detail_id"),
        F.max("user_id").alias("user_id"),
        F.min("is_self").alias("has_reply"),
    )


def room_reply_counts(messages: DataFrame) -> DataFrame:
    """Rooms with an inbound message, per (detail, user) derived from each room."""
    return (
        room_summary(messages)
        .groupBy("wa_campaign_detail_id", "user_id")
        .agg(F.count_if(F.col("has_reply") == 0).alias("num_reply"))
    )
