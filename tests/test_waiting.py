"""Waits in one very busy room: time grows with its messages, not with their square."""

from __future__ import annotations

from pyspark.sql import functions as F

from arrears.plans.waiting import debtor_reply_waits


def test_a_room_with_a_million_messages(spark):
    # Three messages of the debtor, then an answer, and so on; the last three wait still.
    n = 1_000_003
    k = F.col("id")
    chats = spark.range(n).select(
        k, F.lit(1).alias("is_active"), F.lit(7).cast("long").alias("wa_chat_room_id"), (k % 4 == 3).cast("int").alias("is_self"),
        k.cast("string").alias("wa_message_id"), (k % 10).alias("user_id"),
        F.expr("TIMESTAMP_NTZ '2026-01-01 00:00:00' + make_dt_interval(0, 0, 0, id)").alias("sent_timestamp"),
    )
    got = debtor_reply_waits(chats).agg(
        F.count("*"), F.min("inbound_messages"), F.max("inbound_messages"), F.min("wait_seconds"), F.max("wait_seconds"), F.count("answered_at")
    ).first()
    assert tuple(got) == (n // 4 + 1, 3, 3, 3, 3, n // 4)
