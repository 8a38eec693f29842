"""Message reports: funnels, replied rooms, room summaries and data-quality
checks over the chat tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.calls import daily_time_seconds
from arrears.operators import funnel
from arrears.operators.joins import active, join_spreading_nulls


def message_funnel(chats: DataFrame) -> DataFrame:
    """Cumulative sent, delivered and read counts per campaign detail and
    sending user over active messages."""
    return funnel.message_funnel(active(chats)).select(
        "wa_campaign_detail_id", "user_id", "num_sent", "num_delivered", "num_read"
    )


def room_reply_counts(chats: DataFrame) -> DataFrame:
    """Replied rooms per (detail, user) derived from each room's active messages."""
    return funnel.room_reply_counts(active(chats)).select("wa_campaign_detail_id", "user_id", "num_reply")


def campaign_detail_funnel(campaigns: DataFrame, funnel_rows: DataFrame, replies: DataFrame) -> DataFrame:
    """Funnel and replied rooms per active campaign detail, each detail once.

    ``campaigns`` is ``dim_campaigns``; ``funnel_rows`` and ``replies`` are the
    per (detail, user) outputs above, summed here over users. Details with no
    messages get zeros. Unlike the chat mart, nothing is multiplied by the
    visibility table.
    """
    per_detail = funnel_rows.groupBy(F.col("wa_campaign_detail_id").alias("f_detail")).agg(
        F.sum("num_sent").alias("s"), F.sum("num_delivered").alias("d"), F.sum("num_read").alias("r")
    )
    reply_detail = replies.groupBy(F.col("wa_campaign_detail_id").alias("r_detail")).agg(
        F.sum("num_reply").alias("p")
    )
    return (
        campaigns.select("details_id", F.col("id").alias("campaign_id"), "company_id")
        .join(per_detail, F.col("details_id") == F.col("f_detail"), "left")
        .join(reply_detail, F.col("details_id") == F.col("r_detail"), "left")
        .select(
            "details_id", "campaign_id", "company_id",
            F.coalesce("s", F.lit(0)).cast("bigint").alias("num_sent"),
            F.coalesce("d", F.lit(0)).cast("bigint").alias("num_delivered"),
            F.coalesce("r", F.lit(0)).cast("bigint").alias("num_read"),
            F.coalesce("p", F.lit(0)).cast("bigint").alias("num_reply"),
        )
    )


def viewer_message_totals(user_view: DataFrame, campaigns: DataFrame, funnel_rows: DataFrame,
                          replies: DataFrame) -> DataFrame:
    """Per viewer and campaign, message totals over the users the viewer sees
    and the campaign's details, each (detail, user) pair counted once.

    The visibility rows are reduced to distinct (viewer, campaign, user)
    before pairing with the campaign's distinct details, which removes the
    repeated counting of the chat mart.
    """
    seen = (
        user_view.where(F.col("user_view_as_id").isNotNull())
        .select("user_view_as_id", "campaign_id", "user_id")
        .distinct()
    )
    details = campaigns.select(F.col("id").alias("d_campaign_id"), "details_id").distinct()
    pair_counts = funnel_rows.select(
        F.col("wa_campaign_detail_id").alias("p_detail"), F.col("user_id").alias("p_user"),
        "num_sent", "num_delivered", "num_read",
    ).join(
        replies.select(F.col("wa_campaign_detail_id").alias("q_detail"), F.col("user_id").alias("q_user"),
                       "num_reply"),
        (F.col("p_detail") == F.col("q_detail")) & (F.col("p_user") == F.col("q_user")),
        "full",
    ).select(
        F.coalesce("p_detail", "q_detail").alias("detail"),
        F.coalesce("p_user", "q_user").alias("puser"),
        "num_sent", "num_delivered", "num_read", "num_reply",
    ).where(F.col("detail").isNotNull() & F.col("puser").isNotNull())
    totals = (
        seen.join(details, F.col("campaign_id") == F.col("d_campaign_id"), "inner")
        .join(pair_counts, (F.col("details_id") == F.col("detail")) & (F.col("user_id") == F.col("puser")), "inner")
        .groupBy(F.col("user_view_as_id").alias("t_viewer"), F.col("campaign_id").alias("t_campaign"))
        .agg(
            F.sum("num_sent").alias("s"), F.sum("num_delivered").alias("d"),
            F.sum("num_read").alias("r"), F.sum("num_reply").alias("p"),
        )
    )
    viewers = seen.select("user_view_as_id", "campaign_id").distinct()
    return viewers.join(
        totals,
        (F.col("user_view_as_id") == F.col("t_viewer")) & (F.col("campaign_id") == F.col("t_campaign")),
        "left",
    ).select(
        "user_view_as_id", "campaign_id",
        F.coalesce("s", F.lit(0)).cast("bigint").alias("num_sent"),
        F.coalesce("d", F.lit(0)).cast("bigint").alias("num_delivered"),
        F.coalesce("r", F.lit(0)).cast("bigint").alias("num_read"),
        F.coalesce("p", F.lit(0)).cast("bigint").alias("num_reply"),
    )


def chat_room_summary(chats: DataFrame) -> DataFrame:
    """Per room id seen on active messages: counts by direction, first and
    last send time, and whether the debtor replied."""
    inbound = F.count_if(F.col("is_self") == 0)
    return (
        active(chats)
        .where(F.col("wa_chat_room_id").isNotNull())
        .groupBy("wa_chat_room_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            inbound.alias("inbound"),
            F.count_if(F.col("is_self") == 1).alias("outbound"),
            F.min("sent_timestamp").alias("first_sent_at"),
            F.max("sent_timestamp").alias("last_sent_at"),
        )
        .withColumn("has_reply", F.when(F.col("inbound") > 0, 1).otherwise(0).cast("int"))
    )


def orphan_chat_messages(chats: DataFrame, rooms: DataFrame, users: DataFrame) -> DataFrame:
    """Active messages whose room or sending user cannot be found.

    One pass over the messages: each is left-joined to the known room ids and
    user ids, and every problem found becomes one output row.
    """
    m = active(chats).select("id", "wa_message_id", "wa_chat_room_id", "user_id")
    room_ids = rooms.select(F.col("id").alias("known_room")).distinct().withColumn("room_found", F.lit(True))
    user_ids = users.select(F.col("id").alias("known_user")).distinct().withColumn("user_found", F.lit(True))
    spreader = F.col("id")
    flagged = join_spreading_nulls(m, room_ids, [("wa_chat_room_id", "known_room")], "left", spreader)
    flagged = join_spreading_nulls(flagged, user_ids, [("user_id", "known_user")], "left", spreader)
    problems = F.array_compact(
        F.array(
            F.when(F.col("wa_chat_room_id").isNull(), F.lit("no_room")),
            F.when(F.col("wa_chat_room_id").isNotNull() & F.col("room_found").isNull(), F.lit("unknown_room")),
            F.when(F.col("user_id").isNotNull() & F.col("user_found").isNull(), F.lit("unknown_user")),
        )
    )
    return flagged.select(
        "id", "wa_message_id", "wa_chat_room_id", "user_id", F.explode(problems).alias("problem")
    )


def duplicate_wa_messages(chats: DataFrame) -> DataFrame:
    """Provider message ids stored on more than one message row (distinct ids),
    as left by retried delivery callbacks. Exact copies of one row do not count."""
    return (
        chats.where(F.col("wa_message_id").isNotNull())
        .select("wa_message_id", "id")
        .distinct()
        .groupBy("wa_message_id")
        .agg(F.count("id").alias("copies"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where(F.col("copies") > 1)
    )


def message_timestamp_anomalies(chats: DataFrame) -> DataFrame:
    """Active messages whose status times contradict each other, one row per
    message and anomaly: a delivery before the send, a delivery with no send,
    or a read with no delivery. Exact copies of a message give copies."""
    sent, delivered, read = F.col("sent_timestamp"), F.col("delivered_timestamp"), F.col("read_timestamp")
    kinds = F.array_compact(
        F.array(
            F.when(sent.isNotNull() & delivered.isNotNull() & (delivered < sent), F.lit("delivered_before_sent")),
            F.when(sent.isNull() & delivered.isNotNull(), F.lit("delivered_without_sent")),
            F.when(delivered.isNull() & read.isNotNull(), F.lit("read_without_delivered")),
        )
    )
    return active(chats).select(
        "id", "wa_message_id", "wa_campaign_detail_id", "user_id", "sent_timestamp", "delivered_timestamp",
        "read_timestamp", F.explode(kinds).alias("anomaly"),
    )


def agent_daily_activity(chats: DataFrame) -> DataFrame:
    """Per sending user and day of sending: outbound messages sent, delivered
    and read (same cumulative rules as the funnel) and distinct rooms reached.
    Active outbound messages with a user and a send time only."""
    delivered = F.col("delivered_timestamp").isNotNull()
    read = delivered & F.col("read_timestamp").isNotNull()
    return (
        active(chats)
        .where((F.col("is_self") == 1) & F.col("user_id").isNotNull() & F.col("sent_timestamp").isNotNull())
        .groupBy("user_id", F.to_date("sent_timestamp").alias("sent_date"))
        .agg(
            F.count(F.lit(1)).alias("num_sent"),
            F.count_if(delivered).alias("num_delivered"),
            F.count_if(read).alias("num_read"),
            F.count_distinct("wa_chat_room_id").alias("rooms"),
        )
    )


def campaign_window_compliance(chats: DataFrame, details: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Outbound messages sent outside their campaign's daily hours, per
    campaign and sending user.

    Active outbound messages with a user and a send time are traced through
    their channel detail to the campaign (both looked up unfiltered). A send
    time of day before the daily start or after the daily end is outside; a
    window whose end precedes its start runs over midnight. When either daily
    time is malformed, ``outside_window`` is NULL rather than a guess.
    """
    sent = active(chats).where(
        (F.col("is_self") == 1) & F.col("user_id").isNotNull() & F.col("sent_timestamp").isNotNull()
    ).select("wa_campaign_detail_id", "user_id", "sent_timestamp")
    d = details.select(F.col("id").alias("d_id"), F.col("campaign_id").alias("d_campaign"))
    k = campaigns.select(F.col("id").alias("campaign_id"), "daily_start_time", "daily_end_time")
    # Messages are joined once, by detail: a campaign's share of them can then be split over tasks.
    windows = d.join(k, F.col("d_campaign") == F.col("campaign_id"), "inner")
    t = (F.hour("sent_timestamp") * 3600 + F.minute("sent_timestamp") * 60 + F.second("sent_timestamp"))
    start, end = daily_time_seconds(F.col("daily_start_time")), daily_time_seconds(F.col("daily_end_time"))
    outside = F.when(start <= end, (t < start) | (t > end)).otherwise((t > end) & (t < start))
    return (
        sent.join(windows, F.col("wa_campaign_detail_id") == F.col("d_id"), "inner")
        .groupBy("campaign_id", "user_id", "daily_start_time", "daily_end_time")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.when(F.bool_and(start.isNotNull() & end.isNotNull()), F.count_if(outside)).alias("outside_window"),
        )
    )
