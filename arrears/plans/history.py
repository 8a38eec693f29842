"""Who could see a message when it was sent, from visibility recorded at successive moments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.flows.warehouse import compute
from arrears.operators.joins import active
from arrears.sinks.table_store import TableStore
from arrears.sources.database import OperationalSource, snapshot

TABLE = "channel_viewers"


def record_viewers(source: OperationalSource, store: TableStore, at: datetime) -> None:
    """Keep who sees each user's messages on each campaign channel, as of ``at``.

    A moment is recorded once; a repeated call leaves it as it is, and later
    moments are added beside it.
    """
    view = compute(source, "dim_user_view").where("user_view_as_id IS NOT NULL")
    viewers = view.groupBy("user_id", "campaign_id").agg(F.sort_array(F.collect_set("user_view_as_id")).alias("viewer_ids"))
    channels = snapshot(source, "wa_campaign_details").select(F.col("id").alias("wa_campaign_detail_id"), "campaign_id")
    stamp = F.lit(f"{at:%Y-%m-%d %H:%M:%S}").cast("timestamp_ntz").alias("snapshot_at")
    store.append("silver", TABLE, viewers.join(channels, "campaign_id").select(stamp, "user_id", "wa_campaign_detail_id", "viewer_ids"), f"{at:%Y%m%dT%H%M%S}")


def message_viewers(chats: DataFrame, store: TableStore, moments: list[datetime]) -> DataFrame:
    """Every sent message with the viewers of the latest recorded moment not after it.

    Messages sent before the first moment, or without a channel or viewer, have
    an empty list. Exact copies count once.
    """
    recorded = F.array(*(F.lit(f"{m:%Y-%m-%d %H:%M:%S}").cast("timestamp_ntz") for m in moments))
    sent = active(chats).where("sent_timestamp IS NOT NULL AND user_id IS NOT NULL").select("id", "sent_timestamp", "user_id", "wa_campaign_detail_id").distinct()
    placed = sent.withColumn("snapshot_at", F.array_max(F.filter(recorded, lambda m: m <= F.col("sent_timestamp"))))
    seen = placed.join(store.read("silver", TABLE), ["snapshot_at", "user_id", "wa_campaign_detail_id"], "left")
    return seen.select("id", "sent_timestamp", "snapshot_at", F.coalesce("viewer_ids", F.array().cast("array<bigint>")).alias("viewer_ids"))
