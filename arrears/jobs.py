"""Ready-to-run jobs over an export folder of operational tables.

Each function takes ``(spark, source_dir)``: ``source_dir`` holds one Parquet
export per operational table (``users.parquet``, ``wa_chats.parquet`` ...; the
roles table is exported as ``company_roles``). Jobs that maintain a table
write it to the warehouse below the session's shared folder
(``spark.checkpoint.dir``) and return the stored rows; report jobs return
their DataFrame unwritten.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from arrears.flows.warehouse import publish, write_concurrently
from arrears.plans import assignments, breaches, gold, messages, reach, reporting_line, silver, templates, waiting
from arrears.session import configure, shared_dir
from arrears.sinks.table_store import TableStore
from arrears.sources.database import ParquetSource, snapshot

# Operational tables whose export file carries a different name.
EXPORT_NAMES = {"roles": "company_roles"}


def operational_source(spark: SparkSession, source_dir: str) -> ParquetSource:
    """The export folder as an operational source."""
    configure(spark)
    return ParquetSource(spark, source_dir, EXPORT_NAMES)


def warehouse_for(spark: SparkSession, source_dir: str) -> TableStore:
    """The warehouse namespace these jobs maintain for one export folder."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return TableStore(spark, f"{shared_dir(spark)}/arrears/warehouse-{digest}")


def _bronze(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    src = operational_source(spark, source_dir)
    return publish(warehouse_for(spark, source_dir), "bronze", table, snapshot(src, table))


# ------------------------------------------------------------ bronze snapshots
def bronze_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot of ``users`` with its audit envelope, every row kept."""
    return _bronze(spark, source_dir, "users")


def bronze_users_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot of ``users_roles``."""
    return _bronze(spark, source_dir, "users_roles")


def bronze_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot of ``roles``."""
    return _bronze(spark, source_dir, "roles")


def bronze_companies_users_managers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot of ``companies_users_managers``."""
    return _bronze(spark, source_dir, "companies_users_managers")


def bronze_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot of ``companies``."""
    return _bronze(spark, source_dir, "companies")


def bronze_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot of ``campaigns``."""
    return _bronze(spark, source_dir, "campaigns")


def bronze_campaign_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot of ``campaign_flows``."""
    return _bronze(spark, source_dir, "campaign_flows")


def bronze_wa_campaign_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot of ``wa_campaign_details``."""
    return _bronze(spark, source_dir, "wa_campaign_details")


def bronze_wa_chats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot of ``wa_chats``; exact copies stay copies."""
    return _bronze(spark, source_dir, "wa_chats")


def bronze_wa_chat_rooms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot of ``wa_chat_rooms``."""
    return _bronze(spark, source_dir, "wa_chat_rooms")


def bronze_campaign_flow_agents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot of ``campaign_flow_agents``."""
    return _bronze(spark, source_dir, "campaign_flow_agents")


# ------------------------------------------------------- silver over the export
def _tables(spark: SparkSession, source_dir: str):
    src = operational_source(spark, source_dir)
    return src, lambda name: snapshot(src, name)


def _dims_for_view(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    _, t = _tables(spark, source_dir)
    return {
        "roles": silver.dim_roles(t("users_roles"), t("roles"), t("companies"), t("companies_users_managers")),
        "users": silver.dim_users(t("users")),
        "companies": silver.dim_companies(t("companies")),
        "campaigns": silver.dim_campaigns(t("campaigns"), t("wa_campaign_details")),
    }


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active staff accounts; replaces ``silver.dim_users``."""
    _, t = _tables(spark, source_dir)
    return publish(warehouse_for(spark, source_dir), "silver", "dim_users", silver.dim_users(t("users")))


def dim_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active client companies; replaces ``silver.dim_companies``."""
    _, t = _tables(spark, source_dir)
    return publish(warehouse_for(spark, source_dir), "silver", "dim_companies", silver.dim_companies(t("companies")))


def dim_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active role grants with manager links; replaces ``silver.dim_roles``."""
    _, t = _tables(spark, source_dir)
    df = silver.dim_roles(t("users_roles"), t("roles"), t("companies"), t("companies_users_managers"))
    return publish(warehouse_for(spark, source_dir), "silver", "dim_roles", df)


def dim_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active campaigns per active channel detail; replaces ``silver.dim_campaigns``."""
    _, t = _tables(spark, source_dir)
    df = silver.dim_campaigns(t("campaigns"), t("wa_campaign_details"))
    return publish(warehouse_for(spark, source_dir), "silver", "dim_campaigns", df)


def dim_user_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visibility table, built after the other dimensions; replaces ``silver.dim_user_view``."""
    store = warehouse_for(spark, source_dir)
    d = _dims_for_view(spark, source_dir)
    written = write_concurrently(
        [("silver", k, partial(publish, store, "silver", f"dim_{k}", v)) for k, v in d.items()], len(d)
    )
    stored = {k: df for _, k, df in written}
    view = silver.dim_user_view(stored["roles"], stored["users"], stored["companies"], stored["campaigns"])
    return publish(store, "silver", "dim_user_view", view)


def dim_waba_chat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active messages with room and sender fields; replaces ``silver.dim_waba_chat``."""
    _, t = _tables(spark, source_dir)
    df = silver.dim_waba_chat(t("wa_chats"), t("users"), t("wa_chat_rooms"))
    return publish(warehouse_for(spark, source_dir), "silver", "dim_waba_chat", df)


# --------------------------------------------------------------- gold marts
def mv_waba_chat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chat funnel and reply counts per visibility row; replaces ``gold.mv_waba_chat``."""
    store = warehouse_for(spark, source_dir)
    _, t = _tables(spark, source_dir)
    d = _dims_for_view(spark, source_dir)
    view_df = silver.dim_user_view(d["roles"], d["users"], d["companies"], d["campaigns"])
    chats_df = silver.dim_waba_chat(t("wa_chats"), t("users"), t("wa_chat_rooms"))
    (_, _, view), (_, _, chats) = write_concurrently([
        ("silver", "dim_user_view", partial(publish, store, "silver", "dim_user_view", view_df)),
        ("silver", "dim_waba_chat", partial(publish, store, "silver", "dim_waba_chat", chats_df)),
    ], 2)
    return publish(store, "gold", "mv_waba_chat", gold.mv_waba_chat(view, d["campaigns"], chats))


def mv_agent_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every recorded agent status per visible user and flow step; replaces ``gold.mv_agent_status``."""
    store = warehouse_for(spark, source_dir)
    _, t = _tables(spark, source_dir)
    d = _dims_for_view(spark, source_dir)
    view = silver.dim_user_view(d["roles"], d["users"], d["companies"], d["campaigns"])
    mart = gold.mv_agent_status(view, t("campaign_flows"), t("campaign_flow_agents"))
    return publish(store, "gold", "mv_agent_status", mart)


# ------------------------------------------------------------------ reports
def message_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sent, delivered and read counts per campaign detail and sending user."""
    _, t = _tables(spark, source_dir)
    return messages.message_funnel(t("wa_chats"))


def room_reply_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replied rooms per campaign detail and user derived from each room."""
    _, t = _tables(spark, source_dir)
    return messages.room_reply_counts(t("wa_chats"))


def campaign_detail_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funnel and replied rooms per active campaign detail, each detail once."""
    _, t = _tables(spark, source_dir)
    chats = t("wa_chats")
    return messages.campaign_detail_funnel(
        silver.dim_campaigns(t("campaigns"), t("wa_campaign_details")),
        messages.message_funnel(chats), messages.room_reply_counts(chats),
    )


def viewer_message_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per viewer and campaign, message totals over the users the viewer sees."""
    _, t = _tables(spark, source_dir)
    d = _dims_for_view(spark, source_dir)
    view = silver.dim_user_view(d["roles"], d["users"], d["companies"], d["campaigns"])
    chats = t("wa_chats")
    return messages.viewer_message_totals(
        view, d["campaigns"], messages.message_funnel(chats), messages.room_reply_counts(chats)
    )


def latest_agent_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current status of each agent in each campaign flow."""
    _, t = _tables(spark, source_dir)
    return assignments.latest_agent_status(t("campaign_flow_agents"))


def chat_room_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per chat room: counts by direction, first and last send, replied or not."""
    _, t = _tables(spark, source_dir)
    return messages.chat_room_summary(t("wa_chats"))


def orphan_chat_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active messages whose room or sending user cannot be found."""
    _, t = _tables(spark, source_dir)
    return messages.orphan_chat_messages(t("wa_chats"), t("wa_chat_rooms"), t("users"))


def duplicate_wa_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider message ids stored on more than one message row."""
    _, t = _tables(spark, source_dir)
    return messages.duplicate_wa_messages(t("wa_chats"))


def message_timestamp_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active messages whose send, delivery and read times contradict each other."""
    _, t = _tables(spark, source_dir)
    return messages.message_timestamp_anomalies(t("wa_chats"))


def agent_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outbound messages sent, delivered and read, and rooms reached, per agent and day."""
    _, t = _tables(spark, source_dir)
    return messages.agent_daily_activity(t("wa_chats"))


def campaign_window_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outbound messages sent outside their campaign's daily hours, per campaign and agent."""
    _, t = _tables(spark, source_dir)
    return messages.campaign_window_compliance(t("wa_chats"), t("wa_campaign_details"), t("campaigns"))


def account_chat_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open rooms per messaging account and day, against the account's active chat limit."""
    _, t = _tables(spark, source_dir)
    return waiting.account_chat_load(t("wa_chat_rooms"), t("wa_accounts"))


def debtor_reply_waits(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long debtors who wrote had to wait for an answer, and who still waits."""
    _, t = _tables(spark, source_dir)
    return waiting.debtor_reply_waits(t("wa_chats"))


def reporting_tree_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Message totals of each manager's whole team, through all levels of the reporting line."""
    _, t = _tables(spark, source_dir)
    return reporting_line.reporting_tree_totals(t("companies_users_managers"), messages.message_funnel(t("wa_chats")))


def account_limit_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods in which an account had more chats open than its limit, with the agents who opened them."""
    _, t = _tables(spark, source_dir)
    return breaches.account_limit_breaches(t("wa_chat_rooms"), t("wa_accounts"))


def template_replies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages sent with each template and how many drew a reply within a day."""
    _, t = _tables(spark, source_dir)
    return templates.template_replies(t("wa_chats"), t("wa_campaign_details"))


def debtor_reach_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Different debtors each campaign channel reached per week, month and quarter, from the stored daily summaries."""
    store, t = warehouse_for(spark, source_dir), _tables(spark, source_dir)[1]
    reach.store_daily_reach(store, t("wa_chats"), t("wa_chat_rooms"))
    return reach.reach_by_period(store.read_partitioned(*reach.DAILY_REACH))
