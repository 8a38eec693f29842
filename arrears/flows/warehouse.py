"""Warehouse refresh and agent-status refresh.

``refresh_warehouse`` snapshots the operational tables into bronze, builds
the silver tables from the stored bronze copies (``dim_user_view`` last, as it
reads the other dimensions), then the gold marts from stored silver. Every
table is replaced whole through the table store, so a failure leaves each
table at its previous or its new content, and rerunning completes the job.

``refresh_agent_status`` is the frequent job: it re-snapshots the flow agents
and rebuilds the agent status mart against the dimensions the last warehouse
refresh stored.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.plans import gold, silver
from arrears.schemas import WAREHOUSE_SNAPSHOTS
from arrears.sinks.table_store import TableStore
from arrears.sources.database import OperationalSource, snapshot


def publish(store: TableStore, layer: str, table: str, df: DataFrame) -> DataFrame:
    """Replace ``layer.table`` with ``df`` and return the stored rows.

    Per-viewer tables are sorted by viewer inside each file, so readers filtering
    on one viewer skip row groups by their min/max statistics. A few rows of staff
    and campaigns give very many rows per viewer, so these are first dealt to tasks
    by their own size; a task would otherwise sort all that its small input gave.
    """
    if "user_view_as_id" in df.columns:
        df = df.hint("rebalance", "user_view_as_id").sortWithinPartitions("user_view_as_id")
    return store.read_version(store.replace(layer, table, df))


def snapshot_to_bronze(source: OperationalSource, store: TableStore, table: str) -> DataFrame:
    """Copy one operational table into ``bronze.<table>``."""
    if not table:
        raise ValueError("a table name is required")
    return publish(store, "bronze", table, snapshot(source, table))


Getter = Callable[[str], DataFrame]


def _silver_builders(b: Getter, s: Getter) -> dict[str, Callable[[], DataFrame]]:
    """Silver definitions over a bronze getter ``b`` and a silver getter ``s``."""
    return {
        "dim_users": lambda: silver.dim_users(b("users")),
        "dim_companies": lambda: silver.dim_companies(b("companies")),
        "dim_roles": lambda: silver.dim_roles(b("users_roles"), b("roles"), b("companies"),
                                              b("companies_users_managers")),
        "dim_campaigns": lambda: silver.dim_campaigns(b("campaigns"), b("wa_campaign_details")),
        "dim_customers": lambda: silver.dim_customers(b("campaign_customers"), b("customers")),
        "dim_waba_chat": lambda: silver.dim_waba_chat(b("wa_chats"), b("users"), b("wa_chat_rooms")),
        "dim_wa_accounts": lambda: silver.dim_wa_accounts(b("wa_accounts")),
        "dim_wa_templates": lambda: silver.dim_wa_templates(b("wa_templates")),
        "fact_agent_assignments": lambda: silver.fact_agent_assignments(
            b("campaign_flow_agents"), b("campaign_flow_customers"), b("campaign_flows"), b("campaigns")),
        "dim_user_view": lambda: silver.dim_user_view(s("dim_roles"), s("dim_users"), s("dim_companies"),
                                                      s("dim_campaigns")),
    }


def _gold_builders(b: Getter, s: Getter) -> dict[str, Callable[[], DataFrame]]:
    """Gold definitions over a bronze getter ``b`` and a silver getter ``s``."""
    return {
        "mv_campaign_overview": lambda: gold.mv_campaign_overview(
            s("dim_user_view"), s("fact_agent_assignments"), s("dim_customers")),
        "mv_waba_chat": lambda: gold.mv_waba_chat(s("dim_user_view"), s("dim_campaigns"), s("dim_waba_chat")),
        "mv_wa_accounts": lambda: gold.mv_wa_accounts(s("dim_user_view"), s("dim_wa_accounts")),
        "mv_wa_templates": lambda: gold.mv_wa_templates(s("dim_user_view"), s("dim_wa_templates")),
        "mv_agent_status": lambda: gold.mv_agent_status(
            s("dim_user_view"), b("campaign_flows"), b("campaign_flow_agents")),
    }


def _stored(store: TableStore) -> tuple[Getter, Getter]:
    return (lambda t: store.read("bronze", t)), (lambda t: store.read("silver", t))


def compute(source: OperationalSource, table: str) -> DataFrame:
    """Any silver or gold table computed straight from the operational source,
    without storing the layers in between (one Spark plan)."""

    def b(t: str) -> DataFrame:
        return snapshot(source, t)

    def s(t: str) -> DataFrame:
        return _silver_builders(b, s)[t]()

    if table in _silver_builders(b, s):
        return s(table)
    return _gold_builders(b, s)[table]()


def compute_mart(source: OperationalSource, store: TableStore, table: str) -> DataFrame:
    """A gold mart computed from the operational source, with each silver table it
    reads stored once instead of being worked out again at every use."""
    inputs: dict[str, DataFrame] = {}

    def b(t: str) -> DataFrame:
        return snapshot(source, t)

    def s(t: str) -> DataFrame:
        return inputs.setdefault(t, compute(source, t))

    _gold_builders(b, s)[table]()  # names the inputs; nothing runs yet
    writes = [("silver", t, partial(publish, store, "silver", t, df)) for t, df in inputs.items()]
    stored = {t: df for _, t, df in write_concurrently(writes, len(writes))}
    return _gold_builders(b, stored.__getitem__)[table]()


# Silver tables in write order: dim_user_view reads the other dimensions.
SILVER_TABLES = [
    "dim_users", "dim_companies", "dim_roles", "dim_campaigns", "dim_customers", "dim_waba_chat",
    "dim_wa_accounts", "dim_wa_templates", "fact_agent_assignments", "dim_user_view",
]
GOLD_TABLES = ["mv_campaign_overview", "mv_waba_chat", "mv_wa_accounts", "mv_wa_templates"]

def build_silver(store: TableStore, table: str) -> DataFrame:
    """Write one silver table from the stored bronze (and silver) tables."""
    return publish(store, "silver", table, _silver_builders(*_stored(store))[table]())


def build_gold(store: TableStore, table: str) -> DataFrame:
    """Write one gold mart from the stored silver tables."""
    return publish(store, "gold", table, _gold_builders(*_stored(store))[table]())


def write_concurrently(jobs: list[tuple[str, str, Callable[[], DataFrame]]], parallel: int) -> list[tuple[str, str, DataFrame]]:
    """Run independent table writes as concurrent Spark jobs; results keep the
    given order. A failure is raised after the other writes have finished, so
    every table is left at its previous or its new version."""
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [(layer, table, pool.submit(write)) for layer, table, write in jobs]
        return [(layer, table, future.result()) for layer, table, future in futures]


def refresh_warehouse(spark: SparkSession, source: OperationalSource, store: TableStore,
                      parallel: int = 8) -> DataFrame:
    """Full rebuild: 16 snapshots, 10 silver tables, 4 gold marts.

    Within a layer the writes are independent and run as ``parallel``
    concurrent Spark jobs, so small tables do not leave the cluster idle; the
    layers run in order, and ``dim_user_view`` after the other silver tables.
    The flow agents snapshot belongs to the agent-status job; it is taken here
    only when the warehouse has none yet. Returns one row per written table
    with its row count.
    """
    snapshots = [("bronze", t, partial(snapshot_to_bronze, source, store, t)) for t in WAREHOUSE_SNAPSHOTS]
    if not store.exists("bronze", "campaign_flow_agents"):
        snapshots.append(("bronze", "campaign_flow_agents",
                          partial(snapshot_to_bronze, source, store, "campaign_flow_agents")))
    written = [w for w in write_concurrently(snapshots, parallel) if w[1] in WAREHOUSE_SNAPSHOTS]
    first_silver = [("silver", t, partial(build_silver, store, t)) for t in SILVER_TABLES if t != "dim_user_view"]
    written += write_concurrently(first_silver, parallel)
    written += [("silver", "dim_user_view", build_silver(store, "dim_user_view"))]
    written += write_concurrently([("gold", t, partial(build_gold, store, t)) for t in GOLD_TABLES], parallel)
    # One plan over the versions just written; Parquet answers each count from
    # file footers.
    counts = [
        df.groupBy().count().select(
            F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), F.col("count").alias("row_count")
        )
        for layer, t, df in written
    ]
    return reduce(DataFrame.unionByName, counts)


def refresh_agent_status(source: OperationalSource, store: TableStore) -> DataFrame:
    """Re-snapshot the flow agents, then rebuild ``gold.mv_agent_status``
    against the stored visibility table and flow snapshot."""
    snapshot_to_bronze(source, store, "campaign_flow_agents")
    return build_gold(store, "mv_agent_status")
