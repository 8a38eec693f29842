"""The chat warehouse kept current from changed source rows alone.

``rebuild`` copies the source once. Every later ``refresh`` takes over only rows
that are new, arrived late or changed, and works out chat totals anew only for
the companies they touch. All tables are logs: a run adds its rows under its own
number and never rewrites earlier ones, and readers take the newest rows per key.

A run counts once its line in ``ops.chat_runs`` is written. One that stopped
before is repeated under the same number, where batches already stored are kept,
so its changes are compared with the state before it, however far it had come.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.flows.warehouse import write_concurrently
from arrears.operators.joins import active
from arrears.plans import gold, silver
from arrears.sinks.table_store import TableStore
from arrears.sources.database import OperationalSource, snapshot

TABLES = [
    "users", "users_roles", "roles", "companies", "companies_users_managers", "campaigns",
    "wa_campaign_details", "wa_chats", "wa_chat_rooms",
]

#: Rows may reach the source this long after their created_at.
LATE = "INTERVAL 3 DAYS"

VIEW = "mv_waba_chat"


def newest(log: DataFrame, touched: DataFrame, key: str) -> DataFrame:
    """Rows of ``log`` from the last run that touched their key, or from the rebuild where none did.

    ``touched`` holds (key, run) of all runs since the rebuild. It is small, so
    the optimizer can send it to the log instead of moving the log.
    """
    last = touched.groupBy(F.col(key).alias("last_key")).agg(F.max("run").alias("last_run"))
    joined = log.join(last, F.col(key) == F.col("last_key"), "left")
    return joined.where("run = coalesce(last_run, 0)").drop("last_key", "last_run", "run")


class ChatWarehouse:
    """Snapshots, dimensions and the chat mart of one warehouse namespace."""

    def __init__(self, spark: SparkSession, store: TableStore):
        self.spark = spark
        self.store = store

    # ------------------------------------------------------------------- runs
    def _last_run(self) -> tuple[str, int] | None:
        """Generation (one per rebuild) and number of the last finished run."""
        if not self.store.exists("ops", "chat_runs"):
            return None
        row = self.store.read("ops", "chat_runs").orderBy(F.desc("generation"), F.desc("run")).first()
        return row["generation"], row["run"]

    def _add(self, layer: str, table: str, generation: str, run: int, rows: DataFrame) -> DataFrame:
        self.store.append(layer, f"{table}_{generation}", rows.withColumn("run", F.lit(run)), f"{run:06d}")
        return self._log(layer, table, generation, run).where(F.col("run") == run)

    def _log(self, layer: str, table: str, generation: str, run: int) -> DataFrame:
        """Rows of the finished runs up to ``run``."""
        return self.store.read(layer, f"{table}_{generation}").where(F.col("run") <= run)

    def _finish(self, generation: str, run: int, marks: DataFrame) -> None:
        line = marks.select(F.lit(generation).alias("generation"), F.lit(run).alias("run"), "*")
        self.store.append("ops", "chat_runs", line.coalesce(1), f"{generation}-{run:06d}")

    # -------------------------------------------------------------- snapshots
    def _snapshot(self, table: str, generation: str, run: int) -> DataFrame:
        log = self._log("bronze", table, generation, run)
        return newest(log, log.where("run > 0").select("id", "run"), "id")

    def snapshot(self, table: str) -> DataFrame:
        """A source table as of the last finished run, repeated rows included."""
        return self._snapshot(table, *self._last_run())

    def _changes(self, source: OperationalSource, table: str, generation: str, run: int, mark) -> DataFrame:
        """Source rows whose id is new or whose content differs from the stored one.

        The filter on times reaches the source, so only the late window and what
        came after the last run is read. Rows without a creation time could be new
        at any moment and are always compared.
        """
        rows = snapshot(source, table)
        if mark is not None:
            at = F.lit(mark)
            rows = rows.where((F.col("created_at") >= at - F.expr(LATE)) | (F.col("updated_at") >= at) | F.col("created_at").isNull())
        stored = self._snapshot(table, generation, run - 1)

        def content(df: DataFrame, name: str) -> DataFrame:
            # Rows with one id are copies of each other, so their number and one hash tell all.
            return df.groupBy("id").agg(F.struct(F.count("*"), F.max(F.xxhash64(*df.columns))).alias(name))

        now = content(rows, "now")
        known = content(stored.join(now.select("id"), "id", "left_semi"), "known")
        differ = now.join(known, "id", "left").where("known is null or now <> known").select("id")
        return rows.join(differ, "id", "left_semi")

    # ---------------------------------------------------------------- marts
    def _dimensions(self, read) -> dict[str, DataFrame]:
        return {
            "dim_users": silver.dim_users(read("users")),
            "dim_companies": silver.dim_companies(read("companies")),
            "dim_roles": silver.dim_roles(read("users_roles"), read("roles"), read("companies"), read("companies_users_managers")),
            "dim_campaigns": silver.dim_campaigns(read("campaigns"), read("wa_campaign_details")),
        }

    def _build(self, generation: str, run: int, companies: DataFrame | None) -> None:
        """Dimensions of staff size anew, and the mart's rows of ``companies`` (all where None)."""
        dims = self._dimensions(lambda t: self._snapshot(t, generation, run))
        stored = {t: self.store.read_version(self.store.replace("silver", t, df)) for t, df in dims.items()}
        campaigns, chats = stored["dim_campaigns"], active(self._snapshot("wa_chats", generation, run))
        if companies is not None:
            campaigns = campaigns.join(companies, "company_id", "left_semi")
            chats = self._with_roommates(chats, campaigns.select(F.col("details_id").alias("wa_campaign_detail_id")))
        view = silver.dim_user_view(stored["dim_roles"], stored["dim_users"], stored["dim_companies"], campaigns)
        self._add("gold", VIEW, generation, run, gold.mv_waba_chat(view, campaigns, chats).sortWithinPartitions("company_id"))

    @staticmethod
    def _with_roommates(chats: DataFrame, details: DataFrame) -> DataFrame:
        """All messages of the rooms in which a message belongs to one of ``details``.

        Replies are credited to the largest detail and user of their room, so whole
        rooms are needed. Messages without a room count as one room.
        """
        rooms = chats.join(details, "wa_campaign_detail_id", "left_semi").select(F.col("wa_chat_room_id").alias("r")).distinct()
        return chats.join(rooms, chats["wa_chat_room_id"].eqNullSafe(rooms["r"]), "left_semi")

    def _touched(self, changes: dict[str, DataFrame], generation: str, run: int) -> DataFrame:
        """Companies whose mart rows the changes may alter, by their state before and after the run."""

        def versions(table: str, rows: DataFrame | None = None) -> DataFrame:
            """Changed rows of a table as they are and as they were."""
            ids = changes[table].select("id").distinct()
            return changes[table].drop("run").unionByName(self._snapshot(table, generation, run - 1).join(ids, "id", "left_semi"))

        def both(table: str) -> DataFrame:
            return self._snapshot(table, generation, run - 1).unionByName(changes[table].drop("run"))

        people = versions("users").select(F.col("id").alias("user_id")).distinct()
        links = both("companies_users_managers")
        staff = both("users_roles").select("company_id", "user_id").unionByName(links.select("company_id", F.col("manager_id").alias("user_id")))
        # A changed message alters its own detail's funnel and the replies credited to its room.
        messages, every = versions("wa_chats"), both("wa_chats")
        rooms = messages.select(F.col("wa_chat_room_id").alias("r")).distinct()
        near = every.join(rooms, every["wa_chat_room_id"].eqNullSafe(rooms["r"]), "left_semi")
        details = messages.unionByName(near).select(F.col("wa_campaign_detail_id").alias("id")).distinct()
        moved = both("wa_campaign_details").join(details, "id", "left_semi").unionByName(versions("wa_campaign_details"))
        campaigns = moved.select(F.col("campaign_id").alias("id")).distinct()
        found = [
            staff.join(people, "user_id", "left_semi"),
            versions("users_roles"),
            versions("roles"),
            versions("companies").select(F.col("id").alias("company_id")),
            versions("companies_users_managers"),
            versions("campaigns"),
            both("campaigns").join(campaigns, "id", "left_semi"),
        ]
        out = found[0].select("company_id")
        for df in found[1:]:
            out = out.unionByName(df.select("company_id"))
        return out.where("company_id IS NOT NULL").distinct()

    # ------------------------------------------------------------------ entry
    @staticmethod
    def _mark(table: str, rows: DataFrame) -> DataFrame:
        return rows.agg(F.max(F.greatest("created_at", "updated_at")).alias("mark")).select(F.lit(table).alias("table_name"), "mark")

    def rebuild(self, source: OperationalSource) -> None:
        """Copy every table and build everything from the copies; later refreshes start from here."""
        generation = f"g{time.time_ns():020d}"
        jobs = [("bronze", t, lambda t=t: self._add("bronze", t, generation, 0, snapshot(source, t))) for t in TABLES]
        copies = write_concurrently(jobs, len(jobs))
        self._build(generation, 0, None)
        self._finish(generation, 0, self._marks([(t, df) for _, t, df in copies]))

    def _marks(self, tables: list[tuple[str, DataFrame]]) -> DataFrame:
        out = self._mark(*tables[0])
        for t, df in tables[1:]:
            out = out.unionByName(self._mark(t, df))
        return out

    def refresh(self, source: OperationalSource) -> int:
        """Take over what changed since the last finished run; returns the number of changed rows.

        Without changes the run is noted, and every table reads as before.
        """
        last = self._last_run()
        if last is None:
            raise ValueError("the warehouse has no finished rebuild to start from")
        generation, run = last[0], last[1] + 1
        runs = self.store.read("ops", "chat_runs").where(F.col("generation") == generation)
        marks = {r["table_name"]: r["mark"] for r in runs.groupBy("table_name").agg(F.max("mark").alias("mark")).collect()}
        jobs = [
            ("bronze", t, lambda t=t: self._add("bronze", t, generation, run, self._changes(source, t, generation, run, marks[t])))
            for t in TABLES
        ]
        changes = {t: df for _, t, df in write_concurrently(jobs, len(jobs))}
        changed = sum(df.count() for df in changes.values())
        touched = self._touched(changes, generation, run) if changed else self.spark.createDataFrame([], "company_id long")
        touched = self._add("ops", "touched_companies", generation, run, touched)
        if changed:
            self._build(generation, run, touched.select("company_id"))
        self._finish(generation, run, self._marks(list(changes.items())))
        return changed

    def chat_mart(self) -> DataFrame:
        """``mv_waba_chat`` as of the last finished run."""
        generation, run = self._last_run()
        log = self._log("gold", VIEW, generation, run)
        if run == 0:
            return log.drop("run")
        return newest(log, self._log("ops", "touched_companies", generation, run), "company_id")
