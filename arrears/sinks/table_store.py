"""Warehouse namespace of Parquet tables: ``{root}/{layer}/{table}``.

Three write styles cover every table the jobs produce:

* ``replace`` swaps a whole table. The rows go to a new version folder and
  become visible only once a commit marker is written, so a failed write
  leaves the previous version readable and a rerun simply writes again.
* ``append`` adds one batch, keyed by a batch id. Each attempt writes a fresh
  folder that counts once committed, and a committed batch id is never written
  again, which makes a retried append idempotent.
* ``replace_partitions`` rewrites only the partitions (for example the files
  of a call report) that a batch touches. The batch is staged first and kept
  until the rewrite succeeded, so an interrupted rewrite can be reapplied.

Commit markers of one area lie together in its ``_commits`` folder, named like the
folders they commit, so that one listing finds them however many there are.

Old versions are kept (like the history of a table format); nothing written
by an earlier run is deleted.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from arrears.sinks.fs import HadoopFS

COMMITS = "_commits"
APPLIED = "_applied"


def _version_name() -> str:
    # Sortable by time first; the suffix keeps concurrent names distinct.
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Tables of one warehouse namespace under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        if not root:
            raise ValueError("a warehouse root folder is required")
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = HadoopFS(spark)

    # ------------------------------------------------------------------ paths
    def location(self, layer: str, table: str) -> str:
        if not layer or not table:
            raise ValueError(f"missing layer or table name: {layer!r}, {table!r}")
        return f"{self.root}/{layer}/{table}"

    def _mark(self, folder: str, marks: str, text: str = "") -> None:
        area, name = folder.rsplit("/", 1)
        self.fs.write_text(f"{area}/{marks}/{name}", text)

    def _committed(self, area: str) -> list[str]:
        """Names of the committed folders below ``area``, in order."""
        return self.fs.list_names(f"{area}/{COMMITS}")

    def _latest_committed(self, area: str) -> str | None:
        return max(self._committed(area), default=None)

    def _schema_of(self, folder: str) -> T.StructType:
        area, name = folder.rsplit("/", 1)
        return T.StructType.fromJson(json.loads(self.fs.read_text(f"{area}/{COMMITS}/{name}")))

    def _read_folders(self, folders: list[str], schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)

    # ---------------------------------------------------------- whole tables
    def exists(self, layer: str, table: str) -> bool:
        loc = self.location(layer, table)
        return self._latest_committed(f"{loc}/versions") is not None \
            or self._latest_committed(f"{loc}/batches") is not None \
            or self.has_partitioned(layer, table)

    def replace(self, layer: str, table: str, df: DataFrame) -> str:
        """Write ``df`` as the new content of the table; returns the version folder."""
        folder = f"{self.location(layer, table)}/versions/{_version_name()}"
        df.write.mode("errorifexists").parquet(folder)
        self._mark(folder, COMMITS, df.schema.json())
        return folder

    def read_version(self, folder: str) -> DataFrame:
        """Rows of one committed version folder returned by ``replace``."""
        return self._read_folders([folder], self._schema_of(folder))

    def current_version(self, layer: str, table: str) -> str | None:
        return self._latest_committed(f"{self.location(layer, table)}/versions")

    def read(self, layer: str, table: str) -> DataFrame:
        """Latest committed content of a table written by ``replace`` or ``append``."""
        loc = self.location(layer, table)
        latest = self._latest_committed(f"{loc}/versions")
        if latest is not None:
            folder = f"{loc}/versions/{latest}"
            return self._read_folders([folder], self._schema_of(folder))
        batches = self._committed_batches(f"{loc}/batches")
        if batches:
            folders = [f"{loc}/batches/{b}" for b in batches]
            return self._read_folders(folders, self._schema_of(folders[-1]))
        if self.has_partitioned(layer, table):
            return self.read_partitioned(layer, table)
        raise FileNotFoundError(f"table {layer}.{table} has no committed content under {loc}")

    # -------------------------------------------------------------- appends
    def append(self, layer: str, table: str, df: DataFrame, batch_id: str) -> str:
        """Add ``df`` as batch ``batch_id``, once.

        Each attempt writes a fresh folder that counts only once its commit
        marker exists; a batch id already committed is not written again, and
        an attempt that died before committing is ignored, never deleted.
        """
        if not batch_id or "/" in batch_id or "~" in batch_id:
            raise ValueError(f"invalid batch id {batch_id!r}")
        existing = self._batch_folder(layer, table, batch_id)
        if existing is not None:
            return existing
        folder = f"{self.location(layer, table)}/batches/batch={batch_id}~{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(folder)
        self._mark(folder, COMMITS, df.schema.json())
        return folder

    def _batch_folder(self, layer: str, table: str, batch_id: str, area: str = "batches") -> str | None:
        """The committed attempt folder of a batch, if any (the first by name)."""
        base = f"{self.location(layer, table)}/{area}"
        prefix = f"batch={batch_id}~" if area == "batches" else f"{batch_id}~"
        return next((f"{base}/{name}" for name in self._committed(base) if name.startswith(prefix)), None)

    def _committed_batches(self, base: str, prefix: str = "") -> list[str]:
        """One committed attempt folder per batch id, in batch order."""
        chosen: dict[str, str] = {}
        for name in self._committed(base):
            batch = name.split("~", 1)[0]
            if batch.startswith(prefix) and batch not in chosen:
                chosen[batch] = name
        return [chosen[b] for b in sorted(chosen)]

    def has_batch(self, layer: str, table: str, batch_id: str) -> bool:
        """Whether batch ``batch_id`` of an appended table is committed."""
        return self._batch_folder(layer, table, batch_id) is not None

    def batch_ids(self, layer: str, table: str) -> list[str]:
        """Ids of an appended table's committed batches, in order."""
        names = self._committed_batches(f"{self.location(layer, table)}/batches")
        return [n.split("~", 1)[0].removeprefix("batch=") for n in names]

    def read_batches(self, layer: str, table: str, first: str) -> DataFrame:
        """Rows of an appended table's batches from id ``first`` on."""
        base = f"{self.location(layer, table)}/batches"
        folders = [f"{base}/{n}" for n in self._committed_batches(base) if n.split("~", 1)[0] >= f"batch={first}"]
        return self._read_folders(folders, self._schema_of(folders[-1]))

    def read_or_empty(self, layer: str, table: str, schema: T.StructType) -> DataFrame:
        if self.exists(layer, table):
            return self.read(layer, table).select(*[f.name for f in schema.fields])
        return self.spark.createDataFrame([], schema)

    # --------------------------------------------------- partition rewrites
    def stage(self, layer: str, table: str, df: DataFrame, batch_id: str) -> str:
        """Persist a batch before it is applied; it stays until applied. A
        batch id already staged keeps its first committed content."""
        if not batch_id or "/" in batch_id or "~" in batch_id:
            raise ValueError(f"invalid batch id {batch_id!r}")
        existing = self._batch_folder(layer, table, batch_id, "_staging")
        if existing is not None:
            return existing
        folder = f"{self.location(layer, table)}/_staging/{batch_id}~{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(folder)
        self._mark(folder, COMMITS, df.schema.json())
        return folder

    def is_staged(self, layer: str, table: str, batch_id: str) -> bool:
        """Whether a batch was staged and committed, applied or not."""
        return self._batch_folder(layer, table, batch_id, "_staging") is not None

    def staged_batches(self, layer: str, table: str, pending_only: bool = True) -> list[str]:
        """Ids of committed staged batches (not yet applied ones by default)."""
        base = f"{self.location(layer, table)}/_staging"
        names = self._committed_batches(base)
        if pending_only:
            applied = set(self.fs.list_names(f"{base}/{APPLIED}"))
            names = [n for n in names if n not in applied]
        return [n.split("~", 1)[0] for n in names]

    def _staged_folder(self, layer: str, table: str, batch_id: str) -> str:
        folder = self._batch_folder(layer, table, batch_id, "_staging")
        if folder is None:
            raise FileNotFoundError(f"no staged batch {batch_id!r} for {layer}.{table}")
        return folder

    def read_staged(self, layer: str, table: str, batch_id: str) -> DataFrame:
        folder = self._staged_folder(layer, table, batch_id)
        return self._read_folders([folder], self._schema_of(folder))

    def mark_applied(self, layer: str, table: str, batch_id: str) -> None:
        self._mark(self._staged_folder(layer, table, batch_id), APPLIED)

    def replace_partitions(self, layer: str, table: str, df: DataFrame, key: str) -> None:
        """Overwrite only the ``key`` partitions present in ``df``; others stay.

        The rows are rebalanced on ``key``: adaptive execution groups each key's
        rows into few files but splits a key holding a large share of the rows
        over several tasks, all writing into that key's folder.
        """
        data = f"{self.location(layer, table)}/data"
        (
            df.hint("rebalance", key)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(key)
            .parquet(data)
        )
        self._mark(data, COMMITS, df.schema.json())

    def has_partitioned(self, layer: str, table: str) -> bool:
        return self.fs.exists(f"{self.location(layer, table)}/{COMMITS}/data")

    def read_partitioned(self, layer: str, table: str) -> DataFrame:
        data = f"{self.location(layer, table)}/data"
        schema = self._schema_of(data)
        return self._read_folders([data], schema).select(*[f.name for f in schema.fields])
