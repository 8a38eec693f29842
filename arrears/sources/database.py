"""Operational tables as DataFrames: from JDBC, from Parquet exports, or from
DataFrames already in hand. Snapshots select the audit envelope and a fixed
column list, so only those columns are read (the projection reaches the scan)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.schemas import AUDIT_COLUMNS, SNAPSHOT_COLUMNS


class OperationalSource:
    """Where the operational tables come from. ``table(name)`` returns a DataFrame."""

    def table(self, name: str) -> DataFrame:
        raise NotImplementedError

    def has(self, name: str) -> bool:
        try:
            self.table(name)
            return True
        except Exception:
            return False


class ParquetSource(OperationalSource):
    """Operational tables exported as ``{root}/{name}.parquet`` (file or folder).

    ``names`` maps an operational table name to the exported name when they
    differ, for example ``{"roles": "company_roles"}``.
    """

    def __init__(self, spark: SparkSession, root: str, names: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.names = dict(names or {})

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{self.names.get(name, name)}.parquet")


class JdbcSource(OperationalSource):
    """Operational tables read over JDBC, split into ``partitions`` id ranges.

    The id bounds come from one small aggregate query per table, so each
    executor reads its own id range and the database never streams a whole
    table through a single connection.
    """

    def __init__(self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None,
                 partitions: int = 64, names: Mapping[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.partitions = partitions
        self.names = dict(names or {})

    def table(self, name: str) -> DataFrame:
        physical = self.names.get(name, name)
        bounds = self.spark.read.jdbc(
            self.url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {physical}) b",
            properties=self.properties,
        ).first()
        if bounds is None or bounds["lo"] is None:
            return self.spark.read.jdbc(self.url, physical, properties=self.properties)
        return self.spark.read.jdbc(
            self.url, physical, column="id",
            lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
            numPartitions=self.partitions, properties=self.properties,
        )


class DataFrameSource(OperationalSource):
    """Operational tables given as DataFrames, keyed by operational name."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self.tables = dict(tables)

    def table(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise KeyError(f"operational table {name!r} is not available")
        return self.tables[name]

    def has(self, name: str) -> bool:
        return name in self.tables


def snapshot(source: OperationalSource, source_table: str, columns: list[str] | None = None) -> DataFrame:
    """All rows of an operational table: audit envelope, then its business columns.

    Nothing is filtered, deduplicated or retyped. An empty table name is an
    error rather than a silent no-op.
    """
    if not source_table:
        raise ValueError("a source table name is required for a snapshot")
    if columns is None:
        if source_table not in SNAPSHOT_COLUMNS:
            raise KeyError(f"no snapshot column list for {source_table!r}")
        columns = SNAPSHOT_COLUMNS[source_table]
    return source.table(source_table).select(*[F.col(c) for c in AUDIT_COLUMNS + list(columns)])
