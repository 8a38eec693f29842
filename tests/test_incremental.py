"""A warehouse refreshed from changes equals one built anew, also after a run that stopped midway."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arrears import jobs
from arrears.flows.incremental import TABLES, ChatWarehouse
from arrears.flows.warehouse import compute
from arrears.session import fresh_folder
from arrears.sinks.table_store import TableStore
from arrears.sources.database import DataFrameSource

from .conftest import bag, data_root

DAY = "TIMESTAMP_NTZ '2027-01-01 00:00:00'"


@pytest.fixture(scope="module")
def given(spark):
    source = jobs.operational_source(spark, str(data_root() / "sf0.001"))
    return {t: source.table(t) for t in TABLES}


def changed(given):
    """The tables a day later: one company is gone, a user renamed, a message read, and messages and grants are new."""
    now = dict(given)

    def touch(table, where, **columns):
        hit = F.expr(where)
        now[table] = now[table].withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in (columns | {"updated_at": F.expr(DAY)}).items()})

    touch("companies", "id = 3", is_active=F.lit(0))
    touch("users", "id = 5", full_name=F.lit("New Name"))
    touch("wa_chats", "id % 97 = 0", wa_campaign_detail_id=F.lit(1), user_id=F.lit(4))
    for table, rows in (("wa_chats", "id % 50 = 1"), ("users_roles", "id % 10 = 1")):
        fresh = now[table].where(rows).withColumns({"id": F.col("id") + 10_000_000, "created_at": F.expr(DAY)})
        now[table] = now[table].unionByName(fresh)
    return now


def same(warehouse, tables):
    want = bag(compute(DataFrameSource(tables), "mv_waba_chat").collect())
    return bag(warehouse.chat_mart().collect()) == want and all(
        bag(warehouse.snapshot(t).select("id", "updated_at").collect()) == bag(tables[t].select("id", "updated_at").collect()) for t in ("wa_chats", "users")
    )


def broken(rows):
    """Made up for the test: a table whose rows fail as soon as they are read."""
    return rows.withColumn("created_at", F.when(F.rand() < 2, F.raise_error(F.lit("source went away"))).cast("timestamp_ntz"))


def test_refresh_equals_a_full_build(spark, given):
    warehouse = ChatWarehouse(spark, TableStore(spark, fresh_folder(spark, "incremental")))
    with pytest.raises(ValueError):
        warehouse.refresh(DataFrameSource(given))
    warehouse.rebuild(DataFrameSource(given))
    assert same(warehouse, given)
    assert warehouse.refresh(DataFrameSource(given)) == 0 and same(warehouse, given)

    now = changed(given)
    with pytest.raises(Exception, match="source went away"):
        warehouse.refresh(DataFrameSource(now | {"wa_chats": broken(now["wa_chats"])}))
    assert same(warehouse, given)
    assert 0 < warehouse.refresh(DataFrameSource(now)) < sum(df.count() for df in now.values()) / 10
    assert same(warehouse, now)
    assert warehouse.refresh(DataFrameSource(now)) == 0 and same(warehouse, now)


def test_untouched_companies_are_not_rewritten(spark, given):
    warehouse = ChatWarehouse(spark, TableStore(spark, fresh_folder(spark, "incremental")))
    warehouse.rebuild(DataFrameSource(given))
    renamed = given["companies"].withColumns({"name": F.when(F.col("id") == 2, "Renamed").otherwise(F.col("name")), "updated_at": F.when(F.col("id") == 2, F.expr(DAY)).otherwise(F.col("updated_at"))})
    assert warehouse.refresh(DataFrameSource(given | {"companies": renamed})) == 1
    generation, run = warehouse._last_run()
    written = warehouse._log("gold", "mv_waba_chat", generation, run).where(F.col("run") == run)
    assert {r.company_id for r in written.select("company_id").distinct().collect()} <= {2}
    assert same(warehouse, given | {"companies": renamed})
