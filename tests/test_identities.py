"""Debtor identities against the reference SQL, and visibility recorded over time."""

from __future__ import annotations

import random
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from arrears import jobs
from arrears.plans.history import message_viewers, record_viewers
from arrears.plans import identities
from arrears.plans.identities import debtor_identities
from arrears.plans.sql import reference_sql
from arrears.session import fresh_folder
from arrears.sinks.table_store import TableStore
from arrears.sources.database import DataFrameSource

from .conftest import assert_same_bag, data_root

SCHEMA = "id long, phone_number string, loan_id string"


def people():
    """Invented customers: a long chain of shared loans and phones, one phone shared by many, and odd values."""
    chain = [(k, f"0811{k // 2:04d}", f"L{(k + 1) // 2}") for k in range(100, 180)]
    random.Random(1).shuffle(chain)
    shared = [(k, "+62 (899) 1-2-3" if k % 2 else "08991 23", f"own {k}") for k in range(200, 260)]
    return chain + shared + [(1, None, None), (2, "", ""), (3, "n/a", None), (4, "62", "x"), (5, "0", "X"), (6, None, "x")]


def test_identities_equal_a_search_from_every_record(spark):
    df = spark.createDataFrame(people(), SCHEMA).repartition(4)
    con = duckdb.connect()
    con.execute("CREATE TABLE customers (id BIGINT, phone_number VARCHAR, loan_id VARCHAR)")
    con.executemany("INSERT INTO customers VALUES (?, ?, ?)", people())
    got = debtor_identities(df)
    assert_same_bag(got, con, reference_sql("debtor_identities"))
    sizes = {r.identity_id: r.customers for r in got.collect()}
    assert (sizes[100], sizes[200], sizes[1], sizes[4]) == (80, 60, 1, 3)
    assert debtor_identities(df.limit(0)).collect() == []


@pytest.fixture
def tables(spark):
    source = jobs.operational_source(spark, str(data_root() / "sf0.001"))
    names = ["users", "users_roles", "roles", "companies", "companies_users_managers", "campaigns", "wa_campaign_details", "wa_chats"]
    return {t: source.table(t) for t in names}


def test_later_moments_leave_earlier_viewers_alone(spark, tables):
    store = TableStore(spark, fresh_folder(spark, "viewers"))
    spring, summer = datetime(2026, 3, 1), datetime(2026, 6, 1)
    record_viewers(DataFrameSource(tables), store, spring)
    chats = tables["wa_chats"]
    before = {r.id: r for r in message_viewers(chats, store, [spring]).collect()}
    # By summer every grant is withdrawn, so nobody sees anything.
    gone = tables["users_roles"].withColumn("is_active", F.lit(0))
    record_viewers(DataFrameSource(tables | {"users_roles": gone}), store, summer)
    record_viewers(DataFrameSource(tables | {"users_roles": gone}), store, spring)
    after = {r.id: r for r in message_viewers(chats, store, [spring, summer]).collect()}
    assert set(before) == set(after) and any(r.viewer_ids for r in before.values())
    for k, row in after.items():
        if row.sent_timestamp < summer:
            assert row == before[k]
        else:
            assert (row.snapshot_at, row.viewer_ids) == (summer, [])
    assert all(r.snapshot_at is None and r.viewer_ids == [] for r in after.values() if r.sent_timestamp < spring)


def test_settled_groups_take_no_part_in_later_rounds(spark, monkeypatch):
    sizes, stored = [], identities._stored

    def counted(df, purpose):
        out = stored(df, purpose)
        if purpose == "keys":
            sizes.append(out.count())
        return out

    monkeypatch.setattr(identities, "_stored", counted)
    pairs = spark.range(100).selectExpr("id AS node", "id div 2 AS key")
    assert sorted(map(tuple, identities.connected(pairs).collect())) == [(i, i - i % 2) for i in range(100)]
    assert sizes == [50, 0]
