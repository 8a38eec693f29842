"""A hand-worked warehouse: one company, four users, two campaigns, a few
debtors and messages, with the results worked out on paper."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from arrears.flows import warehouse
from arrears.plans.sql import reference_sql
from arrears.sources.database import DataFrameSource

from .conftest import bag
from .tables import table

t = dt.datetime(2026, 2, 1, 10, 0, 0)


@pytest.fixture(scope="module")
def hand(spark):
    tables = {
        "companies": table(spark, "companies", [{"id": 1, "name": "Acme"}]),
        "users": table(spark, "users", [
            {"id": 1, "email": "boss@example.com"}, {"id": 2, "email": "a2@example.com"},
            {"id": 3, "email": "a3@example.com"}, {"id": 4, "email": "gone@example.com", "is_active": 0},
        ]),
        "roles": table(spark, "roles", [
            {"id": 10, "company_id": 1, "name": "Supervisor", "is_agent": 0},
            {"id": 11, "company_id": 1, "name": "Agent", "is_agent": 1},
        ]),
        "users_roles": table(spark, "users_roles", [
            {"id": 1, "user_id": 1, "role_id": 10, "company_id": 1, "unique_id": "g1"},
            {"id": 2, "user_id": 2, "role_id": 11, "company_id": 1, "unique_id": "g2"},
            {"id": 3, "user_id": 3, "role_id": 11, "company_id": 1, "unique_id": "g3"},
        ]),
        "companies_users_managers": table(spark, "companies_users_managers", [
            {"id": 1, "company_id": 1, "user_id": 2, "manager_id": 1},
            {"id": 2, "company_id": 1, "user_id": 3, "manager_id": 4},
        ]),
        "campaigns": table(spark, "campaigns", [
            {"id": 100, "company_id": 1, "name": "Q1", "latest_status": "running"},
            {"id": 101, "company_id": 1, "name": "Q2", "latest_status": "draft"},
        ]),
        "wa_campaign_details": table(spark, "wa_campaign_details", [
            {"id": 1000, "campaign_id": 100, "type": "blast"}, {"id": 1001, "campaign_id": 100, "type": "chat"},
        ]),
        "customers": table(spark, "customers", [
            {"id": 500, "company_id": 1, "name": "Debtor A", "loan_amount": Decimal("100.00")},
            {"id": 501, "company_id": 1, "name": "Debtor B", "is_active": 0},
        ]),
        "campaign_customers": table(spark, "campaign_customers", [
            {"id": 1, "campaign_id": 100, "customer_id": 500, "status": "new"},
            {"id": 2, "campaign_id": 100, "customer_id": 501, "status": "new"},
        ]),
        "campaign_flows": table(spark, "campaign_flows", [{"id": 200, "campaign_id": 100, "name": "f", "step": 1}]),
        "campaign_flow_agents": table(spark, "campaign_flow_agents", [
            {"id": 1, "campaign_flow_id": 200, "user_id": 2, "status": "online"},
            {"id": 2, "campaign_flow_id": 200, "user_id": 3, "status": "offline"},
            {"id": 3, "campaign_flow_id": 200, "user_id": 2, "status": "break", "is_active": 0},
        ]),
        "campaign_flow_customers": table(spark, "campaign_flow_customers", [
            {"id": 1, "campaign_flow_id": 200, "customer_id": 500, "user_id": 2, "status": "assigned"},
            {"id": 2, "campaign_flow_id": 200, "customer_id": 501, "user_id": None, "status": "open"},
        ]),
        "wa_accounts": table(spark, "wa_accounts", [{"id": 700, "company_id": 1}]),
        "wa_templates": table(spark, "wa_templates", [{"id": 800, "company_id": 1, "is_active": 0}]),
        "wa_chat_rooms": table(spark, "wa_chat_rooms", [{"id": 1}, {"id": 2}, {"id": 3}]),
        "wa_chats": table(spark, "wa_chats", [
            {"id": 1, "wa_chat_room_id": 1, "is_self": 1, "wa_campaign_detail_id": 1000, "user_id": 2,
             "sent_timestamp": t, "delivered_timestamp": t, "read_timestamp": t},
            {"id": 2, "wa_chat_room_id": 1, "is_self": 0, "sent_timestamp": t},
            {"id": 3, "wa_chat_room_id": 2, "is_self": 1, "wa_campaign_detail_id": 1000, "user_id": 2,
             "sent_timestamp": t, "read_timestamp": t},
            {"id": 4, "wa_chat_room_id": 3, "is_self": 1, "wa_campaign_detail_id": 1001, "user_id": 2,
             "delivered_timestamp": t},
            {"id": 5, "wa_chat_room_id": 3, "is_self": 1, "wa_campaign_detail_id": 1000, "user_id": 3,
             "sent_timestamp": t, "delivered_timestamp": t},
            {"id": 6, "wa_chat_room_id": 3, "is_self": 0, "sent_timestamp": t},
        ]),
        "wa_agent_customer_rooms": table(spark, "wa_agent_customer_rooms", [{"id": 1, "wa_chat_room_id": 1}]),
    }
    return DataFrameSource(tables)


def rows(df, *cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_dim_campaigns_pairs_each_active_detail(hand):
    df = warehouse.compute(hand, "dim_campaigns")
    assert rows(df, "id", "details_id") == Counter({(100, 1000): 1, (100, 1001): 1})


def test_dim_customers_keeps_inactive_debtors(hand):
    assert rows(warehouse.compute(hand, "dim_customers"), "id") == Counter({(500,): 1, (501,): 1})


def test_dim_user_view(hand):
    df = warehouse.compute(hand, "dim_user_view")
    got = rows(df, "user_view_as_id", "user_id", "user_view_is_agent")
    assert got == Counter({(1, 1, 0): 2, (2, 2, 1): 2, (3, 3, 1): 2, (1, 2, 0): 2, (4, 3, None): 2})
    assert {r["user_view_as_email"] for r in df.where("user_view_as_id = 4").collect()} == {None}


def test_fact_agent_assignments(hand):
    got = rows(warehouse.compute(hand, "fact_agent_assignments"), "agent_id", "agent_status", "customer_id")
    assert got == Counter({(2, "online", 500): 1, (3, "offline", None): 1, (None, None, 501): 1})


def test_mv_campaign_overview(hand):
    got = rows(warehouse.compute(hand, "mv_campaign_overview"), "user_view_as_id", "customer_id")
    assert got == Counter({(1, 500): 1, (1, 501): 1, (2, 500): 1, (3, None): 1})


def test_mv_waba_chat_counts_and_lost_reply(hand):
    got = rows(warehouse.compute(hand, "mv_waba_chat"),
               "user_id", "num_sent", "num_delivered", "num_read", "num_reply")
    assert got == Counter({(2, 2, 1, 1, 1): 4, (2, 0, 0, 0, None): 4, (3, 1, 1, 0, None): 4,
                           (3, None, None, None, None): 4, (1, None, None, None, None): 4})


def test_mv_agent_status_keeps_every_status(hand):
    got = rows(warehouse.compute(hand, "mv_agent_status"), "user_view_as_id", "user_id", "status")
    assert got == Counter({(1, 2, "online"): 1, (1, 2, "break"): 1, (2, 2, "online"): 1, (2, 2, "break"): 1,
                           (3, 3, "offline"): 1, (4, 3, "offline"): 1})


def test_accounts_and_templates_per_viewer(hand):
    accounts = warehouse.compute(hand, "mv_wa_accounts")
    assert rows(accounts, "wa_account_id") == Counter({(700,): 5})
    templates = warehouse.compute(hand, "mv_wa_templates")
    assert rows(templates, "wa_template_id") == Counter({(None,): 5})


@pytest.mark.parametrize("name", ["dim_users", "dim_companies", "dim_roles", "dim_campaigns", "dim_customers",
                                  "dim_user_view", "dim_waba_chat", "dim_wa_accounts", "dim_wa_templates",
                                  "fact_agent_assignments", "mv_campaign_overview", "mv_waba_chat",
                                  "mv_wa_accounts", "mv_wa_templates", "mv_agent_status"])
def test_reference_sql_agrees_on_hand_case(hand, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for tname, df in hand.tables.items():
        con.register(f"{tname}_frame", df.toPandas())
        con.execute(f"CREATE VIEW {tname} AS SELECT * FROM {tname}_frame")
    con.execute("CREATE VIEW company_roles AS SELECT * FROM roles")
    spark_rows = bag(tuple(r) for r in warehouse.compute(hand, name).collect())
    sql_rows = bag(con.sql(reference_sql(name)).fetchall())
    assert spark_rows == sql_rows
