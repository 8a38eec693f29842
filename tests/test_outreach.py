"""Contact counts, reporting lines, table changes and corrected call reports on small made-up rows."""

from __future__ import annotations

import datetime as dt

from arrears.plans import calls
from arrears.plans.changes import table_changes
from arrears.plans.outreach import debtor_contact_days
from arrears.plans.reporting_line import all_reports, reporting_tree_totals
from arrears.schemas import CALL_RESULT_SCHEMA, LEDGER_SCHEMA

from .tables import T0, table


def test_contacts_of_one_number_meet_whatever_its_format(spark):
    call = {f.name: None for f in CALL_RESULT_SCHEMA} | {"contactednumber": "0812-345", "calldate": dt.date(2026, 1, 1)}
    fact = spark.createDataFrame([tuple(call.values())] * 2, CALL_RESULT_SCHEMA)
    rooms = table(spark, "wa_chat_rooms", [{"id": 1, "phone_number": "+62 812 345"}, {"id": 2, "phone_number": None}])
    sent = {"wa_chat_room_id": 1, "is_self": 1, "wa_message_id": "m1", "sent_timestamp": T0}
    chats = table(spark, "wa_chats", [{"id": 1, **sent}, {"id": 2, **sent}, {"id": 3, **sent, "is_self": 0, "wa_message_id": None}, {"id": 4, **sent, "wa_chat_room_id": 2}])
    rows = {tuple(r) for r in debtor_contact_days(fact, chats, rooms).collect()}
    assert rows == {("0812345", dt.date(2026, 1, 1), 1, 0, 0, 1), ("0812345", T0.date(), 0, 1, 1, 2)}


def test_reports_through_cycles_and_two_ways(spark):
    links = [(1, 2), (2, 3), (3, 1), (1, 3), (3, 4), (4, 4), (None, 5), (1, 2)]
    managers = table(spark, "companies_users_managers", [{"id": k, "company_id": 7, "manager_id": m, "user_id": u} for k, (m, u) in enumerate(links)])
    found = {(r.manager_id, r.user_id): r.level for r in all_reports(managers).collect()}
    assert found == {(1, 2): 1, (1, 3): 1, (1, 4): 2, (2, 3): 1, (2, 1): 2, (2, 4): 2, (3, 1): 1, (3, 4): 1, (3, 2): 2}
    funnel = spark.createDataFrame([(10, 4, 5, 3, 1), (None, 4, 1, 0, 0)], "wa_campaign_detail_id long, user_id long, num_sent long, num_delivered long, num_read long")
    totals = {r.manager_id: tuple(r)[2:] for r in reporting_tree_totals(managers, funnel).collect()}
    assert totals == {1: (2, 3, 2, 6, 3, 1), 2: (1, 3, 2, 6, 3, 1), 3: (2, 3, 2, 6, 3, 1)}


def test_no_links_give_no_teams(spark):
    assert all_reports(table(spark, "companies_users_managers", [])).isEmpty()


def test_changes_between_snapshots(spark):
    schema = "id long, name string, amount int"
    before = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, "b", None), (3, None, 3), (4, "x", 4)], schema)
    after = spark.createDataFrame([(1, "a", 1), (2, "B", 2), (3, None, 3), (5, None, None)], schema)
    rows = {r.id: (r.change, r.changed_columns) for r in table_changes(before, after, "t").collect()}
    assert rows == {2: ("changed", ["name", "amount"]), 4: ("removed", None), 5: ("added", None)}


def test_newest_good_correction_counts(spark):
    day = [dt.datetime(2026, 1, d) for d in range(1, 6)]
    books = [("a/r.xlsx", day[0], 2), ("b/r.xlsx", day[2], 2), ("c/r.xlsx", day[3], 0), ("d/r.xlsx", day[4], 2), ("a/s.xlsx", day[0], 1)]
    workbooks = spark.createDataFrame([(p, p[2] + ".csv", t, n) for p, t, n in books], "path string, filename string, uploaded_at timestamp_ntz, data_rows long")
    verdicts = spark.createDataFrame([(p, p[2] + ".csv", *(("rejected", "bad") if p[0] == "d" else ("accepted", None))) for p, _, _ in books], "path string, filename string, status string, reason string")
    loaded = [("r.csv", "a/r.xlsx", "accepted", None, day[0]), ("s.csv", "a/s.xlsx", "accepted", None, day[0])]
    ledger = spark.createDataFrame(loaded, LEDGER_SCHEMA)
    rows = calls.correction_rows(workbooks, verdicts, ledger, day[4]).collect()
    assert {(r.path, r.status) for r in rows} == {("b/r.xlsx", "accepted"), ("d/r.xlsx", "rejected")}
    again = ledger.unionByName(spark.createDataFrame(rows, ledger.schema))
    assert calls.correction_rows(workbooks, verdicts, again, day[4]).isEmpty()
