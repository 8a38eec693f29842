"""Properties: funnel laws, independence from partitioning, ledger
uniqueness, and the funnel against a brute-force computation on generated rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arrears import jobs
from arrears.plans import messages

from .tables import table

T0 = dt.datetime(2026, 2, 1, 8, 0, 0)


def test_funnel_laws(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        bad = jobs.message_funnel(spark, folder).where(
            (F.col("num_read") > F.col("num_delivered")) | (F.col("num_delivered") > F.col("num_sent"))
        )
        assert bad.count() == 0


def test_results_do_not_depend_on_partition_count(spark, sf001):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = Counter(map(tuple, jobs.viewer_message_totals(spark, sf001).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = Counter(map(tuple, jobs.viewer_message_totals(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert one == many


def brute_force(rows):
    """The funnel and replied-room counts computed row by row in Python."""
    funnel = defaultdict(lambda: [0, 0, 0])
    rooms = defaultdict(list)
    for r in rows:
        if r["is_active"] != 1:
            continue
        rooms[r["wa_chat_room_id"]].append(r)
        if r["user_id"] is None:
            continue
        key = (r["wa_campaign_detail_id"], r["user_id"])
        f = funnel[key]
        sent = r["sent_timestamp"] is not None
        delivered = sent and r["delivered_timestamp"] is not None
        f[0] += sent
        f[1] += delivered
        f[2] += delivered and r["read_timestamp"] is not None
    replies = defaultdict(int)
    for msgs in rooms.values():
        details = [m["wa_campaign_detail_id"] for m in msgs if m["wa_campaign_detail_id"] is not None]
        users = [m["user_id"] for m in msgs if m["user_id"] is not None]
        flags = [m["is_self"] for m in msgs if m["is_self"] is not None]
        key = (max(details) if details else None, max(users) if users else None)
        replies[key] += 1 if flags and min(flags) == 0 else 0
    return ({(k[0], k[1], *v) for k, v in funnel.items()}, {(k[0], k[1], v) for k, v in replies.items()})


maybe_time = st.one_of(st.none(), st.integers(0, 5).map(lambda m: T0 + dt.timedelta(minutes=m)))
message = st.fixed_dictionaries({
    "is_active": st.sampled_from([1, 1, 1, 0, None]),
    "wa_chat_room_id": st.one_of(st.none(), st.integers(1, 4)),
    "wa_campaign_detail_id": st.one_of(st.none(), st.integers(10, 12)),
    "user_id": st.one_of(st.none(), st.integers(1, 3)),
    "is_self": st.one_of(st.none(), st.integers(0, 1)),
    "sent_timestamp": maybe_time,
    "delivered_timestamp": maybe_time,
    "read_timestamp": maybe_time,
})


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message, min_size=1, max_size=25))
def test_funnel_and_replies_match_brute_force(spark, rows):
    chats = table(spark, "wa_chats", [dict(r, id=i) for i, r in enumerate(rows)])
    want_funnel, want_replies = brute_force(rows)
    got_funnel = {tuple(r) for r in messages.message_funnel(chats).collect()}
    got_replies = {tuple(r) for r in messages.room_reply_counts(chats).collect()}
    assert got_funnel == want_funnel
    assert got_replies == want_replies


def test_each_processed_file_is_in_the_ledger_once(spark):
    from arrears.flows.call_ingest import CallIngest
    from arrears.schemas import CALL_REPORT_HEADERS, SHEET_ROW_SCHEMA
    from arrears.session import fresh_folder
    from arrears.sinks.table_store import TableStore

    prefix = "drops/x/callreport"
    headers = [h.split(".")[0] for h in CALL_REPORT_HEADERS]
    up = dt.datetime(2026, 5, 1)
    rows = spark.createDataFrame(
        [(f"{prefix}_{i}.xlsx", up, 1, headers if i % 3 else headers[1:]) for i in range(6)]
        + [(f"drops/x/callreport_resend/callreport_{i}.xlsx", up, 1, headers) for i in range(2)],
        SHEET_ROW_SCHEMA,
    )
    ingest = CallIngest(spark, TableStore(spark, fresh_folder(spark, "ledger-test")), prefix)
    ingest.run(rows, dt.datetime(2026, 10, 1))
    ingest.run(rows, dt.datetime(2026, 10, 2))
    names = Counter(r["filename"] for r in ingest.ledger().collect())
    assert set(names) == {f"callreport_{i}.csv" for i in range(6)} and set(names.values()) == {1}


def test_campaign_window_compliance_by_hand(spark):
    def at(h, m):
        return dt.datetime(2026, 3, 2, h, m, 0)

    campaigns = table(spark, "campaigns", [
        {"id": 1, "daily_start_time": "8:00", "daily_end_time": "17:30:00"},    # H:MM start is valid
        {"id": 2, "daily_start_time": "08:00:00", "daily_end_time": "24:30:00"},  # malformed end
        {"id": 3, "daily_start_time": "22:00:00", "daily_end_time": "06:00:00"},  # runs over midnight
    ])
    details = table(spark, "wa_campaign_details", [{"id": 10, "campaign_id": 1}, {"id": 20, "campaign_id": 2},
                                                   {"id": 30, "campaign_id": 3}])
    sends = [(10, at(7, 59)), (10, at(8, 0)), (10, at(17, 30)), (10, at(17, 31)), (20, at(12, 0)),
             (30, at(23, 0)), (30, at(5, 0)), (30, at(12, 0))]
    chats = table(spark, "wa_chats", [
        {"id": i, "is_self": 1, "user_id": 7, "wa_campaign_detail_id": d, "sent_timestamp": ts}
        for i, (d, ts) in enumerate(sends)
    ] + [{"id": 99, "is_self": 0, "user_id": None, "wa_campaign_detail_id": 10, "sent_timestamp": at(3, 0)}])
    got = {r["campaign_id"]: (r["messages"], r["outside_window"])
           for r in messages.campaign_window_compliance(chats, details, campaigns).collect()}
    assert got == {1: (4, 2), 2: (1, None), 3: (3, 1)}
