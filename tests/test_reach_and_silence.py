"""Debtors reached from daily sketches, and alerts on agents who stopped writing."""

from __future__ import annotations

import datetime as dt

from arrears.plans import reach
from arrears.session import fresh_folder
from arrears.sinks.table_store import TableStore

from .tables import table

DAY = dt.datetime(2026, 1, 5)
SENT = {"is_self": 1, "wa_campaign_detail_id": 1}


def test_debtors_of_several_days_count_once(spark):
    rooms = [{"id": k, "phone_number": f"+62 {800_000 + k // 2}" if k % 2 else f"0{800_000 + k // 2}"} for k in range(8000)]
    rooms += [{"id": 8001, "phone_number": None}, {"id": 8002, "phone_number": "-"}]
    chats = [{"id": k, "wa_chat_room_id": k, "sent_timestamp": DAY + dt.timedelta(days=k % 40), **SENT} for k in range(8003)]
    chats += [{**chats[0], "is_active": 0, "wa_campaign_detail_id": 2}, {**chats[0], "wa_campaign_detail_id": None}, {**chats[0], "sent_timestamp": None}]
    store = TableStore(spark, fresh_folder(spark, "reach-test"))
    chats, rooms = table(spark, "wa_chats", chats), table(spark, "wa_chat_rooms", rooms)
    reach.store_daily_reach(store, chats, rooms)

    exact: dict[tuple, set[int]] = {}
    for k in range(8000):
        day = (DAY + dt.timedelta(days=k % 40)).date()
        for key in [("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1)), ("quarter", dt.date(2026, 1, 1))]:
            exact.setdefault(key, set()).add(k // 2)
    for since in [None, dt.date(2026, 2, 3)]:
        if since:  # January's summaries stay and February's are renewed
            reach.store_daily_reach(store, chats, rooms, since)
        found = {(r.period, r.period_start): r.debtors for r in reach.reach_by_period(store.read_partitioned(*reach.DAILY_REACH)).collect()}
        assert found.keys() == exact.keys()
        assert all(abs(found[k] / len(exact[k]) - 1) < 0.05 for k in exact)
