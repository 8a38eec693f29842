"""Call-report ingest on hand-made workbook rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arrears.flows.call_ingest import CallIngest
from arrears.plans import calls
from arrears.schemas import CALL_REPORT_HEADERS, CALL_RESULT_COLUMNS, CALL_RESULT_SCHEMA, SHEET_ROW_SCHEMA
from arrears.session import fresh_folder
from arrears.sinks.fs import HadoopFS
from arrears.sinks.table_store import TableStore

P = "drops/call-reports/xlsx/callreport"
RUN = dt.datetime(2026, 10, 1, 7, 0, 0)
UP = dt.datetime(2026, 5, 1, 8, 0, 0)
HEADERS = [h.split(".")[0] for h in CALL_REPORT_HEADERS]  # USERID typed twice


def record(**values):
    """One data row in report header order; unspecified cells are plain values."""
    base = {h: f"{h.lower()}-v" for h in CALL_REPORT_HEADERS}
    base.update({"CALLDATE": "2026-04-30", "TIMEDATE": "10:11:12"})
    base.update(values)
    return [base[h] for h in CALL_REPORT_HEADERS]


def sheet(spark, files):
    """files: {path: [header cells, data row cells, ...]}"""
    out = []
    for path, lines in files.items():
        for i, cells in enumerate(lines, start=1):
            out.append((path, UP, i, cells))
    return spark.createDataFrame(out, SHEET_ROW_SCHEMA)


def verdicts(spark, files):
    rows = sheet(spark, files)
    v = calls.validate_workbooks(rows, calls.list_workbooks(rows, P))
    return {r["path"].rsplit("/", 1)[-1]: (r["status"], r["reason"]) for r in v.collect()}


def test_header_variants(spark):
    shuffled = list(reversed([h.lower() for h in HEADERS])) + ["Notes"]
    no_tl = [h for h in HEADERS if h != "TL"]
    no_dpd = [h for h in HEADERS if h != "DPD"]
    one_userid = HEADERS[:4] + HEADERS[5:]
    mixed_userid = HEADERS[:4] + ["userid"] + HEADERS[5:]
    got = verdicts(spark, {
        f"{P}_a.xlsx": [shuffled], f"{P}_b.xlsx": [no_tl], f"{P}_c.xlsx": [no_dpd],
        f"{P}_d.xlsx": [one_userid], f"{P}_e.xlsx": [mixed_userid], f"{P}_f.xlsx": [HEADERS],
    })
    assert got["callreport_a.xlsx"] == ("accepted", None)
    assert got["callreport_b.xlsx"] == ("accepted", None)
    assert got["callreport_c.xlsx"] == ("rejected", "missing columns: DPD")
    assert got["callreport_d.xlsx"] == ("rejected", "missing columns: USERID.1")
    assert got["callreport_e.xlsx"] == ("rejected", "missing columns: USERID.1")
    assert got["callreport_f.xlsx"] == ("accepted", None)


def test_bad_dates_and_times_reject_the_file(spark):
    got = verdicts(spark, {
        f"{P}_d1.xlsx": [HEADERS, record(CALLDATE="31/02/2026")],
        f"{P}_d2.xlsx": [HEADERS, record(CALLDATE="2026-02-31")],
        f"{P}_t1.xlsx": [HEADERS, record(TIMEDATE="24:30:00")],
        f"{P}_ok.xlsx": [HEADERS, record(CALLDATE="", TIMEDATE=None), record(TIMEDATE="09:00:00.123456")],
    })
    assert got["callreport_d1.xlsx"] == ("rejected", "invalid CALLDATE value")
    assert got["callreport_d2.xlsx"] == ("rejected", "invalid CALLDATE value")
    assert got["callreport_t1.xlsx"] == ("rejected", "invalid TIMEDATE value")
    assert got["callreport_ok.xlsx"] == ("accepted", None)


def test_listing_filters_and_file_names(spark):
    rows = sheet(spark, {
        f"{P}_x.v2.xlsx": [HEADERS], f"{P}_y.XLSX": [HEADERS], f"{P}_z.xls": [HEADERS],
        "drops/call-reports/archive/callreport_q.xlsx": [HEADERS], f"{P}_w.xlsx": [HEADERS, record()],
    })
    got = {r["path"]: (r["filename"], r["data_rows"]) for r in calls.list_workbooks(rows, P).collect()}
    assert got == {f"{P}_x.v2.xlsx": ("callreport_x.v2.csv", 0), f"{P}_w.xlsx": ("callreport_w.csv", 1)}


def test_conform_keeps_text_verbatim(spark):
    shuffled = list(reversed(HEADERS)) + ["Notes"]
    # Made-up remark with a comma, a quote and a newline.
    remark = 'said "later",\ncall back'
    data = record(CONTACTEDNUMBER="0812", AMOUNTDUE="1,250,000", DPD="N/A", REMARKS=remark, TL="")
    rows = sheet(spark, {f"{P}_r.xlsx": [shuffled, list(reversed(data)) + ["note"], list(reversed(data))[:5]]})
    accepted = calls.list_workbooks(rows, P).select("path", "filename")
    out = calls.conform_rows(rows, accepted, RUN).collect()
    assert len(out) == 2
    full = [r for r in out if r["userid"] is not None][0]
    assert full["contactednumber"] == "0812" and full["amountdue"] == "1,250,000" and full["dpd"] == "N/A"
    assert full["remarks"] == remark and full["tl"] is None
    assert full["calldate"] == dt.date(2026, 4, 30) and full["created_at"] == RUN
    assert full["filename"] == "callreport_r.csv"
    short = [r for r in out if r["userid"] is None][0]
    assert short["caseid2"] is not None and short["remarks"] == remark and short["amountdue"] is None


def test_csv_round_trip_and_bad_file(spark, tmp_path):
    # Made-up remark with a comma, a quote and a newline.
    rows = sheet(spark, {f"{P}_r.xlsx": [HEADERS, record(REMARKS='a, "b"\nc'), record()], f"{P}_h.xlsx": [HEADERS]})
    accepted = calls.list_workbooks(rows, P).select("path", "filename")
    conformed = calls.conform_rows(rows, accepted, RUN, keep_row_number=True)
    folder = fresh_folder(spark, "csv-test")
    written = {r["filename"]: r["data_rows"] for r in calls.write_call_csv(conformed, accepted, folder).collect()}
    assert written == {"callreport_r.csv": 2, "callreport_h.csv": 0}
    paths = calls.csv_paths(folder, list(written))
    loaded, bad = calls.load_call_csv(spark, paths)
    assert bad.count() == 0
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, conformed.select(*CALL_RESULT_COLUMNS).collect()))
    broken = tmp_path / "broken.csv"
    broken.write_text(",".join(CALL_RESULT_COLUMNS) + "\n" + ",".join(["x"] * 12 + ["not-a-date"] + ["y"] * 12) + "\n")
    loaded, bad = calls.load_call_csv(spark, paths + [str(broken)])
    assert loaded.count() == 2 and bad.count() == 1
    empty, _ = calls.load_call_csv(spark, [])
    assert empty.count() == 0


def test_csv_files_bear_their_own_names(spark):
    # Made-up names with characters that paths and patterns treat specially.
    names = ["callreport_a b=1.csv", "callreport_[x]{y}.csv", "callreport_50%25.v2.csv"]
    rows = sheet(spark, {f"{P}_{n[11:-4]}.xlsx": [HEADERS, record(USERID=n)] for n in names})
    accepted = calls.list_workbooks(rows, P).select("path", "filename")
    conformed = calls.conform_rows(rows, accepted, RUN, keep_row_number=True)
    folder = fresh_folder(spark, "csv-names")
    for _ in range(2):  # written again, a file takes the place of the earlier one
        assert calls.write_call_csv(conformed, accepted, folder).count() == 3
    assert sorted(n for n in HadoopFS(spark).list_names(folder) if not n.startswith(("_", "."))) == sorted(names)
    for name in names:
        loaded, bad = calls.load_call_csv(spark, calls.csv_paths(folder, [name]))
        assert loaded.count() == 1 and bad.count() == 0


def test_headers_are_searched_once_per_workbook(spark):
    rows = sheet(spark, {f"{P}_a.xlsx": [HEADERS, record()]})
    conformed = calls.conform_rows(rows, calls.list_workbooks(rows, P), RUN)
    plan = conformed._jdf.queryExecution().optimizedPlan().toString()
    assert "array_position" in plan and "array_position" not in plan[: plan.index("Join")]


def test_csv_files_are_published_without_listing_each_folder(spark, monkeypatch):
    rows = sheet(spark, {f"{P}_[{k}].xlsx": [HEADERS, record(REMARKS=k)] for k in "ab"})
    accepted = calls.list_workbooks(rows, P)
    conformed = calls.conform_rows(rows, accepted, RUN, keep_row_number=True)
    folder = fresh_folder(spark, "csv-test")
    with monkeypatch.context() as m:
        m.setattr(HadoopFS, "list_names", lambda *a, **k: 1 / 0)
        for _ in range(2):  # the second time replaces the files
            assert calls.write_call_csv(conformed, accepted, folder).count() == 2
    good, _ = calls.load_call_csv(spark, calls.csv_paths(folder, ["callreport_[a].csv", "callreport_[b].csv"]))
    assert sorted(r["remarks"] for r in good.collect()) == ["a", "b"]


def stamped(spark, spec):
    """'a@1' is one row of file a stamped at hour 1."""
    base = dt.datetime(2026, 6, 1)
    out = []
    for item in spec:
        name, hour = item.split("@")
        row = {c: None for c in CALL_RESULT_COLUMNS}
        row.update(filename=name, created_at=base + dt.timedelta(hours=int(hour)))
        out.append(tuple(row[c] for c in CALL_RESULT_COLUMNS))
    return spark.createDataFrame(out, CALL_RESULT_SCHEMA)


def labels(df):
    return sorted(f"{r['filename']}@{r['created_at'].hour}" for r in df.collect())


@pytest.mark.parametrize("before,log,after", [
    (["a@1"], ["a@1", "b@2"], ["a@1", "b@2"]),
    (["a@1", "a@1", "b@2"], ["a@1", "a@1", "b@2", "a@3"], ["a@3", "b@2"]),
    (["b@2"], ["a@1", "b@2", "c@2"], ["b@2"]),
    (["a@1"], ["a@1", "a@2", "a@3"], ["a@2", "a@3"]),
    ([], ["a@1"], ["a@1"]),
])
def test_incremental_fact(spark, before, log, after):
    fact, lg = stamped(spark, before), stamped(spark, log)
    assert labels(calls.replace_by_file(fact, calls.high_water_batch(lg, fact))) == after
    store = TableStore(spark, fresh_folder(spark, "fact-test"))
    store.append("bronze", "call_results", lg, "log")
    if before:
        store.replace_partitions("silver", "fact_call_results", fact, "filename")
    ingest = CallIngest(spark, store, P)
    ingest.update_fact()
    assert labels(ingest.fact_or_empty()) == after


def test_ingest_rerun_and_recovery(spark):
    files = {f"{P}_1.xlsx": [HEADERS, record(), record()], f"{P}_2.xlsx": [HEADERS[1:], record()],
             f"{P}_3.xlsx": [HEADERS]}
    rows = sheet(spark, files)
    ingest = CallIngest(spark, TableStore(spark, fresh_folder(spark, "ingest-test")), P)
    fact = ingest.run(rows, RUN)
    assert fact.count() == 2
    ledger = {r["filename"]: r["status"] for r in ingest.ledger().collect()}
    assert ledger == {"callreport_1.csv": "accepted", "callreport_2.csv": "rejected", "callreport_3.csv": "accepted"}
    versions = ingest.store.fs.list_names(ingest.store.location("bronze", "call_results") + "/batches")
    ingest.run(rows, RUN + dt.timedelta(days=1))
    assert ingest.store.fs.list_names(ingest.store.location("bronze", "call_results") + "/batches") == versions
    assert ingest.fact_or_empty().count() == 2 and ingest.log().count() == 2

    # Stop after the log append, restart later, stop after the ledger, restart again.
    store = TableStore(spark, fresh_folder(spark, "recover-test"))
    first = CallIngest(spark, store, P)
    run_id = first.prepare(rows, RUN)
    first.convert(run_id)
    first.append_log(run_id)
    second = CallIngest(spark, store, P)
    assert second.append_log(run_id) is False
    second.record_ledger(run_id)
    final = CallIngest(spark, store, P).run(rows, RUN + dt.timedelta(hours=2))
    assert final.count() == 2 and CallIngest(spark, store, P).log().count() == 2
    assert CallIngest(spark, store, P).ledger().count() == 3


def test_run_time_must_advance(spark):
    rows = sheet(spark, {f"{P}_1.xlsx": [HEADERS, record()]})
    ingest = CallIngest(spark, TableStore(spark, fresh_folder(spark, "clock-test")), P)
    ingest.run(rows, RUN)
    more = sheet(spark, {f"{P}_9.xlsx": [HEADERS, record()]})
    with pytest.raises(ValueError):
        ingest.prepare(more, RUN - dt.timedelta(hours=1))


def test_reports_over_fact(spark):
    fact = stamped(spark, ["a@1", "a@1", "b@2"]).withColumn("userid", F.lit("AG1"))
    assert calls.duplicate_call_rows(fact).collect()[0]["copies"] == 2
    summary = calls.collector_call_summary(fact).collect()[0]
    assert (summary["calls"], summary["files"]) == (3, 2)
    assert calls.call_results_daily(fact).collect()[0]["collectors"] == 1


def test_promise_to_pay_amounts(spark):
    base = dt.datetime(2026, 6, 1)
    rows = []
    for sub, amount, case in [("PTP", "1,250,000", "c1"), (" ptp ", "725000.50", "c2"), ("PTP", "N/A", "c1"),
                              ("BUSY", "100", "c3")]:
        r = {c: None for c in CALL_RESULT_COLUMNS}
        r.update(substatus=sub, ptpamount=amount, caseid2=case, campaign="K", calldate=dt.date(2026, 5, 1),
                 filename="f.csv", created_at=base)
        rows.append(tuple(r[c] for c in CALL_RESULT_COLUMNS))
    out = calls.promise_to_pay_daily(spark.createDataFrame(rows, CALL_RESULT_SCHEMA)).collect()[0]
    assert (out["calls"], out["ptp_calls"], out["ptp_debtors"]) == (4, 3, 2)
    assert str(out["ptp_amount"]) == "1975000.50"


def test_ptp_followups(spark):
    def call(user, case, sub, day, ptp, time="10:00:00"):
        r = {c: None for c in CALL_RESULT_COLUMNS}
        r.update(userid=user, caseid2=case, substatus=sub, calldate=dt.date(2026, *day), timedate=time, ptpdate=ptp,
                 filename="f.csv", created_at=RUN)
        return tuple(r[c] for c in CALL_RESULT_COLUMNS)

    rows = [
        call("A", "c1", "PTP", (4, 1), "2026-04-05"),
        call("B", "c1", "BUSY", (4, 10), None),            # a later call: c1's promise is followed up
        call("A", "c2", "ptp ", (5, 1), "2026-05-03"),      # promise passed, no later call: due
        call("A", "c2", "NO ANSWER", (5, 1), None, "09:00:00"),  # earlier the same day: not later
        call("A", "c3", "PTP", (5, 2), "2026-12-01"),       # promised date not reached yet
        call("A", "c4", "PTP", (5, 2), "N/A"),              # no promised date: not a promise
    ]
    fact = spark.createDataFrame(rows, CALL_RESULT_SCHEMA)
    got = {r["userid"]: (r["ptp_calls"], r["followups_due"])
           for r in calls.collector_ptp_followups(fact, dt.date(2026, 10, 1)).collect()}
    assert got == {"A": (3, 1)}
