"""Daily call-report ingest: convert new workbooks, quarantine bad ones,
append to the bronze log, record the ledger and update the fact file by file.

A run is split into steps that each leave durable state, so a run stopped
between any two steps resumes without losing or doubling rows:

1. ``prepare``  decides what the run processes (new file names only, one
   smallest path per name), validates and conforms it, and stages the rows
   and the ledger entries under the run's id.
2. ``convert``  writes one CSV per accepted workbook (rewriting the same
   files on a retry) and quarantines rejected workbooks with their reason.
3. ``append_log`` adds the staged rows to ``bronze.call_results`` as the
   run's batch, unless that batch is already in the log.
4. ``record_ledger`` adds the run's ledger rows, again once per run.
5. ``update_fact`` reapplies any staged fact batch not yet applied, then takes
   the log rows above the fact's high-water mark, stages them and rewrites
   only the fact partitions of those file names.

The ledger is written only after the log append, and a staged run that did
not finish is completed by the next run before it looks for new files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.plans import calls
from arrears.schemas import CALL_RESULT_COLUMNS, CALL_RESULT_SCHEMA, LEDGER_SCHEMA
from arrears.session import configure
from arrears.sinks.table_store import TableStore
from arrears.sources.workbooks import decode_workbooks, list_drop

LOG = ("bronze", "call_results")
LEDGER = ("ops", "call_ledger")
REJECTS = ("ops", "call_rejects")
FACT = ("silver", "fact_call_results")
RUN_ROWS = ("ops", "call_run_rows")
RUN_LEDGER = ("ops", "call_run_ledger")


def _as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def run_id_of(run_time) -> str:
    """Sortable id of a run, from its time stamp."""
    return _as_datetime(run_time).strftime("%Y%m%dT%H%M%S%f")


class CallIngest:
    """Call-report ingest into one warehouse namespace."""

    def __init__(self, spark: SparkSession, store: TableStore, prefix: str):
        if not prefix:
            raise ValueError("a drop prefix is required")
        self.spark = configure(spark)
        self.store = store
        self.prefix = prefix
        self.converted_folder = f"{store.root}/ops/converted"

    # ----------------------------------------------------------- state
    def ledger(self) -> DataFrame:
        return self.store.read_or_empty(*LEDGER, LEDGER_SCHEMA)

    def log(self) -> DataFrame:
        return self.store.read_or_empty(*LOG, CALL_RESULT_SCHEMA)

    def last_run_time(self) -> dt.datetime | None:
        """Stamp of the newest recorded run. The ledger holds one row per file,
        so this stays cheap however large the log grows; staged runs are
        resumed before a new run starts, so every logged batch is recorded."""
        return self.ledger().agg(F.max("created_at")).first()[0]

    def fact(self) -> DataFrame | None:
        if self.store.has_partitioned(*FACT):
            return self.store.read_partitioned(*FACT).select(*CALL_RESULT_COLUMNS)
        return None

    def fact_or_empty(self) -> DataFrame:
        fact = self.fact()
        return fact if fact is not None else self.spark.createDataFrame([], CALL_RESULT_SCHEMA)

    # ----------------------------------------------------------- steps
    def prepare(self, rows: DataFrame, run_time) -> str | None:
        """Stage what this run processes; ``None`` when there is nothing new."""
        run_time = self._later(run_time)
        pending = calls.pending_workbooks(calls.list_workbooks(rows, self.prefix), self.ledger())
        verdicts = calls.validate_workbooks(rows, pending.select("path", "filename"))
        return self._stage(rows, calls.ledger_rows(pending, verdicts, run_time), run_time)

    def prepare_corrections(self, rows: DataFrame, run_time) -> str | None:
        """Stage the reports that were sent again under a known name; ``None`` when there are none."""
        run_time = self._later(run_time)
        workbooks = calls.list_workbooks(rows, self.prefix)
        verdicts = calls.validate_workbooks(rows, workbooks.select("path", "filename"))
        return self._stage(rows, calls.correction_rows(workbooks, verdicts, self.ledger(), run_time), run_time)

    def _later(self, run_time) -> dt.datetime:
        run_time, mark = _as_datetime(run_time), self.last_run_time()
        if mark is not None and run_time <= mark:
            raise ValueError(f"run time {run_time} does not exceed the previous run's stamp {mark}")
        return run_time

    def _stage(self, rows: DataFrame, entries: DataFrame, run_time: dt.datetime) -> str | None:
        """Stage a run's ledger entries and the conformed rows of those accepted."""
        run_id = run_id_of(run_time)
        self.store.stage(*RUN_LEDGER, entries, run_id)
        staged_entries = self.store.read_staged(*RUN_LEDGER, run_id)
        if staged_entries.isEmpty():
            self.store.mark_applied(*RUN_LEDGER, run_id)
            return None
        accepted = staged_entries.where(F.col("status") == "accepted").select("path", "filename")
        self.store.stage(*RUN_ROWS, calls.conform_rows(rows, accepted, run_time, keep_row_number=True), run_id)
        return run_id

    def _run_rows(self, run_id: str) -> DataFrame:
        return self.store.read_staged(*RUN_ROWS, run_id)

    def _run_ledger(self, run_id: str) -> DataFrame:
        return self.store.read_staged(*RUN_LEDGER, run_id)

    def convert(self, run_id: str) -> DataFrame:
        """Write the accepted workbooks as CSV and quarantine the rejected ones."""
        entries = self._run_ledger(run_id)
        accepted = entries.where(F.col("status") == "accepted").select("filename")
        written = calls.write_call_csv(self._run_rows(run_id), accepted, self.converted_folder)
        rejected = entries.where(F.col("status") == "rejected").select("filename", "path", "reason", "created_at")
        self.store.append(*REJECTS, rejected, run_id)
        return written

    def append_log(self, run_id: str) -> bool:
        """Append the run's rows to the bronze log once; False if already there."""
        if self.store.has_batch(*LOG, run_id):
            return False
        self.store.append(*LOG, self._run_rows(run_id).select(*CALL_RESULT_COLUMNS), run_id)
        return True

    def record_ledger(self, run_id: str) -> bool:
        """Record the run's processed file names once; False if already there."""
        if self.store.has_batch(*LEDGER, run_id):
            return False
        self.store.append(*LEDGER, self._run_ledger(run_id), run_id)
        return True

    def update_fact(self) -> None:
        """Bring the fact up to the log, file by file."""
        for pending in self.store.staged_batches(*FACT):
            self.store.replace_partitions(*FACT, self.store.read_staged(*FACT, pending), "filename")
            self.store.mark_applied(*FACT, pending)
        batch = calls.high_water_batch(self.log(), self.fact())
        batch_id = run_id_of(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
        self.store.stage(*FACT, batch, batch_id)
        staged = self.store.read_staged(*FACT, batch_id)
        if not staged.isEmpty():
            self.store.replace_partitions(*FACT, staged, "filename")
        self.store.mark_applied(*FACT, batch_id)

    def finish(self, run_id: str) -> None:
        self.store.mark_applied(*RUN_ROWS, run_id)
        self.store.mark_applied(*RUN_LEDGER, run_id)

    def complete(self, run_id: str) -> None:
        """Steps 2-5 for a staged run; each skips work already done."""
        self.convert(run_id)
        self.append_log(run_id)
        self.record_ledger(run_id)
        self.update_fact()
        self.finish(run_id)

    def resume(self) -> list[str]:
        """Finish staged runs that stopped before their last step."""
        unfinished = [r for r in self.store.staged_batches(*RUN_ROWS)]
        for run_id in unfinished:
            self.complete(run_id)
        return unfinished

    def run(self, rows: DataFrame, run_time) -> DataFrame:
        """One ingest run over the decoded drop ``rows``; returns the fact."""
        self.resume()
        run_id = self.prepare(rows, run_time)
        if run_id is not None:
            self.complete(run_id)
        return self.fact_or_empty()

    def reload_corrected(self, rows: DataFrame, run_time) -> DataFrame:
        """Load the newest good version of every report in place of the one loaded before; returns the fact.

        Rejected corrections are quarantined, and like those without data rows they
        remove nothing.
        """
        self.resume()
        run_id = self.prepare_corrections(rows, run_time)
        if run_id is not None:
            self.complete(run_id)
        return self.fact_or_empty()

    def pending_files(self, files: DataFrame) -> list[str]:
        """Full paths of the listed files (file, path, uploaded_at) that a run has yet to read.

        Only names are collected: the file source opens files by name, and a known
        file must not be opened.
        """
        listed = files.where(calls.in_drop(F.col("path"), self.prefix)).withColumn("filename", calls.csv_filename(F.col("path")))
        chosen = calls.pending_workbooks(listed, self.ledger()).select(F.col("path").alias("chosen"))
        return [r["file"] for r in listed.join(chosen, F.col("path") == F.col("chosen"), "left_semi").select("file").collect()]

    def run_drop(self, root: str, run_time) -> DataFrame:
        """List the drop folder, decode only workbooks that no earlier run took, and ingest them; returns the fact."""
        self.resume()
        new = self.pending_files(list_drop(self.spark, root, "*.xlsx"))
        if new:
            self.run(decode_workbooks(self.spark, root, f"{self.store.root}/ops/decoded", new), run_time)
        return self.fact_or_empty()
