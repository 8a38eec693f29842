"""Call-report ingest as DataFrame plans.

Input is the decoded drop: one row per sheet row of each workbook
(``path, uploaded_at, row_number, cells``; row 1 is the header row), as
produced by ``arrears.sources.workbooks.decode_workbooks``. A workbook is
accepted or rejected as a whole; its identity is the CSV file name derived
from its basename.

Every step is a join, filter or aggregate keyed by ``path`` or ``filename``.
The only place rows meet their header is one equi-join on ``path``; adaptive
execution splits a workbook that holds a large share of all rows.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.functions.calls import (
    cell_under, cells_at, csv_filename, is_valid_date_text, is_valid_time_text, normalized_headers, ntz,
)
from arrears.schemas import (
    CALL_REPORT_HEADERS, CALL_RESULT_COLUMNS, CALL_RESULT_SCHEMA, REQUIRED_CALL_HEADERS, call_column_name,
)
from arrears.session import ensure_checkpoint_dir
from arrears.sinks.fs import HadoopFS

WORKBOOK_EXTENSION = ".xlsx"


def in_drop(path: Column, prefix: str) -> Column:
    """Paths a run considers: starting with ``prefix`` and ending in ``.xlsx``,
    both case-sensitive; the prefix may end inside a file name."""
    return path.startswith(prefix) & path.endswith(WORKBOOK_EXTENSION)


def list_workbooks(rows: DataFrame, prefix: str) -> DataFrame:
    """One row per workbook under the prefix: path, CSV file name, upload
    time and number of data rows."""
    return (
        rows.where(in_drop(F.col("path"), prefix))
        .groupBy("path")
        .agg(F.max("uploaded_at").alias("uploaded_at"), F.count_if(F.col("row_number") > 1).alias("data_rows"))
        .select("path", csv_filename(F.col("path")).alias("filename"), "uploaded_at", "data_rows")
    )


def pending_workbooks(workbooks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Workbooks not processed yet: file names absent from the ledger, and
    among paths sharing a file name only the smallest path (byte order)."""
    known = ledger.select(F.col("filename").alias("known"))
    return (
        workbooks.join(known, F.col("filename") == F.col("known"), "left_anti")
        .groupBy("filename")
        .agg(F.min("path").alias("path"), F.min_by("uploaded_at", "path").alias("uploaded_at"))
        .select("filename", "path", "uploaded_at")
    )


def headers(rows: DataFrame) -> DataFrame:
    """Normalised header row per path."""
    return rows.where(F.col("row_number") == 1).select(
        F.col("path").alias("h_path"), normalized_headers(F.col("cells")).alias("headers")
    )


def _data_rows(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    wanted = workbooks.select(F.col("path").alias("w_path"))
    return rows.where(F.col("row_number") > 1).join(wanted, F.col("path") == F.col("w_path"), "left_semi")


def validate_workbooks(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Accept or reject each workbook of ``workbooks`` as a whole.

    Rejected when the file could not be read (it has a row without a row
    number), when a required header is missing, or when any data row has a
    non-empty ``CALLDATE`` that is not a real ``YYYY-MM-DD`` date or a
    non-empty ``TIMEDATE`` that is not ``HH:MM:SS[.ffffff]``. Extra headers are
    allowed and header-only workbooks are accepted.
    """
    hdr = headers(rows)
    required = F.array(*[F.lit(h) for h in REQUIRED_CALL_HEADERS])
    missing = F.array_except(required, F.coalesce(F.col("headers"), F.array().cast("array<string>")))
    date_cell = cell_under(F.col("cells"), F.col("headers"), "CALLDATE")
    time_cell = cell_under(F.col("cells"), F.col("headers"), "TIMEDATE")
    flags = (
        _data_rows(rows, workbooks)
        .join(hdr, F.col("path") == F.col("h_path"), "inner")
        .groupBy(F.col("path").alias("f_path"))
        .agg(
            F.bool_or(date_cell.isNotNull() & ~F.coalesce(is_valid_date_text(date_cell), F.lit(False))).alias("bad_date"),
            F.bool_or(time_cell.isNotNull() & ~F.coalesce(is_valid_time_text(time_cell), F.lit(False))).alias("bad_time"),
        )
    )
    unreadable = rows.where(F.col("row_number").isNull()).select(F.col("path").alias("u_path")).distinct()
    checked = (
        workbooks.select("path", "filename")
        .join(unreadable, F.col("path") == F.col("u_path"), "left")
        .join(hdr, F.col("path") == F.col("h_path"), "left")
        .join(flags, F.col("path") == F.col("f_path"), "left")
        .withColumn("missing", missing)
    )
    reason = (
        F.when(F.col("u_path").isNotNull(), F.lit("unreadable workbook"))
        .when(F.size("missing") > 0, F.concat(F.lit("missing columns: "), F.array_join("missing", ", ")))
        .when(F.coalesce("bad_date", F.lit(False)), F.lit("invalid CALLDATE value"))
        .when(F.coalesce("bad_time", F.lit(False)), F.lit("invalid TIMEDATE value"))
    )
    return checked.select(
        "path", "filename",
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
    )


def conform_rows(rows: DataFrame, accepted: DataFrame, run_time, keep_row_number: bool = False) -> DataFrame:
    """Data rows of the accepted workbooks in the 25-column call-result layout.

    Each report column takes the cell under its header by position; ``tl``
    is NULL when the workbook has no TL column and extra columns are dropped.
    Text is kept verbatim (an empty cell becomes NULL), ``calldate`` is parsed
    as a date, and every row is stamped with the run time. Repeated rows stay.
    """
    # Places are looked up once per workbook, and cells are put in order by one
    # expression: searching the headers for each cell of each row makes generated
    # code too long for the JVM to compile.
    places = F.array(*[F.array_position("headers", F.lit(h)).cast("int") for h in CALL_REPORT_HEADERS])
    hdr = headers(rows).select("h_path", places.alias("places"))
    data = _data_rows(rows, accepted).join(hdr, F.col("path") == F.col("h_path"), "inner")
    data = data.withColumn("ordered", cells_at(F.col("cells"), F.col("places")))
    cols = []
    for i, h in enumerate(CALL_REPORT_HEADERS):
        cell = F.get("ordered", F.lit(i))
        if h == "CALLDATE":
            cell = F.try_to_date(cell, "yyyy-MM-dd")
        cols.append(cell.alias(call_column_name(h)))
    cols += [csv_filename(F.col("path")).alias("filename"), ntz(run_time).alias("created_at")]
    if keep_row_number:
        cols += [F.col("path").alias("source_path"), F.col("row_number")]
    return data.select(*cols)


# ------------------------------------------------------------ CSV round trip
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_FOLDER_COLUMN = "csv_name"


def write_call_csv(conformed: DataFrame, accepted: DataFrame, folder: str) -> DataFrame:
    """Write one CSV per accepted workbook below ``folder``.

    ``conformed`` must carry ``source_path`` and ``row_number``
    (``conform_rows(..., keep_row_number=True)``). Each file name becomes the
    file ``folder/<filename>``: one header line with the
    25 column names, then its rows in sheet order (paths sharing a file name
    one after the other), fields quoted where they hold a comma, quote
    or newline and quotes doubled; NULL is an empty field. Header-only
    workbooks get a header-only file. Returns one row per written file.
    """
    parts = f"{folder}/_parts-{uuid.uuid4().hex[:12]}"
    header_line = ",".join(CALL_RESULT_COLUMNS)
    body = conformed.select(
        F.col("filename").alias(CSV_FOLDER_COLUMN),
        F.lit(1).alias("part"),
        F.col("source_path"),
        F.col("row_number").cast("long").alias("line_no"),
        F.to_csv(F.struct(*[F.col(c) for c in CALL_RESULT_COLUMNS]), CSV_OPTIONS).alias("value"),
    )
    heads = accepted.select(F.col("filename").alias(CSV_FOLDER_COLUMN)).distinct().select(
        CSV_FOLDER_COLUMN, F.lit(0).alias("part"), F.lit("").alias("source_path"),
        F.lit(0).cast("long").alias("line_no"), F.lit(header_line).alias("value"),
    )
    (
        heads.unionByName(body)
        .repartition(CSV_FOLDER_COLUMN)
        .sortWithinPartitions(CSV_FOLDER_COLUMN, "part", "source_path", "line_no")
        .select(CSV_FOLDER_COLUMN, "value")
        .write.partitionBy(CSV_FOLDER_COLUMN)
        .text(parts)
    )
    fs = HadoopFS(conformed.sparkSession)
    move = fs.mover(folder)

    def publish(part: str) -> None:
        name = part.rsplit("/", 2)[1].split("=", 1)[1]
        move(part, f"{folder}/{unquote(name)}")

    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(publish, fs.glob(f"{_literal(parts)}/*/part-*")))
    counts = conformed.groupBy(F.col("filename").alias("c_name")).agg(F.count(F.lit(1)).alias("n"))
    return accepted.select("filename").distinct().join(counts, F.col("filename") == F.col("c_name"), "left").select(
        "filename", F.coalesce("n", F.lit(0)).cast("long").alias("data_rows")
    )


def _literal(name: str) -> str:
    """A file name safe from being read as a pattern."""
    return re.sub(r"([{}\[\]*?\\])", r"\\\1", name)


def csv_paths(folder: str, filenames: list[str]) -> list[str]:
    """Paths of the CSV files written for the given file names, safe from being read as patterns."""
    return [f"{folder}/{_literal(name)}" for name in filenames]


def load_call_csv(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """Load converted call-result CSV files by position into the typed layout.

    Each file's header line is skipped. A file holding any value that does not
    parse is dropped whole and reported. Returns ``(rows, bad_files)``; an
    empty path list gives two empty results.
    """
    bad_schema = "file string"
    if not paths:
        return spark.createDataFrame([], CALL_RESULT_SCHEMA), spark.createDataFrame([], bad_schema)
    schema = T.StructType(CALL_RESULT_SCHEMA.fields + [T.StructField("_corrupt_record", T.StringType())])
    # The parsed rows are checkpointed to the shared folder: every column of
    # every record is parsed, so a bad value anywhere marks its file (Spark
    # also requires materialising before the corrupt-record column is queried
    # on its own), and the result survives the loss of an executor.
    ensure_checkpoint_dir(spark)
    raw = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("header", True)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .csv(paths)
        .withColumn("file", F.col("_metadata.file_path"))
        .checkpoint(eager=True)
    )
    bad = raw.where(F.col("_corrupt_record").isNotNull()).select("file").distinct()
    good = raw.join(bad.withColumnRenamed("file", "bad_file"), F.col("file") == F.col("bad_file"), "left_anti")
    return good.select(*CALL_RESULT_COLUMNS), bad


# --------------------------------------------------------- incremental fact
def high_water_batch(log: DataFrame, fact: DataFrame | None) -> DataFrame:
    """Log rows strictly newer than the newest fact row. An empty or missing
    fact takes every log row; rows at the mark are not taken.

    The mark is fetched first: as a plain value it reaches the log's scan, which
    then skips the files of earlier runs."""
    mark = fact.agg(F.max("created_at")).first()[0] if fact is not None else None
    return log if mark is None else log.where(F.col("created_at") > ntz(mark))


def replace_by_file(fact: DataFrame, batch: DataFrame) -> DataFrame:
    """Fact rows whose file name is absent from the batch, plus the batch.
    Replacement is by file, not by row: duplicates survive and two versions of
    one file in the batch both land; an empty batch changes nothing."""
    names = batch.select(F.col("filename").alias("b_name")).distinct()
    kept = fact.join(names, F.col("filename") == F.col("b_name"), "left_anti")
    return kept.unionByName(batch.select(*fact.columns))


def ledger_rows(pending: DataFrame, validated: DataFrame, run_time) -> DataFrame:
    """One ledger row per processed file name: its path, verdict and reason."""
    v = validated.select(F.col("path").alias("v_path"), "status", "reason")
    return pending.join(v, F.col("path") == F.col("v_path"), "left").select(
        "filename", "path", "status", "reason", ntz(run_time).alias("created_at")
    )


def correction_rows(workbooks: DataFrame, validated: DataFrame, ledger: DataFrame, run_time) -> DataFrame:
    """Ledger rows for reports sent again under a known name.

    Per file name the accepted workbook with data rows that was uploaded last
    counts (ties: the smallest path). It has a row here unless the ledger's last
    accepted entry names it already. Rejected workbooks have one when first seen.
    """
    uploads = workbooks.select(F.col("path").alias("u_path"), "uploaded_at", "data_rows")
    judged = validated.join(uploads, F.col("path") == F.col("u_path"))
    newest_first = F.struct(-F.unix_micros(F.col("uploaded_at").cast("timestamp")), F.col("path"))
    counting = judged.where("status = 'accepted' AND data_rows > 0").groupBy("filename").agg(F.min_by("path", newest_first).alias("path"))
    loaded = ledger.where("status = 'accepted'").groupBy(F.col("filename").alias("l_name")).agg(F.max_by("path", "created_at").alias("l_path"))
    changed = counting.join(loaded, F.col("filename") == F.col("l_name"), "left").where(~F.col("path").eqNullSafe(F.col("l_path")))
    known = ledger.where("status = 'rejected'").select(F.col("path").alias("k_path"))
    rejected = judged.where("status = 'rejected'").join(known, F.col("path") == F.col("k_path"), "left_anti")
    entries = changed.select("filename", "path", F.lit("accepted").alias("status"), F.lit(None).cast("string").alias("reason"))
    return entries.unionByName(rejected.select("filename", "path", "status", "reason")).withColumn("created_at", ntz(run_time))


# ---------------------------------------------------------------- reports
def call_results_daily(fact: DataFrame) -> DataFrame:
    """Calls, debtors and collectors per day, campaign, status and substatus."""
    return fact.groupBy("calldate", "campaign", "status", "substatus").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("caseid2").alias("debtors"),
        F.count_distinct("userid").alias("collectors"),
    )


def collector_call_summary(fact: DataFrame) -> DataFrame:
    """Calls, distinct debtors and report files per collector and day."""
    return fact.groupBy("userid", "calldate").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("caseid2").alias("debtors"),
        F.count_distinct("filename").alias("files"),
    )


def duplicate_call_rows(fact: DataFrame) -> DataFrame:
    """Fact rows occurring more than once (all 25 columns, NULLs equal)."""
    return (
        fact.groupBy(*CALL_RESULT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def amount_value(text: Column) -> Column:
    """A typed amount such as ``1,250,000`` or ``725000`` as a decimal; NULL
    when the text is not a plain number once thousands commas are removed."""
    plain = F.regexp_replace(text, ",", "")
    return F.when(plain.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), plain.try_cast("decimal(18,2)"))


def promise_to_pay_daily(fact: DataFrame) -> DataFrame:
    """Promise-to-pay outcomes per call day and campaign: calls, calls whose
    substatus is ``PTP`` (any case, surrounding spaces ignored), distinct
    debtors who promised, and the promised amount where it parses."""
    ptp = F.upper(F.trim(F.col("substatus"))) == "PTP"
    return fact.groupBy("calldate", "campaign").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(ptp).alias("ptp_calls"),
        F.count_distinct(F.when(ptp, F.col("caseid2"))).alias("ptp_debtors"),
        F.sum(F.when(ptp, amount_value(F.col("ptpamount")))).alias("ptp_amount"),
    )


def collector_ptp_followups(fact: DataFrame, as_of) -> DataFrame:
    """Promise-to-pay calls per collector, and those due for follow-up.

    A promise is a call with substatus ``PTP`` (any case, spaces ignored), a
    case id and a promised date that parses as ``YYYY-MM-DD``. It is due for
    follow-up when the promised date is before ``as_of`` and no later call to
    the same case exists (call time = call date plus time of day, midnight
    when the time is missing). The latest call per case is an aggregate,
    joined back on the case, so a case with a very long call history is
    combined map-side rather than sorted in one task.
    """
    call_time = F.try_to_timestamp(
        F.concat_ws(" ", F.col("calldate").cast("string"), F.coalesce(F.col("timedate"), F.lit("00:00:00"))),
        F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]"),
    ).cast("timestamp_ntz")
    calls_with_time = fact.select("userid", "caseid2", "substatus", "ptpdate", call_time.alias("call_time"))
    latest = (
        calls_with_time.where(F.col("caseid2").isNotNull())
        .groupBy(F.col("caseid2").alias("l_case"))
        .agg(F.max("call_time").alias("last_call"))
    )
    promised = F.try_to_date(F.col("ptpdate"), "yyyy-MM-dd")
    promises = calls_with_time.where(
        (F.upper(F.trim(F.col("substatus"))) == "PTP") & F.col("caseid2").isNotNull() & promised.isNotNull()
        & F.col("ptpdate").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    ).withColumn("promised", promised)
    due = (F.col("promised") < F.lit(str(as_of)).cast("date")) & ~F.coalesce(
        F.col("last_call") > F.col("call_time"), F.lit(False)
    )
    return (
        promises.join(latest, F.col("caseid2") == F.col("l_case"), "left")
        .groupBy("userid")
        .agg(F.count(F.lit(1)).alias("ptp_calls"), F.count_if(due).alias("followups_due"))
    )
