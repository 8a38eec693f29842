"""Call-report workbooks dropped as files: list them and decode their first
sheet into rows of text cells on the executors.

Listing reads only file metadata (the ``binaryFile`` source skips the bytes
when ``content`` is not selected). Decoding deals whole files to tasks, small ones
several at a time, with no shuffle of file bytes, and runs a small Office Open XML reader on each: shared and
inline strings, sparse cells, first sheet only. A file that is not a readable
workbook yields one row with NULL ``row_number`` and ``cells`` instead of
failing the job.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import uuid
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("row_number", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

# The decoder runs in Python workers. Shipping this module's functions by
# value lets the workers run it without the package being installed there;
# it depends only on the standard library and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")

# Built-in number formats of spreadsheets that show dates, and those that show times only.
_DATE_FORMATS = frozenset([*range(14, 18), 22, *range(27, 37), *range(50, 59)])
_TIME_FORMATS = frozenset([*range(18, 22), *range(45, 48)])
# Parts of a custom format that are shown literally: quoted or escaped text, colours and conditions.
_LITERAL = re.compile(r'"[^"]*"|\\.|_.|\*.|\[(?![hms]+\])[^\]]*\]', re.I)


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """Concatenated text of a string item (plain or rich-text runs)."""
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _first_sheet_name(zf: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    sheet = next(workbook.iter(f"{_MAIN}sheet"))
    rel_id = sheet.get(f"{_REL}id")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise KeyError("first sheet not found")


def _temporal_styles(zf: zipfile.ZipFile) -> dict[int, str]:
    """Cell styles that show a number as a ``date`` or a ``time``."""
    if "xl/styles.xml" not in zf.namelist():
        return {}
    styles = ElementTree.fromstring(zf.read("xl/styles.xml"))
    custom = {int(n.get("numFmtId")): _LITERAL.sub("", n.get("formatCode", "")).lower() for n in styles.iter(f"{_MAIN}numFmt")}
    found: dict[int, str] = {}
    formats = styles.find(f"{_MAIN}cellXfs")
    for style, xf in enumerate(formats if formats is not None else []):
        number = int(xf.get("numFmtId", 0))
        code = custom.get(number, "")
        if number in _DATE_FORMATS or "y" in code or "d" in code:
            found[style] = "date"
        elif number in _TIME_FORMATS or "h" in code or "s" in code:
            found[style] = "time"
    return found


def _temporal_text(serial: str, kind: str, from_1904: bool) -> str:
    """A stored day number as ``YYYY-MM-DD``, ``HH:MM:SS``, or both when a date has a time of day."""
    seconds = round(float(serial) * 86_400)
    days, rest = divmod(seconds, 86_400)
    clock = f"{rest // 3600:02}:{rest // 60 % 60:02}:{rest % 60:02}"
    if kind == "time" and days == 0:
        return clock
    # The 1900 system counts a 29 February 1900 that never was.
    start = dt.date(1904, 1, 1) if from_1904 else dt.date(1899, 12, 30) if days >= 60 else dt.date(1899, 12, 31)
    day = (start + dt.timedelta(days=days)).isoformat()
    return f"{day} {clock}" if rest else day


def read_first_sheet(data: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """(row number, cells) for each non-empty row of the first sheet.

    A number shown as a date or time becomes its text, ``YYYY-MM-DD`` or
    ``HH:MM:SS``; any other cell keeps its text as stored.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        temporal = _temporal_styles(zf)
        settings = ElementTree.fromstring(zf.read("xl/workbook.xml")).find(f"{_MAIN}workbookPr")
        from_1904 = settings is not None and settings.get("date1904", "0") in ("1", "true")
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            for _, node in ElementTree.iterparse(zf.open("xl/sharedStrings.xml")):
                if node.tag == f"{_MAIN}si":
                    shared.append(_text_of(node))
                    node.clear()
        for _, row in ElementTree.iterparse(zf.open(_first_sheet_name(zf))):
            if row.tag != f"{_MAIN}row":
                continue
            values: dict[int, str] = {}
            next_col = 0
            for cell in row.iter(f"{_MAIN}c"):
                ref = _CELL_REF.match(cell.get("r", ""))
                col = _column_index(ref.group(1)) if ref else next_col
                next_col = col + 1
                kind = cell.get("t")
                v = cell.find(f"{_MAIN}v")
                if kind == "inlineStr":
                    node = cell.find(f"{_MAIN}is")
                    values[col] = _text_of(node) if node is not None else ""
                elif kind == "s" and v is not None:
                    values[col] = shared[int(v.text)]
                elif v is not None:
                    shown = temporal.get(int(cell.get("s", 0))) if kind in (None, "n") and v.text else None
                    values[col] = _temporal_text(v.text, shown, from_1904) if shown else v.text or ""
            if values:
                width = max(values) + 1
                yield int(row.get("r")), [values.get(i) for i in range(width)]
            row.clear()


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, stamp, content in zip(batch["path"], batch["uploaded_at"], batch["content"]):
            try:
                # Read to the end first: a file damaged half-way must leave none of its rows.
                rows = [(path, stamp, n, cells) for n, cells in read_first_sheet(bytes(content))]
            except Exception:
                rows = [(path, stamp, None, None)]
            out.extend(rows)
        yield pd.DataFrame(out, columns=["path", "uploaded_at", "row_number", "cells"])


def list_drop(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Files below ``root``: path relative to it, upload time and size.
    Only metadata is read."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root).select("path", "modificationTime", "length")
    return relative_files(files, spark, root)


def relative_files(files: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    """Listed files with their full name (file), path relative to ``root`` and upload time."""
    from arrears.sinks.fs import HadoopFS

    base = HadoopFS(spark).qualify(root).rstrip("/") + "/"
    return files.select(
        F.col("path").alias("file"),
        F.when(F.col("path").startswith(base), F.expr(f"substring(path, {len(base) + 1})"))
        .otherwise(F.col("path")).alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        *[c for c in files.columns if c not in ("path", "modificationTime")],
    )


def decoded_rows(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """The decode plan: each file's first sheet as rows, paths relative to
    ``root``. Narrow from the scan to the output: no file bytes are shuffled."""
    listed = relative_files(files.select("path", "modificationTime", "content"), spark, root)
    return listed.select("path", "uploaded_at", "content").mapInPandas(_decode_batches, DECODED_SCHEMA)


def decode_files(spark: SparkSession, files: DataFrame, root: str, out_folder: str) -> DataFrame:
    """Decode a ``binaryFile`` DataFrame (path, modificationTime, content)
    into a new folder below ``out_folder`` and return the decoded rows
    (``DECODED_SCHEMA``), paths relative to ``root``.

    Spark packs small files into one input split, since a task costs more time than
    decoding a usual workbook; no file bytes are shuffled. For this job Arrow batches
    hold one file each, so a task holds one workbook at a time. The decoded rows are
    written once so that later steps do not decode again.
    """
    target = f"{out_folder.rstrip('/')}/decoded-{uuid.uuid4().hex[:12]}"
    batch_size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(batch_size)
    spark.conf.set(batch_size, "1")
    try:
        decoded_rows(spark, files, root).write.mode("errorifexists").parquet(target)
    finally:
        spark.conf.set(batch_size, previous)
    return spark.read.schema(DECODED_SCHEMA).parquet(target)


def decode_workbooks(spark: SparkSession, root: str, out_folder: str, files: list[str] | None = None) -> DataFrame:
    """Decode every file below ``root`` (or only ``files``, full paths)."""
    if files is not None and not files:
        return spark.createDataFrame([], DECODED_SCHEMA)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    raw = reader.load(files) if files is not None else reader.load(root)
    return decode_files(spark, raw, root, out_folder)
