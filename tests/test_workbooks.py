"""Decoding workbook files on the executors."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from arrears.flows import call_ingest
from arrears.flows.call_ingest import CallIngest
from arrears.functions.calls import is_valid_time_text
from arrears.plans import calls
from arrears.schemas import REQUIRED_CALL_HEADERS
from arrears.session import fresh_folder
from arrears.sinks.table_store import TableStore
from arrears.sources.workbooks import decode_workbooks, decoded_rows, list_drop, read_first_sheet

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def tiny_workbook(sheet_rows: str, shared: list[str], settings: str = "", styles: str = "") -> bytes:
    """A minimal .xlsx with the given <row> elements, shared strings, workbook settings and styles."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml",
                    f'<workbook xmlns="{NS}" xmlns:r="{REL}">{settings}<sheets><sheet name="S" sheetId="1" r:id="rId7"/>'
                    "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    f'<Relationships xmlns="{PKG}"><Relationship Id="rId7" Type="{REL}/worksheet" '
                    'Target="worksheets/first.xml"/></Relationships>')
        zf.writestr("xl/worksheets/first.xml", f'<worksheet xmlns="{NS}"><sheetData>{sheet_rows}</sheetData></worksheet>')
        if styles:
            zf.writestr("xl/styles.xml", f'<styleSheet xmlns="{NS}">{styles}</styleSheet>')
        zf.writestr("xl/sharedStrings.xml",
                    f'<sst xmlns="{NS}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
    return buf.getvalue()


SAMPLE = tiny_workbook(
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>CALLDATE</t></is></c></row>'
    '<row r="3"><c r="B3" t="inlineStr"><is><r><t>08</t></r><r><t>12</t></r></is></c><c r="C3"><v>42</v></c></row>',
    ["USERID"],
)


def test_read_first_sheet_handles_sparse_and_rich_cells():
    assert list(read_first_sheet(SAMPLE)) == [(1, ["USERID", None, "CALLDATE"]), (3, [None, "0812", "42"])]


def test_small_workbooks_share_tasks(spark, tmp_path):
    for k in range(60):
        (tmp_path / f"{k}.xlsx").write_bytes(SAMPLE)
    rows = decode_workbooks(spark, str(tmp_path), fresh_folder(spark, "decode-test"))
    assert len(rows.inputFiles()) < 60
    assert rows.groupBy("path").count().where("count = 2").count() == 60


def test_decode_spreads_files_and_reports_unreadable(spark, tmp_path):
    (tmp_path / "drops").mkdir()
    (tmp_path / "drops" / "good.xlsx").write_bytes(SAMPLE)
    # Made up for the test: bytes that are not a workbook.
    (tmp_path / "drops" / "broken.xlsx").write_bytes(b"not a zip file")
    rows = decode_workbooks(spark, str(tmp_path), fresh_folder(spark, "decode-test"))
    got = sorted((r["path"], r["row_number"], tuple(r["cells"]) if r["cells"] else None) for r in rows.collect())
    assert got == [("drops/broken.xlsx", None, None), ("drops/good.xlsx", 1, ("USERID", None, "CALLDATE")),
                   ("drops/good.xlsx", 3, (None, "0812", "42"))]
    listed = {r["path"] for r in list_drop(spark, str(tmp_path), "*.xlsx").collect()}
    assert listed == {"drops/good.xlsx", "drops/broken.xlsx"}


def test_decode_plan_does_not_shuffle_file_bytes(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(SAMPLE)
    files = spark.read.format("binaryFile").load(str(tmp_path))
    plan = decoded_rows(spark, files, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "MapInPandas" in plan


STYLES = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/><numFmt numFmtId="165" formatCode="[h]:mm:ss"/>'
    '<numFmt numFmtId="166" formatCode="0.0&quot; days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="21"/><xf numFmtId="165"/><xf numFmtId="166"/></cellXfs>'
)


@pytest.mark.parametrize(("settings", "serial"), [("", 46142), ('<workbookPr date1904="1"/>', 46142 - 1462)])
def test_date_and_time_cells_become_text(settings, serial):
    cells = [(1, serial), (2, serial), (3, 0.4314814815), (4, 0.5), (5, 7), (0, 12), (2, serial + 0.25)]
    row = "".join(f'<c s="{style}"><v>{value}</v></c>' for style, value in cells)
    got = list(read_first_sheet(tiny_workbook(f'<row r="1">{row}</row>', [], settings, STYLES)))
    assert got == [(1, ["2026-04-30", "2026-04-30", "10:21:20", "12:00:00", "7", "12", "2026-04-30 06:00:00"])]


def test_damaged_workbooks_leave_no_rows(spark, tmp_path):
    # Made up for the test: a good header, then a shared string that does not exist, and a sheet that is cut off.
    header = '<row r="1"><c t="s"><v>0</v></c></row>'
    (tmp_path / "index.xlsx").write_bytes(tiny_workbook(header + '<row r="2"><c t="s"><v>9</v></c></row>', ["USERID"]))
    (tmp_path / "cut.xlsx").write_bytes(tiny_workbook(header + "<row", ["USERID"]))
    rows = decode_workbooks(spark, str(tmp_path), fresh_folder(spark, "damaged-test"))
    assert sorted((r["path"], r["row_number"]) for r in rows.collect()) == [("cut.xlsx", None), ("index.xlsx", None)]
    verdicts = calls.validate_workbooks(rows, calls.list_workbooks(rows, "c")).collect()
    assert [(r["status"], r["reason"]) for r in verdicts] == [("rejected", "unreadable workbook")]


def test_second_run_opens_no_known_file(spark, tmp_path, monkeypatch):
    cells = "".join(f'<c t="inlineStr"><is><t>{h}</t></is></c>' for h in REQUIRED_CALL_HEADERS)
    (tmp_path / "report_a.xlsx").write_bytes(tiny_workbook(f'<row r="1">{cells}</row>', []))
    (tmp_path / "other.xlsx").write_bytes(b"outside the prefix")
    ingest = CallIngest(spark, TableStore(spark, fresh_folder(spark, "drop-test")), "report")
    ingest.run_drop(str(tmp_path), "2026-10-01 07:00:00")
    assert [r["filename"] for r in ingest.ledger().collect()] == ["report_a.csv"]
    monkeypatch.setattr(call_ingest, "decode_workbooks", lambda *a: pytest.fail("a known file was decoded"))
    ingest.run_drop(str(tmp_path), "2026-10-02 07:00:00")


def test_time_with_a_line_break_is_invalid(spark):
    rows = spark.createDataFrame([("10:11:12",), ("10:11:12\n",)], "t string")
    assert [r[0] for r in rows.select(is_valid_time_text(F.col("t"))).collect()] == [True, False]
