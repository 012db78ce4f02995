"""Workbook decoding: texts, numbers and dates of several programs, and workbooks that cannot be used."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest

SHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def _workbook(strings: list[str], rows: str, settings: str = "") -> bytes:
    """A minimal .xlsx as spreadsheet programs save it: shared strings and a sheet in a subfolder."""
    shared = "".join(f"<si><t>{s}</t></si>" for s in strings)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{SHEET_NS}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/'
                   'relationships">' + settings + '<sheets><sheet name="Data" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId7" Type="worksheet" Target="worksheets/sheet3.xml"/>'
                   '<Relationship Id="rId8" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings" '
                   'Target="sharedStrings.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{SHEET_NS}">{shared}</sst>')
        z.writestr("xl/worksheets/sheet3.xml", f'<worksheet xmlns="{SHEET_NS}"><sheetData>{rows}</sheetData></worksheet>')
    return buf.getvalue()


HEADER = "".join(f'<c t="inlineStr"><is><t>{name}</t></is></c>' for name in (
    "PRICE", "Invoice Date", "Invoice", "StockCode", "Description", "Quantity", "Customer ID", "Country"))


def test_unusable_workbooks_are_set_aside(spark, warehouse_root):
    from tillroll.plans import lines
    from tillroll.sources.sinks import Warehouse

    # made-up deliveries for the test: one sound and delivered twice, the others damaged on purpose
    body = '<row r="2"><c><v>1.5</v></c></row>'
    good = _workbook([], f'<row r="1">{HEADER}</row>{body}')
    broken_xml = _workbook([], f'<row r="1">{HEADER}</row>{body}<row')
    no_price = _workbook([], f'<row r="1">{HEADER.replace("PRICE", "Amount")}</row>{body}')
    day = dt.datetime(2011, 5, 2, 7)
    files = [("good", day, good), ("good", day, good), ("good", day + dt.timedelta(7), good), ("cut", day, good[:200]),
             ("broken", day, broken_xml), ("no_price", day, no_price), ("null", day, None), ("empty", day, b"")]
    folder = tempfile.mkdtemp(prefix="run-xlsx-", dir="/tmp")
    (spark.createDataFrame(files, "source_file string, loaded_at timestamp_ntz, content binary")
     .write.parquet(f"{folder}/workbook_files.parquet"))
    landed = lines.land_workbooks(spark, folder, warehouse_root).collect()
    assert sorted((r["source_file"], r["loaded_at"], r["source_row"], r["price"]) for r in landed) == [
        ("good", day, 2, "1.5"), ("good", day + dt.timedelta(7), 2, "1.5")]
    rejected = {r["source_file"]: r["problem"] for r in Warehouse(spark, warehouse_root).read("rejected_workbooks").collect()}
    assert set(rejected) == {"cut", "broken", "no_price", "null", "empty"}
    assert rejected["no_price"] == "missing columns: price"
