"""Reader for spreadsheet workbooks (XLSX): every cell is read as text."""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hearthbook.model import text_schema

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
RELATION_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
#: Rows that a task holds at a time.
BATCH_ROWS = 10_000


def _elements(file, tag: str) -> Iterator[ET.Element]:
    """The elements with that tag, one at a time; each is dropped from the tree before the next is read."""
    parents: list[ET.Element] = []
    for event, element in ET.iterparse(file, events=("start", "end")):
        if event == "start":
            parents.append(element)
            continue
        parents.pop()
        if element.tag == MAIN + tag:
            yield element
            if parents:
                parents[-1].clear()


def _text(node: ET.Element) -> str:
    """The node's text without phonetic guides."""
    runs = [node, *node.findall(f"{MAIN}r")]
    return "".join(t.text or "" for run in runs for t in run.findall(f"{MAIN}t"))


def _column(reference: str) -> int:
    """Position of a cell from its reference: A1 is 0, AB7 is 27."""
    n = 0
    for letter in re.match("[A-Z]+", reference).group():
        n = n * 26 + ord(letter) - 64
    return n - 1


def _value(cell: ET.Element, shared: list[str]) -> str | None:
    kind, value = cell.get("t"), cell.find(f"{MAIN}v")
    if kind == "inlineStr":
        text = cell.find(f"{MAIN}is")
        return None if text is None else _text(text)
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    return {"1": "TRUE", "0": "FALSE"}.get(value.text) if kind == "b" else value.text


def _sheet_path(book: zipfile.ZipFile, sheet: str | None) -> str | None:
    sheets = ET.fromstring(book.read("xl/workbook.xml")).iter(f"{MAIN}sheet")
    chosen = next((s.get(RELATION_ID) for s in sheets if sheet in (None, s.get("name"))), None)
    targets = {r.get("Id"): r.get("Target") for r in ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
    if chosen is None:
        return None
    target = targets[chosen]
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def sheet_rows(content: bytes, sheet: str | None = None) -> Iterator[tuple[int, list[str | None]]]:
    """Row numbers and cells of a worksheet, the first unless named; a workbook without that sheet has none."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        path = _sheet_path(book, sheet)
        if path is None:
            return
        shared: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            with book.open("xl/sharedStrings.xml") as file:
                shared = [_text(item) for item in _elements(file, "si")]
        with book.open(path) as file:
            last = 0
            for row in _elements(file, "row"):
                last = int(row.get("r") or last + 1)
                cells: dict[int, str | None] = {}
                for cell in row.findall(f"{MAIN}c"):
                    at = _column(cell.get("r")) if cell.get("r") else max(cells, default=-1) + 1
                    cells[at] = _value(cell, shared)
                yield last, [cells.get(k) for k in range(max(cells, default=-1) + 1)]


def read_xlsx(spark: SparkSession, path: str, columns: Sequence[str], sheet: str | None = None, first_row: int = 2) -> DataFrame:
    """Worksheet rows of every workbook under `path`, by position into text columns, with source_file and source_row.

    Each workbook is read by one task. Its sheet is parsed as it is unpacked and passed on in batches,
    so a task holds the packed file, the texts that its cells share and BATCH_ROWS rows.
    """
    schema = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("source_row", T.IntegerType()),
                           *text_schema(list(columns)).fields])
    width = len(columns)

    def rows(file: str, content: bytes) -> Iterator[tuple]:
        for number, cells in sheet_rows(content, sheet):
            if number >= first_row:
                yield (file, number, *(cells + [None] * width)[:width])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int32(), *[pa.string()] * width]
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                found = rows(file.as_py(), content.as_py())
                while part := list(islice(found, BATCH_ROWS)):
                    yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in part], kind) for k, kind in enumerate(kinds)], schema.names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")
    return files.mapInArrow(decode, schema)
