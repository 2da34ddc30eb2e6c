"""Readers of delimited files, JSON arrays and workbooks, over small files cut into many splits.

All names and values below are made up for the tests, odd characters and broken rows included.
"""

from __future__ import annotations

import json
import random
import tracemalloc
import zipfile
from xml.sax.saxutils import escape

import pytest

from hearthbook.sources import files, workbooks


@pytest.fixture
def small_splits(spark):
    """Splits of a few dozen bytes, as if the files were large."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_line_numbers_go_on_across_splits(spark, tmp_path, small_splits):
    lines = {name: [f"{name}{k};x;{'y' * (k % 40)}" if k % 7 else "" for k in range(n)] for name, n in (("a", 200), ("b", 3))}
    for name, rows in lines.items():
        (tmp_path / f"{name}.txt").write_text("\n".join(rows) + "\n")
    found = files.numbered_lines(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() > 20
    assert {(r.file[-5], r.line_no, r.line) for r in found.collect()} == {(n, k, line) for n, rows in lines.items() for k, line in enumerate(rows, 1)}
    # The first 150 lines reach far beyond the first split.
    late = files.read_delimited(spark, str(tmp_path), ["id", "x"], first_row=151, with_lines=True).collect()
    assert sorted((r.line_no, r.id, r.x) for r in late) == [(k, f"a{k - 1}", "x") for k in range(151, 201) if (k - 1) % 7]


def made_up_documents(n):
    draw = random.Random(5)
    odd = ["}", "{", '"', "\\", "\\\"}", "é{", "\n", "}]", "a, b", "", "{\"k\": 1}", "] "]
    return [{"_id": {"$oid": f"{k:024x}"}, "text": "".join(draw.choices(odd, k=draw.randrange(30))), "items": [{"n": str(j)} for j in range(k % 4)]}
            for k in range(n)]


@pytest.mark.parametrize("indent,separator", [(None, None), (2, None), (None, "\n")])
def test_one_large_array_is_read_by_many_tasks(spark, tmp_path, small_splits, indent, separator):
    documents = made_up_documents(120)
    text = json.dumps(documents, indent=indent, ensure_ascii=False) if separator is None else separator.join(map(json.dumps, documents))
    (tmp_path / "docs.json").write_text(text + "\n")
    (tmp_path / "more.json").write_text("[]")
    schema = spark.createDataFrame([], "_id struct<`$oid`: string>, text string, items array<struct<n: string>>").schema
    found = files.read_json_documents(spark, str(tmp_path), schema)
    assert files._splits(spark, str(tmp_path), "}").rdd.getNumPartitions() > 50
    rows = {r._id["$oid"]: (r.text, [i.n for i in r["items"]]) for r in found.collect()}
    assert rows == {d["_id"]["$oid"]: (d["text"], [i["n"] for i in d["items"]]) for d in documents}


def test_objects_that_do_not_fit_the_schema_give_nulls(spark, tmp_path):
    (tmp_path / "docs.json").write_text('[{"a": "1", "extra": {}}, {"b": 2}, {"a": {"x": "y"}}, {oops}, {}]')
    schema = spark.createDataFrame([], "a string").schema
    found = [r.a for r in files.read_json_documents(spark, str(tmp_path), schema).collect()]
    assert sorted(found, key=str) == ["1", None, None, None, '{"x":"y"}']


def write_workbook(path, rows, shared=False, name="Datos"):
    """A workbook with one sheet; None leaves a cell out."""
    texts = [v for row in rows for v in row if v is not None]

    def cell(value, r, c):
        where = f'r="{chr(65 + c)}{r}"'
        if shared:
            return f'<c {where} t="s"><v>{texts.index(value)}</v></c>'
        return f'<c {where} t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'

    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as book:
        book.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                      f'<sheets><sheet name="{escape(name)}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                      '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        with book.open("xl/worksheets/sheet1.xml", "w") as sheet:
            sheet.write(f"<worksheet {main}><sheetData>".encode())
            for r, row in enumerate(rows, 1):
                sheet.write(f'<row r="{r}">{"".join(cell(v, r, c) for c, v in enumerate(row) if v is not None)}</row>'.encode())
            sheet.write(b"</sheetData></worksheet>")
        if shared:
            book.writestr("xl/sharedStrings.xml", f"<sst {main}>" + "".join(f"<si><r><t>{escape(t)}</t></r></si>" for t in texts) + "</sst>")


@pytest.mark.parametrize("shared", [False, True])
def test_workbooks_give_their_cells_as_text(spark, tmp_path, shared):
    rows = [["name", "address"], ["  Torre <A> & B ", "Calle 1"], [None, "no name"], [], ["Ñandú", None, "beyond"], ["7.50", "x"]]
    write_workbook(tmp_path / "one.xlsx", rows, shared)
    write_workbook(tmp_path / "two.xlsx", [["name"], ["Other"]], shared, name="Hoja & 2")
    found = workbooks.read_xlsx(spark, str(tmp_path), ["name", "address"]).collect()
    assert sorted(((r.source_file[-8:-5], r.source_row, r.name, r.address) for r in found), key=str) == [
        ("one", 2, "  Torre <A> & B ", "Calle 1"), ("one", 3, None, "no name"), ("one", 4, None, None), ("one", 5, "Ñandú", None),
        ("one", 6, "7.50", "x"), ("two", 2, "Other", None)]
    assert [r.name for r in workbooks.read_xlsx(spark, str(tmp_path), ["name"], sheet="Hoja & 2").collect()] == ["Other"]


def test_memory_does_not_grow_with_the_sheet(tmp_path):
    def peak(n):
        write_workbook(tmp_path / f"{n}.xlsx", [["some text", "more"]] * n)
        content = (tmp_path / f"{n}.xlsx").read_bytes()
        tracemalloc.start()
        assert sum(1 for _ in workbooks.sheet_rows(content)) == n
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return used
    assert peak(40_000) < 1.5 * peak(2_000) + len((tmp_path / "40000.xlsx").read_bytes())
