"""Readers for the administrator's text files: delimited rows and JSON arrays. Every field is read as
text; imports validate and cast afterwards.

Large files are split among tasks. What a task can't know from its own split, the number of lines
before it or whether it begins inside a JSON object, is worked out from one small summary per split.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthbook.model import text_schema

SPLIT = ["file", "split"]


def _splits(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Lines (or what lies between separators) with their file and where in it the task's split begins."""
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    return reader.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"))


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under `path`: file, line_no (from 1 in each file) and line."""
    rows = _splits(spark, path).withColumn("_id", F.monotonically_increasing_id())
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*SPLIT).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .select(*SPLIT, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    # One row per split of a file.
    placed = rows.join(F.broadcast(starts), SPLIT)
    return placed.select("file", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), F.col("value").alias("line"))


def read_delimited(spark: SparkSession, path: str, columns: Sequence[str], sep: str = ";", first_row: int = 2,
                   with_lines: bool = False) -> DataFrame:
    """Delimited UTF-8 text read by position into text columns.

    Rows before `first_row` (1-based) are skipped: 2 means one header line. No quoting is applied, so
    separators inside fields split them, as in a plain bulk load. Empty lines are dropped, but count.
    With `with_lines`, `file` and `line_no` say where each row comes from.
    """
    options = {"sep": sep, "quote": "\u0000"}
    if first_row <= 2 and not with_lines:
        return (spark.read.schema(text_schema(list(columns))).options(**options)
                .option("header", first_row == 2).option("mode", "PERMISSIVE").csv(path))
    lines = numbered_lines(spark, path).where((F.col("line_no") >= first_row) & (F.col("line") != ""))
    ddl = ", ".join(f"`{c}` string" for c in columns)
    parsed = lines.select("file", "line_no", F.from_csv("line", ddl, options).alias("r"))
    return parsed.select(*(["file", "line_no"] if with_lines else []), "r.*")


# JSON arrays. The text is cut at every closing brace, so that Spark can split it anywhere. Going through
# a split, a task only needs to know whether it begins inside a string, and how many braces are open.

_STRING = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"', re.S)
_STRING_END = re.compile(r'[^"\\]*(?:\\.[^"\\]*)*"', re.S)


def _braces(part: str, in_string: bool) -> tuple[bool, int]:
    """For text up to a closing brace: whether that brace is part of a string, and by how many open braces the part changes the depth."""
    if in_string:
        end = _STRING_END.match(part)
        if end is None:
            return True, 0
        part = part[end.end():]
    outside, quote, _ = _STRING.sub("", part).partition('"')
    return bool(quote), outside.count("{") - (not quote)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each split and both ways in which it may begin: how it ends, its change of depth and its lowest depth."""
    found: dict[tuple, list] = {}
    for batch in batches:
        for part, *split in zip(*[c.to_pylist() for c in batch.columns]):
            for begin in (False, True):
                state = found.setdefault((*split, begin), [begin, 0, 0])
                state[0], change = _braces(part, state[0])
                state[1] += change
                state[2] = min(state[2], state[1])
    rows = [(*key, *state) for key, state in found.items()]
    names = ["file", "split", "begins_inside", "ends_inside", "change", "lowest"]
    kinds = [pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.int64(), pa.int64()]
    yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)


def _carry(splits: pd.DataFrame) -> pd.DataFrame:
    """How each split of one file begins: in_string, depth, and the split in which the open object began."""
    inside, depth, began, rows = False, 0, 0, []
    facts = {(r.split, r.begins_inside): r for r in splits.itertuples()}
    for split in sorted(set(splits["split"])):
        rows.append((splits["file"].iloc[0], split, inside, depth, began))
        fact = facts[split, inside]
        if depth + fact.lowest <= 0:
            began = split
        inside, depth = fact.ends_inside, max(depth + fact.change, 0)
    return pd.DataFrame(rows, columns=["file", "split", "in_string", "depth", "began"])


def _objects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of every object; of those that cross a border between splits, the part in this split."""
    here, parts, inside, depth, began = None, [], False, 0, None
    out: list[tuple] = []

    def cut(open_in: int | None) -> None:
        if parts:
            out.append((here[0], open_in, here[1], "".join(parts)))
            parts.clear()

    for batch in batches:
        for part, file, split, *start in zip(*[c.to_pylist() for c in batch.columns]):
            if (file, split) != here:
                cut(began)
                here, (inside, depth, began) = (file, split), start
                began = began if depth else split
                whole = depth == 0
            was_inside = inside
            inside, change = _braces(part, inside)
            if depth == 0 and not was_inside:
                first = part.find("{")
                if first < 0:  # commas and brackets between objects, or what follows the last one
                    continue
                part = part[first:]
            parts.append(part + "}")
            depth += change
            if depth == 0 and not inside:
                cut(None if whole else began)
                whole, began = True, split
        yield _pieces(out)
        out.clear()
    cut(began)
    yield _pieces(out)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                      ["file", "began", "split", "text"])


def read_json_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The objects of files that hold one JSON array each (or objects one after another), with a given schema.

    One large array is read by many tasks, however its lines are broken. Fields that don't fit the
    schema are null; so are all fields of an object that isn't valid JSON.
    """
    parts = _splits(spark, path, "}")
    starts = (parts.mapInArrow(_summarise, "file string, split long, begins_inside boolean, ends_inside boolean, change long, lowest long")
              .groupBy("file").applyInPandas(_carry, "file string, split long, in_string boolean, depth long, began long"))
    # One row per split of a file.
    pieces = (parts.join(F.broadcast(starts), SPLIT).select("value", *SPLIT, "in_string", "depth", "began")
              .mapInArrow(_objects, "file string, began long, split long, text string"))
    ordered = F.array_sort(F.collect_list(F.struct("split", "text")))
    joined = (pieces.where(F.col("began").isNotNull()).groupBy("file", "began")
              .agg(F.array_join(ordered["text"], "").alias("text")))
    texts = pieces.where(F.col("began").isNull()).select("text").unionByName(joined.select("text"))
    return texts.select(F.from_json("text", schema).alias("r")).select("r.*")
