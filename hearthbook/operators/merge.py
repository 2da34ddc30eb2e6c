"""Upserts as new snapshots, change logs, reject logs and whole-or-nothing publishing.

Parquet has no in-place MERGE, so an upsert computes the complete new table and writes it to
a new folder; the old snapshot stays readable until the new one has committed. Spark's file
commit writes `_SUCCESS` only when every task has finished, so a folder without it is an
interrupted write and is never read.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in source, plus every source row: matches are replaced,
    new keys added, nothing deleted. Source keys must already be unique."""
    keys = list(keys)
    return target.join(source.select(*keys), keys, "left_anti").unionByName(source.select(*target.columns))


def change_log(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each source row with action 'UPDATE' when its key is in target (changed or not), else 'INSERT'.

    The target's keys are semi-joined with the source's first, so only keys present in both
    travel; the target, which grows with history, is scanned but never shuffled whole when the
    incoming batch is small enough to broadcast.
    """
    keys = list(keys)
    present = (target.select(*keys).join(source.select(*keys), keys, "left_semi").distinct()
               .withColumn("_present", F.lit(True)))
    return (source.join(present, keys, "left")
            .select(F.when(F.col("_present"), F.lit("UPDATE")).otherwise(F.lit("INSERT")).alias("action"),
                    *[F.col(c) for c in source.columns]))


def changed_values(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Values that differ between two states of a table's rows: row_id, column_name, old_value and new_value, as text.

    Rows are matched by `key`; those in one state only give nothing. NULL differs from every value but NULL.
    """
    columns = [c for c in before.columns if c != key]
    new = after.select(F.col(key), *[F.col(c).alias(f"_new_{c}") for c in columns])
    pairs = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_new_{c}")), F.struct(
        F.lit(c).alias("column_name"), F.col(c).cast("string").alias("old_value"), F.col(f"_new_{c}").cast("string").alias("new_value")))
        for c in columns])
    return (before.join(new, key).select(F.col(key).cast("long").alias("row_id"), F.explode(F.array_compact(pairs)).alias("value"))
            .select("row_id", "value.*"))


def reasons(*rules: tuple[Column, str]) -> Column:
    """Array of reason codes, one for each rule whose condition is true (NULL counts as false)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in rules]))


def reject_log(classified: DataFrame, source_cols: Sequence[str], reasons_col: str = "reasons") -> DataFrame:
    """One row per source row and broken rule: the source fields and the reason code."""
    return classified.select(*source_cols, F.explode(reasons_col).alias("reason"))


def stable_id(*cols: Column) -> Column:
    """A positive long id derived from a natural key, so reruns give the same ids."""
    return F.xxhash64(*cols).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds a finished write."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))


def materialize(df: DataFrame, path: str, reuse: bool = False) -> DataFrame:
    """Write a DataFrame as Parquet to `path` and read it back, cutting its lineage.

    With reuse, a folder that already holds a finished write is read instead of recomputed,
    which lets an interrupted multi-step job resume where it stopped.
    """
    spark = df.sparkSession
    if not (reuse and committed(spark, path)):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def join_path(*parts: str) -> str:
    return os.path.join(*parts) if "://" not in parts[0] else "/".join(p.strip("/") for p in parts)
