"""Reading a corpus folder and keeping intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthbook.session import shared_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a fresh folder of the shared folder and read it back.

    Later steps then start from files that every executor can read, so losing an executor
    costs at most the step at hand.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/hearthbook/corpus/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """Add each row's place in the order of the given columns, counted from 0 over the whole table.

    Rows are range partitioned and sorted, so every task numbers a stretch of its own; how many rows
    the stretches before it have comes from one count per partition. `df` is read twice, so it should
    be a stored table or cheap to make.
    """
    row_bits = 33  # monotonically_increasing_id holds the row's place within its partition in these bits
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    staged = stored(sorted_rows.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    stretch = F.shiftright("_at", row_bits)
    earlier = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (staged.groupBy(stretch.alias("_stretch")).agg(F.count(F.lit(1)).alias("_rows"))
              .select("_stretch", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")))
    # One row per partition, however large the table is.
    placed = staged.join(F.broadcast(starts), stretch == F.col("_stretch"))
    place = F.col("_start") + F.col("_at").bitwiseAND(F.lit(2 ** row_bits - 1))
    return placed.withColumn(name, place).drop("_at", "_stretch", "_start")


def without(docs: DataFrame, gone: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The documents whose id isn't among the doc_id of `gone`.

    The ids are stored first: Spark then knows their size, and broadcasts them only while they
    are few; otherwise it shuffles the documents.
    """
    ids = stored(gone.select(F.col("doc_id").alias("_gone")).where(F.col("_gone").isNotNull()).distinct(), "removed-ids")
    return docs.join(ids, F.col(doc_id) == F.col("_gone"), "left_anti")
