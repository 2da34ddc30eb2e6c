"""Spark session settings and the shared folder where jobs write their tables."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and splits skewed
# partitions at run time; ANSI mode makes bad casts fail loudly (imports use try_cast).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "hearthbook", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the library's defaults; `conf` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`, where jobs keep their tables.

    Executors can be lost at any time, so intermediate and published tables must live on
    storage every node sees. The folder is read from the session and never invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def dataset_dir(spark: SparkSession, source: str) -> str:
    """A stable folder under the shared folder for tables derived from one source location."""
    where = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(where.encode()).hexdigest()[:10]
    name = os.path.basename(source.rstrip("/")) or "data"
    return f"{shared_dir(spark)}/hearthbook/{name}-{tag}"


def new_run_dir(spark: SparkSession, source: str, job: str) -> str:
    """A fresh folder for one run of a job; runs never share or overwrite each other's files."""
    return f"{dataset_dir(spark, source)}/runs/{job}-{uuid.uuid4().hex[:12]}"
