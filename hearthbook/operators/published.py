"""Tables that readers see whole: each write adds a version, and the newest version is the table.

Data files are written to a folder of their own, `run=<id>`, and never changed. A version is a small
file that lists which folder holds each partition; it is written last, in one step. So a failed write
leaves the table as it was, a rerun replaces what readers see instead of adding to it, and a merge
writes only the partitions that it touches. Folders that no version names any more can be deleted by
whoever runs the cluster, once no reader uses them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthbook.session import dataset_dir

RUN_COL = "run"
VERSIONS = "_versions"


def touched_partitions(current: DataFrame, rows: DataFrame, gone: DataFrame, keys: Sequence[str], partition_by: Mapping[str, str]) -> list[tuple]:
    """The partitions that a merge changes: where `rows` belong, and where the rows with the keys in `gone` are now.

    Only keys and partition columns are read. The list is as long as the table has partitions, at most.
    """
    place = [F.expr(e).alias(name) for name, e in partition_by.items()]
    before = current.join(gone.select(*keys), list(keys), "left_semi").select(*place).distinct()
    found = rows.select(*place).distinct().union(before).distinct().collect()
    return sorted((tuple(r) for r in found), key=str)


def in_partitions(partitions: Sequence[tuple], partition_by: Mapping[str, str]) -> Column:
    """Whether a row lies in one of the partitions, whose values are whole numbers."""
    label = F.concat_ws("/", *[F.coalesce(F.expr(e).cast("string"), F.lit("-")) for e in partition_by.values()])
    return label.isin(["/".join("-" if v is None else str(v) for v in p) for p in partitions]) if partitions else F.lit(False)


class PublishedTable:
    """A versioned table under `folder`, partitioned by the given whole-number columns, if any.

    `partition_by` maps each partition column's name to the SQL expression that gives it.
    """

    def __init__(self, spark: SparkSession, folder: str, partition_by: Mapping[str, str] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.partition_by = dict(partition_by or {})

    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{VERSIONS}/{name}")

    def _files(self):
        path = self._path("x")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """The numbers of all versions, oldest first."""
        files, folder = self._files(), self._path("x").getParent()
        names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith("."))

    def _load(self, version: int) -> dict:
        text = self.spark.read.text(self._path(f"{version:010d}.json").toString(), wholetext=True).first()[0]
        return json.loads(text)

    def _commit(self, schema: T.StructType, parts: dict[str, str]) -> None:
        """Write the list of partitions under the next free number; fails if another writer was first."""
        latest = (self.versions() or [0])[-1]
        jvm, draft = self.spark.sparkContext._jvm, self._path(f".draft-{uuid.uuid4().hex}")
        out = self._files().create(draft)
        out.write(json.dumps({"schema": schema.json(), "parts": parts}).encode())
        out.close()
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        no_overwrite = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        context.rename(draft, self._path(f"{latest + 1:010d}.json"), no_overwrite)

    def _write(self, rows: DataFrame) -> tuple[T.StructType, dict[str, str]]:
        """Write rows to a new run folder; their schema, and the folder of each partition."""
        run = f"{RUN_COL}=r{uuid.uuid4().hex[:12]}"
        columns = [F.col(c) for c in rows.columns if c not in self.partition_by]
        placed = rows.select(*columns, *[F.expr(e).cast("int").alias(name) for name, e in self.partition_by.items()])
        if self.partition_by:
            # Gathers a partition's rows and splits them by size, so each has as many files as it needs.
            placed = placed.hint("rebalance", *self.partition_by)
        path = f"{self.folder}/{run}"
        placed.write.partitionBy(*self.partition_by).parquet(path)
        # Data columns come back nullable.
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in placed.schema.fields])
        files = self.spark.read.schema(schema).parquet(path).inputFiles()
        return schema, {f.rsplit("/", 1)[0].split(f"/{run}", 1)[1].strip("/"): run for f in files}

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make `rows` the whole table, and read it back."""
        self._commit(*self._write(rows))
        return self.read()

    def merge(self, rows: DataFrame, keys: Sequence[str], removed: DataFrame | None = None) -> DataFrame:
        """Rows with a known key replace the stored ones, others are added; keys must be unique in `rows`.

        Stored rows whose key is in `removed` but not in `rows` go. Only the partitions that gain or lose a row
        are written anew. A row whose new partition differs from its old one leaves the old one. If nothing
        differs from what is stored, no version is added.
        """
        if not self.versions():
            return self.replace(rows)
        current, keys = self.read(), list(keys)
        rows = rows.select(*[c for c in rows.columns if c not in self.partition_by],
                           *[F.expr(e).cast("int").alias(name) for name, e in self.partition_by.items()]).select(*current.columns)
        known = current.join(rows.select(*keys), keys, "left_semi")
        changed = rows.subtract(known.select(*current.columns))
        gone = changed.select(*keys)
        if removed is not None:
            gone = gone.unionByName(removed.select(*keys).join(rows.select(*keys), keys, "left_anti"))
        places = {name: name for name in self.partition_by}
        touched = touched_partitions(current, changed, gone, keys, places)
        if not touched:
            return current
        names = ["/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(self.partition_by, p)) for p in touched]
        parts = self._load(self.versions()[-1])["parts"]
        kept = self._read_parts({n: parts[n] for n in names if n in parts}, current.schema).join(gone, keys, "left_anti")
        schema, written = self._write(kept.unionByName(changed))
        self._commit(schema, {**{n: run for n, run in parts.items() if n not in names}, **written})
        return self.read()

    def _read_parts(self, parts: Mapping[str, str], schema: T.StructType) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        full = T.StructType([*schema.fields, T.StructField(RUN_COL, T.StringType())])
        paths = [f"{self.folder}/{run}/{part}".rstrip("/") for part, run in parts.items()]
        return self.spark.read.schema(full).option("basePath", self.folder).parquet(*paths).select(*schema.fieldNames())

    def read(self, version: int | None = None) -> DataFrame:
        """The newest version, or an older one by its number."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing is published in {self.folder}")
        found = self._load(versions[-1] if version is None else version)
        return self._read_parts(found["parts"], T.StructType.fromJson(json.loads(found["schema"])))


def published_table(spark: SparkSession, source: str, name: str, partition_by: Mapping[str, str] | None = None) -> PublishedTable:
    """The published table of that name among those derived from the stored tables in `source`."""
    return PublishedTable(spark, f"{dataset_dir(spark, source)}/tables/{name}", partition_by)
