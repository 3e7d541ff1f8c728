"""Result tables for streaming upserts (versioned snapshots and count logs), and stream
sources.

Without a transactional table format, a streaming upsert writes each micro-batch's
merged result as a new version folder ``v=<batch id>`` and then a one-line marker in
``_versions``. A batch that Spark re-runs after a failure rewrites the same version
from the same previous version, so retries are idempotent; readers take the highest
committed version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import SCHEMAS, table_path


def stream_source(spark: SparkSession, root: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``root`` as a file stream with its declared schema.

    A table stored as a single file is matched through a one-file glob, since a file
    stream watches a folder."""
    path = table_path(root, name)
    return stream_folder(spark, path[:-1] + "[" + path[-1] + "]", SCHEMAS[name],
                         max_files_per_trigger)


def stream_folder(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a landing folder (or glob) with a fixed schema."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


class VersionedTable:
    """A table under ``root`` whose every committed version is a full snapshot."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _versions(self) -> DataFrame:
        return self.spark.read.option("basePath", f"{self.root}/_versions") \
            .json(f"{self.root}/_versions/version=*")

    def latest_version(self, before: int | None = None) -> int | None:
        """Highest committed version (below ``before`` when given)."""
        try:
            v = self._versions()
        except AnalysisException:
            return None
        if before is not None:
            v = v.filter(F.col("version") < before)
        row = v.agg(F.max("version")).first()
        return None if row is None else row[0]

    def read(self, before: int | None = None) -> DataFrame:
        """The latest committed snapshot, or an empty frame when there is none."""
        v = self.latest_version(before)
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={v}")

    def write(self, df: DataFrame, version: int) -> None:
        """Write (or rewrite) one version, then mark it committed."""
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite") \
            .parquet(f"{self.root}/v={version}")
        self.spark.createDataFrame([(True,)], "committed boolean").coalesce(1) \
            .write.mode("overwrite").json(f"{self.root}/_versions/version={version}")

    def upsert_batch(self, merge: Callable[[DataFrame, DataFrame], DataFrame]):
        """A ``foreachBatch`` function writing ``merge(previous version, batch)`` as the
        batch's version. The new version is materialized before it is committed."""
        def run(batch: DataFrame, batch_id: int) -> None:
            prev = self.read(before=batch_id)
            self.write(merge(prev, batch), batch_id)
        return run


def run_to_end(query) -> None:
    """Block until an ``availableNow`` query has consumed everything, re-raising its
    error if it failed."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


class CountLog:
    """Running counts kept as append-only deltas plus occasional compacted bases.

    Batch ``b`` writes only the counts of its own new rows to ``deltas/batch=<b>`` (a
    re-run overwrites the same folder), so a micro-batch costs what it adds, not the size
    of the table. Every ``compact_every`` batches the current totals are written to
    ``bases/upto=<b>``; a reader sums the latest base and the deltas after it."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: T.StructType,
                 value: str, compact_every: int = 50):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys, self.schema, self.value = keys, schema, value
        self.compact_every = compact_every

    def _part(self, folder: str, column: str) -> DataFrame | None:
        with_part = T.StructType(self.schema.fields + [T.StructField(column, T.LongType())])
        try:
            return self.spark.read.schema(with_part).parquet(f"{self.root}/{folder}")
        except AnalysisException:
            return None

    def read(self, before: int | None = None) -> DataFrame:
        """Totals as of the batches below ``before`` (all batches when None)."""
        parts = []
        upto = -1
        bases = self._part("bases", "upto")
        if bases is not None:
            if before is not None:
                bases = bases.filter(F.col("upto") < before)
            last = bases.agg(F.max("upto")).first()[0]
            if last is not None:
                upto = last
                parts.append(bases.filter(F.col("upto") == upto).select(*self.schema.names))
        deltas = self._part("deltas", "batch")
        if deltas is not None:
            deltas = deltas.filter(F.col("batch") > upto)
            if before is not None:
                deltas = deltas.filter(F.col("batch") < before)
            parts.append(deltas.select(*self.schema.names))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return rows.groupBy(*self.keys).agg(F.sum(self.value).cast("bigint").alias(self.value))

    def add_batch(self, delta: Callable[[DataFrame], DataFrame]):
        """A ``foreachBatch`` function appending ``delta(batch)`` and compacting now and
        then."""
        def run(batch: DataFrame, batch_id: int) -> None:
            delta(batch).select(*self.schema.names).write.mode("overwrite") \
                .parquet(f"{self.root}/deltas/batch={batch_id}")
            if batch_id > 0 and batch_id % self.compact_every == 0:
                self.read(before=batch_id + 1).write.mode("overwrite") \
                    .parquet(f"{self.root}/bases/upto={batch_id}")
        return run
