"""Writing the next state of tables as a new snapshot folder.

Plain Parquet has no ``UPDATE`` or ``MERGE``, and an input must never be overwritten
while it is being read. A job therefore writes every table it changes to a new folder
and, last, a small commit marker. A job that stops half-way leaves no marker; running
it again rewrites the same deterministic tables and then commits. Readers only trust
folders with a marker.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from .tables import SCHEMAS, table_path

MARKER = "_committed"


def is_committed(spark: SparkSession, root: str) -> bool:
    """Whether a snapshot folder carries its commit marker."""
    try:
        return spark.read.text(f"{root.rstrip('/')}/{MARKER}").limit(1).count() > 0
    except AnalysisException:
        return False


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> None:
    """Write one table of a snapshot, with its declared column order when it has one."""
    if name in SCHEMAS:
        extra = [c for c in (partition_by or []) if c not in SCHEMAS[name].names]
        df = df.select(*[f.name for f in SCHEMAS[name].fields], *extra)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(table_path(root, name))


def commit(spark: SparkSession, root: str, info: dict) -> None:
    """Write the commit marker of a snapshot folder, after all of its tables."""
    spark.createDataFrame([(json.dumps(info, default=str),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(f"{root.rstrip('/')}/{MARKER}")


def write_snapshot(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                   info: dict | None = None) -> bool:
    """Write ``tables`` under ``root`` and commit. Returns False without writing when
    ``root`` is already committed, so a restarted job does not apply itself twice."""
    if is_committed(spark, root):
        return False
    for name, df in tables.items():
        write_table(df, root, name)
    commit(spark, root, info or {"tables": sorted(tables)})
    return True
