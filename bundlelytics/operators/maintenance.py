"""Housekeeping of the storefront log and the lookup tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def anonymous_request_targets(log: DataFrame, client: int) -> DataFrame:
    """Bundle-request rows of the client whose visitor id is exactly ``''``; NULL ids,
    blank-looking ids and other clients' rows are not targets."""
    return log.filter((F.col("event_type") == "bundle_request")
                      & (F.col("client_id") == client)
                      & (F.col("visitor_id") == ""))


def purge_targets(log: DataFrame, client: int, batch: int | None = 1000) -> DataFrame:
    """The event ids that one purge call removes: the highest ones, at most ``batch``, or all
    targets when it is None."""
    targets = anonymous_request_targets(log, client).select("event_id").distinct()
    # A global top-``batch``: each partition keeps its own top ``batch`` ids before the final
    # merge, so at most ``batch`` ids per partition move.
    return targets if batch is None else targets.orderBy(F.col("event_id").desc()).limit(batch)


def purge_anonymous_requests(log: DataFrame, client: int, batch: int | None = 1000) -> DataFrame:
    """The log after one purge call: the targets with the highest event ids, at most
    ``batch`` distinct ids (every copy of a repeated row goes with its id), are removed;
    ``batch=None`` removes every target. Other rows are untouched."""
    return log.join(purge_targets(log, client, batch), "event_id", "left_anti")


def seed_values(lookup: DataFrame, values: Iterable[str], column: str = "color") -> DataFrame:
    """The lookup after appending each distinct given value not already present (exact
    comparison: case and spaces count), with ``is_new`` marking appended values.
    Running it again on its own output appends nothing."""
    spark = lookup.sparkSession
    given = spark.createDataFrame([(v,) for v in dict.fromkeys(values)], f"{column} string")
    old = lookup.select(column).distinct()
    new = given.join(old, column, "left_anti").withColumn("is_new", F.lit(True))
    return old.withColumn("is_new", F.lit(False)).unionByName(new)
