"""Mending the bundle store after catalogs were imported again.

A product that comes back under a new key leaves bundles that hold it twice, bundles that are
the same but for the key, and references to keys nobody sells under. Both kinds of identity are
decided first, as small tables of old and kept ids; every table that refers to them is then
translated by a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def kept_products(products: DataFrame) -> DataFrame:
    """``product_key`` and ``kept_key`` of every product: the lowest key among those with the
    same feed and shop product id."""
    lowest = products.groupBy("feed_id", "product_id").agg(F.min("product_key").alias("kept_key"))
    return products.select("feed_id", "product_id", "product_key").join(lowest, ["feed_id", "product_id"]) \
        .select("product_key", "kept_key")


def translated(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """``df`` with ``column`` replaced by its kept id, where ``ids`` (old, kept) has one."""
    old, kept = ids.columns
    found = ids.filter(F.col(old) != F.col(kept)).select(F.col(old).alias(column), F.col(kept).alias("_kept"))
    return df.join(found, column, "left").withColumn(column, F.coalesce("_kept", column)).select(*df.columns)


@dataclass
class BundleRepair:
    """The next state of every table that a repair changes, and what it did."""

    bundles: DataFrame
    bundle_items: DataFrame
    dropped_items: DataFrame
    bundle_orders: DataFrame
    candidates: DataFrame
    bundle_exclusions: DataFrame
    summary: DataFrame


def repair_bundles(bundles: DataFrame, items: DataFrame, products: DataFrame, bundle_orders: DataFrame,
                   candidates: DataFrame, exclusions: DataFrame) -> BundleRepair:
    """Drop members without a bundle header or a product, fold products imported again into
    one, and fold a config's active bundles that then have the same members into the lowest id.

    A kept bundle has its number of members as size and the highest purchase count among itself
    and those folded into it. Bundles without members are never folded. Repairing the result
    again changes nothing. ``dropped_items`` has the dropped members with the ``reason``."""
    heads = bundles.select("bundle_id", F.lit(True).alias("_head"))
    keys = kept_products(products)
    rows = items.select("bundle_id", "product_key").join(heads, "bundle_id", "left").join(keys, "product_key", "left")
    reason = F.when(F.col("_head").isNull(), "no bundle").when(F.col("kept_key").isNull(), "no product")
    rows = materialize(rows.withColumn("reason", reason), "checked-items")
    members = rows.filter("reason is null").groupBy("bundle_id").agg(F.array_sort(F.collect_set("kept_key")).alias("members"))
    sized = materialize(bundles.join(members, "bundle_id", "left"), "bundle-members")

    same = sized.filter("status = 1 and members is not null")
    lowest = same.groupBy("config_id", "members").agg(F.min("bundle_id").alias("kept_id"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    ids = same.join(lowest, ["config_id", "members"]).select("bundle_id", "kept_id")
    ids = materialize(ids, "kept-bundles")
    gone = ids.filter("bundle_id <> kept_id")
    merged = ids.join(sized.select("bundle_id", "purchase_count"), "bundle_id").groupBy("kept_id").agg(
        F.max("purchase_count").alias("_count"), F.array_sort(F.collect_list(F.when(F.col("bundle_id") != F.col("kept_id"), F.col("bundle_id")))).alias("folded"))
    kept = sized.join(gone.select("bundle_id"), "bundle_id", "left_anti").join(merged.withColumnRenamed("kept_id", "bundle_id"), "bundle_id", "left")
    none = F.array().cast("array<bigint>")
    kept = kept.withColumns({"members": F.coalesce("members", none), "folded": F.coalesce("folded", none),
                             "purchase_count": F.coalesce("_count", "purchase_count")})
    kept = materialize(kept.withColumn("product_count", F.size("members").cast("bigint")), "repaired-bundles")
    return BundleRepair(
        bundles=kept.select(*bundles.columns),
        bundle_items=kept.select("bundle_id", F.explode("members").alias("product_key")),
        dropped_items=rows.filter("reason is not null").select("bundle_id", "product_key", "reason"),
        bundle_orders=translated(bundle_orders, gone, "bundle_id"),
        candidates=translated(candidates, gone, "existing_bundle_id"),
        bundle_exclusions=translated(exclusions, keys, "product_key"),
        summary=kept.select("bundle_id", "config_id", "status", "product_count", "purchase_count", "members", "folded"))
