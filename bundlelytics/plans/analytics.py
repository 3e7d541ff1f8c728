"""Data-quality, mining, approximate and learned reports over one snapshot folder.

Functions taking ``out_root`` write their results (and, for the checks, the split of
clean and quarantined rows) as the jobs of a nightly run would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approx as A
from ..operators import bundles as B
from ..operators import mining as MI
from ..operators import models as MO
from ..operators import quality as Q
from ..operators import recommend as R
from ..operators.keys import max_key
from ..session import checkpoint_root
from ..sources.snapshots import write_snapshot, write_table
from ..sources.tables import Tables


def validate_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog row: whether bundle jobs can use it, and why not."""
    return Q.validate_catalog(Tables(spark, root).products).select(
        "product_key", "valid", "reasons")


def run_validate_catalog(spark: SparkSession, root: str, out_root: str) -> None:
    """Write clean catalog rows as ``products`` and the rest, with reasons, as
    ``products_quarantine``."""
    checked = Q.validate_catalog(Tables(spark, root).products).persist()
    write_table(checked.filter("valid").drop("valid", "reasons"), out_root, "products")
    write_table(checked.filter(~F.col("valid")).drop("valid"), out_root, "products_quarantine")
    checked.unpersist()


def validate_order_staging(spark: SparkSession, root: str) -> DataFrame:
    """Per staged row: whether it can load, and why not."""
    return Q.validate_order_staging(Tables(spark, root).order_staging).select(
        "staging_id", "valid", "reasons")


def run_validate_order_staging(spark: SparkSession, root: str, out_root: str) -> None:
    """Write the quarantined staged rows with their reasons."""
    checked = Q.validate_order_staging(Tables(spark, root).order_staging)
    write_table(checked.filter(~F.col("valid")).drop("valid"), out_root, "order_staging_quarantine")


def bundle_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Defects of bundle headers and members."""
    t = Tables(spark, root)
    return Q.bundle_integrity_report(t.bundles, t.bundle_items, t.products)


def dedupe_storefront_events(spark: SparkSession, root: str) -> DataFrame:
    """The storefront log with each event once, in the copy received first."""
    return Q.dedupe_events(Tables(spark, root).storefront_events)


def run_dedupe_storefront_events(spark: SparkSession, root: str, out_root: str) -> None:
    """Write the de-duplicated log partitioned by client and event day, so that
    per-client, per-period reports prune whole folders."""
    log = Q.dedupe_events(Tables(spark, root).storefront_events) \
        .withColumn("day", F.to_date("event_time"))
    write_table(log.repartition("client_id", "day"), out_root, "storefront_events",
                partition_by=["client_id", "day"])


def bundle_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Per bundle: tracked purchases, discounts given and distinct members."""
    t = Tables(spark, root)
    return Q.bundle_sales_report(t.bundles, t.bundle_items, t.bundle_orders, t.shop_orders,
                                 t.bundle_configs)


def product_pair_counts(spark: SparkSession, root: str, min_orders: int = 2) -> DataFrame:
    """Per client, pairs of shop products bought together on at least ``min_orders``."""
    t = Tables(spark, root)
    return MI.product_pair_counts(t.shop_orders, t.shop_order_lines, min_orders)


def mine_frequent_itemsets(spark: SparkSession, root: str, min_support: int = 3,
                           max_size: int = 4) -> DataFrame:
    """Per client, frequent itemsets of 2 to ``max_size`` product keys."""
    checkpoint_root(spark)
    t = Tables(spark, root)
    return MI.frequent_itemsets(t.shop_orders, t.shop_order_lines, t.products, min_support,
                                2, max_size)


def run_mine_frequent_itemsets(spark: SparkSession, root: str, out_root: str,
                               min_support: int = 3, max_size: int = 4,
                               mined_at: dt.datetime | None = None) -> bool:
    """Append mined itemsets to the candidates of each config of their client, with
    fresh candidate ids, as the next candidates table."""
    checkpoint_root(spark)
    t = Tables(spark, root)
    sets = MI.frequent_itemsets(t.shop_orders, t.shop_order_lines, t.products, min_support,
                                2, max_size)
    new = MI.itemsets_as_candidates(sets, t.bundle_configs,
                                    max_key((t.candidates, "candidate_id")),
                                    mined_at or dt.datetime.now().replace(microsecond=0))
    return write_snapshot(spark, out_root, {"candidates": t.candidates.unionByName(new)},
                          {"job": "mine_frequent_itemsets", "source": root})


def bundle_product_components(spark: SparkSession, root: str) -> DataFrame:
    """Per config, products grouped into components linked by shared active bundles."""
    checkpoint_root(spark)
    t = Tables(spark, root)
    return MI.bundle_components(t.bundles, t.bundle_items)


def approx_top_viewed_products(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Approximate most viewed shop products per client."""
    return A.approx_top_viewed_products(Tables(spark, root).storefront_events, k).select(
        "client_id", "product_id", "views")


def approx_order_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate order amount quantiles per client."""
    return A.approx_order_amount_quantiles(Tables(spark, root).shop_orders)


def bundle_purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Shrunk probability that a visitor shown a bundle buys it."""
    t = Tables(spark, root)
    return MO.bundle_purchase_propensity(t.storefront_events, t.bundle_orders, t.shop_orders,
                                         t.bundles, t.bundle_configs)


def partner_affinity_model(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Proposed partners per shop product from view and purchase transitions."""
    t = Tables(spark, root)
    return MO.partner_affinity(t.storefront_events, t.shop_order_lines, t.shop_orders,
                               t.products, t.bundles, t.bundle_items, k)


def recommendation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per config and feed: how many products can show partner recommendations."""
    t = Tables(spark, root)
    return R.recommendation_coverage(t.products, t.bundles, t.bundle_items, t.bundle_configs,
                                     t.bundle_exclusions)


def candidate_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per config: candidates waiting, prunable, unparsable and already matched."""
    t = Tables(spark, root)
    return B.candidate_backlog(t.candidates, t.bundles, t.bundle_items, 2, {17: 2})


def stale_bundles(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2026, 7, 1),
                  days: int = 90) -> DataFrame:
    """Active bundles not bought in the ``days`` before ``as_of``."""
    t = Tables(spark, root)
    return B.stale_bundles(t.bundles, t.bundle_orders, t.shop_orders, t.bundle_configs,
                           as_of, days)
