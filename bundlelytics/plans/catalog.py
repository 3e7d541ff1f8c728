"""Catalog and recommendation reports over one snapshot folder.

Every function takes ``(spark, root)`` — ``root`` holds the tables as
``<name>.parquet`` — plus keyword parameters, and returns a lazy ``DataFrame``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import catalog as cat
from ..operators import discovery as disc
from ..operators import recommend as rec
from ..params import DEFAULT_SCOPE, Scope
from ..session import materialize
from ..sources.snapshots import write_table
from ..sources.tables import Tables

NEW_SINCE = dt.datetime(2026, 1, 1)


def effective_prices(spark: SparkSession, root: str) -> DataFrame:
    """Selling price of every catalog product."""
    return cat.effective_prices(Tables(spark, root).products)


def sellable_products(spark: SparkSession, root: str) -> DataFrame:
    """Catalog products that may be offered, with their visibility."""
    return cat.sellable_products(Tables(spark, root).products)


def config_product_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Per config, the client's products left after its product exclusions."""
    t = Tables(spark, root)
    return cat.config_product_exclusions(t.products, t.bundle_configs, t.bundle_exclusions)


def allowed_category_products(spark: SparkSession, root: str) -> DataFrame:
    """Per config, the client's products with a category the config allows."""
    t = Tables(spark, root)
    return cat.allowed_category_products(t.products, t.bundle_configs, t.bundle_exclusions)


def product_type_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per config, the client's products whose type the config admits."""
    t = Tables(spark, root)
    return cat.product_type_gate(t.products, t.bundle_configs)


def upsell_limits(spark: SparkSession, root: str) -> DataFrame:
    """Allowed partner price uplift of every config."""
    return cat.upsell_limits(Tables(spark, root).bundle_configs)


def anchor_products(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Products of the scope's feed that can anchor recommendations."""
    t = Tables(spark, root)
    return rec.anchor_products(t.products, t.bundles, t.bundle_items, t.bundle_exclusions, scope)


def bundle_partners(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Anchors paired with the other members of the config's active bundles."""
    t = Tables(spark, root)
    return rec.bundle_partners(t.products, t.bundles, t.bundle_items, t.bundle_exclusions, scope)


def affordable_partners(spark: SparkSession, root: str,
                        scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Anchor-partner pairs within the config's upsell limit."""
    t = Tables(spark, root)
    return rec.affordable_partners(t.products, t.bundles, t.bundle_items, t.bundle_configs,
                                   t.bundle_exclusions, scope)


def _ranking(t: Tables, scope: Scope, k: int) -> DataFrame:
    return rec.recommend_partners(t.products, t.bundles, t.bundle_items, t.bundle_configs,
                                  t.bundle_exclusions, scope, k)


def recommend_partners(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE,
                       k: int = 5) -> DataFrame:
    """Top ``k`` affordable partners per anchor product of the scope."""
    return _ranking(Tables(spark, root), scope, k)


def recommendation_reports(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE,
                           k: int = 5) -> dict[str, DataFrame]:
    """The three reports of a recommendation run, all from one ranking.

    The ranking is written once to the session's shared checkpoint folder so the three
    outputs reuse it instead of recomputing the pair join."""
    t = Tables(spark, root)
    ranking = materialize(_ranking(t, scope, k), "ranking")
    revenue = rec.product_revenue(t.shop_orders, t.shop_order_lines, t.products,
                                  t.bundle_exclusions, scope)
    return {
        "partner_url_report": rec.partner_url_report(ranking, t.products),
        "partner_name_report": rec.partner_name_report(ranking, t.products),
        "revenue_partner_report": rec.revenue_partner_report(revenue, ranking),
    }


def partner_url_report(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE,
                       k: int = 5) -> DataFrame:
    """Per anchor, its URL and its top partners' URLs."""
    t = Tables(spark, root)
    return rec.partner_url_report(_ranking(t, scope, k), t.products)


def partner_name_report(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE,
                        k: int = 5) -> DataFrame:
    """Per anchor shop product, its SKU, name, URL and top partners' names."""
    t = Tables(spark, root)
    return rec.partner_name_report(_ranking(t, scope, k), t.products)


def product_revenue(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """All-time revenue of each eligible product of the scope's feed."""
    t = Tables(spark, root)
    return rec.product_revenue(t.shop_orders, t.shop_order_lines, t.products,
                               t.bundle_exclusions, scope).select("product_key", "revenue")


def revenue_partner_report(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE,
                           k: int = 5) -> DataFrame:
    """Eligible products by revenue with their top partners' names."""
    t = Tables(spark, root)
    revenue = rec.product_revenue(t.shop_orders, t.shop_order_lines, t.products,
                                  t.bundle_exclusions, scope)
    return rec.revenue_partner_report(revenue, _ranking(t, scope, k))


def recommend_partners_all_configs(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top ``k`` partners per anchor for every config and each feed of its client."""
    t = Tables(spark, root)
    return rec.recommend_partners_all_configs(t.products, t.bundles, t.bundle_items,
                                              t.bundle_configs, t.bundle_exclusions, k)


def product_view_counts(spark: SparkSession, root: str, client: int = DEFAULT_SCOPE.client) -> DataFrame:
    """All-time product page views per shop product id of a client."""
    return disc.product_view_counts(Tables(spark, root).storefront_events, client) \
        .select("product_id", "views")


def unbundled_products(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Products of the feed in no bundle of the config."""
    t = Tables(spark, root)
    return disc.unbundled_products(t.products, t.bundles, t.bundle_items, scope)


def new_product_report(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE,
                       since: dt.datetime = NEW_SINCE, n: int = 100) -> DataFrame:
    """Up to ``n`` most-viewed new products of the scope that no bundle holds."""
    t = Tables(spark, root)
    return disc.new_product_report(t.products, t.storefront_events, t.bundle_configs,
                                   t.bundles, t.bundle_items, t.bundle_exclusions, scope,
                                   since, n)


def new_products_all_configs(spark: SparkSession, root: str, since: dt.datetime = NEW_SINCE,
                             n: int = 100) -> DataFrame:
    """The new-product report of every config and each feed of its client."""
    t = Tables(spark, root)
    return disc.new_products_all_configs(t.products, t.storefront_events, t.bundle_configs,
                                         t.bundles, t.bundle_items, t.bundle_exclusions,
                                         since, n)


def run_recommendation_reports(spark: SparkSession, root: str, out_root: str,
                               scope: Scope = DEFAULT_SCOPE, k: int = 5) -> None:
    """Write the three recommendation reports of one scope, from one shared ranking, as
    ``<out_root>/<report>.parquet``."""
    for name, df in recommendation_reports(spark, root, scope, k).items():
        write_table(df, out_root, name)
