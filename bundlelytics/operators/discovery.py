"""New-product discovery: popular products created recently that no bundle holds yet.

Views are counted once per client and shop product id with a partial aggregate, then
joined to the small set of recent catalog rows; the top ``n`` per scope is a
``row_number`` filter that Spark pre-limits in every partition before shuffling.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import wall_clock
from ..params import Scope
from .catalog import admitted_type, category_exclusion_keys, product_exclusion_keys


def product_view_counts(events: DataFrame, client: int | None = None) -> DataFrame:
    """All-time product page views per ``(client_id, product_id)``; repeated log rows
    count each time. With ``client`` only that client."""
    views = events.filter(F.col("event_type") == "product_view")
    if client is not None:
        views = views.filter(F.col("client_id") == client)
    return views.groupBy("client_id", F.col("product_ids").alias("product_id")).agg(
        F.count(F.lit(1)).alias("views"))


def unbundled_products(products: DataFrame, bundles: DataFrame, items: DataFrame,
                       scope: Scope) -> DataFrame:
    """Products of the feed in no bundle of the config, active or not. Items whose
    header is missing do not count."""
    member = items.join(bundles.filter(F.col("config_id") == scope.config)
                        .select("bundle_id"), "bundle_id", "left_semi").select("product_key")
    return products.filter(F.col("feed_id") == scope.feed).select("product_key") \
        .join(member, "product_key", "left_anti")


def new_product_candidates(scopes: DataFrame, products: DataFrame, events: DataFrame,
                           bundles: DataFrame, items: DataFrame,
                           exclusions: DataFrame, since: dt.datetime) -> DataFrame:
    """Per ``(config_id, feed_id)`` scope, the distinct ``(name, url, views)`` of
    viewed, active, unbundled, admitted products created at or after ``since``.

    ``scopes`` holds config_id, client_id, feed_id and allow_configurable. Product
    exclusions of every config apply; categories must include one the scope's config
    does not exclude; a product with no category is dropped."""
    recent = products.filter(
        (F.col("created_at") >= wall_clock(since))
        & F.coalesce((F.col("status") == 1) & (F.col("client_status") == 1), F.lit(False))
    ).join(product_exclusion_keys(exclusions).select("product_key"), "product_key", "left_anti")
    cand = scopes.join(
        recent.select("product_key", "client_id", "feed_id", "product_id", "name", "url",
                      "product_type", "category_ids"),
        ["client_id", "feed_id"],
    ).filter(admitted_type())

    members = items.select("bundle_id", "product_key").join(
        bundles.select("bundle_id", "config_id"), "bundle_id").select("config_id", "product_key")
    cand = cand.join(members, ["config_id", "product_key"], "left_anti")

    cats = cand.select("config_id", "product_key",
                       F.explode("category_ids").alias("category_id")) \
        .filter(F.col("category_id").isNotNull()) \
        .join(category_exclusion_keys(exclusions), ["config_id", "category_id"], "left_anti") \
        .select("config_id", "product_key")
    cand = cand.join(cats, ["config_id", "product_key"], "left_semi")

    views = product_view_counts(events)
    return cand.join(views, ["client_id", "product_id"]).select(
        "config_id", "feed_id", "name", "url", "views").distinct()


def rank_new_products(candidates: DataFrame, n: int = 100) -> DataFrame:
    """Top ``n`` per scope by views descending, then url, then name, ranked from 1."""
    w = Window.partitionBy("config_id", "feed_id").orderBy(
        F.col("views").desc(), "url", "name")
    return candidates.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def scope_configs(configs: DataFrame, scope: Scope) -> DataFrame:
    """The scope's config row (only if it belongs to the scope's client) with its feed."""
    return configs.filter((F.col("config_id") == scope.config)
                          & (F.col("client_id") == scope.client)) \
        .groupBy("config_id", "client_id").agg(
            F.lit(scope.feed).cast("bigint").alias("feed_id"),
            F.max("allow_configurable").alias("allow_configurable"))


def all_config_feeds(configs: DataFrame, products: DataFrame) -> DataFrame:
    """Every config with each feed holding products of its client."""
    feeds = products.select("client_id", "feed_id").distinct()
    return configs.select("config_id", "client_id", "allow_configurable").join(feeds, "client_id")


def new_product_report(products: DataFrame, events: DataFrame, configs: DataFrame,
                       bundles: DataFrame, items: DataFrame, exclusions: DataFrame,
                       scope: Scope, since: dt.datetime, n: int = 100) -> DataFrame:
    """Up to ``n`` of the scope's most-viewed new unbundled products: name, url, views,
    rank."""
    cand = new_product_candidates(scope_configs(configs, scope), products, events, bundles,
                                  items, exclusions, since)
    return rank_new_products(cand, n).select("name", "url", "views", "rank")


def new_products_all_configs(products: DataFrame, events: DataFrame, configs: DataFrame,
                             bundles: DataFrame, items: DataFrame, exclusions: DataFrame,
                             since: dt.datetime, n: int = 100) -> DataFrame:
    """The new-product report of every config and each feed of its client."""
    cand = new_product_candidates(all_config_feeds(configs, products), products, events,
                                  bundles, items, exclusions, since)
    return rank_new_products(cand, n).select("config_id", "feed_id", "rank", "name", "url",
                                             "views")
