"""Learned scores over the storefront log and orders.

* Bundle purchase propensity: how likely a visitor shown a bundle is to buy it. The raw
  rate of a rarely shown bundle is noisy, so it is shrunk towards a Beta prior whose
  parameters are fitted to the shop's bundle rates by the method of moments (empirical
  Bayes).
* Partner affinity: products viewed by one visitor on one day, or bought on one order,
  belong together; the affinity of b for anchor a is the lift of their joint count over
  chance. Proposals exclude partners already sharing a bundle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize


# --------------------------------------------------------------------------- propensity

def bundle_exposures(events: DataFrame) -> DataFrame:
    """First time each visitor was shown each bundle: ``(client_id, visitor_id,
    bundle_id, first_seen)``; anonymous requests do not count."""
    req = events.filter((F.col("event_type") == "bundle_request")
                        & F.col("visitor_id").isNotNull() & (F.col("visitor_id") != "")
                        & F.col("bundle_ids").isNotNull() & (F.col("bundle_ids") != ""))
    shown = req.select("client_id", F.lower("visitor_id").alias("visitor_id"), "event_time",
                       F.explode(F.split("bundle_ids", ",")).alias("b"))
    shown = shown.withColumn("bundle_id", F.trim("b").try_cast("bigint")) \
        .filter(F.col("bundle_id").isNotNull())
    return shown.groupBy("client_id", "visitor_id", "bundle_id").agg(
        F.min("event_time").alias("first_seen"))


def bundle_purchases(bundle_orders: DataFrame, orders: DataFrame, bundles: DataFrame,
                     configs: DataFrame) -> DataFrame:
    """``(client_id, visitor_id, bundle_id, ordered_at)`` of orders recorded as buying a
    bundle of one of the order client's configs."""
    owner = bundles.select("bundle_id", "config_id").join(
        configs.select("config_id", "client_id"), "config_id").select("bundle_id", "client_id")
    o = orders.filter(F.col("visitor_id").isNotNull() & (F.col("visitor_id") != "")).select(
        "client_id", "client_order_id", F.lower("visitor_id").alias("visitor_id"), "ordered_at")
    tracked = bundle_orders.select("client_order_id", "bundle_id").distinct()
    return tracked.join(owner, "bundle_id").join(o, ["client_id", "client_order_id"]) \
        .select("client_id", "visitor_id", "bundle_id", "ordered_at")


def bundle_purchase_propensity(events: DataFrame, bundle_orders: DataFrame, orders: DataFrame,
                               bundles: DataFrame, configs: DataFrame) -> DataFrame:
    """Per shown bundle: exposed visitors, visitors who bought it at or after their
    first exposure, the raw conversion rate and the shrunk propensity."""
    seen = bundle_exposures(events)
    bought = bundle_purchases(bundle_orders, orders, bundles, configs)
    buyers = seen.join(bought, ["client_id", "visitor_id", "bundle_id"]) \
        .filter(F.col("ordered_at") >= F.col("first_seen")) \
        .select("client_id", "visitor_id", "bundle_id").distinct() \
        .groupBy("client_id", "bundle_id").agg(F.count(F.lit(1)).alias("buyers"))
    exposed = seen.groupBy("client_id", "bundle_id").agg(F.count(F.lit(1)).alias("exposed"))
    rates = exposed.join(buyers, ["client_id", "bundle_id"], "left") \
        .withColumn("buyers", F.coalesce("buyers", F.lit(0))) \
        .withColumn("rate", F.col("buyers").cast(T.DoubleType()) / F.col("exposed"))
    # Beta prior of each shop by the method of moments over its bundles' rates: shops
    # convert at different levels, so each is shrunk towards its own mean.
    m = rates.groupBy("client_id").agg(F.avg("rate").alias("m"), F.var_pop("rate").alias("v"))
    strength = F.when((F.col("v") > 0) & (F.col("m") > 0) & (F.col("m") < 1),
                      F.col("m") * (1 - F.col("m")) / F.col("v") - 1).otherwise(F.lit(1.0))
    prior = m.select("client_id", (F.coalesce(F.col("m"), F.lit(0.0)) * strength).alias("alpha"),
                     ((1 - F.coalesce(F.col("m"), F.lit(0.0))) * strength).alias("beta"))
    out = rates.join(prior, "client_id")
    return out.select(
        "client_id", "bundle_id", F.col("exposed").cast("bigint").alias("exposed_visitors"),
        F.col("buyers").cast("bigint").alias("buyers"), F.col("rate").alias("conversion"),
        ((F.col("buyers") + F.col("alpha")) / (F.col("exposed") + F.col("alpha") + F.col("beta")))
        .alias("propensity"))


# --------------------------------------------------------------------------- affinity

#: Items of one visitor-day or order that are paired in one task; larger ones are dealt out.
PAIRED_ITEMS = 1000


def _shared_sequences(sequences: DataFrame) -> DataFrame:
    """The distinct rows of all sequences ``(client_id, seq)`` of two items or more, with their
    number ``n``, whatever the order and number of rows. A single item has no partner."""
    rows = sequences.filter(F.col("item").isNotNull()).distinct()
    sizes = rows.groupBy("client_id", "seq").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return rows.join(sizes, ["client_id", "seq"])


def _together(shared: DataFrame, min_support: int) -> DataFrame:
    """``(client_id, a, b, weight, support)`` for every two items ``a < b`` that share at least
    ``min_support`` sequences.

    Items in fewer sequences can't reach that support in a pair and are dropped first. One side
    of the self-join is dealt into buckets by the size of the sequence and the other repeated
    for each, so a huge order is spread over tasks."""
    often = shared.groupBy("client_id", "item").agg(F.count(F.lit(1)).alias("times")).filter(F.col("times") >= min_support).drop("times")
    rows = shared.join(often, ["client_id", "item"], "left_semi").withColumn("buckets", F.ceil(F.col("n") / PAIRED_ITEMS).cast("int"))
    left = rows.select("client_id", "seq", F.col("item").alias("a"), "w", F.pmod(F.hash("item"), F.col("buckets")).alias("bucket"))
    right = rows.select("client_id", "seq", F.col("item").alias("b"),
                        F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("bucket"))
    return left.join(right, ["client_id", "seq", "bucket"]).filter("a < b").groupBy("client_id", "a", "b").agg(
        F.sum("w").alias("weight"), F.count(F.lit(1)).alias("support")).filter(F.col("support") >= min_support)


def _bundled_together(pairs: DataFrame, products: DataFrame, items: DataFrame) -> DataFrame:
    """Those ``(client_id, a, b)`` of ``pairs`` that share a bundle.

    Each pair is followed from the product in fewer bundles to the other one: a best seller is
    in a large share of the bundles and has as many partners."""
    held = products.select("client_id", F.col("product_id").alias("item"), "product_key").join(items, "product_key") \
        .select("client_id", "item", "bundle_id").distinct()
    held = materialize(held, "held-products")
    times = held.groupBy("client_id", "item").agg(F.count(F.lit(1)).alias("times"))
    both = pairs.select("client_id", "a", "b").join(times.toDF("client_id", "a", "a_times"), ["client_id", "a"]) \
        .join(times.toDF("client_id", "b", "b_times"), ["client_id", "b"])
    a_first = F.col("a_times") <= F.col("b_times")
    both = both.select("client_id", "a", "b", F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("item"),
                       F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("other"))
    return both.join(held, ["client_id", "item"]).join(held.withColumnRenamed("item", "other"), ["client_id", "other", "bundle_id"], "left_semi") \
        .select("client_id", "a", "b").distinct()


def partner_affinity(events: DataFrame, lines: DataFrame, orders: DataFrame,
                     products: DataFrame, bundles: DataFrame, items: DataFrame,
                     k: int = 5, min_support: int = 2, purchase_weight: float = 3.0) -> DataFrame:
    """Top ``k`` proposed partners per client and shop product id from joint views and
    purchases, with their weighted count and lift; pairs already sharing a bundle of
    the client are left out since they need no proposal."""
    # Views of one visitor on one day, and lines of one order, are the two kinds of
    # sequence.
    views = events.filter((F.col("event_type") == "product_view")
                          & F.col("visitor_id").isNotNull() & (F.col("visitor_id") != "")) \
        .select("client_id",
                F.concat_ws("|", F.lit("v"), F.lower("visitor_id"),
                            F.to_date("event_time").cast("string")).alias("seq"),
                F.col("product_ids").alias("item"), F.lit(1.0).alias("w"))
    bought = lines.join(orders.select("order_key", "client_id"), "order_key") \
        .select("client_id", F.concat_ws("|", F.lit("o"), F.col("order_key").cast("string"))
                .alias("seq"), F.col("product_id").alias("item"),
                F.lit(float(purchase_weight)).alias("w"))
    shared = materialize(_shared_sequences(views.unionByName(bought)), "shared-sequences")
    pair = materialize(_together(shared, min_support), "affinity")
    # The weight of all pairs of an item, with rare partners too, follows from its sequences' sizes.
    joint = materialize(shared.groupBy("client_id", "item").agg(F.sum(F.col("w") * (F.col("n") - 1)).alias("w")), "joint-weights")
    out_w = joint.select("client_id", F.col("item").alias("a"), F.col("w").alias("wa"))
    in_w = joint.select("client_id", F.col("item").alias("b"), F.col("w").alias("wb"))
    total = joint.groupBy("client_id").agg(F.sum("w").alias("wt"))
    # Pairs that already share a bundle need no proposal.
    fresh = pair.join(_bundled_together(pair, products, items), ["client_id", "a", "b"], "left_anti")
    fresh = fresh.unionByName(fresh.select("client_id", F.col("b").alias("a"), F.col("a").alias("b"), "weight", "support"))
    fresh = fresh.join(out_w, ["client_id", "a"]).join(in_w, ["client_id", "b"]).join(total, "client_id") \
        .withColumn("lift", F.col("weight") * F.col("wt") / (F.col("wa") * F.col("wb")))
    w = Window.partitionBy("client_id", "a").orderBy(F.col("lift").desc(), F.col("weight").desc(), "b")
    top = fresh.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.select("client_id", F.col("a").alias("product_id"), F.col("b").alias("partner_id"),
                      "rank", F.col("weight").alias("transitions"), "lift")
