"""What shoppers looked at, come back for and leave behind: offers for recent visitors, a test of
co-purchase partners, monthly cohorts, and the erasure of those who stayed away."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import money_sum, wall_clock
from ..session import materialize


def _visitor(c: str = "visitor_id") -> Column:
    """A visitor id for comparison; NULL where there is none."""
    return F.nullif(F.lower(c), F.lit(""))


def visitor_offers(events: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame, pairs: DataFrame,
                   client: int, as_of: dt.datetime, days: int = 30, k: int = 5) -> DataFrame:
    """Up to ``k`` products for each visitor with product views in the ``days`` before ``as_of``:
    affordable partners (``pairs`` of product keys) of what they viewed, without what they viewed
    or ever ordered. Offers that more viewed products lead to come first.

    A best seller is viewed by a large share of the visitors and has as many partners. Hence of
    the viewed product with the most partners, a visitor meets only the first ones in the order of
    the offers: ``k``, and one more for each product that may have to be left out or that another
    viewed product leads to. The latter are looked up among all its partners."""
    seen = events.filter((F.col("client_id") == client) & (F.col("event_type") == "product_view")
                         & (F.col("event_time") >= wall_clock(as_of - dt.timedelta(days=days))) & (F.col("event_time") < wall_clock(as_of)))
    seen = seen.select(_visitor().alias("visitor_id"), F.col("product_ids").alias("product_id")).filter("visitor_id is not null").distinct()
    seen = materialize(seen, "viewed-products")
    ids = products.select("product_key", "product_id")
    named = pairs.join(ids.toDF("anchor_key", "viewed"), "anchor_key").join(ids.toDF("partner_key", "product_id"), "partner_key") \
        .groupBy("viewed", "product_id").agg(F.max("best_count").alias("best_count"))
    place = F.row_number().over(Window.partitionBy("viewed").orderBy(F.col("best_count").desc_nulls_last(), "product_id"))
    named = materialize(named.withColumn("place", place), "viewed-partners")
    bought = orders.filter(F.col("client_id") == client).select("order_key", _visitor().alias("visitor_id")) \
        .join(seen.select("visitor_id").distinct(), "visitor_id", "left_semi") \
        .join(lines.select("order_key", "product_id"), "order_key").select("visitor_id", "product_id")
    known = materialize(seen.unionByName(bought).distinct(), "known-products")

    leads = seen.withColumnRenamed("product_id", "viewed").join(named.groupBy("viewed").agg(F.count(F.lit(1)).alias("partners")), "viewed")
    main = leads.groupBy("visitor_id").agg(F.max(F.struct("partners", "viewed")).alias("top")).select("visitor_id", F.col("top.viewed").alias("main"), "top.partners")
    of_main = named.select(F.col("viewed").alias("main"), "product_id", F.col("best_count").alias("main_count"), "place")
    others = leads.drop("partners").join(main, "visitor_id").filter("viewed <> main").join(named.drop("place"), "viewed") \
        .groupBy("visitor_id", "main", "product_id").agg(F.count(F.lit(1)).alias("support"), F.max("best_count").alias("best_count")) \
        .join(of_main, ["main", "product_id"], "left")
    others = materialize(others.select("visitor_id", "product_id", (F.col("support") + F.when(F.col("place").isNull(), 0).otherwise(1)).alias("support"),
                                       F.greatest("best_count", "main_count").alias("best_count")), "offers-of-others")
    taken = known.select("visitor_id").unionByName(others.select("visitor_id")).groupBy("visitor_id").agg(F.count(F.lit(1)).alias("taken"))
    first = main.join(taken, "visitor_id").select("visitor_id", "main", F.explode(F.sequence(F.lit(1), F.least("partners", F.col("taken") + k).cast("int"))).alias("place")) \
        .join(of_main, ["main", "place"]).select("visitor_id", "product_id", F.lit(1).cast("bigint").alias("support"), F.col("main_count").alias("best_count")) \
        .join(others, ["visitor_id", "product_id"], "left_anti")
    offers = others.unionByName(first).join(known, ["visitor_id", "product_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("visitor_id").orderBy(F.col("support").desc(), F.col("best_count").desc_nulls_last(), "product_id"))
    return offers.withColumn("rank", rank).filter(F.col("rank") <= k).select("visitor_id", "rank", "product_id", "support", "best_count")


def backtest_partners(orders: DataFrame, lines: DataFrame, cutoff: dt.datetime, k: int = 5) -> DataFrame:
    """How often later baskets hold a partner learned before ``cutoff``, per client.

    A product's partners are the ``k`` others that share most earlier orders with it. Each product
    of a later basket with two or more is a trial: a hit if another product of the basket is among
    its partners, and a hit of the best sellers if one is among the ``k`` best without itself.
    Partners are only learned for products that have a trial."""
    baskets = lines.select("order_key", "product_id").join(
        orders.select("order_key", "client_id", (F.col("ordered_at") >= wall_clock(cutoff)).alias("later")), "order_key").distinct()
    baskets = materialize(baskets, "baskets")
    history, later = baskets.filter("not later").drop("later"), baskets.filter("later").drop("later")
    sizes = later.groupBy("order_key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("order_key")
    trials = materialize(later.join(sizes, "order_key", "left_semi"), "trials")

    own = ["client_id", "product_id"]
    asked = history.join(trials.select(*own).distinct(), own, "left_semi")
    others = history.select("order_key", F.col("product_id").alias("partner"))
    together = asked.join(others, "order_key").filter("product_id <> partner").groupBy(*own, "partner").agg(F.count(F.lit(1)).alias("n"))
    best = F.row_number().over(Window.partitionBy(*own).orderBy(F.col("n").desc(), "partner"))
    partners = materialize(together.withColumn("rank", best).filter(F.col("rank") <= k).select(*own, "partner"), "learned-partners")
    hits = trials.join(partners, own).join(trials.select("order_key", F.col("product_id").alias("partner")), ["order_key", "partner"], "left_semi")
    covered = partners.select(*own).distinct().withColumn("covered", F.lit(1))

    # Without itself, a best seller leaves room for the one after the k best.
    sold = history.groupBy(*own).agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("client_id").orderBy(F.col("n").desc(), "product_id"))
    sellers = sold.withColumn("place", place).filter(F.col("place") <= k + 1).select(*own, "place")
    placed = trials.join(sellers, own, "left")
    held = placed.groupBy("order_key").agg(F.array_sort(F.collect_list("place")).alias("places"))  # at most k + 1
    other = F.get(F.filter("places", lambda p: ~p.eqNullSafe(F.col("place"))), 0)
    seller_hit = F.coalesce(other <= F.when(F.col("place") <= k, k + 1).otherwise(k), F.lit(False))

    found = placed.join(held, "order_key").join(hits.select("order_key", "product_id").distinct().withColumn("hit", F.lit(1)), ["order_key", "product_id"], "left") \
        .join(covered, own, "left")
    found = found.groupBy("client_id").agg(F.count(F.lit(1)).alias("trials"), F.count("covered").alias("covered"), F.count("hit").alias("hits"),
                                           F.count_if(seller_hit).alias("bestseller_hits"))
    return found.withColumns({"hit_rate": F.col("hits") / F.col("trials"), "bestseller_rate": F.col("bestseller_hits") / F.col("trials")})


@dataclass
class Erasure:
    """The personal data to remove: customers, and the new state of orders and events."""

    customers: DataFrame
    orders: DataFrame
    events: DataFrame

    @property
    def summary(self) -> DataFrame:
        """A row for each customer removed and each order or event blanked."""
        row = lambda df, table, key, action: df.select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"), F.lit(action).alias("action"))
        return row(self.customers, "customers", "customer_id", "removed").unionByName(row(self.orders, "shop_orders", "order_key", "blanked")) \
            .unionByName(row(self.events.select("event_id").distinct(), "storefront_events", "event_id", "blanked"))


def erase_dormant(customers: DataFrame, orders: DataFrame, events: DataFrame, cutoff: dt.datetime) -> Erasure:
    """Erase customers without an order at or after ``cutoff``. Their orders become guest orders
    that keep their figures. A visitor is erased from the log if all orders that bear its id are
    of such customers."""
    recent = orders.filter(F.col("ordered_at") >= wall_clock(cutoff)).select("customer_id")
    gone = materialize(customers.filter("customer_id <> 0").select("customer_id").join(recent, "customer_id", "left_anti"), "dormant-customers")
    marked = orders.join(gone.select("customer_id", F.lit(True).alias("_gone")), "customer_id", "left")
    visitors = marked.select(_visitor().alias("_visitor"), F.coalesce("_gone", F.lit(False)).alias("gone")).filter("_visitor is not null") \
        .groupBy("_visitor").agg(F.bool_and("gone").alias("gone")).filter("gone").select("_visitor")
    blank = {"customer_id": F.lit(0).cast("bigint"), "visitor_id": F.lit(None).cast("string"), "user_ip": F.lit(""), "user_agent": F.lit("")}
    return Erasure(
        customers=gone, orders=marked.filter("_gone").withColumns(blank).select(*orders.columns),
        events=events.join(visitors, _visitor() == F.col("_visitor"), "left_semi").withColumn("visitor_id", F.lit("")))


def repeat_purchase_cohorts(orders: DataFrame, customers: DataFrame, bundle_orders: DataFrame, bundles: DataFrame,
                            configs: DataFrame, statuses: tuple[str, ...] = ("complete", "processing")) -> DataFrame:
    """Per client, month of the first order and whether that held a bundle: how many shoppers
    order again in each later month, and for how much. Customers with the same email, whatever
    its case, are one shopper; guests are left out."""
    known = customers.filter("email is not null").select("customer_id", F.lower("email").alias("email"))
    shoppers = known.join(known.groupBy("email").agg(F.min("customer_id").alias("shopper")), "email").select("customer_id", "shopper")
    paid = orders.filter(F.lower("status").isin(list(statuses)) & (F.col("customer_id") != 0)).join(shoppers, "customer_id", "left")
    paid = paid.select("client_id", F.coalesce("shopper", "customer_id").alias("shopper"), "order_key", "client_order_id", "ordered_at", "amount")
    months = materialize(paid.groupBy("client_id", "shopper", F.trunc("ordered_at", "month").alias("month")).agg(
        F.min(F.struct("ordered_at", "order_key", "client_order_id")).alias("first"), F.sum("amount").alias("amount")), "shopper-months")
    owned = bundle_orders.join(bundles.select("bundle_id", "config_id"), "bundle_id").join(configs.select("config_id", "client_id"), "config_id")
    tracked = owned.select("client_id", "client_order_id").distinct().withColumn("with_bundle", F.lit(True))
    first = months.groupBy("client_id", "shopper").agg(F.min("month").alias("cohort"), F.min("first")["client_order_id"].alias("client_order_id"))
    first = first.join(tracked, ["client_id", "client_order_id"], "left").withColumn("with_bundle", F.coalesce("with_bundle", F.lit(False)))
    offset = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    group = ["client_id", "cohort", "with_bundle"]
    found = months.join(first, ["client_id", "shopper"]).groupBy(*group, offset.cast("int").alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active"), money_sum("amount").alias("revenue"))
    sizes = found.filter("month_offset = 0").select(*group, F.col("active").alias("shoppers"))  # all have a first order
    return found.join(sizes, group).select(*group, "month_offset", "shoppers", "active", (F.col("active") / F.col("shoppers")).alias("share"), "revenue")
