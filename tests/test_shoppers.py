"""Offers, back-tests, cohorts and erasure over small shops made for the test."""

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from bundlelytics.operators import shoppers as SH
from bundlelytics.sources.snapshots import write_table
from bundlelytics.sources.tables import SCHEMAS
from bundlelytics.streaming import jobs as J
from frames import T0, frame, stopped_after, tables

CUT = dt.datetime(2026, 4, 1)


def orders_of(spark, baskets):
    """Orders and lines from ``{order_key: (time, products)}``, all of client 1."""
    orders = frame(spark, "shop_orders", [{"order_key": k, "client_id": 1, "ordered_at": t} for k, (t, _) in baskets.items()])
    return orders, frame(spark, "shop_order_lines", [{"line_id": 100 * k + j, "order_key": k, "product_id": p} for k, (_, ps) in baskets.items() for j, p in enumerate(ps)])


def test_backtest_counts_every_kind_of_hit(spark):
    old, new = CUT - dt.timedelta(days=1), CUT
    # With k = 1: partners are a-b, b-a, c-a; best sellers a, then b.
    baskets = {1: (old, "aab"), 2: (old, "ab"), 3: (old, "ac"), 4: (new, "ab"), 5: (new, "cb"), 6: (new, "ax"), 7: (new, "a"), 8: (new, "yz")}
    row = SH.backtest_partners(*orders_of(spark, baskets), CUT, k=1).first()
    # Best sellers: b for a and a for b in order 4, a for x in order 6; c with b misses, as a sells better.
    assert tuple(row) == (1, 8, 5, 2, 3, 2 / 8, 3 / 8)
    assert SH.backtest_partners(*orders_of(spark, {1: (old, "ab")}), CUT).count() == 0


def test_offers_leave_out_what_a_visitor_knows(spark):
    view = lambda k, v, p, **more: {"event_id": k, "client_id": 1, "visitor_id": v, "event_type": "product_view", "product_ids": p, "event_time": T0, "received_at": T0} | more
    events = [view(1, "V", "p1"), view(1, "V", "p1"), view(2, "v", "p2"), view(3, "w", "p1"), view(4, "", "p1"), view(5, "x", "p1", event_time=T0 + dt.timedelta(days=1))]
    t = tables(spark, storefront_events=events, shop_orders=[{"order_key": 1, "client_id": 1, "visitor_id": "W"}], shop_order_lines=[{"line_id": 1, "order_key": 1, "product_id": "p4"}],
               products=[{"product_key": k, "product_id": f"p{k}"} for k in range(1, 6)])
    pairs = spark.createDataFrame([(1, 2, 9), (1, 3, None), (2, 3, 1), (1, 4, 5), (1, 5, 2)], "anchor_key bigint, partner_key bigint, best_count bigint")
    found = SH.visitor_offers(t.storefront_events, t.shop_orders, t.shop_order_lines, t.products, pairs, 1, T0 + dt.timedelta(days=1), k=2)
    assert sorted(map(tuple, found.collect())) == [("v", 1, "p3", 2, 1), ("v", 2, "p4", 1, 5), ("w", 1, "p2", 1, 9), ("w", 2, "p5", 1, 2)]


def test_offers_after_a_best_seller_with_many_partners(spark):
    """Made-up visitors view p0, which has every other product as partner, and one more product,
    whose partner is the least of those. Visitors times partners would be 900 million."""
    n = 30_000
    ids = spark.range(1, n + 1)
    t = tables(spark)
    views = ids.select(F.lit(1).alias("client_id"), F.concat(F.lit("v"), "id").alias("visitor_id"), F.lit("product_view").alias("event_type"),
                       F.explode(F.array(F.lit("p0"), F.concat(F.lit("p"), "id"))).alias("product_ids"), F.lit(T0).alias("event_time"))
    products = spark.range(n + 1).select(F.col("id").alias("product_key"), F.concat(F.lit("p"), "id").alias("product_id"))
    pairs = ids.selectExpr("0L anchor_key", "id partner_key", "id best_count").union(ids.selectExpr("id", "1L", "0L"))
    with stopped_after(spark, 120):
        found = SH.visitor_offers(views, t.shop_orders, t.shop_order_lines, products, pairs, 1, T0 + dt.timedelta(days=1), k=2)
        found = found.filter("visitor_id in ('v1', 'v5', 'v30000')").collect()
    assert sorted(map(tuple, found)) == [
        ("v1", 1, "p30000", 1, 30000), ("v1", 2, "p29999", 1, 29999), ("v30000", 1, "p1", 2, 1), ("v30000", 2, "p29999", 1, 29999),
        ("v5", 1, "p1", 2, 1), ("v5", 2, "p30000", 1, 30000)]


def test_customers_with_one_email_are_one_shopper(spark):
    day = lambda m: dt.datetime(2026, m, 5)
    order = lambda k, c, m, status="Complete": {"order_key": k, "client_id": 1, "client_order_id": f"o{k}", "customer_id": c, "ordered_at": day(m), "amount": D(10), "status": status}
    t = tables(spark, customers=[{"customer_id": 1, "email": "A@x"}, {"customer_id": 2, "email": "a@X"}, {"customer_id": 3}, {"customer_id": 4}],
               shop_orders=[order(1, 1, 1), order(2, 2, 3), order(3, 3, 1), order(4, 4, 1, "canceled"), order(5, 0, 1), order(6, 9, 1)],
               bundle_orders=[{"client_order_id": "o1", "bundle_id": 1}, {"client_order_id": "o3", "bundle_id": 2}], bundles=[{"bundle_id": 1, "config_id": 1}, {"bundle_id": 2, "config_id": 2}],
               bundle_configs=[{"config_id": 1, "client_id": 1}, {"config_id": 2, "client_id": 2}])
    found = SH.repeat_purchase_cohorts(t.shop_orders, t.customers, t.bundle_orders, t.bundles, t.bundle_configs).collect()
    january = dt.date(2026, 1, 1)
    assert sorted(map(tuple, found)) == [(1, january, False, 0, 2, 2, 1.0, D(20)), (1, january, True, 0, 1, 1, 1.0, D(10)), (1, january, True, 2, 1, 1, 1.0, D(10))]


def test_streamed_orders_are_whole_rows(spark):
    staged = [{"staging_id": k, "client_id": 1, "client_order_id": o, "email": "X@y", "status": s, "discount": D(-k), "ordered_at": T0, "visitor_id": "v"}
              for k, o, s in ((2, "new", "late"), (1, "new", "first"), (3, "old", "x"), (4, None, "x"))]
    t = tables(spark, order_staging=staged, shop_orders=[{"order_key": 7, "client_id": 1, "client_order_id": "old"}], customers=[{"customer_id": 5, "email": "x@Y"}])
    new = J.staged_order_inserts(t.order_staging, t.shop_orders, t.shop_orders.limit(0), t.customers)
    assert new.columns == SCHEMAS["shop_orders"].names
    assert [(r.order_key, r.client_order_id, r.status, r.discount, r.customer_id, r.visitor_id) for r in new.collect()] == [(8, "new", "first", D(-1), 5, "v")]
