"""Bundle repair, credits from streams and significance, over small tables made for the test."""

import datetime as dt
import os
from decimal import Decimal as D
from statistics import mean, variance

import pytest

from bundlelytics.operators import experiment as X
from bundlelytics.sources.snapshots import write_table
from bundlelytics.sources.tables import SCHEMAS
from bundlelytics.streaming import jobs as J
from bundlelytics.streaming.tables import run_to_end, stream_folder
from frames import T0, frame, tables


def broken_shop(spark):
    """Product 1 came back as 3. Bundles 1, 2 and 5 then hold the same; 3 is inactive, 4 empty."""
    return tables(
        spark, products=[{"product_key": k, "client_id": 1, "feed_id": 1, "product_id": p, "name": "", "url": ""} for k, p in ((1, "a"), (2, "b"), (3, "a"))],
        bundles=[{"bundle_id": k, "config_id": 7, "bundle_type": k, "product_count": 9, "purchase_count": n, "status": s}
                 for k, n, s in ((1, None, 1), (2, 4, 1), (3, 9, 0), (4, 1, 1), (5, 2, 1), (6, 1, 1))],
        bundle_items=[{"bundle_id": b, "product_key": p} for b, p in ((1, 1), (1, 2), (2, 3), (2, 2), (2, 2), (3, 1), (3, 2), (5, 1), (5, 3), (5, 2), (6, 99), (77, 1))],
        bundle_orders=[{"client_order_id": "o", "bundle_id": b} for b in (5, 3, 77)],
        candidates=[{"candidate_id": k, "config_id": 7, "item_count": 1, "existing_bundle_id": b, "mined_at": T0} for k, b in ((1, 2), (2, None), (3, 0))],
        bundle_exclusions=[{"config_id": 7, "product_key": p, "added_at": T0} for p in (3, None, 2)])


def test_credits_do_not_depend_on_how_requests_arrive(spark, tmp_root):
    hour = lambda h: T0 + dt.timedelta(hours=h)
    event = lambda k, h, bundles="5", **more: {"event_id": k, "client_id": 1, "visitor_id": "Ab", "event_type": "bundle_request", "page_type": "catalog_product_view",
                                               "product_ids": "p1", "bundle_ids": bundles, "event_time": hour(h), "received_at": hour(h)} | more
    events = [event(1, -1), event(2, -200), event(3, 1), event(4, -2, None), event(5, 0.5, product_ids="p1,p2"), event(6, 0.5, visitor_id=""), event(7, 0.5, client_id=2),
              event(8, 0), event(9, 0, ""), event(10, 30), event(11, 59, "")]
    orders = [{"order_key": k, "client_id": 1, "client_order_id": "", "visitor_id": v, "ordered_at": hour(h)} for k, v, h in ((1, "aB", 0), (2, "", 0), (3, "ab", 60), (4, "ab", -300))]
    lines = frame(spark, "shop_order_lines", [{"line_id": 10 * k + j, "order_key": k, "product_id": f"p{j}"} for k in (1, 2, 3, 4) for j in (1, 2)])
    want = {(11, 1, 1, "ab", hour(0), True), (31, 3, 1, "ab", hour(59), False)}
    # At once; then in three runs with repeats, where the best requests come last and late.
    for name, deliveries in (("once", [events]), ("late", [[*events[:7], events[9]], [events[0], *events[3:6]], [events[7], events[8], events[10]]])):
        folder = lambda part: os.path.join(tmp_root, name, part)
        for k, rows in enumerate(deliveries):
            frame(spark, "storefront_events", rows).coalesce(1).write.mode("append").parquet(folder("events"))
            if k == 0:
                frame(spark, "shop_orders", orders).coalesce(1).write.parquet(folder("orders"))
            sold = stream_folder(spark, folder("orders"), SCHEMAS["shop_orders"]).select("order_key", "client_id", "visitor_id", "ordered_at").join(lines, "order_key") \
                .select("line_id", "order_key", "client_id", "visitor_id", "ordered_at", "product_id")
            run_to_end(J.start_order_attribution(stream_folder(spark, folder("events"), SCHEMAS["storefront_events"]), sold, folder("matches"), folder("checkpoint")))
        assert {tuple(r) for r in J.order_credits(spark.read.parquet(folder("matches"))).collect()} == want, name


def test_significance_of_small_arms(spark):
    exposed = spark.createDataFrame([("treatment", v, "p", T0) for v in "abcd"] + [("treatment", "a", "q", T0), ("control", "z", "p", T0)],
                                    "arm string, visitor_id string, product_ids string, event_time timestamp")
    lines = spark.createDataFrame([("treatment", 1, D(5)), ("treatment", 1, D(7)), ("treatment", 2, D(3)), ("treatment", 3, None)], "arm string, order_key bigint, total decimal(18,4)")
    orders = frame(spark, "shop_orders", [{"order_key": k, "visitor_id": v} for k, v in ((1, "A"), (2, "a"), (3, "b"))])
    found = {r.metric: tuple(r)[1:] for r in X.arm_significance(exposed, lines, orders).collect()}
    assert found["conversion"] == (0.5, 0.0, 0.5, None, None, None, None)  # one unit in control
    assert found["order_value"] == (5.0, None, None, None, None, None, None)
    exposed = exposed.union(spark.createDataFrame([("control", "y", "p", T0)], exposed.schema))
    revenue = {r.metric: r for r in X.arm_significance(exposed, lines, orders).collect()}["visitor_revenue"]
    assert (revenue.treatment, revenue.control) == (mean([15, 0, 0, 0]), 0)
    assert revenue.std_error == pytest.approx((variance([15, 0, 0, 0]) / 4) ** 0.5) and not revenue.significant
    assert X.arm_significance(exposed.limit(0), lines.limit(0), orders).count() == 3
