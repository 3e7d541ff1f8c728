"""Edge cases of experiment attribution and the daily reports."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from bundlelytics.functions.columns import arm_of
from bundlelytics.operators.experiment import ExperimentRun, bundle_uplift
from bundlelytics.params import Experiment
from frames import stopped_after, tables

EXP = Experiment()
# Made-up visitor ids: the last character decides the arm.
TREAT, CTRL = "abc1", "ABC7"


def test_arm_of_visitor(spark):
    df = spark.createDataFrame([("x7",), ("xF",), ("xa",), (None,), ("",)], "v string")
    got = [r.a for r in df.select(arm_of("v", EXP.control_suffixes).alias("a")).collect()]
    assert got == ["control", "control", "treatment", None, "treatment"]


def _world(spark, order_time=dt.datetime(2026, 3, 31, 23, 30), request_time=None,
           request_products="p1", discount=D("-110"), lines=None, tracked=True,
           visitor=TREAT, shown="5"):
    request_time = request_time or dt.datetime(2026, 3, 20)
    prods = [dict(product_key=1, client_id=1, feed_id=101, product_id="p1", name="Lumora Cream",
                  url="u1", product_type="simple"),
             dict(product_key=2, client_id=1, feed_id=101, product_id="p2", name="Other",
                  url="u2", product_type="simple")]
    lines = lines or [dict(line_id=10, order_key=1, product_id="p1", product_name="LUMORA cream",
                           price=D("100"), quantity=2),
                      dict(line_id=11, order_key=1, product_id="p2", product_name="other",
                           price=D("100"), quantity=1)]
    return tables(
        spark, products=prods,
        bundles=[dict(bundle_id=5, config_id=11, bundle_type=1, product_count=2, status=1)],
        bundle_items=[dict(bundle_id=5, product_key=1), dict(bundle_id=5, product_key=2)],
        shop_orders=[dict(order_key=1, client_id=1, client_order_id="c1", status="Complete",
                          amount=D("300"), ordered_at=order_time, discount=discount,
                          customer_id=0, visitor_id=visitor)],
        shop_order_lines=lines,
        bundle_orders=[dict(client_order_id="c1", bundle_id=5, discount=D("10"))] if tracked else [],
        storefront_events=[dict(event_id=1, client_id=1, visitor_id=visitor.upper(),
                                event_type="bundle_request", page_type="catalog_product_view",
                                product_ids=request_products, bundle_ids=shown,
                                event_time=request_time, received_at=request_time)])


def test_request_after_order_still_attributes_and_multi_product_requests_do_not(spark):
    later = _world(spark, order_time=dt.datetime(2026, 3, 5), request_time=dt.datetime(2026, 3, 20))
    assert ExperimentRun(later, EXP).attributed.count() == 1
    multi = _world(spark, request_products="p1,p2")
    assert ExperimentRun(multi, EXP).attributed.count() == 0


def test_discount_split_proration_and_late_order_day(spark):
    run = ExperimentRun(_world(spark), EXP)
    split = run.split.collect()[0]
    assert (split.total_discount, split.bundle_discount, split.other_discount, split.pct) == \
        (D("110"), D("10"), D("100"), D("33.3333"))
    pr = run.prorated.collect()[0]
    # basket 300 (both lines), attributed 200 (the brand line only)
    assert pr.attributed_amount == D("200.0000")
    assert pr.other_discount == D("66.6666")
    day = run.treatment_daily().collect()[0]
    assert day.day == dt.date(2026, 4, 1) and day.label == "01 Apr 26" and day.orders == 1


def test_unexposed_bundle_line_counts_once_with_quantity_one(spark):
    lines = [dict(line_id=10, order_key=1, product_id="p2", product_name="Lumora Serum",
                  price=D("20"), quantity=3)]
    run = ExperimentRun(_world(spark, lines=lines), EXP)
    rows = run.merged.collect()
    assert [(r.line_id, r.quantity, r.total, r.source) for r in rows] == [(10, 1, D("20"), "bundle")]
    detail = run.detail.collect()
    assert [(r.bundle_id, r.is_core, r.core_price) for r in detail] == [("5", "Yes", D("20"))]


def test_empty_basket_allocates_nothing(spark):
    lines = [dict(line_id=10, order_key=1, product_id="p1", product_name="Lumora Cream",
                  price=D("0"), quantity=1)]
    run = ExperimentRun(_world(spark, lines=lines), EXP)
    s = run.split.collect()[0]
    assert s.pct == 0
    assert run.prorated.collect()[0].other_discount == 0


def test_large_discount_on_a_tiny_basket_is_kept(spark):
    lines = [dict(line_id=10, order_key=1, product_id="p1", product_name="Lumora Cream",
                  price=D("0.0001"), quantity=1)]
    run = ExperimentRun(_world(spark, lines=lines, discount=D("-1000"), tracked=False), EXP)
    assert run.split.collect()[0].pct == D("1000000000")
    assert run.prorated.collect()[0].other_discount == D("1000")


def test_control_order_is_reported_with_its_whole_discount(spark):
    day = ExperimentRun(_world(spark, visitor=CTRL, shown=""), EXP).control_daily().collect()
    # basket 300, attributed 200, discount 110: 36.6667 percent of 200
    assert [(r.attributed_amount, r.orders, r.other_discount) for r in day] == [(D("200"), 1, D("73.3334"))]


def test_uplift_counts_purchases_after_the_exposure(spark):
    def buyers(order_time):
        t = _world(spark, order_time=order_time)
        row = bundle_uplift(t.storefront_events, t.shop_orders, t.shop_order_lines, t.products,
                            t.bundles, t.bundle_items, EXP).collect()[0]
        return row.treatment_visitors, row.treatment_buyers

    assert buyers(dt.datetime(2026, 3, 5)) == (1, 0)
    assert buyers(dt.datetime(2026, 3, 25)) == (1, 1)


def test_uplift_of_a_best_seller_in_every_bundle(spark):
    """Made-up hold-out visitors view p0 and one other product, which every second one buys; p0
    is in the bundle of each other product. Pairs of visitors and bundles would be 900 million."""
    n = 30_000
    t = tables(spark)
    ids = spark.range(1, n + 1)
    fill = lambda name, df: df.select(*[F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                                        for f in getattr(t, name).schema])
    visitor = F.concat("id", F.lit("-7")).alias("visitor_id")
    product = F.concat(F.lit("p"), "id").alias("product_id")
    at = lambda day: F.lit(dt.datetime(2026, 3, day))
    request = ids.select(visitor, F.explode(F.array(F.lit("p0"), product)).alias("product_ids"), F.lit("").alias("bundle_ids"), F.lit(1).alias("client_id"),
                         F.lit("bundle_request").alias("event_type"), F.lit(EXP.page_type).alias("page_type"), at(5).alias("event_time"))
    bought = ids.filter("id % 2 = 0")
    with stopped_after(spark, 120):
        rows = bundle_uplift(
            fill("storefront_events", request),
            fill("shop_orders", bought.select(F.col("id").alias("order_key"), visitor, F.lit(1).alias("client_id"), F.lit("complete").alias("status"), at(6).alias("ordered_at"))),
            fill("shop_order_lines", bought.select(F.col("id").alias("order_key"), product)),
            fill("products", spark.range(n + 1).select(F.col("id").alias("product_key"), product, F.lit(101).alias("feed_id"))),
            fill("bundles", ids.select(F.col("id").alias("bundle_id"), F.lit(11).alias("config_id"))),
            fill("bundle_items", ids.select(F.col("id").alias("bundle_id"), F.explode(F.array(F.lit(0), "id")).alias("product_key"))), EXP)
        found = {tuple(r) for r in rows.select(F.col("bundle_id") % 2, "treatment_visitors", "control_visitors", "control_buyers").distinct().collect()}
    assert found == {(0, 0, n, 1), (1, 0, n, 0)}


def test_arms_are_disjoint_on_the_sample(spark):
    from reference import data_root
    from bundlelytics.plans import experiment as PX
    e = PX.experiment_exposures(spark, data_root("sf0.001"))
    both = e.groupBy("visitor_id").agg(F.countDistinct("arm").alias("n")).filter("n > 1")
    assert both.count() == 0
