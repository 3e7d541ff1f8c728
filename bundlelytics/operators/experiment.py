"""Attribution of revenue and discounts to the arms of a bundle A/B test.

Visitors whose id ends in a control suffix form the hold-out that is never shown
bundles. An order line is *attributed* to an arm when the same visitor requested the
product's bundle while the experiment ran; lines that bought a tracked bundle are added
to the treatment arm even when attribution missed them. Discounts are split into the
bundle part (what the storefront recorded for bundles) and the rest, which is prorated
over the attributed share of the basket. Daily reports roll everything up per day of
the order time shifted by the experiment's reporting offset.

Everything is joins and aggregates keyed by order or by (visitor, product); the empty
visitor id is dropped before any shuffle, so the anonymous bucket cannot become a
skewed key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import arm_of, line_total, wall_clock
from ..params import Experiment
from ..session import materialize
from ..sources.tables import MONEY, WIDE_MONEY, Tables

ARMS = ("treatment", "control")
#: Wide enough for a large discount on a tiny basket, and still exact when prorating.
PERCENT = "decimal(15,4)"


def _zero() -> F.Column:
    return F.lit(0).cast(WIDE_MONEY)


def _wide(c) -> F.Column:
    return F.coalesce(c, _zero()).cast(WIDE_MONEY)


def assign_visitor_arms(events: DataFrame, orders: DataFrame, control_suffixes) -> DataFrame:
    """Every distinct lower-cased visitor id of the log and the orders with its arm."""
    ids = events.select(F.lower("visitor_id").alias("visitor_id")).unionByName(
        orders.select(F.lower("visitor_id").alias("visitor_id")))
    return ids.filter(F.col("visitor_id").isNotNull()).distinct().select(
        "visitor_id", arm_of("visitor_id", control_suffixes).alias("arm"))


def exposures(events: DataFrame, exp: Experiment) -> DataFrame:
    """Distinct product-page bundle requests per arm in the request window.

    Treatment requests showed at least one bundle; control requests showed none."""
    req = events.filter(
        (F.col("event_type") == "bundle_request")
        & (F.col("page_type") == exp.page_type)
        & (F.col("client_id") == exp.client)
        & F.col("visitor_id").isNotNull() & (F.col("visitor_id") != "")
        & (F.col("event_time") >= wall_clock(exp.request_start))
        & (F.col("event_time") < wall_clock(exp.request_end))
    ).select(arm_of("visitor_id", exp.control_suffixes).alias("arm"),
             F.lower("visitor_id").alias("visitor_id"), "product_ids", "bundle_ids",
             "event_time")
    shown = F.col("bundle_ids").isNotNull() & (F.col("bundle_ids") != "")
    req = req.filter(((F.col("arm") == "treatment") & shown)
                     | ((F.col("arm") == "control") & (F.col("bundle_ids") == "")))
    return req.select("arm", "visitor_id", "product_ids", "event_time").distinct()


def orders_in_scope(orders: DataFrame, exp: Experiment) -> DataFrame:
    """Orders of the client with a listed status inside the order window, with the
    lower-cased visitor and its arm (NULL when the order has no visitor)."""
    return orders.filter(
        (F.col("client_id") == exp.client)
        & F.lower("status").isin(list(exp.statuses))
        & (F.col("ordered_at") >= wall_clock(exp.order_start))
        & (F.col("ordered_at") < wall_clock(exp.order_end))
    ).select("order_key", "client_order_id", "ordered_at", "discount",
             F.lower("visitor_id").alias("visitor_id"),
             arm_of("visitor_id", exp.control_suffixes).alias("arm"))


def brand_lines(lines: DataFrame, exp: Experiment) -> DataFrame:
    """Order lines whose lower-cased product name contains the brand."""
    return lines.filter(F.lower("product_name").contains(exp.brand.lower()))


def config_bundle_ids(bundles: DataFrame, exp: Experiment) -> DataFrame:
    return bundles.filter(F.col("config_id") == exp.config).select("bundle_id")


def bundled_simple_products(products: DataFrame, bundles: DataFrame, items: DataFrame,
                            exp: Experiment) -> DataFrame:
    """Shop product ids eligible for attribution, per arm: ``simple`` products in some
    bundle of the config (any status); any feed of the client for treatment, only the
    experiment's feed for control."""
    in_bundle = items.join(config_bundle_ids(bundles, exp), "bundle_id", "left_semi") \
        .select("product_key")
    simple = products.filter((F.col("client_id") == exp.client)
                             & (F.lower("product_type") == "simple")) \
        .join(in_bundle, "product_key", "left_semi")
    treat = simple.select(F.lit("treatment").alias("arm"), "product_id")
    ctrl = simple.filter(F.col("feed_id") == exp.feed).select(F.lit("control").alias("arm"),
                                                               "product_id")
    return treat.unionByName(ctrl).distinct()


def scoped_lines(orders: DataFrame, lines: DataFrame, exp: Experiment) -> DataFrame:
    """Brand lines of in-scope orders with the order's id, time, visitor and arm: the
    common input of attribution and bundle lines, and the only part that reads the
    full order-line table."""
    return brand_lines(lines, exp).join(orders_in_scope(orders, exp).drop("discount"),
                                        "order_key")


def attributed_lines(orders: DataFrame, lines: DataFrame, products: DataFrame,
                     bundles: DataFrame, items: DataFrame, events: DataFrame,
                     exp: Experiment, scoped: DataFrame | None = None) -> DataFrame:
    """Lines of each arm that buy a bundled brand product its visitor had requested.

    The request may come before or after the order (any time in the request window);
    a request listing several products never matches a single line. ``scoped`` may
    carry precomputed :func:`scoped_lines`."""
    scoped = scoped if scoped is not None else scoped_lines(orders, lines, exp)
    # Exposures never have an empty visitor, so anonymous orders cannot match; dropping
    # them first keeps the anonymous bucket from becoming a hot join key.
    rows = scoped.filter(F.col("arm").isNotNull() & (F.col("visitor_id") != ""))
    rows = rows.join(bundled_simple_products(products, bundles, items, exp),
                     ["arm", "product_id"], "left_semi")
    seen = exposures(events, exp).select("arm", "visitor_id",
                                         F.col("product_ids").alias("product_id")).distinct()
    rows = rows.join(seen, ["arm", "visitor_id", "product_id"], "left_semi")
    return rows.select("arm", "line_id", "order_key", "client_order_id", "ordered_at",
                       "price", "quantity", line_total().alias("total"))


def arm_significance(exposed: DataFrame, attributed: DataFrame, orders: DataFrame) -> DataFrame:
    """Whether treatment and control differ by more than chance in conversion, revenue per
    visitor and order value: one row for each ``metric``, always three.

    The units of the first two are the exposed visitors, those who bought nothing included with
    0; those of the third are the orders. Means and variances of both arms come from one
    aggregation over the units. What can't be computed for lack of units is NULL."""
    per_order = attributed.groupBy("arm", "order_key").agg(F.coalesce(F.sum("total"), F.lit(0)).cast("double").alias("value"))
    per_visitor = per_order.join(orders.select("order_key", F.lower("visitor_id").alias("visitor_id")), "order_key") \
        .groupBy("arm", "visitor_id").agg(F.sum("value").alias("value"))
    units = exposed.select("arm", "visitor_id").distinct().join(per_visitor, ["arm", "visitor_id"], "left")
    metric = lambda name, value: F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value"))
    units = units.select("arm", F.explode(F.array(metric("conversion", F.col("value").isNotNull().cast("int")),
                                                  metric("visitor_revenue", F.coalesce("value", F.lit(0))))).alias("m")).select("arm", "m.*")
    units = units.unionByName(per_order.select("arm", F.lit("order_value").alias("metric"), "value"))
    of = lambda f, arm: f(F.when(F.col("arm") == arm, F.col("value")))
    names = exposed.sparkSession.createDataFrame([("conversion",), ("visitor_revenue",), ("order_value",)], "metric string")
    found = names.join(units.groupBy("metric").agg(
        of(F.avg, "treatment").alias("treatment"), of(F.avg, "control").alias("control"),
        F.sqrt(sum(of(F.var_samp, arm) / of(F.count, arm) for arm in ("treatment", "control"))).alias("std_error")), "metric", "left")
    found = found.withColumn("difference", F.col("treatment") - F.col("control"))
    found = found.withColumns({"low": F.col("difference") - 1.96 * F.col("std_error"), "high": F.col("difference") + 1.96 * F.col("std_error")})
    return found.select("metric", "treatment", "control", "difference", "std_error", "low", "high",
                        ((F.col("low") > 0) | (F.col("high") < 0)).alias("significant"))


def bundle_lines(orders: DataFrame, lines: DataFrame, products: DataFrame,
                 bundles: DataFrame, items: DataFrame, bundle_orders: DataFrame,
                 exp: Experiment, scoped: DataFrame | None = None) -> DataFrame:
    """In-scope brand lines that are members of a bundle the storefront recorded as
    bought on the same order, whatever the visitor's arm; one row per
    ``(line_id, bundle_id)``, so a line of k tracked bundles appears k times."""
    scoped = scoped if scoped is not None else scoped_lines(orders, lines, exp)
    config_bundles = config_bundle_ids(bundles, exp)
    tracked = bundle_orders.select("client_order_id", "bundle_id").distinct() \
        .join(config_bundles, "bundle_id", "left_semi")
    feed_members = items.join(config_bundles, "bundle_id", "left_semi") \
        .join(products.filter(F.col("feed_id") == exp.feed).select("product_key", "product_id"),
              "product_key") \
        .select("bundle_id", "product_id").distinct()
    rows = scoped.drop("arm", "visitor_id").join(tracked, "client_order_id").join(feed_members, ["bundle_id", "product_id"])
    return rows.select("line_id", "bundle_id", "order_key", "client_order_id", "ordered_at",
                       "price").distinct()


def merge_attributed_lines(attributed: DataFrame, blines: DataFrame) -> DataFrame:
    """Treatment attributed lines plus the bundle lines attribution missed, those with
    quantity 1 and total = unit price. A missed line of k tracked bundles is added k
    times, as the bundle revenue report has always counted it."""
    treat = attributed.filter(F.col("arm") == "treatment").drop("arm") \
        .withColumn("source", F.lit("attributed"))
    missed = blines.join(treat.select("line_id"), "line_id", "left_anti").select(
        "line_id", "order_key", "client_order_id", "ordered_at", "price",
        F.lit(1).alias("quantity"), F.col("price").cast(WIDE_MONEY).alias("total"),
        F.lit("bundle").alias("source"))
    return treat.unionByName(missed)


def bundle_order_amounts(blines: DataFrame) -> DataFrame:
    """Per order, the summed unit prices of its bundle lines (quantity ignored)."""
    return blines.groupBy("order_key").agg(F.sum("price").cast(WIDE_MONEY).alias("bundle_amount"))


def core_bundle_lines(blines: DataFrame) -> DataFrame:
    """Per bought bundle and order, the line with the lowest id is the core product."""
    core = blines.groupBy("order_key", "bundle_id").agg(
        F.min(F.struct("line_id", "price")).alias("c"))
    return core.select("order_key", "bundle_id", F.col("c.line_id").alias("line_id"),
                       F.col("c.price").alias("price"))


def attributed_orders(merged: DataFrame, attributed: DataFrame) -> DataFrame:
    """``(arm, order_key)`` of every attributed order: treatment from the merged lines,
    control from the control attributed lines."""
    t = merged.select(F.lit("treatment").alias("arm"), "order_key")
    c = attributed.filter(F.col("arm") == "control").select("arm", "order_key")
    return t.unionByName(c).distinct()


def basket_totals(lines: DataFrame, att_orders: DataFrame) -> DataFrame:
    """Full basket value of each attributed order over all its lines (0 without lines)."""
    keys = att_orders.select("order_key").distinct()
    sums = lines.join(keys, "order_key", "left_semi").groupBy("order_key").agg(
        F.sum(line_total()).alias("basket"))
    return att_orders.join(sums, "order_key", "left").select(
        "arm", "order_key", _wide(F.col("basket")).alias("basket"))


def split_discounts(orders: DataFrame, baskets: DataFrame, bundle_orders: DataFrame,
                    bundles: DataFrame, exp: Experiment) -> DataFrame:
    """Split each attributed order's discount into the bundle part and the rest.

    The rest is also expressed as a percentage of the basket, rounded half up to four
    places as the report stores it; an empty basket gives 0, and a percentage too large for
    :data:`PERCENT` is an error."""
    bundle_disc = bundle_orders.join(config_bundle_ids(bundles, exp), "bundle_id", "left_semi") \
        .groupBy("client_order_id").agg(F.sum(_wide(F.col("discount"))).alias("bundle_discount"))
    o = orders.select("order_key", "client_order_id", "discount")
    rows = baskets.join(o, "order_key").join(bundle_disc, "client_order_id", "left")
    total = F.abs(_wide(F.col("discount")))
    bundle = _wide(F.col("bundle_discount"))
    other = F.when(F.col("arm") == "treatment", total - bundle).otherwise(total)
    pct = F.when(F.col("basket") == 0, F.lit(0).cast(PERCENT)).otherwise(
        F.round(F.try_divide(other, F.col("basket")) * 100, 4).cast(PERCENT))
    return rows.select("arm", "order_key", total.cast(WIDE_MONEY).alias("total_discount"),
                       bundle.alias("bundle_discount"),
                       other.cast(WIDE_MONEY).alias("other_discount"), pct.alias("pct"))


def attributed_amounts(merged: DataFrame, attributed: DataFrame) -> DataFrame:
    """``(arm, order_key, attributed_amount)``: summed totals of the arm's lines."""
    t = merged.select(F.lit("treatment").alias("arm"), "order_key", "total")
    c = attributed.filter(F.col("arm") == "control").select("arm", "order_key", "total")
    return t.unionByName(c).groupBy("arm", "order_key").agg(
        _wide(F.sum("total")).alias("attributed_amount"))


def prorate_discounts(amounts: DataFrame, split: DataFrame) -> DataFrame:
    """Attributed amount, the whole bundle discount (treatment only) and the other
    discount prorated as ``amount / 100 x pct`` rounded to four places when pct > 0."""
    rows = split.join(amounts, ["arm", "order_key"], "left")
    amount = _wide(F.col("attributed_amount"))
    other = F.when(F.col("pct") > 0, F.round(amount / 100 * F.col("pct"), 4)).otherwise(0)
    bundle = F.when(F.col("arm") == "treatment", F.col("bundle_discount")).otherwise(_zero())
    return rows.select("arm", "order_key", amount.alias("attributed_amount"),
                       bundle.cast(WIDE_MONEY).alias("bundle_discount"),
                       other.cast(WIDE_MONEY).alias("other_discount"))


def line_attribution_detail(merged: DataFrame, blines: DataFrame, core: DataFrame) -> DataFrame:
    """Each merged treatment line with each bundle it was bought in (``'-'`` if none),
    whether it is that bundle's core line on the order, and the core price (else 0).

    A missed line appended once per tracked bundle meets every one of those bundles
    again here, giving k x k rows, which the daily core-price total has always
    included."""
    b = blines.select("line_id", "bundle_id")
    rows = merged.select("line_id", "order_key", "total").join(b, "line_id", "left")
    c = core.select("order_key", "bundle_id", F.col("line_id").alias("core_line"),
                    F.col("price").alias("core_price"))
    rows = rows.join(c, ["order_key", "bundle_id"], "left")
    is_core = F.col("core_line").isNotNull() & (F.col("core_line") == F.col("line_id"))
    return rows.select(
        "line_id", "order_key", "total",
        F.coalesce(F.col("bundle_id").cast("string"), F.lit("-")).alias("bundle_id"),
        F.when(is_core, F.lit("Yes")).otherwise(F.lit("-")).alias("is_core"),
        F.when(is_core, F.col("core_price")).otherwise(F.lit(0)).cast(MONEY).alias("core_price"))


def _day(exp: Experiment) -> F.Column:
    secs = int(exp.report_offset.total_seconds())
    return F.to_date(F.col("ordered_at") + F.make_dt_interval(secs=F.lit(secs)))


def _with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.date_format("day", "dd MMM yy"))


def daily_treatment_summary(prorated: DataFrame, orders: DataFrame, amounts: DataFrame,
                            detail: DataFrame, exp: Experiment) -> DataFrame:
    """Per shifted day: attributed, bundle and core amounts, order count and the two
    discounts of the treatment arm."""
    t = prorated.filter(F.col("arm") == "treatment").drop("arm")
    core = detail.groupBy("order_key").agg(F.sum("core_price").alias("core_price"))
    rows = (t.join(orders.select("order_key", "ordered_at"), "order_key")
            .join(amounts, "order_key", "left").join(core, "order_key", "left"))
    out = rows.groupBy(_day(exp).alias("day")).agg(
        _wide(F.sum("attributed_amount")).alias("attributed_amount"),
        _wide(F.sum(_wide(F.col("bundle_amount")))).alias("bundle_amount"),
        _wide(F.sum(_wide(F.col("core_price")))).alias("core_price"),
        F.count(F.lit(1)).alias("orders"),
        _wide(F.sum("bundle_discount")).alias("bundle_discount"),
        _wide(F.sum("other_discount")).alias("other_discount"))
    return _with_label(out).select("day", "label", "attributed_amount", "bundle_amount",
                                   "core_price", "orders", "bundle_discount", "other_discount")


def daily_control_summary(prorated: DataFrame, orders: DataFrame, exp: Experiment) -> DataFrame:
    """Per shifted day: attributed amount, order count and other discount of control."""
    c = prorated.filter(F.col("arm") == "control").drop("arm")
    rows = c.join(orders.select("order_key", "ordered_at"), "order_key")
    out = rows.groupBy(_day(exp).alias("day")).agg(
        _wide(F.sum("attributed_amount")).alias("attributed_amount"),
        F.count(F.lit(1)).alias("orders"),
        _wide(F.sum("other_discount")).alias("other_discount"))
    return _with_label(out).select("day", "label", "attributed_amount", "orders", "other_discount")


@dataclass
class ExperimentRun:
    """The chain of intermediate results of one experiment, built lazily and shared by
    all reports so that each report is one Spark plan over the same definitions."""

    tables: Tables
    exp: Experiment
    materialize: bool = True

    def _shared(self, df: DataFrame) -> DataFrame:
        """An intermediate several reports read: written once to the session's shared
        checkpoint folder so that it is computed once and survives executor loss."""
        return materialize(df, "experiment") if self.materialize else df

    @cached_property
    def scoped(self) -> DataFrame:
        t = self.tables
        return self._shared(scoped_lines(t.shop_orders, t.shop_order_lines, self.exp))

    @cached_property
    def attributed(self) -> DataFrame:
        t = self.tables
        return self._shared(attributed_lines(
            t.shop_orders, t.shop_order_lines, t.products, t.bundles, t.bundle_items,
            t.storefront_events, self.exp, scoped=self.scoped))

    @cached_property
    def bundle_lines(self) -> DataFrame:
        t = self.tables
        return self._shared(bundle_lines(
            t.shop_orders, t.shop_order_lines, t.products, t.bundles, t.bundle_items,
            t.bundle_orders, self.exp, scoped=self.scoped))

    @cached_property
    def merged(self) -> DataFrame:
        return merge_attributed_lines(self.attributed, self.bundle_lines)

    @cached_property
    def bundle_amounts(self) -> DataFrame:
        return bundle_order_amounts(self.bundle_lines)

    @cached_property
    def core(self) -> DataFrame:
        return core_bundle_lines(self.bundle_lines)

    @cached_property
    def orders(self) -> DataFrame:
        return attributed_orders(self.merged, self.attributed)

    @cached_property
    def baskets(self) -> DataFrame:
        return basket_totals(self.tables.shop_order_lines, self.orders)

    @cached_property
    def split(self) -> DataFrame:
        t = self.tables
        return split_discounts(t.shop_orders, self.baskets, t.bundle_orders, t.bundles, self.exp)

    @cached_property
    def prorated(self) -> DataFrame:
        return prorate_discounts(attributed_amounts(self.merged, self.attributed), self.split)

    @cached_property
    def detail(self) -> DataFrame:
        return line_attribution_detail(self.merged, self.bundle_lines, self.core)

    @cached_property
    def exposures(self) -> DataFrame:
        return exposures(self.tables.storefront_events, self.exp)

    def treatment_daily(self) -> DataFrame:
        return daily_treatment_summary(self.prorated, self.tables.shop_orders,
                                       self.bundle_amounts, self.detail, self.exp)

    def control_daily(self) -> DataFrame:
        """The control arm needs no bundle lines, so they are not computed for it."""
        t = self.tables
        control = self.attributed.filter(F.col("arm") == "control")
        baskets = basket_totals(t.shop_order_lines, control.select("arm", "order_key").distinct())
        split = split_discounts(t.shop_orders, baskets, t.bundle_orders, t.bundles, self.exp)
        amounts = control.groupBy("arm", "order_key").agg(_wide(F.sum("total")).alias("attributed_amount"))
        return daily_control_summary(prorate_discounts(amounts, split), t.shop_orders, self.exp)

    def arm_comparison(self) -> DataFrame:
        """Window totals of both arms side by side, one row per arm."""
        visitors = self.exposures.groupBy("arm").agg(
            F.countDistinct("visitor_id").alias("exposed_visitors"))
        p = self.prorated.join(self.bundle_amounts, "order_key", "left")
        totals = p.groupBy("arm").agg(
            F.countDistinct("order_key").alias("orders"),
            _wide(F.sum("attributed_amount")).alias("attributed_amount"),
            _wide(F.sum("other_discount")).alias("other_discount"),
            _wide(F.sum(F.when(F.col("arm") == "treatment", _wide(F.col("bundle_amount")))))
            .alias("bundle_amount"),
            _wide(F.sum(F.when(F.col("arm") == "treatment", F.col("bundle_discount"))))
            .alias("bundle_discount"))
        spark = self.tables.spark
        arms = spark.createDataFrame([(a,) for a in ARMS], "arm string")
        out = arms.join(visitors, "arm", "left").join(totals, "arm", "left")
        return out.select(
            "arm", F.coalesce("exposed_visitors", F.lit(0)).cast("bigint").alias("exposed_visitors"),
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            _wide(F.col("attributed_amount")).alias("attributed_amount"),
            _wide(F.col("other_discount")).alias("other_discount"),
            _wide(F.col("bundle_amount")).alias("bundle_amount"),
            _wide(F.col("bundle_discount")).alias("bundle_discount"))

    def arm_split_check(self, control_share: float = 0.25) -> DataFrame:
        """Exposed visitors per arm and a z-score of the control share against the
        designed share."""
        v = self.exposures.select("arm", "visitor_id").distinct()
        counts = v.agg(
            F.count(F.when(F.col("arm") == "treatment", 1)).alias("treatment"),
            F.count(F.when(F.col("arm") == "control", 1)).alias("control"))
        n = F.col("treatment") + F.col("control")
        share = F.try_divide(F.col("control").cast(T.DoubleType()), n.cast(T.DoubleType()))
        z = F.try_divide(share - F.lit(control_share), F.sqrt(
            F.try_divide(F.lit(control_share * (1 - control_share)), n.cast(T.DoubleType()))))
        return counts.select("treatment", "control", share.alias("control_share"),
                             z.cast(T.DoubleType()).alias("z"))


def _held_out_counts(views: DataFrame, bought: DataFrame, members: DataFrame) -> DataFrame:
    """Per bundle: visitors with a view of a member, and those with a purchase of one at or after
    their first view, from one row for each visitor and product in ``views`` and ``bought``.

    A best seller is in a large share of the bundles and of the views, so their join would grow
    with the square of the shop. Hence visitors of each bundle's busiest member are counted once
    for each product. Only visitors of its other members are paired with the bundle, and they
    correct that count by what they did with the busiest one."""
    known = views.unionByName(bought.join(views.select("visitor_id").distinct(), "visitor_id", "left_semi"), allowMissingColumns=True) \
        .groupBy("visitor_id", "product_id").agg(F.min("first_viewed").alias("first_viewed"), F.max("last_bought").alias("last_bought"))
    known = materialize(known, "held-out-products")
    viewed, buys = F.col("first_viewed").isNotNull(), F.col("last_bought") >= F.col("first_viewed")
    alone = known.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(viewed).alias("visitors"), F.count_if(buys).alias("buyers"))
    busiest = members.join(alone, "product_id").groupBy("bundle_id").agg(F.max(F.struct("n", "product_id", "visitors", "buyers")).alias("top"))
    others = members.join(busiest.select("bundle_id", F.col("top.product_id").alias("busiest")), "bundle_id").filter("product_id <> busiest")
    pairs = known.join(others, "product_id").groupBy("visitor_id", "bundle_id", "busiest").agg(
        F.min("first_viewed").alias("first_viewed"), F.max("last_bought").alias("last_bought"))
    top = known.select("visitor_id", F.col("product_id").alias("busiest"), F.col("first_viewed").alias("top_viewed"), F.col("last_bought").alias("top_bought"))
    first, last = F.least("first_viewed", "top_viewed"), F.greatest("last_bought", "top_bought")
    more = pairs.join(top, ["visitor_id", "busiest"], "left").groupBy("bundle_id").agg(
        (F.count_if(first.isNotNull()) - F.count_if(F.col("top_viewed").isNotNull())).alias("visitors"),
        (F.count_if(last >= first) - F.count_if(F.col("top_bought") >= F.col("top_viewed"))).alias("buyers"))
    return busiest.select("bundle_id", "top.visitors", "top.buyers").unionByName(more).groupBy("bundle_id").agg(
        F.sum("visitors").alias("control_visitors"), F.sum("buyers").alias("control_buyers"))


def bundle_uplift(events: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame,
                  bundles: DataFrame, items: DataFrame, exp: Experiment) -> DataFrame:
    """Per bundle of the config: how often visitors who were shown it bought one of its
    products, against hold-out visitors who viewed one of its products' pages without
    being shown bundles, and the difference of the two rates (the uplift).

    Exposures are the experiment's product-page requests in the request window; a
    purchase is an in-scope order of the same lower-cased visitor, at or after the first
    exposure, with a line of one of the bundle's products in the experiment's feed."""
    member_ids = items.join(config_bundle_ids(bundles, exp), "bundle_id", "left_semi") \
        .join(products.filter(F.col("feed_id") == exp.feed).select("product_key", "product_id"),
              "product_key").select("bundle_id", "product_id").distinct()
    req = events.filter(
        (F.col("event_type") == "bundle_request") & (F.col("page_type") == exp.page_type)
        & (F.col("client_id") == exp.client)
        & F.col("visitor_id").isNotNull() & (F.col("visitor_id") != "")
        & (F.col("event_time") >= wall_clock(exp.request_start))
        & (F.col("event_time") < wall_clock(exp.request_end))
    ).select(arm_of("visitor_id", exp.control_suffixes).alias("arm"),
             F.lower("visitor_id").alias("visitor_id"), "product_ids", "bundle_ids", "event_time")
    shown = req.filter((F.col("arm") == "treatment") & (F.col("bundle_ids") != "")) \
        .select("visitor_id", "event_time", F.explode(F.split("bundle_ids", ",")).alias("b")) \
        .select("visitor_id", "event_time", F.trim("b").try_cast("bigint").alias("bundle_id")) \
        .join(config_bundle_ids(bundles, exp), "bundle_id", "left_semi") \
        .groupBy("visitor_id", "bundle_id").agg(F.min("event_time").alias("first_exposed"))
    product_ids = member_ids.select("product_id").distinct()
    views = req.filter((F.col("arm") == "control") & (F.col("bundle_ids") == "")) \
        .select("visitor_id", F.col("product_ids").alias("product_id"), "event_time") \
        .join(product_ids, "product_id", "left_semi") \
        .groupBy("visitor_id", "product_id").agg(F.min("event_time").alias("first_viewed"))
    scoped = orders_in_scope(orders, exp).filter(F.col("visitor_id").isNotNull()
                                                 & (F.col("visitor_id") != ""))
    bought = lines.select("order_key", "product_id").join(product_ids, "product_id", "left_semi").join(
        scoped.select("order_key", "visitor_id", "ordered_at"), "order_key") \
        .groupBy("visitor_id", "product_id").agg(F.max("ordered_at").alias("last_bought"))
    # From a bundle shown to its few members: from a product bought to its bundles, a best
    # seller would lead to most of them.
    shown = materialize(shown, "shown-bundles")
    buyers = shown.join(bought.select("visitor_id").distinct(), "visitor_id", "left_semi") \
        .join(member_ids, "bundle_id").join(bought, ["visitor_id", "product_id"]) \
        .filter(F.col("last_bought") >= F.col("first_exposed")).select("visitor_id", "bundle_id").distinct() \
        .groupBy("bundle_id").agg(F.count(F.lit(1)).alias("treatment_buyers"))
    treatment = shown.groupBy("bundle_id").agg(F.count(F.lit(1)).alias("treatment_visitors")).join(buyers, "bundle_id", "left")
    counts = ("treatment_visitors", "treatment_buyers", "control_visitors", "control_buyers")
    per = treatment.join(_held_out_counts(views, bought, member_ids), "bundle_id", "full") \
        .select("bundle_id", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts]) \
        .filter("treatment_visitors + control_visitors > 0")
    t_rate = F.try_divide(F.col("treatment_buyers").cast("double"), F.col("treatment_visitors"))
    c_rate = F.try_divide(F.col("control_buyers").cast("double"), F.col("control_visitors"))
    return per.select("bundle_id", "treatment_visitors", "treatment_buyers", "control_visitors",
                      "control_buyers", t_rate.alias("treatment_rate"),
                      c_rate.alias("control_rate"), (t_rate - c_rate).alias("uplift"))
