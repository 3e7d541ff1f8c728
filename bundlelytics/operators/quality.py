"""Data-quality checks run before the bundle jobs: catalog and staging validation,
bundle integrity defects, and de-duplication of the at-least-once storefront log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import money_sum


def _reasons(checks: dict[str, F.Column]) -> F.Column:
    """Sorted names of the checks that fire (NULL checks do not fire)."""
    arr = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks.items()])
    return F.array_sort(F.filter(arr, lambda x: x.isNotNull()))


def validate_catalog(products: DataFrame) -> DataFrame:
    """Per product: the reasons bundle jobs cannot use it, and whether it is clean.

    A ``(feed_id, product_id)`` held by more than one product key flags every holder;
    the holders are counted with a grouped aggregate, not a window, so a hot shop id is
    combined map-side."""
    holders = products.groupBy("feed_id", "product_id").agg(
        F.countDistinct("product_key").alias("_holders"))
    rows = products.join(holders, ["feed_id", "product_id"], "left")
    reasons = _reasons({
        "duplicate_shop_id": F.col("_holders") > 1,
        "negative_price": (F.col("price") < 0) | (F.col("special_price") < 0),
        "price_missing": F.col("price").isNull(),
        "status_missing": F.col("status").isNull() | F.col("client_status").isNull(),
        "type_missing": F.col("product_type").isNull(),
    })
    out = rows.withColumn("reasons", reasons)
    return out.withColumn("valid", F.size("reasons") == 0).drop("_holders")


def validate_order_staging(staging: DataFrame) -> DataFrame:
    """Per staged row: the reasons it cannot load or repeats an earlier row.

    A row repeats when a row with a lower staging id is equal in every other column
    (NULLs equal): grouping on all those columns finds the first id of each group, and
    the rows find their group again through a hash of the columns plus a null-safe
    comparison of each, so a large group of copies is combined map-side."""
    others = [c for c in staging.columns if c != "staging_id"]
    keyed = staging.withColumn("_sig", F.xxhash64(*[F.col(c) for c in others]))
    firsts = keyed.groupBy("_sig", *others).agg(F.min("staging_id").alias("_first"))
    cond = [keyed["_sig"] == firsts["_sig"]] + [keyed[c].eqNullSafe(firsts[c]) for c in others]
    rows = keyed.join(firsts, cond, "left").select(keyed["*"], firsts["_first"])
    reasons = _reasons({
        "bad_price": F.col("price").isNull() | (F.col("price") < 0),
        "bad_quantity": F.col("quantity").isNull() | (F.col("quantity") <= 0),
        "no_order_id": F.col("client_order_id").isNull(),
        "repeat": F.col("staging_id") > F.col("_first"),
    })
    out = rows.withColumn("reasons", reasons).drop("_sig", "_first")
    return out.withColumn("valid", F.size("reasons") == 0)


def bundle_integrity_report(bundles: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Bundle defects, one row per ``(bundle_id, issue)`` with a count as detail:
    declared size differing from distinct members, members missing from the catalog,
    items without a header, and repeated member rows."""
    per_pair = items.groupBy("bundle_id", "product_key").agg(F.count(F.lit(1)).alias("n"))
    known = products.select("product_key").distinct().withColumn("_known", F.lit(True))
    per_pair = per_pair.join(known, "product_key", "left")
    per_bundle = per_pair.groupBy("bundle_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("n").alias("rows"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("unknown"))
    heads = bundles.select("bundle_id", "product_count").withColumn("_head", F.lit(True))
    j = heads.join(per_bundle, "bundle_id", "full")
    members = F.coalesce("members", F.lit(0))
    issues = F.array(
        F.when(F.col("_head") & (F.col("product_count") != members),
               F.struct(F.lit("size_mismatch").alias("issue"), members.cast("bigint").alias("detail"))),
        F.when(F.col("_head") & (F.col("unknown") > 0),
               F.struct(F.lit("unknown_member").alias("issue"), F.col("unknown").cast("bigint").alias("detail"))),
        F.when(F.col("_head").isNull(),
               F.struct(F.lit("orphan_items").alias("issue"), F.col("rows").cast("bigint").alias("detail"))),
        F.when(F.col("_head") & (F.col("rows") > F.col("members")),
               F.struct(F.lit("repeated_member").alias("issue"),
                        (F.col("rows") - F.col("members")).cast("bigint").alias("detail"))),
    )
    return j.select("bundle_id", F.explode(F.filter(issues, lambda s: s.isNotNull())).alias("d")) \
        .select("bundle_id", "d.issue", "d.detail")


def dedupe_events(events: DataFrame) -> DataFrame:
    """The storefront log with each event kept once. Copies share an event id and are
    equal, so any copy may stand for the event; the earliest received is kept."""
    return events.groupBy("event_id").agg(
        F.min(F.struct("received_at", "client_id", "visitor_id", "event_type", "page_type",
                       "product_ids", "bundle_ids", "event_time")).alias("e")) \
        .select("event_id", "e.client_id", "e.visitor_id", "e.event_type", "e.page_type",
                "e.product_ids", "e.bundle_ids", "e.event_time", "e.received_at")


def bundle_sales_report(bundles: DataFrame, items: DataFrame, bundle_orders: DataFrame,
                        orders: DataFrame, configs: DataFrame) -> DataFrame:
    """Per bundle: distinct tracked orders of the config's client, all tracking rows,
    their summed discount and the number of distinct members; 0 when never tracked."""
    rows = bundle_orders.groupBy("bundle_id").agg(
        F.count(F.lit(1)).alias("tracked_rows"),
        money_sum(F.coalesce("discount", F.lit(0))).alias("discount_total"))
    client_of = bundles.select("bundle_id", "config_id").join(
        configs.select("config_id", "client_id"), "config_id")
    tracked = bundle_orders.select("bundle_id", "client_order_id").distinct() \
        .join(client_of.select("bundle_id", "client_id"), "bundle_id") \
        .join(orders.select("client_id", "client_order_id").distinct(),
              ["client_id", "client_order_id"], "left_semi") \
        .groupBy("bundle_id").agg(F.count(F.lit(1)).alias("tracked_orders"))
    members = items.groupBy("bundle_id").agg(F.countDistinct("product_key").alias("members"))
    out = bundles.select("bundle_id", "config_id", "status") \
        .join(tracked, "bundle_id", "left").join(rows, "bundle_id", "left") \
        .join(members, "bundle_id", "left")
    return out.select(
        "bundle_id", "config_id", "status",
        F.coalesce("tracked_orders", F.lit(0)).cast("bigint").alias("tracked_orders"),
        F.coalesce("tracked_rows", F.lit(0)).cast("bigint").alias("tracked_rows"),
        F.coalesce("discount_total", F.lit(0)).cast("decimal(18,4)").alias("discount_total"),
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"))
