"""Approximate aggregates with bounded error, computed from mergeable sketches.

Each sketch is built per partition and merged, so no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import MONEY


def approx_top_viewed_products(events: DataFrame, k: int = 20,
                               max_tracked: int = 10000) -> DataFrame:
    """Per client, up to ``k`` most viewed shop products with estimated view counts.

    A frequent-items sketch tracking ``max_tracked`` items misestimates a count by at
    most a few ten-thousandths of the client's views, so every product above 5% of the
    views is reported and each count is within 1% of the truth."""
    views = events.filter(F.col("event_type") == "product_view")
    top = views.groupBy("client_id").agg(
        F.expr(f"approx_top_k(product_ids, {int(k)}, {int(max_tracked)})").alias("top"))
    rows = top.select("client_id", F.posexplode("top").alias("pos", "t"))
    return rows.select("client_id", F.col("t.item").alias("product_id"),
                       F.col("t.count").cast("bigint").alias("views"),
                       (F.col("pos") + 1).cast("int").alias("rank"))


def approx_order_amount_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per client: median, 90th and 99th percentile of order amount. Each value is an
    actual order amount whose rank is within ``1/accuracy`` of the order count of the
    exact rank."""
    q = orders.filter(F.col("amount").isNotNull()).groupBy("client_id").agg(
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("client_id", F.col("q")[0].cast(MONEY).alias("p50"),
                    F.col("q")[1].cast(MONEY).alias("p90"), F.col("q")[2].cast(MONEY).alias("p99"))


def approx_distinct_per_day(df: DataFrame, keys: list[str], value: str, time_col: str,
                            rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ``value`` per key and day (HyperLogLog++ with relative
    standard deviation ``rsd``)."""
    return df.groupBy(*keys, F.to_date(time_col).alias("day")).agg(
        F.approx_count_distinct(value, rsd).alias("visitors"))
