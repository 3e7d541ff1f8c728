"""Streaming jobs run over a snapshot folder read as a stream, to the end of its data.

Each function starts the job with an ``availableNow`` trigger on a fresh output and
checkpoint folder under the session's checkpoint root, waits until the stream has
consumed everything, and returns the job's result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..params import DEFAULT_EXPERIMENT, Experiment
from ..session import scratch_path
from ..sources.tables import Tables
from ..streaming import jobs as J
from ..streaming.tables import VersionedTable, run_to_end, stream_source


def stream_product_view_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running product page views per client and shop product, after the whole log."""
    base = scratch_path(spark, "view-counts")
    table = J.view_count_log(spark, f"{base}/table")
    run_to_end(J.start_product_view_counts(stream_source(spark, root, "storefront_events"),
                                           table, f"{base}/checkpoint"))
    return table.read()


def stream_experiment_exposures(spark: SparkSession, root: str,
                                exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """The experiment's distinct exposures, maintained from the log as a stream."""
    base = scratch_path(spark, "exposures")
    run_to_end(J.start_experiment_exposures(stream_source(spark, root, "storefront_events"),
                                            exp, f"{base}/table", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table")


def stream_daily_request_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bundle requests and requesting visitors per client and day, from the log as a
    stream, as the running table holds them once the whole log is consumed."""
    base = scratch_path(spark, "daily-requests")
    table = VersionedTable(spark, f"{base}/table", J.DAILY_COUNTS_SCHEMA)
    run_to_end(J.start_running_daily_request_counts(
        stream_source(spark, root, "storefront_events"), table, f"{base}/checkpoint"))
    return table.read()


def stream_order_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Order lines of all clients credited to their visitor's last bundle request for the
    product in the week before, from orders and events as streams. The lines of a batch's
    orders are looked up in the stored order lines."""
    base = scratch_path(spark, "attribution")
    orders = stream_source(spark, root, "shop_orders").select("order_key", "client_id", "visitor_id", "ordered_at")
    sold = orders.join(Tables(spark, root).shop_order_lines.select("line_id", "order_key", "product_id"), "order_key")
    run_to_end(J.start_order_attribution(stream_source(spark, root, "storefront_events"), sold,
                                         f"{base}/matches", f"{base}/checkpoint"))
    return J.order_credits(spark.read.parquet(f"{base}/matches"))


def stream_order_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Orders of all clients after inserting the staging feed as a stream."""
    base = scratch_path(spark, "order-ingest")
    orders = Tables(spark, root).shop_orders
    log = J.InsertLog(spark, f"{base}/inserts", J.STAGED_ORDER_SCHEMA)
    run_to_end(J.start_order_ingest(stream_source(spark, root, "order_staging"), orders, log,
                                    f"{base}/checkpoint"))
    return J.orders_after_ingest(orders, log)
