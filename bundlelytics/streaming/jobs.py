"""Streaming jobs over the storefront log and the order staging feed.

The storefront log is delivered at least once and up to ``lateness`` after the event.
Every job de-duplicates on the event id with an event-time watermark of that lateness,
so the de-duplication state is dropped once no copy can arrive any more, and keeps its
progress in a checkpoint folder so that a restarted job neither loses nor double counts
events.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import arm_of, utc_instant, wall_clock
from ..operators.ingest import ORDER_ATTRS, match_customers
from ..operators.keys import assign_keys, max_key
from ..params import Experiment
from ..sources.tables import SCHEMAS
from .tables import CountLog, VersionedTable

LATENESS = "72 hours"

VIEW_COUNTS_SCHEMA = T.StructType([
    T.StructField("client_id", T.LongType()), T.StructField("product_id", T.StringType()),
    T.StructField("views", T.LongType())])

def with_event_clock(df: DataFrame, lateness: str = LATENESS, column: str = "event_time") -> DataFrame:
    """Attach the event-time watermark. The shop's wall-clock time (without zone) is
    read as UTC into ``_clock``, since watermarks need a zoned timestamp."""
    return df.withColumn("_clock", utc_instant(column)) \
        .withWatermark("_clock", lateness)


def unique_events(events: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Each delivered event once: copies share event id and event time."""
    return with_event_clock(events, lateness).dropDuplicates(["event_id", "_clock"])


# --------------------------------------------------------------------------- view counts

def _view_deltas(batch: DataFrame) -> DataFrame:
    return batch.groupBy("client_id", F.col("product_ids").alias("product_id")).agg(
        F.count(F.lit(1)).alias("views"))


def view_count_log(spark, root: str, compact_every: int = 50) -> CountLog:
    """The running view counts table of a streaming job, kept under ``root``."""
    return CountLog(spark, root, ["client_id", "product_id"], VIEW_COUNTS_SCHEMA, "views",
                    compact_every)


def start_product_view_counts(events: DataFrame, table: CountLog, checkpoint: str,
                              lateness: str = LATENESS, available_now: bool = True) -> StreamingQuery:
    """Running page views per client and shop product id, upserted into ``table``.

    Each micro-batch appends the counts of its new (de-duplicated) events; the table's
    value is the sum of its compacted base and the later batches."""
    views = unique_events(events.filter(F.col("event_type") == "product_view"), lateness) \
        .drop("_clock")
    w = views.writeStream.foreachBatch(table.add_batch(_view_deltas)) \
        .option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


# --------------------------------------------------------------------------- exposures

def exposure_stream(events: DataFrame, exp: Experiment, lateness: str = LATENESS) -> DataFrame:
    """Distinct exposures of the experiment's arms, as a stream."""
    req = events.filter(
        (F.col("event_type") == "bundle_request") & (F.col("page_type") == exp.page_type)
        & (F.col("client_id") == exp.client)
        & F.col("visitor_id").isNotNull() & (F.col("visitor_id") != "")
        & (F.col("event_time") >= wall_clock(exp.request_start))
        & (F.col("event_time") < wall_clock(exp.request_end)))
    req = req.select(arm_of("visitor_id", exp.control_suffixes).alias("arm"),
                     F.lower("visitor_id").alias("visitor_id"), "product_ids", "bundle_ids",
                     "event_time")
    shown = F.col("bundle_ids").isNotNull() & (F.col("bundle_ids") != "")
    req = req.filter(((F.col("arm") == "treatment") & shown)
                     | ((F.col("arm") == "control") & (F.col("bundle_ids") == "")))
    req = with_event_clock(req.select("arm", "visitor_id", "product_ids", "event_time"), lateness)
    return req.dropDuplicates(["arm", "visitor_id", "product_ids", "_clock"]).drop("_clock")


def start_experiment_exposures(events: DataFrame, exp: Experiment, out: str, checkpoint: str,
                               lateness: str = LATENESS,
                               available_now: bool = True) -> StreamingQuery:
    """Append each new distinct exposure to the Parquet table ``out``; the file sink's
    commit log makes the append exactly-once across restarts."""
    w = exposure_stream(events, exp, lateness).writeStream.format("parquet") \
        .outputMode("append").option("path", out).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


# --------------------------------------------------------------------------- daily requests

def daily_request_counts_stream(events: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Per client and day of event time: distinct bundle requests and distinct
    requesting visitors (lower-cased, NULL and '' excluded). A day is emitted once the
    watermark has passed its end, i.e. once no event of it can still arrive."""
    req = unique_events(events.filter(F.col("event_type") == "bundle_request"), lateness) \
        .select("client_id", F.lower("visitor_id").alias("visitor"),
                F.window("_clock", "1 day").alias("w"), F.to_date("event_time").alias("day"))
    # The UTC-aligned window of the wall-clock instant covers exactly one calendar day,
    # so ``day`` adds no groups; the window lets the watermark close the day.
    keys = ["client_id", "w", "day"]
    requests = req.select(*keys, F.lit(1).alias("r"), F.lit(0).alias("v"))
    visitors = req.filter(F.col("visitor").isNotNull() & (F.col("visitor") != "")) \
        .dropDuplicates([*keys, "visitor"]) \
        .select(*keys, F.lit(0).alias("r"), F.lit(1).alias("v"))
    counts = requests.unionByName(visitors).groupBy(*keys).agg(
        F.sum("r").cast("bigint").alias("requests"), F.sum("v").cast("bigint").alias("visitors"))
    return counts.select("client_id", "day", "requests", "visitors")


def start_daily_request_counts(events: DataFrame, out: str, checkpoint: str,
                               lateness: str = LATENESS,
                               available_now: bool = True) -> StreamingQuery:
    """Append each day's counts to the Parquet table ``out`` once the day is final, i.e.
    once the watermark has passed its end; days still open when a finite input ends
    stay in the state until more events arrive."""
    w = daily_request_counts_stream(events, lateness).writeStream.format("parquet") \
        .outputMode("append").option("path", out).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


DAILY_COUNTS_SCHEMA = T.StructType([
    T.StructField("client_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("requests", T.LongType()), T.StructField("visitors", T.LongType())])


def _replace_days(prev: DataFrame, batch: DataFrame) -> DataFrame:
    keys = ["client_id", "day"]
    return prev.join(batch.select(*keys), keys, "left_anti").unionByName(
        batch.select(*[f.name for f in DAILY_COUNTS_SCHEMA.fields]))


def start_running_daily_request_counts(events: DataFrame, table: VersionedTable,
                                       checkpoint: str, lateness: str = LATENESS,
                                       available_now: bool = True) -> StreamingQuery:
    """Keep the current counts of every day, final or not, in ``table``: each batch
    replaces the rows of the days it changed (update mode)."""
    w = daily_request_counts_stream(events, lateness).writeStream.outputMode("update") \
        .foreachBatch(table.upsert_batch(_replace_days)).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


# --------------------------------------------------------------------------- attribution

ATTRIBUTION_DAYS = 7


def credited_requests(events: DataFrame, sold: DataFrame, page_type: str = "catalog_product_view",
                      lateness: str = LATENESS) -> DataFrame:
    """Each order line joined to every bundle request for its product that its visitor made in
    the week before the order, as a stream.

    ``sold`` is a stream of order lines with ``client_id``, ``visitor_id`` and ``ordered_at``. Both
    sides wait for each other: a request for a week, and a line until no request from before it
    can arrive any more. Then Spark drops them from the state."""
    asked = with_event_clock(events.filter(
        (F.col("event_type") == "bundle_request") & (F.col("page_type") == page_type) & (F.col("visitor_id") != "")), lateness)
    asked = asked.select(F.col("client_id").alias("_client"), F.lower("visitor_id").alias("_visitor"), F.col("product_ids").alias("_product"),
                         F.col("event_time").alias("requested_at"), (F.coalesce("bundle_ids", F.lit("")) != "").alias("shown"), F.col("_clock").alias("_asked"))
    lines = sold.filter(F.col("visitor_id") != "").withColumn("_ordered", utc_instant("ordered_at")).withWatermark("_ordered", "0 seconds")
    lines = lines.select("line_id", "order_key", "client_id", F.lower("visitor_id").alias("visitor_id"), "product_id", "_ordered")
    week = F.expr(f"_asked >= _ordered - INTERVAL {24 * ATTRIBUTION_DAYS} HOURS AND _asked <= _ordered")
    same = (F.col("client_id") == F.col("_client")) & (F.col("visitor_id") == F.col("_visitor")) & (F.col("product_id") == F.col("_product"))
    return lines.join(asked, same & week).select("line_id", "order_key", "client_id", "visitor_id", "requested_at", "shown")


def start_order_attribution(events: DataFrame, sold: DataFrame, out: str, checkpoint: str, lateness: str = LATENESS,
                            available_now: bool = True) -> StreamingQuery:
    """Append every match of :func:`credited_requests` to the Parquet table ``out``, each once
    across restarts."""
    w = credited_requests(events, sold, lateness=lateness).writeStream.format("parquet") \
        .outputMode("append").option("path", out).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def order_credits(matches: DataFrame) -> DataFrame:
    """The credit of every line: its latest request, and whether bundles were shown then. This
    is a maximum over the matches, so neither repeated events nor their order change it, and a
    request that arrives late simply moves it."""
    latest = matches.groupBy("line_id", "order_key", "client_id", "visitor_id").agg(F.max(F.struct("requested_at", "shown")).alias("r"))
    return latest.select("line_id", "order_key", "client_id", "visitor_id", "r.requested_at", "r.shown")


# --------------------------------------------------------------------------- order upsert

def initial_orders(orders: DataFrame) -> DataFrame:
    """The orders table keyed by ``(client_id, client_order_id)``: repeated ids keep
    the row with the lowest order key."""
    first = orders.groupBy("client_id", "client_order_id").agg(
        F.min(F.struct("order_key", "amount", "ordered_at")).alias("o"))
    return first.select("client_id", "client_order_id", F.lit("existing").alias("source"),
                        F.lit(None).cast("bigint").alias("staging_id"), "o.order_key",
                        "o.amount", "o.ordered_at")


#: An inserted order has all columns of the orders table.
STAGED_ORDER_SCHEMA = T.StructType(SCHEMAS["shop_orders"].fields)


def staged_order_inserts(batch: DataFrame, orders: DataFrame, inserted: DataFrame,
                         customers: DataFrame | None = None) -> DataFrame:
    """The new orders of one batch of staging rows, as rows of the orders table: those of a client
    and client order id that neither ``orders`` nor earlier inserts have, with all attributes of
    their lowest staging id (rows arrive in that order, so the earliest insert wins).

    The customer is the one with the order's email, 0 for guests and without ``customers``.
    Order keys follow the largest one so far. Only the keys of the batch's clients are read."""
    keys = ["client_id", "client_order_id"]
    staged = batch.filter(F.col("client_order_id").isNotNull()).groupBy(*keys).agg(
        F.min(F.struct("staging_id", "email", *ORDER_ATTRS)).alias("s")).select(*keys, "s.*")
    clients = [r[0] for r in staged.select("client_id").distinct().collect()]
    known = orders.select(*keys).unionByName(inserted.select(*keys)).filter(F.col("client_id").isin(clients))
    staged = staged.withColumn("email", F.lower("email")).join(known, keys, "left_anti")
    if customers is None:
        staged = staged.withColumn("customer_id", F.lit(0).cast("bigint"))
    else:
        staged = match_customers(staged, customers)
    keyed = assign_keys(staged, keys, max_key((orders, "order_key"), (inserted, "order_key")), "order_key")
    return keyed.select(*STAGED_ORDER_SCHEMA.names)


class InsertLog:
    """Append-only inserts into a large table: batch ``b`` writes only its new rows to
    ``<root>/batch=<b>``, so a micro-batch never rewrites the table, and a re-run of a
    batch overwrites its own folder with the same rows."""

    def __init__(self, spark, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def read(self, before: int | None = None) -> DataFrame:
        """Rows of every written batch (below ``before`` when given)."""
        with_batch = T.StructType(self.schema.fields + [T.StructField("batch", T.LongType())])
        try:
            df = self.spark.read.schema(with_batch).parquet(self.root)
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)
        if before is not None:
            df = df.filter(F.col("batch") < before)
        return df.select(*self.schema.names)

    def append_batch(self, orders: DataFrame, customers: DataFrame | None = None):
        """A ``foreachBatch`` function appending the batch's new orders."""
        def run(batch: DataFrame, batch_id: int) -> None:
            new = staged_order_inserts(batch, orders, self.read(before=batch_id), customers)
            new.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")
        return run


def start_order_ingest(staging: DataFrame, orders: DataFrame, log: InsertLog, checkpoint: str,
                       available_now: bool = True, customers: DataFrame | None = None) -> StreamingQuery:
    """Insert staged orders of all clients into the orders table by client and client
    order id as staging rows arrive; orders already present are kept unchanged."""
    rows = staging.select("staging_id", "client_id", "client_order_id", "email", *ORDER_ATTRS)
    w = rows.writeStream.foreachBatch(log.append_batch(orders, customers)) \
        .option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def orders_after_ingest(orders: DataFrame, log: InsertLog) -> DataFrame:
    """The orders table as of the insert log: existing orders (lowest order key per
    repeated id) and the staged inserts."""
    existing = initial_orders(orders).select("client_id", "client_order_id", "source",
                                             "amount", "ordered_at")
    staged = log.read().select("client_id", "client_order_id",
                               F.lit("staged").alias("source"), "amount", "ordered_at")
    return existing.unionByName(staged)
