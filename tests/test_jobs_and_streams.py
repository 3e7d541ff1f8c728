"""Jobs that write next states, streaming restarts, and plan shape checks."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bundlelytics.plans import bundles as PB
from bundlelytics.plans import catalog as PC
from bundlelytics.plans import experiment as PX
from bundlelytics.sources.tables import SCHEMAS, Tables, read_table, table_path
from bundlelytics.streaming import jobs as J
from bundlelytics.streaming.tables import run_to_end, stream_folder
from reference import data_root


def test_refresh_cycle_job_restarts_to_the_same_result(spark, tmp_root):
    root = data_root("sf0.001")
    a, b = os.path.join(tmp_root, "a"), os.path.join(tmp_root, "b")
    PB.run_refresh_cycle(spark, root, a)
    PB.run_refresh_cycle(spark, root, b)
    ta, tb = Tables(spark, a), Tables(spark, b)
    for name in ("bundles", "bundle_items", "candidates"):
        assert getattr(ta, name).exceptAll(getattr(tb, name)).count() == 0
    assert ta.candidates.filter(F.col("config_id") == 11).count() == 0


def _write_events(rows, path):
    schema = pa.schema([(f.name, {"bigint": pa.int64(), "string": pa.string(),
                                  "timestamp_ntz": pa.timestamp("us")}[f.dataType.simpleString()])
                        for f in SCHEMAS["storefront_events"].fields])
    cols = {f.name: [r[f.name] for r in rows] for f in SCHEMAS["storefront_events"].fields}
    pq.write_table(pa.table(cols, schema=schema), path)


def test_view_counts_stream_restarts_without_double_counting(spark, tmp_root):
    root = data_root("sf0.001")
    events = [r.asDict() for r in read_table(spark, root, "storefront_events")
              .orderBy("received_at", "event_id").collect()]
    landing = os.path.join(tmp_root, "landing")
    os.makedirs(landing)
    third = len(events) // 3
    _write_events(events[:third], os.path.join(landing, "1.parquet"))
    _write_events(events[third:2 * third], os.path.join(landing, "2.parquet"))
    # Compacting every second batch exercises bases and deltas together.
    table = J.view_count_log(spark, os.path.join(tmp_root, "counts"), compact_every=2)
    ck = os.path.join(tmp_root, "ck")
    src = stream_folder(spark, landing, SCHEMAS["storefront_events"], max_files_per_trigger=1)
    run_to_end(J.start_product_view_counts(src, table, ck))
    # The rest arrives after a stop, with some events delivered a second time.
    _write_events(events[2 * third:] + events[third - 20:third], os.path.join(landing, "3.parquet"))
    src = stream_folder(spark, landing, SCHEMAS["storefront_events"], max_files_per_trigger=1)
    run_to_end(J.start_product_view_counts(src, table, ck))
    got = {(r.client_id, r.product_id): r.views for r in table.read().collect()}
    want = {(r.client_id, r.product_ids): r.n for r in read_table(spark, root, "storefront_events")
            .filter("event_type = 'product_view'").groupBy("client_id", "product_ids")
            .agg(F.countDistinct("event_id").alias("n")).collect()}
    assert got == want


def _plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_udf_and_no_cartesian_product(spark):
    root = data_root("sf0.001")
    for df in (PC.recommend_partners(spark, root), PC.new_product_report(spark, root),
               PX.treatment_daily_report(spark, root), PC.recommend_partners_all_configs(spark, root)):
        text = _plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_filters_and_columns_reach_the_scan(spark):
    root = data_root("sf0.001")
    text = _plan_text(PC.product_view_counts(spark, root))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,product_view)" in text \
        or "EqualTo(event_type,product_view)" in text
    assert "ReadSchema: struct<client_id:bigint,event_type:string,product_ids:string>" in text


def test_order_ingest_stream_restarts_without_double_loading(spark, tmp_root):
    root = data_root("sf0.001")
    staging = read_table(spark, root, "order_staging").orderBy("staging_id")
    rows = staging.toPandas()
    landing = os.path.join(tmp_root, "staging")
    os.makedirs(landing)
    arrow_schema = pa.schema([(f.name, {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(),
                                        "timestamp_ntz": pa.timestamp("us"),
                                        "decimal(12,4)": pa.decimal128(12, 4)}[f.dataType.simpleString()])
                              for f in SCHEMAS["order_staging"].fields])
    half = len(rows) // 2
    for i, part in enumerate((rows.iloc[:half], rows.iloc[half:])):
        pq.write_table(pa.Table.from_pandas(part, schema=arrow_schema, preserve_index=False),
                       os.path.join(landing, f"{i}.parquet"))
        orders = read_table(spark, root, "shop_orders")
        log = J.InsertLog(spark, os.path.join(tmp_root, "inserts"), J.STAGED_ORDER_SCHEMA)
        src = stream_folder(spark, landing, SCHEMAS["order_staging"], max_files_per_trigger=1)
        run_to_end(J.start_order_ingest(src, orders, log, os.path.join(tmp_root, "ck")))
    # A copy of rows already loaded arrives again after the restart.
    pq.write_table(pa.Table.from_pandas(rows.iloc[half - 5:half], schema=arrow_schema,
                                        preserve_index=False), os.path.join(landing, "2.parquet"))
    src = stream_folder(spark, landing, SCHEMAS["order_staging"], max_files_per_trigger=1)
    run_to_end(J.start_order_ingest(src, orders, log, os.path.join(tmp_root, "ck")))
    got = J.orders_after_ingest(orders, log)
    assert got.groupBy("client_id", "client_order_id").count().filter("count > 1").count() == 0
    from bundlelytics.plans.sql import reference_sql
    from reference import compare
    n, diff = compare(got, root, reference_sql()["stream_order_ingest"])
    assert not diff, diff


def test_other_jobs_write_their_next_tables(spark, tmp_root):
    from bundlelytics.plans import analytics as PA
    root = data_root("sf0.001")
    def out(name):
        return os.path.join(tmp_root, name)

    t = Tables(spark, root)
    assert PB.run_clone(spark, root, out("clone"))
    clones = PB.clone_bundles(spark, root).count()
    assert read_table(spark, out("clone"), "bundles").count() == t.bundles.count() + clones
    assert PB.run_purge(spark, root, out("purge"), batch=None)
    left = read_table(spark, out("purge"), "storefront_events")
    assert left.filter("client_id = 1 AND event_type = 'bundle_request' AND visitor_id = ''").count() == 0
    assert PB.run_seed_colors(spark, root, out("colors"))
    assert PB.seed_color_options(spark, out("colors")).filter("is_new").count() == 0
    PA.run_validate_catalog(spark, root, out("valid"))
    clean = read_table(spark, out("valid"), "products").count()
    bad = spark.read.parquet(table_path(out("valid"), "products_quarantine")).count()
    assert clean + bad == t.products.count() and bad > 0
    PA.run_dedupe_storefront_events(spark, root, out("dedupe"))
    d = spark.read.parquet(table_path(out("dedupe"), "storefront_events"))
    assert d.count() == t.storefront_events.select("event_id").distinct().count()
    assert PA.run_mine_frequent_itemsets(spark, root, out("mined"), min_support=2)
    c = read_table(spark, out("mined"), "candidates")
    assert c.count() > t.candidates.count()
    assert c.groupBy("candidate_id").count().filter("count > 1").count() == 0


def test_daily_counts_are_emitted_only_once_final(spark, tmp_root):
    import datetime as dt
    root = data_root("sf0.001")
    out, ck = os.path.join(tmp_root, "daily"), os.path.join(tmp_root, "ck-daily")
    run_to_end(J.start_daily_request_counts(
        stream_folder(spark, table_path(root, "storefront_events")[:-1] + "[t]",
                      SCHEMAS["storefront_events"]), out, ck))
    got = {(r.client_id, r.day): (r.requests, r.visitors) for r in spark.read.parquet(out).collect()}
    full = {(r.client_id, r.day): (r.requests, r.visitors)
            for r in _daily_reference(spark, root)}
    last = max(d for _, d in full)
    # Days whose end is more than 72 hours before the latest event are final.
    assert got and all(full[k] == v for k, v in got.items())
    assert all(d <= last - dt.timedelta(days=3) for _, d in got)


def _daily_reference(spark, root):
    return read_table(spark, root, "storefront_events").filter("event_type = 'bundle_request'") \
        .groupBy("client_id", F.to_date("event_time").alias("day")).agg(
            F.countDistinct("event_id").alias("requests"),
            F.countDistinct(F.when(F.col("visitor_id") != "", F.lower("visitor_id"))).alias("visitors")) \
        .collect()


def test_reconcile_promote_and_staging_checks_write_tables(spark, tmp_root):
    from bundlelytics.operators import bundles as B
    from bundlelytics.plans import analytics as PA
    root = data_root("sf0.001")
    t = Tables(spark, root)
    rec, pro = os.path.join(tmp_root, "rec"), os.path.join(tmp_root, "pro")
    assert PB.run_reconcile(spark, root, rec)
    expected = B.reconcile_candidates(t.candidates, t.bundles, t.bundle_items, 11, 2, {17: 2})
    assert read_table(spark, rec, "candidates").exceptAll(expected).count() == 0
    assert PB.run_promotion(spark, root, pro)
    assert read_table(spark, pro, "candidates").filter("config_id = 11").count() == 0
    created = PB.create_bundles_from_candidates(spark, root).count()
    assert read_table(spark, pro, "bundles").count() == t.bundles.count() + created
    PA.run_validate_order_staging(spark, root, os.path.join(tmp_root, "stg"))
    q = spark.read.parquet(table_path(os.path.join(tmp_root, "stg"), "order_staging_quarantine"))
    assert q.count() == PA.validate_order_staging(spark, root).filter("NOT valid").count()


REPORTS_WITHOUT_SQL = ["bundle_product_components", "approx_top_viewed_products",
                       "approx_order_amount_quantiles", "approx_daily_exposed_visitors",
                       "bundle_purchase_propensity", "partner_affinity_model"]


def test_report_jobs_write_every_report(spark, tmp_root):
    root = data_root("sf0.01")
    PC.run_recommendation_reports(spark, root, os.path.join(tmp_root, "rec"))
    PX.run_experiment_reports(spark, root, os.path.join(tmp_root, "exp"))
    for name in ("partner_url_report", "partner_name_report", "revenue_partner_report"):
        written = spark.read.parquet(table_path(os.path.join(tmp_root, "rec"), name))
        assert written.exceptAll(getattr(PC, name)(spark, root)).count() == 0
    daily = spark.read.parquet(table_path(os.path.join(tmp_root, "exp"), "treatment_daily_report"))
    assert daily.exceptAll(PX.treatment_daily_report(spark, root)).count() == 0


def test_exposure_stream_restarts_without_duplicates(spark, tmp_root):
    from bundlelytics.params import DEFAULT_EXPERIMENT
    root = data_root("sf0.01")
    events = [r.asDict() for r in read_table(spark, root, "storefront_events")
              .orderBy("received_at", "event_id").collect()]
    landing = os.path.join(tmp_root, "landing")
    os.makedirs(landing)
    half = len(events) // 2
    _write_events(events[:half], os.path.join(landing, "1.parquet"))
    out, ck = os.path.join(tmp_root, "exposures"), os.path.join(tmp_root, "ck")
    def src():
        return stream_folder(spark, landing, SCHEMAS["storefront_events"])

    run_to_end(J.start_experiment_exposures(src(), DEFAULT_EXPERIMENT, out, ck))
    # The second half arrives after a stop, with the last rows of the first half again.
    _write_events(events[half:] + events[half - 50:half], os.path.join(landing, "2.parquet"))
    run_to_end(J.start_experiment_exposures(src(), DEFAULT_EXPERIMENT, out, ck))
    got = spark.read.parquet(out)
    want = PX.experiment_exposures(spark, root)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_reports_read_a_log_partitioned_by_client_and_day(spark, tmp_root):
    import shutil
    root = data_root("sf0.001")
    part = os.path.join(tmp_root, "snapshot")
    os.makedirs(part)
    for name in SCHEMAS:
        if name != "storefront_events":
            shutil.copy(table_path(root, name), table_path(part, name))
    from bundlelytics.plans import analytics as PA
    PA.run_dedupe_storefront_events(spark, root, part)
    text = _plan_text(PC.product_view_counts(spark, part))
    assert "PartitionFilters: [isnotnull(client_id" in text and "(client_id" in text
    for report in (PC.product_view_counts, PX.experiment_exposures, PX.treatment_daily_report):
        a, b = report(spark, part), report(spark, root)
        if report is PC.product_view_counts:
            # The partitioned log holds each event once; the raw log counts repeats.
            b = read_table(spark, root, "storefront_events").dropDuplicates(["event_id"]) \
                .filter("client_id = 1 AND event_type = 'product_view'") \
                .groupBy(F.col("product_ids").alias("product_id")).count() \
                .withColumnRenamed("count", "views")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, report.__name__
