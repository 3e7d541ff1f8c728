"""Reports of a bundle A/B test over one snapshot folder.

Each function takes ``(spark, root)`` and an optional :class:`Experiment`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approx as A
from ..operators import experiment as X
from ..params import DEFAULT_EXPERIMENT, Experiment
from ..sources.snapshots import write_table
from ..sources.tables import MONEY, Tables


def _run(spark: SparkSession, root: str, exp: Experiment,
         shared: bool = True) -> X.ExperimentRun:
    """The experiment's chain of results. ``shared=False`` for reports that read each
    intermediate once, where writing it to the checkpoint folder would only add a
    write."""
    return X.ExperimentRun(Tables(spark, root), exp, materialize=shared)


def assign_visitor_arms(spark: SparkSession, root: str,
                        exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Arm of every visitor id seen in the storefront log or in orders."""
    t = Tables(spark, root)
    return X.assign_visitor_arms(t.storefront_events, t.shop_orders, exp.control_suffixes)


def experiment_exposures(spark: SparkSession, root: str,
                         exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Distinct product-page bundle requests of each arm in the request window."""
    return _run(spark, root, exp).exposures


def attributed_lines(spark: SparkSession, root: str,
                     exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Order lines of each arm attributed to a bundle request of the same visitor."""
    return _run(spark, root, exp, shared=False).attributed


def experiment_significance(spark: SparkSession, root: str, exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Conversion, revenue per visitor and order value of both arms, with the range in which
    the true difference lies with a confidence of 95 %."""
    run = _run(spark, root, exp)
    return X.arm_significance(run.exposures, run.attributed, Tables(spark, root).shop_orders)


def bundle_lines(spark: SparkSession, root: str, exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """In-scope lines that are members of a bundle recorded as bought on their order."""
    return _run(spark, root, exp, shared=False).bundle_lines


def merged_attributed_lines(spark: SparkSession, root: str,
                            exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Treatment attributed lines plus the bundle lines attribution missed."""
    return _run(spark, root, exp, shared=False).merged


def bundle_order_amounts(spark: SparkSession, root: str,
                         exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Per order, the summed unit prices of its bundle lines."""
    return _run(spark, root, exp, shared=False).bundle_amounts


def core_bundle_lines(spark: SparkSession, root: str,
                      exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """The core (lowest id) line of each bought bundle on each order."""
    return _run(spark, root, exp, shared=False).core


def basket_totals(spark: SparkSession, root: str, exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Full basket value of every attributed order of each arm."""
    return _run(spark, root, exp).baskets


def split_discounts(spark: SparkSession, root: str,
                    exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Bundle and other discount of each attributed order, with the other share."""
    return _run(spark, root, exp).split.withColumn("pct", F.col("pct").cast(MONEY))


def prorated_discounts(spark: SparkSession, root: str,
                       exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Attributed amount and prorated discounts of each attributed order."""
    return _run(spark, root, exp).prorated


def line_attribution_detail(spark: SparkSession, root: str,
                            exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Merged treatment lines labelled with their bundle and core flag."""
    return _run(spark, root, exp).detail


def treatment_daily_report(spark: SparkSession, root: str,
                           exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Daily revenue, bundle revenue and discounts of the treatment arm."""
    return _run(spark, root, exp).treatment_daily().orderBy("day")


def control_daily_report(spark: SparkSession, root: str,
                         exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Daily attributed revenue, orders and prorated discounts of the hold-out."""
    return _run(spark, root, exp).control_daily().orderBy("day")


def experiment_arm_comparison(spark: SparkSession, root: str,
                              exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Window totals of the two arms side by side."""
    return _run(spark, root, exp).arm_comparison()


def arm_split_check(spark: SparkSession, root: str,
                    exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Whether exposed visitors split one control in four."""
    return _run(spark, root, exp).arm_split_check()


def approx_daily_exposed_visitors(spark: SparkSession, root: str,
                                  exp: Experiment = DEFAULT_EXPERIMENT,
                                  rsd: float = 0.01) -> DataFrame:
    """Approximate distinct exposed visitors per arm and day (HyperLogLog++ sketch,
    relative standard deviation ``rsd``), which merges partial sketches map-side
    instead of shuffling every visitor id."""
    e = _run(spark, root, exp).exposures
    return A.approx_distinct_per_day(e, ["arm"], "visitor_id", "event_time", rsd)


def experiment_reports(spark: SparkSession, root: str,
                       exp: Experiment = DEFAULT_EXPERIMENT) -> dict[str, DataFrame]:
    """Every report of one experiment from one chain of results, so the shared
    intermediates are computed and written once for all of them."""
    run = _run(spark, root, exp)
    return {
        "treatment_daily_report": run.treatment_daily().orderBy("day"),
        "control_daily_report": run.control_daily().orderBy("day"),
        "experiment_arm_comparison": run.arm_comparison(),
        "line_attribution_detail": run.detail,
        "prorated_discounts": run.prorated,
        "arm_split_check": run.arm_split_check(),
        "bundle_uplift": X.bundle_uplift(run.tables.storefront_events, run.tables.shop_orders,
                                         run.tables.shop_order_lines, run.tables.products,
                                         run.tables.bundles, run.tables.bundle_items, exp),
    }


def run_experiment_reports(spark: SparkSession, root: str, out_root: str,
                           exp: Experiment = DEFAULT_EXPERIMENT) -> None:
    """Write every report of one experiment as ``<out_root>/<report>.parquet``."""
    for name, df in experiment_reports(spark, root, exp).items():
        write_table(df, out_root, name)


def bundle_uplift(spark: SparkSession, root: str,
                  exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Per bundle: purchase rate of visitors shown it against hold-out visitors who
    viewed its products, and the uplift."""
    t = Tables(spark, root)
    return X.bundle_uplift(t.storefront_events, t.shop_orders, t.shop_order_lines, t.products,
                           t.bundles, t.bundle_items, exp)
