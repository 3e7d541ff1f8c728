"""Reports on visitors and shoppers over one snapshot folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import recommend as R
from ..operators import shoppers as SH
from ..params import DEFAULT_SCOPE, Scope
from ..sources.tables import Tables

AS_OF = dt.datetime(2026, 7, 1)
LEARN_UNTIL = dt.datetime(2026, 4, 1)
DORMANT_SINCE = dt.datetime(2025, 7, 1)


def visitor_offers(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE, as_of: dt.datetime = AS_OF,
                   days: int = 30, k: int = 5) -> DataFrame:
    """Products to offer each recent visitor of a shop on the next visit."""
    t = Tables(spark, root)
    pairs = R.affordable_partners(t.products, t.bundles, t.bundle_items, t.bundle_configs, t.bundle_exclusions, scope)
    return SH.visitor_offers(t.storefront_events, t.shop_orders, t.shop_order_lines, t.products, pairs, scope.client, as_of, days, k)


def backtest_partners(spark: SparkSession, root: str, cutoff: dt.datetime = LEARN_UNTIL, k: int = 5) -> DataFrame:
    """Per client, how well partners learned from older orders foretell later baskets."""
    t = Tables(spark, root)
    return SH.backtest_partners(t.shop_orders, t.shop_order_lines, cutoff, k)


def erase_dormant_shoppers(spark: SparkSession, root: str, cutoff: dt.datetime = DORMANT_SINCE) -> DataFrame:
    """What the erasure of shoppers without recent orders removes or blanks."""
    t = Tables(spark, root)
    return SH.erase_dormant(t.customers, t.shop_orders, t.storefront_events, cutoff).summary


def repeat_purchase_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cohorts of shoppers by whether their first order held a bundle."""
    t = Tables(spark, root)
    return SH.repeat_purchase_cohorts(t.shop_orders, t.customers, t.bundle_orders, t.bundles, t.bundle_configs)
