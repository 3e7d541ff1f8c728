"""Declared schemas of the retail bundle tables and readers that never infer.

Every table is read with its declared ``StructType`` so that a file written with a
drifting schema fails loudly instead of silently changing types, and so that Parquet
column pruning and filter pushdown apply to exactly the columns a job touches.
Money is ``decimal(12,4)``; times are ``timestamp_ntz`` (the shop's wall clock).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 4)
WIDE_MONEY = T.DecimalType(18, 4)
TS = T.TimestampNTZType()
L = T.LongType()
I = T.IntegerType()
S = T.StringType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


_ORDER_ATTRS = (
    ("status", S),
    ("amount", MONEY),
    ("ordered_at", TS),
    ("coupon_code", S),
    ("discount", MONEY),
    ("tax", MONEY),
    ("shipping", MONEY),
    ("shipping_method", S),
    ("currency", S),
    ("payment_method", S),
    ("user_ip", S),
)

_LINE_ATTRS = (
    ("product_id", S),
    ("product_name", S),
    ("price", MONEY),
    ("url", S),
    ("sku", S),
    ("product_type", S),
    ("quantity", I),
)

SCHEMAS: dict[str, T.StructType] = {
    "bundle_configs": _schema(
        ("config_id", L), ("client_id", L), ("name", S), ("upsell_limit_pct", MONEY),
        ("allow_configurable", I), ("created_at", TS),
    ),
    "color_options": _schema(("color", S), ("added_at", TS)),
    "products": _schema(
        ("product_key", L), ("client_id", L), ("feed_id", L), ("product_id", S), ("sku", S),
        ("name", S), ("url", S), ("product_type", S), ("price", MONEY), ("special_price", MONEY),
        ("status", I), ("client_status", I), ("visibility", S), ("created_at", TS),
        ("category_ids", T.ArrayType(L, True)),
    ),
    "bundle_exclusions": _schema(
        ("config_id", L), ("product_key", L), ("category_id", L), ("added_at", TS),
    ),
    "bundles": _schema(
        ("bundle_id", L), ("config_id", L), ("bundle_type", I), ("product_count", L),
        ("purchase_count", L), ("status", I), ("last_action_at", TS),
    ),
    "bundle_items": _schema(("bundle_id", L), ("product_key", L)),
    "candidates": _schema(
        ("candidate_id", L), ("config_id", L), ("itemset", S), ("purchase_count", L),
        ("item_count", L), ("existing_bundle_id", L), ("mined_at", TS),
    ),
    "customers": _schema(
        ("customer_id", L), ("email", S), ("name", S), ("first_name", S), ("last_name", S),
    ),
    "shop_orders": _schema(
        ("order_key", L), ("client_id", L), ("platform_id", L), ("client_order_id", S),
        *_ORDER_ATTRS,
        ("customer_id", L), ("plugin_version", S), ("user_agent", S), ("visitor_id", S),
    ),
    "shop_order_lines": _schema(("line_id", L), ("order_key", L), *_LINE_ATTRS),
    "bundle_orders": _schema(("client_order_id", S), ("bundle_id", L), ("discount", MONEY)),
    "order_staging": _schema(
        ("staging_id", L), ("client_id", L), ("platform_id", L), ("client_order_id", S),
        ("email", S), ("name", S), ("first_name", S), ("last_name", S),
        *_ORDER_ATTRS,
        ("plugin_version", S), ("user_agent", S), ("visitor_id", S), ("line_position", I),
        *_LINE_ATTRS,
    ),
    "storefront_events": _schema(
        ("event_id", L), ("client_id", L), ("visitor_id", S), ("event_type", S),
        ("page_type", S), ("product_ids", S), ("bundle_ids", S), ("event_time", TS),
        ("received_at", TS),
    ),
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a snapshot folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a snapshot folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass
class Tables:
    """Lazy accessor for the tables of one snapshot folder.

    ``Tables(spark, root).products`` reads ``<root>/products.parquet`` on first use and
    caches the ``DataFrame`` object (not the data), so one job plans each scan once.
    Tables can be overridden, which is how jobs are chained: a job's next state of
    ``candidates`` is handed to the next job through :meth:`with_table`.
    """

    spark: SparkSession
    root: str | None = None
    _frames: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            if self.root is None:
                raise KeyError(f"table {name} was not given and no snapshot folder is set")
            frames[name] = read_table(self.spark, self.root, name)
        return frames[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of this accessor in which ``name`` resolves to ``df``."""
        frames = dict(self._frames)
        frames[name] = df
        return Tables(self.spark, self.root, frames)
