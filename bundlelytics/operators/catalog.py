"""Catalog rules: prices, sellability, exclusions, type gates and upsell limits.

Each rule is a narrow projection or a semi/anti join, so Catalyst pushes the filters
into the Parquet scans and the small config side is broadcast by adaptive execution
once its runtime size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import effective_price, is_sellable, is_visible
from ..sources.tables import MONEY


def effective_prices(products: DataFrame) -> DataFrame:
    """Selling price of every catalog row: special price when positive, else list
    price, else zero."""
    return products.select("product_key", effective_price().alias("effective_price"))


def sellable_products(products: DataFrame) -> DataFrame:
    """Products that may be offered (both status flags 1, list price above zero), with
    whether they are individually visible."""
    return products.filter(is_sellable()).select(
        "product_key", "feed_id", "product_id", is_visible().alias("visible")
    )


def product_exclusion_keys(exclusions: DataFrame, config: int | None = None) -> DataFrame:
    """Distinct ``(config_id, product_key)`` product exclusions; rows without a product
    exclude nothing. With ``config`` only that config's exclusions."""
    ex = exclusions.filter(F.col("product_key").isNotNull())
    if config is not None:
        ex = ex.filter(F.col("config_id") == config)
    return ex.select("config_id", "product_key").distinct()


def category_exclusion_keys(exclusions: DataFrame, config: int | None = None) -> DataFrame:
    """Distinct ``(config_id, category_id)`` category exclusions."""
    ex = exclusions.filter(F.col("category_id").isNotNull())
    if config is not None:
        ex = ex.filter(F.col("config_id") == config)
    return ex.select("config_id", "category_id").distinct()


def exclude_products(df: DataFrame, exclusions: DataFrame, config: int | None = None,
                     key: str = "product_key") -> DataFrame:
    """Drop rows whose ``key`` is product-excluded: by one config, or by any config when
    ``config`` is None. An anti join, so NULL exclusion keys never reject a row."""
    ex = product_exclusion_keys(exclusions, config).select(F.col("product_key").alias("_xk"))
    return df.join(ex.distinct(), df[key] == F.col("_xk"), "left_anti")


def config_products(products: DataFrame, configs: DataFrame) -> DataFrame:
    """Every ``(config_id, product row)`` of the config's client."""
    return configs.select("config_id", "client_id").join(products, "client_id")


def config_product_exclusions(products: DataFrame, configs: DataFrame,
                              exclusions: DataFrame) -> DataFrame:
    """Per config, the client's products left after the config's product exclusions."""
    pairs = config_products(products.select("client_id", "product_key"), configs)
    return pairs.join(product_exclusion_keys(exclusions), ["config_id", "product_key"],
                      "left_anti").select("config_id", "product_key")


def allowed_category_products(products: DataFrame, configs: DataFrame,
                              exclusions: DataFrame) -> DataFrame:
    """Per config, the client's products with at least one category the config does not
    exclude. A product in an excluded and an allowed category stays; one with no
    category is dropped."""
    cats = products.select(
        "client_id", "product_key", F.explode("category_ids").alias("category_id")
    ).filter(F.col("category_id").isNotNull())
    allowed = config_products(cats, configs).join(
        category_exclusion_keys(exclusions), ["config_id", "category_id"], "left_anti"
    )
    return allowed.select("config_id", "product_key").distinct()


def admitted_type(allow_configurable: str = "allow_configurable",
                  product_type: str = "product_type"):
    """Whether a config admits a product type: flag 0 admits ``simple``, flag 1 also
    ``configurable``; NULL or other flags admit nothing; types compare lower-cased."""
    t = F.lower(F.col(product_type))
    flag = F.col(allow_configurable)
    return F.coalesce(
        ((flag == 0) & (t == "simple")) | ((flag == 1) & t.isin("simple", "configurable")),
        F.lit(False),
    )


def product_type_gate(products: DataFrame, configs: DataFrame) -> DataFrame:
    """Per config, the client's products whose type the config admits for bundling."""
    pairs = configs.select("config_id", "client_id", "allow_configurable").join(
        products.select("client_id", "product_key", "product_type"), "client_id"
    )
    return pairs.filter(admitted_type()).select("config_id", "product_key")


def upsell_limits(configs: DataFrame) -> DataFrame:
    """Allowed partner price uplift of every config, in percent (NULL as 0), and the
    factor ``1 + pct/100`` a partner's price may reach relative to its anchor."""
    pct = F.coalesce(F.col("upsell_limit_pct"), F.lit(0).cast(MONEY)).cast(MONEY)
    factor = (F.lit(1).cast(T.DecimalType(18, 6)) + pct / F.lit(100)).cast(T.DecimalType(18, 6))
    return configs.select("config_id", "client_id", pct.alias("limit_pct"),
                          factor.alias("max_partner_factor"))


def upsell_limit(configs: DataFrame, config: int) -> DataFrame:
    """The one config's limit as a ``(limit_pct)`` frame of at most one row.

    A missing config yields no row, so joining with it yields no partners at all. The
    aggregate bounds the frame to one row, which makes broadcasting it safe."""
    one = configs.filter(F.col("config_id") == config)
    return (one.groupBy("config_id")
            .agg(F.max(F.coalesce(F.col("upsell_limit_pct"), F.lit(0).cast(MONEY)))
                 .cast(MONEY).alias("limit_pct"))
            .select("limit_pct"))
