"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..sources.tables import MONEY, WIDE_MONEY

NOT_VISIBLE = "Not Visible Individually"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def effective_price(price: str | Column = "price", special: str | Column = "special_price") -> Column:
    """Selling price: the special price when it is above zero (even above list price),
    else the list price, else zero."""
    p, s = col(price), col(special)
    return F.when(s > 0, s).otherwise(F.coalesce(p, F.lit(0).cast(MONEY))).cast(MONEY)


def is_sellable(prefix: str = "") -> Column:
    """Both status flags are 1 and the list price is positive; NULLs fail."""
    return F.coalesce(
        (F.col(prefix + "status") == 1)
        & (F.col(prefix + "client_status") == 1)
        & (F.col(prefix + "price") > 0),
        F.lit(False),
    )


def is_visible(visibility: str | Column = "visibility") -> Column:
    """Visible unless the visibility is NULL or exactly ``Not Visible Individually``."""
    v = col(visibility)
    return F.coalesce(v != F.lit(NOT_VISIBLE), F.lit(False))


def money_sum(c: str | Column) -> Column:
    """Sum of a money expression as ``decimal(18,4)``; sums of ``(12,4)`` overflow at 10^8."""
    return F.sum(col(c)).cast(WIDE_MONEY)


def line_total(price: str | Column = "price", quantity: str | Column = "quantity") -> Column:
    """Line value price x quantity as ``decimal(18,4)``; NULL when either is NULL."""
    return (col(price) * col(quantity)).cast(WIDE_MONEY)


def arm_of(visitor: str | Column, control_suffixes: Iterable[str]) -> Column:
    """Experiment arm of a visitor id: ``control`` when its lower-cased last character is
    one of the control suffixes, else ``treatment``; NULL visitor ids are in no arm."""
    v = F.lower(col(visitor))
    last = F.substring(v, -1, 1)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(last.isin([s.lower() for s in control_suffixes]), F.lit("control"))
        .otherwise(F.lit("treatment"))
    )


def collapse_double_spaces(c: str | Column) -> Column:
    """Replace each pair of spaces by one in a single left-to-right pass, so three spaces
    become two (a plain string replace, not a regex that would repeat)."""
    return F.replace(col(c), F.lit("  "), F.lit(" "))


def parsed_itemset(itemset: str | Column = "itemset") -> Column:
    """``array<bigint>`` of the product keys of a comma-separated itemset, in order.

    Tokens are trimmed and kept only when they parse as a bigint, so trailing, doubled
    or junk tokens vanish and the anchor is the first token that parses."""
    parts = F.split(F.coalesce(col(itemset), F.lit("")), ",")
    cast = F.transform(parts, lambda t: F.trim(t).try_cast("bigint"))
    return F.filter(cast, lambda k: k.isNotNull())


def array_to_text(keys: str | Column) -> Column:
    """Comma-joined text of an array of keys, as the candidate tables store itemsets."""
    return F.array_join(F.transform(col(keys), lambda k: k.cast("string")), ",")


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal of a naive ``datetime``: compared with the tables'
    wall-clock times without passing through any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_instant(c: str | Column) -> Column:
    """A wall-clock time read as a UTC instant, independent of the session time zone;
    used where Spark needs a zoned timestamp, such as event-time watermarks."""
    t = col(c)
    return F.make_timestamp(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t),
                            F.date_part(F.lit("SECOND"), t), F.lit("UTC"))
