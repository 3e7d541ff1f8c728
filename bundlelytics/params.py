"""Parameters of the jobs: which tenant, catalog and bundling setup a run is about.

Nothing in the operators hard-codes a tenant, feed, brand or date; they take these
objects. The defaults describe the demo shop the bundled sample data is built around.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Scope:
    """One client's catalog (feed) seen through one of its bundling setups (config)."""

    client: int = 1
    feed: int = 101
    config: int = 11


@dataclass(frozen=True)
class Experiment:
    """A bundle A/B test of one client.

    Orders count when ``order_start <= ordered_at < order_end`` and their lower-cased
    status is listed; storefront bundle requests count when
    ``request_start <= event_time < order_end``. A visitor id whose last character is a
    control suffix belongs to the hold-out. Daily reports shift order times by
    ``report_offset`` before taking the date.
    """

    client: int = 1
    config: int = 11
    feed: int = 101
    brand: str = "lumora"
    statuses: tuple[str, ...] = ("complete", "processing")
    order_start: dt.datetime = dt.datetime(2026, 3, 1)
    order_end: dt.datetime = dt.datetime(2026, 4, 1)
    request_start: dt.datetime = dt.datetime(2026, 2, 22)
    control_suffixes: tuple[str, ...] = ("7", "8", "9", "f")
    report_offset: dt.timedelta = field(default=dt.timedelta(hours=1))
    page_type: str = "catalog_product_view"

    @property
    def request_end(self) -> dt.datetime:
        return self.order_end


DEFAULT_SCOPE = Scope()
DEFAULT_EXPERIMENT = Experiment()
