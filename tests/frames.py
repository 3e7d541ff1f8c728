"""Small hand-built tables with the declared schemas, for edge-case tests."""

from __future__ import annotations

import datetime as dt
import threading
from contextlib import contextmanager
from decimal import Decimal

from bundlelytics.sources.tables import SCHEMAS, Tables

D = Decimal
T0 = dt.datetime(2026, 3, 10, 12, 0)


def frame(spark, name, rows):
    """A table ``name`` from dicts; missing columns are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark, **rows):
    """A ``Tables`` accessor over hand-built tables (empty where not given)."""
    t = Tables(spark, None)
    for name in SCHEMAS:
        t = t.with_table(name, frame(spark, name, rows.get(name, [])))
    return t


@contextmanager
def stopped_after(spark, seconds):
    """Cancels all jobs after some time, so that work that grows too fast fails early."""
    timer = threading.Timer(seconds, spark.sparkContext.cancelAllJobs)
    timer.start()
    try:
        yield
    finally:
        timer.cancel()
