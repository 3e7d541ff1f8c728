"""Edge cases of the catalog rules and partner recommendations."""

import os
from decimal import Decimal as D

import pytest

from bundlelytics.operators import catalog as cat
from bundlelytics.params import Scope
from bundlelytics.plans import catalog
from frames import frame, tables

SCOPE = Scope(client=1, feed=101, config=11)


def product(key, price, special=None, url=None, name=None, feed=101, **kw):
    row = dict(product_key=key, client_id=1, feed_id=feed, product_id=str(1000 + key),
               sku=f"s{key}", name=name or f"n{key}", url=url or f"u{key}", product_type="simple",
               price=None if price is None else D(str(price)),
               special_price=None if special is None else D(str(special)),
               status=1, client_status=1, visibility="Catalog, Search", category_ids=[1])
    row.update(kw)
    return row


def test_effective_price_rules(spark):
    p = frame(spark, "products", [product(1, 10, 8), product(2, 10, 12), product(3, 10, 0),
                                  product(4, None, None)])
    got = dict(cat.effective_prices(p).collect())
    assert got == {1: D("8"), 2: D("12"), 3: D("10"), 4: D("0")}


def test_category_allowed_if_any_category_is_not_excluded(spark):
    p = frame(spark, "products", [product(1, 5, category_ids=[3, 4]), product(2, 5, category_ids=[]),
                                  product(3, 5, category_ids=None), product(4, 5, category_ids=[3])])
    c = frame(spark, "bundle_configs", [dict(config_id=11, client_id=1)])
    e = frame(spark, "bundle_exclusions", [dict(config_id=11, category_id=3),
                                           dict(config_id=11, product_key=None, category_id=None)])
    got = {r.product_key for r in cat.allowed_category_products(p, c, e).collect()}
    assert got == {1}


def test_type_gate_and_null_flag(spark):
    p = frame(spark, "products", [product(1, 5, product_type="Simple"),
                                  product(2, 5, product_type="configurable"),
                                  product(3, 5, product_type=None)])
    c = frame(spark, "bundle_configs", [dict(config_id=11, client_id=1, allow_configurable=0),
                                        dict(config_id=12, client_id=1, allow_configurable=1),
                                        dict(config_id=13, client_id=1, allow_configurable=None)])
    got = sorted(tuple(r) for r in cat.product_type_gate(p, c).collect())
    assert got == [(11, 1), (12, 1), (12, 2)]


def _bundle(bid, members, count, size=None, status=1, config=11):
    head = dict(bundle_id=bid, config_id=config, bundle_type=1,
                product_count=size if size is not None else len(members),
                purchase_count=count, status=status)
    return head, [dict(bundle_id=bid, product_key=k) for k in members]


def _bundles(*specs):
    heads, items = [], []
    for s in specs:
        h, i = _bundle(*s)
        heads.append(h)
        items.extend(i)
    return heads, items


def test_exclusions_and_single_config_limit(spark):
    p = frame(spark, "products", [product(1, 5), product(2, 5), product(3, 5)])
    e = frame(spark, "bundle_exclusions", [dict(config_id=11, product_key=1),
                                           dict(config_id=12, product_key=2),
                                           dict(config_id=11, product_key=None, category_id=4)])
    assert {r.product_key for r in cat.exclude_products(p, e, 11).collect()} == {2, 3}
    assert {r.product_key for r in cat.exclude_products(p, e).collect()} == {3}
    c = frame(spark, "bundle_configs", [dict(config_id=11, client_id=1, upsell_limit_pct=None),
                                        dict(config_id=12, client_id=1, upsell_limit_pct=D("5.5"))])
    assert [r.limit_pct for r in cat.upsell_limit(c, 11).collect()] == [D("0")]
    assert [r.limit_pct for r in cat.upsell_limit(c, 12).collect()] == [D("5.5")]
    assert cat.upsell_limit(c, 99).count() == 0


def test_recommendation_run_shares_one_ranking(spark):
    from bundlelytics.plans import catalog as PC
    from reference import data_root
    root = data_root("sf0.01")
    reports = PC.recommendation_reports(spark, root)
    for name, df in reports.items():
        alone = getattr(PC, name)(spark, root)
        assert df.exceptAll(alone).count() == 0 and alone.exceptAll(df).count() == 0


@pytest.mark.parametrize("report", [catalog.anchor_products, catalog.bundle_partners, catalog.affordable_partners,
                                    catalog.recommend_partners])
def test_only_bundles_of_the_config_are_read(spark, report):
    plan = report(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "/bundles.parquet" in line]
    assert scans and all("EqualTo(config_id,11)" in line for line in scans)
