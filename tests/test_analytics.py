"""Reports without reference SQL, checked against brute-force versions, error bounds
and exact round trips."""

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal as D

import duckdb
from pyspark.sql import functions as F
from bundlelytics.operators import models as MO
from bundlelytics.plans import analytics as PA
from bundlelytics.plans import experiment as PX
from bundlelytics.sources.tables import table_path
from frames import stopped_after, tables
from reference import data_root


def _duck(root, sql):
    con = duckdb.connect()
    for t in ("storefront_events", "shop_orders", "bundles", "bundle_items"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(root, t)}')")
    return con.execute(sql).fetchall()


def test_components_match_union_find(spark):
    root = data_root("sf0.01")
    got = {(r.config_id, r.product_key): (r.component, r.size)
           for r in PA.bundle_product_components(spark, root).collect()}
    edges = _duck(root, """SELECT DISTINCT b.config_id, i.bundle_id, i.product_key FROM bundle_items i
                           JOIN bundles b ON b.bundle_id = i.bundle_id WHERE b.status = 1""")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for config, bundle, key in edges:
        node = (config, key)
        find(node)
        if (config, bundle) in first:
            a, b = find(first[(config, bundle)]), find(node)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[(config, bundle)] = node
    comps = defaultdict(list)
    for node in parent:
        comps[find(node)].append(node)
    want = {}
    for nodes in comps.values():
        low = min(k for _, k in nodes)
        for n in nodes:
            want[n] = (low, len(nodes))
    assert got == want


def test_approx_top_viewed_products_bounds(spark):
    root = data_root("sf0.01")
    got = PA.approx_top_viewed_products(spark, root).collect()
    exact = _duck(root, """SELECT client_id, product_ids, COUNT(*) FROM storefront_events
                           WHERE event_type = 'product_view' GROUP BY ALL""")
    counts = {(c, p): n for c, p, n in exact}
    totals = Counter()
    for (c, _), n in counts.items():
        totals[c] += n
    per_client = defaultdict(list)
    for r in got:
        per_client[r.client_id].append(r)
        assert abs(r.views - counts[(r.client_id, r.product_id)]) <= 0.01 * totals[r.client_id]
    for c, rows in per_client.items():
        assert len(rows) <= 20
        shown = {r.product_id for r in rows}
        for (cc, p), n in counts.items():
            if cc == c and n > 0.05 * totals[c]:
                assert p in shown


def test_approx_quantiles_rank_bounds(spark):
    root = data_root("sf0.01")
    got = {r.client_id: r for r in PA.approx_order_amount_quantiles(spark, root).collect()}
    rows = _duck(root, "SELECT client_id, amount FROM shop_orders WHERE amount IS NOT NULL")
    amounts = defaultdict(list)
    for c, a in rows:
        amounts[c].append(a)
    for c, values in amounts.items():
        values.sort()
        n = len(values)
        for q, v in ((0.5, got[c].p50), (0.9, got[c].p90), (0.99, got[c].p99)):
            assert v in values
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_approx_daily_exposed_visitors_within_five_percent(spark):
    root = data_root("sf0.01")
    exact = {}
    for r in PX.experiment_exposures(spark, root).collect():
        exact.setdefault((r.arm, r.event_time.date()), set()).add(r.visitor_id)
    got = PX.approx_daily_exposed_visitors(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        n = len(exact[(r.arm, r.day)])
        assert abs(r.visitors - n) <= 0.05 * n


def test_propensity_matches_brute_force(spark):
    t0 = dt.datetime(2026, 3, 1)
    # Made-up visitors and orders for the test.
    events = [dict(event_id=i, client_id=1, visitor_id=v, event_type="bundle_request",
                   product_ids="p", bundle_ids=b, event_time=t0 + dt.timedelta(days=d))
              for i, (v, b, d) in enumerate([("a", "5,6", 0), ("A", "5", 2), ("b", "5", 1),
                                             ("c", "6", 3), ("", "5", 0), (None, "5", 0),
                                             ("d", "", 0)])]
    orders = [dict(order_key=1, client_id=1, client_order_id="o1", ordered_at=t0 + dt.timedelta(days=1),
                   visitor_id="a", amount=D("1")),
              dict(order_key=2, client_id=1, client_order_id="o2", ordered_at=t0, visitor_id="b",
                   amount=D("1")),
              dict(order_key=3, client_id=1, client_order_id="o3", ordered_at=t0 + dt.timedelta(days=9),
                   visitor_id="C", amount=D("1"))]
    t = tables(spark, storefront_events=events, shop_orders=orders,
               bundle_orders=[dict(client_order_id="o1", bundle_id=5), dict(client_order_id="o2", bundle_id=5),
                              dict(client_order_id="o3", bundle_id=6), dict(client_order_id="o3", bundle_id=6)],
               bundles=[dict(bundle_id=5, config_id=11, bundle_type=1, product_count=2),
                        dict(bundle_id=6, config_id=11, bundle_type=1, product_count=2)],
               bundle_configs=[dict(config_id=11, client_id=1)])
    got = {r.bundle_id: r for r in MO.bundle_purchase_propensity(
        t.storefront_events, t.bundle_orders, t.shop_orders, t.bundles, t.bundle_configs).collect()}
    # bundle 5: a, b shown; a bought after exposure, b bought before -> 1 of 2
    # bundle 6: a, c shown; c bought after exposure -> 1 of 2
    assert (got[5].exposed_visitors, got[5].buyers) == (2, 1)
    assert (got[6].exposed_visitors, got[6].buyers) == (2, 1)
    rates = [0.5, 0.5]
    m = sum(rates) / 2
    strength = 1.0  # no variance between bundles: the prior falls back to one pseudo-visit
    assert abs(got[5].propensity - (1 + m * strength) / (2 + strength)) < 1e-9


def test_affinity_counts_all_pairs_of_a_visitor_day(spark):
    t0 = dt.datetime(2026, 3, 1, 10)
    seq = {"v1": ["a", "b", "a", "c"], "v2": ["a", "b"], "v3": ["b", "c"]}
    events, i = [], 0
    for v, items in seq.items():
        for j, p in enumerate(items):
            i += 1
            events.append(dict(event_id=i, client_id=1, visitor_id=v, event_type="product_view",
                               product_ids=p, event_time=t0 + dt.timedelta(minutes=j)))
    t = tables(spark, storefront_events=events)
    got = {(r.product_id, r.partner_id): r for r in MO.partner_affinity(
        t.storefront_events, t.shop_order_lines, t.shop_orders, t.products, t.bundles,
        t.bundle_items, k=5, min_support=1).collect()}
    pairs = Counter()
    for items in seq.values():
        for x in set(items):
            for y in set(items) - {x}:
                pairs[(x, y)] += 1
    out, inn, total = Counter(), Counter(), sum(pairs.values())
    for (x, y), n in pairs.items():
        out[x] += n
        inn[y] += n
    for (x, y), n in pairs.items():
        assert got[(x, y)].transitions == n
        assert abs(got[(x, y)].lift - n * total / (out[x] * inn[y])) < 1e-9


def test_affinity_finds_products_that_are_not_neighbours_on_an_order(spark, monkeypatch):
    monkeypatch.setattr(MO, "PAIRED_ITEMS", 2)  # orders of three are dealt out
    orders = [dict(order_key=k, client_id=1) for k in range(3)]
    lines = [dict(line_id=3 * k + j, order_key=k, product_id=p) for k in range(3) for j, p in enumerate("abc")]
    t = tables(spark, shop_orders=orders, shop_order_lines=lines)
    rows = MO.partner_affinity(t.storefront_events, t.shop_order_lines, t.shop_orders, t.products, t.bundles,
                               t.bundle_items, min_support=3, purchase_weight=1.0).collect()
    assert {(r.product_id, r.partner_id): r.transitions for r in rows} == {(x, y): 3 for x in "abc" for y in "abc" if x != y}


def test_affinity_lift_counts_pairs_with_rare_products(spark):
    baskets = ["ab", "ab", "acd"]
    lines = [dict(line_id=3 * k + j, order_key=k, product_id=p) for k, b in enumerate(baskets) for j, p in enumerate(b)]
    t = tables(spark, shop_orders=[dict(order_key=k, client_id=1) for k in range(3)], shop_order_lines=lines)
    rows = MO.partner_affinity(t.storefront_events, t.shop_order_lines, t.shop_orders, t.products, t.bundles,
                               t.bundle_items, min_support=2, purchase_weight=1.0).collect()
    assert {(r.product_id, r.partner_id): r.lift for r in rows} == {("a", "b"): 2 * 10 / (4 * 2), ("b", "a"): 2 * 10 / (4 * 2)}


def test_affinity_of_a_best_seller_bundled_with_every_partner(spark):
    """Product p0 is ordered and bundled with each other product, and ordered with x alone. From
    its partners to all of its bundles would be 900 million rows."""
    n = 30_000
    t = tables(spark)
    ids = spark.range(1, n + 1)
    name = F.concat(F.lit("p"), F.col("id")).alias("product_id")
    orders = spark.range(2 * n + 2).select(F.col("id").alias("order_key"), F.lit(1).cast("bigint").alias("client_id"))
    other = F.when(F.col("order_key") < 2, "x").otherwise(F.concat(F.lit("p"), F.floor(F.col("order_key") / 2)))
    lines = orders.select("order_key", F.explode(F.array(F.lit("p0"), other)).alias("product_id"))
    products = spark.range(n + 1).select(F.lit(1).cast("bigint").alias("client_id"), F.col("id").alias("product_key"), name)
    items = ids.select(F.col("id").alias("bundle_id"), F.explode(F.array(F.lit(0).cast("bigint"), "id")).alias("product_key"))
    with stopped_after(spark, 120):
        rows = MO.partner_affinity(t.storefront_events, lines, orders, products, t.bundles, items).collect()
    assert {(r.product_id, r.partner_id, r.transitions) for r in rows} == {("p0", "x", 6), ("x", "p0", 6)}


def test_frequent_itemsets_grow_only_from_frequent_subsets(spark):
    root = data_root("sf0.001")
    sets = PA.mine_frequent_itemsets(spark, root, min_support=2).collect()
    frequent = {(r.client_id, r.itemset) for r in sets}
    for r in sets:
        keys = r.itemset.split(",")
        assert keys == sorted(keys, key=int) and len(keys) == r.item_count
        if r.item_count > 2:
            for i in range(len(keys)):
                assert (r.client_id, ",".join(keys[:i] + keys[i + 1:])) in frequent
