"""Edge cases of order ingest, the bundle lifecycle and housekeeping."""

import datetime as dt
from decimal import Decimal as D

from bundlelytics.operators import bundles as B
from bundlelytics.operators import maintenance as M
from bundlelytics.plans import bundles as PB
from frames import frame, tables

T0 = dt.datetime(2026, 1, 5, 10, 0)


def staged(sid, client, order, email, name="Ann Lee", **kw):
    # Made-up shoppers for the test.
    row = dict(staging_id=sid, client_id=client, platform_id=1, client_order_id=order, email=email,
               name=name, first_name="Ann", last_name="Lee", status="complete", amount=D("10"),
               ordered_at=T0, discount=D("0"), tax=D("0"), shipping=D("0"), line_position=1,
               product_id="p1", product_name="Thing", price=D("10"), quantity=1)
    row.update(kw)
    return row


def cand(cid, itemset, count=5, existing=None, config=11, item_count=2):
    return dict(candidate_id=cid, config_id=config, itemset=itemset, purchase_count=count,
                item_count=item_count, existing_bundle_id=existing)


def test_prune_keeps_null_counts_and_applies_caps(spark):
    c = frame(spark, "candidates", [cand(1, "1,2", 1), cand(2, "1,2", 2), cand(3, "1,2", None),
                                    cand(4, "1,2,3", 9, config=17, item_count=3)])
    kept = {r.candidate_id for r in B.prune_candidates(c, 2, {17: 2}).collect()}
    assert kept == {2, 3}


def test_itemset_parsing(spark):
    c = frame(spark, "candidates", [cand(1, "1,2,"), cand(2, "1,,2"), cand(3, ""), cand(4, None),
                                    cand(5, "x"), cand(6, " 3 , x4, 3")])
    got = {}
    for r in B.explode_itemsets(c).collect():
        got.setdefault(r.candidate_id, []).append((r.position, r.product_key, r.is_anchor))
    assert got == {1: [(1, 1, True), (2, 2, False)], 2: [(1, 1, True), (2, 2, False)],
                   6: [(1, 3, True), (2, 3, False)]}


def test_signature_match_is_text_equality_and_lowest_bundle_wins(spark):
    b = frame(spark, "bundles", [dict(bundle_id=5, config_id=11, bundle_type=1, product_count=2),
                                 dict(bundle_id=4, config_id=11, bundle_type=1, product_count=2)])
    i = frame(spark, "bundle_items", [dict(bundle_id=5, product_key=10), dict(bundle_id=5, product_key=9),
                                      dict(bundle_id=4, product_key=9), dict(bundle_id=4, product_key=10)])
    c = frame(spark, "candidates", [cand(1, "9,10", existing=0), cand(2, "10,9", existing=77)])
    got = {r.candidate_id: (r.matched_bundle_id, r.matched) for r in
           B.match_candidates(c, B.bundle_signatures(b, i, 11), 11).collect()}
    assert got == {1: (4, True), 2: (77, False)}


def test_scores_refreshes_and_creations(spark):
    heads = [dict(bundle_id=1, config_id=3, bundle_type=5, product_count=2, purchase_count=7, status=0),
             dict(bundle_id=2, config_id=3, bundle_type=13, product_count=2, purchase_count=90, status=1),
             dict(bundle_id=3, config_id=11, bundle_type=1, product_count=2, purchase_count=1, status=0)]
    items = [dict(bundle_id=1, product_key=1), dict(bundle_id=1, product_key=2),
             dict(bundle_id=2, product_key=1), dict(bundle_id=2, product_key=2),
             dict(bundle_id=3, product_key=1), dict(bundle_id=3, product_key=99)]
    prods = [dict(product_key=k, client_id=1, feed_id=101, product_id=str(k), name="n", url="u")
             for k in (1, 2)]
    t = tables(spark, bundles=heads, bundle_items=items, products=prods,
               candidates=[cand(1, "1,2", existing=3), cand(2, "1,5", existing=3),
                           cand(3, "5,1", existing=0), cand(4, "x")])
    p = PB.plan_promotion(t, 11, 1, 5, dt.datetime(2026, 7, 1))
    scores = {r.candidate_id: r.score for r in
              B.score_candidates(t.candidates, t.bundles, t.bundle_items, t.products, 11, 5).collect()}
    assert scores == {1: 12, 2: 12, 3: None}
    refreshed = p.refreshed.collect()
    assert [(r.bundle_id, r.purchase_count, r.status) for r in refreshed] == [(3, 12, 1)]
    created = p.created.collect()
    assert [(r.candidate_id, r.bundle_id, r.purchase_count, r.members) for r in created] == \
        [(3, 4, None, [5, 1])]
    assert p.candidates.count() == 0
    nb = {r.bundle_id: r for r in p.bundles.collect()}
    assert nb[3].purchase_count == 12 and nb[3].bundle_type == 1 and nb[4].status == 1


def test_refreshed_bundle_takes_its_best_candidate(spark):
    heads = [dict(bundle_id=1, config_id=3, bundle_type=5, product_count=2, purchase_count=7, status=1),
             dict(bundle_id=2, config_id=3, bundle_type=5, product_count=2, purchase_count=25, status=1),
             dict(bundle_id=9, config_id=11, bundle_type=1, product_count=2, purchase_count=1, status=1)]
    items = [dict(bundle_id=1, product_key=1), dict(bundle_id=1, product_key=2),
             dict(bundle_id=2, product_key=3), dict(bundle_id=2, product_key=2)]
    prods = [dict(product_key=k, client_id=1, feed_id=101, product_id=str(k), name="n", url="u")
             for k in (1, 2, 3)]
    t = tables(spark, bundles=heads, bundle_items=items, products=prods,
               candidates=[cand(1, "1,2", existing=9), cand(2, "3,2", existing=9)])
    p = PB.plan_promotion(t, 11, 1, 5, dt.datetime(2026, 7, 1))
    assert [(r.bundle_id, r.purchase_count) for r in p.refreshed.collect()] == [(9, 30)]


def test_clone_keeps_size_when_members_are_missing(spark):
    prods = [dict(product_key=1, client_id=1, feed_id=101, product_id="a", name="n", url="u"),
             dict(product_key=2, client_id=1, feed_id=101, product_id="b", name="n", url="u"),
             dict(product_key=3, client_id=1, feed_id=101, product_id="c", name="n", url="u"),
             dict(product_key=11, client_id=1, feed_id=102, product_id="a", name="n", url="u"),
             dict(product_key=12, client_id=1, feed_id=102, product_id="b", name="n", url="u")]
    t = tables(spark, products=prods,
               bundles=[dict(bundle_id=5, config_id=11, bundle_type=1, product_count=3,
                             purchase_count=4, status=1)],
               bundle_items=[dict(bundle_id=5, product_key=k) for k in (1, 2, 3)])
    heads = B.clone_bundle_headers(t.bundles, t.bundle_items, 11, 12).collect()
    assert [(h.source_bundle_id, h.bundle_id, h.product_count) for h in heads] == [(5, 6, 3)]
    items = sorted((r.source_bundle_id, r.product_key) for r in
                   B.remap_bundle_items(t.bundles, t.bundle_items, t.products, 11, 102).collect())
    assert items == [(5, 11), (5, 12)]


def test_purge_only_removes_the_clients_empty_visitors(spark):
    ev = [dict(event_id=1, client_id=1, visitor_id="", event_type="bundle_request"),
          dict(event_id=1, client_id=1, visitor_id="", event_type="bundle_request"),
          dict(event_id=2, client_id=1, visitor_id=None, event_type="bundle_request"),
          dict(event_id=3, client_id=1, visitor_id="x", event_type="bundle_request"),
          dict(event_id=4, client_id=2, visitor_id="", event_type="bundle_request"),
          dict(event_id=5, client_id=1, visitor_id="", event_type="bundle_request"),
          dict(event_id=6, client_id=1, visitor_id=" ", event_type="bundle_request")]
    log = frame(spark, "storefront_events", ev)
    left = sorted(r.event_id for r in M.purge_anonymous_requests(log, 1, batch=1).collect())
    assert left == [1, 1, 2, 3, 4, 6]
    left = sorted(r.event_id for r in M.purge_anonymous_requests(log, 1, batch=None).collect())
    assert left == [2, 3, 4, 6]


def test_seeding_colours_is_exact_and_idempotent(spark):
    colors = frame(spark, "color_options", [dict(color="Slate"), dict(color="Dune ")])
    once = M.seed_values(colors, ["Slate", "slate", "Dune", "slate"])
    got = {(r.color, r.is_new) for r in once.collect()}
    assert got == {("Slate", False), ("Dune ", False), ("slate", True), ("Dune", True)}
    twice = M.seed_values(once.select("color"), ["Slate", "slate", "Dune"])
    assert twice.filter("is_new").count() == 0 and twice.count() == 4
