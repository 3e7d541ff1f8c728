"""Bundle lifecycle: mined candidates are pruned, matched to existing bundles, scored and
turned into refreshed or new bundles; active bundles can be cloned into another catalog.

A row-by-row loop that reads its own writes makes results depend on row order. Here
every step is set-based against the input snapshot:

* every candidate is scored against the bundles as they were before the run;
* a bundle matched by several candidates takes the highest of their scores;
* ties are broken by the lowest id.

Each step returns the next state of the tables it changes; nothing is written in place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import parsed_itemset, wall_clock
from .keys import assign_keys, max_key

SKIP_TYPE = 13


# --------------------------------------------------------------------------- reconcile

def prune_candidates(candidates: DataFrame, min_support: int = 2,
                     max_items: Mapping[int, int] | None = None) -> DataFrame:
    """Drop candidates of every config bought fewer than ``min_support`` times, and those
    of a capped config with more items than its cap. NULL counts are kept."""
    drop = F.col("purchase_count") < min_support
    for config, cap in (max_items or {}).items():
        drop = drop | ((F.col("config_id") == config) & (F.col("item_count") > cap))
    return candidates.filter(~F.coalesce(drop, F.lit(False)))


def bundle_signatures(bundles: DataFrame, items: DataFrame, config: int) -> DataFrame:
    """Each bundle of the config (any status) with members, as the text of its member
    keys sorted numerically, repeats kept: ``9,10,10``.

    The signature is one value per bundle, so it holds the bundle's whole member list."""
    heads = bundles.filter(F.col("config_id") == config).select("bundle_id")
    members = items.join(heads, "bundle_id", "left_semi")
    sig = members.groupBy("bundle_id").agg(F.array_sort(F.collect_list("product_key")).alias("k"))
    return sig.select("bundle_id", F.array_join(F.transform("k", lambda x: x.cast("string")), ",")
                      .alias("signature"))


def match_candidates(candidates: DataFrame, signatures: DataFrame, config: int) -> DataFrame:
    """The config's candidates with ``matched_bundle_id``: the lowest bundle whose
    signature equals the itemset text exactly (``10,9`` does not match ``{9,10}``),
    else the candidate's own ``existing_bundle_id``; ``matched`` says which."""
    best = signatures.groupBy("signature").agg(F.min("bundle_id").alias("sig_bundle"))
    mine = candidates.filter(F.col("config_id") == config)
    out = mine.join(best, mine.itemset == best.signature, "left")
    return out.withColumn("matched", F.col("sig_bundle").isNotNull()) \
        .withColumn("matched_bundle_id", F.coalesce("sig_bundle", "existing_bundle_id")) \
        .drop("signature", "sig_bundle")


def reconcile_candidates(candidates: DataFrame, bundles: DataFrame, items: DataFrame,
                         config: int, min_support: int = 2,
                         max_items: Mapping[int, int] | None = None) -> DataFrame:
    """Next candidates table: pruned, and the config's candidates linked to the bundle
    with the identical member list. Other configs' rows pass through unchanged."""
    cols = ["candidate_id", "config_id", "itemset", "purchase_count", "item_count",
            "existing_bundle_id", "mined_at"]
    kept = prune_candidates(candidates, min_support, max_items)
    matched = match_candidates(kept, bundle_signatures(bundles, items, config), config) \
        .withColumn("existing_bundle_id", F.col("matched_bundle_id")).select(*cols)
    others = kept.filter(~F.col("config_id").eqNullSafe(F.lit(config))).select(*cols)
    return matched.unionByName(others)


CandidateRule = Callable[[DataFrame], DataFrame]


def apply_candidate_rules(candidates: DataFrame, rules: Mapping[int, CandidateRule]) -> DataFrame:
    """Run each config's tenant-specific rule on that config's candidates; rows of
    configs without a rule pass through unchanged."""
    out = candidates.filter(~F.col("config_id").isin(list(rules))) if rules else candidates
    for config, rule in rules.items():
        out = out.unionByName(rule(candidates.filter(F.col("config_id") == config)))
    return out


def require_distinct_items(n: int = 2) -> CandidateRule:
    """A candidate rule: drop itemsets with fewer than ``n`` distinct parsed products,
    which cannot form a bundle."""
    def rule(df: DataFrame) -> DataFrame:
        return df.filter(F.size(F.array_distinct(parsed_itemset())) >= n)
    return rule


# --------------------------------------------------------------------------- promote

def explode_itemsets(candidates: DataFrame) -> DataFrame:
    """One row per parsed item with its 1-based position; position 1 is the anchor.
    Tokens are trimmed and kept only if they parse as a bigint; repeats stay."""
    return candidates.select(
        "candidate_id", F.posexplode(parsed_itemset()).alias("pos", "product_key")
    ).select("candidate_id", (F.col("pos") + 1).cast("int").alias("position"),
             "product_key", (F.col("pos") == 0).alias("is_anchor"))


def anchor_best_counts(bundles: DataFrame, items: DataFrame, products: DataFrame,
                       skip_type: int = SKIP_TYPE) -> DataFrame:
    """Per product key: the highest purchase count among bundles (any config or status,
    type not ``skip_type``) that hold it and at least one other catalogued member.

    Computed per member with a bundle-level count of catalogued members, so no pairs of
    members are formed."""
    members = items.select("bundle_id", "product_key").distinct()
    catalogued = members.join(products.select("product_key").distinct(), "product_key",
                              "left_semi").withColumn("in_catalog", F.lit(1))
    per_bundle = catalogued.groupBy("bundle_id").agg(F.count(F.lit(1)).alias("n_catalogued"))
    heads = bundles.filter(~F.col("bundle_type").eqNullSafe(F.lit(skip_type))) \
        .filter(F.col("purchase_count").isNotNull()).select("bundle_id", "purchase_count")
    rows = (members.join(heads, "bundle_id")
            .join(per_bundle, "bundle_id")
            .join(catalogued.select("bundle_id", "product_key", "in_catalog"),
                  ["bundle_id", "product_key"], "left"))
    others = F.col("n_catalogued") - F.coalesce(F.col("in_catalog"), F.lit(0))
    return rows.filter(others >= 1).groupBy("product_key").agg(
        F.max("purchase_count").alias("best_count"))


def score_candidates(candidates: DataFrame, bundles: DataFrame, items: DataFrame,
                     products: DataFrame, config: int, increment: int = 5,
                     skip_type: int = SKIP_TYPE) -> DataFrame:
    """Score each of the config's candidates that has an anchor: the anchor's best
    bundle purchase count plus ``increment``, NULL when no bundle qualifies. The
    candidate's own count is ignored; all scores use the input tables."""
    mine = candidates.filter(F.col("config_id") == config)
    anchors = explode_itemsets(mine).filter("is_anchor").select(
        "candidate_id", F.col("product_key").alias("anchor_key"))
    best = anchor_best_counts(bundles, items, products, skip_type).withColumnRenamed(
        "product_key", "anchor_key")
    return anchors.join(best, "anchor_key", "left").select(
        "candidate_id", "anchor_key",
        (F.col("best_count") + F.lit(increment)).cast("bigint").alias("score"))


def _refresh_plan(candidates: DataFrame, bundles: DataFrame, scores: DataFrame,
                  config: int) -> DataFrame:
    """Per candidate of the config: its score and the bundle it refreshes (or NULL)."""
    mine = candidates.filter(F.col("config_id") == config).select(
        "candidate_id", "itemset", "item_count", "existing_bundle_id")
    heads = bundles.select(F.col("bundle_id").alias("existing_bundle_id")) \
        .withColumn("present", F.lit(True))
    rows = mine.join(scores.select("candidate_id", "score"), "candidate_id", "left") \
        .join(heads, "existing_bundle_id", "left")
    refreshes = (F.col("existing_bundle_id") > 0) & (F.col("score") > 0) & F.col("present")
    return rows.withColumn("refreshes", F.coalesce(refreshes, F.lit(False)))


def refresh_matched_bundles(candidates: DataFrame, bundles: DataFrame, scores: DataFrame,
                            config: int, bundle_type: int, as_of: dt.datetime) -> DataFrame:
    """Refreshed headers: each bundle takes the highest score among its candidates,
    the given type, status 1 and the action time ``as_of``."""
    plan = _refresh_plan(candidates, bundles, scores, config).filter("refreshes")
    return plan.groupBy(F.col("existing_bundle_id").alias("bundle_id")).agg(
        F.max("score").alias("purchase_count")).select(
        "bundle_id", "purchase_count", F.lit(bundle_type).cast("int").alias("bundle_type"),
        F.lit(1).cast("int").alias("status"),
        wall_clock(as_of).alias("last_action_at"))


def create_bundles(candidates: DataFrame, bundles: DataFrame, items: DataFrame,
                   scores: DataFrame, config: int) -> DataFrame:
    """New bundles from the config's candidates that refresh nothing and have at least
    one parsed item: fresh ids above every existing bundle id (in candidate order),
    size copied from the candidate, score as purchase count (may be NULL), status 1,
    members in itemset order."""
    plan = _refresh_plan(candidates, bundles, scores, config).filter(~F.col("refreshes"))
    plan = plan.withColumn("members", parsed_itemset()).filter(F.size("members") > 0)
    start = max_key((bundles, "bundle_id"), (items, "bundle_id"))
    keyed = assign_keys(plan, ["candidate_id"], start, "bundle_id")
    return keyed.select("candidate_id", "bundle_id", F.col("item_count").alias("product_count"),
                        F.col("score").alias("purchase_count"),
                        F.lit(1).cast("int").alias("status"), "members")


def consume_candidates(candidates: DataFrame, config: int) -> DataFrame:
    """Candidates left once the config's processed candidates are removed."""
    return candidates.filter(~F.col("config_id").eqNullSafe(F.lit(config)))


def next_bundles(bundles: DataFrame, refreshed: DataFrame, created: DataFrame, config: int,
                 bundle_type: int, as_of: dt.datetime) -> DataFrame:
    """Bundles table after promotion: refreshed headers replaced, created ones added."""
    upd = refreshed.select("bundle_id", F.col("purchase_count").alias("_pc"),
                           F.lit(True).alias("_hit"))
    cur = bundles.join(upd, "bundle_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    cur = cur.select(
        "bundle_id", "config_id",
        F.when(hit, F.lit(bundle_type)).otherwise(F.col("bundle_type")).cast("int").alias("bundle_type"),
        "product_count",
        F.when(hit, F.col("_pc")).otherwise(F.col("purchase_count")).alias("purchase_count"),
        F.when(hit, F.lit(1)).otherwise(F.col("status")).cast("int").alias("status"),
        F.when(hit, wall_clock(as_of)).otherwise(F.col("last_action_at"))
        .alias("last_action_at"))
    new = created.select(
        "bundle_id", F.lit(config).cast("bigint").alias("config_id"),
        F.lit(bundle_type).cast("int").alias("bundle_type"), "product_count", "purchase_count",
        "status", wall_clock(as_of).alias("last_action_at"))
    return cur.unionByName(new)


def changed_bundles(bundles: DataFrame, refreshed: DataFrame, created: DataFrame, config: int,
                    bundle_type: int, as_of: dt.datetime) -> DataFrame:
    """Only the rows of :func:`next_bundles` that a promotion writes: refreshed and created."""
    touched = bundles.join(refreshed.select("bundle_id"), "bundle_id", "left_semi")
    return next_bundles(touched, refreshed, created, config, bundle_type, as_of)


def new_bundle_items(created: DataFrame) -> DataFrame:
    """Member rows of created bundles, one per parsed item."""
    return created.select("bundle_id", F.explode("members").alias("product_key"))


def promotion_summary(refreshed: DataFrame, created: DataFrame, bundles: DataFrame) -> DataFrame:
    """One row per touched bundle: refreshed or created, with score, size and members."""
    r = refreshed.join(bundles.select("bundle_id", "product_count"), "bundle_id").select(
        "bundle_id", F.lit("refreshed").alias("origin"),
        F.lit(None).cast("bigint").alias("candidate_id"), "purchase_count", "product_count",
        F.lit(None).cast("array<bigint>").alias("members"))
    c = created.select("bundle_id", F.lit("created").alias("origin"), "candidate_id",
                       "purchase_count", "product_count", "members")
    return r.unionByName(c)


# --------------------------------------------------------------------------- clone

def clone_bundle_headers(bundles: DataFrame, items: DataFrame, from_config: int,
                         to_config: int) -> DataFrame:
    """Copies of the source config's active bundles under the target config, with new
    ids above every existing id (in source id order) and the old id kept."""
    src = bundles.filter((F.col("config_id") == from_config) & (F.col("status") == 1))
    start = max_key((bundles, "bundle_id"), (items, "bundle_id"))
    keyed = assign_keys(src.withColumnRenamed("bundle_id", "source_bundle_id"),
                        ["source_bundle_id"], start, "bundle_id")
    return keyed.select("source_bundle_id", "bundle_id",
                        F.lit(to_config).cast("bigint").alias("config_id"), "bundle_type",
                        "product_count", "purchase_count", F.lit(1).cast("int").alias("status"))


def remap_bundle_items(bundles: DataFrame, items: DataFrame, products: DataFrame,
                       from_config: int, to_feed: int) -> DataFrame:
    """Members of the source config's active bundles translated into ``to_feed`` through
    the shop product id; members the feed lacks drop."""
    src = bundles.filter((F.col("config_id") == from_config) & (F.col("status") == 1)) \
        .select(F.col("bundle_id").alias("source_bundle_id"))
    shop_ids = items.withColumnRenamed("bundle_id", "source_bundle_id") \
        .join(src, "source_bundle_id", "left_semi") \
        .join(products.select("product_key", "product_id"), "product_key") \
        .select("source_bundle_id", "product_id").distinct()
    target = products.filter(F.col("feed_id") == to_feed).select("product_key", "product_id")
    return shop_ids.join(target, "product_id").select("source_bundle_id", "product_key").distinct()


def sorted_members(items: DataFrame, key: str = "bundle_id") -> DataFrame:
    """Distinct member keys of each bundle sorted ascending."""
    return items.groupBy(key).agg(F.array_sort(F.collect_set("product_key")).alias("members"))


def candidate_backlog(candidates: DataFrame, bundles: DataFrame, items: DataFrame,
                      min_support: int = 2, max_items: Mapping[int, int] | None = None) -> DataFrame:
    """Per config, the candidates waiting for the nightly cycle: how many would be
    pruned, cannot be parsed into any product, already name an existing bundle, and
    match a bundle of the config by member list."""
    heads = bundles.select("bundle_id", "config_id")
    sig = items.join(heads, "bundle_id").groupBy("config_id", "bundle_id").agg(
        F.array_sort(F.collect_list("product_key")).alias("k"))
    sig = sig.select("config_id", F.array_join(F.transform("k", lambda x: x.cast("string")), ",")
                     .alias("itemset")).distinct().withColumn("_sig", F.lit(True))
    drop = F.col("purchase_count") < min_support
    for config, cap in (max_items or {}).items():
        drop = drop | ((F.col("config_id") == config) & (F.col("item_count") > cap))
    rows = candidates.join(sig, ["config_id", "itemset"], "left")
    return rows.groupBy("config_id").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count(F.when(F.coalesce(drop, F.lit(False)), 1)).alias("prunable"),
        F.count(F.when(F.size(parsed_itemset()) == 0, 1)).alias("unparsable"),
        F.count(F.when(F.col("existing_bundle_id") > 0, 1)).alias("with_existing"),
        F.count(F.when(F.col("_sig"), 1)).alias("signature_matches"))


def stale_bundles(bundles: DataFrame, bundle_orders: DataFrame, orders: DataFrame,
                  configs: DataFrame, as_of: dt.datetime, days: int = 90) -> DataFrame:
    """Active bundles that were neither created, refreshed nor bought (by an order of the
    config's client) in the ``days`` before ``as_of``: candidates for deactivation, with the time of their last
    tracked purchase ever (NULL if never bought)."""
    owner = bundles.filter(F.col("status") == 1).select("bundle_id", "config_id", "last_action_at") \
        .join(configs.select("config_id", "client_id"), "config_id")
    bought = bundle_orders.select("client_order_id", "bundle_id").distinct() \
        .join(owner.select("bundle_id", "client_id"), "bundle_id") \
        .join(orders.filter(F.col("ordered_at") < wall_clock(as_of))
              .select("client_id", "client_order_id", "ordered_at"), ["client_id", "client_order_id"]) \
        .groupBy("bundle_id").agg(F.max("ordered_at").alias("last_bought_at"))
    since = as_of - dt.timedelta(days=days)
    out = owner.join(bought, "bundle_id", "left") \
        .filter(F.col("last_bought_at").isNull() | (F.col("last_bought_at") < wall_clock(since))) \
        .filter(F.col("last_action_at").isNull() | (F.col("last_action_at") < wall_clock(since)))
    return out.select("bundle_id", "config_id", "last_action_at", "last_bought_at")
