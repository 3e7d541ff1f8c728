"""Bundle lifecycle reports and jobs over one snapshot folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bundles as B
from ..operators import maintenance as M
from ..operators.repair import BundleRepair
from ..operators.repair import repair_bundles as repair
from ..sources.snapshots import write_snapshot
from ..sources.tables import Tables

CONFIG = 11
SIZE_CAPS: Mapping[int, int] = {17: 2}
MIN_SUPPORT = 2
BUNDLE_TYPE = 1
INCREMENT = 5
AS_OF = dt.datetime(2026, 7, 1)
CLONE_TO_CONFIG = 12
CLONE_TO_FEED = 102
# Tenant rules run after matching, by config.
CANDIDATE_RULES: Mapping[int, B.CandidateRule] = {CONFIG: B.require_distinct_items(2)}
# Colour names appended to the colour lookup by the seeding job.
SEED_COLORS = ("Harbor Mist", "Slate", "Nebula Teal", "Sunlit Rye", "slate", "Ochre Fog")


def prune_candidates(spark: SparkSession, root: str, min_support: int = MIN_SUPPORT,
                     caps: Mapping[int, int] = SIZE_CAPS) -> DataFrame:
    """Candidates kept after pruning weak and oversized ones."""
    return B.prune_candidates(Tables(spark, root).candidates, min_support, caps).select(
        "candidate_id", "config_id", "purchase_count")


def bundle_signatures(spark: SparkSession, root: str, config: int = CONFIG) -> DataFrame:
    """Each bundle of the config as its sorted member-key text."""
    t = Tables(spark, root)
    return B.bundle_signatures(t.bundles, t.bundle_items, config)


def match_candidates(spark: SparkSession, root: str, config: int = CONFIG) -> DataFrame:
    """The config's candidates linked to the bundle with the identical member text."""
    t = Tables(spark, root)
    sig = B.bundle_signatures(t.bundles, t.bundle_items, config)
    return B.match_candidates(t.candidates, sig, config).select(
        "candidate_id", "matched_bundle_id", "matched")


def reconcile_candidates(spark: SparkSession, root: str, config: int = CONFIG,
                         min_support: int = MIN_SUPPORT,
                         caps: Mapping[int, int] = SIZE_CAPS) -> DataFrame:
    """Next candidates table after pruning and matching."""
    t = Tables(spark, root)
    return B.reconcile_candidates(t.candidates, t.bundles, t.bundle_items, config,
                                  min_support, caps).drop("mined_at")


def apply_candidate_rules(spark: SparkSession, root: str, config: int = CONFIG,
                          rules: Mapping[int, B.CandidateRule] = CANDIDATE_RULES) -> DataFrame:
    """Reconciled candidates after the tenant rule step."""
    t = Tables(spark, root)
    rec = B.reconcile_candidates(t.candidates, t.bundles, t.bundle_items, config,
                                 MIN_SUPPORT, SIZE_CAPS)
    return B.apply_candidate_rules(rec, rules).drop("mined_at")


def explode_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """One row per parsed item of every candidate itemset."""
    return B.explode_itemsets(Tables(spark, root).candidates)


def score_candidates(spark: SparkSession, root: str, config: int = CONFIG,
                     increment: int = INCREMENT) -> DataFrame:
    """Score of each of the config's candidates."""
    t = Tables(spark, root)
    return B.score_candidates(t.candidates, t.bundles, t.bundle_items, t.products, config,
                              increment)


@dataclass
class Promotion:
    """Next state of bundles, items and candidates after promoting a config."""

    refreshed: DataFrame
    created: DataFrame
    bundles: DataFrame
    bundle_items: DataFrame
    candidates: DataFrame
    summary: DataFrame


def plan_promotion(t: Tables, config: int = CONFIG, bundle_type: int = BUNDLE_TYPE,
                   increment: int = INCREMENT, as_of: dt.datetime = AS_OF) -> Promotion:
    """Promote the config's candidates of ``t`` (nothing is written)."""
    scores = B.score_candidates(t.candidates, t.bundles, t.bundle_items, t.products, config,
                                increment)
    refreshed = B.refresh_matched_bundles(t.candidates, t.bundles, scores, config,
                                          bundle_type, as_of)
    created = B.create_bundles(t.candidates, t.bundles, t.bundle_items, scores, config)
    return Promotion(
        refreshed=refreshed,
        created=created,
        bundles=B.next_bundles(t.bundles, refreshed, created, config, bundle_type, as_of),
        bundle_items=t.bundle_items.unionByName(B.new_bundle_items(created)),
        candidates=B.consume_candidates(t.candidates, config),
        summary=B.promotion_summary(refreshed, created, t.bundles),
    )


def refresh_matched_bundles(spark: SparkSession, root: str, config: int = CONFIG,
                            bundle_type: int = BUNDLE_TYPE, increment: int = INCREMENT,
                            as_of: dt.datetime = AS_OF) -> DataFrame:
    """Bundles refreshed by matched candidates with a positive score."""
    return plan_promotion(Tables(spark, root), config, bundle_type, increment, as_of).refreshed


def create_bundles_from_candidates(spark: SparkSession, root: str, config: int = CONFIG,
                                   increment: int = INCREMENT) -> DataFrame:
    """New bundles made from candidates that refreshed nothing."""
    return plan_promotion(Tables(spark, root), config, BUNDLE_TYPE, increment).created


def consume_candidates(spark: SparkSession, root: str, config: int = CONFIG) -> DataFrame:
    """Candidates left once the config's are processed."""
    return B.consume_candidates(Tables(spark, root).candidates, config).select(
        "candidate_id", "config_id")


def promote_candidates(spark: SparkSession, root: str, config: int = CONFIG,
                       bundle_type: int = BUNDLE_TYPE, increment: int = INCREMENT,
                       as_of: dt.datetime = AS_OF) -> DataFrame:
    """Touched bundles of a promotion, refreshed or created."""
    return plan_promotion(Tables(spark, root), config, bundle_type, increment, as_of).summary


def plan_refresh_cycle(t: Tables, config: int = CONFIG, bundle_type: int = BUNDLE_TYPE,
                       increment: int = INCREMENT, as_of: dt.datetime = AS_OF,
                       min_support: int = MIN_SUPPORT,
                       caps: Mapping[int, int] = SIZE_CAPS) -> Promotion:
    """Reconciliation, then promotion on its result."""
    rec = B.reconcile_candidates(t.candidates, t.bundles, t.bundle_items, config,
                                 min_support, caps)
    return plan_promotion(t.with_table("candidates", rec), config, bundle_type, increment, as_of)


def bundle_refresh_cycle(spark: SparkSession, root: str, config: int = CONFIG,
                         bundle_type: int = BUNDLE_TYPE, increment: int = INCREMENT,
                         as_of: dt.datetime = AS_OF) -> DataFrame:
    """The config's bundles after one nightly reconcile-and-promote cycle."""
    p = plan_refresh_cycle(Tables(spark, root), config, bundle_type, increment, as_of)
    mine = p.bundles.filter(F.col("config_id") == config)
    members = B.sorted_members(p.bundle_items.join(mine.select("bundle_id"), "bundle_id",
                                                   "left_semi"))
    out = mine.join(members, "bundle_id", "left")
    return out.select("bundle_id", "bundle_type", "product_count", "purchase_count", "status",
                      "last_action_at",
                      F.coalesce("members", F.array().cast("array<bigint>")).alias("members"))


def run_refresh_cycle(spark: SparkSession, root: str, out_root: str, config: int = CONFIG,
                      bundle_type: int = BUNDLE_TYPE, increment: int = INCREMENT,
                      as_of: dt.datetime = AS_OF) -> bool:
    """Write next candidates, bundles and bundle items to ``out_root``.

    The new tables depend only on the input snapshot and the parameters, so a cycle
    that stopped half-way is simply run again from the start."""
    p = plan_refresh_cycle(Tables(spark, root), config, bundle_type, increment, as_of)
    return write_snapshot(spark, out_root, {
        "candidates": p.candidates, "bundles": p.bundles, "bundle_items": p.bundle_items,
    }, {"job": "bundle_refresh_cycle", "config": config, "source": root})


def run_reconcile(spark: SparkSession, root: str, out_root: str, config: int = CONFIG) -> bool:
    """Write the next candidates table; a failure leaves the inputs untouched because
    nothing is written over them."""
    t = Tables(spark, root)
    rec = B.reconcile_candidates(t.candidates, t.bundles, t.bundle_items, config,
                                 MIN_SUPPORT, SIZE_CAPS)
    return write_snapshot(spark, out_root, {"candidates": rec},
                          {"job": "reconcile", "config": config, "source": root})


def run_promotion(spark: SparkSession, root: str, out_root: str, config: int = CONFIG) -> bool:
    """Write next bundles (fresh ids for new ones), bundle items and candidates."""
    p = plan_promotion(Tables(spark, root), config)
    return write_snapshot(spark, out_root, {
        "candidates": p.candidates, "bundles": p.bundles, "bundle_items": p.bundle_items,
    }, {"job": "promote", "config": config, "source": root})


def clone_bundle_headers(spark: SparkSession, root: str, from_config: int = CONFIG,
                         to_config: int = CLONE_TO_CONFIG) -> DataFrame:
    """Headers of copies of the source config's active bundles."""
    t = Tables(spark, root)
    return B.clone_bundle_headers(t.bundles, t.bundle_items, from_config, to_config)


def remap_bundle_items(spark: SparkSession, root: str, from_config: int = CONFIG,
                       to_feed: int = CLONE_TO_FEED) -> DataFrame:
    """Members of the source config's active bundles translated into another feed."""
    t = Tables(spark, root)
    return B.remap_bundle_items(t.bundles, t.bundle_items, t.products, from_config, to_feed)


def clone_rows(t: Tables, from_config: int, to_config: int,
               to_feed: int) -> tuple[DataFrame, DataFrame]:
    """Headers of the copies, with the bundle each comes from, and their translated members."""
    heads = B.clone_bundle_headers(t.bundles, t.bundle_items, from_config, to_config)
    items = B.remap_bundle_items(t.bundles, t.bundle_items, t.products, from_config, to_feed) \
        .join(heads.select("source_bundle_id", "bundle_id"), "source_bundle_id") \
        .select("bundle_id", "product_key")
    return heads, items


def as_bundles(clones: DataFrame) -> DataFrame:
    """Headers of copies as rows of the bundles table."""
    return clones.select("bundle_id", "config_id", "bundle_type", "product_count",
                         "purchase_count", "status",
                         F.lit(None).cast("timestamp_ntz").alias("last_action_at"))


def clone_bundles(spark: SparkSession, root: str, from_config: int = CONFIG,
                  to_config: int = CLONE_TO_CONFIG, to_feed: int = CLONE_TO_FEED) -> DataFrame:
    """One row per clone with its translated members (possibly none)."""
    heads, items = clone_rows(Tables(spark, root), from_config, to_config, to_feed)
    out = heads.join(B.sorted_members(items), "bundle_id", "left")
    return out.select("source_bundle_id", "bundle_id", "bundle_type", "product_count",
                      "purchase_count",
                      F.coalesce("members", F.array().cast("array<bigint>")).alias("members"))


def run_clone(spark: SparkSession, root: str, out_root: str, from_config: int = CONFIG,
              to_config: int = CLONE_TO_CONFIG, to_feed: int = CLONE_TO_FEED) -> bool:
    """Append clone headers to bundles and their members to bundle items. Each run
    clones again, as the clone operation is defined to."""
    t = Tables(spark, root)
    heads, items = clone_rows(t, from_config, to_config, to_feed)
    heads = as_bundles(heads)
    return write_snapshot(spark, out_root, {
        "bundles": t.bundles.unionByName(heads),
        "bundle_items": t.bundle_items.unionByName(items),
    }, {"job": "clone", "from": from_config, "to": to_config, "feed": to_feed})


def purge_anonymous_requests(spark: SparkSession, root: str, client: int = 1,
                             batch: int | None = 1000) -> DataFrame:
    """The storefront log after one purge of the client's anonymous bundle requests."""
    log = Tables(spark, root).storefront_events
    return M.purge_anonymous_requests(log, client, batch).select(
        "event_id", "client_id", "visitor_id", "event_type")


def run_purge(spark: SparkSession, root: str, out_root: str, client: int = 1,
              batch: int | None = 1000) -> bool:
    """Write the next storefront log after one purge call."""
    log = Tables(spark, root).storefront_events
    return write_snapshot(spark, out_root,
                          {"storefront_events": M.purge_anonymous_requests(log, client, batch)},
                          {"job": "purge", "client": client, "batch": batch})


def seed_color_options(spark: SparkSession, root: str, values=SEED_COLORS) -> DataFrame:
    """The colour lookup after appending the given names."""
    return M.seed_values(Tables(spark, root).color_options, values)


def run_seed_colors(spark: SparkSession, root: str, out_root: str, values=SEED_COLORS) -> bool:
    """Write the next colour lookup; existing rows keep their time, new ones get now."""
    t = Tables(spark, root)
    seeded = M.seed_values(t.color_options, values).filter("is_new").select(
        "color", F.localtimestamp().alias("added_at"))
    return write_snapshot(spark, out_root,
                          {"color_options": t.color_options.unionByName(seeded)},
                          {"job": "seed_colors"})


def plan_repair(t: Tables) -> BundleRepair:
    """Mend the bundle store of ``t`` (nothing is written over it)."""
    return repair(t.bundles, t.bundle_items, t.products, t.bundle_orders, t.candidates, t.bundle_exclusions)


def repair_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Every bundle that remains after the repair, with its members and those folded into it."""
    return plan_repair(Tables(spark, root)).summary
