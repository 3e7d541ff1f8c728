"""Near-duplicate documents by the overlap of their word shingles, found with an LSH forest.

Each of :data:`TREES` trees is an order of all documents by :data:`DEPTH` minimum hashes of their
shingles, so that similar documents stand close together in most orders. A document is first
compared with the neighbour that shares the longest prefixes with it, which joins groups of
copies as stars. Documents that share :data:`LEAST_DEPTH` hashes of a tree form a region; regions
of more than :data:`CROWDED` documents are divided by further hashes, each as deep as it needs.
What is still apart in a region is then compared completely, each document with each: first by
minimum hashes, which gives families of documents that may be similar, then within a family on
the full sets. Large regions and families are dealt into tiles of bounded size, so that they
spread over tasks, and a tile gives a tree of links rather than its pairs.

Two documents with a similarity of 0.8 miss each other in all trees with a chance of 0.2 % if all
their regions are as deep as can be, and of less than one in a million if none is divided.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlelytics.llm import textarrays as ta
from bundlelytics.llm.components import connected_components
from bundlelytics.session import materialize

TREES, DEPTH, LEAST_DEPTH = 21, 6, 3
#: Regions of more documents are divided by their next hash.
CROWDED = 1500
#: A document is first compared with a neighbour that at least this many trees propose.
LEAST_TREES = 2
#: Similar documents agree in at least this many of the trees' 126 hashes: with a similarity
#: of 0.8, fewer do in about one pair of thirty thousand.
LEAST_EQUAL = 82
#: Bits of the filter that keeps most unwanted texts out of a shuffle; 64 of them make a row.
FILTER_BITS = 1 << 24
#: Documents, and shingles of full sets, in one part of a large group, about. A tile holds two
#: parts at most.
PART, PART_SHINGLES = 1500, 1_000_000

_rng = np.random.default_rng(20240229)
_FACTORS = _rng.integers(0, 1 << 63, TREES * DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _rng.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles of ``words`` words, A-Z in
    lower case. A text with fewer words is one shingle; one without words has none."""
    for first, end in ta.runs(column):
        data, bounds = ta.text_bytes(column.slice(first, end - first))
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        starts, ends, text = ta.word_spans(data, bounds)
        word = ta.span_hashes(data, starts, ends)
        window = np.zeros(max(0, len(word) - words + 1), np.uint64)
        for k in range(words):
            window += word[k:k + len(window)] * _PLACES[k]
        window = ta.mix(window)
        for a, b in zip(text[:-1].tolist(), text[1:].tolist()):
            if b - a >= words:
                yield np.unique(window[a:b - words + 1])
            else:
                short = (word[a:b] * _PLACES[:b - a]).sum(dtype=np.uint64, keepdims=True)[:b - a]
                yield ta.mix(short + np.uint64(b - a))


def minimum_hashes(shingles: np.ndarray) -> np.ndarray:
    """For each hash function the last 16 bits of its smallest value over a set."""
    out = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for k in range(0, len(shingles), 2048):
        np.minimum(out, (shingles[k:k + 2048, None] * _FACTORS).min(axis=0), out=out)
    return out.astype(np.uint16)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """``id``, ``n_shingles``, two sums that tell sets apart, and the minimum hashes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), s.sum(dtype=np.uint64), ta.mix(s + np.uint64(1)).sum(dtype=np.uint64), minimum_hashes(s).tobytes() if len(s) else None)
                    for s in shingle_sets(batch.column(1), words)]
            n, one, two, hashes = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (one, two)), pa.array(hashes, pa.binary())],
                names=["id", "n_shingles", "one", "two", "hashes"])

    return docs.mapInArrow(sign, "id bigint, n_shingles bigint, one bigint, two bigint, hashes binary")


def _sketches(classes: DataFrame) -> DataFrame:
    """``id``, ``n_shingles`` and a ``sketch`` with the last byte of each minimum hash."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = pa.array([h[::2] for h in batch.column(2).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], short], names=["id", "n_shingles", "sketch"])

    return classes.select("id", "n_shingles", "hashes").mapInArrow(shorten, "id bigint, n_shingles bigint, sketch binary")


def _trees(classes: DataFrame) -> DataFrame:
    """A row for each document and tree: ``top`` holds the tree and its first three hashes,
    ``rest`` the other three."""

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, TREES, 2, 3).astype(np.int64)
            path = hashes[..., 0] << 32 | hashes[..., 1] << 16 | hashes[..., 2]
            path[:, :, 0] |= np.arange(TREES) << 48
            ids = np.repeat(batch.column(0).to_numpy(), TREES)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, path[:, :, 0].ravel(), path[:, :, 1].ravel())], names=["id", "top", "rest"])

    return classes.select("id", "hashes").mapInArrow(lay, "id bigint, top bigint, rest bigint")


def longest_prefixes(ids: np.ndarray, top: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each document of a sorted order the most hashes that it shares with another one, 0 if
    they are fewer than :data:`LEAST_DEPTH`, and the smallest id of those that share as many."""
    both = top[1:] == top[:-1]
    share = np.where(both, LEAST_DEPTH, 0)
    for bits in (32, 16, 0):
        both = both & (rest[1:] >> bits == rest[:-1] >> bits)
        share += both
    depth, near = np.maximum(np.append(share, 0), np.append(0, share)), ids.copy()
    for d in range(LEAST_DEPTH, DEPTH + 1):
        starts = np.append(0, np.flatnonzero(share < d) + 1)
        least = np.repeat(np.minimum.reduceat(ids, starts), np.diff(np.append(starts, len(ids))))
        near = np.where(depth == d, least, near)
    return depth, near


def _neighbours(trees: DataFrame) -> DataFrame:
    """The trees' rows in sorted order, each with its ``near`` neighbour and the ``depth`` of their
    common prefix. Rows without one are left out, but for the ends of a batch, whose neighbours
    may be in another."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                depth, near = longest_prefixes(*(c.to_numpy() for c in batch.columns))
                keep = depth > 0
                keep[[0, -1]] = True
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near), pa.array(depth)], names=["id", "top", "rest", "near", "depth"]).filter(pa.array(keep))

    return trees.sort("top", "rest", "id").mapInArrow(walk, "id bigint, top bigint, rest bigint, near bigint, depth bigint")


def _regions(orders: DataFrame) -> DataFrame:
    """``id`` and ``region`` of each row: the documents with its first :data:`LEAST_DEPTH` hashes in
    common, or with as many more as it takes to have no more than :data:`CROWDED` of them."""
    at = {d: F.xxhash64(F.lit(d), "top", F.shiftright("rest", 16 * (DEPTH - d))) for d in range(LEAST_DEPTH, DEPTH)}
    sizes = orders.select(F.explode(F.array(*at.values())).alias("region")).groupBy("region").agg(F.count("*").alias("size"))
    crowded = materialize(sizes.filter(F.col("size") > CROWDED).select("region"), "crowded")
    region = F.xxhash64(F.lit(DEPTH), "top", "rest")
    for d in reversed(at):
        orders = orders.withColumn(f"at{d}", at[d]).join(crowded.select(F.col("region").alias(f"in{d}")), F.col(f"at{d}") == F.col(f"in{d}"), "left")
        region = F.when(F.col(f"in{d}").isNull(), F.col(f"at{d}")).otherwise(region)
    return orders.select("id", region.alias("region"))


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``wanted``. A filter of fixed size, with a bit for the hash
    of each wanted id, drops most others before the texts are shuffled."""
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    word = F.floor(F.col("slot") / 64).alias("word")
    bits = wanted.withColumn("slot", slot).select(word, bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    likely = docs.withColumn("slot", slot).select("*", word).join(F.broadcast(bits), "word").filter(F.col("bits").bitwiseAND(bit) != 0)
    return likely.select(*docs.columns).join(wanted, "id", "left_semi")


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["id", "shingles"])

    return docs.mapInArrow(sets, "id bigint, shingles binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets share at least ``percent`` of their union."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate((x, y))
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_set", "b_set")
            .mapInArrow(confirm, "a bigint, b bigint"))


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of each tile; the first one tells tiles apart, and their rows follow each other."""
    rest = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if rest is not None:
            columns = [np.concatenate(x) for x in zip(rest, columns)]
        cuts = [0, *(np.flatnonzero(np.diff(columns[0])) + 1).tolist()]
        for a, b in pairwise(cuts):
            yield [c[a:b] for c in columns]
        rest = [c[cuts[-1]:] for c in columns]
    if rest is not None:
        yield rest


def may_be_similar(part: np.ndarray, component: np.ndarray, n: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Which documents of a tile are of different components and similar size, with sketches
    that mostly agree. In a tile of two parts, only documents of different parts are compared."""
    left, right = np.flatnonzero(part == part.min()), np.flatnonzero(part == part.max())
    x, y = np.ascontiguousarray(sketch[left].T), np.ascontiguousarray(sketch[right].T)
    near = (component[left, None] != component[right]) & (10 * np.minimum(n[left, None], n[right]) >= 8 * np.maximum(n[left, None], n[right]))
    step = max(1, (1 << 21) // (len(x) * len(right)))
    for k in range(0, len(left), step):
        near[k:k + step] &= (x[:, k:k + step, None] == y[:, None]).sum(axis=0, dtype=np.uint8) >= LEAST_EQUAL
    out = np.zeros((len(n), len(n)), bool)
    out[np.ix_(left, right)] = near
    return out | out.T


def are_similar(pairs: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Those of the ``pairs``, a symmetric matrix, whose sets share at least ``percent`` of their union."""
    n = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes, own, out = np.split(codes, np.cumsum(n)[:-1]), np.zeros(len(values), np.int64), np.zeros_like(pairs)
    for k, row in enumerate(pairs):
        others = np.flatnonzero(row[:k])
        if len(others):
            own[codes[k]] = 1
            sums = np.concatenate(([0], np.cumsum(own[np.concatenate([codes[j] for j in others])])))
            own[codes[k]] = 0
            common = np.diff(sums[np.concatenate(([0], np.cumsum(n[others])))])
            out[k, others] = 100 * common >= percent * (n[k] + n[others] - common)
    return out | out.T


def _roots(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the first row that it is tied to through links."""
    root = np.full(len(links), -1)
    for k in range(len(links)):
        new = np.array([k] if root[k] < 0 else [], np.int64)
        while len(new):
            root[new] = k
            new = np.flatnonzero(links[new].any(axis=0) & (root < 0))
    return root


def _ties(rows: DataFrame, percent: int | None = None) -> DataFrame:
    """Edges ``a``, ``b`` that tie together the documents of different components which may be
    similar in each ``place``, or with ``percent`` those whose full sets, ``shingles``, are.

    Each place is dealt into ``parts``, and every two parts meet in a tile of their own."""

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part, node, component, n, sketch, *shingles in _tiles(batches):
            if len(node) < 2 or (component == component[0]).all():
                continue
            links = may_be_similar(part, component, n, np.frombuffer(b"".join(sketch), np.uint8).reshape(len(node), -1))
            at = np.flatnonzero(links.any(axis=1))
            links = links[np.ix_(at, at)]
            if len(at) and percent is not None:
                links = are_similar(links, [np.frombuffer(s, np.uint64) for s in shingles[0][at]], percent)
            root = _roots(links)
            tied = root != np.arange(len(at))
            yield pa.RecordBatch.from_arrays([pa.array(node[at[root[tied]]]), pa.array(node[at[tied]])], names=["a", "b"])

    rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), "parts")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    tile = F.xxhash64("place", F.least("part", "other"), F.greatest("part", "other"))
    rows = rows.select(tile.alias("tile"), "part", "id", "component", "n_shingles", "sketch", *["shingles"] * (percent is not None))
    return rows.repartition("tile").sortWithinPartitions("tile").mapInArrow(tie, "a bigint, b bigint")


def _apart(rows: DataFrame) -> DataFrame:
    """The rows of regions with several components, each with its ``place`` and the ``parts`` of that."""
    found = rows.groupBy("region").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("size"))
    mixed = materialize(found.filter("x <> y").select("region", F.ceil(F.col("size") / PART).alias("parts")), "mixed")
    return rows.join(mixed, "region").withColumnRenamed("region", "place")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked if their sets of ``words``-word shingles share at least ``percent``
    of their union (80 or more); the component is the smallest id reachable through links,
    and the document with that id is kept. A null, empty or blank text has no shingles and
    is linked with nothing, nor is a row without id. Rows that repeat an id belong to one
    document. ``docs`` may hold any further columns."""
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(_signatures(docs, words), "signatures")
    same = ["n_shingles", "one", "two"]
    classes = materialize(signed.filter("n_shingles > 0 and id is not null").groupBy(*same)
                          .agg(F.min("id").alias("id"), F.max("hashes").alias("hashes")), "equal-sets")

    orders = materialize(_neighbours(_trees(classes)), "orders")
    votes = orders.filter("id <> near").groupBy("id", "near").agg(F.count("*").alias("n"), F.sum("depth").alias("depth")).filter(F.col("n") >= LEAST_TREES)
    stars = votes.groupBy("id").agg(F.max_by("near", F.struct("depth", -F.col("near"))).alias("a")).select("a", F.col("id").alias("b"))
    wanted = materialize(orders.select("id").distinct(), "wanted")
    sets = materialize(_full_sets(_texts_of(docs, wanted), words).dropDuplicates(["id"]), "shingles")
    links = materialize(_confirmed(stars, sets, percent), "near-links")

    sketches = materialize(_sketches(classes.join(wanted, "id", "left_semi")), "sketches")
    joined = _regions(orders).join(connected_components(links).withColumnRenamed("node", "id"), "id", "left")
    joined = materialize(joined.withColumn("component", F.coalesce("component", "id")), "regions")
    maybe = _ties(_apart(joined).join(sketches, "id"))
    families = connected_components(materialize(maybe, "maybe-near")).select(F.col("node").alias("id"), F.col("component").alias("place"))
    members = materialize(families.join(joined.select("id", "component").distinct(), "id").join(sketches, "id"), "families")
    parts = F.greatest(F.ceil(F.count("*") / PART), F.ceil(F.sum("n_shingles") / PART_SHINGLES))
    large = materialize(members.groupBy("place").agg(parts.alias("parts")).filter("parts > 1"), "large-families")
    members = members.join(large, "place", "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("bigint")))
    links = links.union(materialize(_ties(members.join(sets, "id"), percent), "near-links"))

    components = connected_components(links).withColumnRenamed("node", "id")
    named = classes.drop("hashes").join(components, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    found = signed.drop("hashes").join(named, same, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without documents that are not kept by :func:`near_duplicates`, all columns
    unchanged. Rows that repeat an id stay or go together."""
    gone = near_duplicates(docs, id_col=id_col, text_col=text_col).filter("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, F.col(id_col) == F.col("_gone"), "left_anti")


def corpus_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), words=4)
