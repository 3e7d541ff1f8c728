"""Near-duplicate vectors by cosine, found through rotated binary codes.

A random rotation turns each unit vector into the signs of its coordinates. The code is
stored with a correction factor, its inner product with the vector it stands for, which
makes the inner product of a code with another vector an unbiased estimate of the cosine.
The estimate's error bound decides which pairs are computed exactly, in double precision.

Vectors are brought together by tables of further sign bits: similar vectors agree in all
bits of at least one table with a chance of :data:`FOUND`. Equal vectors are handled once.
Crowded buckets are cut into tiles, so no task holds more than two tiles of one bucket, and
each pair is counted in the first table that it shares, so no pairs are written.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlelytics.llm.components import connected_components
from bundlelytics.session import materialize

FOUND = 0.99999
#: Vectors of one bucket that are compared with each other in one step.
TILE = 1500
#: Rows handed to a worker at once, about: many small tiles, or a large one.
GROUP = 3000
#: Standard errors by which an estimate may fall short of the wanted cosine.
CONFIDENCE = 6.0


@functools.cache
def rotations(dimension: int, rows: int) -> np.ndarray:
    """At least ``rows`` directions, each full set of them a random rotation."""
    rng = np.random.default_rng(dimension)
    blocks = [np.linalg.qr(rng.standard_normal((dimension, dimension)))[0] for _ in range(-(-rows // dimension))]
    return np.concatenate(blocks).astype(np.float32)


def table_plan(n: int, cosine: float) -> tuple[int, int]:
    """Bits of a table so that buckets of unlike vectors hold about 64, and the number of
    tables that finds a pair at ``cosine`` with a chance of :data:`FOUND`."""
    agree = 1 - math.acos(cosine) / math.pi
    bits = min(24, max(4, round(math.log2(max(n, 1) / 64))))
    return bits, math.ceil(math.log(1 - FOUND) / math.log(1 - agree**bits))


def _coded(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """Add the binary code, its correction factor and the vector's bucket in each table."""

    def code(batches):
        for batch in batches:
            codes, factors, buckets = [], [], []
            for value in batch.column(1):
                x = np.frombuffer(value.as_buffer(), np.float64)
                x = (x / np.linalg.norm(x)).astype(np.float32)
                turned = rotations(len(x), (tables * bits // len(x) + 2) * len(x)) @ x
                codes.append(np.packbits(turned[:len(x)] > 0).tobytes())
                factors.append(float(np.abs(turned[:len(x)]).sum() / math.sqrt(len(x))))
                signs = (turned[len(x):len(x) + tables * bits] > 0).reshape(tables, bits)
                buckets.append((signs @ (1 << np.arange(bits))).astype(np.int32))
            flat = pa.array(np.concatenate(buckets) if buckets else [], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(codes, pa.binary()), pa.array(factors, pa.float32()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1) * tables, pa.int32()), flat)],
                names=["id", "vector", "copies", "code", "factor", "buckets"])

    return vectors.select("id", "vector", "copies").mapInArrow(
        code, "id bigint, vector binary, copies bigint, code binary, factor float, buckets array<int>")


def tile_links(vectors: np.ndarray, codes: np.ndarray, factors: np.ndarray, cosine: float) -> np.ndarray:
    """Which rows of a tile have at least ``cosine`` with each other, none with itself."""
    dimension = vectors.shape[1]
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    turned = (vectors / norms[:, None]).astype(np.float32) @ rotations(dimension, dimension).T
    signs = np.unpackbits(codes, axis=1, count=dimension).astype(np.float32) * 2 - 1
    estimate = signs @ turned.T / (math.sqrt(dimension) * factors[:, None])
    spread = np.sqrt((1 - factors**2).clip(0) / factors**2 * (1 - cosine**2) / max(1, dimension - 1))
    maybe = estimate >= cosine - CONFIDENCE * spread[:, None] - 1e-4
    maybe &= maybe.T
    np.fill_diagonal(maybe, False)
    links = np.zeros_like(maybe)
    rows = np.flatnonzero(maybe.any(axis=1))
    if len(rows):
        exact = vectors[rows] @ vectors[rows].T / (norms[rows, None] * norms[rows])
        links[np.ix_(rows, rows)] = (exact >= cosine) & maybe[np.ix_(rows, rows)]
    return links


def _dealt(coded: DataFrame) -> DataFrame:
    """The vectors of each bucket, repeated for every ``tile`` that they are compared in, with
    tiles dealt into tasks of about :data:`GROUP` rows."""
    spread = coded.select("*", F.posexplode("buckets").alias("table", "bucket")).withColumn("size", F.octet_length("vector"))
    place = ["table", "bucket", "size"]
    crowds = materialize(spread.groupBy(*place).agg(F.ceil(F.count("*") / TILE).cast("int").alias("chunks"), F.count("*").alias("n")).filter("n > 1"), "crowds")
    n = crowds.agg(F.sum(F.col("n") * F.col("chunks"))).first()[0] or 0
    chunk = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    rows = spread.join(crowds.drop("n"), place).withColumn("chunk", chunk).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    tile = F.xxhash64(*place, F.least("chunk", "other"), F.greatest("chunk", "other"))
    rows = rows.select("id", "copies", "vector", "code", "factor", "buckets", "table", "chunk", tile.alias("tile"))
    return rows.withColumn("task", F.pmod("tile", F.lit(n // GROUP + 1)))


def _linked(coded: DataFrame, tables: int, cosine: float) -> DataFrame:
    """For each tile ``id``, the copies of other vectors it links with (``links``) and the
    smallest id tied to it there (``root``)."""

    def compare(group: pa.Table) -> pa.Table:
        tile = group.column("tile").to_numpy()
        order = np.argsort(tile, kind="stable")
        group, tile = group.take(pa.array(order)).combine_chunks(), tile[order]
        ids, sums, roots = [], [], []
        cuts = np.flatnonzero(np.diff(tile)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(tile)]):
            if b - a < 2:
                continue
            part = group.slice(a, b - a)
            node, copies, factor, chunk = (part.column(c).to_numpy() for c in ("id", "copies", "factor", "chunk"))
            vector = np.frombuffer(b"".join(part.column("vector").to_pylist()), np.float64).reshape(len(node), -1)
            code = np.frombuffer(b"".join(part.column("code").to_pylist()), np.uint8).reshape(len(node), -1)
            links = tile_links(vector, code, factor.astype(np.float64), cosine)
            if chunk.min() != chunk.max():  # rows of one chunk meet in a tile of their own
                links &= chunk[:, None] != chunk
            rows = np.flatnonzero(links.any(axis=1))
            links = links[np.ix_(rows, rows)]
            if len(rows):
                bucket = part.column("buckets").combine_chunks().flatten().to_numpy().reshape(len(node), tables)[rows]
                for k in range(int(part.column("table")[0].as_py())):
                    links &= bucket[:, k, None] != bucket[:, k]
            root = node[rows]
            while True:
                least = np.minimum(root, np.where(links, root, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
                if (least == root).all():
                    break
                root = least
            ids.append(node[rows])
            sums.append(links @ copies[rows])
            roots.append(root)
        columns = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (ids, sums, roots)]
        return pa.table([pa.array(x, pa.int64()) for x in columns], names=["id", "links", "root"])

    return _dealt(coded).groupBy("task").applyInArrow(compare, "id bigint, links bigint, root bigint")


def vector_duplicates(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Two vectors of equal length are linked if their cosine in double precision is at least
    ``cosine``; the component is the smallest id reachable through links, and the vector
    with that id is kept. A vector that is null, empty, zero or holds a null or non-finite
    component is linked with nothing, nor is a row without id. Rows that repeat an id and a
    vector count as copies. ``vectors`` may hold any further columns."""

    def read(batches):
        for batch in batches:
            found = []
            for value in batch.column(1):
                x = np.zeros(0) if value.values is None else value.values.to_numpy(zero_copy_only=False).astype(np.float64)
                found.append(x.tobytes() if np.isfinite(x).all() and x.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["id", "vector"])

    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = materialize(rows.mapInArrow(read, "id bigint, vector binary"), "vectors")
    classes = materialize(rows.filter("id is not null and vector is not null").groupBy("vector")
                          .agg(F.min("id").alias("id"), F.count("*").alias("copies")), "equal-vectors")
    n = classes.count()
    bits, tables = table_plan(n, cosine)
    linked = materialize(_linked(materialize(_coded(classes, bits, tables), "codes"), tables, cosine), "vector-links")
    sums = linked.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(linked.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    named = (classes.join(sums, "id", "left").join(components, "id", "left")
             .select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    found = rows.join(named, "vector", "left").withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")))
    links = F.when(F.col("id").isNotNull(), F.col("n_links"))
    return found.select(F.col("id").alias("vec_id"), F.coalesce(links, F.lit(0)).cast("bigint").alias("n_links"), "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def corpus_vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of ``embeddings``."""
    return vector_duplicates(spark.read.parquet(f"{root}/embeddings.parquet"))
