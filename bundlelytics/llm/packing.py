"""Documents packed into training sequences of a fixed length, as few as possible.

Every text becomes token ids and an end id; only documents longer than a sequence are cut.
What goes together is decided on the histogram of piece lengths, whose size depends on the
sequence length alone: patterns of up to three lengths that fill a sequence exactly get
repeat counts by non-negative least squares, the counts are rounded down, and best-fit
decreasing packs the lengths that remain. Spark then numbers the pieces of each length and
looks up the sequence and offset of each number.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bundlelytics.llm import wordcodes
from bundlelytics.session import materialize

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Pieces of the encoded whole texts: ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length`` and ``ids`` (little-endian unsigned 32-bit).

    ``docs`` may hold any further columns. A null text is empty and gives the end id alone;
    repeated rows give their pieces once each. Of a document longer than ``size`` the first
    piece takes what is left over, so that all others fill a sequence."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, ids, bounds in wordcodes.encoder(tokenizer).encode(batch.column(1)):
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                sizes = np.diff(bounds)
                n = -(-sizes // size)
                doc = np.repeat(np.arange(len(sizes)), n)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
                start = np.maximum(0, sizes[doc] - (n[doc] - piece) * size)
                at = np.append(bounds[doc] + start, len(ids))
                data = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(at * 4), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(np.diff(at)), data.cast(pa.binary())], names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(cut, PIECES)


def filling_patterns(size: int) -> np.ndarray:
    """All ways to fill ``size`` with up to three lengths, largest first, 0 for none."""
    a, b = np.meshgrid(np.arange(1, size + 1), np.arange(size // 2 + 1), indexing="ij")
    c = size - a - b
    keep = (a >= b) & (b >= c) & (c >= 0)
    return np.stack([a[keep], b[keep], c[keep]], axis=1)


def fit_repeats(counts: np.ndarray, patterns: np.ndarray, steps: int = 400) -> np.ndarray:
    """Repeats of each pattern, at least 0, whose lengths come nearest to ``counts`` (by
    length) in the sum of squares. Each step multiplies a repeat by how far the counts of
    its lengths exceed what the patterns use of them, so repeats never turn negative."""
    wanted = counts.astype(float)
    wanted[0] = 0
    repeats = np.zeros(len(patterns))
    useful = np.flatnonzero(np.all((wanted[patterns] > 0) | (patterns == 0), axis=1))
    if len(useful):
        patterns = patterns[useful]
        pull = wanted[patterns].sum(axis=1)
        x = np.full(len(useful), wanted.sum() / (3 * len(useful)))
        for _ in range(steps):
            used = np.bincount(patterns.ravel(), np.repeat(x, 3), len(counts))
            used[0] = 0
            x *= pull / np.maximum(used[patterns].sum(axis=1), 1e-9)
        repeats[useful] = x
    return repeats


def plan_sequences(counts: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with their repeats, which use each length ``counts[length]``
    times exactly and exceed ``size`` in no pattern."""
    left, plan = counts.astype(np.int64).copy(), []
    patterns = filling_patterns(size)
    repeats = fit_repeats(left, patterns)
    for k in np.argsort(-repeats, kind="stable").tolist():
        if repeats[k] < 1:
            break
        lengths = tuple(x for x in patterns[k].tolist() if x)
        n = min(int(repeats[k]), *(int(left[x]) // lengths.count(x) for x in lengths))
        if n:
            plan.append((lengths, n))
            for x in lengths:
                left[x] -= n
    free: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in range(size, 0, -1):
        n = int(left[length])
        while n:
            room = min((r for r, groups in free.items() if r >= length and groups), default=size)
            if not free[room]:  # new sequences of this length alone, the last with what is left
                each = size // length
                full, rest = divmod(n, each)
                for k, repeat in ((each, full), (rest, 1)):
                    if k and repeat:
                        free[size - k * length].append(((length,) * k, repeat))
                break
            lengths, m = free[room].pop()
            k = min(n, m)
            free[room - length].append(((*lengths, length), k))
            if m > k:
                free[room].append((lengths, m - k))
            n -= k
    return plan + [group for groups in free.values() for group in groups]


def pack_pieces(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and
    ``length`` (1 to ``size``), keeping all other columns.

    Offsets in a sequence follow each other without gaps from 0. ``pieces`` is read twice;
    give a stored table if it is costly to make. An empty table stays empty."""
    spark, columns = pieces.sparkSession, pieces.columns
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    salted = pieces.withColumn("_salt", salt)
    groups = materialize(salted.groupBy("length", "_salt").agg(F.count("*").alias("_n")), "length-counts")
    counts = np.zeros(size + 1, np.int64)
    for length, n in groups.groupBy("length").agg(F.sum("_n")).collect():  # a row for each length
        counts[length] = n
    slots, sequence = [], 0
    taken = np.zeros(size + 1, np.int64)
    for lengths, n in plan_sequences(counts, size):
        offset = 0
        for length in lengths:
            slots.append((length, taken[length], sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
    keys = slots[:, 0] << 48 | slots[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "_number"))
            k = np.searchsorted(keys, length.astype(np.int64) << 48 | number, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(slots[k, 2] + number - slots[k, 1]), pa.array(slots[k, 3])],
                names=[*columns, "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inner = F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "piece"))
    numbered = (salted.withColumn("_inner", inner).join(groups, ["length", "_salt"])
                .select(*columns, (F.col("_before") + F.col("_inner") - 1).alias("_number")))
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id bigint, offset bigint"
    return numbered.mapInArrow(place, schema)


def packed_pieces(docs: DataFrame, tokenizer: str | None = None, size: int = 1024) -> DataFrame:
    """Where every piece of ``docs`` goes, with a checksum of its ids in place of them:
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``."""
    pieces = token_pieces(docs, tokenizer or wordcodes.tokenizer_file("byte_bpe_50k.json"), end_id=2, size=size)
    return pack_pieces(materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"), size)


def corpus_packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack ``documents`` into sequences of 1024 tokens."""
    return packed_pieces(spark.read.parquet(f"{root}/documents.parquet"))
