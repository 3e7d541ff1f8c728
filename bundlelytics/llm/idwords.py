"""Token ids packed into 64-bit words, and corpus files made of them.

The coding is Simple-8b: the top four bits of a word select how many ids of which width
fill its other sixty bits. An id wider than that is an escape: its word holds a place in a
list of full-width values. Ids are packed in blocks of :data:`BLOCK`; a block starts on a
word of its own and its place is stored, so a reader decodes all blocks at once, or one.

Corpus files are Parquet, one row a document in ascending ``doc_id`` order: ``shard`` (the
file's place in the order), ``offset`` (ids of the shard's documents before it),
``n_tokens``, ``words``, ``blocks`` (first word of each block, 32-bit) and ``escapes``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlelytics.llm import wordcodes
from bundlelytics.session import scratch_path

BLOCK = 256
#: By selector: how many values a word holds, and the bits of each.
LAYOUT = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15),
          (3, 20), (2, 30), (1, 60))
ESCAPE = 15
FILE_SCHEMA = ("shard int, doc_id bigint, offset bigint, n_tokens bigint, words binary, blocks binary, "
               "escapes binary")


def _widest(widths: np.ndarray, count: int) -> np.ndarray:
    """The largest of each ``count`` neighbours, from each place on."""
    out, reach = widths.copy(), 1
    while reach < count:
        step = min(reach, count - reach)
        out[:-step] = np.maximum(out[:-step], out[step:])
        reach += step
    return out


def block_bounds(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First id of every block, and the first block of each document (and one more)."""
    sizes = np.diff(bounds)
    n = -(-sizes // BLOCK)
    before = np.concatenate(([0], np.cumsum(n)))
    inner = np.arange(before[-1]) - np.repeat(before[:-1], n)
    return np.repeat(bounds[:-1], n) + inner * BLOCK, before


def pack(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of ids whose blocks begin at ``starts``, the first word of each block (and one
    more), and the escaped values."""
    ids = ids.astype(np.uint64)
    if not len(ids):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.uint64)
    ends = np.append(starts[1:], len(ids))
    widths = np.searchsorted(np.uint64(1) << np.arange(60, dtype=np.uint64), ids, side="right").astype(np.uint8)
    widths[ids >> np.uint64(60) > 0] = 64
    choice = np.full(len(ids), ESCAPE, np.uint8)
    for selector in range(len(LAYOUT) - 1, -1, -1):
        count, width = LAYOUT[selector]
        choice[_widest(widths, count) <= width] = selector
    counts = np.array([c for c, _ in LAYOUT] + [0, 1])
    at, block, place = [], np.arange(len(starts)), starts.copy()
    while len(block):
        at.append(place)
        place = place + counts[choice[place]]
        more = place < ends[block]
        block, place = block[more], place[more]
    at = np.sort(np.concatenate(at))
    end = ends[np.searchsorted(starts, at, side="right") - 1]
    words, escapes = np.zeros(len(at), np.uint64), np.zeros(0, np.uint64)
    for selector, (count, width) in enumerate(LAYOUT):
        here = np.flatnonzero(choice[at] == selector)
        place = at[here, None] + np.arange(count)
        values = np.where(place < end[here, None], ids[np.minimum(place, len(ids) - 1)], np.uint64(0))
        packed = np.bitwise_or.reduce(values << (np.arange(count) * width).astype(np.uint64), axis=1)
        words[here] = packed | np.uint64(selector << 60)
    here = np.flatnonzero(choice[at] == ESCAPE)
    escapes = ids[at[here]]
    words[here] = np.arange(len(here), dtype=np.uint64) | np.uint64(ESCAPE << 60)
    return words, np.append(np.searchsorted(at, starts), len(at)), escapes


def unpack(words: np.ndarray, blocks: np.ndarray, n: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids of blocks that begin at the words ``blocks`` and hold ``n`` ids each."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([c for c, _ in LAYOUT] + [0, 1])[selectors]
    before = np.cumsum(counts) - counts
    first = np.cumsum(n) - n
    block = np.searchsorted(blocks, np.arange(len(words)), side="right") - 1
    at = first[block] + before - before[blocks][block]
    end = (first + n)[block]
    ids = np.zeros(int(n.sum()), np.uint64)
    for selector, (count, width) in enumerate(LAYOUT):
        here = np.flatnonzero(selectors == selector)
        place = at[here, None] + np.arange(count)
        values = words[here, None] >> (np.arange(count) * width).astype(np.uint64) & np.uint64((1 << width) - 1)
        inside = place < end[here, None]
        ids[place[inside]] = values[inside]
    here = np.flatnonzero(selectors == ESCAPE)
    ids[at[here]] = escapes[(words[here] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return ids


def _slices(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column with one value for each pair of neighbouring bounds."""
    offsets = pa.py_buffer((bounds * data.itemsize).astype(np.int64))
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]).cast(pa.binary())


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every whole text, end each document with ``end_id`` and write corpus files.

    ``docs`` may hold any further columns. A null text is empty, so its document is the end
    id alone; null ids come first; repeated ids keep one row each. An empty table gives
    files without rows."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, end, ids, bounds in wordcodes.encoder(tokenizer).encode(batch.column(1)):
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                starts, block = block_bounds(bounds)
                words, at, escapes = pack(ids, starts)
                sizes = np.diff(bounds)
                word = at[block]
                escaped = np.concatenate(([0], np.cumsum(words >> np.uint64(60) == ESCAPE)))[word]
                owner = np.repeat(np.arange(len(sizes)), np.diff(word))
                raised = words >> np.uint64(60) == ESCAPE
                words[raised] -= escaped[owner[raised]].astype(np.uint64)
                inner = (at[:-1] - np.repeat(word[:-1], np.diff(block))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(sizes), shard, np.int32)), batch.column(0).slice(first, end - first),
                    pa.array(offset + np.cumsum(sizes) - sizes), pa.array(sizes), _slices(words, word),
                    _slices(inner, block), _slices(escapes, escaped)],
                    names=["shard", "doc_id", "offset", "n_tokens", "words", "blocks", "escapes"])
                offset += int(sizes.sum())

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of corpus files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(3).to_numpy()
            for first, end in wordcodes.ta.runs(batch.column(4)):
                n = sizes[first:end]
                words, blocks, escapes = (np.frombuffer(b"".join(batch.column(k).slice(first, end - first).to_pylist()), t)
                                          for k, t in ((4, np.uint64), (5, np.int32), (6, np.uint64)))
                bounds = np.concatenate(([0], np.cumsum(n)))
                starts, block = block_bounds(bounds)
                per_doc = [np.asarray(pc.binary_length(batch.column(k).slice(first, end - first)), np.int64) // 8
                           for k in (4, 6)]
                word, escape = (np.cumsum(x) - x for x in per_doc)
                words = words.copy()
                owner = np.repeat(np.arange(len(n)), per_doc[0])
                raised = words >> np.uint64(60) == ESCAPE
                words[raised] += escape[owner[raised]].astype(np.uint64)
                ids = unpack(words, blocks + np.repeat(word, np.diff(block)), np.diff(np.append(starts, bounds[-1])), escapes)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(first, end - first) for k in range(4)), _slices(ids.astype("<u4"), bounds)],
                    names=["shard", "doc_id", "offset", "n_tokens", "ids"])

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("size")).collect()  # a row for each file
    base, bases = 0, []
    for shard, size in sorted(map(tuple, shards)):
        bases.append((shard, base))
        base += size
    docs = files.mapInArrow(decode, "shard int, doc_id bigint, offset bigint, n_tokens bigint, ids binary")
    return (docs.join(F.broadcast(spark.createDataFrame(bases, "shard int, base bigint")), "shard")
            .select("doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids"))


def corpus_token_index(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of ``documents`` and list every document as they hold it:
    ``doc_id``, ``start``, ``n_tokens`` with the end id 0, ``ids_crc32``."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), path,
                      tokenizer or wordcodes.tokenizer_file("byte_bpe_50k.json"), end_id=0)
    docs = read_token_files(spark, path)
    return docs.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
