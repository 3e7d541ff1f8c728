"""Byte-level BPE of whole texts, from a file of ranked tokens.

Workers cut texts into words and list every distinct word once, in a row of its own, before the
texts that hold it. The ranked merges run over the bytes of many new words at a time. Spark joins
the bytes of the found tokens again, and last, each text is put together from its words as the
rows stream by. Nothing is shuffled, and no row holds more than one text or word. A worker keeps
the words it has listed for the texts that follow, up to a fixed number.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlelytics.llm import textarrays as ta
from bundlelytics.llm import wordcodes

#: Words that a worker keeps.
KEPT_WORDS = 400_000
#: Longer words, in bytes, are merged one by one, in a time that hardly grows faster than they do.
LONG_WORD = 200
#: Bytes of words that are merged together.
MERGED_BYTES = 1 << 18
#: Bits of a token id in the entries of :class:`Merges`.
ID_BITS = 18
NO_UNION = 1 << 62
ROWS = "tokens array<int>, id bigint, places binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base-64 token and a rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Merges:
    """The ranked merges of a vocabulary: lowest rank and leftmost first.

    Which tokens unite to a third is found without a search: the entry of the pair
    ``(left, right)`` stands at the place of ``left`` plus ``right``, and holds ``left`` and, in
    its lower bits, the rank of the union, which is also its id. Free entries hold -1."""

    def __init__(self, ranks: dict[bytes, int]):
        unions: dict[int, list[tuple[int, int]]] = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    unions.setdefault(left, []).append((right, rank))
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.width = max(ranks.values()) + 1  # as an id: the edge before a word
        self.entries = np.full(8 * sum(map(len, unions.values())) + 2 * self.width, -1)
        self.places = np.zeros(self.width + 1, np.int64)
        rng = np.random.default_rng(1)
        for left in sorted(unions, key=lambda x: -len(unions[x])):
            right, rank = np.array(unions[left]).T
            place = 0
            while (self.entries[place + right] >= 0).any():
                place = int(rng.integers(len(self.entries) - self.width))
            self.places[left] = place
            self.entries[place + right] = (left << ID_BITS) + rank

    def _steps(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """For each pair, the rank of its union and below it the place; right is -1 after a word."""
        entry = self.entries[self.places[left] + right]
        return np.where((entry >> ID_BITS == left) & (right >= 0), (entry & (1 << ID_BITS) - 1) << 32 | at, NO_UNION)

    def _merge_long(self, word: bytes) -> list[int]:
        """The ids of one word, with the next merge on top of a heap."""
        ids = [*self.single[np.frombuffer(word, np.uint8)].tolist(), -1]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        rank = lambda i, k: int(self._steps(np.int64(ids[i]), np.int64(ids[k]), np.int64(i)))
        steps = self._steps(np.array(ids[:-1]), np.array(ids[1:]), np.arange(len(word)))
        heap = [(step, ids[i], ids[i + 1]) for i, step in enumerate(steps.tolist()) if step < NO_UNION]
        heapq.heapify(heap)
        while heap:
            step, left, right = heapq.heappop(heap)
            i = step & 0xFFFFFFFF
            k = after[i]
            if ids[i] != left or ids[k] != right:
                continue  # one of the two has been merged since
            ids[i], ids[k], after[i] = step >> 32, -2, after[k]
            before[after[i]] = i
            for one in (before[i], i):
                if one >= 0 and (new := rank(one, after[one])) < NO_UNION:
                    heapq.heappush(heap, (new, ids[one], ids[after[one]]))
        return [i for i in ids if i >= 0]

    def _merge_many(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words, one after the other, and how many each has. A column holds a word;
        each pass makes one merge in all of them."""
        sizes = np.array([len(w) for w in words])
        n, top = len(words), int(sizes.max())
        ids = np.full((n, top + 2), -1)
        ids[:, 0] = self.width
        ids[:, 1:-1][np.arange(top) < sizes[:, None]] = self.single[np.frombuffer(b"".join(words), np.uint8)]
        ids = np.ascontiguousarray(ids.T)
        place = np.repeat(np.arange(top + 2)[:, None], n, axis=1)
        after, before = place + 1, place - 1
        steps = np.full((top + 2, n), NO_UNION)
        steps[1:-1] = np.where(ids[1:-1] >= 0, self._steps(ids[1:-1], ids[2:], place[1:-1]), NO_UNION)
        while True:
            least = steps.min(axis=0)
            c = np.flatnonzero(least < NO_UNION)
            if not len(c):
                break
            i, new = least[c] & 0xFFFFFFFF, least[c] >> 32
            k, h = after[i, c], before[i, c]
            following = after[k, c]
            ids[i, c], ids[k, c], steps[k, c] = new, -2, NO_UNION
            after[i, c], before[following, c] = following, i
            steps[i, c] = self._steps(new, ids[following, c], i)
            steps[h, c] = self._steps(ids[h, c], new, h)
        kept = ids[1:].T
        return kept[kept >= 0], (kept >= 0).sum(axis=1)

    def encode(self, words: list[bytes]) -> pa.ListArray:
        """The token ids of each word."""
        tokens = np.array([self.ranks.get(w, -1) for w in words], np.int64)
        sizes = np.array([len(w) for w in words], np.int64)
        whole, rest = np.flatnonzero(tokens >= 0), np.flatnonzero((tokens < 0) & (sizes <= LONG_WORD))
        found = [(whole, tokens[whole], np.ones(len(whole), np.int64))]
        for i in np.flatnonzero((tokens < 0) & (sizes > LONG_WORD)).tolist():
            ids = np.array(self._merge_long(words[i]), np.int64)
            found.append((np.array([i]), ids, np.array([len(ids)])))
        rest = rest[np.argsort(sizes[rest])]
        while len(rest):
            n = max(1, MERGED_BYTES // int(sizes[rest[-1]]))
            part, rest = rest[-n:], rest[:-n]
            found.append((part, *self._merge_many([words[i] for i in part.tolist()])))
        numbers, ids, counts = map(np.concatenate, zip(*found))
        order, starts = np.argsort(numbers), np.cumsum(counts) - counts
        ids = ta.gather(ids, starts[order], counts[order]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts[order])), pa.int32()), pa.array(ids))


def token_bytes(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for."""
    pieces = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token.hex()
    table = F.from_json(F.lit(json.dumps(pieces)), "array<string>")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))


def _listed(merges: Merges) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from texts to rows of two kinds: the ``tokens`` of each new word, and each text
    with its ``id`` and the numbers of its words as 32-bit ``places``. Numbers begin anew after a
    row that has nothing at all."""
    kinds = pa.schema([("tokens", pa.list_(pa.int32())), ("id", pa.int64()), ("places", pa.binary())])

    def rows(**columns: pa.Array) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in kinds], schema=kinds)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, at = np.zeros(0, np.int64), np.zeros(0, np.int32)  # hashes in order, and the words' numbers
        for batch in batches:
            for first, end in ta.runs(batch.column(1)):
                points, bounds = ta.code_points(batch.column(1).slice(first, end - first))
                starts = wordcodes.piece_starts(points, bounds)
                ends = np.append(starts[1:], len(points)).astype(np.int64)
                found, example, word = ta.distinct(ta.span_hashes(points, starts, ends).view(np.int64))
                new = np.ones(len(found), bool)
                if len(known):
                    new = known[np.minimum(np.searchsorted(known, found), len(known) - 1)] != found
                if len(known) and len(known) + new.sum() > KEPT_WORDS:
                    known, at, new = known[:0], at[:0], np.ones(len(found), bool)
                    yield rows(tokens=pa.nulls(1, pa.list_(pa.int32())))
                text = points.tobytes().decode("utf-32-le")
                words = [text[s:e].encode() for s, e in zip(starts[example[new]].tolist(), ends[example[new]].tolist())]
                tokens = merges.encode(words)
                for k in range(0, len(words), 10_000):
                    yield rows(tokens=tokens.slice(k, 10_000))
                at = np.concatenate((at, len(known) + np.arange(len(words), dtype=np.int32)))
                known = np.concatenate((known, found[new]))
                order = np.argsort(known)
                known, at = known[order], at[order]
                places = at[np.searchsorted(known, found)][word]
                cuts = np.searchsorted(starts, bounds).tolist()
                yield rows(id=batch.column(0).slice(first, end - first), places=pa.array([places[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()))

    return listed


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts put together from the ids and bytes of their words."""
    counts, ids, pieces = np.zeros(0, np.int64), np.zeros(0, object), np.zeros(0, object)
    for batch in batches:
        tokens, decoded, places = (batch.column(c) for c in ("tokens", "decoded", "places"))
        kind = np.where(tokens.is_valid(), 0, np.where(places.is_valid(), 1, 2))
        cuts = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), len(kind)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if kind[a] == 2:
                counts, ids, pieces = counts[:0], ids[:0], pieces[:0]
            elif kind[a] == 0:
                more = tokens.slice(a, b - a)
                counts = np.concatenate((counts, pc.list_value_length(more).to_numpy()))
                ids = np.concatenate((ids, pc.binary_join(more.cast(pa.list_(pa.string())), ",").to_numpy(zero_copy_only=False)))
                pieces = np.concatenate((pieces, np.array([*decoded.slice(a, b - a).to_pylist(), b""], object)[:-1]))
            else:
                found = []
                for k in range(a, b):
                    own = np.frombuffer(places[k].as_buffer(), np.int32)
                    found.append((int(counts[own].sum()), hashlib.sha256(",".join(ids[own].tolist()).encode()).hexdigest(),
                                  hashlib.sha256(b"".join(pieces[own].tolist())).hexdigest()))
                n, one, two = zip(*found)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(a, b - a), pa.array(n, pa.int64()), pa.array(one), pa.array(two)],
                                                 names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encoded_words(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every whole text of ``docs`` and, before it, the words it is made of.

    A row of a word has its ``tokens`` (ids) and ``decoded`` bytes. A row of a text has its ``id``
    and ``places``: for each of its words, as 32-bit numbers, the place among the word rows since
    the last row in which all is null, or since the first. The rows of a partition belong together
    in this order. A null text is empty and has no words. Repeated ids keep a text each. Further
    columns of ``docs`` are left out."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(_listed(Merges(ranks)), ROWS)
    return rows.withColumn("decoded", F.when(F.col("tokens").isNotNull(), token_bytes(F.col("tokens"), ranks)))


def corpus_byte_pairs(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every whole text of ``documents`` and decode it again: per document the number
    of ids, a digest of the ids joined by commas, and one of the decoded bytes."""
    ranks = read_ranks(ranks_path or wordcodes.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    rows = encoded_words(spark.read.parquet(f"{root}/documents.parquet"), ranks)
    return rows.mapInArrow(_digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
