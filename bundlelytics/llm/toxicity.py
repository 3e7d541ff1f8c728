"""Toxicity of whole texts by a small recurrent network.

A text is read in overlapping windows of words. Each word enters as evidence from the
labelled sample: how much more often the word itself, and the characters it begins with,
stand in toxic texts than in others. A bidirectional gated recurrent network reads a window,
attention pools its states, and a text scores as high as its worst window. The network is
trained with numpy in one task, on a sample of bounded size; Spark scores all texts.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from bundlelytics.llm import textarrays as ta

WINDOW, STRIDE, STATES = 32, 16, 8
#: Labelled texts to learn from, and the longest that are taken (bytes): both bound what the
#: training task holds.
SAMPLE, SAMPLE_BYTES = 3000, 12_000
#: Lengths in bytes of the word beginnings that count as evidence, and the table's size.
BEGINNINGS, TABLE = (3, 4, 5, 6, 7, 8), 1 << 17
#: A text at or above this score is toxic.
LIMIT = 0.3


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of every word (letters and digits, A-Z in lower case), the hashes of its
    beginnings as places in a table, and the first word of each text."""
    data, bounds = ta.text_bytes(column)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = (data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57))
    starts, ends, text = ta.word_spans(data, bounds, inside)
    places = [ta.span_hashes(data, starts, np.minimum(starts + k, ends)) % np.uint64(TABLE) for k in BEGINNINGS]
    return ta.span_hashes(data, starts, ends), np.stack([p.astype(np.int32) for p in places], axis=1), text


def _evidence(toxic: np.ndarray, other: np.ndarray, share: float) -> np.ndarray:
    """Log odds that a text is toxic given a feature, against ``share``; near 0 if rare."""
    return np.log((toxic + 4 * share) / (other + 4 * (1 - share)) * (1 - share) / share)


class Evidence:
    """What words and beginnings say about a text, learned from labelled texts."""

    def __init__(self, word: np.ndarray, places: np.ndarray, text: np.ndarray, toxic: np.ndarray, chosen: np.ndarray):
        owner = np.repeat(np.arange(len(toxic)), np.diff(text))
        keep = chosen[owner]
        word, places, owner = word[keep], places[keep], owner[keep]
        share = float(np.clip(toxic[chosen].mean(), 0.001, 0.999))
        self.known, at = np.unique(word, return_inverse=True)
        counts = self._texts(at, owner, toxic, len(self.known))
        common = counts.sum(axis=0) >= 3
        self.known = self.known[common]
        self.word = _evidence(counts[0][common], counts[1][common], share).astype(np.float32)
        self.place = np.zeros((len(BEGINNINGS), TABLE), np.float32)
        for k in range(len(BEGINNINGS)):
            self.place[k] = _evidence(*self._texts(places[:, k], owner, toxic, TABLE), share)

    @staticmethod
    def _texts(feature: np.ndarray, owner: np.ndarray, toxic: np.ndarray, n: int) -> np.ndarray:
        """In how many toxic and how many other texts each feature stands."""
        pairs = np.unique(feature.astype(np.int64) * len(toxic) + owner)
        feature, toxic = pairs // len(toxic), toxic[pairs % len(toxic)]
        return np.stack([np.bincount(feature, toxic, n), np.bincount(feature, 1 - toxic, n)])

    def __call__(self, word: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The inputs of words: own evidence, that of each beginning, and a constant."""
        out = np.ones((len(word), len(BEGINNINGS) + 2), np.float32)
        at = np.minimum(np.searchsorted(self.known, word), max(0, len(self.known) - 1))
        out[:, 0] = np.where(self.known[at] == word, self.word[at], 0) if len(self.known) else 0
        for k in range(len(BEGINNINGS)):
            out[:, k + 1] = self.place[k][places[:, k]]
        return out


def windows(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping windows of texts: first word, words, and the text each belongs to. A
    text with words has one at least, and every word is in one."""
    n = np.diff(text)
    count = np.where(n > 0, 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE)), 0)
    owner = np.repeat(np.arange(len(n)), count)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    first = text[:-1][owner] + step * STRIDE
    return first, np.minimum(WINDOW, text[1:][owner] - first), owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Bidirectional gated recurrent units with attention pooling and one output."""

    def __init__(self, inputs: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.weights = {"in": draw(2, inputs, 3 * STATES), "state": draw(2, STATES, 3 * STATES),
                        "look": np.zeros(2 * STATES, np.float32), "out": draw(2 * STATES, 1)[:, 0], "bias": np.zeros(1, np.float32)}

    def run(self, gates: np.ndarray, first: np.ndarray, size: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Logits of windows; ``gates[d, w]`` is the input of word ``w`` to direction ``d``."""
        w, n = self.weights, len(first)
        states = np.zeros((WINDOW, n, 2 * STATES), np.float32)
        for d in (0, 1):
            h = np.zeros((n, STATES), np.float32)
            for t in range(WINDOW) if d == 0 else range(WINDOW - 1, -1, -1):
                live = (t < size)[:, None]
                x = gates[d, np.minimum(first + t, gates.shape[1] - 1)]
                u = h @ w["state"][d]
                zr = _sigmoid(x[:, :2 * STATES] + u[:, :2 * STATES])
                z, r = zr[:, :STATES], zr[:, STATES:]
                new = np.tanh(x[:, 2 * STATES:] + r * u[:, 2 * STATES:])
                if trace is not None:
                    trace.append((d, t, live, h, u[:, 2 * STATES:], z, r, new))
                h = np.where(live, new + z * (h - new), h)
                states[t, :, d * STATES:(d + 1) * STATES] = h
        look = np.where(np.arange(WINDOW)[:, None] < size, states @ w["look"], -1e9)
        look = np.exp(look - look.max(axis=0))
        look /= look.sum(axis=0)
        pooled = (look[:, :, None] * states).sum(axis=0)
        if trace is not None:
            trace.append((states, look, pooled))
        return pooled @ w["out"] + w["bias"][0]

    def gradients(self, inputs: np.ndarray, first: np.ndarray, size: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss over windows, by back-propagation through time."""
        w, trace = self.weights, []
        inputs = inputs[np.minimum(first[:, None] + np.arange(WINDOW), len(inputs) - 1)].reshape(-1, inputs.shape[1])
        first = np.arange(len(first)) * WINDOW
        logits = self.run(np.stack([inputs @ w["in"][d] for d in (0, 1)]), first, size, trace)
        slope = ((_sigmoid(logits) - toxic) / len(toxic)).astype(np.float32)
        states, look, pooled = trace.pop()
        out = {k: np.zeros_like(v) for k, v in w.items()}
        out["bias"][0], out["out"] = slope.sum(), slope @ pooled
        to_pool = slope[:, None] * w["out"]
        gain = (states * to_pool).sum(axis=2)
        to_look = look * (gain - (look * gain).sum(axis=0))
        out["look"] = np.einsum("tn,tnk->k", to_look, states)
        to_state = look[:, :, None] * to_pool + to_look[:, :, None] * w["look"]
        back = np.zeros((2, len(first), STATES), np.float32)
        for d, t, live, h, u, z, r, new in reversed(trace):
            g = back[d] + to_state[t, :, d * STATES:(d + 1) * STATES]
            through = np.where(live, g, 0)
            to_new = through * (1 - z) * (1 - new * new)
            to_z, to_r = through * (h - new) * z * (1 - z), to_new * u * r * (1 - r)
            side = np.concatenate([to_z, to_r, to_new * r], axis=1)
            out["state"][d] += h.T @ side
            x = inputs[np.minimum(first + t, len(inputs) - 1)]
            out["in"][d] += x.T @ np.concatenate([to_z, to_r, to_new], axis=1)
            back[d] = np.where(live, through * z + side @ w["state"][d].T, g)
        return out


class ToxicityModel:
    """Evidence and network, fitted to texts and their labels (1 toxic, 0 not).

    The network learns from one half of the texts with evidence from the other half, so that
    it meets evidence as new texts give it; afterwards all texts give evidence. Labels hold
    for whole texts, so in each round a text stands for its window that scores highest, of
    those with the most evidence."""

    def __init__(self, texts: list[str | None], toxic: list[int], rounds: int = 3, steps: int = 70):
        labels = np.array(toxic, np.float64)
        self.usable = len(labels) > 0 and 0 < labels.mean() < 1
        if not self.usable:
            return
        word, places, text = _words(pa.array(texts, pa.string()))
        everything = np.ones(len(labels), bool)
        self.network = Network(len(BEGINNINGS) + 2)
        half = np.random.default_rng(5).random(len(labels)) < 0.5
        owner = np.repeat(half, np.diff(text))
        inputs = np.where(owner[:, None], Evidence(word, places, text, labels, ~half)(word, places),
                          Evidence(word, places, text, labels, half)(word, places))
        first, size, doc = windows(text)
        sums = np.concatenate(([0], np.cumsum(np.maximum(0, inputs[:, :-1].sum(axis=1)), dtype=np.float64)))
        worth = sums[first + size] - sums[first]
        order = np.lexsort((-worth, doc))
        rank = np.arange(len(doc)) - np.searchsorted(doc, doc)
        first, size, doc, worth = (x[order][rank < 6] for x in (first, size, doc, worth))
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.network.weights.items()}
        rng, step = np.random.default_rng(11), 0
        for _ in range(rounds):
            order = np.lexsort((worth, doc))
            top = order[np.append(np.diff(doc[order]) > 0, True)]
            for _ in range(steps):
                step += 1
                batch = rng.choice(top, min(256, len(top)), replace=False)
                slopes = self.network.gradients(inputs, first[batch], size[batch], labels[doc[batch]])
                for k, g in slopes.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    self.network.weights[k] *= 0.999
                    self.network.weights[k] -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            worth = self._logits(inputs, first, size)
        self.evidence = Evidence(word, places, text, labels, everything)

    def _logits(self, inputs: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        gates = np.stack([inputs @ self.network.weights["in"][d] for d in (0, 1)])
        parts = [self.network.run(gates, first[k:k + 2048], size[k:k + 2048]) for k in range(0, len(first), 2048)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def score(self, column: pa.Array) -> np.ndarray:
        """Scores from 0 to 1 of whole texts: that of the worst window; 0 without words."""
        out = np.zeros(len(column))
        for a, b in ta.runs(column) if self.usable else ():
            word, places, text = _words(column.slice(a, b - a))
            first, size, doc = windows(text)
            if len(first):
                np.maximum.at(out, a + doc, _sigmoid(self._logits(self.evidence(word, places), first, size).astype(np.float64)))
        return out


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: one in four, by a hash of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from up to :data:`SAMPLE` labelled texts that are not held out, chosen by a hash
    of ``doc_id``. Rows without a label are left out, a repeated id counts once."""
    usable = labels.filter(~is_held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    sample = (docs.filter(F.coalesce(F.octet_length("text"), F.lit(0)) <= SAMPLE_BYTES).select("doc_id", "text")
              .join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "_toxic"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r for batch in batches for r in zip(*batch.to_pydict().values())), key=lambda r: r[0])[:SAMPLE]
        model = ToxicityModel([r[1] for r in rows], [r[2] for r in rows])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    found = sample.repartition(1).mapInArrow(fit, "model binary").first()
    return pickle.loads(found["model"]) if found else ToxicityModel([], [])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the score of every whole text as ``score_col``; a null text scores 0."""
    columns = docs.columns
    place = columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(batch.column(place)))], names=[*columns, score_col])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(score_col, DoubleType())]))


def drop_toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score under :data:`LIMIT`, with their own columns unchanged."""
    score = "_toxicity"
    return score_toxicity(docs, fit_toxicity(docs, labels), score_col=score).filter(F.col(score) < LIMIT).drop(score)


def corpus_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score ``documents`` with a model learned from ``labels`` that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= LIMIT).cast("int").alias("predicted"))
