"""How far the sources of a language differ in their choice of words.

Terms are counted in one pass over the texts. A term's price in a source is its smoothed
frequency there, in billionths, and two sources are as far apart as the sum of the
differences of all their prices.

That sum is taken from joint tables: for two sources, how many terms stand at each pair of
count levels. With an indicator column for every (source, level), the product of these
columns with their transpose holds the joint tables of all sources at once. Terms and
sources are dealt into blocks, so that a product has a bounded size, and the tables are
priced block by block. All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bundlelytics.llm import textarrays as ta
from bundlelytics.session import materialize

#: Frequencies are stated in parts of this.
UNIT = 1_000_000_000
#: Added to every count, so that a term which a source lacks has a price as well.
SMOOTHING = 5
#: Terms and sources in a block of a product.
BLOCK = 32
#: Blocks of prices that a task compares, about.
SLABS = 200
#: Counts that a task gathers before it hands them on.
GATHERED = 500_000
#: The result of :func:`source_divergence`, for DuckDB.
SOURCE_DIVERGENCE_SQL = (resources.files(__package__) / "source_divergence.sql").read_text(encoding="utf-8")


def _text_terms(column: pa.Array, groups: np.ndarray) -> Iterator[pa.Table]:
    """The terms of texts by the ``groups`` that the texts belong to: ``group``, ``term``, how
    often it occurs (``n``) and in how many texts (``docs``). Terms are runs of letters and
    of all characters beyond ASCII, with A-Z in lower case."""
    for first, end in ta.runs(column):
        data, bounds = ta.text_bytes(column.slice(first, end - first))
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        starts, ends, text = ta.word_spans(data, bounds, (data >= 128) | (data >= 97) & (data <= 122))
        if not len(starts):
            continue
        distinct, example, word = ta.distinct(ta.span_hashes(data, starts, ends).view(np.int64))
        own = np.repeat(np.arange(end - first), np.diff(text))
        cells = np.sort(own * len(distinct) + word)
        cuts = np.flatnonzero(np.diff(cells, prepend=-1))
        times, cells = np.diff(cuts, append=len(cells)), cells[cuts]
        kinds, _, place = ta.distinct(groups[first + cells // len(distinct)] * len(distinct) + cells % len(distinct))
        at = example[kinds % len(distinct)]
        sizes = ends[at] - starts[at]
        terms = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)),
                                                 pa.py_buffer(ta.gather(data, starts[at], sizes)))
        yield pa.table({"group": kinds // len(distinct), "term": terms,
                        "n": np.bincount(place, times).astype(np.int64), "docs": np.bincount(place)})


def _summed(counts: pa.Table) -> pa.Table:
    keys = [c for c in counts.column_names if c not in ("n", "docs")]
    table = counts.group_by(keys, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return table.select([*keys, "n_sum", "docs_sum"]).rename_columns([*keys, "n", "docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` and ``docs`` for documents of ``lang``, ``source``
    and ``text``, none of which may be null; one or more rows for each term of a source."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        for batch in batches:
            keys = pa.table({"lang": batch.column(0), "source": batch.column(1), "row": np.arange(batch.num_rows)})
            groups = keys.group_by(["lang", "source"], use_threads=False).aggregate([("row", "list")])
            group = np.empty(batch.num_rows, np.int64)
            rows = groups["row_list"].combine_chunks()
            group[rows.flatten().to_numpy()] = np.repeat(np.arange(len(groups)), np.diff(rows.offsets.to_numpy()))
            for terms in _text_terms(batch.column(2), group):
                named = [groups[c].take(terms["group"]) for c in ("lang", "source")]
                held.append(pa.table([*named, terms["term"].cast(pa.string()), terms["n"], terms["docs"]], names=["lang", "source", "term", "n", "docs"]))
                if sum(map(len, held)) > GATHERED:
                    yield from _summed(pa.concat_tables(held)).to_batches(50_000)
                    held.clear()
        if held:
            yield from _summed(pa.concat_tables(held)).to_batches(50_000)

    return docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")


def kept_terms(counts: DataFrame, least_docs: int) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` and the term's number in the language, ``lang_n``,
    for the terms that at least ``least_docs`` documents of a language hold.

    Rows come sorted by a hash of language and term, so a task adds up one term after the
    other and holds only a few at a time."""

    def total(table: pa.Table) -> list[pa.RecordBatch]:
        table = _summed(table)
        terms = table.group_by(["lang", "term"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
        terms = terms.filter(pc.field("docs_sum") >= least_docs).select(["lang", "term", "n_sum"])
        return table.join(terms, ["lang", "term"], join_type="inner", use_threads=False).select(["lang", "source", "term", "n", "n_sum"]).rename_columns(
            ["lang", "source", "term", "n", "lang_n"]).to_batches()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            if sum(map(len, held)) > 100_000:
                table = pa.concat_tables(held)
                last = int(np.searchsorted(table["key"].to_numpy(), table["key"][-1].as_py()))
                yield from total(table.slice(0, last))
                held = [_summed(table.slice(last))]
        if held:
            yield from total(pa.concat_tables(held))

    keyed = counts.select(F.xxhash64("lang", "term").alias("key"), "lang", "source", "term", "n", "docs")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(add_up, "lang string, source string, term string, n bigint, lang_n bigint")


def _price(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed frequency of a term that occurs ``n`` times among ``total``."""
    part = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", part, (total + SMOOTHING * terms).cast("decimal(20,0)"))


def _indicators(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For terms by sources: a column for every source and level, with a one for each term at
    that level; the columns' prices; and the first column of each source."""
    source = np.repeat(np.arange(prices.shape[1]), len(prices))
    flat = prices.T.ravel()
    order = np.lexsort((flat, source))
    new = np.ones(len(flat), bool)
    new[1:] = (np.diff(flat[order]) != 0) | (np.diff(source[order]) != 0)
    level = np.cumsum(new) - 1
    ones = np.zeros((len(prices), level[-1] + 1), np.float32)
    ones[order % len(prices), level] = 1
    return ones, flat[order][new], np.searchsorted(source[order][new], np.arange(prices.shape[1]))


def joint_differences(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The summed price differences of each source of ``left`` to each of ``right``; both are
    prices of the same terms (rows) in their sources (columns)."""
    (ones, prices, first), (others, other_prices, other_first) = _indicators(left), _indicators(right)
    joint = (ones.T @ others).astype(np.int64)  # counts of at most BLOCK terms are exact
    joint *= np.abs(prices[:, None] - other_prices)
    return np.add.reduceat(np.add.reduceat(joint, first, axis=0), other_first, axis=1)


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang``, the places of two sources in it and their difference over one block of terms."""

    def prices(row: pa.RecordBatch, side: str) -> np.ndarray:
        absent, slot, at, price = (row[side + c][0].values for c in ("absent", "slot", "at", "price"))
        out = np.tile(absent.to_numpy(), (row["terms"][0].as_py(), 1))
        if slot is not None:
            out[slot.to_numpy(), at.to_numpy()] = price.to_numpy()
        return out

    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            value = joint_differences(prices(row, ""), prices(row, "other_"))
            a, b = np.indices(value.shape)
            yield pa.RecordBatch.from_arrays([pa.array([row["lang"][0].as_py()] * value.size), pa.array((a + row["block"][0].as_py()).ravel()),
                                              pa.array((b + row["other_block"][0].as_py()).ravel()), pa.array(value.ravel())],
                                             names=["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50, text_col: str = "text", lang_col: str = "lang",
                      source_col: str = "source") -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of each
    language in ``docs``.

    Part ``pair`` lists all other sources of the language by their difference in the prices
    of all terms that at least ``least_docs`` of its documents hold. Part ``term`` lists up to
    ``top_terms`` terms that the source has and prices above its language, by the excess.
    Ties go to the smaller item. A null text, language or source counts as an empty one;
    rows that repeat each count; a source without terms is compared by its smoothed prices,
    and all differences are 0 in a language that keeps no term. Further columns of ``docs``
    don't matter."""
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(k) for c, k in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    cells = materialize(kept_terms(term_counts(docs), least_docs), "kept-terms")
    terms = cells.select("lang", "term", "lang_n").distinct()
    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    by_block = Window.partitionBy("lang", "term_block").orderBy("term")
    kept = terms.join(langs, "lang").withColumn("term_block", F.pmod(F.xxhash64("term"), F.ceil(F.col("n_terms") / BLOCK)))
    kept = materialize(kept.withColumn("slot", F.row_number().over(by_block) - 1), "term-blocks")
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = sources.na.fill(0, ["total", "n_terms"]).withColumn("place", place)
    sources = materialize(sources.withColumn("absent", F.when(F.col("n_terms") > 0, _price(F.lit(0), F.col("total"), F.col("n_terms")))), "sources")

    priced = cells.drop("lang_n").join(kept, ["lang", "term"]).join(sources.select("lang", "source", "place", "total"), ["lang", "source"])
    priced = materialize(priced.withColumn("price", _price(F.col("n"), F.col("total"), F.col("n_terms"))), "priced-terms")
    excess = F.col("price") - _price(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    terms = priced.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess.alias("value")).filter("value > 0")

    at = F.col("place") % BLOCK
    block = F.col("place") - at
    columns = sources.filter("n_terms > 0").groupBy("lang", block.alias("block")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("place", "absent"))), lambda s: s["absent"]).alias("absent"))
    sizes = kept.groupBy("lang", "term_block").agg(F.count("*").alias("terms"))
    listed = F.collect_list(F.struct("slot", at.alias("at"), "price")).alias("cells")
    filled = priced.groupBy("lang", "term_block", block.alias("block")).agg(listed).select("lang", "term_block", "block", "cells.slot", "cells.at", "cells.price")
    slabs = materialize(sizes.join(columns, "lang").join(filled, ["lang", "term_block", "block"], "left"), "price-blocks")
    other = slabs.select("lang", "term_block", *(F.col(c).alias(f"other_{c}") for c in ("block", "absent", "slot", "at", "price")))
    tiles = slabs.join(other, ["lang", "term_block"]).filter("block <= other_block")
    tiles = tiles.repartition(slabs.count() // SLABS + 1, "lang", "term_block", "other_block")
    found = tiles.mapInArrow(_differences, "lang string, a bigint, b bigint, value bigint").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = found.filter("a < b").select("lang", "a", "b", "value").union(found.filter("a < b").select("lang", "b", "a", "value"))
    one = sources.select("lang", "source", F.col("place").alias("a"))
    two = sources.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    pairs = one.join(two, "lang").filter("a <> b").join(both, ["lang", "a", "b"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("bigint").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).filter(F.col("rank") <= top_terms))


def corpus_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """The sources of ``documents`` compared within each language."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
