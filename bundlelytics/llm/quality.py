"""Quality rules whose cut-offs come from the corpus itself.

Each document gets a few ratios: how many of its characters are symbols, how many of its
lines and phrases repeat, and how long its words are. What is usual differs by language and
source, so a document is held against the documents of its own group: quantile sketches are
built by every task, merged by Spark, and joined back as limits. Everything here is a
DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlelytics.session import materialize

#: What separates words.
BLANKS = r"[ \t\n\x0B\f\r]+"
#: A ratio is far out when it exceeds the group's median by this much at least, and by
#: :data:`SPREADS` times the distance from the lower quartile to the median. The lower half
#: sets the limit, so a group may hold almost as much junk as text.
RATIOS = {"symbol_ratio": 0.05, "dup_line_ratio": 0.3, "repeat_ratio": 0.3, "word_length": 4.0}
SPREADS = 8
#: Groups with fewer documents than this use the limits of their language, and languages
#: with fewer those of the whole corpus.
LEAST_GROUP = 100


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is named."""
    return F.get(F.transform(F.array(value), use), 0)


def _alike(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items of a sorted array whose key equals that of a neighbour."""
    return F.filter(items, lambda x, i: (key(x) == key(F.get(items, i - 1))) | (key(x) == key(F.get(items, i + 1))))


def _window_numbers(words: Column) -> Column:
    """A sorted number for each window of three words: a short hash, then its place."""
    places = F.when(F.size(words) >= 4, F.sequence(F.lit(0), F.size(words) - 3))
    number = lambda i: F.shiftleft(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)), 30).bitwiseOR(i.cast("bigint"))
    return F.sort_array(F.transform(F.coalesce(places, F.array().cast("array<int>")), number))


def _repeated_words(words: Column, numbers: Column) -> Column:
    """How many words lie in a window of three that the text holds twice or more. Numbers
    sort fast; only windows whose short hash is not alone are then compared in full."""
    place = lambda x: x.bitwiseAND(F.lit((1 << 30) - 1)).cast("int")
    text = lambda p: F.concat_ws(" ", F.get(words, p), F.get(words, p + 1), F.get(words, p + 2))
    near = F.transform(_alike(numbers, lambda x: F.shiftright(x, 30)),
                       lambda x: F.struct(text(place(x)).alias("text"), place(x).alias("at")))
    covered = lambda found: F.flatten(F.transform(_alike(found, lambda x: x["text"]),
                                                  lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
    return F.size(F.array_distinct(_with(F.sort_array(near), covered)))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` of every whole text, all ``bigint``; a null text has no words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))
    measured = docs.withColumn("_words", F.array_remove(F.split(text, BLANKS), ""))
    measured = measured.withColumn("_numbers", _window_numbers(F.col("_words")))
    columns = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_dup_lines": _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeated_words(F.col("_words"), F.col("_numbers")),
    }
    return measured.withColumns({k: v.cast("bigint") for k, v in columns.items()}).drop("_words", "_numbers")


def group_limits(measured: DataFrame) -> DataFrame:
    """The limit of each ratio by ``lang`` and ``source``, from documents with the columns
    of :func:`judge`."""
    good = measured.filter(~F.col("base_failed"))
    sketches = materialize(good.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(r).alias(r) for r in RATIOS)), "quality-sketches")
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(r).alias(r) for r in RATIOS)]

    def limits(level: DataFrame, name: str) -> DataFrame:
        quantile = lambda r, q: F.kll_sketch_get_quantile_double(r, F.lit(q))
        limit = lambda r, least: quantile(r, 0.5) + F.greatest(F.lit(least), SPREADS * (quantile(r, 0.5) - quantile(r, 0.25)))
        keys = [c for c in ("lang", "source") if c in level.columns]
        found = F.struct(*(limit(r, least).alias(r) for r, least in RATIOS.items()))
        return level.select(*keys, F.when(F.col("n") >= LEAST_GROUP, found).alias(name) if keys else found.alias(name))

    by_lang = limits(sketches.groupBy("lang").agg(*merged), "_lang")
    overall = limits(sketches.agg(*merged).filter("n > 0"), "_all")
    found = limits(sketches, "_group").join(by_lang, "lang").join(F.broadcast(overall))  # one row
    return found.select("lang", "source", F.coalesce("_group", "_lang", "_all").alias("_limit"))


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with :func:`text_measures`, ``lang``
    and ``source``.

    A document fails the base rules with under 50 words, or when over half of its words lie
    in repeated phrases. Else it is kept unless a ratio exceeds its group's limit. A null
    ``lang`` or ``source`` counts as an empty one. Rows are neither lost nor doubled."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    measured = measured.withColumns({
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "symbol_ratio": F.col("n_symbols") / chars,
        "dup_line_ratio": 10 * F.col("n_dup_lines") / words,
        "repeat_ratio": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
        "lang": F.coalesce("lang", F.lit("")), "source": F.coalesce("source", F.lit("")),
    })
    measured = materialize(measured, "quality-measures")
    far = [F.coalesce(F.col(r) > F.col(f"_limit.{r}"), F.lit(False)) for r in RATIOS]
    judged = measured.join(group_limits(measured), ["lang", "source"], "left")
    for r in far[1:]:
        far[0] = far[0] | r
    return judged.withColumn("kept", ~F.col("base_failed") & ~far[0]).drop("_limit")


def keep_good_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                        source_col: str = "source") -> DataFrame:
    """The documents that pass :func:`judge`, with their own columns unchanged."""
    rows = docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                       F.col(source_col).alias("source"))
    return judge(text_measures(rows).drop("text")).filter("kept").select("_row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang", "source")
    return judge(text_measures(docs).drop("text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
