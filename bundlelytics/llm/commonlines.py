"""Lines that many documents share, such as menus and licence notes, removed everywhere.

Every document is cut into lines, and each line is known by two hashes of its normalised
text. Spark counts in how many documents a hash occurs; lines over the threshold go from all
documents, and what stays is put together by position. Between the steps only hashes and
positions move, never the lines themselves.
"""

from __future__ import annotations

from importlib import resources
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlelytics.session import materialize

BLANKS = " \t\n\x0b\f\r"
#: The result of :func:`corpus_common_lines`, for DuckDB.
COMMON_LINES_SQL = (resources.files(__package__) / "common_lines.sql").read_text(encoding="utf-8")


def line_key(line: Column) -> Column:
    """A line without white space at its ends, A-Z in lower case."""
    return F.translate(F.trim(line, F.lit(BLANKS)), ascii_uppercase, ascii_lowercase)


def document_lines(docs: DataFrame) -> DataFrame:
    """``id``, ``version``, ``place``, ``hash`` and ``other_hash`` of every line with text in
    documents of ``id`` and ``text``. The version tells texts with the same id apart."""
    lines = docs.select("id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    key = line_key(F.col("line"))
    return lines.filter(F.trim("line", F.lit(BLANKS)) != "").select(
        "id", "version", "place", F.xxhash64(key).alias("hash"), F.xxhash64(F.lit("other"), key).alias("other_hash"))


def drop_common_lines(docs: DataFrame, least_docs: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that at least ``least_docs`` documents share.

    Lines count as equal whatever the white space at their ends and the case of A-Z; those
    without text always stay. A line that a document repeats counts once for it, and so does
    a document that is repeated with its id and text. Two columns are added, or replaced if
    they exist: ``n_lines`` before the removal and ``n_dropped``. A null text has one empty
    line and stays null; all other columns stay as they are."""
    lines = materialize(document_lines(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))), "lines")
    hashes = ["hash", "other_hash"]
    common = lines.groupBy(*hashes).agg(F.count_distinct(F.struct("id", "version")).alias("n")).filter(F.col("n") >= least_docs)
    gone = lines.join(materialize(common.select(*hashes), "common-lines"), hashes, "left_semi")
    gone = gone.groupBy("id", "version").agg(F.collect_list("place").alias("places"))

    others = [c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    rows = docs.select(F.struct(*(f"`{c}`" for c in others)).alias("row"), F.col(id_col).alias("_id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("_version"))
    rows = rows.join(gone, F.col("_id").eqNullSafe(F.col("id")) & (F.col("_version") == F.col("version")), "left")
    rows = rows.withColumn("parts", F.split("text", "\n"))
    n_lines = F.coalesce(F.size("parts"), F.lit(1))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), n_lines - 1), "places"), lambda k: F.get("parts", k))
    text = F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    added = {text_col: text, "n_lines": n_lines.cast("bigint"), "n_dropped": F.coalesce(F.size("places"), F.lit(0)).cast("bigint")}
    return rows.select("row.*", *(v.alias(k) for k, v in added.items())).select(*(f"`{c}`" for c in dict.fromkeys([*docs.columns, *added])))


def corpus_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``documents``: its lines, how many of them ten documents or more
    share, and a digest of the text that is left."""
    docs = drop_common_lines(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
