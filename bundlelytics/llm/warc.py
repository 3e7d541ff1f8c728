"""Web archives that store each payload once.

Record headers are grouped by payload digest: the first record of a payload is written as a
response, every later one as a revisit that refers to it. Archives are written with fresh
headers by Spark's own text writer, whose line separator is the end of a record, so that
they can go to any storage Spark writes to; a file is one gzip stream. When read back,
revisits are joined to the responses they refer to.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bundlelytics.session import materialize, scratch_path

RECORD_END = "\r\n\r\n"
#: Payload bytes of an archive file, about.
FILE_BYTES = 64 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, record_type string, page_id bigint, url string, payload_digest string, "
           "refers_to_record string, payload binary")


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as archives state it: eight digits for each forty bits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def find_revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``digest``, ``page_id`` and ``first_page`` for record headers with these and ``bytes``, each
    once: the smallest ``page_id`` (null last) with the same payload. Payloads that occur once
    or have under ``least_bytes`` are left out."""
    pages = headers.filter(F.col("bytes") >= least_bytes)
    first = pages.groupBy("digest").agg(F.min(F.struct(F.col("page_id").isNull(), "page_id"))["page_id"].alias("first_page"), F.count("*").alias("n"))
    return pages.select("digest", "page_id").distinct().join(first.filter("n > 1").drop("n"), "digest")


def _record_id(archive: str, digest: Column, page_id: Column, copy: Column) -> Column:
    """A record's name: that of the archive, its payload, page, and number among equal ones."""
    name = F.concat_ws(" ", F.lit(archive), digest, F.coalesce(page_id.cast("string"), F.lit("-")), copy.cast("string"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.md5(name), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _one_line(value: Column) -> Column:
    """A header value without characters that would end its line."""
    return F.regexp_replace(value, r"[\x00-\x1F\x7F]", "%20")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> None:
    """Write a record for every row of ``pages``, each payload of at least ``least_bytes``
    once. A null payload is empty; repeated rows give revisits; a null url or id leaves out
    its header. ``pages`` may hold further columns. Records are known by their payload and
    page, so it doesn't matter how rows are dealt to tasks when ``pages`` is read again."""
    spark = pages.sparkSession
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    pages = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    pages = pages.withColumn("digest", payload_digest(F.col("payload")))
    headers = materialize(pages.select("page_id", "digest", F.octet_length("payload").alias("bytes")), "record-headers")
    total = headers.agg(F.sum("bytes")).first()[0] or 0
    key = F.concat_ws(" ", "digest", "page_id")
    repeated = find_revisits(headers, least_bytes).select(key.alias("key"), "first_page", F.lit(True).alias("repeated"))
    # Equal payloads of one page are numbered where they meet; the first of the first page is the response.
    records = pages.select(key.alias("key"), "page_id", "url", "payload").repartition(-(-total // FILE_BYTES) + 1, "key")
    records = records.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("url"))).join(repeated, "key", "left")
    records = records.withColumn("digest", F.substring_index("key", " ", 1))
    revisit = F.coalesce(F.col("repeated") & ~(F.col("page_id").eqNullSafe(F.col("first_page")) & (F.col("copy") == 1)), F.lit(False))
    archive = uuid.uuid4().hex
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(archive, F.col("digest"), F.col("page_id"), F.col("copy"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), _one_line(F.col("url"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("Page-ID: "), F.col("page_id").cast("string")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(archive, F.col("digest"), F.col("first_page"), F.lit(1)))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    (records.select(F.concat(header, F.lit(RECORD_END), block).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path))


def _parse(content: bytes) -> Iterator[dict]:
    """The records of one archive file, read as a stream."""
    with io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)), 1 << 16) as stream:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            fields = {}
            while (line := stream.readline().rstrip(b"\r\n")):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.lower()] = value.strip()
            block = stream.read(int(fields["content-length"]))
            kind, page = fields["warc-type"], fields.get("page-id")
            yield {"record_id": fields["warc-record-id"], "record_type": kind, "page_id": int(page) if page else None,
                   "url": fields.get("warc-target-uri"), "payload_digest": re.sub("^sha1:", "", fields.get("warc-payload-digest", "")),
                   "refers_to_record": fields.get("warc-refers-to"),
                   "payload": None if kind == "revisit" else block.partition(RECORD_END.encode())[2]}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of gzipped archives: ``record_id``, ``record_type``, ``page_id``, ``url``,
    ``payload_digest`` as stated, ``refers_to_record`` and ``payload`` (null in revisits)."""
    kinds = pa.schema([(f, pa.int64() if f == "page_id" else pa.binary() if f == "payload" else pa.string())
                       for f in re.findall(r"(\w+) \w+", RECORDS)])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                rows, size = [], 0
                for record in _parse(batch.column(0)[k].as_py()):
                    rows.append(record)
                    size += len(record["payload"] or b"")
                    if size > 1 << 22 or len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(records, RECORDS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row a record with the payload's size and digest, counted over the stored bytes;
    a revisit takes them from the response it refers to, whose page is ``refers_to``."""
    digest = F.when(F.col("payload").isNotNull(), payload_digest(F.col("payload")))
    seen = materialize(records.select("record_id", "record_type", "page_id", "url", "refers_to_record",
                                      F.octet_length("payload").cast("bigint").alias("payload_bytes"), digest.alias("payload_digest")), "records")
    responses = seen.filter("record_type = 'response'")
    originals = responses.select(F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = seen.filter("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(originals, "refers_to_record", "left")
    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.withColumn("refers_to", F.lit(None).cast("bigint")).select(columns).unionByName(revisits.select(columns))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive ``pages`` with each payload stored once, and list the records read back."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    return resolve_revisits(read_archives(spark, path))
