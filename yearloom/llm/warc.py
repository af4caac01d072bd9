"""WARC archives of web pages in which repeated payloads are stored once.

Only headers (page id, address, size and digest of the payload) are shuffled by digest to
find repeats. The page with the smallest id keeps its payload as a ``response`` record; the
others become ``revisit`` records, written from their headers alone, that refer to it. Payloads
are written by the tasks that read them: a filter of fixed size tells which pages are
revisits, and only the few pages that it takes for one by mistake are looked up exactly.

Archives are written by Spark's text writer, whose line separator is the blank lines that
end a record, so a lost executor leaves no half-written archive behind.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearloom.llm.repeats import holds, member_filter
from yearloom.llm.staging import staged
from yearloom.workspace import fresh_folder

#: Payload bytes in one archive file, roughly.
ARCHIVE_BYTES = 64 << 20
#: Payloads under this size are always stored, as a revisit record would be no smaller.
LEAST_REVISIT_BYTES = 100
END_OF_RECORD = "\r\n\r\n"


def page_headers(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload_bytes, payload_digest, refers_to`` and ``key`` of every page, without payloads.

    ``refers_to`` is the smallest ``page_id`` with the same payload, null on that
    page itself, on unrepeated payloads and on short ones. A null html is an empty
    payload. Rows that repeat both id and payload of the first page all count as
    that page.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    sizes = [F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest")]
    rows = pages.select("page_id", "url", *sizes, F.xxhash64("page_id", "html").alias("key"))
    long = rows.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
    repeated = long.groupBy("payload_digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    found = rows.join(repeated.drop("n"), "payload_digest", "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    return found.withColumn("refers_to", refers_to).drop("original")


def _member(keys: DataFrame) -> Callable[[Column], Column]:
    """Whether a key is among ``keys``; a few others are taken for members too."""
    bits = keys.sparkSession.sparkContext.broadcast(member_filter(keys))

    @F.pandas_udf("boolean")
    def held(key: pd.Series) -> pd.Series:
        return pd.Series(holds(bits.value, key.to_numpy().view(np.uint64)))

    return held


def _records(pages: DataFrame, headers: DataFrame) -> DataFrame:
    """Headers of every page, with ``payload`` where it has to be stored."""
    revisits, responses = headers.where("refers_to is not null"), headers.where("refers_to is null")
    revisit = _member(revisits.select("key"))
    mistaken = responses.where(revisit("key")).select("key")
    missed = _member(mistaken)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    sizes = [F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest")]
    stored = pages.select("page_id", "url", "html", F.xxhash64("page_id", "html").alias("key"))
    stored = stored.where(~revisit("key")).unionByName(stored.where(revisit("key") & missed("key")).join(mistaken, "key", "left_semi"))
    stored = stored.select("page_id", "url", *sizes, payload.alias("payload"))
    return stored.unionByName(revisits.drop("key"), allowMissingColumns=True)


def _record(written_at: str) -> Column:
    """The text of one record: its headers, a blank line, and its block."""
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]+", "%20")
    revisit = F.col("refers_to").isNotNull()
    reply = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes"), F.lit(END_OF_RECORD))
    block = F.concat(reply, F.when(revisit, "").otherwise(F.col("payload").cast("string")))
    refers = F.concat(
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
        F.col("refers_to"),
        F.lit(">\r\n"),
    )
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {written_at}\r\nWARC-Target-URI: "),
        address,
        F.lit("\r\nWARC-Payload-Digest: sha256:"),
        F.col("payload_digest"),
        F.lit("\r\n"),
        F.when(revisit, refers).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block),
        F.lit(END_OF_RECORD),
        block,
    )


def write_archives(pages: DataFrame, path: str, written_at: str = "2024-01-01T00:00:00Z") -> None:
    """Write every page as a record of gzip-compressed archives in the new folder ``path``."""
    headers = staged(page_headers(pages), "headers")
    size, rows = headers.agg(F.sum("payload_bytes"), F.count("*")).first()
    most = ARCHIVE_BYTES * rows // max(size or 0, 1) + 1
    records = _records(pages, headers).select(_record(written_at).alias("value"))
    records.write.option("lineSep", END_OF_RECORD).option("compression", "gzip").option("maxRecordsPerFile", most).text(path)


def _parse(archive: bytes) -> Iterator[tuple]:
    """Page id, type, digest, size and reference of each record; payloads are digested anew."""
    data, at = memoryview(gzip.decompress(archive)), 0
    raw = data.obj
    while at < len(data):
        blank = raw.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in raw[at:blank].decode().split("\r\n")[1:])
        start = blank + 4
        end = start + int(headers["Content-Length"])
        if raw[end : end + 4] != b"\r\n\r\n":
            raise ValueError(f"record {headers['WARC-Record-ID']} does not end where its length says")
        page = headers["WARC-Record-ID"][len("<urn:page:") : -1]
        original = headers.get("WARC-Refers-To", "<urn:page:>")[len("<urn:page:") : -1]
        payload = data[raw.index(b"\r\n\r\n", start, end) + 4 : end]
        stored = headers["WARC-Type"] == "response"
        digest = hashlib.sha256(payload).hexdigest() if stored else headers["WARC-Payload-Digest"].removeprefix("sha256:")
        yield page or None, headers["WARC-Type"], digest, len(payload) if stored else None, original or None
        at = end + 4


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "record_type", "payload_digest", "payload_bytes", "refers_to"]
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string()]
    for batch in batches:
        for content in batch.column("content"):
            found = list(zip(*_parse(content.as_py()), strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(found, kinds, strict=True)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record; a revisit gets size and digest from the response it refers to.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``, the
    ids as text.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    records = files.mapInArrow(_read, "page_id string, record_type string, payload_digest string, payload_bytes long, refers_to string")
    originals = records.where("record_type = 'response' and page_id is not null").groupBy("page_id", "payload_digest").agg(F.max("payload_bytes").alias("original_bytes"))
    originals = originals.withColumnRenamed("page_id", "refers_to")
    resolved = records.join(originals, ["refers_to", "payload_digest"], "left")
    return resolved.select("page_id", F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives, read these back and list their records."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    path = fresh_folder(spark, "archives")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, path).withColumns({name: F.col(name).cast(kind) for name in ("page_id", "refers_to")})
