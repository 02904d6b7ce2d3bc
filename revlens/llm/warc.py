"""Web archives (WARC) in which equal payloads are stored once.

Headers travel without their payloads: they are shuffled by payload digest, one
page of each group becomes the response, and the others are joined to it as
revisits.  Archives are then written with fresh headers, a revisit having no
payload of its own.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import join_by_leaf, leaf

RECORD_ID = "urn:revlens:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_TYPE = ("page_id string, url string, record_type string, refers_to string, payload_bytes long, "
               "payload_digest string, payload binary")


def payload_digest(payload: Column) -> Column:
    """Base32 SHA-1 in upper case: five hex digits (20 bits) at a time become four characters."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.upper(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32)), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``(page_id, payload_digest, refers_to, refers_url)`` of every page whose payload a page with a larger id also has."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    headers = (pages.select("page_id", "url", payload_digest(html).alias("payload_digest"), F.octet_length(html).alias("payload_bytes"))
               .where(F.col("payload_bytes") >= least_bytes).withColumn("leaf", leaf("page_id")))
    keys = ["payload_digest", "payload_bytes"]
    originals = (headers.groupBy(*keys).agg(F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n"),
                                            F.collect_set("leaf").alias("leaves")).where("n > 1").drop("n"))
    return (join_by_leaf(headers, originals, keys).where("page_id < original.page_id or page_id is null and original.page_id is not null")
            .select("page_id", "payload_digest", F.col("original.page_id").alias("refers_to"), F.col("original.url").alias("refers_url")))


def _line(name: str, value: Column | str) -> Column:
    """One header line; left out if the value is null.  Line breaks in values are percent-encoded."""
    value = F.lit(value) if isinstance(value, str) else value.cast("string")
    return F.coalesce(F.concat(F.lit(name + ": "), F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")), F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files under ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with the largest
    page_id is a response and the others are revisits of it.  A null html is an empty payload,
    a null url leaves its header out, repeated rows give repeated records, and other columns
    are ignored.  The files are ordinary text output: two line breaks end each record.
    """
    html = F.coalesce("html", F.lit(""))
    again = revisits(pages, least_bytes).distinct().select(F.col("page_id").alias("_id"), F.col("payload_digest").alias("_digest"), "refers_to", "refers_url")
    own = pages.select("page_id", "url", html.alias("html"), payload_digest(html.cast("binary")).alias("digest"))
    joined = own.join(again, own["page_id"].eqNullSafe(again["_id"]) & (own["digest"] == again["_digest"]), "left")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), _line("Content-Length", F.octet_length("html")), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _line("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        _line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(_line("WARC-Profile", PROFILE),
                                 _line("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), F.col("refers_to").cast("string"), F.lit(">"))),
                                 _line("WARC-Refers-To-Target-URI", F.col("refers_url")))).otherwise(F.lit("")),
        _line("Content-Type", "application/http; msgtype=response"),
        _line("Content-Length", F.octet_length(block)),
        F.lit("\r\n"), block)
    joined.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def parse(content: bytes) -> Iterator[tuple]:
    """The records of one gzipped archive, one at a time."""
    page = lambda uri: uri.strip("<>").removeprefix(RECORD_ID) or None if uri else None
    with gzip.open(io.BytesIO(content)) as stream:
        while stream.readline():
            head = _headers(stream)
            block = io.BytesIO(stream.read(int(head["content-length"])))
            stream.read(4)
            http, payload = _headers(block) if block.readline() else {}, block.read()
            kind, size, digest = head["warc-type"], len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if kind == "revisit":
                size, digest, payload = int(http["content-length"]), head["warc-payload-digest"].removeprefix("sha1:"), None
            yield page(head["warc-record-id"]), head.get("warc-target-uri"), kind, page(head.get("warc-refers-to")), size, digest, payload


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """One row per record: ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload``.

    Size and digest of a response are taken from its payload; those of a revisit, which stands
    for the same payload, from its headers.  ``payload`` is null for revisits, and for all
    records unless ``with_payload``.
    """
    names = [c.split()[0] for c in RECORD_TYPE.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [*[pa.string()] * 4, pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for record in parse(content.as_py()):
                    rows.append(record if with_payload else (*record[:-1], None))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD_TYPE)
