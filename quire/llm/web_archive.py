"""Web archives (WARC) in which a page whose content was stored before becomes a revisit.

Headers travel by the digest of their payload, without the payloads; per digest the page with the
largest id is the response and all others refer to it. Payloads meet only the list of
revisits, by page and digest, so a payload that many pages share gathers nowhere. The archives are written
anew with fresh headers: a response carries its payload, a revisit only the HTTP
header with the original length. Spark's text writer puts the records into
gzip files; a record ends with two line ends, which is the writer's separator.

Defined results for odd rows: a null html is an empty payload, a null url an
empty address, and a null page_id ranks below all others. Rows that repeat both
id and payload are one capture and get the same kind of record. Further columns
are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.storage import run_folder, write_parquet

#: Pages in one archive file; a file is read as a whole.
PAGES_PER_FILE = 4000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text in upper-case base 32: five hexadecimal digits make four of base 32."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload_bytes``, ``digest``, ``refers_to`` and ``html``.

    ``refers_to`` is the response's id, null for a response; ``html`` is null for a revisit.
    """
    folder = run_folder(pages.sparkSession, "revisits")
    html = F.coalesce(F.col("html"), F.lit(""))
    captured = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.octet_length(html).alias("payload_bytes"),
                            base32_sha1(html).alias("digest"), html.alias("html"))
    headers = write_parquet(captured.drop("html"), f"{folder}/headers")
    # Both sides are stored tables, so that Spark can split a digest that many pages share.
    repeated = write_parquet(
        headers.filter(F.col("payload_bytes") >= min_bytes).groupBy("digest").agg(
            F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"),
        f"{folder}/repeated")
    revisits = write_parquet(
        headers.join(repeated, "digest").filter(~F.col("page_id").eqNullSafe(F.col("refers_to"))).select(
            *headers.columns, "refers_to"), f"{folder}/revisits")
    known = revisits.select(F.col("page_id").alias("known_id"), F.col("digest").alias("known_digest"))
    responses = captured.join(
        known, F.col("page_id").eqNullSafe(F.col("known_id")) & (F.col("digest") == F.col("known_digest")), "left_anti")
    return revisits.unionByName(responses, allowMissingColumns=True)


def records(resolved: DataFrame, date: str) -> DataFrame:
    """The archive records of resolved pages as text, in one column."""

    def name(page_id: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))

    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(END * 2))
    block = F.concat(http, F.coalesce("html", F.lit("")))
    header = F.concat_ws(
        END, F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("refers_to")))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return resolved.select(F.concat(header, F.lit(END * 2), block).alias("value"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write one record per page to gzip archives in a new folder."""
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    records(resolve_revisits(pages, min_bytes), date).write.option("lineSep", END * 2).option(
        "compression", "gzip").option("maxRecordsPerFile", PAGES_PER_FILE).text(path)


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one gzip archive: headers in lower case, ``http`` headers and ``payload``."""

    def headers(stream) -> dict[str, str]:
        lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
        return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}

    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)), 1 << 20)
    while version := stream.readline():
        if not version.strip():
            continue
        found = headers(stream)
        block = io.BytesIO(stream.read(int(found["content-length"])))
        block.readline()
        yield found | {"http": headers(block), "payload": block.read()}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """What the archives in a folder hold, a row per record.

    The digest of a response is taken from its payload, so damage shows.
    """

    def number(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def row(record: dict) -> tuple:
        kind, payload = record["warc-type"], record["payload"]
        digest = record["warc-payload-digest"].removeprefix("sha1:")
        if kind == "response":
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (number(record["warc-record-id"]), int(record["http"]["content-length"]), digest, kind,
                number(record.get("warc-refers-to")), record.get("warc-target-uri", ""))

    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                found = pd.DataFrame([row(x) for x in parse_archive(content)], columns=columns)
                yield found.astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInPandas(rows, (
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"))
