"""Legacy web archives (ARC) to WARC, and both formats' readers.

An ARC file starts with a version block that names the fields of its record
lines: five in version 1, ten in version 2. Each record is such a line and as
many bytes as its last field declares. The converter derives the WARC fields
that ARC lacks: record ids, ISO dates, record types and payload digests.
Payloads that were captured before are written as revisits of one response.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relfeat.session import checkpoint_root

# Payloads from this size on are stored once.
LEAST_REVISIT_BYTES = 1_000
BATCH_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

ARC_FIELDS = ("url", "ip", "date", "content_type", "http_headers")
WARC_FIELDS = ("record_type", "record_id", "url", "date", "digest", "refers_to", "http_headers")


def _split_http(block: bytes) -> tuple[str, bytes]:
    """HTTP headers and body; a block that is no HTTP message is all body."""
    head, gap, body = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    return head.decode("utf-8", "replace"), body


def parse_arc(file: io.BufferedIOBase) -> Iterator[tuple]:
    """Yield ARC_FIELDS and the payload of each record after the version block."""
    width, line = 5, file.readline()
    while line:
        if line.strip():
            head = line.decode("utf-8", "replace").rstrip("\r\n")
            block = file.read(int(head.rpartition(" ")[2]))
            if head.startswith("filedesc:"):
                width = 10 if block.startswith(b"2") else 5
            else:
                url, ip, date, kind = head.rsplit(" ", width - 1)[:4]
                yield url, ip, date, kind, *_split_http(block)
        line = file.readline()


def parse_warc(file: io.BufferedIOBase) -> Iterator[tuple]:
    """Yield WARC_FIELDS and the payload of each record."""
    line = file.readline()
    while line:
        if line.startswith(b"WARC/"):
            fields = {}
            while (line := file.readline().rstrip(b"\r\n")):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.lower()] = value.strip()
            headers, payload = _split_http(file.read(int(fields["content-length"])))
            yield (fields.get("warc-type"), fields.get("warc-record-id"), fields.get("warc-target-uri"),
                   fields.get("warc-date"), fields.get("warc-payload-digest"), fields.get("warc-refers-to"), headers, payload)
        line = file.readline()


def _read(spark: SparkSession, path: str, parse: Callable[[io.BufferedIOBase], Iterator[tuple]],
          fields: tuple[str, ...]) -> DataFrame:
    schema = pa.schema([*((f, pa.string()) for f in fields), ("payload", pa.binary())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                raw, rows, size = content.as_buffer(), [], 0
                file = io.BufferedReader(pa.BufferReader(raw)) if raw[:2] != b"\x1f\x8b" else gzip.open(pa.BufferReader(raw))
                for row in parse(file):
                    rows.append(row)
                    size += len(row[-1]) + 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(records, ", ".join(f"{f} string" for f in fields) + ", payload binary")


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of a folder of ARC files of either version, compressed or not; each file is one task's work."""
    return _read(spark, path, parse_arc, ARC_FIELDS)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of a folder of WARC files, compressed or not; a revisit has an empty payload."""
    return _read(spark, path, parse_warc, WARC_FIELDS)


def write_warc(records: DataFrame, path: str, latest: Column) -> None:
    """Convert ARC records to compressed WARC files in the new folder ``path``.

    Of records with equal payloads of LEAST_REVISIT_BYTES or more, the one
    with the largest ``latest`` becomes the response; the others revisit it
    and leave out the payload. Records that agree in everything get one id.
    """
    checkpoint_root(records.sparkSession)
    keyed = records.withColumns({"digest": F.sha1("payload"), "latest": latest}).withColumn(
        "id", F.regexp_replace(F.md5(F.concat_ws("\n", "url", "date", "http_headers", "digest")),
                               "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>"))
    repeated = (keyed.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy(F.col("digest").alias("_digest"))
                .agg(F.max(F.struct("latest", "id")).alias("_last"), F.count("*").alias("_n"))
                .where("_n > 1").select("_digest", F.col("_last.id").alias("_response")).checkpoint())
    placed = keyed.join(repeated, F.col("digest") == F.col("_digest"), "left")
    revisit = F.coalesce(F.col("_response") != F.col("id"), F.lit(False))
    block = F.concat(F.when(F.col("http_headers") == "", "").otherwise(F.concat("http_headers", F.lit("\r\n\r\n"))),
                     F.when(revisit, "").otherwise(F.col("payload").cast("string")))
    stamp = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    lines = [F.lit("WARC/1.0"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
             F.concat(F.lit("WARC-Record-ID: "), "id"), F.concat(F.lit("WARC-Date: "), stamp),
             F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-IP-Address: "), "ip"),
             F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
             F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), "_response", F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}"))),
             F.lit("Content-Type: application/http; msgtype=response"),
             F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    whole = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block)
    placed.select(whole.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def payload_report(warc: DataFrame) -> DataFrame:
    """For each record its payload's full size and digest, its type, and the headers of the response it revisits.

    The size of a revisit's payload is the one its HTTP headers declare.
    """
    declared = F.regexp_extract("http_headers", r"(?im)^content-length:\s*(\d+)", 1)
    records = warc.select("record_type", "record_id", "refers_to", "http_headers",
                          F.regexp_replace("digest", "^sha1:", "").alias("payload_digest"),
                          F.when(F.col("record_type") == "revisit", declared.try_cast("bigint"))
                          .otherwise(F.octet_length("payload")).alias("payload_bytes")).checkpoint()
    referred = records.where("refers_to is not null").select(F.col("refers_to").alias("_referred")).distinct()
    responses = (records.where("record_type = 'response'").join(referred, F.col("record_id") == F.col("_referred"), "left_semi")
                 .groupBy(F.col("record_id").alias("_id")).agg(F.min("http_headers").alias("response_headers")))
    return records.join(responses, F.col("refers_to") == F.col("_id"), "left").drop("_id")
