"""WARC archives written from and read back into a table of payload chunks.

A large payload is never held whole: it is written as a segmented record (one
``response`` and any number of ``continuation`` records) and read as one row a
segment, each with the payload's size and SHA-256 up to there.  A payload that
an earlier record already holds is written as a ``revisit`` without a body.

Spark's text source and sink move the bytes, with the four bytes that end
every WARC record as line separator.  Archives are compressed, so one task
reads each from start to end and sees its records in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.storage import saved, small_keys

CRLF = "\r\n"
BREAK = b"\r\n\r\n"
CHUNK = 1 << 20
REVISIT_FROM = 100

RECORD = "urn:record:"
CHUNKS = (
    "record string, chunk long, type string, refers_to string, payload binary, declared_bytes long, "
    "declared_sha256 string, bytes_so_far long, sha256_so_far string, last boolean"
)


def revisits(payloads: DataFrame, least: int = REVISIT_FROM) -> DataFrame:
    """Records whose payload another one holds, as ``id`` and ``refers_to``.

    ``payloads`` has ``id``, ``sha256`` and ``bytes``.  Of equal payloads of at
    least ``least`` bytes, the record with the smallest id holds it.
    """
    large = payloads.where(F.col("bytes") >= least)
    first = large.groupBy("sha256").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return large.join(first, "sha256").where("id != refers_to").select("id", "refers_to")


def _line(name: str, value: Column) -> Column:
    """A header line; nothing if the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF)), F.lit(""))


def write_warc(
    pages: DataFrame, path: str, record_id: str, url: str, body: str, chunk: int = CHUNK, date: datetime | None = None
) -> None:
    """Write one record per row of ``pages``, one archive per task, in the new folder ``path``.

    ``body`` is text or binary; null is an empty payload.  A null url leaves
    its header out.  Record ids must be unique and not null.  Other columns are
    ignored.
    """
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    page = pages.select(
        F.col(record_id).alias("id"), F.regexp_replace(F.col(url).cast("string"), r"[\x00-\x20]", "%20").alias("url"),
        F.coalesce(F.col(body).cast("binary"), F.lit(b"")).alias("body"),
    ).withColumns({"sha256": F.sha2("body", 256), "bytes": F.octet_length("body").cast("long")})
    again = saved(revisits(page.select("id", "sha256", "bytes")), "revisits")
    page = page.join(small_keys(again), "id", "left")

    revisit = F.col("refers_to").isNotNull()
    pieces = F.when(revisit, 1).otherwise(F.greatest(F.ceil(F.col("bytes") / chunk), F.lit(1))).cast("int")
    page = page.withColumn("pieces", pieces).select("*", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("k"))
    part = F.when(revisit, F.lit(b"")).otherwise(F.expr(f"substring(body, k * {chunk} + 1, {chunk})"))
    first, last, whole = F.col("k") == 0, F.col("k") == F.col("pieces") - 1, F.col("pieces") == 1
    http = F.when(first, F.concat(F.lit("HTTP/1.1 200 OK" + CRLF), _line("Content-Length", F.col("bytes")), F.lit(CRLF))).otherwise("")
    record = F.concat(F.lit(f"<{RECORD}"), F.col("id").cast("string"), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1" + CRLF),
        _line("WARC-Type", F.when(revisit, "revisit").when(first, "response").otherwise("continuation")),
        _line("WARC-Record-ID", F.when(first, record).otherwise(F.concat(F.lit(f"<{RECORD}"), F.col("id").cast("string"), F.lit("#"), F.col("k").cast("string"), F.lit(">")))),
        _line("WARC-Date", F.lit(when)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha256:"), F.col("sha256")))),
        _line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _line("WARC-Refers-To", F.concat(F.lit(f"<{RECORD}"), F.col("refers_to").cast("string"), F.lit(">"))),
        _line("WARC-Segment-Number", F.when(~whole, F.col("k") + 1)),
        _line("WARC-Segment-Origin-ID", F.when(~first, record)),
        _line("WARC-Segment-Total-Length", F.when(last & ~whole, F.col("bytes"))),
        _line("Content-Type", F.when(first, "application/http; msgtype=response")),
        F.lit("Content-Length: "), (F.octet_length(http) + F.octet_length("part")).cast("string"),
    )
    lines = page.withColumn("part", part).select(F.concat(header.cast("binary"), F.lit(BREAK), http.cast("binary"), F.col("part")).cast("string").alias("value"))
    lines.write.option("lineSep", BREAK.decode()).option("compression", "gzip").text(path)


def _headers(block: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split(CRLF)[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _blocks(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of each record in a stream of bytes that was cut at every ``BREAK``."""
    held = bytearray()
    for piece in pieces:
        held += piece + BREAK
        while True:
            # An archive may end in a piece that no break followed, which leaves line ends before the next record.
            while held[:1] in (b"\r", b"\n"):
                del held[:1]
            if (end := held.find(BREAK)) < 0:
                break
            headers = _headers(bytes(held[:end]))
            start = end + len(BREAK)
            stop = start + int(headers["content-length"])
            while len(held) < stop + len(BREAK):
                held += next(pieces) + BREAK
            yield headers, bytes(held[start:stop])
            del held[: stop + len(BREAK)]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The payload chunks of all archives that ``write_warc`` left in ``path``.

    One row per segment: ``record`` (its id as text), ``chunk`` from 0,
    ``type``, ``refers_to``, ``payload``, the size and SHA-256 that the record
    declares for its whole payload, both again as read so far, and ``last``.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, size, declared = hashlib.sha256(), 0, (None, None)
        pieces = (value.as_py() for batch in batches for value in batch.column(0))
        for headers, content in _blocks(pieces):
            kind, number = headers["warc-type"], int(headers.get("warc-segment-number", 1))
            if kind != "continuation":
                http, _, content = content.partition(BREAK)
                declared = int(_headers(http)["content-length"]), headers["warc-payload-digest"].partition(":")[2]
                digest, size = hashlib.sha256(), 0
            digest.update(content)
            size += len(content)
            name = lambda key: headers[key].strip("<>").removeprefix(RECORD) if key in headers else None
            last = "warc-segment-number" not in headers or "warc-segment-total-length" in headers
            row = [name("warc-segment-origin-id") or name("warc-record-id"), number - 1, "response" if kind == "continuation" else kind]
            row += [name("warc-refers-to"), content, *declared, size, digest.hexdigest(), last]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

    names = [f.split()[0] for f in CHUNKS.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    types = [kinds[f.split()[1]] for f in CHUNKS.split(", ")]
    lines = spark.read.option("lineSep", BREAK.decode()).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(chunks, CHUNKS)


def archived_records(chunks: DataFrame) -> DataFrame:
    """One row per record of ``read_warc``: its type and its whole payload's size and SHA-256.

    They are those of the bytes read, or for a revisit those it declares.
    """
    own = F.col("type") == "response"
    return chunks.where("last").select(
        "record", "type", "refers_to",
        F.when(own, F.col("bytes_so_far")).otherwise(F.col("declared_bytes")).alias("payload_bytes"),
        F.when(own, F.col("sha256_so_far")).otherwise(F.col("declared_sha256")).alias("payload_digest"),
    )
