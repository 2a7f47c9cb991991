"""Web archives (WARC 1.1) of pages: written by Spark, read back in parallel.

A page's payload is archived once: of pages with equal payloads the one with
the largest id is stored, the others become ``revisit`` records that refer to
it.  Payloads are framed with chunked transfer encoding.  Records longer than
a segment continue in ``continuation`` records, so no record needs more
memory than a segment.  The reader groups continuations by their origin,
orders them by segment number, verifies the total length and decodes the
chunks.

Archives are written and read with Spark's text source.  It passes bytes
through unchanged, commits files atomically on any store and can split plain
archives: a record starts at ``WARC/1.1`` followed by its type.  The writer
never lets a payload contain that marker in one piece, as it starts a new
chunk inside it.

Odd input: a null payload counts as empty, a null URL is left out of the
record; pages that repeat an id are archived each under a record id of its
own, which names page, payload digest and copy (rows equal in both meet in one
task to be numbered); an empty table gives an archive without records.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MARKER = "WARC/1.1\r\nWARC-Type: "
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nTransfer-Encoding: chunked\r\n\r\n"

RECORD_SCHEMA = ("type string, record_id string, uri string, refers_to string, digest string, "
                 "payload_bytes long, segment int, origin string, total long, complete boolean, block binary")
_FIELDS = {"warc-record-id": 1, "warc-target-uri": 2, "warc-refers-to": 3, "warc-payload-digest": 4,
           "warc-payload-length": 5, "warc-segment-number": 6, "warc-segment-origin-id": 7,
           "warc-segment-total-length": 8}


def chunked(payload: bytes, size: int) -> bytes:
    """``payload`` in chunked transfer framing, chunks of at most ``size`` bytes."""
    marks = [m.start() + 4 for m in re.finditer(re.escape(MARKER[:10].encode()), payload)]
    cuts = sorted({*range(0, len(payload), size), *marks, len(payload)})
    parts = [payload[a:b] for a, b in zip(cuts, cuts[1:])]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """(page_id, sha1, refers_to) of pages whose payload a page of a larger id has too."""
    narrow = (pages.where(F.octet_length("payload") >= min_bytes)
              .select("page_id", F.sha1("payload").alias("sha1")))
    repeated = (narrow.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").select("sha1", "refers_to"))
    return (narrow.join(repeated, "sha1").where("page_id < refers_to")
            .select("page_id", "sha1", "refers_to").distinct())


def write(pages: DataFrame, path: str, min_revisit_bytes: int = 0, segment_bytes: int = 65_536,
          chunk_bytes: int = 16_384, id_col: str = "page_id", url_col: str = "url",
          html_col: str = "html", date: datetime | None = None) -> None:
    """Archive ``pages`` as gzipped WARC files under ``path``, a record id for each row.

    Payloads of at least ``min_revisit_bytes`` are stored once.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                         F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"))

    def record(kind: str, fields: list[tuple[str, object]], block: bytes) -> bytes:
        head = "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None)
        return (f"{MARKER}{kind}\r\nWARC-Date: {stamp}\r\n{head}Content-Length: {len(block)}\r\n\r\n"
                .encode() + block)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page, url, payload, refers_to, sha1, copy in zip(*(c.to_pylist() for c in batch.columns)):
                name = f"<urn:page:{page}:{sha1}:{copy}>"
                if copy > 1 and refers_to is None and len(payload) >= min_revisit_bytes:
                    refers_to = page
                url = url and re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url)
                fields = [("WARC-Record-ID", name), ("WARC-Target-URI", url),
                          ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode()),
                          ("WARC-Payload-Length", len(payload))]
                if refers_to is not None:
                    out.append(record("revisit", [*fields, ("WARC-Refers-To", f"<urn:page:{refers_to}:{sha1}:1>")], b""))
                    continue
                block = _HTTP + chunked(payload, chunk_bytes)
                parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
                out.append(record("response", [*fields, ("WARC-Segment-Number", 1 if parts[1:] else None)], parts[0]))
                for k, part in enumerate(parts[1:], 2):
                    total = len(block) if k == len(parts) else None
                    out.append(record("continuation", [
                        ("WARC-Record-ID", f"{name[:-1]}:segment:{k}>"), ("WARC-Segment-Number", k),
                        ("WARC-Segment-Origin-ID", name), ("WARC-Segment-Total-Length", total)], part))
            yield pa.record_batch([pa.array(out, pa.binary())], names=["record"])

    copies = Window.partitionBy("page_id", "sha1").orderBy("page_id")
    (pages.withColumn("sha1", F.sha1("payload")).join(revisits(pages, min_revisit_bytes), ["page_id", "sha1"], "left")
     .select("page_id", "url", "payload", "refers_to", "sha1", F.row_number().over(copies))
     .mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives under ``path``, as stored; see ``RECORD_SCHEMA``.

    ``complete`` tells whether the block has its full length.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for raw in batch.column(0).to_pylist():
                head, _, rest = raw.partition(b"\r\n\r\n")
                kind, *lines = head.decode("utf-8", "replace").split("\r\n")
                row, length = [kind, *[None] * 10], 0
                for line in lines:
                    name, _, value = line.partition(": ")
                    if name.lower() == "content-length":
                        length = int(value)
                    elif (at := _FIELDS.get(name.lower())) is not None:
                        row[at] = int(value) if at in (5, 6, 8) else value
                row[9:] = [len(rest) >= length, rest[:length]]
                rows.append(row)
            types = [pa.string()] * 5 + [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.bool_(), pa.binary()]
            yield pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                                  names=[c.split()[0] for c in RECORD_SCHEMA.split(", ")])

    return (spark.read.option("lineSep", MARKER).text(path).select(F.col("value").cast("binary"))
            .where(F.octet_length("value") > 0).mapInArrow(parse, RECORD_SCHEMA))


def reassemble(records: DataFrame) -> DataFrame:
    """``records`` with every segmented record whole again, without continuations.

    ``complete`` is false where a segment is missing or the total length differs.
    """
    whole = records.where("segment is null")
    origin = F.coalesce("origin", "record_id")
    first = lambda name: F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name)
    names = ["type", "uri", "refers_to", "digest", "payload_bytes"]
    joined = (records.where("segment is not null").groupBy(origin.alias("record_id"))
              .agg(*map(first, names), F.max("total").alias("total"), F.every("complete").alias("all"),
                   F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"))
              .withColumn("block", F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["block"]))))
    good = F.col("all") & F.coalesce(F.octet_length("block") == F.col("total"), F.lit(False))
    columns = ["record_id", *names, "block"]
    return (whole.select(*columns, "complete")
            .unionByName(joined.select(*columns, good.alias("complete"))))


def read(spark: SparkSession, path: str) -> DataFrame:
    """The archived pages under ``path``.

    ``record_id``, ``uri``, ``record_type``, ``refers_to`` (a record id),
    ``payload`` (decoded; null for revisits), ``payload_bytes`` and
    ``payload_digest`` (base32 SHA-1), and ``complete``: the record has all its
    segments and its payload has the digest that its header names.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib
        for batch in batches:
            payloads, sizes, digests, good = [], [], [], []
            for kind, size, digest, complete, block in zip(*(c.to_pylist() for c in batch.columns[3:])):
                digest, payload = (digest or "").removeprefix("sha1:"), None
                if kind == "response" and complete:
                    head, _, body = block.partition(b"\r\n\r\n")
                    payload = dechunked(body) if b"chunked" in head.lower() else body
                    found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    complete, size, digest = not digest or found == digest, len(payload), found
                for column, value in zip((payloads, sizes, digests, good), (payload, size, digest, complete)):
                    column.append(value)
            yield pa.record_batch(
                [*batch.columns[:4], pa.array(payloads, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(digests, pa.string()), pa.array(good, pa.bool_())],
                names=["record_id", "uri", "refers_to", "record_type", "payload", "payload_bytes",
                       "payload_digest", "complete"])

    return (reassemble(read_records(spark, path))
            .select("record_id", "uri", "refers_to", "type", "payload_bytes", "digest", "complete", "block")
            .mapInArrow(decode, "record_id string, uri string, refers_to string, record_type string, "
                        "payload binary, payload_bytes long, payload_digest string, complete boolean"))
