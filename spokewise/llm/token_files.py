"""Token ids of a corpus in binary shards, with fast access to single documents.

Documents are dealt by ranges of their id, tokenized in that order and
written as blocks.  Every document's ids are compressed on their own with
one shared zstandard dictionary, trained on the ids of a bounded sample, so
short documents compress well and are read without their neighbours.  A
block is one row of a Parquet table:

* ``shard``, ``before``: number of the id range, and the ids that it holds
  before this block
* ``dictionary``: SHA-256 of the dictionary that the frames need
* ``doc_ids``, ``sizes``: documents in order and their numbers of ids
* ``offsets``: where each document's frame starts in ``frames``; one more
  entry marks the end
* ``frames``: the zstandard frames in a row; ids are little-endian unsigned
  16-bit or 32-bit integers, as ``width`` says

Parquet gives the shards atomic commits on any store Spark can write to, and
lets a reader skip blocks by id.  The dictionary lies in its own table.

Odd input: a null text counts as empty, so only its end id is written;
repeated rows are written once each; a null id sorts first; an empty corpus
gives no blocks.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.tokens import Encoder
from spokewise.session import join_path

BLOCK_SCHEMA = ("shard int, before long, dictionary string, width int, doc_ids array<long>, "
                "sizes array<long>, offsets array<long>, frames binary")
#: A block is closed when its frames reach this many bytes.
BLOCK_BYTES = 4_000_000


def train_dictionary(docs: DataFrame, encoder: Encoder, width: int, text_col: str = "text",
                     sample_rows: int = 400, size: int = 65_536) -> bytes:
    """A zstandard dictionary for id arrays like those of ``docs``.

    Learns from ``sample_rows`` documents at most; a sample too small to learn
    from gives an empty dictionary.  Only the compression ratio depends on it.
    """
    sample = (docs.select(F.col(text_col).alias("text")).where("text is not null")
              .limit(sample_rows).collect())
    arrays = [narrow(ids, width) for ids in encoder.encode([r["text"] for r in sample])]
    if len(arrays) < 8 or sum(map(len, arrays)) < 10 * size:
        return b""
    return zstandard.train_dictionary(size, arrays, level=3).as_bytes()


def narrow(ids: bytes, width: int) -> bytes:
    """``ids`` with ``width`` bytes each; raises if one does not fit."""
    wide = np.frombuffer(ids, "<u4")
    if width < 4 and wide.size and wide.max() >> 8 * width:
        raise ValueError(f"token id {wide.max()} needs more than {width} bytes; set width=4")
    return wide.astype(f"<u{width}").tobytes()


def _codec(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0,
          id_col: str = "doc_id", text_col: str = "text", width: int = 2) -> None:
    """Write the ids of every document, each closed by ``end_id``, under ``path``
    in ascending order of ``id_col``.  ``width`` 2 holds vocabularies up to 65,536."""
    spark = docs.sparkSession
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    end = np.array([end_id], f"<u{width}").tobytes()
    dictionary = train_dictionary(docs, Encoder(tokenizer), width, text_col)
    name = hashlib.sha256(dictionary).hexdigest()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        shard = TaskContext.get().partitionId()
        encoder, pack = Encoder(tokenizer), zstandard.ZstdCompressor(level=3, **_codec(dictionary))
        before, doc_ids, sizes, frames = 0, [], [], []

        def block() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)])
            row = [shard, before, name, width, doc_ids, sizes, offsets.tolist(), b"".join(frames)]
            types = [pa.int32(), pa.int64(), pa.string(), pa.int32(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, types)],
                                   names=[c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

        held = 0
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                ids = narrow(ids, width) + end
                doc_ids.append(doc)
                sizes.append(len(ids) // width)
                frames.append(pack.compress(ids))
                held += len(frames[-1])
                if held >= BLOCK_BYTES:
                    yield block()
                    before, held, doc_ids, sizes, frames = before + sum(sizes), 0, [], [], []
        if doc_ids:
            yield block()

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(join_path(path, "blocks")))
    (spark.range(1).select(F.lit(name).alias("dictionary"), F.lit(dictionary).alias("content"))
     .write.parquet(join_path(path, "dictionary")))


def read(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """The documents under ``path``: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids``, little-endian unsigned 32-bit, or
    with ``digest`` their CRC-32 as ``ids_crc32``."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(join_path(path, "blocks"))
    known = {r["dictionary"]: bytes(r["content"])
             for r in spark.read.parquet(join_path(path, "dictionary")).collect()}
    # A row per shard: their number is set by the writer, not by the corpus.
    held = blocks.groupBy("shard").agg(F.max(
        F.col("before") + F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    first = held.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("first"))
    last = "ids_crc32" if digest else "ids"

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codecs = {k: zstandard.ZstdDecompressor(**_codec(v)) for k, v in known.items()}
        for batch in batches:
            for b in batch.to_pylist():
                sizes, offsets, ids = b["sizes"], b["offsets"], []
                for begin, end in zip(offsets, offsets[1:]):
                    raw = codecs[b["dictionary"]].decompress(b["frames"][begin:end])
                    raw = np.frombuffer(raw, f"<u{b['width']}").astype("<u4").tobytes()
                    ids.append(zlib.crc32(raw) if digest else raw)
                starts = np.cumsum([b["start"], *sizes[:-1]])
                yield pa.record_batch(
                    [pa.array(b["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(ids, pa.int64() if digest else pa.binary())],
                    names=["doc_id", "start", "n_tokens", last])

    return (blocks.join(F.broadcast(first), "shard")
            .select((F.col("first") + F.col("before")).alias("start"), "dictionary", "width",
                    "doc_ids", "sizes", "offsets", "frames")
            .mapInArrow(documents, f"doc_id long, start long, n_tokens long, {last} {'long' if digest else 'binary'}"))
