"""Token ids of a corpus in fixed-width bit-packed files.

An id takes as many bits as the largest id of the vocabulary. Ids are packed most significant bit first
into blocks of whole documents; a block holds its place among all ids of its shard, the ids and the
ends of its documents. Blocks are rows of Parquet files, one shard per file in ascending doc_id order, so
a reader finds a document by the row-group statistics and unpacks its block with NumPy alone, without
decoding what comes before. Files are written and read through Spark and can be in any store it reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window as W, functions as F

from marketlake.llm.encoding import encoder

BLOCK = "shard int, block int, first long, first_doc long, last_doc long, bits int, n_ids long, doc_ids array<long>, ends array<long>, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Packs each id into ``bits`` bits, the last byte filled up with zeros."""
    if bits in (8, 16, 32):
        return ids.astype(f">u{bits // 8}").tobytes()
    spread = (ids[:, None] >> np.arange(bits - 1, -1, -1, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(spread.astype(np.uint8).ravel()).tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids ``start`` to ``stop`` of a block, reading only the bytes that hold them."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f">u{bits // 8}")[start:stop].astype(np.uint32)
    first, end = start * bits, stop * bits
    own = np.unpackbits(np.frombuffer(packed, np.uint8)[first // 8 : -(-end // 8)])[first % 8 :][: end - first]
    return own.reshape(-1, bits).astype(np.uint32) @ (np.uint32(1) << np.arange(bits - 1, -1, -1, dtype=np.uint32))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, block_ids: int = 1 << 18) -> None:
    """Encode each whole text of ``docs`` (doc_id, text), append ``end_id``, and write the files to ``path``.

    A null text has the end id only. Rows of equal doc_id lie next to each other, ordered by text; rows
    without a doc_id come first. ``tokenizer`` is a file that every executor can read."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        known = encoder(tokenizer)
        bits = max(known.vocabulary - 1, end_id).bit_length()
        docs_of, parts, held = [], [], 0

        def close() -> pa.RecordBatch:
            named = [d for d in docs_of if d is not None]
            row = {"shard": shard, "block": block, "first": first, "first_doc": named[0] if named else None, "last_doc": named[-1] if named else None,
                   "bits": bits, "n_ids": held, "doc_ids": docs_of, "ends": np.cumsum([len(p) for p in parts]).tolist(), "packed": pack(np.concatenate(parts), bits)}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(known.encode(text.as_py()), np.uint32(end_id))
                docs_of.append(doc)
                parts.append(ids)
                held += len(ids)
                if held >= block_ids:
                    yield close()
                    block, first, docs_of, parts, held = block + 1, first + held, [], [], 0
        if parts:
            yield close()

    schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("bits", pa.int32()),
                        ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("packed", pa.binary())])
    ordered = docs.select("doc_id", "text").repartitionByRange(F.col("doc_id")).sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(build, BLOCK).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files, from their ids: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` (with the end id) and ``ids_crc32`` of the ids as little-endian 32-bit numbers."""
    blocks = spark.read.schema(BLOCK).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    shards = shards.select("shard", before.cast("long").alias("before"))

    def unroll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                shard, first, bits, n, docs, ends, packed = (c[row] for c in batch.columns)
                ids, ends = unpack(packed.as_buffer(), bits.as_py(), 0, n.as_py()).astype("<u4"), ends.values.to_numpy()
                begins = np.concatenate(([0], ends[:-1]))
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.record_batch([pa.array([shard.as_py()] * len(ends), pa.int32()), docs.values, pa.array(begins + first.as_py()),
                                       pa.array(ends - begins), pa.array(sums, pa.int64())], ["shard", "doc_id", "at", "n_tokens", "ids_crc32"])

    rows = blocks.select("shard", "first", "bits", "n_ids", "doc_ids", "ends", "packed").mapInArrow(
        unroll, "shard int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return rows.join(F.broadcast(shards), "shard").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def document_ids(spark: SparkSession, path: str, doc_id: int) -> np.ndarray:
    """The ids of one document, from its block alone; the end id is the last."""
    row = spark.read.schema(BLOCK).parquet(path).filter((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id) & F.array_contains("doc_ids", doc_id)).first()
    if row is None:
        raise KeyError(doc_id)
    k = row["doc_ids"].index(doc_id)
    return unpack(bytes(row["packed"]), row["bits"], row["ends"][k - 1] if k else 0, row["ends"][k])
