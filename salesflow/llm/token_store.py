"""Token ids in directly addressable codes.

A segment holds the ids of successive documents.  Every id is cut into chunks
of 8 bits.  Level 0 has the lowest chunk of all ids, each later level the next
chunk of those that go on; a bitmap per level says which do, and a rank
directory counts the set bits before every 512th id.  Any id is read by one
byte per level, without decoding its neighbours.  Segments are stored as rows
of a Parquet table, so Spark writes and reads them on any file system.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.llm.store import table
from salesflow.llm.text_ids import TextEncoder
from salesflow.llm.words import text_slices
from salesflow.session import new_run_folder

SEGMENT_TOKENS = 1 << 20
RANK_BITS = 512
SLICE_BYTES = 2 << 20
MAGIC = b"DAC1"
SEGMENTS = "part long, segment long, doc_ids array<long>, ends array<long>, codes binary"


def encode_ids(ids: np.ndarray) -> bytes:
    """The directly addressable codes of ids below 2^32."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        padded = np.concatenate((more, np.zeros(-len(more) % RANK_BITS, dtype=bool)))
        counts = padded.reshape(-1, RANK_BITS).sum(axis=1)
        rank = (np.cumsum(counts) - counts).astype("<u4")
        levels.append(struct.pack("<I", len(rest)) + rank.tobytes() + bits.tobytes() + rest.astype(np.uint8).tobytes())
        if not more.any():
            return MAGIC + bytes([len(levels)]) + b"".join(levels)
        rest = rest[more] >> 8


def _levels(codes: bytes) -> list[tuple[int, int, int, int]]:
    """Per level: number of ids, and where its directory, bitmap and chunks begin."""
    if codes[:4] != MAGIC:
        raise ValueError("not a segment of directly addressable codes")
    out, at = [], 5
    for _ in range(codes[4]):
        n = struct.unpack_from("<I", codes, at)[0]
        bits = at + 4 + -(-n // RANK_BITS) * 4
        chunks = bits + -(-n // 8)
        out.append((n, at + 4, bits, chunks))
        at = chunks + n
    return out


def decode_ids(codes: bytes) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, dtype=np.uint32)
    for n, _, bits, chunks in reversed(_levels(codes)):
        low = np.frombuffer(codes, np.uint8, n, chunks).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(codes, np.uint8, -(-n // 8), bits), count=n, bitorder="little")
        low[more.astype(bool)] |= ids << np.uint32(8)
        ids = low
    return ids


def id_at(codes: bytes, i: int) -> int:
    """The id at place ``i``, read without decoding any other."""
    value = 0
    levels = _levels(codes)
    if not 0 <= i < levels[0][0]:
        raise IndexError(i)
    for depth, (_, ranks, bits, chunks) in enumerate(levels):
        value |= codes[chunks + i] << 8 * depth
        if not codes[bits + i // 8] >> i % 8 & 1:
            break
        block = i // RANK_BITS
        before = int.from_bytes(codes[bits + block * RANK_BITS // 8 : bits + i // 8], "little").bit_count()
        inside = (codes[bits + i // 8] & ((1 << i % 8) - 1)).bit_count()
        i = struct.unpack_from("<I", codes, ranks + 4 * block)[0] + before + inside
    return value


def _segment_rows(tokenizer, end_id: int, limit: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder = TaskContext.get().partitionId(), TextEncoder.get(tokenizer.value)
        held, ids, ends, total, number = [], [], [], 0, 0

        def segment() -> pa.RecordBatch:
            values = [[part], [number], [ids], [np.cumsum(ends)], [encode_ids(np.concatenate(held))]]
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["part", "segment", "doc_ids", "ends", "codes"]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names=names)

        for batch in text_slices(batches, limit=SLICE_BYTES):
            flat, offsets = encoder.encode(batch.column("text"))
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), offsets[:-1], offsets[1:], strict=True):
                held.append(np.append(flat[a:b], np.uint32(end_id)))
                ids.append(doc)
                ends.append(len(held[-1]))
                total += ends[-1]
                if total >= limit:
                    yield segment()
                    held, ids, ends, total, number = [], [], [], 0, number + 1
        if ids:
            yield segment()

    return rows


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 1,
    segment_tokens: int = SEGMENT_TOKENS,
    order: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Writes the ids of whole texts in ascending ``order``; returns the stored segments.

    Each document is followed by ``end_id``; NULL and empty texts are that id alone.
    ``order`` names columns of ``docs``, ties go by a hash of the text; the store
    keeps neither them nor any other column besides the ids.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    order = [*order, F.xxhash64("text")]
    keys = [f"order_{i}" for i in range(len(order))]
    narrow = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        *[(F.col(c) if isinstance(c, str) else c).alias(k) for c, k in zip(order, keys, strict=True)],
    )
    ordered = narrow.repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")
    ordered.mapInArrow(_segment_rows(tokenizer, end_id, segment_tokens), SEGMENTS).write.parquet(path)
    return docs.sparkSession.read.schema(SEGMENTS).parquet(path)


def stored_documents(segments: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document, read from its codes.

    ``start`` counts all ids stored before the document; the checksum is over its
    ids as little-endian 32-bit integers.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = decode_ids(row["codes"]).astype("<u4"), row["ends"]
                starts = [0, *ends[:-1]]
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(ends), pa.int64()),
                        pa.array([row["segment"]] * len(ends), pa.int64()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts, pa.int64()),
                        pa.array(np.diff(ends, prepend=0), pa.int64()),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["part", "segment", "doc_id", "inside", "n_tokens", "ids_crc32"],
                )

    documents = segments.mapInArrow(
        rows, "part long, segment long, doc_id long, inside long, n_tokens long, ids_crc32 long"
    )
    # Ids before a part, then before a segment within its part.
    sizes = segments.select("part", "segment", F.element_at("ends", -1).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    before_part = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before_part, F.lit(0)).alias("before_part"))
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "segment", F.coalesce(F.sum("n").over(inside), F.lit(0)).alias("before"))
    return documents.join(starts.join(parts, "part"), ["part", "segment"]).select(
        "doc_id",
        (F.col("before_part") + F.col("before") + F.col("inside")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )


def tokenized_documents(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Stores the ids of all ``documents`` and reads them back."""
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_run_folder(spark, "tokens")
    return stored_documents(write_token_store(table(spark, folder, "documents"), path, tokenizer))
