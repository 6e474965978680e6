"""Training sequences of one length, filled with documents that share their vocabulary.

Every document becomes token ids and an end id.  Stretches that fill a whole
window are sequences by themselves; what remains of each document is packed by
lexical retrieval.  Remainders are ordered by their most telling token, so that
related ones meet, and cut into shards of bounded size.  Each shard has an
inverted index of its own, scored by BM25 with the token counts of the whole
corpus.  A window starts with a seed document and takes its best unused
neighbours until it is full; the last one is cut and its rest seeds the next.
A task's last tokens form sequences with a power of two as length, so that
nothing is padded.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.store import table, written
from salesflow.llm.text_ids import TextEncoder
from salesflow.llm.words import mix, text_slices

WINDOW = 2048
SHARD_TOKENS = 1 << 20
SHARD_DOCUMENTS = 1024
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
_KINDS = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
_NAMES = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]


def _rows(pieces: list[tuple]) -> pa.RecordBatch:
    columns = zip(*pieces, strict=True) if pieces else [[]] * len(_NAMES)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, _KINDS, strict=True)], names=_NAMES)


def _cut_windows(tokenizer, end_id: int, window: int, kind: str):
    """Full windows of each document as sequences; its remainder without a ``sequence_id``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, encoder = TaskContext.get().partitionId() << 33, TextEncoder.get(tokenizer.value)
        for batch in text_slices(batches):
            pieces = []
            flat, offsets = encoder.encode(batch.column("text"))
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), offsets[:-1], offsets[1:], strict=True):
                ids = np.append(flat[a:b], np.uint32(end_id)).astype(kind)
                whole = len(ids) // window * window
                for at in range(0, whole, window):
                    pieces.append((doc, at, ids[at : at + window].tobytes(), len(ids), 2 * number, 0))
                    number += 1
                if whole < len(ids):
                    pieces.append((doc, whole, ids[whole:].tobytes(), len(ids), None, None))
            yield _rows(pieces)

    return rows


def _documents(batch: pa.RecordBatch, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all rows in one array, and where each row's begin (and the last ends)."""
    column = batch.column("ids")
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset : column.offset + len(column) + 1]
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].view(kind), (ends - ends[0]) // size


def _tokens_per_row(tokens: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (token, row) pairs in that order, and how often each occurs."""
    rows = len(ends) - 1
    pair = tokens.astype(np.int64) * rows + np.repeat(np.arange(rows), np.diff(ends))
    pair, count = np.unique(pair, return_counts=True)
    return pair // rows, pair % rows, count


def _frequencies(vocabulary: int, kind: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(vocabulary, np.int64)
        for batch in text_slices(batches, "ids"):
            held += np.bincount(_tokens_per_row(*_documents(batch, kind))[0], minlength=vocabulary)
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], names=["token", "n"])

    return rows


def token_frequencies(remainders: DataFrame, vocabulary: int, kind: str) -> np.ndarray:
    """For every token, the number of remainders that hold it."""
    counts = remainders.select("ids").mapInArrow(_frequencies(vocabulary, kind), "token long, n long")
    total = np.zeros(vocabulary, np.int64)
    for token, n in counts.groupBy("token").agg(F.sum("n")).collect():
        total[token] = n
    return total


def inverse_frequency(held: np.ndarray, rows: int) -> np.ndarray:
    """BM25's weight of each token; those in over half of the rows tell nothing."""
    return np.maximum(np.log((rows - held + 0.5) / (held + 0.5)), 0.0)


class Index:
    """A shard's inverted index: for every token the rows that hold it, with their scores."""

    def __init__(self, tokens: np.ndarray, ends: np.ndarray, weight: np.ndarray, mean_length: float):
        token, row, count = _tokens_per_row(tokens, ends)
        told = weight[token] > 0
        token, row, count = token[told], row[told], count[told]
        length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * np.diff(ends)[row] / mean_length
        self.score = weight[token] * count * (SATURATION + 1) / (count + SATURATION * length)
        self.row, self.rows = row, len(ends) - 1
        _, at, self.postings = np.unique(token, return_inverse=True, return_counts=True)
        self.first = np.cumsum(self.postings) - self.postings
        order = np.argsort(row, kind="stable")
        self.held, self.held_from = at[order], np.searchsorted(row[order], np.arange(self.rows + 1))

    def scores(self, row: int) -> np.ndarray:
        """BM25 of every row for the distinct tokens of ``row``."""
        token = self.held[self.held_from[row] : self.held_from[row + 1]]
        n = self.postings[token]
        places = np.arange(n.sum()) + np.repeat(self.first[token] - np.cumsum(n) + n, n)
        return np.bincount(self.row[places], self.score[places], minlength=self.rows)


def neighbour_order(index: Index) -> Iterator[int]:
    """All rows, each seed followed by its best unused neighbours.

    The caller sends True when a window is full: the row given last is then the
    next seed.  Where no unused neighbour shares a telling token, rows follow
    in their own order.
    """
    unused, seed = np.ones(index.rows, dtype=bool), None
    while unused.any():
        if seed is None:
            seed = int(unused.argmax())
            unused[seed] = False
            if (yield seed):
                continue
        score = np.where(unused, index.scores(seed), -1.0)
        seed = None
        for row in np.argsort(-score, kind="stable")[: unused.sum()].tolist():
            unused[row] = False
            if (yield row):
                seed = row
                break


def _pack(weight, mean_length: float, window: int, kind: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        done, filled = [], 0
        for batch in text_slices(batches, "ids", SHARD_TOKENS * np.dtype(kind).itemsize):
            for shard in (batch.slice(i, SHARD_DOCUMENTS) for i in range(0, batch.num_rows, SHARD_DOCUMENTS)):
                tokens, ends = _documents(shard, kind)
                doc, start, size = (shard.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens"))
                order = neighbour_order(Index(tokens, ends, weight.value, mean_length))
                row = next(order, None)
                while row is not None:
                    at, full = int(ends[row]), False
                    while at < ends[row + 1]:
                        to = min(int(ends[row + 1]), at + window - filled)
                        ids = tokens[at:to].tobytes()
                        done.append((doc[row], start[row] + at - int(ends[row]), ids, size[row], 2 * number + 1, filled))
                        filled, at = filled + to - at, to
                        if filled == window:
                            number, filled, full = number + 1, 0, True
                    try:
                        row = order.send(full)
                    except StopIteration:
                        row = None
                open_pieces = [p for p in done if filled and p[4] == 2 * number + 1]
                yield _rows(done[: len(done) - len(open_pieces)])
                done = open_pieces
        yield _rows(list(_powers_of_two(done, filled, number, np.dtype(kind).itemsize)))

    return rows


def _powers_of_two(pieces: list[tuple], total: int, number: int, size: int) -> Iterator[tuple]:
    """An open window's pieces cut into sequences with falling powers of two as lengths."""
    room = length = 1 << total.bit_length() >> 1
    for doc, start, ids, doc_tokens, _, _ in pieces:
        while ids:
            part, ids = ids[: room * size], ids[room * size :]
            yield doc, start, part, doc_tokens, 2 * number + 1, length - room
            start, room, total = start + len(part) // size, room - len(part) // size, total - len(part) // size
            if not room:
                room = length = 1 << total.bit_length() >> 1
                number += 1


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, window: int = WINDOW) -> DataFrame:
    """Pieces of all documents, laid out in sequences of ``window`` tokens or a power of two.

    A piece has its ``doc_id``, where it starts in the document, its ``ids`` (as
    little-endian 32-bit integers), the document's number of tokens, and its
    sequence and place there.  NULL and empty texts are the end id alone; repeated
    rows are packed each time; other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        text = file.read()
    vocabulary = max(TextEncoder(text).tokenizer.get_vocab_size(), end_id + 1)
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    cut = _cut_windows(spark.sparkContext.broadcast(text), end_id, window, kind)
    pieces = written(narrow.mapInArrow(cut, PIECES), "token-windows")
    remainders = pieces.where("sequence_id IS NULL").drop("sequence_id", "offset")

    held = token_frequencies(remainders, vocabulary, kind)
    totals = remainders.agg(F.count(F.lit(1)), F.avg(F.octet_length("ids") / np.dtype(kind).itemsize)).first()
    weight = inverse_frequency(held, totals[0])
    # A token's chance to be the most telling one of a text grows with its weight.
    chance = (mix(np.arange(1, vocabulary + 1, dtype=np.uint64)) >> np.uint64(11)) / 2.0**53
    rank = np.where(weight > 0, -np.log(chance + 1e-17) / np.maximum(weight, 1e-9), np.inf)
    place = np.argsort(np.argsort(rank))
    shared_place, shared_weight = spark.sparkContext.broadcast(place), spark.sparkContext.broadcast(weight)

    def with_topic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "ids"):
            tokens, ends = _documents(batch, kind)
            topic = pa.array(np.minimum.reduceat(shared_place.value[tokens], ends[:-1]))
            yield pa.RecordBatch.from_arrays([*batch.columns, topic], names=[*batch.schema.names, "topic"])

    order = ["topic", "doc_id", "start"]
    related = remainders.mapInArrow(with_topic, "doc_id long, start long, ids binary, doc_tokens long, topic long")
    related = related.repartitionByRange(*order).sortWithinPartitions(*order)
    packed = related.mapInArrow(_pack(shared_weight, totals[1] or 1.0, window, kind), PIECES)
    return _four_bytes(pieces.where("sequence_id IS NOT NULL").unionAll(packed), kind)


def _four_bytes(pieces: DataFrame, kind: str) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "ids"):
            ids = pa.array([np.frombuffer(b.as_buffer(), kind).astype("<u4").tobytes() for b in batch.column("ids")], pa.binary())
            yield batch.set_column(2, "ids", ids)

    return pieces if kind == "<u4" else pieces.mapInArrow(rows, PIECES)


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where every piece of all ``documents`` lies in sequences of 2048 tokens."""
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(table(spark, folder, "documents"), tokenizer).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
