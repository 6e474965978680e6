"""Words of whole texts as 64-bit keys, computed for a block of texts at once.

A word is a run of bytes outside space and 0x09-0x0D, with A-Z lower-cased.
Equal words have equal keys in every task and run; two different words share
a key with probability 2^-64.  Texts are taken in slices of a few megabytes
and very long ones in pieces cut between words, so memory stays bounded while
every byte is read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
PIECE_BYTES = 1 << 20
LONG_WORD = 1 << 16

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER = 0xD6E8FEB86659FD93
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


def _powers(base: int) -> np.ndarray:
    steps = np.full(PIECE_BYTES + LONG_WORD + 2, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class _Tables:
    """Position weights and byte values, built once in each Python worker."""

    up: np.ndarray | None = None

    @classmethod
    def get(cls) -> type[_Tables]:
        if cls.up is None:
            cls.space = np.zeros(256, dtype=bool)
            cls.space[[0x20, *range(0x09, 0x0E)]] = True
            cls.byte = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
            cls.exact = cls.byte.copy()
            cls.byte[65:91] = cls.byte[97:123]
            cls.down = _powers(_INVERSE)
            cls.up = _powers(_MULTIPLIER)
        return cls


@dataclass
class Words:
    """The words of some texts: ``key`` and, per text, where its words begin."""

    key: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def text(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices of about ``limit`` bytes of text
    (one row at least)."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each; NULL reads as empty."""
    if pa.types.is_null(texts.type):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32) if offsets else np.zeros(1)
    ends = ends[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or not len(ends) or ends[-1] == ends[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def bounds(data: np.ndarray, offsets: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end byte of every word; words end where texts do."""
    inside = ~space[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _piece_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool) -> np.ndarray:
    t = _Tables.get()
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((t.byte if fold else t.exact)[data] * t.up[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * t.down[start])


def _long_key(data: np.ndarray, fold: bool) -> np.uint64:
    word = data.tobytes()
    digest = hashlib.blake2b(word.lower() if fold else word, digest_size=8).digest()
    return np.frombuffer(digest, dtype=np.uint64)[0]


def keys_between(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = True) -> np.ndarray:
    """Keys of the byte ranges [start, end), which ascend and don't overlap.

    ``fold`` gives A-Z and a-z the same keys.
    """
    key = np.zeros(len(start), dtype=np.uint64)
    long = np.flatnonzero(end - start > LONG_WORD)
    for i in long:
        key[i] = _long_key(data[start[i] : end[i]], fold)
    at = 0
    while at < len(start):
        if end[at] - start[at] > LONG_WORD:
            at += 1
            continue
        origin = start[at]
        to = max(int(np.searchsorted(end, origin + PIECE_BYTES, side="right")), at + 1)
        stop = long[np.searchsorted(long, at)] if len(long) and long[-1] >= at else to
        to = min(to, stop)
        key[at:to] = _piece_keys(data[origin : end[to - 1]], start[at:to] - origin, end[at:to] - origin, fold)
        at = to
    return key


def words_of(texts: pa.Array) -> Words:
    """The words of every text, in order."""
    data, offsets = text_bytes(texts)
    start, end = bounds(data, offsets, _Tables.get().space)
    return Words(keys_between(data, start, end), np.searchsorted(start, offsets))
