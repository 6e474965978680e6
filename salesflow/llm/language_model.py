"""Scores texts with a language model that mixes bit predictors.

Words are coded in bits: the commonest by their rank, all others by an escape
and then by their spelling or, once seen, their count.  For each bit, one predictor per context (the last few
symbols) gives the odds it has seen in the corpus.  Every context has counts of
its own, in a table that grows with the corpus and is never held whole.  A
word's probability depends on the two words before it alone, so it is worked out
where their counts are: blocks of texts send their distinct runs of three words
there and get one number back for each.  Rare words are spelled once, however
many texts hold them.  A gate chosen by how
often each context was seen picks the weights that combine the predictions;
the weights are learned online on documents whose bits the predictors haven't
counted, and a last table refines the result by how such predictions turned
out.  Every word's probability is a blend of this model and plain word
frequencies; each text weighs the possible shares of the two by how well they do
on it.  The product over all words is the probability of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.samples import fold
from salesflow.llm.store import shuffles_dropped, table, written
from salesflow.llm.words import _Tables, bounds, keys_between, mix, text_bytes, text_slices

RANKED_WORDS = 65_533
PREDICTORS = 3
LETTERS_BACK = (1, 2, 4)
CODE_BITS = 19
SPELL_FROM = 4096
BLOCK_BYTES = 4 << 20
SPLIT_TOKENS = 1 << 21
WORDS_AT_ONCE = 1 << 20
SYMBOLS_AT_ONCE = 1 << 16
LETTERS_AT_ONCE = 1 << 19
SCORED, COUNTED, TUNING = 0, 1, 2
HELD_BACK = 16
GATES = 128
BINS = 33
RATE = 0.05
STEP_SYMBOLS = 10_000
SHARES = (0.001, 0.05, 0.2, 0.4, 0.6, 0.8, 0.95, 0.999)
END = np.uint64(0)
SPELLED = 1
_CODE, _BEFORE, _LAST = np.uint64((1 << CODE_BITS) - 1), np.uint64(CODE_BITS), np.uint64(CODE_BITS + 16)
BLOCK = "block long, doc_id array<long>, use array<long>, first array<long>, bytes array<long>, symbols binary, rare binary"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words with an ``END`` after each text, where texts begin among
    them, and the bytes, first and last place of the words (0 for ends)."""
    data, offsets = text_bytes(texts)
    start, end = bounds(data, offsets, _Tables.get().space)
    first = np.searchsorted(start, offsets)
    after = first[1:]
    key = np.insert(keys_between(data, start, end) | np.uint64(1), after, END)
    return key, first + np.arange(len(first)), data, np.insert(start, after, 0), np.insert(end, after, 0)


def _spellings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters of the words in a row (their byte's rank, 2 on; 1 ends a word) and where words begin."""
    size = end - start
    first = np.concatenate(([0], np.cumsum(size + 1)))
    symbol = np.ones(first[-1], dtype=np.uint32)
    inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    symbol[np.repeat(first[:-1], size) + inside] = _LETTER[data[np.repeat(start, size) + inside]]
    return symbol, first


_COMMON = b"etaoinshrdlucmfwygpbvkxqjz\xc3"
_LETTER = np.zeros(256, dtype=np.uint32)
_LETTER[list(_COMMON)] = np.arange(2, 2 + len(_COMMON))
_LETTER[[b for b in range(256) if b not in _COMMON]] = np.arange(2 + len(_COMMON), 258)
_LETTER[65:91] = _LETTER[97:123]


def _bits_of(symbol: np.ndarray) -> np.ndarray:
    """Codes of ``CODE_BITS`` bits, in the order of the symbols.

    A symbol is its length in bits (four bits) and then all bits but the first;
    zeros fill the rest.
    """
    length = np.zeros(len(symbol), dtype=np.uint64)
    for i in range(1, 16):
        length += symbol >= (1 << i)
    rest = symbol.astype(np.uint64) - (np.uint64(1) << length)
    return length << np.uint64(15) | rest << (np.uint64(15) - length)


def _sizes(code: np.ndarray) -> np.ndarray:
    """How many bits of each code are its symbol's."""
    return (code >> np.uint64(15) & np.uint64(15)).astype(np.int8) + np.int8(4)


def _symbols(code: np.ndarray) -> np.ndarray:
    """The symbols of some codes."""
    length = code >> np.uint64(15) & np.uint64(15)
    return (np.uint64(1) << length | (code & np.uint64(0x7FFF)) >> (np.uint64(15) - length)).astype(np.int64)


def _back(symbol: np.ndarray, first: np.ndarray, order: int) -> np.ndarray:
    """The symbol ``order`` places before each one in its sequence, 0 where there is none."""
    back = np.zeros(len(symbol), dtype=np.uint64)
    back[order:] = symbol[:-order]
    back[np.arange(len(symbol)) - np.repeat(first[:-1], np.diff(first)) < order] = 0
    return back


def _after_two(symbol: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each word's code below the word before it and the one before that, whole and unhashed."""
    return _back(symbol, first, 1) << _LAST | _back(symbol, first, 2) << _BEFORE | _bits_of(symbol)


def _after_one(keys: np.ndarray) -> np.ndarray:
    """Keys of :func:`_after_two` with the last word alone as context."""
    return keys >> _LAST << _BEFORE | keys & _CODE


def _after_letters(symbol: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """For each of ``LETTERS_BACK``, every letter's code below the last letters of its word, whole and unhashed."""
    code, context, out = _bits_of(symbol), np.zeros(len(symbol), dtype=np.uint64), []
    for order in range(1, max(LETTERS_BACK) + 1):
        context |= _back(symbol, first, order) << np.uint64(9 * (order - 1))
        if order in LETTERS_BACK:
            out.append(np.uint64(len(out) << 60) | context << _BEFORE | code)
    return out


def _odds(keys: np.ndarray, counts: np.ndarray, wanted: np.ndarray | slice = slice(None)) -> np.ndarray:
    """By bit place and wanted key: the odds of the key's own bit in its context, and how often that was seen.

    ``keys`` ascend and hold all that followed their contexts.  Odds are in
    steps of 1/256, above two bits for the times seen.
    """
    size = _sizes(keys[wanted])
    out = np.zeros((CODE_BITS, len(size)), dtype=np.int16)
    before = None
    for depth in range(CODE_BITS + 1):
        node = keys >> np.uint64(CODE_BITS - depth)
        starts = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1])))
        own = np.repeat(np.add.reduceat(counts, starts), np.diff(np.append(starts, len(keys))))[wanted]
        if depth:
            at = np.flatnonzero(size >= depth)
            n, total = own[at], before[at]
            odds = np.rint(np.log((n + 0.2) / (total - n + 0.2)) * 256).astype(np.int16)
            out[depth - 1, at] = odds * 4 + (total > 0) + (total > 2) + (total > 20)
        before = own
    return out


def _by_context(keys: np.ndarray) -> Iterator[slice]:
    """Slices of ascending keys that hold whole contexts: about ``SYMBOLS_AT_ONCE`` keys, or one context."""
    at = 0
    while at < len(keys):
        to = min(at + SYMBOLS_AT_ONCE, len(keys))
        if to < len(keys):
            to = int(np.searchsorted(keys, keys[to] & ~_CODE))
            to = to if to > at else int(np.searchsorted(keys, keys[at] | _CODE, side="right"))
        yield slice(at, to)
        at = to


@dataclass
class Coder:
    """Ranks of the commonest words and their counts in the corpus."""

    keys: np.ndarray
    counts: np.ndarray

    def __post_init__(self) -> None:
        self.symbols = np.empty(len(self.keys), dtype=np.uint32)
        self.symbols[np.argsort(-self.counts, kind="stable")] = np.arange(2, len(self.keys) + 2)

    def find(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of the tokens (``SPELLED`` for the rest) and their places in ``keys``."""
        if not len(self.keys):
            return np.full(len(key), SPELLED, dtype=np.uint32), np.zeros(len(key), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.symbols[at], np.uint32(SPELLED)), at


@dataclass
class Stream:
    """Codes of some symbols, and for each predictor the keys or places of their odds."""

    code: np.ndarray
    keys: list[np.ndarray]
    gates: int
    odds: list[np.ndarray] | None = None

    def slices(self, size: int = SYMBOLS_AT_ONCE) -> Iterator[slice]:
        """All symbols, ``size`` at a time, so that what is worked out for their bits stays small."""
        return (slice(at, at + size) for at in range(0, len(self.code), size))

    def bits(self, part: slice) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
        """For every bit place: the symbols that have it, the bit, the gate and each predictor's odds of a 1."""
        code, keys = self.code[part], [k[part] for k in self.keys]
        size = _sizes(code)
        for depth in range(CODE_BITS):
            at = np.flatnonzero(size > depth)
            if not len(at):
                return
            bit = (code[at] >> np.uint64(CODE_BITS - 1 - depth) & np.uint64(1)).astype(np.int8)
            packed = [odds[depth].take(k[at]) for odds, k in zip(self.odds, keys, strict=True)]
            gate = (packed[0] & 3) * 16 + (packed[1] & 3) * 4 + (packed[2] & 3) + self.gates
            sign = (bit * 2 - 1).astype(np.float32) / 256
            yield at, bit, gate, [(p >> 2) * sign for p in packed]


def _letters(words: pa.Table, limit: int = LETTERS_AT_ONCE) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Stream]]:
    """The words in the order of their keys, in slices of about ``limit`` bytes, with
    where the words of each slice begin among its letters, and these letters."""
    order = np.argsort(words.column("key").to_numpy().view(np.uint64))
    for part in text_slices(iter(words.take(pa.array(order)).combine_chunks().to_batches()), "word", limit):
        data, ends = text_bytes(part.column("word"))
        letters, begins = _spellings(data, ends[:-1], ends[1:])
        yield part, begins, Stream(_bits_of(letters), _after_letters(letters, begins), GATES // 2)


def _distinct(words: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the words' letters in ascending order, and how often each occurs."""
    found = [np.unique(k, return_counts=True) for *_, letters in _letters(words) for k in letters.keys]
    return _summed([k for k, _ in found], [n for _, n in found])


@dataclass
class Mixer:
    """Weights by gate; refined odds by gate and prediction."""

    weights: np.ndarray
    refined: np.ndarray | None = None

    @classmethod
    def untuned(cls) -> Mixer:
        weights = np.zeros((GATES, PREDICTORS + 1), dtype=np.float32)
        weights[: GATES // 2, :PREDICTORS] = 0.7, 0.2, 0.2
        weights[GATES // 2 :, :PREDICTORS] = 0.2, 0.3, 0.5
        return cls(weights)

    def mixed(self, gate: np.ndarray, x: list[np.ndarray]) -> np.ndarray:
        z = self.weights[:, PREDICTORS].take(gate)
        for k, odds in enumerate(x):
            z += self.weights[:, k].take(gate) * odds
        return np.clip(z, -14, 14)

    def cell(self, gate: np.ndarray, z: np.ndarray) -> np.ndarray:
        return gate.astype(np.int64) * BINS + np.rint(np.clip(z, -8, 8) * 2).astype(np.int64) + BINS // 2

    def log_probability(self, stream: Stream) -> np.ndarray:
        """Natural logarithm of each symbol's probability."""
        total = np.zeros(len(stream.code))
        for part in stream.slices():
            for at, bit, gate, x in stream.bits(part):
                z = self.mixed(gate, x)
                if self.refined is not None:
                    z = (z + self.refined[self.cell(gate, z)]) / 2
                total[part][at] -= np.log1p(np.exp(np.where(bit == 1, -z, z)))
        return total

    def learn(self, stream: Stream, part: slice, squares: np.ndarray, rate: float = RATE) -> None:
        """One online step of the weights for every bit place."""
        for _, bit, gate, x in stream.bits(part):
            error = bit - 1 / (1 + np.exp(-self.mixed(gate, x)))
            n = np.bincount(gate, minlength=GATES) + 1
            slope = np.column_stack([np.bincount(gate, error * v, GATES) / n for v in x] + [np.bincount(gate, error, GATES) / n])
            squares += slope**2
            self.weights += (rate * slope / np.sqrt(squares)).astype(np.float32)


def blended(mixed: np.ndarray, plain: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural logarithm of each text's probability from those of its tokens in two models.

    A token's probability is a fixed share of one model's and the rest of the
    other's; a text's is the mean over all ``SHARES``.
    """
    by_share = [np.add.reduceat(np.logaddexp(mixed + np.log(s), plain + np.log(1 - s)), first[:-1]) for s in SHARES]
    return np.logaddexp.reduce(by_share, axis=0) - np.log(len(SHARES))


def token_counts(docs: DataFrame, parts: int) -> DataFrame:
    """Every distinct token of all texts with its ``key`` and a spelling (``word``), ends included.

    ``counted`` and ``tuning`` are its numbers in texts of either ``use``.
    """

    def dealt(held: list[tuple]) -> pa.RecordBatch:
        key, words, counted, tuning = _merged(*zip(*held, strict=True))
        found = []
        for p, at in _dealt(key, parts):
            data, ends = text_bytes(words.take(pa.array(at)))
            found.append((p, _packed(key[at]), _stored(data), *map(_stored, (np.diff(ends), counted[at], tuning[at]))))
        columns = map(pa.array, zip(*found, strict=True))
        return pa.RecordBatch.from_arrays(list(columns), names=["part", "keys", "words", "sizes", "counted", "tuning"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in text_slices(batches, limit=8 << 20):
            key, first, data, start, end = tokens(batch.column("text"))
            key, one, *counts = _by_use(key, first, batch.column("use").to_numpy())
            size = (end - start)[one]
            ends = np.concatenate(([0], np.cumsum(size)))
            places = np.arange(ends[-1]) + np.repeat(start[one] - ends[:-1], size)
            held.append((key, _binary(data[places], ends), *counts))
            if sum(len(h[0]) for h in held) > WORDS_AT_ONCE:
                yield dealt(held)
                held = []
        if held:
            yield dealt(held)

    def summed(rows: pa.Table) -> pa.Table:
        sizes = [np.concatenate(([0], np.cumsum(_numbers(n)))) for n in rows.column("sizes")]
        words = [_binary(_numbers(w, np.uint8), ends) for w, ends in zip(rows.column("words"), sizes, strict=True)]
        counts = ([_numbers(n) for n in rows.column(c)] for c in ("counted", "tuning"))
        key, words, *counts = _merged([_keys(k) for k in rows.column("keys")], words, *counts)
        return pa.table([pa.array(key.view(np.int64)), words, *map(pa.array, counts)], names=["key", "word", "counted", "tuning"])

    found = docs.select("text", "use").mapInArrow(
        rows, "part long, keys binary, words binary, sizes binary, counted binary, tuning binary"
    )
    return found.groupBy("part").applyInArrow(summed, "key long, word binary, counted long, tuning long")


def _merged(keys: list[np.ndarray], words: list[pa.Array], *counts: list[np.ndarray]) -> tuple:
    """Distinct keys with one of their words and the sums of their counts."""
    key, one, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    sums = (np.bincount(which, np.concatenate(n), len(key)).astype(np.int64) for n in counts)
    return key, pa.concat_arrays(words).take(pa.array(one)), *sums


def _by_use(key: np.ndarray, first: np.ndarray, use: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys, a place of each, and its numbers in texts to count and to tune on."""
    key, one, which = np.unique(key, return_index=True, return_inverse=True)
    use = np.repeat(use, np.diff(first))
    return key, one, *(np.bincount(which, use == u, len(key)).astype(np.int64) for u in (COUNTED, TUNING))


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, buffers)


def _stored(numbers: np.ndarray) -> bytes:
    """Compressed numbers after their size in bytes."""
    return numbers.nbytes.to_bytes(8, "little") + pa.compress(numbers.tobytes(), "zstd", asbytes=True)


def _packed(keys: np.ndarray) -> bytes:
    """Ascending keys as steps, sorted by byte place so that they compress."""
    return _stored(np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T)


def _keys(packed: pa.Scalar) -> np.ndarray:
    steps = _numbers(packed, np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(np.uint64).ravel(), dtype=np.uint64)


def _numbers(packed: pa.Scalar, kind: type = np.int64) -> np.ndarray:
    data = packed.as_buffer()
    size = int.from_bytes(data[:8].to_pybytes(), "little")
    return np.frombuffer(pa.decompress(data[8:], size, "zstd"), kind)


def _dealt(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of the keys that belong to each part, in order."""
    part = (mix(keys.copy()) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=parts))
    return ((p, order[a:b]) for p, (a, b) in enumerate(zip([0, *ends[:-1]], ends, strict=True)) if b > a)


def _summed(keys: list[np.ndarray], *counts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Distinct keys in ascending order with the sums of their counts."""
    key = np.concatenate(keys)
    order = np.argsort(key, kind="stable")
    key = key[order]
    starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    return key[starts], *(np.add.reduceat(np.concatenate(n)[order], starts) for n in counts)


def _block(number: int, doc_ids: pa.Array, use: np.ndarray, texts: pa.Array, coder: Coder) -> pa.RecordBatch:
    """The symbols of some texts as one row, with the keys of words without a rank."""
    key, first, *_ = tokens(texts)
    symbol, _ = coder.find(key)
    lists = doc_ids.to_pylist(), use.tolist(), first.tolist(), np.diff(text_bytes(texts)[1]).tolist()
    packed = symbol.astype(np.uint16).view(np.uint8).reshape(-1, 2).T, key[symbol == SPELLED]
    columns = [pa.array([number]), *(pa.array([v], pa.list_(pa.int64())) for v in lists), *(pa.array([_stored(v)]) for v in packed)]
    return pa.RecordBatch.from_arrays(columns, names=["block", "doc_id", "use", "first", "bytes", "symbols", "rare"])


def _words(blocks: pa.RecordBatch | pa.Table, row: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """A block's symbols, and where its texts begin among them."""
    halves = np.ascontiguousarray(_numbers(blocks.column("symbols")[row], np.uint8).reshape(2, -1).T)
    return halves.view(np.uint16).ravel().astype(np.uint32), np.array(blocks.column("first")[row].as_py())


def text_blocks(docs: DataFrame, coder, tuning_blocks: int) -> DataFrame:
    """All texts in blocks, as they are read; those to tune on once more, in blocks with negative numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, limit=BLOCK_BYTES):
            yield _block(number, batch.column("doc_id"), batch.column("use").to_numpy(), batch.column("text"), coder.value)
            number += 1

    def dealt(rows: pa.Table) -> pa.Table:
        number, again = rows.column("tuning_block")[0].as_py(), np.full(len(rows), SCORED)
        block = _block(number, rows.column("doc_id"), again, rows.column("text").combine_chunks(), coder.value)
        return pa.Table.from_batches([block])

    number = (-1 - F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(tuning_blocks))).cast("long")
    tuning = docs.where(F.col("use") == TUNING).withColumn("tuning_block", number)
    return docs.mapInArrow(read, BLOCK).unionAll(tuning.groupBy("tuning_block").applyInArrow(dealt, BLOCK))


def _homes(keys: np.ndarray, splits: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of the keys in each part: by last word, and for common ones by the word before it too."""
    last = keys >> _LAST
    return _dealt(last << np.uint64(16) | mix(keys >> _BEFORE & np.uint64(0xFFFF)) % splits[last.astype(np.int64)], parts)


def _word_contexts(blocks: DataFrame, splits, parts: int) -> DataFrame:
    """One row for each part of the word contexts: what follows them in every block, with counts.

    A part has all that follows two words.  All that follows one word is in the
    same part too, unless the word is so common that ``splits`` deals it to several.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                symbol, first = _words(batch, row)
                use, own = np.array(batch.column("use")[row].as_py()), batch.column("block")[row].as_py()
                keys, _, counted, tuning = _by_use(_after_two(symbol, first), first, use)
                homes = _homes(keys, splits.value, parts)
                found = [(p, own, _packed(keys[at]), _stored(counted[at]), _stored(tuning[at])) for p, at in homes]
                columns = map(pa.array, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(list(columns), names=["part", "block", "keys", "counted", "tuning"])

    asked = blocks.mapInArrow(rows, "part long, block long, keys binary, counted binary, tuning binary")
    return asked.groupBy("part").agg(F.collect_list(F.struct("block", "keys", "counted", "tuning")).alias("asked"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For every part: its number, blocks, their keys, and all distinct keys with their counts of either use."""
    for batch in batches:
        for part, asked in zip(batch.column("part").to_pylist(), batch.column("asked"), strict=True):
            rows = asked.values
            keys = [_keys(k) for k in rows.field("keys")]
            counts = ([_numbers(n) for n in rows.field(c)] for c in ("counted", "tuning"))
            yield part, rows.field("block").to_pylist(), keys, *_summed(keys, *counts)


def _shared_followers(contexts: DataFrame, splits) -> tuple[np.ndarray, ...]:
    """Counts of what follows each word that is dealt to several parts, summed over them.

    These are few words, with at most ``RANKED_WORDS`` and two followers each.
    """
    if splits.value.max() == 1:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, key, counted, tuning in _parts(batches):
            at = np.flatnonzero(splits.value[(key >> _LAST).astype(np.int64)] > 1)
            if len(at):
                one, *counts = _summed([_after_one(key[at])], [counted[at]], [tuning[at]])
                yield pa.RecordBatch.from_arrays([pa.array(one.view(np.int64)), *map(pa.array, counts)], names=["key", "counted", "tuning"])

    found = contexts.mapInArrow(rows, "key long, counted long, tuning long").groupBy("key")
    found = found.agg(F.sum("counted").alias("counted"), F.sum("tuning").alias("tuning")).orderBy("key").toArrow()
    return found.column("key").to_numpy().view(np.uint64), *(found.column(c).to_numpy() for c in ("counted", "tuning"))


def _followers_of_one(key: np.ndarray, n: np.ndarray, splits: np.ndarray, shared: tuple, held: bool) -> tuple[np.ndarray, np.ndarray]:
    """What follows the last words of a part's keys in all texts, with counts (those to tune on if ``held``)."""
    last = key >> _LAST
    own = splits[last.astype(np.int64)] == 1
    common = np.isin(shared[0] >> _BEFORE, last[~own])
    more = shared[1][common] + shared[2][common] * held
    return _summed([_after_one(key[own]), shared[0][common]], [n[own], more])


def _tuning_odds(contexts: DataFrame, splits, shared) -> DataFrame:
    """Odds of all keys in the tuning blocks, from the other texts learned from."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, blocks, keys, key, counted, _ in _parts(batches):
            asked = [(block, own) for block, own in zip(blocks, keys, strict=True) if block < 0]
            if not asked:
                continue
            one, n = _followers_of_one(key, counted, splits.value, shared.value, False)
            wanted = np.unique(np.concatenate([own for _, own in asked]))
            odds = _odds(one, n, np.searchsorted(one, _after_one(wanted))), _odds(key, counted, np.searchsorted(key, wanted))
            odds = np.concatenate(odds)
            for block, own in asked:
                row = [block], [_packed(own)], [_stored(odds[:, np.searchsorted(wanted, own)])]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, row)), names=["block", "keys", "odds"])

    return contexts.mapInArrow(rows, "block long, keys binary, odds binary")


def _word_probabilities(contexts: DataFrame, splits, shared, plain, model) -> DataFrame:
    """Natural logarithm of the probability of every block's words after the two before them.

    In 32 bits each, as these are most of what goes back to the blocks.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, blocks, keys, key, counted, tuning in _parts(batches):
            n, found = counted + tuning, np.empty(len(key), dtype=np.float32)
            one, after_one = _followers_of_one(key, n, splits.value, shared.value, True)
            odds = _odds(one, after_one)
            for at in _by_context(key):
                code = key[at] & _CODE
                places = [_symbols(code) - 1, np.searchsorted(one, _after_one(key[at])), np.arange(len(code))]
                found[at] = model.value.log_probability(Stream(code, places, 0, [plain.value, odds, _odds(key[at], n[at])]))
            for block, own in zip(blocks, keys, strict=True):
                if block >= 0:
                    row = [block], [part], [_stored(found[np.searchsorted(key, own)])]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, row)), names=["block", "part", "found"])

    return contexts.mapInArrow(rows, "block long, part long, found binary")


def _asked(blocks: DataFrame, parts: int) -> DataFrame:
    """What follows each run of letters in every block of words, with counts, dealt into parts by key."""

    def asked(block: pa.Table) -> pa.Table:
        use, own = block.column("use")[0].as_py(), block.column("block")[0].as_py()
        keys, n = _distinct(block)
        rows = [(p, use, own, _packed(keys[at]), _stored(n[at])) for p, at in _dealt(keys, parts)]
        return pa.table(list(map(pa.array, zip(*rows, strict=True))), names=["part", "use", "block", "keys", "n"])

    return blocks.groupBy("use", "block").applyInArrow(asked, "part long, use long, block long, keys binary, n binary")


def _context_counts(asked: DataFrame, parts: int) -> DataFrame:
    """The counts of all blocks by key, each context's in one part.

    Keys are summed before their contexts meet, so that a common context
    brings each of its symbols once, not once for every block.
    """

    def summed(rows: pa.Table) -> pa.Table:
        keys, uses = [_keys(k) for k in rows.column("keys")], rows.column("use").to_pylist()
        n = [_numbers(n) for n in rows.column("n")]
        by_use = [[own * (use == wanted) for own, use in zip(n, uses, strict=True)] for wanted in (COUNTED, TUNING)]
        key, counted, tuning = _summed(keys, *by_use)
        part, found = rows.column("part")[0].as_py(), []
        for home, at in _dealt(key >> np.uint64(CODE_BITS), parts):
            found.append((home, part, _packed(key[at]), _stored(counted[at]), _stored(tuning[at])))
        return pa.table(list(map(pa.array, zip(*found, strict=True))), names=["home", "part", "keys", "counted", "tuning"])

    schema = "home long, part long, keys binary, counted binary, tuning binary"
    return asked.select("part", "use", "keys", "n").groupBy("part").applyInArrow(summed, schema)


def _answers(asked: DataFrame, counts: DataFrame, tuning: bool) -> DataFrame:
    """The odds of all keys in the blocks to score, from all words learned from.

    With ``tuning``, those of the tuning blocks, from the other words.
    """

    def of_contexts(rows: pa.Table) -> pa.Table:
        keys, parts = [_keys(k) for k in rows.column("keys")], rows.column("part").to_pylist()
        key, part = np.concatenate(keys), np.repeat(parts, [len(k) for k in keys])
        counted, held = (np.concatenate([_numbers(n) for n in rows.column(c)]) for c in ("counted", "tuning"))
        order = np.argsort(key)
        key, part, wanted = key[order], part[order], np.flatnonzero(held[order] > 0) if tuning else np.arange(len(key))
        n = (counted if tuning else counted + held)[order]
        odds, key, part, found = _odds(key, n, wanted), key[wanted], part[wanted], []
        order = np.argsort(part, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            if len(at):
                found.append((int(part[at[0]]), _packed(key[at]), _stored(odds[:, at])))
        schema = pa.schema([("part", pa.int64()), ("keys", pa.binary()), ("odds", pa.binary())])
        return pa.Table.from_pylist([dict(zip(schema.names, row, strict=True)) for row in found], schema)

    def of_blocks(asked: pa.Table, known: pa.Table) -> pa.Table:
        keys = [_keys(k) for k in known.column("keys")]
        odds = np.concatenate([_numbers(o, np.int16).reshape(CODE_BITS, -1) for o in known.column("odds")], axis=1)
        key = np.concatenate(keys)
        order = np.argsort(key)
        key, odds = key[order], odds[:, order]
        own = [_stored(odds[:, np.searchsorted(key, _keys(k))]) for k in asked.column("keys")]
        return asked.select(["use", "block", "part"]).append_column("odds", pa.array(own, pa.binary()))

    known = counts.groupBy("home").applyInArrow(of_contexts, "part long, keys binary, odds binary")
    asked = asked.where(F.col("use") == (TUNING if tuning else SCORED))
    asked = asked.select("part", "use", "block", "keys").groupBy("part")
    return asked.cogroup(known.groupBy("part")).applyInArrow(of_blocks, "use long, block long, part long, odds binary")


def _with_odds(
    blocks: DataFrame, answers: DataFrame, parts: int, found, schema: str, limit: int = LETTERS_AT_ONCE
) -> DataFrame:
    """``found`` of every block's words and letters, whose keys have become places in their odds.

    It gets about ``limit`` bytes of words at a time.
    """

    def of_block(block: pa.Table, answers: pa.Table) -> pa.Table:
        keys, _ = _distinct(block)
        odds, own = np.zeros((CODE_BITS, len(keys)), dtype=np.int16), dict(_dealt(keys, parts))
        for part, packed in zip(answers.column("part").to_pylist(), answers.column("odds"), strict=True):
            odds[:, own[part]] = _numbers(packed, np.int16).reshape(CODE_BITS, -1)
        tables = []
        for words, begins, letters in _letters(block, limit):
            letters.keys = [np.searchsorted(keys, k) for k in letters.keys]
            letters.odds = [odds] * PREDICTORS
            tables.append(found(letters, words, begins))
        return pa.concat_tables(tables)

    return blocks.groupBy("use", "block").cogroup(answers.groupBy("use", "block")).applyInArrow(of_block, schema)


def _words_with_odds(blocks: DataFrame, plain, found, schema: str) -> DataFrame:
    """``found`` of the words of every tuning block, which has its odds in ``answers``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, answers in enumerate(batch.column("answers")):
                symbol, first = _words(batch, row)
                keys = np.concatenate([_keys(k) for k in answers.values.field("keys")])
                odds = [_numbers(o, np.int16).reshape(2 * CODE_BITS, -1) for o in answers.values.field("odds")]
                odds, order = np.concatenate(odds, axis=1), np.argsort(keys)
                at = order[np.searchsorted(keys[order], _after_two(symbol, first))]
                odds = [plain.value, odds[:CODE_BITS], odds[CODE_BITS:]]
                yield from found(Stream(_bits_of(symbol), [symbol - 1, at, at], 0, odds)).to_batches()

    return blocks.mapInArrow(rows, schema)


def _tuned(context, with_odds) -> Mixer:
    """Learns the weights online in every block and averages them, then the refining table."""

    def learned(stream: Stream, *_) -> pa.Table:
        own, squares = Mixer.untuned(), np.full((GATES, PREDICTORS + 1), 1e-4)
        for part in stream.slices(STEP_SYMBOLS):
            own.learn(stream, part, squares)
        return pa.table({"n": [len(stream.code)], "weights": [own.weights.astype(np.float32).tobytes()]})

    rows = with_odds(learned, "n long, weights binary").collect()
    if not rows:
        return Mixer.untuned()
    weights = sum(np.frombuffer(r.weights, np.float32) * r.n for r in rows) / sum(r.n for r in rows)
    mixer = Mixer(weights.reshape(GATES, PREDICTORS + 1).astype(np.float32))
    mixing = context.broadcast(mixer)

    def outcomes(stream: Stream, *_) -> pa.Table:
        own, counts = mixing.value, np.zeros(GATES * BINS * 2, dtype=np.int64)
        for part in stream.slices():
            for _, bit, gate, x in stream.bits(part):
                counts += np.bincount(own.cell(gate, own.mixed(gate, x)) * 2 + bit, minlength=len(counts))
        return pa.table({"counts": [counts.tobytes()]})

    rows = with_odds(outcomes, "counts binary").collect()
    counts = sum(np.frombuffer(r.counts, np.int64) for r in rows).reshape(-1, 2)
    expected = 1 / (1 + np.exp(-(np.tile(np.arange(BINS), GATES) - BINS // 2) / 2))
    mixer.refined = np.log((counts[:, 1] + 10 * expected) / (counts[:, 0] + 10 * (1 - expected))).astype(np.float32)
    return mixer


def _spelled_words(counts: DataFrame, coder) -> DataFrame:
    """``key``, ``n`` and the spelling's log10 probability (``spelled``) of all words without a rank.

    Spelling is learned from all words but the ``SPELL_FROM`` commonest, each
    taken once among the texts to count and once among those to tune on.
    """
    context = counts.sparkSession.sparkContext

    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("key").to_numpy().view(np.uint64)
            symbol, _ = coder.value.find(key)
            rare = (symbol == SPELLED) | (symbol >= SPELL_FROM) & (key != END)
            chosen = [symbol == SPELLED, *(rare & (batch.column(c).to_numpy() > 0) for c in ("counted", "tuning"))]
            for use, at in zip((SCORED, COUNTED, TUNING), chosen, strict=True):
                own = batch.filter(pa.array(at))
                yield own.append_column("use", pa.array(np.full(len(own), use)))

    size = counts.agg(F.sum(F.octet_length("word"))).first()[0] or 0
    parts = size // BLOCK_BYTES + 1
    words = counts.mapInArrow(uses, "key long, word binary, counted long, tuning long, use long")
    blocks = words.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(parts)).cast("long"))
    asked = written(_asked(blocks, parts), "letters", packed=True)
    seen = written(_context_counts(asked, parts), "letter-counts", packed=True)
    tuning, held = written(_answers(asked, seen, True), "letter-odds", packed=True), blocks.where(F.col("use") == TUNING)
    # Weights are learned in steps through a whole block, which has but the words of few texts.
    learns = lambda found, schema: _with_odds(held, tuning, parts, found, schema, limit=1 << 31)
    model = context.broadcast(_tuned(context, learns))

    def spelled(letters: Stream, words: pa.RecordBatch, begins: np.ndarray) -> pa.Table:
        found = np.add.reduceat(model.value.log_probability(letters), begins[:-1]) / np.log(10)
        n = words.column("counted").to_numpy() + words.column("tuning").to_numpy()
        return pa.table([words.column("key"), pa.array(n), pa.array(found)], names=["key", "n", "spelled"])

    wanted = blocks.where(F.col("use") == SCORED)
    return _with_odds(wanted, _answers(asked, seen, False), parts, spelled, "key long, n long, spelled double")


def text_scores(docs: DataFrame, learns: Column) -> DataFrame:
    """Probabilities of every whole text, learned from the documents where ``learns``.

    ``score`` is the model's log10 probability and ``bits_per_byte`` the same per
    byte of text; ``base_score`` is that of single token counts with one added to
    each.  ``n_tokens`` counts words and the end, ``n_known`` those seen while
    learning and ``train_tokens`` all tokens learned from.  NULL reads as empty.
    Counts and tables cover all documents learned from; one in ``HELD_BACK``
    tunes the weights before its own counts are added.  Words past the ``RANKED_WORDS`` commonest are
    spelled, and their counts joined, so none is left out.  Words seen once
    tell how likely a new word is.
    """
    context = docs.sparkSession.sparkContext
    tunes = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_BACK)) == 0
    use = F.when(learns & tunes, TUNING).when(learns, COUNTED).otherwise(SCORED).cast("long")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), use.alias("use"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // BLOCK_BYTES + 1
    counts = written(token_counts(docs, parts // 8 + 1), "token-counts")
    learned = counts.select("key", (F.col("counted") + F.col("tuning")).alias("n")).where("n > 0")
    total, kinds, single = learned.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n"), F.count_if(F.col("n") == 1)).first()
    top = learned.where("n > 1").orderBy(F.desc("n"), "key").limit(RANKED_WORDS).toArrow()
    keys, n = top.column("key").to_numpy().view(np.uint64), top.column("n").to_numpy()
    order = np.argsort(keys)
    coder = context.broadcast(Coder(keys[order], n[order]))
    rest = total - int(n.sum())
    by_rank = np.concatenate(([rest], -np.sort(-n)))
    ranks = context.broadcast(by_rank)
    plain_odds = context.broadcast(_odds(_bits_of(np.arange(1, len(by_rank) + 1)), by_rank))
    # Nothing stands before a text's first word, as often as there are ends.
    before = np.concatenate(([n[keys == END].sum()], by_rank))
    splits = context.broadcast((before // SPLIT_TOKENS + 1).astype(np.uint64))
    blocks = written(text_blocks(docs, coder, parts // HELD_BACK + 1), "text-blocks", packed=True)
    contexts = written(_word_contexts(blocks, splits, parts), "word-contexts", packed=True)
    shared = context.broadcast(_shared_followers(contexts, splits))
    answers = _tuning_odds(contexts, splits, shared).groupBy("block").agg(F.collect_list(F.struct("keys", "odds")).alias("answers"))
    tuning = written(blocks.where("block < 0").join(answers, "block"), "tuning-odds", packed=True)
    mixer = _tuned(context, lambda found, schema: _words_with_odds(tuning, plain_odds, found, schema))
    found = _word_probabilities(contexts, splits, shared, plain_odds, context.broadcast(mixer))
    least = float(np.log10(total + kinds + 1))
    rest += 1
    unranked, new = rest / (total + 1), (single + 1) / (rest + 1)

    def scored(block: pa.Table, answers: pa.Table) -> pa.Table:
        symbol, first = _words(block)
        keys, which = np.unique(_after_two(symbol, first), return_inverse=True)
        natural, homes = np.zeros(len(keys)), dict(_homes(keys, splits.value, parts))
        for part, values in zip(answers.column("part").to_pylist(), answers.column("found"), strict=True):
            natural[homes[part]] = _numbers(values, np.float32)
        ranked = symbol != SPELLED
        rare = np.flatnonzero(~ranked)
        n = ranks.value[symbol - 1]
        plain = np.where(ranked, np.log(np.maximum(n, 1) / (total + 1)), np.log(unranked))
        base = np.where(ranked, np.log10(n + 1), 0) - least
        score = blended(natural[which], plain, first) / np.log(10)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        ends = np.concatenate(([0], np.cumsum(np.bincount(owner[rare], minlength=len(first) - 1)))).astype(np.int32)
        return pa.table(
            [
                pa.array(block.column("doc_id")[0].as_py(), pa.int64()), pa.array(np.diff(first)),
                pa.array(np.add.reduceat(ranked.astype(np.int64), first[:-1])),
                pa.array(np.add.reduceat(base, first[:-1])), pa.array(score),
                pa.array(block.column("bytes")[0].as_py(), pa.int64()),
                pa.ListArray.from_arrays(ends, pa.array(_numbers(block.column("rare")[0]))),
            ],
            names=["doc_id", "n_tokens", "ranked", "base", "coded", "bytes", "rare"],
        )

    schema = "doc_id long, n_tokens long, ranked long, base double, coded double, bytes long, rare array<long>"
    texts = blocks.where("block >= 0").groupBy("block").cogroup(found.groupBy("block"))
    rows = written(texts.applyInArrow(scored, schema), "text-scores")
    seen_again = F.pow(F.lit(10.0), "spelled") * new + F.nullif("n", F.lit(0)) * ((1 - new) / rest)
    rare = (
        rows.select("doc_id", F.explode("rare").alias("key"))
        .join(_spelled_words(counts, coder), "key")
        .withColumn("word", F.coalesce(F.log10(seen_again), F.col("spelled") + float(np.log10(new))))
        .groupBy("doc_id")
        .agg(
            F.count_if(F.col("n") > 0).alias("known"),
            F.sum(F.log10(F.col("n") + 1)).alias("counted"),
            F.sum("word").alias("words"),
        )
    )
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return (
        rows.join(rare, "doc_id", "left")
        .withColumn("score", plus("coded", "words"))
        .select(
            "doc_id", "n_tokens", plus("ranked", "known").alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"), plus("base", "counted").alias("base_score"), "score",
            (F.col("score") * float(-np.log2(10)) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"),
        )
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of all ``documents``, learned from six sevenths of them."""
    held_out = fold("doc_id", 7) == 2
    with shuffles_dropped(spark):
        scores = text_scores(table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
