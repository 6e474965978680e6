"""Benchmark items that leaked into documents.

An inverted index holds the BM25 weights of every test item's words, scaled so
that an item scores 1 against itself.  Each passage of every document is a
query.  Items lie in blocks that store the largest weight of each word: the
sum of these bounds rules most blocks out before any item is scored, and the
commonest words, which can't lift an item over the threshold by themselves,
are only looked at in the blocks that remain.  Items over the threshold are
confirmed by the word shingles that the document shares with the item's first
part (its question) and second part (its answer).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.near_duplicates import SHINGLE_WORDS
from salesflow.llm.store import table
from salesflow.llm.words import mix, text_slices, words_of

PART_WORDS = 64
BLOCK_PARTS = 16
THRESHOLD = 0.5
COMMON_WEIGHT = 0.25
OVERLAP = 0.8
HALF_OVERLAP = 0.5
INDEX_BYTES = 64 << 20
LEAKS = "doc_id long, item_id long, score double, overlap double, question_overlap double, answer_overlap double"


def shingles(key: np.ndarray, size: int) -> np.ndarray:
    """Keys of all runs of ``size`` words, in order."""
    out = np.zeros(max(len(key) - size + 1, 0), dtype=np.uint64)
    for i in range(size):
        out = mix(out + key[i : i + len(out)])
    return out


def _steps(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... count - 1 for every count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _summed(key: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(key, return_inverse=True)
    return keys, np.bincount(at, value, len(keys))


@dataclass
class Index:
    """Word weights of item parts (runs of at most ``PART_WORDS`` words)."""

    item_ids: list[int]
    item_words: list[np.ndarray]
    part_item: np.ndarray
    vocabulary: np.ndarray
    part_words: list[np.ndarray]
    part_weights: list[np.ndarray]
    rest: np.ndarray
    first: np.ndarray
    posting_block: np.ndarray
    posting_bound: np.ndarray

    @classmethod
    def build(cls, item_ids: list[int], texts: pa.Array, k1: float = 1.2, b: float = 0.75) -> Index:
        words = words_of(texts)
        items = [words.key[i:j] for i, j in zip(words.offsets[:-1], words.offsets[1:], strict=True)]
        full = [i for i, w in enumerate(items) if len(w)]
        item_ids, items = [item_ids[i] for i in full], [items[i] for i in full]
        parts, owner = [], []
        for i, w in enumerate(items):
            cut = np.array_split(w, -(-len(w) // PART_WORDS))
            parts += cut
            owner += [i] * len(cut)
        counted = [np.unique(p, return_counts=True) for p in parts]
        vocabulary, df = np.unique(np.concatenate([c[0] for c in counted] or [words.key[:0]]), return_counts=True)
        idf = np.log1p((len(parts) - df + 0.5) / (df + 0.5))
        mean = np.mean([len(p) for p in parts] or [1])
        at, weight, rest, postings = [], [], [], []
        for n, ((key, tf), part) in enumerate(zip(counted, parts, strict=True)):
            word = np.searchsorted(vocabulary, key)
            value = idf[word] * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len(part) / mean))
            value = value / value.sum()
            order = np.argsort(value, kind="stable")
            common = np.cumsum(value[order]) <= COMMON_WEIGHT
            at.append(word)
            weight.append(value)
            rest.append(value[order[common]].sum())
            rare = order[~common]
            postings.append((word[rare], np.full(len(rare), n // BLOCK_PARTS), value[rare]))
        blocks = -(-len(parts) // BLOCK_PARTS)
        by_block = np.zeros(blocks)
        np.maximum.at(by_block, np.arange(len(parts)) // BLOCK_PARTS, np.array(rest or [0.0])[: len(parts)])
        word, block, value = (np.concatenate(x) for x in zip(*postings, strict=True)) if postings else (np.zeros(0, int),) * 3
        order = np.lexsort((-value, block, word))
        word, block, value = word[order], block[order], value[order]
        top = np.ones(len(word), dtype=bool)
        top[1:] = (word[1:] != word[:-1]) | (block[1:] != block[:-1])
        first = np.searchsorted(word[top], np.arange(len(vocabulary) + 1))
        return cls(item_ids, items, np.array(owner, int), vocabulary, at, weight, by_block, first, block[top], value[top])

    def known(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``key`` of indexed words, and their places in the vocabulary."""
        if not hasattr(self, "seen"):
            self.seen = np.zeros(1 << 20, dtype=bool)
            self.seen[(self.vocabulary & np.uint64(0xFFFFF)).astype(np.int64)] = True
        maybe = np.flatnonzero(self.seen[(key & np.uint64(0xFFFFF)).astype(np.int64)])
        if not len(self.vocabulary):
            return maybe, maybe
        at = np.minimum(np.searchsorted(self.vocabulary, key[maybe]), len(self.vocabulary) - 1)
        hit = self.vocabulary[at] == key[maybe]
        return maybe[hit], at[hit]

    def candidates(self, text: np.ndarray, key: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], float]:
        """Best score of every (text, item) with a passage over the threshold.

        Passages are twice ``PART_WORDS`` long and overlap by half, so that one
        of them holds any leaked part whole.
        """
        place, word = self.known(key)
        owner = text[place]
        tiles = np.concatenate(([0], np.cumsum(np.diff(offsets) // PART_WORDS + 2)))
        tile = tiles[owner] + (place - offsets[owner]) // PART_WORDS
        n = len(self.vocabulary)
        passages = np.unique(np.concatenate((tile, tile + 1)) * n + np.tile(word, 2))
        passage, word = passages // n, passages % n
        spread = self.first[word + 1] - self.first[word]
        posting = np.repeat(self.first[word], spread) + _steps(spread)
        blocks = max(len(self.rest), 1)
        pair, bound = _summed(np.repeat(passage, spread) * blocks + self.posting_block[posting], self.posting_bound[posting])
        best: dict[tuple[int, int], float] = {}
        for p in pair[bound + self.rest[pair % blocks] >= THRESHOLD]:
            block, p = int(p % blocks), int(p // blocks)
            own = word[np.searchsorted(passage, p) : np.searchsorted(passage, p, side="right")]
            owner_text = int(np.searchsorted(tiles, p, side="right")) - 1
            for part in range(block * BLOCK_PARTS, min((block + 1) * BLOCK_PARTS, len(self.part_words))):
                words = self.part_words[part]
                at = np.minimum(np.searchsorted(own, words), len(own) - 1)
                score = float(self.part_weights[part][own[at] == words].sum())
                if score >= THRESHOLD:
                    found = (owner_text, int(self.part_item[part]))
                    best[found] = max(best.get(found, 0.0), score)
        return best

    def overlaps(self, item: int, text: np.ndarray) -> tuple[float, float, float]:
        """Shares of the item's shingles, and of those in each half, that the text has."""
        words = self.item_words[item]
        size = min(SHINGLE_WORDS, len(words))
        hit = np.isin(shingles(words, size), shingles(text, size))
        half = (len(hit) + 1) // 2
        return hit.mean(), hit[:half].mean(), hit[half:].mean() if half < len(hit) else hit.mean()


def _leak_rows(shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            index, words, found = shared.value, words_of(batch.column("text")), []
            ids = batch.column("doc_id").to_pylist()
            for (text, item), score in index.candidates(words.text, words.key, words.offsets).items():
                own = words.key[words.offsets[text] : words.offsets[text + 1]]
                whole, question, answer = index.overlaps(item, own)
                if whole >= OVERLAP and min(question, answer) >= HALF_OVERLAP:
                    found.append((ids[text], index.item_ids[item], score, whole, question, answer))
            columns = list(zip(*found, strict=True)) or [()] * 6
            kinds = [pa.int64()] * 2 + [pa.float64()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["doc_id", "item_id", "score", "overlap", "question_overlap", "answer_overlap"],
            )

    return rows


def leaked_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for every document and test item whose text it contains.

    ``overlap`` is the share of the item's five-word shingles found anywhere in
    the document (0.8 at least; shorter items count as one run of words), with
    0.5 at least in either half.  NULL and empty texts match nothing.  The items
    are indexed in groups of about ``INDEX_BYTES`` of text; each is broadcast and
    takes one pass over the documents.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = total // INDEX_BYTES + 1
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for group in range(groups):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).toArrow()
        part = part.sort_by([("item_id", "ascending"), ("text", "ascending")]).combine_chunks()
        texts = part.column("text")
        texts = texts.chunk(0) if texts.num_chunks else pa.array([], pa.string())
        index = Index.build(part.column("item_id").to_pylist(), texts)
        leaks = docs.mapInArrow(_leak_rows(spark.sparkContext.broadcast(index)), LEAKS)
        found = leaks if found is None else found.unionAll(leaks)
    return found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` contained in any of the ``documents``."""
    return leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
