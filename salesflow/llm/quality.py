"""Quality scores from an additive model with pairwise interactions.

Each text is described by a few measures of its form.  The model is a table of
additions per measure and per pair of measures, learned by boosting shallow
trees on one measure after the other, in cycles.  A score is the sum of the
additions of a text's bins, so every part of it can be read off the tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.samples import fold, labelled_sample
from salesflow.llm.store import table
from salesflow.llm.words import text_bytes, text_slices, words_of

SAMPLE_ROWS = 30_000
BINS = 48
PAIR_BINS = 8
PAIRS = 6
THRESHOLD = 0.7
MEASURES = (
    "bytes", "words", "word_length", "upper", "digits", "symbols", "other_scripts", "line_breaks",
    "distinct_words", "repeated_neighbours", "commonest_word", "spaces",
)
_UPPER, _DIGIT, _SYMBOL, _WIDE, _LINE, _SPACE = range(1, 7)
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[65:91] = _UPPER
_KIND[48:58] = _DIGIT
_KIND[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,'"]] = _SYMBOL
_KIND[128:] = _WIDE
_KIND[10] = _LINE
_KIND[32] = _SPACE


def measures(texts: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` for every text; all zero for an empty one."""
    data, offsets = text_bytes(texts)
    words = words_of(texts)
    size, count = np.diff(offsets), words.counts
    owner = np.repeat(np.arange(len(texts)), size)
    kinds = np.bincount(owner * 8 + _KIND[data], minlength=len(texts) * 8).reshape(-1, 8)
    share = kinds / np.maximum(size, 1)[:, None]
    text, key = words.text, words.key
    neighbour = np.bincount(text[1:][(key[1:] == key[:-1]) & (text[1:] == text[:-1])], minlength=len(texts))
    order = np.lexsort((key, text))
    text, key = text[order], key[order]
    fresh = np.ones(len(key), dtype=bool)
    fresh[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    runs = np.diff(np.append(np.flatnonzero(fresh), len(key)))
    most = np.zeros(len(texts))
    np.maximum.at(most, text[fresh], runs)
    per_word = np.maximum(count, 1)
    return np.column_stack([
        np.log1p(size), np.log1p(count), (size - kinds[:, _SPACE]) / per_word,
        share[:, _UPPER], share[:, _DIGIT], share[:, _SYMBOL], share[:, _WIDE], share[:, _LINE],
        np.bincount(text[fresh], minlength=len(texts)) / per_word, neighbour / per_word, most / per_word,
        share[:, _SPACE],
    ])


@dataclass
class AdditiveModel:
    """``tables[i]`` adds by the bin of measure i, ``pair_tables[i, j]`` by two coarse bins."""

    edges: list[np.ndarray]
    bias: float
    tables: list[np.ndarray]
    coarse: list[np.ndarray] = field(default_factory=list)
    pair_tables: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)])

    def logits(self, bins: np.ndarray) -> np.ndarray:
        total = self.bias + sum(t[bins[:, i]] for i, t in enumerate(self.tables))
        for (i, j), t in self.pair_tables.items():
            total = total + t[self.coarse[i][bins[:, i]], self.coarse[j][bins[:, j]]]
        return total

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(self.bins(x)), -30, 30)))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _shallow_tree(g: np.ndarray, h: np.ndarray, leaves: int = 4) -> np.ndarray:
    """Leaf values by bin of the tree that splits ordered bins into ``leaves`` ranges."""
    cut = [0, len(g)]
    sums = [np.concatenate(([0.0], np.cumsum(x))) for x in (g, h)]
    while len(cut) <= leaves:
        best = (1e-6, 0)
        for a, b in zip(cut[:-1], cut[1:], strict=True):
            if b - a > 1:
                m = np.arange(a + 1, b)
                left = [s[m] - s[a] for s in sums]
                whole = [s[b] - s[a] for s in sums]
                gains = _gain(*left) + _gain(whole[0] - left[0], whole[1] - left[1]) - _gain(*whole)
                best = max(best, (gains.max(), int(m[gains.argmax()])))
        if not best[1]:
            break
        cut = sorted([*cut, best[1]])
    out = np.zeros(len(g))
    for a, b in zip(cut[:-1], cut[1:], strict=True):
        out[a:b] = -(sums[0][b] - sums[0][a]) / (sums[1][b] - sums[1][a] + 1.0)
    return out


def fit(x: np.ndarray, label: np.ndarray, cycles: int = 120, rate: float = 0.15) -> AdditiveModel:
    """Learns the tables; a sample with one label only gives a constant model."""
    share = (label.sum() + 0.5) / (len(label) + 1)
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(c, quantiles)) if len(label) else np.zeros(0) for c in x.T]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if len(label) == 0 or label.min() == label.max():
        return model
    model.coarse = [np.arange(len(e) + 1) * PAIR_BINS // (len(e) + 1) for e in edges]
    bins = model.bins(x)
    logit = model.logits(bins)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        return p - label, p * (1 - p)

    for _ in range(cycles):
        for i, t in enumerate(model.tables):
            g, h = (np.bincount(bins[:, i], s, len(t)) for s in slopes())
            step = rate * _shallow_tree(g, h)
            t += step
            logit += step[bins[:, i]]
    cell = {
        (i, j): model.coarse[i][bins[:, i]] * PAIR_BINS + model.coarse[j][bins[:, j]]
        for i in range(len(edges)) for j in range(i)
    }
    g, h = slopes()
    worth = {k: _gain(*(np.bincount(c, s, PAIR_BINS**2) for s in (g, h))).sum() for k, c in cell.items()}
    chosen = sorted(worth, key=worth.get, reverse=True)[:PAIRS]
    model.pair_tables = {k: np.zeros((PAIR_BINS, PAIR_BINS)) for k in chosen}
    for _ in range(cycles // 2):
        for k, t in model.pair_tables.items():
            g, h = (np.bincount(cell[k], s, PAIR_BINS**2) for s in slopes())
            step = -rate * g / (h + 1.0)
            t += step.reshape(t.shape)
            logit += step[cell[k]]
    return model


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fits the model on a sample of at most ``rows`` documents labelled in ``quality``."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            columns = [pa.array(c) for c in measures(batch.column("text")).T]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), *columns], names=["doc_id", "label", *MEASURES]
            )

    sample = labelled_sample(docs.withColumn("doc_id", F.col("doc_id").cast("long")), labels, "quality", rows)
    schema = "doc_id long, label int, " + ", ".join(f"{m} double" for m in MEASURES)
    found = sample.mapInArrow(measured, schema).toArrow().sort_by("doc_id")
    x = np.column_stack([found.column(m).to_numpy() for m in MEASURES])
    return fit(x, found.column("label").to_numpy().astype(float))


def quality_scores(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; NULL reads as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = pa.array(shared.value.scores(measures(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    ).mapInArrow(scored, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents``, learned from three quarters of the labelled ones."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = train(docs, labels.where(fold("doc_id", 4) != 2))
    return quality_scores(docs, model).select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
