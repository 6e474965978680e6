"""Toxicity scores from a factorization machine over hashed terms.

Terms are a text's distinct words and word beginnings.  Beside one weight per
term the model learns a short vector for each, whose products weigh pairs of
terms, so that an insult and the mention of a group can count for more
together than apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.samples import fold, labelled_sample
from salesflow.llm.store import table, written
from salesflow.llm.words import bounds, keys_between, mix, text_bytes, text_slices

TERM_BITS = 30
BEGINNINGS = (4, 7, 10)
SAMPLE_ROWS = 10_000
FACTORS = 4
THRESHOLD = 0.3

_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hashed term of every word and word beginning."""
    if not pa.types.is_null(texts.type):
        texts = pc.utf8_lower(texts)
    data, offsets = text_bytes(texts)
    start, end = bounds(data, offsets, _BREAK)
    text = np.searchsorted(offsets, start, side="right") - 1
    keys = [keys_between(data, start, end)]
    for n in BEGINNINGS:
        keys.append(mix(keys_between(data, start, np.minimum(end, start + n)) + np.uint64(n)))
    shift = np.uint64(64 - TERM_BITS)
    return np.tile(text, len(keys)), (np.concatenate(keys) >> shift).astype(np.int64)


def _distinct(text: np.ndarray, term: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(text * terms + term)
    return pairs // terms, pairs % terms


@dataclass
class FactorizationMachine:
    """Weights of the known terms; all other terms count nothing."""

    terms: np.ndarray
    bias: float
    weight: np.ndarray
    factor: np.ndarray

    def known(self, text: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct known terms of each text, as positions in ``terms``."""
        if not len(self.terms):
            return text[:0], term[:0]
        at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        hit = self.terms[at] == term
        return _distinct(text[hit], at[hit], len(self.terms))

    def logits(self, text: np.ndarray, at: np.ndarray, texts: int) -> np.ndarray:
        score = self.bias + np.bincount(text, self.weight[at], texts)
        for v in self.factor.T:
            total = np.bincount(text, v[at], texts)
            score += (total**2 - np.bincount(text, v[at] ** 2, texts)) / 2
        return score

    def scores(self, texts: pa.Array) -> np.ndarray:
        text, term = terms_of(texts)
        logits = self.logits(*self.known(text, term), len(texts))
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit(
    terms: np.ndarray, text: np.ndarray, at: np.ndarray, label: np.ndarray, epochs: int = 30, rate: float = 0.2,
    decay: float = 2e-5, seed: int = 7,
) -> FactorizationMachine:
    """Trains by mini-batches with a step size for every weight.

    Text ``text[i]`` holds ``terms[at[i]]``; texts ascend.

    Without both labels in the sample the model is constant at their share.
    """
    share = (label.sum() + 0.5) / (len(label) + 1)
    bias = float(np.log(share / (1 - share)))
    if len(label) == 0 or label.min() == label.max():
        return FactorizationMachine(np.zeros(0, np.int64), bias, np.zeros(0), np.zeros((0, FACTORS)))
    random = np.random.default_rng(seed)
    model = FactorizationMachine(
        terms, bias, np.zeros(len(terms)), random.normal(0, 0.02, (len(terms), FACTORS))
    )
    first = np.searchsorted(text, np.arange(len(label) + 1))
    seen_w, seen_v, seen_b = np.full(len(terms), 1e-3), np.full((len(terms), FACTORS), 1e-3), 1e-3
    for _ in range(epochs):
        order = random.permutation(len(label))
        for rows in np.array_split(order, max(1, len(order) // 256)):
            sizes = first[rows + 1] - first[rows]
            own = np.repeat(np.arange(len(rows)), sizes)
            inside = np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            used = at[np.repeat(first[rows], sizes) + inside]
            error = 1 / (1 + np.exp(-np.clip(model.logits(own, used, len(rows)), -30, 30))) - label[rows]
            scale = 1 / len(rows)
            gradient = np.bincount(used, error[own], len(terms)) * scale + decay * model.weight
            seen_w += gradient**2
            model.weight -= rate * gradient / np.sqrt(seen_w)
            for k in range(FACTORS):
                v = model.factor[:, k]
                total = np.bincount(own, v[used], len(rows))
                pull = np.bincount(used, error[own] * (total[own] - v[used]), len(terms)) * scale + decay * v
                seen_v[:, k] += pull**2
                model.factor[:, k] -= rate / 2 * pull / np.sqrt(seen_v[:, k])
            slope = error.mean()
            seen_b += slope**2
            model.bias -= rate * slope / np.sqrt(seen_b)
    return model


def _useful_terms(sample: DataFrame) -> np.ndarray:
    """Terms tied to the label, or common enough to count in pairs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(x, np.uint32) for x in batch.column("terms").to_pylist()]
            label = np.repeat(batch.column("label").to_numpy(), [len(x) for x in found])
            terms, at, count = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
            positive = np.bincount(at, label, len(terms)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms.astype(np.int64)), pa.array(count), pa.array(positive)],
                names=["term", "n", "positive"],
            )

    total, rate = sample.agg(F.count("label"), F.coalesce(F.avg("label"), F.lit(0.0))).first()
    expected = F.col("n") * rate
    excess = F.abs(F.col("positive") - expected) / F.sqrt(expected * (1 - rate) + 1e-9)
    terms = (
        sample.mapInArrow(counted, "term long, n long, positive long")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("positive").alias("positive"))
        .where((F.col("n") >= 4) & ((excess > 4) | (F.col("n") >= max(50, 0.02 * total))))
    )
    return np.sort(terms.select("term").toArrow().column("term").to_numpy())


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fits the model on a sample of at most ``rows`` documents labelled in ``toxic``."""

    def packed(batch: pa.RecordBatch, text: np.ndarray, term: np.ndarray) -> pa.RecordBatch:
        cut = np.searchsorted(text, np.arange(1, batch.num_rows))
        parts = [part.astype(np.uint32).tobytes() for part in np.split(term, cut)]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"), pa.array(parts, pa.binary())],
            names=["doc_id", "label", "terms"],
        )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield packed(batch, *_distinct(*terms_of(batch.column("text")), 1 << TERM_BITS))

    schema = "doc_id long, label int, terms binary"
    sample = labelled_sample(docs.withColumn("doc_id", F.col("doc_id").cast("long")), labels, "toxic", rows)
    sample = written(sample.mapInArrow(hashed, schema), "labelled-terms")
    terms = _useful_terms(sample)

    def useful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = FactorizationMachine(terms, 0.0, terms, terms)
        for batch in batches:
            found = [np.frombuffer(x, np.uint32) for x in batch.column("terms").to_pylist()]
            text = np.repeat(np.arange(len(found)), [len(x) for x in found])
            yield packed(batch, *index.known(text, np.concatenate(found).astype(np.int64)))

    found = sample.mapInArrow(useful, schema).toArrow().sort_by("doc_id")
    held = [np.frombuffer(x, np.uint32) for x in found.column("terms").to_pylist()]
    text = np.repeat(np.arange(len(held), dtype=np.int32), [len(x) for x in held])
    at = np.concatenate([*held, np.zeros(0, np.uint32)]).astype(np.int32)
    return fit(terms, text, at, found.column("label").to_numpy().astype(float))


def toxicity_scores(docs: DataFrame, model: FactorizationMachine, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) and ``score`` (0 to 1) of every whole text.

    NULL reads as empty; a column already called ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = [c for c in (docs.columns if keep is None else keep) if c != "score"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = pa.array(shared.value.scores(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), scores], names=[*keep, "score"])

    schema = docs.select(*keep).schema.add("score", "double")
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(scored, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from three quarters of the labelled ones."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = train(docs, labels.where(fold("doc_id", 4) != 2))
    return toxicity_scores(docs, model, ["doc_id"]).select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
