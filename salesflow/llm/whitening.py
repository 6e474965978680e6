"""Whitening of vectors by shifted CholeskyQR over a distributed table.

The centred rows form a tall matrix A.  Each pass sums the Gram matrix of the
rows, factors it as R'R and solves the rows against R, which makes them closer
to orthonormal; the first pass adds a small shift, so that it also works where
A is ill-conditioned or lacks rank.  The product of the factors is the R of
A = QR, and its singular values and vectors are those of A.  This squares no
condition number, as the eigenvectors of one covariance matrix would.

Only sums reach Spark's driver: matrices of dimension by dimension.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.llm.store import table, written

PASSES = 3
ROWS_AT_ONCE = 1 << 14


def finite(vector: str) -> Column:
    """True for vectors that are not NULL and hold finite numbers only."""
    bad = lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf"))
    return F.col(vector).isNotNull() & ~F.exists(vector, bad)


@dataclass
class Whitening:
    """What turns a vector into uncorrelated components of variance one.

    ``components`` are unit vectors as rows, by falling ``variances``;
    directions without variance are left out.
    """

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    factors: list[np.ndarray] = field(default_factory=list, repr=False)

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.rows, 1)

    def project(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The first ``count`` whitened components of every vector."""
        return (vectors - self.mean) @ (self.components[:count] / np.sqrt(self.variances[:count, None])).T


def _matrices(batches: Iterator[pa.RecordBatch], place: int = 0) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            yield part.column(place).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _column_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of rows and the exact sum of every dimension."""
    width = F.size("vector").alias("width")
    counted = vectors.groupBy(width).count().collect()
    if len(counted) > 1:
        raise ValueError(f"vectors of different lengths: {sorted(r['width'] for r in counted)}")
    if not counted:
        return 0, np.zeros(0)
    kind = vectors.schema["vector"].dataType.elementType.simpleString()

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(m.sum(axis=0) for m in _matrices(batches))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "total"])

    sums = vectors.mapInArrow(partial, f"at long, total {kind}").groupBy("at").agg(F.sum("total").alias("total"))
    return counted[0]["count"], np.array([r["total"] for r in sums.orderBy("at").collect()])


def _gram(vectors: DataFrame, change) -> np.ndarray:
    """The sum of M'M over all blocks M of changed rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in map(change, _matrices(batches)):
            total = block.T @ block if total is None else total + block.T @ block
        if total is not None:
            rows = pa.array(list(total), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), rows], names=["at", "row"])

    def summed(group: pa.Table) -> pa.Table:
        row = np.stack(group["row"].to_numpy()).sum(axis=0)
        return pa.table({"at": group["at"][:1], "row": pa.array([row], pa.list_(pa.float64()))})

    kind = "at long, row array<double>"
    rows = vectors.mapInArrow(partial, kind).groupBy("at").applyInArrow(summed, kind).orderBy("at").collect()
    return np.array([r["row"] for r in rows])


def _orthogonal(blocks: np.ndarray, mean: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """Centred rows solved against each triangular factor in turn."""
    rows = (blocks - mean).T
    for factor in factors:
        rows = np.linalg.solve(factor.T, rows)
    return rows.T


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular R with R'R = gram, shifted as far as rounding makes necessary."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram))


def fit_whitening(vectors: DataFrame, passes: int = PASSES) -> Whitening:
    """The whitening of the rows of ``vectors``, whose column ``vector`` holds finite numbers.

    Repeated rows count each time.  Without rows, or where all are equal, there
    are no components.  Vectors of different lengths raise a ValueError.
    """
    rows, sums = _column_sums(vectors)
    model = Whitening(rows, sums, np.zeros((0, len(sums))), np.zeros(0), 0.0)
    mean = model.mean
    for number in range(passes if rows else 0):
        factors = model.factors
        gram = _gram(vectors, lambda m: _orthogonal(m, mean, factors))
        if not np.trace(gram):
            return model
        shift = 11 * len(gram) * (len(gram) + 1) * np.finfo(float).eps * np.trace(gram) if number == 0 else 0.0
        model.factors = [*factors, _factor(gram, shift)]
    if not rows:
        return model
    upper = np.linalg.multi_dot([*reversed(model.factors), np.eye(len(sums))])
    _, sizes, components = np.linalg.svd(upper)
    variances = sizes**2 / rows
    kept = variances > len(sums) ** 2 * 1e-13 * variances[0]
    signs = np.sign(components[np.arange(len(components)), np.abs(components).argmax(axis=1)])
    model.components, model.variances = (components * signs[:, None])[kept], variances[kept]
    model.total_variance = variances.sum()
    return model


def identity_error(vectors: DataFrame, model: Whitening, count: int) -> float:
    """Largest entry of |covariance - identity| of the first ``count`` whitened components."""
    if not len(model.variances[:count]):
        return 0.0
    gram = _gram(vectors, lambda m: model.project(m, count)) / model.rows
    return float(np.abs(gram - np.eye(len(gram))).max())


def whitened(rows: DataFrame, model: Whitening, count: int) -> DataFrame:
    """``rows`` with ``whitened``, the first ``count`` components of the column ``vector``.

    Other columns may have any name but that one.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)
    place = rows.columns.index("vector")

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = np.concatenate([shared.value.project(m, count) for m in _matrices([batch], place)])
                values = pa.array(list(found), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, "whitened"])

    schema = T.StructType([*rows.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    return rows.mapInArrow(changed, schema)


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 4) -> DataFrame:
    """Whitened ``embeddings`` in steps of 1/256, fitted on every distinct vector once.

    One row for each vector and component: its value, the component's share of
    the variance, how far the vector lies from the mean (exact, as the sum of
    squares of rows * x - sum) and how far the whitened covariance is from the
    identity.  NULL vectors and those with NULL or non-finite entries are left out.
    """
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    rows = table(spark, folder, "embeddings").where(finite("embedding")).select("vec_id", steps.alias("vector"))
    fit = written(rows.select("vector").distinct(), "distinct-vectors")
    model = fit_whitening(fit)
    shares = model.variances[:components] / max(model.total_variance, 1e-300)
    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<long>")
    away = F.zip_with("vector", sums, lambda x, s: F.lit(model.rows).cast("long") * x - s)
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, d: total + d * d)
    return whitened(rows, model, components).select(
        "vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, shares.tolist())).cast("array<double>"), "place").alias("explained"),
        F.lit(identity_error(fit, model, components)).alias("identity_error"),
    )
