"""Whitened components against numpy's eigenvectors, and degenerate input."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesflow.llm.whitening import finite, fit_whitening, identity_error, whitened


def vectors(spark, rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id long, vector array<double>")


def test_components_equal_those_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    # Variances from 1 to 10^12: the covariance alone would lose the smallest.
    points = rng.normal(size=(500, 6)) * 10.0 ** np.arange(6) + 1e3
    df = vectors(spark, points.tolist())
    model = fit_whitening(df.select("vector"))
    centred = points - points.mean(axis=0)
    _, sizes, directions = np.linalg.svd(centred, full_matrices=False)
    np.testing.assert_allclose(model.variances, sizes**2 / len(points), rtol=1e-9)
    np.testing.assert_allclose(np.abs((model.components * directions).sum(axis=1)), 1, atol=1e-9)
    got = np.array([r.whitened for r in whitened(df, model, 6).orderBy("id").collect()])
    np.testing.assert_allclose(got.T @ got / len(points), np.eye(6), atol=1e-9)
    assert identity_error(df.select("vector"), model, 6) < 1e-9


def test_directions_without_variance_are_left_out(spark):
    rng = np.random.default_rng(4)
    flat = rng.normal(size=(200, 2)) @ rng.normal(size=(2, 5))
    model = fit_whitening(vectors(spark, flat.tolist()).select("vector"))
    assert len(model.variances) == 2
    same = fit_whitening(vectors(spark, [[1.0, 2.0]] * 5).select("vector"))
    assert len(same.variances) == 0 and same.rows == 5
    empty = vectors(spark, [[1.0]]).where("id < 0")
    assert fit_whitening(empty.select("vector")).rows == 0
    assert whitened(empty, same, 2).count() == 0
    with pytest.raises(ValueError):
        fit_whitening(vectors(spark, [[1.0], [1.0, 2.0]]).select("vector"))


def test_unusable_vectors_are_recognised(spark):
    rows = vectors(spark, [[1.0, -2.0], None, [1.0, None], [float("nan"), 0.0], [0.0, float("inf")], []])
    assert [r.ok for r in rows.select(F.coalesce(finite("vector"), F.lit(False)).alias("ok")).collect()] == [
        True, False, False, False, False, True,
    ]
