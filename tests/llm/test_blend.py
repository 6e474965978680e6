"""The blend of two models' word probabilities, against direct products."""

from __future__ import annotations

import numpy as np
import pytest

from salesflow.llm.language_model import SHARES, blended


def test_blend_is_the_mean_product_over_all_shares():
    one, other = np.array([0.5, 0.1, 0.9, 0.2]), np.array([0.1, 0.4, 0.3, 0.2])
    got = np.exp(blended(np.log(one), np.log(other), np.array([0, 3, 4])))
    for text, found in zip((slice(0, 3), slice(3, 4)), got, strict=True):
        products = [np.prod(s * one[text] + (1 - s) * other[text]) for s in SHARES]
        assert found == pytest.approx(np.mean(products))
