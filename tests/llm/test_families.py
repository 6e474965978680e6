"""Near copies among many similar pages, against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from salesflow.llm.near_duplicates import near_duplicate_groups, shingle_sets


def components(texts: list[str], percent: int) -> list[int]:
    """Smallest index reachable from each text, by comparing all pairs."""
    sets = shingle_sets(pa.array(texts))
    held = np.zeros((len(texts), len(np.unique(np.concatenate(sets)))), dtype=np.float32)
    every = np.unique(np.concatenate(sets))
    for row, own in zip(held, sets, strict=True):
        row[np.searchsorted(every, own)] = 1
    shared, size = held @ held.T, held.sum(axis=1)
    linked = shared * 100 >= (size[:, None] + size - shared) * percent
    least = np.arange(len(texts))
    while True:
        after = np.where(linked, least, len(texts)).min(axis=1)
        if (after == least).all():
            return least.tolist()
        least = after


@pytest.mark.parametrize("shared, own", [((41, 41), (60, 60)), ((20, 60), (70, 100))])
def test_no_link_is_lost_among_pages_of_one_template(spark, shared, own):
    # Made-up pages: a common template, a part that two pages share, and a part of their own.
    draw = np.random.default_rng(7)
    words = lambda n: [f"w{x}" for x in draw.integers(0, 10**9, n)]
    template, texts = words(900), []
    for _ in range(300):
        both = words(draw.integers(shared[0], shared[1] + 1))
        texts += [" ".join([*template, *both, *words(draw.integers(own[0], own[1] + 1))]) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = components(texts, 85)
    assert 100 < len(set(expected)) < 600
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(docs, percent=85).collect()}
    assert [got[i] for i in range(len(texts))] == expected
