"""Packed sequences hold every token once and keep related documents together."""

from __future__ import annotations

import os
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from salesflow.llm import packing
from salesflow.llm.packing import pack_documents
from rows import documents, odd_texts, prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sequences(pieces):
    """Rows of every sequence in order, checked to be without gaps."""
    found = defaultdict(list)
    for row in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == sum(len(r.ids) // 4 for r in found[row.sequence_id])
        found[row.sequence_id].append(row)
    return found


@pytest.mark.parametrize("window", [64, 2048])
def test_every_token_lies_in_one_piece_and_nothing_is_padded(spark, window):
    texts = odd_texts() + [" ".join(prose(i, 30 + i)) for i in range(60)]
    pieces = pack_documents(documents(spark, texts), TOKENIZER, window=window).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((r for r in pieces if r.doc_id == i), key=lambda r: r.start)
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist() == ids
        assert [r.start for r in own] == np.cumsum([0, *(len(r.ids) // 4 for r in own)])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    lengths = [sum(len(r.ids) // 4 for r in rows) for rows in sequences(pieces).values()]
    assert all(n <= window and n & (n - 1) == 0 for n in lengths)


def test_documents_on_one_topic_share_windows(spark):
    topics = [prose(100 + t, 40) for t in range(20)]
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(topics[i % 20], 40)) for i in range(400)]
    pieces = pack_documents(documents(spark, texts), TOKENIZER, window=1024).collect()
    pairs = [
        a.doc_id % 20 == b.doc_id % 20
        for rows in sequences(pieces).values()
        for a, b in zip(rows, rows[1:], strict=False)
    ]
    # By chance one in 20 neighbours would share the topic.
    assert np.mean(pairs) > 0.8


def test_no_documents_give_no_sequences(spark):
    assert pack_documents(documents(spark, ["x"]).where("doc_id < 0"), TOKENIZER).count() == 0


def test_counting_tokens_takes_bounded_memory():
    ids = pa.array([np.full(2000, i % 900, "<u2").tobytes() for i in range(4000)], pa.binary())
    tracemalloc.start()
    (counts,) = packing._frequencies(1000, "<u2")(iter([pa.RecordBatch.from_arrays([ids], names=["ids"])]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(counts.column("n").to_pylist()) == 4000 and peak < 100 << 20
