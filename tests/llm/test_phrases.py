"""Phrase counts and scores against a count of every phrase in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from salesflow.llm.phrases import collocations
from rows import documents, odd_texts


def counted_by_hand(rows, threshold):
    """(lang, words, a, l, r, n, score) of every phrase that should be returned."""
    counts, total, out = defaultdict(Counter), Counter(), set()
    for lang, text in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", folded):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        frequent = [p for p, a in found.items() if len(p) > 1 and a >= threshold]
        for p in frequent:
            a = found[p]
            around = [q for q in frequent if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * found[q] >= 80 * a for q in around):
                continue
            cuts = [(found[p[:k]], found[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            out.add((lang, p, a, left, right, total[lang], score))
    return out


def test_phrases_equal_a_count_by_hand(spark):
    rng = np.random.default_rng(7)
    words = np.array(["new", "York", "york", "city,", "hall", "of", "the", "a.", "b"])
    weights = np.array([5, 3, 3, 2, 2, 6, 6, 1, 1]) / 29
    texts = [" ".join(rng.choice(words, size=n, p=weights)) for n in rng.integers(1, 60, size=120)]
    texts += ["ha " * 300, "in the year of the fox\tand\vthe hare"] * 3 + odd_texts()
    docs = documents(spark, texts)
    got = {(r.lang, tuple(r.words), r.a, r.l, r.r, r.n, r.score) for r in collocations(docs, threshold=12).collect()}
    want = counted_by_hand([(r.lang, r.text) for r in docs.collect()], 12)
    assert want and got == want


def test_no_texts_give_no_phrases(spark):
    assert collocations(documents(spark, [None, "", "a b"])).count() == 0
    assert collocations(documents(spark, ["a"]).where("doc_id < 0")).count() == 0
