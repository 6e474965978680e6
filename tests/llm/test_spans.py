"""Loss masks of any template, and personal data against plain regular expressions."""

from __future__ import annotations

import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesflow.llm import chat, privacy

TEXTS = ["s", ">", "", "</s>", "a", "assistant", "  padded ", "<|assistant|>", "ab"]


def mask(template, text):
    """What the loss mask of an assistant's made-up answer covers, and whether it is that answer."""
    turns = [chat.Turn(0, "user", "assistant s > a"), chat.Turn(1, "assistant", text)]
    *_, (added, _, place) = chat.located_spans(template, turns)
    return place and added[: place[0]], place and added[slice(*place)]


@pytest.mark.parametrize("text", TEXTS)
def test_the_mask_lies_on_the_answer_itself(text):
    assert mask(chat.tagged_template, text) == ("<|assistant|>", chat.escape(text))
    plain = lambda turns: "".join(f"{t.role}: {t.text}\n" for t in turns)
    assert mask(plain, text) == ("assistant: ", text)


def test_trimmed_and_hidden_answers_are_reported(spark):
    trims = lambda turns: "".join(f"[{t.text.strip()}]" for t in turns)
    hides = lambda turns: "".join(f"[{t.role}]" for t in turns)
    rows = [(1, 0, "user", " x "), (1, 1, "assistant", " y "), (1, 2, "assistant", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = lambda template: [
        (r.text_kept, r.formatted[r.loss_start : r.loss_end] if r.loss_start is not None else None)
        for r in chat.format_conversations(turns, template).orderBy("position").collect()
    ]
    assert found(trims) == [(None, None), (False, "y"), (True, "z")]
    assert found(hides) == [(None, None), (False, None), (False, None)]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m)
    forms = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), k, m.end()) for k, (p, right) in enumerate(forms) for m in re.finditer(p, text) if right(m[0])]
    return sorted(found)


def test_known_forms_equal_plain_regular_expressions(spark):
    # Made-up numbers and addresses, none of them anyone's.
    rng = np.random.default_rng(11)
    parts = ["4539 1488 0343 6467", "4539148803436467", "10.0.0.1", "300.1.1.1", "+44 20 7946 0958", "a.b@c-d.example", "@", ".",
             "-", " ", "  ", "12", "0", "é", "x", "+", "(1)", "79927398713", "1.2.3.4.5", "\n"]
    texts = ["".join(rng.choice(parts, size=n)) for n in rng.integers(1, 25, size=400)]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = df.select("id", privacy.known_forms(F.col("text")).alias("spans")).collect()
    assert {r.id: [tuple(s) for s in r.spans] for r in got} == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_a_long_text_of_numbers_takes_seconds(spark):
    text = ", ".join(map(str, range(10, 500_000)))
    df = spark.createDataFrame([(1, text)], "id long, text string")
    begun = time.monotonic()
    assert df.select(F.size(privacy.known_forms(F.col("text"))).alias("n")).first().n == 0
    assert time.monotonic() - begun < 30
