"""Made-up rows shared by the tests."""

import numpy as np

DOCUMENT = "doc_id long, text string, lang string, source string, ids string, vector string"


def prose(seed: int, n: int, vocabulary: int = 10**6) -> list[str]:
    """Made-up words, different for every seed."""
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, vocabulary, n)]


def odd_texts() -> list[str | None]:
    """Repeated, empty, NULL and long texts, words without end, and unusual characters."""
    base = " ".join(prose(1, 200))
    return [base, base.upper(), None, "", " \n\t", "one", "one", "a b c d", "x" * 70_000 + " end",
            " ".join(prose(2, 5000)), "é ü 　 <|endoftext|> it's a  b", "!? ., a. b,c"]


def documents(spark, texts):
    """``texts`` as documents, with columns whose names operators use themselves."""
    rows = [(i, t, ["en", "fr", None][i % 3], None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)
