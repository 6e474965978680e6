"""Text expressions: serving keys and category normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.schemas import SERVING_KEY_PREFIX

WHITE_SPACE = " \t\n\v\f\r"


def serving_key(store_name: Column) -> Column:
    """Serving-table key of a store: the prefix followed by the exact name."""
    return F.concat(F.lit(SERVING_KEY_PREFIX), store_name)


def normalized_category(category: Column) -> Column:
    """Category trimmed of surrounding white space and lower-cased."""
    return F.lower(F.trim(category, F.lit(WHITE_SPACE)))


def key_text(value: Column) -> Column:
    """A key value as text; integers print as plain decimal digits."""
    return value.cast("string")


def spread_nulls(key: str, *others: str) -> Column:
    """A text join key whose NULLs become many values that match no real key.

    NULL keys match nothing, but a shuffle sends them all to one task.  These
    values, made from the row's ``others``, go to different tasks.  Also ask
    for ``key IS NOT NULL`` in the join.
    """
    return F.coalesce(F.col(key), F.concat(F.lit("\0"), F.xxhash64(*others).cast("string")))
