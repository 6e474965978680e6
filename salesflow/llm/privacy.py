"""Finds personal data in texts, and the words that give it away.

Addresses and numbers of known forms are found by pattern.  A word can reveal
them as well: how strongly is estimated from the whole corpus, as the share of
the information about "this text holds an e-mail address" (or IP address, card
or phone number) that seeing the word supplies.  Words over the disclosure
threshold are removed from the texts that hold such data, and the data itself
is generalised to its kind.  Everything is a Spark expression.

The patterns below mark separators inside runs first (one character for one,
so places stay right); this replaces repeated groups by plain runs, which
take linear time and no stack however long the text is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.store import table, written

KINDS = ("email", "ip", "card", "phone")
WORD = "term"
DISCLOSURE = 0.95
CHANCE = 1e-9
NO_SPANS = "array<struct<start:int,kind:int,end:int>>"
_MARK, _OTHER = "\u0001", "\u0002"
_SPACE = r"[\x20\x09-\x0D]"
_LOCAL, _LABEL = r"[A-Za-z0-9._%+\x01-]", r"[A-Za-z0-9-]"
_EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++\x01[A-Za-z0-9\x01-]++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9][0-9\x01]{13,}+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def _marked(text: Column, before: str, separator: str) -> Column:
    """Text with a mark for every ``separator`` between two characters of the class ``before``."""
    return F.regexp_replace(F.translate(text, _MARK, _OTHER), rf"(?<={before}){separator}(?={before})", _MARK)


def matches(text: Column, pattern: str | Column) -> Column:
    """``start``, ``end`` (in code points) and ``found`` of all matches, left to right."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("all"))

    def add(state: Column, piece: Column) -> Column:
        begin = state.at + F.length(piece.gap)
        end = begin + F.length(piece.found)
        hit = F.struct(begin.alias("start"), end.alias("end"), piece.found.alias("found"))
        return F.struct(end.alias("at"), F.concat(state.all, F.array(hit)).alias("all"))

    found = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"), found.alias("found"))
    return F.aggregate(pieces, start, add, lambda s: s.all)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the card number's check digit is right."""

    def value(i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda s, i: s + value(i)) % 10 == 0


def _small_parts(found: Column) -> Column:
    part = lambda p: F.length(F.regexp_replace(p, "^0+", "")) <= 3
    return F.forall(F.split(found, r"\."), lambda p: part(p) & (F.right(p, F.lit(3)).cast("int") <= 255))


def _span(kind: int):
    return lambda m: F.struct(m.start.alias("start"), F.lit(kind).alias("kind"), m.end.alias("end"))


def _is_kind(kind: int | Column):
    return lambda span: span.kind == kind


def known_forms(text: Column) -> Column:
    """Spans of e-mail and IP addresses, card and phone numbers, by start and kind.

    A card number has 14 to 19 digits and a right check digit, a phone number 10
    to 15, and parts of an IP address are at most 255.
    """
    length = lambda m: F.length(_digits(m.found))
    forms = (
        (text.contains("@"), matches(_marked(text, _LABEL, r"\."), _EMAIL), None),
        (text.rlike(r"[0-9]\.[0-9]"), matches(text, _IP), lambda m: _small_parts(m.found)),
        (
            text.rlike("[0-9]"), matches(_marked(text, "[0-9]", r"[\x20-]"), _CARD),
            lambda m: F.when(length(m).between(14, 19), _luhn(_digits(m.found))).otherwise(False),
        ),
        (text.contains("+"), matches(text, _PHONE), lambda m: length(m).between(10, 15)),
    )
    spans = []
    for kind, (possible, found, right) in enumerate(forms):
        kept = F.transform(F.filter(found, right) if right else found, _span(kind))
        spans.append(F.when(possible, kept).otherwise(F.array().cast(NO_SPANS)))
    return F.array_sort(F.concat(*spans))


def _words(text: Column) -> Column:
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.array_distinct(F.split(lower, _SPACE + "+")), "")


def revealing_words(
    docs: DataFrame, private: DataFrame, threshold: float = DISCLOSURE, chance: float = CHANCE
) -> DataFrame:
    """``word_key`` and ``kinds`` (flags) of words that disclose kinds of personal data.

    ``private`` has the ``text`` and ``spans`` of the documents of ``docs`` that
    hold personal data.  For word w and kind k the disclosure is
    ln(P(w, k) / (P(w) P(k))) / -ln P(k), 1 when w appears with k only.  A word
    that has nothing to do with k appears beside it c times with a probability
    of P(k)^c; it is not judged where that is more than ``chance``.
    """
    has = [F.exists("spans", _is_kind(k)).cast("long").alias(name) for k, name in enumerate(KINDS)]
    kinds = private.select("text", *has)
    total, holding = docs.count(), kinds.agg(*(F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in KINDS)).first()
    information = {k: math.log(total / holding[k]) for k in KINDS if 0 < holding[k] < total}
    least = {k: -math.log(chance) / information[k] for k in information}
    beside = (
        kinds.select(F.explode(_words(F.col("text"))).alias("word"), *KINDS)
        .groupBy(F.xxhash64("word").alias("word_key"))
        .agg(*(F.sum(k).alias(k) for k in KINDS))
        .where(F.greatest(*KINDS) >= min(least.values(), default=math.inf))
    )
    everywhere = (
        docs.select(F.explode(_words(F.col("text"))).alias("word"))
        .groupBy(F.xxhash64("word").alias("word_key"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    disclosed = [
        ((F.col(k) >= least[k]) & (1 + F.log(F.col(k) / F.col("n")) / information[k] >= threshold))
        if k in information else F.lit(False)
        for k in KINDS
    ]
    return (
        beside.join(everywhere, "word_key")
        .select("word_key", F.array(*disclosed).alias("discloses"))
        .where(F.exists("discloses", lambda d: d))
    )


def _quoted(word: Column) -> Column:
    return F.concat(F.lit(r"\Q"), F.replace(word, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def personal_data(docs: DataFrame, threshold: float = DISCLOSURE, chance: float = CHANCE) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of the documents that hold personal data.

    ``base`` are the spans of known forms, ``spans`` those and the words that
    disclose a kind the text holds (kind 4).  ``sanitised`` is the text with
    every known form replaced by its kind in brackets and every such word by
    ``[REMOVED]``.  NULL and empty texts hold none.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    private = written(docs.withColumn("spans", known_forms(F.col("text"))).where(F.size("spans") > 0), "private")
    words = revealing_words(docs, private, threshold, chance)
    own = private.select("doc_id", "spans", F.explode(_words(F.col("text"))).alias("word"))
    holds = lambda d, k: d & F.exists("spans", _is_kind(k))
    telling = (
        own.withColumn("word_key", F.xxhash64("word"))
        .join(words, "word_key")
        .where(F.exists(F.transform("discloses", holds), lambda d: d))
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("word")).alias("words"))
    )
    edge = r"[^\x20\x09-\x0D]"
    pattern = F.concat(
        F.lit(f"(?i)(?<!{edge})(?:"), F.array_join(F.transform("words", _quoted), "|"), F.lit(f")(?!{edge})")
    )
    removed = F.transform(matches(F.col("text"), pattern), _span(len(KINDS)))
    more = F.when(F.col("words").isNull(), F.array().cast(NO_SPANS)).otherwise(removed)
    found = private.join(telling, "doc_id", "left").select(
        "doc_id", "text", F.col("spans").alias("base"), F.array_sort(F.concat("spans", more)).alias("spans")
    )
    return found.select("doc_id", "base", "spans", _sanitised(F.col("text"), F.col("spans")).alias("sanitised"))


def _sanitised(text: Column, spans: Column) -> Column:
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS), F.lit("[REMOVED]"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, span: Column) -> Column:
        gap = F.substr(text, state.at + 1, span.start - state.at)
        parts = F.concat(state.parts, F.array(gap, F.element_at(names, span.kind + 1)))
        overlaps = span.start < state.at
        return F.struct(
            F.greatest(state.at, span.end).alias("at"), F.when(overlaps, state.parts).otherwise(parts).alias("parts")
        )

    return F.aggregate(spans, start, add, lambda s: F.concat(F.array_join(s.parts, ""), F.substr(text, s.at + 1)))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, (*KINDS, WORD)))
    one = lambda s: F.concat_ws(":", F.element_at(names, s.kind + 1), s.start.cast("string"), s.end.cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def document_privacy(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all ``documents``: counts by kind and the places of all spans."""
    docs = table(spark, folder, "documents")
    found = personal_data(docs)
    none = F.array().cast(NO_SPANS)
    base, spans = F.coalesce("base", none), F.coalesce("spans", none)
    counts = [
        F.size(F.filter(base, _is_kind(k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)
    ]
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans")
    )
