"""Phrases whose words keep company, found by dynamic itemset counting.

The texts are dealt into shards that are scanned in a circle.  The first scans
count single words.  As soon as both parts of a longer phrase (all its words
but the last, all but the first) are known to reach the threshold, the scans
from then on count it too, without waiting for the circle to close.  Every
shard remembers which phrases its last scan counted, and counts only those
activated since; so each phrase is counted once in every shard, one full
circle from where it started.  The job ends when no shard has anything new.

Phrases are counted under 64-bit keys; those activated are held in a bitmap of
fixed size.  A phrase that shares a bit with another may be counted needlessly
but never missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.llm.store import table, written
from salesflow.llm.words import bounds, keys_between, mix, text_bytes, text_slices
from salesflow.session import new_run_folder

LONGEST = 4
THRESHOLD = 30
SHARDS = 4
# Bits of the bitmap for each byte of text, and its largest size: 16 MB.
BITS_PER_BYTE, MOST_BITS = 1 / 32, 1 << 27
KEYS_AT_ONCE = 1 << 22
COUNTS = "key long, n long"
WORD = r"[^\x20\x09.,;:!?\x0A-\x0D]+"

_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN_WORDS = _ENDS_PIECE.copy()
_BETWEEN_WORDS[[0x20, 0x09]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_WORDS_IN_KEY = np.uint64(LONGEST - 1)


class Phrases:
    """The words of a slice of texts, and keys of the phrases that begin at each."""

    def __init__(self, batch: pa.RecordBatch):
        self.data, offsets = text_bytes(batch.column("text"))
        self.start, self.end = bounds(self.data, offsets, _BETWEEN_WORDS)
        self.text = np.searchsorted(offsets, self.start, side="right") - 1
        lang_bytes, lang_offsets = text_bytes(batch.column("lang"))
        langs = keys_between(lang_bytes, lang_offsets[:-1], lang_offsets[1:], fold=False)
        self.lang = mix(langs + np.uint64(1))
        pieces = np.concatenate(([0], np.cumsum(_ENDS_PIECE[self.data])))
        word = mix(keys_between(self.data, self.start, self.end) ^ self.lang[self.text]) if len(self.start) else self.lang[:0]
        # fits[k]: places with k + 1 words left in their piece; keys[k]: the phrase of those words.
        same = (self.text[1:] == self.text[:-1]) & (pieces[self.start[1:]] == pieces[self.start[:-1]])
        self.fits, keys = [np.ones(len(word), dtype=bool)], [word]
        for k in range(1, LONGEST):
            self.fits.append(self.fits[-1][:-1] & same[k - 1 :] if len(word) > k else np.zeros(0, dtype=bool))
            keys.append(mix(keys[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + word[k:]) if len(word) > k else word[:0])
        self.keys = [(key & ~_WORDS_IN_KEY) | np.uint64(k) for k, key in enumerate(keys)]

    def active(self, words: int, bitmap: np.ndarray) -> np.ndarray:
        """Where a phrase of so many words begins whose two parts are in ``bitmap``."""
        if not len(self.fits[words - 1]):
            return self.fits[words - 1]
        known = _holds(bitmap, self.keys[words - 2])
        return self.fits[words - 1] & known[:-1] & known[1:]

    def slices(self, place: np.ndarray, words: int) -> pa.Array:
        """The text from each place to the end of so many words, with A-Z in lower case."""
        start = self.start[place]
        size = self.end[place + words - 1] - start
        ends = np.concatenate(([0], np.cumsum(size)))
        data = _FOLD[self.data[np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)]]
        return pa.StringArray.from_buffers(len(place), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))


def _holds(bitmap: np.ndarray, key: np.ndarray) -> np.ndarray:
    bit = key >> np.uint64(65 - (64 * len(bitmap)).bit_length())
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def empty_bitmap(texts: DataFrame) -> np.ndarray:
    """A bitmap with a power of two as size, in proportion to the column ``text`` up to a limit."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(size * BITS_PER_BYTE, 1 << 16), MOST_BITS)
    return np.zeros(1 << (int(bits).bit_length() - 7), dtype=np.uint64)


def with_keys(bitmap: np.ndarray, frequent: DataFrame) -> np.ndarray:
    """``bitmap`` with the column ``key``; Spark combines its words, so no more than those arrive."""
    bit = F.shiftrightunsigned("key", 65 - (64 * len(bitmap)).bit_length())
    one = F.expr("shiftleft(1L, cast(bit % 64 as int))")
    words = frequent.select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("at")).agg(F.bit_or(one).alias("bits"))
    found, grown = words.toArrow(), bitmap.copy()
    grown[found["at"].to_numpy()] |= found["bits"].to_numpy().view(np.uint64)
    return grown


def _scan(earlier, current):
    """Counts of the phrases active in ``current`` that the shard's last scan left out.

    The first scan of a shard has no ``earlier`` bitmap and counts all single words.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, now = earlier and earlier.value, current.value
        held = []

        def counted() -> pa.RecordBatch:
            key, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], names=["key", "n"])

        for batch in text_slices(batches):
            phrases = Phrases(batch)
            if before is None:
                held.append(phrases.keys[0])
            for words in range(2, LONGEST + 1):
                new = phrases.active(words, now)
                if before is not None and new.any():
                    new &= ~phrases.active(words, before)
                held.append(phrases.keys[words - 1][new])
            if sum(map(len, held)) > KEYS_AT_ONCE:
                yield counted()
                held = []
        if held:
            yield counted()

    return rows


def _frequent(counts: DataFrame, threshold: int) -> DataFrame:
    return counts.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= threshold)


def phrase_counts(dealt: DataFrame, threshold: int = THRESHOLD, shards: int = SHARDS) -> DataFrame:
    """``key`` and ``n`` of every phrase of one to four words that occurs ``threshold`` times or more.

    ``dealt`` has ``lang``, ``text`` and ``shard``, from 0 up to ``shards``.  A phrase
    of k words is active when circle k begins, if not before, so its count is whole
    when that circle closes; only then are its counts from all shards added up.
    """
    context = dealt.sparkSession.sparkContext
    bitmap = empty_bitmap(dealt)
    current, last, scans, whole = context.broadcast(bitmap), [None] * shards, [], []

    def activated(frequent: DataFrame):
        """The bitmap with those phrases that can be part of a longer one."""
        nonlocal bitmap
        grown = with_keys(bitmap, frequent.where(F.expr("key & 3") < LONGEST - 1))
        if (grown == bitmap).all():
            return current
        bitmap = grown
        return context.broadcast(grown)

    for words in range(1, LONGEST + 1):
        for shard in range(shards):
            if last[shard] is not current:
                texts = dealt.where(F.col("shard") == shard).select("lang", "text")
                scans.append(written(texts.mapInArrow(_scan(last[shard], current), COUNTS), "phrase-counts"))
                last[shard] = current
                # What repeats within tasks of one shard often enough needs no other proof.
                current = activated(_frequent(scans[-1].where("n > 1"), threshold))
        found = reduce(DataFrame.unionAll, scans).where(F.expr("key & 3") == words - 1)
        whole.append(written(_frequent(found, threshold), "frequent-phrases"))
        current = activated(whole[-1])
    return reduce(DataFrame.unionAll, whole)


def _named(frequent):
    """Key, language and text of each frequent phrase, once in a task."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, dtype=np.uint64)
        for batch in text_slices(batches):
            phrases = Phrases(batch)
            for k, keys in enumerate(phrases.keys):
                at = np.flatnonzero(phrases.fits[k] & _holds(frequent.value, keys))
                found, first = np.unique(keys[at], return_index=True)
                new = ~np.isin(found, seen, assume_unique=True)
                seen, place = np.concatenate((seen, found[new])), at[first[new]]
                lang = batch.column("lang").take(pa.array(phrases.text[place]))
                columns = [pa.array(found[new].view(np.int64)), lang, phrases.slices(place, k + 1)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "lang", "phrase"])

    return rows


def phrase_names(dealt: DataFrame, counts: DataFrame, shards: int) -> DataFrame:
    """``counts`` with ``lang`` and ``words`` in place of the key.

    One shard names nearly all phrases; the others are read only for those it lacks.
    """
    context, named, open_keys = dealt.sparkSession.sparkContext, [], counts
    for shard in range(shards):
        bitmap = with_keys(empty_bitmap(dealt), open_keys)
        if not bitmap.any():
            break
        texts = dealt.where(F.col("shard") == shard).select("lang", "text")
        found = texts.mapInArrow(_named(context.broadcast(bitmap)), "key long, lang string, phrase string")
        once = found.groupBy("key").agg(F.min(F.struct("lang", "phrase")).alias("name"))
        named.append(written(open_keys.join(once, "key").select("key", "n", "name.*"), "phrase-names"))
        open_keys = written(open_keys.join(named[-1], "key", "left_anti"), "phrases-without-name")
    empty = counts.select("key", "n", F.lit("").alias("lang"), F.lit("").alias("phrase")).where("false")
    return reduce(DataFrame.unionAll, named, empty).select("lang", F.split("phrase", "[ \t]+").alias("words"), "n")


def collocations(docs: DataFrame, threshold: int = THRESHOLD, nested_percent: int = 80, shards: int = SHARDS) -> DataFrame:
    """Phrases of two to four words by how seldom their parts occur without each other.

    Columns: ``lang``, ``words``, ``a`` (occurrences), ``l`` and ``r`` (those of the
    two parts, at the cut that speaks least for the phrase), ``n`` (all words of the
    language) and ``score``, 2,000,000 * a / (l + r) rounded down.  Phrases stay
    within punctuation; ``threshold`` is the least ``a``.  A phrase is left out
    where a longer one around it has ``nested_percent`` of its occurrences.  A NULL
    language is ``und``; NULL texts are empty; repeated rows count each time.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text")
    )
    path = new_run_folder(spark, "phrase-shards")
    dealt = texts.withColumn("shard", (F.monotonically_increasing_id() % shards).cast("int"))
    dealt.write.partitionBy("shard").parquet(path)
    dealt = spark.read.schema(dealt.schema).parquet(path)
    counts = phrase_counts(dealt, threshold, shards)

    totals = texts.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(WORD))).cast("long").alias("n"))
    phrases = written(phrase_names(dealt, counts, shards).withColumnRenamed("n", "a"), "phrases")

    part = lambda name, count: phrases.select("lang", F.col("words").alias(name), F.col("a").alias(count))
    cuts = phrases.where(F.size("words") > 1).select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("first", F.slice("words", F.lit(1), F.col("cut")))
    cuts = cuts.withColumn("rest", F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut")))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r)")
    scored = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst"))

    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))"
    )
    around = phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("words"), F.col("a").alias("longer"))
    around = around.groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    nested = F.coalesce(F.expr(f"cast(longer as decimal(19,0)) * 100 >= cast(a as decimal(19,0)) * {int(nested_percent)}"), F.lit(False))
    kept = scored.join(around, ["lang", "words"], "left").where(~nested)
    return kept.join(totals, "lang").select("lang", "words", "a", "worst.l", "worst.r", "n", "worst.score")


def document_phrases(spark: SparkSession, folder: str, most: int = 2000) -> DataFrame:
    """The ``most`` telling phrases of every language in ``documents``."""
    found = collocations(table(spark, folder, "documents")).withColumn("phrase", F.array_join("words", " "))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
