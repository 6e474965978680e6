"""Near-duplicate documents by one-permutation MinHash.

Every document's set of word shingles is hashed once; the hash range is cut
into bins and each bin keeps its smallest value.  Empty bins borrow from bins
that a fixed random sequence names ("optimal densification"), so short texts
get whole signatures too.  Signatures are cut into bands, and documents that
agree in a band share a bucket.  A bucket with n documents yields at most
2(n - 1) candidate links, from its centres to the others, never all pairs.  Links are confirmed
on the full shingle sets.

Pages of one template share buckets although most aren't linked, and two of
them can be linked with each other but with no centre.  Documents of buckets that
still hold several components are therefore signed anew, on the shingles that
set them apart from their family.  These tell its members from each other, so
they fall into small buckets; stars there are drawn until they find no more links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.llm.components import connected_components
from salesflow.llm.store import table, written
from salesflow.llm.words import mix, text_slices, words_of

SHINGLE_WORDS = 5
BANDS = 30
BAND_BINS = 5
FAMILY_SAMPLE = 9
MARKS = 128
SIGNATURE = "doc_id long, n_shingles long, set_low long, set_high long, bands array<long>"


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Per text, its distinct shingles as ascending 64-bit keys.

    A text with fewer than ``size`` words has its whole sequence as one shingle;
    one without words has none.
    """
    words = words_of(texts)
    key, sets = words.key, []
    running = key.copy()
    for i in range(1, size):
        n = max(len(key) - i, 0)
        running[:n] = mix(running[:n]) + key[i:]
    running = mix(running)
    for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True):
        if b - a >= size:
            values = np.sort(running[a : b - size + 1])
            first = np.ones(len(values), dtype=bool)
            np.not_equal(values[1:], values[:-1], out=first[1:])
            sets.append(values[first])
        elif b > a:
            whole = np.full(1, b - a, dtype=np.uint64)
            for word in key[a:b]:
                whole = mix(whole + word)
            sets.append(whole)
        else:
            sets.append(key[:0])
    return sets


def signatures(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One-permutation MinHash values, one row for each non-empty set."""
    sizes = np.array([len(s) for s in sets])
    values = mix(np.concatenate(sets))
    owner = np.repeat(np.arange(len(sets)), sizes)
    cell = owner * bins + ((values >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    order = np.lexsort((values, cell))
    cell, values = cell[order], values[order]
    first = np.ones(len(cell), dtype=bool)
    np.not_equal(cell[1:], cell[:-1], out=first[1:])
    grid = np.zeros(len(sets) * bins, dtype=np.uint64)
    full = np.zeros(len(grid), dtype=bool)
    grid[cell[first]], full[cell[first]] = values[first], True
    empty, attempt, lent = np.flatnonzero(~full), 0, full.copy()
    while len(empty):
        attempt += 1
        draw = mix((empty % bins + attempt * bins + 1).astype(np.uint64)) % np.uint64(bins)
        source = empty // bins * bins + draw.astype(np.int64)
        found = full[source]
        grid[empty[found]], lent[empty[found]] = grid[source[found]], True
        empty = empty[~found]
    return grid.reshape(len(sets), bins)


def _signature_rows(size: int, bands: int, band_bins: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"), size)
            n = np.array([len(s) for s in sets], dtype=np.int64)
            full = np.flatnonzero(n)
            band = np.zeros((len(sets), bands), dtype=np.uint64)
            if len(full):
                grid = signatures([sets[i] for i in full], bands * band_bins)
                key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(full), bands))
                for i in range(band_bins):
                    key = mix(key + grid[:, i::band_bins])
                band[full] = key
            low = np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
            high = np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
            ends = np.arange(0, (len(sets) + 1) * bands, bands, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n),
                    pa.array(low.view(np.int64)),
                    pa.array(high.view(np.int64)),
                    pa.ListArray.from_arrays(ends, pa.array(band.ravel().view(np.int64))),
                ],
                names=["doc_id", "n_shingles", "set_low", "set_high", "bands"],
            )

    return rows


def _set_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"), size)
            ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
            flat = np.concatenate(sets).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(ends, pa.array(flat))],
                names=["doc_id", "shingles"],
            )

    return rows


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets overlap by ``percent`` of their union at least."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", shared.alias("n"), (F.size("of_a") + F.size("of_b")).alias("total"))
        .where(F.col("n") * 100 >= (F.col("total") - F.col("n")) * percent)
        .select("a", "b")
    )


def _set_apart(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Documents of the buckets that hold several components, signed by what is their own.

    Documents that share such buckets form a family.  ``apart`` counts the
    shingles in which a document differs from the family's usual ones (those of
    most of a few members), and ``marks`` are the smallest of these.
    """
    split = placed.groupBy("bucket").agg(
        F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n"),
        F.min("component").alias("low"), F.max("component").alias("high"),
    ).where("low < high AND n > 2")
    related = written(placed.join(split, "bucket").select(F.col("doc_id").alias("a"), F.col("least").alias("b")).distinct(), "related")
    family = connected_components(related).withColumnRenamed("node", "a")
    family = written(
        related.select("a").distinct().join(family, "a", "left").select(
            F.col("a").alias("doc_id"), F.coalesce("component", "a").alias("family")
        ),
        "families",
    )
    drawn = family.withColumn("place", F.row_number().over(Window.partitionBy("family").orderBy(F.xxhash64("doc_id"))))
    drawn = drawn.where(F.col("place") <= FAMILY_SAMPLE)
    sizes = drawn.groupBy("family").agg(F.max("place").alias("n"))
    usual = (
        drawn.join(sets, "doc_id")
        .select("family", F.explode("shingles").alias("shingle"))
        .groupBy("family", "shingle")
        .agg(F.count(F.lit(1)).alias("holders"))
        .join(sizes, "family")
        .where("holders * 2 > n")
        .groupBy("family")
        .agg(F.collect_list("shingle").alias("usual"))
    )
    usual_ones = F.coalesce("usual", F.array().cast("array<long>"))
    own = F.concat(F.array_except("shingles", usual_ones), F.array_except(usual_ones, "shingles"))
    signed = sets.join(family, "doc_id").join(usual, "family", "left").select(
        "doc_id", "family", F.size("shingles").alias("size"), F.sort_array(own).alias("own")
    )
    return written(signed.select("doc_id", "family", "size", F.size("own").alias("apart"), F.slice("own", 1, MARKS).alias("marks")), "apart")


def _links_within_buckets(member: DataFrame, sets: DataFrame, compared: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """The components ``found``, joined where members of a bucket are linked past its centres.

    Each document is compared with one centre for each of its marks and with
    the family's most usual member.  The order of centres is the same for all
    marks, so documents with much in common share one.
    """
    component = F.coalesce("component", "doc_id").alias("component")

    def placed(rows: DataFrame) -> DataFrame:
        return rows.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(*rows.columns, component)

    apart = _set_apart(written(placed(member.select("bucket", "doc_id")), "placed"), sets)
    turn = 0
    while True:
        turn += 1
        rows = placed(apart)
        who = F.struct("doc_id", "component", "size", "apart")
        marked = rows.select("family", F.explode("marks").alias("mark"), "doc_id", "component", "size", "apart")
        centres = marked.groupBy("family", "mark").agg(
            F.min_by(who, F.xxhash64("doc_id", F.lit(turn))).alias("centre"),
            F.min("component").alias("low"), F.max("component").alias("high"),
        ).where("low < high").drop("low", "high")
        usual = rows.groupBy("family").agg(F.min_by(who, F.struct("apart", "doc_id")).alias("centre"))
        near = marked.join(centres, ["family", "mark"]).drop("mark").unionByName(
            rows.drop("marks").join(usual, "family")
        )
        # What one has apart and the other hasn't is part of what a link leaves over.
        most = (F.col("size") + F.col("centre.size")) * (100 - percent)
        near = near.where("component != centre.component").where(
            F.abs(F.col("apart") - F.col("centre.apart")) * (100 + percent) <= most
        )
        pairs = near.select(
            F.greatest("doc_id", "centre.doc_id").alias("a"), F.least("doc_id", "centre.doc_id").alias("b")
        ).distinct()
        pairs = written(pairs.join(compared, ["a", "b"], "left_anti"), "candidates")
        links = written(_confirmed(pairs, sets, percent), "links")
        if links.isEmpty():
            return found
        found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(links))
        compared = compared.unionAll(pairs)


def near_duplicate_groups(
    docs: DataFrame, percent: int = 80, shingle_words: int = SHINGLE_WORDS, bands: int = BANDS
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked when ``percent`` of the union of their shingle sets is
    shared; ``component_id`` is the smallest id reachable over links, and the
    document with that id is kept.  NULL and empty texts have no shingles and
    are linked with nothing.  A link at the limit is missed with a chance of
    (1 - (percent / 100) ** 5) ** bands: under one in 100,000 for 80 %.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = written(
        docs.mapInArrow(_signature_rows(shingle_words, bands, BAND_BINS), SIGNATURE), "signatures"
    )
    same = signed.where("n_shingles > 0").groupBy("n_shingles", "set_low", "set_high").agg(
        F.min("doc_id").alias("first_id")
    )
    key = ["n_shingles", "set_low", "set_high"]
    firsts = written(
        signed.select("doc_id", *key).join(same, key, "left").select(
            "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")
        ),
        "copies",
    )

    member = signed.where("n_shingles > 0").join(
        same.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi"
    ).select("doc_id", F.explode("bands").alias("bucket"))
    shared = member.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    member = written(member.join(shared, "bucket"), "buckets")
    common = member.groupBy("doc_id").agg(F.sum("n").alias("common"))
    centre = (
        member.join(common, "doc_id")
        .groupBy("bucket")
        .agg(F.max_by("doc_id", F.struct("common", -F.col("doc_id"))).alias("busiest"), F.min("doc_id").alias("least"))
    )
    centred = member.select("bucket", "doc_id").join(centre, "bucket")
    pairs = centred.select(F.col("doc_id").alias("a"), F.explode(F.array("busiest", "least")).alias("b"))
    pairs = written(
        pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "candidates",
    )
    sets = written(
        docs.join(common.select("doc_id"), "doc_id").mapInArrow(
            _set_rows(shingle_words), "doc_id long, shingles array<long>"
        ),
        "shingles",
    )
    links = written(_confirmed(pairs, sets, percent), "links")
    found = connected_components(links)

    groups = _links_within_buckets(member, sets, pairs, found, percent).withColumnRenamed("node", "first_id")
    component = F.coalesce("component", "first_id")
    return firsts.join(groups, "first_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table at 85 % overlap."""
    return near_duplicate_groups(table(spark, folder, "documents"), percent=85)
