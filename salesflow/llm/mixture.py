"""Mixes documents so that every source fills its target share of words.

The documents of a source are dealt into blocks by a hash of their id.  A mix
draws whole passes over a source's blocks and then as many more as its target
needs.  A splitting tree shares the drawn blocks out among output shards: the
root holds every source's number of blocks, and each node hands half of its
places to either child by drawing blocks without replacement (a multivariate
hypergeometric law), so that each shard gets exactly its size and a fair part
of every source.  Each shard then takes its own run of the source's permuted
blocks and orders its documents by hash.  Everything is a Spark expression and
depends on ids and the seed only, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.llm.store import table, written

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
SHARD_WORDS = 4_000_000
SHARD_BLOCKS = 64
CHUNK = 4096


def word_count(text: str | Column) -> Column:
    """Number of words, runs outside space and 0x09-0x0D; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``source``, ``source_size`` and ``target`` (words to take) for every source.

    Sources in code-point order, NULL last, weigh ``weights`` over and over and
    share ``share`` times all words.  A target stops at twice its source's size;
    what that leaves over goes to the others by weight.  ``sizes`` has ``source``
    and ``size`` per document.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    level = (F.col("all") * share - F.col("filled")) / F.col("open")
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(cycle, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * MOST_COPIES)
        .withColumn("all", F.sum("source_size").over(every))
        .withColumn("filled", F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, 0)) - F.col("most"))
        .withColumn("open", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max(level).over(every))
        .select(
            "source", "source_size",
            F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")).alias("target"),
        )
    )


def _left_share(quotas: Column, places: Column, total: Column, node: Column, seed: int) -> Column:
    """How many blocks of each source the left child draws.

    Every block in turn goes left with the chance (places left) / (blocks left):
    drawing without replacement, hence the exact hypergeometric law.
    """

    def draw(state: Column, source: Column, i: Column) -> Column:
        chance = F.pmod(F.xxhash64(F.lit(seed), node, source, i), state.total)
        hit = F.when(chance < state.places, 1).otherwise(0).cast("long")
        return F.struct(
            (state.places - hit).alias("places"), (state.total - 1).alias("total"), (state.taken + hit).alias("taken")
        )

    def of_source(state: Column, quota: Column) -> Column:
        zero = F.lit(0).cast("long")
        start = F.struct(state.places.alias("places"), state.total.alias("total"), zero.alias("taken"))
        chunks = F.sequence(zero, F.floor(F.greatest(quota.n - 1, zero) / CHUNK))
        done = F.aggregate(
            chunks,
            start,
            lambda s, c: F.aggregate(
                F.filter(F.sequence(c * CHUNK, c * CHUNK + CHUNK - 1), lambda i: i < quota.n),
                s,
                lambda t, i: draw(t, quota.source_no, i),
            ),
        )
        return F.transform(
            F.array(done),
            lambda d: F.struct(
                d.places.alias("places"), d.total.alias("total"), F.concat(state.drawn, F.array(d.taken)).alias("drawn")
            ),
        )[0]

    start = F.struct(places.alias("places"), total.alias("total"), F.array().cast("array<long>").alias("drawn"))
    return F.aggregate(quotas, start, of_source, lambda s: s.drawn)


def shard_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``source_no``, ``shard`` and ``n``: blocks of each source in each shard.

    ``quotas`` has ``source_no`` and ``n`` (long), the blocks to share out.
    """
    root = quotas.agg(
        F.sort_array(F.collect_list(F.struct("source_no", "n"))).alias("quotas"), F.sum("n").alias("total")
    )
    nodes = root.select(
        F.lit(0).cast("long").alias("low"), F.lit(shards).cast("long").alias("high"), F.coalesce("total", F.lit(0)).alias("all"), "quotas"
    )
    place = lambda shard: F.floor(F.col("all") * shard / shards)
    for _ in range((shards - 1).bit_length()):
        middle = F.floor((F.col("low") + F.col("high")) / 2)
        left = _left_share(
            F.col("quotas"), place(F.col("middle")) - place(F.col("low")), place(F.col("high")) - place(F.col("low")),
            F.struct("low", "high"), seed,
        )
        drawn = nodes.withColumn("middle", middle).withColumn("drawn", left)
        child = lambda low, high, n: F.struct(
            F.col(low).alias("low"), F.col(high).alias("high"), "all",
            F.zip_with("quotas", "drawn", lambda q, d: F.struct(q.source_no.alias("source_no"), n(q, d).alias("n"))).alias("quotas"),
        )
        halves = F.array(child("low", "middle", lambda q, d: d), child("middle", "high", lambda q, d: q.n - d))
        nodes = drawn.select(F.explode(halves).alias("node")).select("node.*").where("low < high")
    return nodes.select(F.col("low").alias("shard"), F.inline("quotas"))


def mixture(
    docs: DataFrame, sizes: DataFrame | None = None, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
    shard_words: int = SHARD_WORDS, seed: int = 0,
) -> DataFrame:
    """The mix: columns of ``docs`` with ``mix_size``, ``mix_copy``, ``mix_taken`` and ``mix_shard``.

    A row is one copy of a document, at most two for each.  ``mix_taken`` words
    of it count towards the target: all, but for the last document drawn of each
    source, so that a source meets its target to the word.  Texts without words
    are drawn with their block.  NULL is a source of its own.  ``sizes``
    (``doc_id``, ``source``, ``size``) saves counting words again.  ``docs`` may have
    columns of any other name; an empty table gives an empty mix.
    """
    if sizes is None:
        sizes = written(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    targets = source_targets(sizes, weights, share)
    words = sizes.agg(F.sum("size")).first()[0] or 0
    shards = words // shard_words + 1
    whole = F.col("target") / F.greatest("source_size", F.lit(1))
    numbered = written(
        targets.select(
            F.col("source").alias("of_source"),
            F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("source_no"),
            F.ceil(F.col("source_size") * (shards * SHARD_BLOCKS) / F.greatest(F.lit(words), F.lit(1)) + 1e-9).alias("blocks"),
            F.floor(whole).alias("passes"),
            F.round(F.col("target") - F.floor(whole) * F.col("source_size")).cast("long").alias("extra"),
        ),
        "sources",
    )
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("blocks"))
    dealt = sizes.join(numbered, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("block", block)
    earlier = Window.partitionBy("source_no").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = written(
        dealt.groupBy("source_no", "block", "extra")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .where("before <= extra AND before + words > extra")
        .select("source_no", F.col("block").alias("last_block"), (F.col("extra") - F.col("before")).alias("open_words")),
        "last-blocks",
    )
    inside = Window.partitionBy("source_no").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id")
    cut = (
        dealt.join(last, "source_no")
        .where("block = last_block")
        .withColumn("before", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .where("before < open_words")
        .select(F.col("doc_id").alias("cut_id"), F.least("size", F.col("open_words") - F.col("before")).alias("cut_taken"))
    )
    drawn = numbered.join(last, "source_no", "left").select(
        "source_no",
        (F.col("passes") * F.col("blocks") + F.when(F.col("extra") > 0, F.coalesce(F.col("last_block") + 1, "blocks")).otherwise(0)).alias("n"),
    )
    to = Window.partitionBy("source_no").orderBy("shard")
    runs = shard_quotas(drawn, shards, seed).where("n > 0").withColumn("to", F.sum("n").over(to))
    places = runs.select(
        F.col("source_no").alias("unit_source"), F.col("shard").alias("mix_shard"),
        F.explode(F.sequence(F.col("to") - F.col("n"), F.col("to") - 1)).alias("unit"),
    )
    # The caller's columns travel in one struct, so their names can't clash with those used here.
    size = F.col("size") if "size" in docs.columns and docs is sizes else word_count("text")
    own = docs.select("doc_id", "source", size.alias("mix_size"), F.struct(*docs.columns).alias("mix_row"))
    copies = (
        own.join(numbered, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("mix_block", block)
        .join(last.withColumnRenamed("source_no", "last_source"), F.col("source_no") == F.col("last_source"), "left")
        .join(cut, F.col("doc_id") == F.col("cut_id"), "left")
        .withColumn("mix_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("passes"))))
        .withColumn(
            "mix_taken",
            F.when(F.col("mix_copy") < F.col("passes"), F.col("mix_size"))
            .when(F.col("extra") <= 0, None)
            .when(F.col("last_block").isNull() | (F.col("mix_block") < F.col("last_block")), F.col("mix_size"))
            .otherwise(F.col("cut_taken")),
        )
        .where("mix_taken IS NOT NULL")
        .withColumn("mix_unit", F.col("mix_copy") * F.col("blocks") + F.col("mix_block"))
    )
    same = (F.col("source_no") == F.col("unit_source")) & (F.col("mix_unit") == F.col("unit"))
    return copies.join(places, same).select("mix_row.*", "mix_size", "mix_copy", "mix_taken", "mix_shard")


def in_shard_order(mix: DataFrame, seed: int = 0) -> DataFrame:
    """The mix laid out by shard, each in an order of its own hash.

    Written to files, they hold the mix in ascending order of file name and row.
    """
    order = F.xxhash64("doc_id", "mix_copy", F.lit(seed + 2))
    return mix.repartitionByRange("mix_shard", order).sortWithinPartitions("mix_shard", order)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all ``documents`` takes of each: ``taken`` words of ``size``.

    Of its one or two copies, the first and last shard are given.
    """
    docs = table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size"))
    sizes = written(docs, "sizes")
    taken = mixture(sizes, sizes).groupBy("doc_id").agg(
        F.sum("mix_taken").alias("taken"), F.min("mix_shard").alias("first_shard"), F.max("mix_shard").alias("last_shard")
    )
    targets = source_targets(sizes).withColumnRenamed("source", "of_source")
    return (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .join(taken, "doc_id", "left")
        .withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))
        .select("doc_id", "size", "source_size", "target", "taken", "first_shard", "last_shard")
    )
