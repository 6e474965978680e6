"""Turns the ``documents`` table into token ids for training, in five stages.

Toxic documents go, one document of every near-duplicate group stays, documents
that contain benchmark items go, the sources are mixed to their target shares
of words, and the mix is stored as token ids.  Every stage reads the Parquet
table that the one before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import contamination, mixture, near_duplicates, token_store, toxicity
from salesflow.llm.store import table, written
from salesflow.session import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below the toxicity threshold by a model of all ``labels``."""
    model = toxicity.train(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    scored = toxicity.toxicity_scores(docs.select("text", rest), model)
    return scored.where(F.col("score") < toxicity.THRESHOLD).select("text", "rest.*").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group that is 80 % alike."""
    groups = near_duplicates.near_duplicate_groups(docs, percent=80)
    return docs.join(groups.where("NOT kept").select("doc_id"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    leaks = contamination.leaked_items(docs, table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents, repeated or left out so that sources meet their targets."""
    own = ["doc_id", "source", "text"]
    rest = F.struct(*[c for c in docs.columns if c not in own]).alias("rest")
    mix = mixture.in_shard_order(mixture.mixture(docs.select(*own, rest)))
    return mix.select(*own, "rest.*").select(*docs.columns)


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the stored token ids.

    ``docs`` is read from files; the ids keep the order of their names and rows,
    in which the mix was shuffled.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    order = ("_metadata.file_name", "_metadata.row_index")
    segments = token_store.write_token_store(docs, new_run_folder(spark, "tokens"), tokenizer, order=order)
    return token_store.stored_documents(segments)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token ids", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` of ``sf_dir``; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
