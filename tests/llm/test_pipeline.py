"""Every stage of the corpus pipeline on odd rows with more columns than it knows."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from salesflow.llm.store import written

# Names that stages use for columns of their own.
CLASHING = ["score", "label", "extra", "blocks", "row", "rest", "mix_size", "kept", "words", "order_0"]


def test_each_stage_keeps_columns_and_takes_only_what_it_should(spark, odd, tmp_path):
    folder = str(tmp_path)
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumns({c: F.lit("own") for c in CLASHING})
    docs.write.parquet(f"{folder}/documents.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        found = written(stage(spark, docs, folder), f"test-stage-{number}")
        assert found.join(docs, "doc_id", "left_anti").count() == 0, name
        if number < 4:
            assert found.columns == docs.columns, name
            assert found.where(" OR ".join(f"{c} <> 'own'" for c in CLASHING)).count() == 0, name
            assert 0 < found.select("doc_id").distinct().count() <= docs.count(), name
        else:
            # Ids of all rows, one after another, in the order in which the mix was shuffled.
            assert found.count() == docs.count()
            rows = found.orderBy("start").collect()
            assert [r.start for r in rows[1:]] == [r.start + r.n_tokens for r in rows[:-1]]
            assert [r.doc_id for r in rows] != sorted(r.doc_id for r in rows)
        docs = found
