"""The corpus pipeline hands whole texts to Python in batches of bounded size."""

from __future__ import annotations

import pandas as pd

import corpus_pipeline


def test_stages_get_texts_in_small_batches(spark, tmp_path, monkeypatch):
    spark.range(2500).selectExpr("id AS doc_id", "'text' AS text").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")

    def batch_sizes(spark, docs, tables_dir):
        return docs.mapInPandas(lambda frames: (pd.DataFrame({"n": [len(f)]}) for f in frames), "n long")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("batch sizes", batch_sizes)])
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    sizes = [row.n for row in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sum(sizes) == 2500
    assert max(sizes) <= 1000
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
