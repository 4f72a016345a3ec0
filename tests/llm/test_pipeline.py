"""The corpus pipeline keeps clean documents and drops or changes the others."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import documents, prose


def test_stages(spark, tmp_path):
    """Insults, addresses and copies are made up for the test."""
    item = prose(5000, 30)
    texts = [prose(k, 80) + (" blarghead" if k < 10 else "") for k in range(60)]
    texts += [texts[20], texts[21] + " end", f"{prose(70, 40)} {item}", f"{prose(71, 40)} a.b@x.example.com", None, ""]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k < 10), 1) for k in range(60)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(rows) == {*range(10, 60), 63, 64, 65}
    assert rows[63].endswith("[email]") and all(rows[k] == texts[k] for k in range(10, 60))
