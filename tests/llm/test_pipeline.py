"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import frame


def test_runs_from_start_to_end(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    packed = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in packed} <= {r.doc_id for r in docs.collect()}
    assert len({r.doc_id for r in packed}) > 0.8 * docs.where("text is not null").select("text").distinct().count()
    filled: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 4096


def test_tables_without_any_text_give_no_sequence(spark, data_dir, tmp_path):
    bench = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet")
    for name, texts in (("empty", []), ("nulls", [None, "", None])):
        frame(spark, texts).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        bench.write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
        assert corpus_pipeline.run(spark, f"{tmp_path}/{name}").collect() == []
