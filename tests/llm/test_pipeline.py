"""The pipeline over the smallest stored tables."""

import corpus_pipeline


def test_each_stage_keeps_columns_and_only_drops_rows(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, before = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        left = [r["doc_id"] for r in docs.select("doc_id").collect()]
        assert docs.columns == columns and len(set(left)) == len(left), name
        assert set(left) <= before and left, name
        before = set(left)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == before
