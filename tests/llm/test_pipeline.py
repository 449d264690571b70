"""The corpus pipeline's stages on the small tables and without any document."""

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_what_they_should(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sf001).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        counts.append(docs.count())
        assert docs.columns == columns + (["size", "text_crc32", "shard", "slot"] if name == "sharding" else [])
        if name == "mixing":
            mixed = sorted(str(r.text) for r in docs.collect())
    assert sorted(str(r.text) for r in docs.collect()) == mixed
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0 and counts[5] == counts[4]


def test_stages_keep_clashing_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id % 7 = 0").selectExpr("*", "'a' AS key", "1 AS row", "2 AS document", "3 AS rejected")
    for name, stage in corpus_pipeline.STAGES[1:]:
        kept = stage(spark, docs, sf001)
        assert kept.columns[:len(docs.columns)] == docs.columns
        assert {(r.key, r.row, r.document, r.rejected) for r in kept.collect()} == {("a", 1, 2, 3)}


def test_no_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    assert all(stage(spark, docs, sf001).count() == 0 for _, stage in corpus_pipeline.STAGES)
