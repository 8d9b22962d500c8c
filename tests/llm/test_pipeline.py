"""The pipeline's stages on tables with nulls and repeated rows, and on no rows."""

import corpus_pipeline


def test_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(900001, None, None, None, 0), (900002, "the of and", None, None, None),
                                 (900002, "the of and", None, None, None), (None, "the and of to", "en", "s", 1)],
                                documents.schema)
    for docs in (documents.union(odd).withColumn("score", documents.n_chars), documents.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
            assert docs.columns == documents.columns
        last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
        assert last.columns == [*documents.columns, "position", "shard"] and last.count() == docs.count()


def test_training_order_survives_sharding(spark, data_root):
    """Sorted files of very different sizes, which Spark reads in another order."""
    docs = spark.range(400).selectExpr("id as doc_id", "repeat(uuid(), cast(id as int)) as text", "'en' as lang",
                                       "'s' as source", "0 as n_chars")
    mixed = corpus_pipeline.stored(docs.repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id"), "mixed")
    assert len(mixed.inputFiles()) == 5
    placed = corpus_pipeline.shards(spark, mixed, data_root).select("doc_id", "position").collect()
    assert sorted(r.position for r in placed) == list(range(400)) and all(r.position == r.doc_id for r in placed)
