from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    # columns named like those that the stages work with; no stage may change them
    own = ["score", "predicted", "lang_pred", "size", "target", "shard", "order", "buffer", "draws", "first", "cut", "block", "taken"]
    docs = spark.read.parquet(f"{root}/documents.parquet").select("*", *[F.lit(f"own {c}").alias(c) for c in own])
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.store(stage(spark, docs, root), name.replace(" ", "-"))
        assert docs.columns == columns
        assert docs.select(*own).distinct().collect() == [tuple(f"own {c}" for c in own)]
        counts.append(docs.count())
    assert counts[0] > counts[2] > counts[3] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_one_document_of_each_group_stays(spark):
    long, other = "one two three four five six seven eight nine ten", "an entirely different text of more than five words"
    rows = [(3, long), (1, long), (1, long), (1, other), (None, "no key at all, but a text"), (None, "no key at all, but a text"), (None, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(((r[0] or 0, r[1] or "") for r in kept)) == [(0, "no key at all, but a text"), (1, other), (1, long), (7, "")]
