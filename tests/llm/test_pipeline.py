from __future__ import annotations

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from nogood.llm.stored import stored


def test_stages_keep_columns_and_take_effect(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, odd_dir), "stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] and docs.where("text is null").count() == 0
    last = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert last.count() == counts[-1] and last.where("n_tokens > 0").count() == counts[-1]
