"""All stages of the corpus pipeline, each against a plain-Python version of its decisions."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from deedflow.llm import sharding
from deedflow.sources.tables import read_table

from . import brute

# Columns that a table may have already, named like the stages' helper columns.
EXTRA = ["_order", "_key", "_doc", "_good", "_moments", "_rows", "_id", "_text", "document", "held_out", "text_key"]


def test_stages(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    docs = read_table(spark, base, "documents")
    docs = docs.select("*", *[F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in EXTRA])
    columns, tables = docs.columns, {}
    for place, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, base).write.parquet(f"{tmp_path}/{place}")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/{place}")
        tables[name] = before.collect(), docs.collect()
        assert docs.columns[:len(columns)] == columns
        assert all(r[c] == f"{c}{r.doc_id}" for r in tables[name][1] for c in EXTRA)

    labels = {r.doc_id: r for r in read_table(spark, base, "labels").collect()}
    before, after = tables["quality classifier"]
    kept = {r.doc_id for r in after}
    good = [r.doc_id for r in before if r.doc_id in labels and labels[r.doc_id].quality and not labels[r.doc_id].toxic]
    poor = [r.doc_id for r in before if r.doc_id in labels and not labels[r.doc_id].quality]
    assert good and sum(i in kept for i in good) >= 0.95 * len(good)
    assert poor and sum(i in kept for i in poor) <= 0.2 * len(poor)

    before, after = tables["n-gram Jaccard join"]
    first = {i for i, _, smallest in brute.components([(r.doc_id, r.text) for r in before]) if i == smallest}
    assert Counter(r.doc_id for r in after) == Counter(first)

    before, after = tables["benchmark decontamination"]
    items = [tuple(r) for r in read_table(spark, base, "benchmark").select("item_id", "text").collect()]
    assert Counter(r.doc_id for r in after) == Counter(r.doc_id for r in before if not brute.contamination(r.text, items)[-1])

    before, after = tables["mixing sources to target weights"]
    assert {r.doc_id for r in after} <= {r.doc_id for r in before}
    assert max(Counter(r.doc_id for r in after).values()) <= 3
    texts = {r.doc_id: r.text for r in before}
    assert all(r.text == texts[r.doc_id] for r in after)

    before, after = tables["sharding"]
    assert Counter(r[:len(columns)] for r in after) == Counter(tuple(r) for r in before)
    ids = spark.createDataFrame([(r.doc_id,) for r in before], "doc_id long").distinct().select("doc_id", F.xxhash64("doc_id")).collect()
    shards = dict(zip([r[0] for r in ids], sharding.jump_hash(np.array([r[1] for r in ids]), sharding.SHARDS)))
    assert all(r.shard == shards[r.doc_id] for r in after)
