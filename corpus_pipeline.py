"""From collected documents to training shards, in five stages.

Each stage takes (spark, docs, data_dir), keeps or places whole documents, and
returns them as a DataFrame; ``run`` writes each result and reads it back, so a
lost executor repeats no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm import curriculum, decontamination, importance, jaccard_join, sharding
from deedflow.operators.loads import write
from deedflow.session import run_dir
from deedflow.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents unlike those labelled good."""
    return importance.keep_resampled(docs, read_table(spark, data_dir, "labels"), run_dir(spark, "quality"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave one document of each group of near copies."""
    return jaccard_join.drop_near_duplicates(docs, run_dir(spark, "copies"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"), run_dir(spark, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target."""
    return curriculum.mixed_documents(docs, run_dir(spark, "mix"))


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its training shard."""
    return docs.withColumn("shard", sharding.shard_of(F.col("doc_id"), sharding.SHARDS))


STAGES = [
    ("quality classifier", keep_quality),
    ("n-gram Jaccard join", drop_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("mixing sources to target weights", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; the last stage's documents with their shards."""
    out = run_dir(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        docs = write(stage(spark, docs, data_dir), f"{out}/{place}")
    return docs
