"""Shards by jump consistent hashing.

A document's shard follows from its key and the number of shards alone; there
is no table of ring positions.  Appending a shard moves only the rows that the
new shard takes (one in n+1), and moves none between the old ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.loads import write
from ..session import run_dir
from ..sources.tables import read_table
from .running import ordered_hash, running_total

SHARDS = 24
BYTES_PER_ROW = 8


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard 0 to shards-1 of each 64-bit key (Lamping and Veach, 2014), for all keys at once."""
    key = keys.astype(np.uint64)
    shard = np.full(len(key), -1, dtype=np.int64)
    step = np.zeros(len(key), dtype=np.int64)
    live = step < shards
    while live.any():
        shard[live] = step[live]
        key[live] = key[live] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (key[live] >> np.uint64(33)).astype(np.float64) + 1.0
        step[live] = ((shard[live] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        live = step < shards
    return shard


def shard_of(key: str | Column, shards: int) -> Column:
    """Shard of a key column of any type; all null keys share one shard."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def shard(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64), shards).astype(np.int32))

    return shard(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, out_dir: str) -> DataFrame:
    """One row per document: size, checksum, shard, slot in the shard, and its shard after one more is appended.

    The size is the text's UTF-8 bytes plus 8 for the record header; a null
    text counts and sums as an empty one.  Slots number a shard's rows from 0
    without gaps.  Repeated rows each get a slot.  Columns other than
    ``doc_id`` and ``text`` are not read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + BYTES_PER_ROW).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of("doc_id", shards).alias("shard"),
        shard_of("doc_id", shards + 1).alias("grown_shard"),
        F.lit(1).cast("long").alias("_one"),
    ).withColumn("_order", ordered_hash("doc_id", "text_crc32", "size"))
    return running_total(write(rows, f"{out_dir}/rows"), "shard", "_order", "_one", "slot").drop("_order", "_one")


def write_shards(docs: DataFrame, path: str, shards: int, files_per_shard: int = 1) -> None:
    """Write whole documents as one folder per shard, each shard by ``files_per_shard`` tasks."""
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(files_per_shard))
    (docs.withColumn("shard", shard_of("doc_id", shards)).repartition(shards * files_per_shard, "shard", part)
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents assigned to 24 shards, and to the 25 after growth."""
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS, run_dir(spark, "shards"))
