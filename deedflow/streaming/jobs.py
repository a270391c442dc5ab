"""Streaming jobs over captured rows, pages and the attempt log.

Inputs are read with ``readStream``.  Duplicate removal uses Spark's own
stateful ``dropDuplicates`` and the exactly-once Parquet file sink, and the audit
of late sales keeps one row of state per sale key in the same way.  The other jobs
handle each micro-batch in ``foreachBatch`` with ordinary DataFrame
operations; state that outlives a micro-batch lives in Parquet tables under
the job's folder, written by dynamic overwrite of the partitions the batch
owns (its epoch).  A micro-batch replayed
after a restart rewrites the same partitions with the same content, so
restarts neither lose nor repeat rows, and final results do not depend on
arrival order or on how rows are grouped into micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators import pages as P
from ..operators.keys import first_per_key, nulls_last
from ..operators.loads import path_exists
from ..operators.staging import raw_json, stage_sales
from ..schemas import EXTRACT_FIELDS

EXTRACT_COLUMNS = ["batch_id", "row_no", *EXTRACT_FIELDS, "captured_at"]
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_state(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A state table, or an empty one with ``schema`` before its first write."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def write_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Replace exactly the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet folder, or a single Parquet file, read as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                processing_time: str | None = None):
    """Run ``handler`` per micro-batch.

    Without ``processing_time`` the query drains the available input and
    stops (``availableNow``); with it, it keeps running and is returned.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _epoch(df: DataFrame, epoch: int) -> DataFrame:
    return df.withColumn("_epoch", F.lit(epoch).cast("long"))


# --- exact-duplicate removal --------------------------------------------------------

def dedup_rows(stream: DataFrame, out_dir: str, processing_time: str | None = None):
    """Each distinct extract row once (all ten columns, nulls equal), via state and an exactly-once sink."""
    spark = stream.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    writer = (stream.select(*EXTRACT_COLUMNS).dropDuplicates(EXTRACT_COLUMNS).writeStream
              .format("parquet").outputMode("append")
              .option("checkpointLocation", f"{out_dir}/_checkpoint").option("path", f"{out_dir}/rows"))
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# --- hourly capture counts --------------------------------------------------------------

HOUR_ROWS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("rows", T.LongType()), T.StructField("_epoch", T.LongType()),
])
HOUR_PAIRS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("parcel_id", T.StringType()), T.StructField("_epoch", T.LongType()),
])


HOUR_MICROS = 3_600_000_000


def hour_start(c) -> F.Column:
    """Start of the UTC hour holding a timestamp, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(HOUR_MICROS)).cast("bigint") * F.lit(HOUR_MICROS))


def hourly_handler(out_dir: str):
    """Per micro-batch: store partial counts and parcel pairs, then emit updated totals of touched hours."""

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        hours = batch.select(hour_start("captured_at").alias("window_start"), "parcel_id")
        write_partitions(_epoch(hours.groupBy("window_start").agg(F.count(F.lit(1)).alias("rows")), epoch),
                         f"{out_dir}/hour_rows", "_epoch")
        write_partitions(_epoch(hours.where(F.col("parcel_id").isNotNull()).distinct(), epoch),
                         f"{out_dir}/hour_pairs", "_epoch")
        touched = hours.select("window_start").distinct()
        upto = F.col("_epoch") <= epoch
        rows = read_state(spark, f"{out_dir}/hour_rows", HOUR_ROWS).where(upto).join(touched, "window_start", "left_semi")
        pairs = read_state(spark, f"{out_dir}/hour_pairs", HOUR_PAIRS).where(upto).join(touched, "window_start", "left_semi")
        updated = _hour_totals(rows, pairs)
        write_partitions(_epoch(updated, epoch), f"{out_dir}/hour_updates", "_epoch")

    return handle


def _hour_totals(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    counted = rows.groupBy("window_start").agg(F.sum("rows").alias("rows"))
    parcels = pairs.groupBy("window_start").agg(F.count_distinct("parcel_id").alias("parcels"))
    return counted.join(parcels, "window_start", "left").select(
        "window_start", F.col("rows").cast("bigint"), F.coalesce("parcels", F.lit(0)).cast("bigint").alias("parcels")
    )


def hourly_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts per hour from the stored partials."""
    return _hour_totals(read_state(spark, f"{out_dir}/hour_rows", HOUR_ROWS), read_state(spark, f"{out_dir}/hour_pairs", HOUR_PAIRS))


# --- pending detail captures ------------------------------------------------------------

ATTEMPT_STATE = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("parcel_id", T.StringType()),
    T.StructField("attempt_id", T.LongType()), T.StructField("ok", T.BooleanType()),
    T.StructField("failed", T.BooleanType()), T.StructField("_epoch", T.LongType()),
])


def _pending(state: DataFrame) -> DataFrame:
    per_pair = state.groupBy("kind", "parcel_id").agg(
        F.max("ok").alias("_ok"), F.count_distinct(F.when(F.col("failed"), F.col("attempt_id"))).alias("failures")
    )
    return per_pair.where(~F.col("_ok")).select("kind", "parcel_id", F.col("failures").cast("bigint"))


def pending_handler(out_dir: str):
    """Per micro-batch: store attempt facts, then emit the current state of the touched pairs."""

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        facts = batch.select(
            "kind", "parcel_id", "attempt_id",
            (F.col("status") == "ok").alias("ok").cast("boolean"),
            F.col("status").isin("failed", "timeout").alias("failed"),
        ).withColumn("ok", F.coalesce("ok", F.lit(False))).withColumn("failed", F.coalesce("failed", F.lit(False))).distinct()
        write_partitions(_epoch(facts, epoch), f"{out_dir}/attempts", "_epoch")
        touched = facts.select("kind", "parcel_id").distinct()
        state = read_state(spark, f"{out_dir}/attempts", ATTEMPT_STATE).where(F.col("_epoch") <= epoch)
        current = state.join(touched, ["kind", "parcel_id"], "left_semi").groupBy("kind", "parcel_id").agg(
            F.max("ok").alias("done"),
            F.count_distinct(F.when(F.col("failed"), F.col("attempt_id"))).alias("failures"),
        )
        write_partitions(_epoch(current, epoch), f"{out_dir}/pending_updates", "_epoch")

    return handle


def pending_now(spark: SparkSession, out_dir: str) -> DataFrame:
    return _pending(read_state(spark, f"{out_dir}/attempts", ATTEMPT_STATE))


# --- result-page extraction -----------------------------------------------------------

RESULT_ROW_SCHEMA = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("row_no", T.IntegerType())]
    + [T.StructField(f, T.StringType()) for f in EXTRACT_FIELDS]
    + [T.StructField("_epoch", T.LongType())]
)


def page_extract_handler(out_dir: str):
    """Per micro-batch of pages: result rows and rejects, stored under the batch's epoch."""

    def handle(batch: DataFrame, epoch: int) -> None:
        parts = P.parse_pages(batch.where(F.col("kind") == "results"))
        parts = parts.persist()
        good, bad = P.result_rows(parts)
        write_partitions(_epoch(good, epoch), f"{out_dir}/result_rows", "_epoch")
        rejects = bad.select(
            F.col("page_id").cast("string").alias("batch_id"), F.lit("captured_pages").alias("source"),
            F.lit(None).cast("string").alias("parcel_id"), F.lit("cell_count").alias("reason"),
            F.to_json(F.struct("row_no", "fields")).alias("raw"),
        )
        write_partitions(_epoch(rejects, epoch), f"{out_dir}/rejects", "_epoch")
        parts.unpersist()

    return handle


# --- continuous sales load -----------------------------------------------------------------

WINNER_SCHEMA = T.StructType([
    T.StructField("parcel_id", T.StringType()), T.StructField("sale_date", T.DateType()),
    T.StructField("_ua", T.DecimalType(19, 2)), T.StructField("_uo", T.StringType()),
    T.StructField("batch_seq", T.StringType()), T.StructField("row_no", T.IntegerType()),
    T.StructField("amount", T.DecimalType(19, 2)), T.StructField("owner_name", T.StringType()),
    T.StructField("_epoch", T.LongType()),
])
WINNER_VALUES = ["batch_seq", "row_no", "amount", "owner_name"]


def _best(df: DataFrame) -> DataFrame:
    """Per sale key: the row of the earliest batch, then smallest amount and owner."""
    keys = ["parcel_id", "sale_date", "_ua", "_uo"]
    return first_per_key(df, keys, [F.col("batch_seq"), *nulls_last("amount", "owner_name"), F.col("row_no")], WINNER_VALUES)


def sales_handler(out_dir: str, stored_keys: DataFrame):
    """Per micro-batch: reject and quarantine rows, and write the best candidate of each sale key.

    Keys are (parcel_id, date), for undated sales the whole row; keys held by
    stored sales never enter.  The best row of a key is the smallest by batch,
    amount and owner, as in the batch load, so the best of all micro-batches'
    best rows is the sale.  A micro-batch therefore reads and writes nothing
    but its own rows.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        staged = stage_sales(batch).persist()
        write_partitions(_epoch(batch.where(F.col("sales_amount").contains("...")).select("batch_id", *EXTRACT_FIELDS), epoch),
                         f"{out_dir}/sales_amount_errors", "_epoch")
        early = staged.where(F.col("pre_outcome") != "candidate").select(
            "batch_id", F.lit("sale_extracts").alias("source"), "parcel_id", F.col("pre_outcome").alias("reason"), raw_json().alias("raw")
        )
        write_partitions(_epoch(early, epoch), f"{out_dir}/rejects", "_epoch")
        undated = F.col("sale_date").isNull()
        cand = staged.where(F.col("pre_outcome") == "candidate").select(
            "parcel_id", "sale_date",
            F.when(undated, F.col("amount")).alias("_ua"), F.when(undated, F.col("owner_name")).alias("_uo"),
            F.col("batch_id").alias("batch_seq"), "row_no", "amount", "owner_name",
        )
        cand = cand.join(stored_keys, [cand[c].eqNullSafe(stored_keys[c]) for c in ("parcel_id", "sale_date", "_ua", "_uo")], "left_anti")
        write_partitions(_epoch(_best(cand), epoch), f"{out_dir}/winners", "_epoch")
        staged.unpersist()

    return handle


def stored_sale_keys(stored_sales: DataFrame, stored_parcels: DataFrame) -> DataFrame:
    """Sale keys of the stored fact, by parcel id (undated sales by their whole row)."""
    undated = F.col("sales_date").isNull()
    return stored_sales.join(stored_parcels.select("id", "parcel_id"), "id").select(
        "parcel_id", F.col("sales_date").alias("sale_date"),
        F.when(undated, F.col("sales_amount")).alias("_ua"), F.when(undated, F.col("owner_name")).alias("_uo"),
    ).distinct()


def write_keys(keys: DataFrame, path: str) -> DataFrame:
    """Materialise the static stored keys once, so micro-batches do not recompute them."""
    keys.write.mode("overwrite").parquet(path)
    return keys.sparkSession.read.schema(keys.schema).parquet(path)


def loaded_sales(spark: SparkSession, out_dir: str, stored_sales: DataFrame, stored_parcels: DataFrame) -> DataFrame:
    """Stored sales by parcel id plus the current winners."""
    stored = stored_sales.join(stored_parcels.select("id", "parcel_id"), "id", "left").select(
        "parcel_id", "sales_date", "sales_amount", "owner_name"
    )
    winners = _best(read_state(spark, f"{out_dir}/winners", WINNER_SCHEMA)).select(
        "parcel_id", F.col("sale_date").alias("sales_date"), F.col("amount").alias("sales_amount"), "owner_name"
    )
    return stored.unionByName(winners)


# --- late rows that replace a sale -------------------------------------------------------------

SALE_STATE = "batch_id string, sales_amount decimal(19,2), owner_name string"
REPLACEMENTS = ("arrival_no long, parcel_id string, sales_date date, batch_id string, sales_amount decimal(19,2), owner_name string, "
                "old_batch_id string, old_sales_amount decimal(19,2), old_owner_name string, changed boolean")


def _follow_sale(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Rows of one sale key in order of arrival: report each that replaces the sale of a later batch."""
    def order(sale):
        batch, amount, owner = sale
        return batch, amount is None, amount or 0, owner is None, owner or ""

    current, replaced = (tuple(state.get) if state.exists else None), []
    rows = pd.concat(list(frames)).sort_values("arrival_no")
    for row in rows.astype(object).where(rows.notna(), None).itertuples(index=False):
        sale = (row.batch_id, row.sales_amount, row.owner_name)
        if current is None or order(sale) < order(current):
            if current is not None and sale[0] < current[0]:
                replaced.append((row.arrival_no, *key, *sale, *current, sale[1:] != current[1:]))
            current = sale
    state.update(current)
    yield pd.DataFrame(replaced, columns=[field.split()[0] for field in REPLACEMENTS.split(", ")])


def follow_late_sales(feed: DataFrame, stored_keys: DataFrame, out_dir: str) -> None:
    """Write each arriving row that takes the place of an emitted sale of a larger ``batch_id``.

    ``feed`` is a stream of captured rows with ``arrival_no``; micro-batches
    arrive in its order, and rows are put in order within one.  The state holds
    the emitted sale of each parcel and date.  Sales with a key in ``stored_keys``
    and undated ones take no part.  State and results belong to one checkpoint,
    so a restart neither loses nor repeats rows.
    """
    feed.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    sales = stage_sales(feed).where((F.col("pre_outcome") == "candidate") & F.col("sale_date").isNotNull()).select(
        "arrival_no", "parcel_id", F.col("sale_date").alias("sales_date"), "batch_id", F.col("amount").alias("sales_amount"), "owner_name")
    stored = stored_keys.where(F.col("sale_date").isNotNull()).select("parcel_id", F.col("sale_date").alias("sales_date"))
    followed = sales.join(stored, ["parcel_id", "sales_date"], "left_anti").groupBy("parcel_id", "sales_date").applyInPandasWithState(
        _follow_sale, REPLACEMENTS, SALE_STATE, "append", GroupStateTimeout.NoTimeout)
    followed.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{out_dir}/_checkpoint").option(
        "path", f"{out_dir}/replaced").trigger(availableNow=True).start().awaitTermination()
