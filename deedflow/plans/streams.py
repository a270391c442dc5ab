"""Streaming jobs over a data folder's tables, each run until its input is drained.

Every job reads its table as a stream, keeps its state and checkpoint in a
fresh folder under the shared folder, and returns its final result read from
the tables it wrote.  The same handlers run continuously when started with a
processing-time trigger (see :mod:`deedflow.streaming.jobs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.tables import Tables
from ..streaming import jobs as J


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return J.stream_table(spark, path, getattr(Tables(spark, data_dir), name).schema)


def streaming_extract_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows as they stream in, each distinct row passed on once."""
    out = run_dir(spark, "stream-dedup")
    J.dedup_rows(_stream(spark, data_dir, "sale_extracts"), out)
    return spark.read.parquet(f"{out}/rows").select(*J.EXTRACT_COLUMNS)


def capture_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct parcels per hour of capture, updated as (late) rows stream in."""
    out = run_dir(spark, "stream-hourly")
    J.run_batches(_stream(spark, data_dir, "sale_extracts"), J.hourly_handler(out), f"{out}/_checkpoint")
    return J.hourly_totals(spark, out)


def streaming_pending_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested detail captures not yet done, kept current as attempt rows stream in."""
    out = run_dir(spark, "stream-pending")
    J.run_batches(_stream(spark, data_dir, "detail_attempts"), J.pending_handler(out), f"{out}/_checkpoint")
    return J.pending_now(spark, out)


def streaming_page_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows of search-result pages, extracted as captured pages stream in."""
    out = run_dir(spark, "stream-pages")
    J.run_batches(_stream(spark, data_dir, "captured_pages"), J.page_extract_handler(out), f"{out}/_checkpoint")
    return J.read_state(spark, f"{out}/result_rows", J.RESULT_ROW_SCHEMA).drop("_epoch")


def streaming_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales loaded continuously as extract rows stream in, keyed by parcel id."""
    t = Tables(spark, data_dir)
    out = run_dir(spark, "stream-sales")
    keys = J.write_keys(J.stored_sale_keys(t.stored_sales, t.stored_parcels), f"{out}/stored_keys")
    J.run_batches(_stream(spark, data_dir, "sale_extracts"), J.sales_handler(out, keys), f"{out}/_checkpoint")
    return J.loaded_sales(spark, out, t.stored_sales, t.stored_parcels).select(
        "parcel_id", "sales_date", F.col("sales_amount").cast("decimal(19,2)"), "owner_name"
    )


def stream_late_sales_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rows of an earlier batch that replaced a sale already emitted, with what they replaced."""
    t = Tables(spark, data_dir)
    out = run_dir(spark, "stream-late")
    keys = J.write_keys(J.stored_sale_keys(t.stored_sales, t.stored_parcels), f"{out}/stored_keys")
    J.follow_late_sales(_stream(spark, data_dir, "sale_feed"), keys, out)
    return spark.read.schema(J.REPLACEMENTS).parquet(f"{out}/replaced")
