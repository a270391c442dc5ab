"""Streaming jobs end where the batch jobs end, whatever the arrival order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from deedflow.operators import loads as LD
from deedflow.plans import details
from deedflow.session import run_dir
from deedflow.sources.tables import Tables
from deedflow.streaming import jobs as J

from .conftest import bag


def _split(spark, df, parts, seed, out):
    """Write ``df`` as ``parts`` files in a shuffled order of rows."""
    shuffled = df.withColumn("_p", (F.rand(seed) * parts).cast("int"))
    for p in range(parts):
        shuffled.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(out)
    return out


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.01")


@pytest.mark.parametrize("seed", [1, 2])
def test_sales_load_stream_equals_batch(spark, tables, seed):
    out = run_dir(spark, "stream-test")
    src = _split(spark, tables.sale_extracts, 4, seed, f"{out}/in")
    stream = J.stream_table(spark, src, tables.sale_extracts.schema, max_files=1)
    J.run_batches(stream, J.sales_handler(out, J.stored_sale_keys(tables.stored_sales, tables.stored_parcels)), f"{out}/_cp")
    got = J.loaded_sales(spark, out, tables.stored_sales, tables.stored_parcels).collect()
    load = LD.load_sales(spark, tables.sale_extracts, tables.stored_parcels, tables.stored_sales, "2027-01-01",
                         run_dir(spark, "batch-test"))
    want = load.fact.join(load.dim.select("id", "parcel_id"), "id").select("parcel_id", "sales_date", "sales_amount", "owner_name")
    assert bag(got) == bag(want.collect())


def test_restart_neither_loses_nor_repeats(spark, tables):
    out = run_dir(spark, "restart-test")
    src = f"{out}/in"
    rows = tables.sale_extracts.withColumn("_half", F.col("row_no") % 2)
    rows.where("_half = 0").drop("_half").write.parquet(f"{src}/a")
    def stream():
        return J.stream_table(spark, src + "/*", tables.sale_extracts.schema)

    J.dedup_rows(stream(), out)
    rows.where("_half = 1").drop("_half").write.parquet(f"{src}/b")
    J.dedup_rows(stream(), out)
    got = spark.read.parquet(f"{out}/rows")
    assert got.count() == tables.sale_extracts.distinct().count()
    assert got.exceptAll(tables.sale_extracts.distinct()).count() == 0


def test_pending_and_hourly_streams(spark, tables):
    out = run_dir(spark, "pending-test")
    src = _split(spark, tables.detail_attempts, 3, 9, f"{out}/in")
    J.run_batches(J.stream_table(spark, src, tables.detail_attempts.schema, max_files=1), J.pending_handler(out), f"{out}/_cp")
    assert bag(J.pending_now(spark, out).collect()) == bag(details.pending_parcels(spark, tables.base_dir).collect())

    out2 = run_dir(spark, "hourly-test")
    src2 = _split(spark, tables.sale_extracts, 3, 4, f"{out2}/in")
    J.run_batches(J.stream_table(spark, src2, tables.sale_extracts.schema, max_files=1), J.hourly_handler(out2), f"{out2}/_cp")
    want = tables.sale_extracts.groupBy(F.date_trunc("hour", "captured_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("parcel_id").alias("parcels"))
    assert bag(J.hourly_totals(spark, out2).collect()) == bag(want.collect())


def test_sales_stream_restart_equals_batch(spark, tables):
    out = run_dir(spark, "sales-restart-test")
    src = f"{out}/in"
    rows = tables.sale_extracts.withColumn("_half", F.col("row_no") % 2)
    keys = J.write_keys(J.stored_sale_keys(tables.stored_sales, tables.stored_parcels), f"{out}/keys")

    def run():
        stream = J.stream_table(spark, src + "/*", tables.sale_extracts.schema)
        J.run_batches(stream, J.sales_handler(out, keys), f"{out}/_cp")

    rows.where("_half = 1").drop("_half").write.parquet(f"{src}/late")
    run()
    rows.where("_half = 0").drop("_half").write.parquet(f"{src}/early")
    run()
    run()
    got = J.loaded_sales(spark, out, tables.stored_sales, tables.stored_parcels).collect()
    load = LD.load_sales(spark, tables.sale_extracts, tables.stored_parcels, tables.stored_sales, "2027-01-01",
                         run_dir(spark, "batch-restart-test"))
    want = load.fact.join(load.dim.select("id", "parcel_id"), "id").select("parcel_id", "sales_date", "sales_amount", "owner_name")
    assert bag(got) == bag(want.collect())
