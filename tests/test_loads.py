"""Load rules on small hand-built batches, and load laws on the test tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from deedflow.operators import loads as LD
from deedflow.schemas import DIM_PARCEL, EXTRACT_FIELDS, FACT_SALES
from deedflow.session import run_dir
from deedflow.sources.tables import Tables

ROW_SCHEMA = "batch_id string, row_no int, " + ", ".join(f"{f} string" for f in EXTRACT_FIELDS)
TS = "2027-01-01 00:00:00"


def _rows(spark, rows):
    return spark.createDataFrame(rows, ROW_SCHEMA)


def _load(spark, rows, parcels=None, sales=None):
    parcels = parcels if parcels is not None else spark.createDataFrame([], DIM_PARCEL)
    sales = sales if sales is not None else spark.createDataFrame([], FACT_SALES)
    return LD.load_sales(spark, rows, parcels, sales, TS, run_dir(spark, "test-load"))


# Parcels, owners and addresses below are made up for the test.
def test_same_key_keeps_smallest_amount_and_later_batch_adds_nothing(spark):
    rows = _rows(spark, [
        ("b1", 1, "11000000001", "T1", "A", "1 MAIN ST", "2/3/2020", "200", "R-X"),
        ("b1", 2, "11000000001", "T1", "B", "1 MAIN ST", "2/3/2020", "100", "R-X"),
        ("b2", 1, "11000000001", "T1", "C", "1 MAIN ST", "2020-02-03", "50", "R-X"),
    ])
    load = _load(spark, rows)
    assert [(r.sales_amount, r.owner_name) for r in load.new_sales.collect()] == [(Decimal("100.00"), "B")]
    outcomes = sorted((r.batch_id, r.row_no, r.outcome) for r in load.outcomes.collect())
    assert outcomes == [("b1", 1, "duplicate"), ("b1", 2, "loaded"), ("b2", 1, "duplicate")]


def test_undated_sales_loaded_twice_stay_two(spark):
    rows = _rows(spark, [
        ("b1", 1, "11000000001", "T1", "A", "1 MAIN ST", None, "100", "R-X"),
        ("b1", 2, "11000000001", "T1", "B", "1 MAIN ST", "", "200", "R-X"),
    ])
    first = _load(spark, rows)
    assert first.new_sales.count() == 2
    again = _load(spark, rows, first.dim, first.fact)
    assert again.new_sales.count() == 0
    assert again.new_parcels.count() == 0


def test_long_ids_get_a_parcel_but_no_sale_and_amount_rules(spark):
    rows = _rows(spark, [
        ("b1", 1, "123456789012", "T1", "A", "1 MAIN ST", "2/3/2020", "100", "R-X"),
        ("b1", 2, "11000000002", "T2", "B", "2 MAIN ST", "2/3/2020", "1,250,...", "Exempt"),
        ("b1", 3, "11000000003", "T3", "C", "3 MAIN ST", "2/3/2020", None, "Exempt"),
        ("b1", 4, "11000000004", "T4", "D", "4 MAIN ST", "2/3/2020", "N/A", "Exempt"),
        ("b1", 5, "11000000005", "T5", "E", "5 MAIN ST", "2/3/2020", "1", "Exempt"),
        ("b1", 6, "11000000006", None, "F", "6 MAIN ST", "2/3/2020", "5", "Exempt"),
        ("b1", 7, "11000000007", "T7", "G", "7 MAIN ST", "2/30/2020", "5", "Exempt"),
    ])
    load = _load(spark, rows)
    parcels = sorted(r.parcel_id for r in load.new_parcels.collect())
    assert parcels == ["11000000002", "11000000003", "11000000004", "11000000005", "12345678901"]
    assert [r.id for r in load.new_parcels.orderBy("parcel_id").collect()] == [1, 2, 3, 4, 5]
    sales = [(r.sales_amount, r.owner_name) for r in load.new_sales.collect()]
    assert sales == [(None, "E")]
    reasons = {r.row_no: r.outcome for r in load.outcomes.collect()}
    assert reasons == {1: "no_parcel", 2: "quarantined", 3: "missing_amount", 4: "bad_amount", 5: "loaded",
                       6: "missing_key", 7: "bad_date"}
    assert [r.sales_amount for r in load.quarantine.collect()] == ["1,250,..."]
    assert load.rejects.count() == 6


def test_stored_rows_win_and_ids_continue(spark):
    parcels = spark.createDataFrame(
        [(7, "11000000001", "T1", "OLD ST", "R", "X", None, None, None, None, dt.datetime(2020, 1, 1))], DIM_PARCEL
    )
    sales = spark.createDataFrame([(7, dt.date(2020, 2, 3), Decimal("5.00"), "OLD")], FACT_SALES)
    rows = _rows(spark, [
        ("b1", 1, "11000000001", "T9", "A", "NEW ST", "2/3/2020", "100", "C-Y"),
        ("b1", 2, "11000000009", "T9", "A", "NEW ST", "2/3/2020", "100", "C-Y"),
    ])
    load = _load(spark, rows, parcels, sales)
    assert {(r.id, r.parcel_id, r.property_address) for r in load.dim.collect()} == {
        (7, "11000000001", "OLD ST"), (8, "11000000009", "NEW ST")}
    assert {(r.id, r.sales_amount) for r in load.fact.collect()} == {(7, Decimal("5.00")), (8, Decimal("100.00"))}


def test_parcel_attributes_from_first_batch(spark):
    rows = _rows(spark, [
        ("b2", 1, "11000000001", "T0", "A", "AAA", "2/3/2020", "1", "R-X"),
        ("b1", 1, "11000000001", "T2", "A", None, "2/3/2021", "1", "R-X"),
        ("b1", 2, "11000000001", "T2", "A", "ZZZ", "2/3/2022", "1", "R-X"),
    ])
    dim = _load(spark, rows).new_parcels.first()
    assert (dim.tax_map_id, dim.property_address) == ("T2", "ZZZ")


@pytest.fixture(scope="module")
def sf001(data_root):
    return f"{data_root}/sf0.01"


def test_replay_changes_nothing_and_constraints_hold(spark, sf001):
    t = Tables(spark, sf001)
    first = LD.load_sales(spark, t.sale_extracts, t.stored_parcels, t.stored_sales, TS, run_dir(spark, "t1"))
    again = LD.load_sales(spark, t.sale_extracts, first.dim, first.fact, TS, run_dir(spark, "t2"))
    assert again.new_sales.count() == 0
    assert again.new_parcels.count() == 0
    dim, fact = first.dim, first.fact
    assert dim.groupBy("parcel_id").count().where("count > 1").count() == 0
    assert dim.groupBy("id").count().where("count > 1").count() == 0
    assert fact.where("sales_date is not null").groupBy("id", "sales_date").count().where("count > 1").count() == 0
    assert fact.join(dim, "id", "left_anti").count() == 0
    stored = t.stored_parcels.select("id", "parcel_id")
    assert stored.subtract(dim.select("id", "parcel_id")).count() == 0
    per_batch = first.outcomes.groupBy("batch_id").count()
    assert per_batch.join(t.sale_extracts.groupBy("batch_id").count(), ["batch_id", "count"], "left_anti").count() == 0
    assert first.outcomes.where("outcome = 'loaded'").count() == first.new_sales.count()


def test_repartitioning_changes_nothing(spark, sf001):
    t = Tables(spark, sf001)
    a = LD.load_sales(spark, t.sale_extracts, t.stored_parcels, t.stored_sales, TS, run_dir(spark, "p1"))
    shuffled = t.sale_extracts.repartition(7, F.rand(3))
    b = LD.load_sales(spark, shuffled, t.stored_parcels, t.stored_sales, TS, run_dir(spark, "p2"))
    assert a.dim.exceptAll(b.dim).count() == 0 and b.dim.exceptAll(a.dim).count() == 0
    assert a.fact.exceptAll(b.fact).count() == 0 and b.fact.exceptAll(a.fact).count() == 0


def test_replacing_a_batch_keeps_the_others(spark):
    path = f"{run_dir(spark, 'replace-test')}/sales_amount_errors"
    schema = "batch_id string, sales_amount string"
    LD.replace_batches(spark.createDataFrame([("a", "1,..."), ("a", "1,..."), ("b", "2,...")], schema), path)
    second = LD.replace_batches(spark.createDataFrame([("a", "3,...")], schema), path)
    got = sorted(tuple(r) for r in LD.latest_batches(spark, path, second.schema).collect())
    assert got == [("a", "3,..."), ("b", "2,...")]


def test_a_reloaded_batch_without_rows_loses_its_old_ones(spark):
    path = f"{run_dir(spark, 'replace-test')}/sales_amount_errors"
    schema = "batch_id string, sales_amount string"
    first = spark.createDataFrame([("a", "1,..."), ("b", "2,...")], schema)
    LD.replace_batches(first, path, loaded=first)
    got = LD.replace_batches(first.limit(0), path, loaded=first.where("batch_id = 'a'"))
    assert [tuple(r) for r in got.collect()] == [("b", "2,...")]
    assert [tuple(r) for r in LD.replace_batches(first.where("batch_id = 'a'"), path, loaded=first).collect()] == [("a", "1,...")]
