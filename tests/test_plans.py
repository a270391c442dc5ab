"""Physical plans: the load path stays in the JVM, windows are partitioned, scans are pruned."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from deedflow.operators import loads as LD
from deedflow.operators.staging import stage_sales
from deedflow.plans import analytics, details
from deedflow.session import run_dir
from deedflow.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.01")


def test_load_path_has_no_python_step(spark, tables):
    staged = stage_sales(tables.sale_extracts)
    load = LD.load_sales(spark, tables.sale_extracts, tables.stored_parcels, tables.stored_sales, "2027-01-01",
                         run_dir(spark, "plan-test"))
    for df in (staged, LD.sale_winners(load.staged, load.dim), load.outcomes, load.fact):
        plan = _plan(df)
        assert "EvalPython" not in plan and "MapInArrow" not in plan and "PythonUDF" not in plan


def _unpartitioned_windows(df) -> list[dict]:
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    return [n for n in nodes if n.get("class", "").endswith("WindowExec") and not n.get("partitionSpec")]


def test_window_check_detects_global_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert _unpartitioned_windows(df)


def test_row_level_windows_are_partitioned(spark, data_root):
    sf = f"{data_root}/sf0.01"
    for df in (analytics.repeat_sales_pairs(spark, sf), analytics.quick_resales(spark, sf),
               details.detail_work_resume(spark, sf), LD.sale_winners(stage_sales(Tables(spark, sf).sale_extracts)
                                                                      .withColumn("row_uid", F.lit(1)),
                                                                      Tables(spark, sf).stored_parcels)):
        assert _unpartitioned_windows(df) == []


@pytest.mark.parametrize("job", [
    
     details.staging_prune,
])
def test_pages_are_parsed_at_most_once(spark, data_root, job):
    assert _plan(job(spark, f"{data_root}/sf0.001")).count("MapInArrow") <= 1
