"""Approximate and statistical reports against their stated laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from deedflow.functions import cleaning as C
from deedflow.operators import pages as P
from deedflow.plans import analytics, details, owners
from deedflow.sources.tables import Tables


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_parcels_monthly_within_five_percent(spark, sf):
    rows = Tables(spark, sf).sale_extracts.withColumn("d", C.sale_date("sales_date")).where("d is not null")
    exact = {r.m: (r.p, r.n) for r in rows.groupBy(F.trunc("d", "month").alias("m")).agg(
        F.count_distinct("parcel_id").alias("p"), F.count(F.lit(1)).alias("n")).collect()}
    got = {r.month: (r.parcels, r.rows) for r in analytics.approx_distinct_parcels_monthly(spark, sf).collect()}
    assert got.keys() == exact.keys()
    for month, (p, n) in exact.items():
        assert got[month][1] == n
        assert abs(got[month][0] - p) <= 0.05 * p


def test_price_quantiles_rank_within_one_percent(spark, sf):
    t = Tables(spark, sf)
    amounts = {}
    joined = t.stored_sales.where("sales_amount > 0").join(t.stored_parcels, "id").select("municipality", "sales_amount")
    for r in joined.collect():
        amounts.setdefault(r.municipality, []).append(r.sales_amount)
    for r in analytics.approx_price_quantiles(spark, sf).collect():
        values = sorted(amounts[r.municipality])
        n = len(values)
        assert r.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.median), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_frequent_owners_law(spark, sf):
    names = Tables(spark, sf).sale_extracts.where(~C.is_blank("owner_name")).select(C.owner_key("owner_name").alias("k"))
    counts = {r.k: r.n for r in names.groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect() if r.k}
    total = sum(counts.values())
    got = {r.owner_key: r.rows for r in analytics.frequent_owners(spark, sf).collect()}
    for key, n in counts.items():
        if n >= 0.002 * total:
            assert key in got
    for key, n in got.items():
        assert counts[key] >= 0.001 * total
        assert counts[key] - 0.001 * total <= n <= counts[key]


def test_frequent_owners_of_many_rows(spark, tmp_path):
    """Made-up owners: one at the limit of 0.2% of 1.2 million rows, one a row short of it, and one with the rest."""
    n = F.col("id")
    owner = F.when(n < 2400, "At Limit").when(n < 4799, "Below Limit").otherwise("Most")
    spark.range(1_200_000).select(owner.alias("owner_name")).write.parquet(f"{tmp_path}/sale_extracts.parquet")
    got = {r.owner_key: r.rows for r in analytics.frequent_owners(spark, str(tmp_path)).collect()}
    assert got == {"AT LIMIT": 2400, "MOST": 1_195_201}


def test_repeat_sales_index_equals_least_squares(spark, sf):
    pairs = analytics.repeat_sales_pairs(spark, sf).select(
        F.year("prev_date").alias("a"), F.year("sales_date").alias("b"), F.ln("ratio").alias("r")
    ).where("a <> b and a >= 2000 and b >= 2000").collect()
    years = sorted({p.a for p in pairs} | {p.b for p in pairs})
    free = [y for y in years if y != 2000]
    x = np.zeros((len(pairs), len(free)))
    for i, p in enumerate(pairs):
        if p.b != 2000:
            x[i, free.index(p.b)] += 1
        if p.a != 2000:
            x[i, free.index(p.a)] -= 1
    sol = np.linalg.lstsq(x, np.array([p.r for p in pairs]), rcond=None)[0]
    got = {r["year"]: r["index"] for r in analytics.repeat_sales_index(spark, sf).collect()}
    assert got[2000] == pytest.approx(100.0)
    for y, b in zip(free, sol):
        assert got[y] == pytest.approx(100 * math.exp(b), rel=1e-6)


def test_owner_groups_share_no_owner_across_groups(spark, sf):
    groups = owners.owner_parcel_groups(spark, sf)
    links = owners.owner_links(spark, sf)
    per_owner = links.join(groups, "parcel_id").groupBy("owner_key").agg(F.count_distinct("group_id").alias("g"))
    assert per_owner.where("g > 1").count() == 0
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n"), F.first("group_size").alias("s"), F.min("parcel_id").alias("m"))
    assert sizes.where("n <> s or m <> group_id").count() == 0


def test_work_lists_sorted_descending(spark, sf):
    for job in (details.missing_residential, details.missing_site_details):
        ids = [r.parcel_id for r in job(spark, sf).collect()]
        assert ids == sorted(ids, key=lambda s: s.encode("utf-8"), reverse=True)


def test_residential_load_drains_work_list(spark, sf):
    t = Tables(spark, sf)
    loaded = details.residential_details_load(spark, sf)
    assert loaded.groupBy("id").count().where("count > 1").count() == 0
    before = details.residential_work_list(t.stored_parcels, t.stored_residential)
    after = details.residential_work_list(t.stored_parcels, loaded)
    pages = details.chosen_pages(t.captured_pages, "residential", before)
    with_heading = P.heading_pages(P.parse_pages(pages)).select("parcel_id")
    assert after.join(with_heading, "parcel_id", "left_semi").count() == 0
    assert after.count() < before.count()


def test_site_load_fills_municipality(spark, sf):
    t = Tables(spark, sf)
    dim = details.site_details_load(spark, sf)
    assert dim.count() == t.stored_parcels.count()
    changed = dim.join(t.stored_parcels.select("parcel_id", F.col("municipality").alias("m0")), "parcel_id").where(
        F.col("m0").isNull() & F.col("municipality").isNotNull())
    assert changed.count() > 0
    assert changed.where("last_modified_date <> timestamp'2027-01-01 00:00:00'").count() == 0
