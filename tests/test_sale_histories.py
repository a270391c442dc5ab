"""Comparable sales, ownership, repaired amounts, late sales and rejects against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import groupby

import pandas as pd
import pytest
from pyspark.sql import functions as F

from deedflow.functions import cleaning as C
from deedflow.plans import analytics, details, history, sales, streams
from deedflow.session import run_dir
from deedflow.sources.tables import Tables
from deedflow.streaming import jobs as J

from .conftest import bag


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, data_root, request):
    return Tables(spark, f"{data_root}/{request.param}")


def null_last(value):
    return value is None, value if value is not None else 0


def test_comparable_sales(spark, tables):
    days = 9000
    as_of = dt.date(2026, 12, 31)
    place = {r.id: r.municipality for r in tables.stored_parcels.collect() if (r.municipality or "").strip()}
    area = {}
    for r in tables.stored_residential.select("id", "base_area").collect():
        digits = (r.base_area or "").replace(",", "").strip()
        if r.id in place and digits.isdecimal() and len(digits) < 10:
            area[r.id] = int(digits)
    last = {}
    for r in tables.stored_sales.collect():
        if r.id in area and r.sales_date and (r.sales_amount or 0) > 0 and as_of - dt.timedelta(days) <= r.sales_date <= as_of:
            last[r.id] = max(last.get(r.id, (dt.date.min, 0)), (r.sales_date, -r.sales_amount))
    want = Counter()
    for i, own in area.items():
        near = sorted((abs(area[o] - own), -date.toordinal(), o) for o, (date, _) in last.items() if o != i and place[o] == place[i])[:5]
        want.update((i, n, o, last[o][0], float(-last[o][1]), area[o] - own) for n, (_, _, o) in enumerate(near, 1))
    assert bag(analytics.comparable_sales(spark, tables.base_dir, window_days=days).collect()) == want and want


def test_ownership_timeline(spark, tables):
    load = sales.run_sales_load(spark, tables.base_dir)
    got = history.ownership_spells(load.fact, load.dim)
    names = load.fact.select("owner_name").distinct().select("owner_name", C.owner_key("owner_name").alias("key"))
    key = {r.owner_name: r.key for r in names.collect()} | {None: None}
    parcel = {r.id: r.parcel_id for r in load.dim.select("id", "parcel_id").collect()}
    first = {}
    for r in load.fact.where("sales_date is not null").collect():
        order = null_last(r.sales_amount) + (r.owner_name is None, r.owner_name or "")
        if r.id in parcel and ((r.id, r.sales_date) not in first or order < first[r.id, r.sales_date][0]):
            first[r.id, r.sales_date] = order, r
    want, before = Counter(), None
    chains = groupby(sorted(first), key=lambda k: k[0])
    for i, days in chains:
        spells = [list(s) for _, s in groupby((first[d][1] for d in days), key=lambda r: key[r.owner_name])]
        for n, spell in enumerate(spells):
            until = spells[n + 1][0].sales_date if n + 1 < len(spells) else None
            r = spell[0]
            want[i, parcel[i], r.sales_date, until, r.owner_name if key[r.owner_name] else None,
                 None if r.sales_amount is None else float(r.sales_amount), len(spell)] += 1
    assert bag(got.collect()) == want
    assert history.ownership_timeline(spark, tables.base_dir).count() >= got.count()


def test_truncated_amount_repair(spark, tables):
    columns = ["parcel_id", C.sale_date("sales_date").alias("day"), "sales_amount", C.amount_value("sales_amount").alias("full")]
    rows = [r for t in (tables.sale_extracts, tables.sale_feed) for r in t.select(*columns).collect() if (r.parcel_id or "").strip() and r.day]
    full = defaultdict(set)
    for r in rows:
        if r.full is not None:
            full[r.parcel_id, r.day].add(r.full)
    for r in tables.stored_sales.join(tables.stored_parcels.select("id", "parcel_id"), "id").collect():
        if r.sales_amount is not None and r.sales_date:
            full[r.parcel_id, r.sales_date].add(r.sales_amount)
    cut = Counter((r.parcel_id, r.day, r.sales_amount) for r in rows if "..." in (r.sales_amount or ""))
    want = Counter()
    for (parcel, day, text), n in cut.items():
        start = "".join(c for c in text.split("...")[0] if c not in "$," and not c.isspace())
        fits = [a for a in full[parcel, day] if str(a).split(".")[0].startswith(start) and len(str(a).split(".")[0]) > len(start)]
        status = ["open", "repaired", "ambiguous"][min(len(fits), 2)]
        want[parcel, day, text, n, status, float(fits[0]) if len(fits) == 1 else None] += 1
    assert bag(history.truncated_amount_repair(spark, tables.base_dir).collect()) == want and want


def test_all_states_of_a_repair(spark, tmp_path):
    """Made-up captures: one full amount that fits, two that do, none, and one that is no longer than the cut text."""
    fields = "parcel_id string, sales_date string, sales_amount string"
    rows = [("a", "1/2/2020", x) for x in ("$1,25...", "125000", "99")] + [("b", "1/2/2020", x) for x in ("12...", "1250", "12.50", "1299")]
    spark.createDataFrame(rows + [("c", "1/2/2020", "12..."), ("c", "1/2/2020", "12")], fields).write.parquet(f"{tmp_path}/sale_extracts.parquet")
    spark.createDataFrame([("d", "1/2/2020", "-7...")], fields).write.parquet(f"{tmp_path}/sale_feed.parquet")
    spark.createDataFrame([(1, "d")], "id long, parcel_id string").write.parquet(f"{tmp_path}/stored_parcels.parquet")
    spark.sql("select 1L id, date'2020-01-02' sales_date, cast(-70 as decimal(19,2)) sales_amount").write.parquet(f"{tmp_path}/stored_sales.parquet")
    got = {(r.parcel_id, r.status, r.amount and int(r.amount)) for r in history.truncated_amount_repair(spark, str(tmp_path)).collect()}
    assert got == {("a", "repaired", 125000), ("b", "ambiguous", None), ("c", "open", None), ("d", "repaired", -70)}


def test_sale_revisions(spark, tables):
    fields = ["parcel_id", "property_address", "captured_at", "batch_id", "row_no", "owner_name"]
    rows = tables.sale_extracts.select(*fields, "sales_date", "sales_amount").unionByName(tables.sale_feed.select(*fields, "sales_date", "sales_amount"))
    rows = rows.select(*fields, C.sale_date("sales_date").alias("day"), C.amount_value("sales_amount").alias("amount"),
                       C.amount_status("sales_amount").alias("status")).where("day is not null and status in ('ok', 'one_to_null')")
    captures = defaultdict(dict)
    for r in rows.collect():
        if (r.parcel_id or "").replace("\xa0", " ").strip():
            row = (r.batch_id, r.row_no, r.amount is not None, r.amount or 0, r.owner_name is not None, r.owner_name or "")
            at = captures[r.parcel_id, r.day, C._owner_key_text(r.property_address)]
            at[r.captured_at] = max(at.get(r.captured_at, row), row)
    want = Counter()
    for sale, at in captures.items():
        versions = []
        for time, (_, _, priced, amount, named, owner) in sorted(at.items()):
            value = (amount if priced else None, C._owner_key_text(owner))
            if not versions or versions[-1][0] != value:
                versions.append((value, time, owner if named else None))
        for n, (value, time, owner) in enumerate(versions, 1):
            until = versions[n][1] if n < len(versions) else None
            want[(*sale, n, time, until, None if value[0] is None else float(value[0]), owner)] += 1
    assert bag(history.sale_revisions(spark, tables.base_dir).collect()) == want and max(row[3] for row in want) > 1


def test_capture_pool_report(spark, tables):
    attempts = {r.attempt_id: r for r in tables.detail_attempts.collect()}.values()
    lasting = [(r.started_at, r.finished_at) for r in attempts if r.finished_at and r.finished_at > r.started_at]
    brief = Counter(r.started_at for r in attempts if not (r.finished_at and r.finished_at > r.started_at))
    groups = defaultdict(list)
    for r in attempts:
        running = brief[r.started_at] + sum(a <= r.started_at < b for a, b in lasting)
        groups[r.kind, running].append(r)
    want = Counter()
    for key, rows in groups.items():
        status = Counter(r.status for r in rows)
        seconds = [(r.finished_at - r.started_at).total_seconds() for r in rows if r.status == "ok" and r.finished_at and r.finished_at > r.started_at]
        mean = round(sum(seconds) / len(seconds), 6) if seconds else None
        want[(*key, len(rows), status["ok"], status["failed"], status["timeout"], status[None], mean)] += 1
    assert bag(details.capture_pool_report(spark, tables.base_dir).collect()) == want and want


def test_late_sales_do_not_depend_on_micro_batches(spark, tables):
    stored = J.stored_sale_keys(tables.stored_sales, tables.stored_parcels)
    known = {(r.parcel_id, r.sale_date) for r in stored.collect()}
    current, want = {}, Counter()
    for r in J.stage_sales(tables.sale_feed).where("pre_outcome = 'candidate' and sale_date is not null").orderBy("arrival_no").collect():
        sale, at = (r.batch_id, r.amount, r.owner_name), (r.parcel_id, r.sale_date)
        order = (r.batch_id, *null_last(r.amount), r.owner_name is None, r.owner_name or "")
        if at in known or (at in current and order >= current[at][0]):
            continue
        if at in current and r.batch_id < current[at][1][0]:
            old = current[at][1]
            want[tuple(float(v) if i in (4, 7) and v is not None else v for i, v in enumerate((r.arrival_no, *at, *sale, *old, sale[1:] != old[1:])))] += 1
        current[at] = order, sale
    assert want and bag(streams.stream_late_sales_effect(spark, tables.base_dir).collect()) == want

    # The same feed in five parts, with a restart before each.
    out, last = run_dir(spark, "late-test"), tables.sale_feed.agg({"arrival_no": "max"}).first()[0]
    for part in range(5):
        rows = tables.sale_feed.where(f"arrival_no > {last * part // 5} and arrival_no <= {last * (part + 1) // 5}")
        rows.coalesce(1).write.mode("append").parquet(f"{out}/in")
        J.follow_late_sales(J.stream_table(spark, f"{out}/in", tables.sale_feed.schema), stored, out)
    assert bag(spark.read.schema(J.REPLACEMENTS).parquet(f"{out}/replaced").collect()) == want


def test_ownership_reads_each_sale_once(spark):
    """Made-up sales of two parcels, counted as they are read."""
    read = spark.sparkContext.accumulator(0)

    @F.pandas_udf("string")
    def counted(names: pd.Series) -> pd.Series:
        read.add(len(names))
        return names

    sales = spark.createDataFrame([(i % 2, dt.date(2020, 1, 1 + i), None, f"OWNER {i // 4}") for i in range(8)],
                                  "id long, sales_date date, sales_amount decimal(19,2), owner_name string")
    parcels = spark.createDataFrame([(0, "A"), (1, "B")], "id long, parcel_id string")
    spells = history.ownership_spells(sales.withColumn("owner_name", counted("owner_name")), parcels).collect()
    assert sorted((r.parcel_id, r.owner_name, r.transfers) for r in spells) == [
        ("A", "OWNER 0", 2), ("A", "OWNER 1", 2), ("B", "OWNER 0", 2), ("B", "OWNER 1", 2)]
    assert read.value == 8
