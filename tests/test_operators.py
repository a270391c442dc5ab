"""Distributed operators against brute-force versions on made-up data."""

from __future__ import annotations

import datetime as dt
import random

from deedflow.operators.components import link_components
from deedflow.operators.sequences import previous_row
from deedflow.session import run_dir, spread
from pyspark.sql import functions as F


def test_components_equal_union_find(spark):
    rng = random.Random(11)
    links = [(f"n{rng.randint(0, 400):03d}", f"v{rng.randint(0, 300):03d}") for _ in range(500)]
    links += [(f"c{i:03d}", f"chain{i}") for i in range(60)] + [(f"c{i + 1:03d}", f"chain{i}") for i in range(59)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_via = {}
    for node, via in links:
        find(node)
        if via in by_via:
            a, b = find(node), find(by_via[via])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_via[via] = node
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    want = {n: min(members) for members in groups.values() for n in members}
    df = spark.createDataFrame(links, "node string, via string")
    got = {r.node: r.label for r in link_components(df, run_dir(spark, "cc-test")).collect()}
    assert got == want


def test_previous_row_equals_lag(spark):
    rng = random.Random(5)
    rows = []
    for key in range(30):
        days = rng.sample(range(0, 9000), rng.randint(1, 40 if key else 400))
        rows += [(key, dt.date(2000, 1, 1) + dt.timedelta(days=d), float(d)) for d in days]
    df = spark.createDataFrame(rows, "k int, d date, v double")
    got = {(r.k, r.d): (r.prev_d, r.prev_v) for r in previous_row(df, "k", "d", F.year("d"), ["v"]).collect()}
    want = {}
    for key in range(30):
        seq = sorted((d, v) for k, d, v in rows if k == key)
        for i, (d, v) in enumerate(seq):
            want[(key, d)] = seq[i - 1] if i else (None, None)
    assert got == want


def test_join_dimension_with_a_hot_key_equals_plain_join(spark):
    from deedflow.operators.skew import hot_keys, join_dimension

    rows = [(1 if i % 3 else i % 50, i) for i in range(3000)] + [(None, -1)]
    big = spark.createDataFrame(rows, "k int, v int")
    dim = spark.createDataFrame([(k, f"d{k}") for k in range(0, 40)], "k int, name string")
    assert [r.k for r in hot_keys(big, ["k"], share=0.1).collect()] == [1]
    assert hot_keys(big.limit(0), ["k"]).isEmpty()
    for how in ("inner", "left"):
        got = join_dimension(big, dim, "k", how, share=0.1)
        want = big.join(dim, "k", how)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_components_settle_on_a_long_chain(spark):
    """A chain of 10,000 nodes, met in mixed order, is one component."""
    n = 10_000
    ends = [((i * 7919) % n, i) for i in range(n - 1)] + [(((i + 1) * 7919) % n, i) for i in range(n - 1)]
    labels = link_components(spark.createDataFrame(ends, "node long, via long"), run_dir(spark, "cc-chain"))
    assert [tuple(r) for r in labels.groupBy("label").count().collect()] == [(0, n)]


def test_spread_of_a_file_with_one_row_group(spark, tmp_path):
    """A file cut into many partitions, of which one holds all rows, is spread over all tasks."""
    spark.range(100_000).coalesce(1).write.parquet(f"{tmp_path}/one")
    rows = spark.read.parquet(f"{tmp_path}/one")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        assert rows.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        assert rows.select(F.spark_partition_id()).distinct().count() == 1
        assert spread(rows).select(F.spark_partition_id()).distinct().count() == spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
