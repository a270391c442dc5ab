"""Matching keys of owner names, on made-up names."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F

from deedflow.functions import cleaning
from deedflow.functions.cleaning import owner_key
from deedflow.plans.owners import name_entities, name_keys
from deedflow.session import run_dir
from deedflow.sources.tables import read_table


def test_name_keys_link_spellings_but_not_generations(spark):
    names = ["SMITH JOHN", "JOHN SMITH", "SMITH JOHN TRUSTEE", "SMITH JOHN JR", "SMITH JOHN SR", "SMITH JOHN III", "DOE MARY ANN", "DOE MARY A"]
    holders = defaultdict(set)
    for r in name_keys(spark.createDataFrame([(n,) for n in names], "owner_key string")).collect():
        holders[r.key].add(r.owner_key)
    linked = {frozenset(h) for h in holders.values() if len(h) > 1}
    assert linked == {frozenset({"SMITH JOHN", "JOHN SMITH", "SMITH JOHN TRUSTEE"}), frozenset({"DOE MARY ANN", "DOE MARY A"})}


def test_any_number_of_given_names_may_be_cut(spark):
    names = ["ROSS ANNA BELLA CLARA DORA ELLA FAY", "ROSS A B C D E F", "ROSS ANNA B CLARA D ELLA F", "ROSS ANNA B CLARA D EVE F",
             "LANE KIM PAT", "LANE KIM POL", "LANE KIM P"]
    keys = name_keys(spark.createDataFrame([(n,) for n in names], "owner_key string")).where("key like 'I:%'")
    assert {r.owner_key for r in keys.collect()} == set(names[:3])


def test_names_are_split_into_words_once(spark, monkeypatch):
    """Once to leave out names without words and once for the words, however many keys are made of them."""
    read = spark.sparkContext.accumulator(0)

    @F.pandas_udf("string")
    def counted(names: pd.Series) -> pd.Series:
        read.add(len(names))
        return names

    monkeypatch.setattr(cleaning, "fold_accents", counted)
    names = ["ROSS ANNA BELLA", "ROSS ANNA B", "WINTERBOTTOM KIM", "WINTERBOTTON KIM"]
    entities = name_entities(spark.createDataFrame([(n,) for n in names], "owner_key string"), run_dir(spark, "words-test"))
    assert len({r.entity_id for r in entities.collect()}) == 2
    assert 0 < read.value <= 2 * len(names)


def test_pairs_compared_by_a_clerk(spark, data_root):
    """Names of all pairs are resolved together; a pair is linked if both names become one owner."""
    pairs = read_table(spark, f"{data_root}/sf0.1", "owner_name_pairs").where("same_owner is not null").select(
        "same_owner", owner_key("name_a").alias("a"), owner_key("name_b").alias("b"))
    names = pairs.selectExpr("a as owner_key").union(pairs.selectExpr("b")).distinct()
    entity = {r.owner_key: r.entity_id for r in name_entities(names, run_dir(spark, "pairs-test")).collect()}
    rows = pairs.collect()
    linked = [r for r in rows if entity.get(r.a, r.a) == entity.get(r.b, r.b)]
    right = sum(r.same_owner for r in linked)
    precision, recall = right / len(linked), right / sum(r.same_owner for r in rows)
    assert precision >= 0.97 and recall >= 0.75
