"""Loads of the parcel dimension, the sales fact and the quarantine.

Rules (shared by extract, CSV, result-page, backfill and history loads):

* Batches apply in ascending ``batch_seq``.
* Parcels: each staged row's 11-character key that the dimension lacks
  becomes a parcel.  Its attributes come from the staged row smallest by
  (``batch_seq``, ``tax_map_id``, ``property_address``,
  ``land_use_description``), nulls last.  New ids are consecutive in key
  order after the largest stored id; stored parcels never change.
* Sales: a candidate row (see :mod:`staging`) takes the id of the parcel whose
  ``parcel_id`` equals its own.  The sale key is (id, date); an undated sale
  is keyed on its whole row, nulls equal.  A key already stored adds nothing;
  otherwise the row smallest by (``batch_seq``, amount, owner), nulls last,
  wins, so an earlier batch always beats a later one.
* Truncated amounts ('...') go to the quarantine, unchanged, with their batch;
  loading a batch again replaces that batch's quarantine rows.
* Every other row that is neither loaded nor a duplicate is written to
  ``rejects`` with its reason, so loading a batch again changes nothing.

Winners are chosen with partial ``min(struct)`` aggregates, so hot parcels
and groups of copies are combined map-side; per-row outcomes are resolved by a
join on a unique row id, which partitions evenly.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import DIM_PARCEL, EXTRACT_FIELDS, FACT_SALES
from .keys import DEFAULT_ID_BUCKETS, consecutive_ids, first_per_key, max_value, nulls_last
from .skew import hot_keys, join_dimension
from .staging import raw_json, stage_sales

DIM_COLUMNS = DIM_PARCEL.fieldNames()
FACT_COLUMNS = FACT_SALES.fieldNames()
QUARANTINE_COLUMNS = ["batch_id", *EXTRACT_FIELDS]
REJECT_COLUMNS = ["batch_id", "source", "parcel_id", "reason", "raw"]


def utc_timestamp(value) -> F.Column:
    """A timestamp given as ISO text (read as UTC) or datetime, independent of the session zone."""
    if isinstance(value, F.Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


_ts = utc_timestamp


def new_parcels(staged: DataFrame, stored_parcels: DataFrame, load_ts, buckets=DEFAULT_ID_BUCKETS) -> DataFrame:
    """Dimension rows for the parcel keys of staged rows that are not stored."""
    best = first_per_key(
        staged.where("staged"),
        ["pkey"],
        [F.col("batch_seq"), *nulls_last("tax_map_id", "property_address", "land_use_description")],
        ["tax_map_14", "property_address", "land_use_type", "land_use_subtype"],
    )
    stored_keys = stored_parcels.select(F.col("parcel_id").alias("pkey"))
    fresh = best.join(stored_keys, "pkey", "left_anti").withColumnRenamed("pkey", "parcel_id")
    start = max_value(stored_parcels, "id") + 1
    numbered = consecutive_ids(fresh, "parcel_id", start, buckets=buckets)
    return numbered.select(
        "id",
        "parcel_id",
        F.col("tax_map_14").alias("tax_map_id"),
        "property_address",
        "land_use_type",
        "land_use_subtype",
        *[F.lit(None).cast("string").alias(c) for c in ("legal_description", "municipality", "school_district", "property_type")],
        _ts(load_ts).alias("last_modified_date"),
    )


def sale_winners(staged: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per sale key among candidate rows, with the parcel's id."""
    undated = F.col("sale_date").isNull()
    keyed = staged.where(F.col("pre_outcome") == "candidate").withColumns(
        {"_ua": F.when(undated, F.col("amount")), "_uo": F.when(undated, F.col("owner_name"))}
    )
    winners = first_per_key(
        keyed,
        ["parcel_id", "sale_date", "_ua", "_uo"],
        [F.col("batch_seq"), *nulls_last("amount", "owner_name"), F.col("row_uid")],
        ["row_uid", "batch_seq", "batch_id", "amount", "owner_name"],
    )
    # Hot parcels are found on the staged rows (a Parquet scan), not on the
    # aggregate, which would otherwise be computed twice.
    hot = hot_keys(keyed.select("parcel_id"), ["parcel_id"])
    return join_dimension(winners, dim.select("parcel_id", "id"), "parcel_id", hot=hot).drop("_ua", "_uo")


def absent_sales(candidates: DataFrame, stored_sales: DataFrame) -> DataFrame:
    """Candidate sales whose key the stored fact does not hold."""
    dated = candidates.where(F.col("sale_date").isNotNull())
    stored_dated = stored_sales.where(F.col("sales_date").isNotNull()).select("id", F.col("sales_date").alias("sale_date"))
    undated = candidates.where(F.col("sale_date").isNull())
    stored_undated = stored_sales.where(F.col("sales_date").isNull()).select(
        F.col("id").alias("_sid"), F.col("sales_amount").alias("_sa"), F.col("owner_name").alias("_so")
    )
    same = (
        (F.col("id") == F.col("_sid"))
        & F.col("amount").eqNullSafe(F.col("_sa"))
        & F.col("owner_name").eqNullSafe(F.col("_so"))
    )
    return dated.join(stored_dated, ["id", "sale_date"], "left_anti").unionByName(
        undated.join(stored_undated, same, "left_anti")
    )


def as_fact(sales: DataFrame) -> DataFrame:
    return sales.select(
        F.col("id").cast("bigint"),
        F.col("sale_date").alias("sales_date"),
        F.col("amount").cast("decimal(19,2)").alias("sales_amount"),
        "owner_name",
    )


def quarantine_rows(rows: DataFrame) -> DataFrame:
    """Rows whose amount the site truncated, unchanged, with their batch."""
    return rows.where(F.col("sales_amount").contains("...")).select(*QUARANTINE_COLUMNS)


@dataclass
class SalesLoad:
    """Result of one sales load; DataFrames read back from written tables."""

    staged: DataFrame
    new_parcels: DataFrame
    dim: DataFrame
    new_sales: DataFrame
    fact: DataFrame
    outcomes: DataFrame
    quarantine: DataFrame
    rejects: DataFrame


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write_batches(rows: DataFrame, path: str, key: str = "batch_id", loaded: DataFrame | None = None) -> DataFrame:
    """Add ``rows`` to the table at ``path`` as its newest load, and return them.

    ``loaded`` holds the key of each batch of this load (by default those of
    ``rows``).  The list of batches is written last and puts the load into
    effect, so a load that stops half-way changes nothing and is replaced by
    the next one.
    """
    spark, load = rows.sparkSession, 0
    if path_exists(spark, f"{path}/batches"):
        load = spark.read.parquet(f"{path}/batches").agg(F.max("load")).first()[0] + 1
    rows = write(rows, f"{path}/rows/load={load}")
    write((rows if loaded is None else loaded).select(key).distinct().coalesce(1), f"{path}/batches/load={load}")
    return rows


def latest_batches(spark: SparkSession, path: str, schema, key: str = "batch_id") -> DataFrame:
    """The rows at ``path``, each batch as its newest load left it."""
    batches = spark.read.parquet(f"{path}/batches").groupBy(key).agg(F.max("load").alias("load"))
    rows = spark.read.schema(schema).option("basePath", f"{path}/rows").parquet(f"{path}/rows")
    return rows.join(batches, [key, "load"], "left_semi").select(*schema.fieldNames())


def replace_batches(rows: DataFrame, path: str, key: str = "batch_id", loaded: DataFrame | None = None) -> DataFrame:
    """Write ``rows`` so that every loaded batch replaces its earlier rows at ``path``; returns the whole table.

    A batch that now has no rows loses its earlier ones.  Nothing is rewritten:
    a load adds its own files, and earlier rows of its batches are left out
    when reading.
    """
    schema = rows.schema
    written = write_batches(rows, path, key, loaded)
    first = written.sparkSession.read.parquet(f"{path}/batches").agg(F.max("load")).first()[0] == 0
    return written if first else latest_batches(rows.sparkSession, path, schema, key)


def write(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (replacing the partitions it holds) and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_sales(
    spark: SparkSession,
    rows: DataFrame,
    stored_parcels: DataFrame,
    stored_sales: DataFrame,
    load_ts,
    out_dir: str,
    batch_seq: str = "batch_id",
    source: str = "sale_extracts",
    buckets=DEFAULT_ID_BUCKETS,
    create_parcels: bool = True,
    key_cols=("parcel_id", "tax_map_id"),
    keep_dir: str | None = None,
    batches: DataFrame | None = None,
) -> SalesLoad:
    """Load captured sales rows onto the stored dimension and fact.

    ``rows`` carries ``batch_id``, the seven extract fields and the
    ``batch_seq`` column.  Written under ``out_dir``: ``dim_parcel`` and
    ``fact_sales`` (the rows this load adds).  Written under ``keep_dir``, by
    default the same folder, each batch replacing its earlier rows:
    ``sales_upload`` (staged rows with a stable ``row_uid``),
    ``sales_amount_errors`` and ``rejects``.  ``batches`` names the batches if
    some may have no rows.  The returned dimension and fact are the stored rows
    plus the added ones.  With ``create_parcels`` off,
    sales resolve only to stored parcels (used for owner history).
    """
    keep_dir = keep_dir or out_dir
    staged = write_batches(
        stage_sales(rows, batch_seq, key_cols).withColumn("row_uid", F.monotonically_increasing_id()),
        f"{keep_dir}/sales_upload", loaded=batches,
    )
    batches = staged if batches is None else batches
    if create_parcels:
        fresh = new_parcels(staged, stored_parcels, load_ts, buckets)
    else:
        fresh = spark.createDataFrame([], DIM_PARCEL)
    added_parcels = write(fresh, f"{out_dir}/dim_parcel")
    dim = stored_parcels.select(*DIM_COLUMNS).unionByName(added_parcels)

    added = write(absent_sales(sale_winners(staged, dim), stored_sales), f"{out_dir}/new_sales")
    added_fact = write(as_fact(added), f"{out_dir}/fact_sales")
    fact = stored_sales.select(*FACT_COLUMNS).unionByName(added_fact)

    loaded = added.select("row_uid", F.lit(True).alias("_loaded"))
    outcomes = staged.join(loaded, "row_uid", "left").withColumn(
        "outcome",
        F.when(F.col("pre_outcome") != "candidate", F.col("pre_outcome"))
        .when(F.col("_loaded"), F.lit("loaded"))
        .otherwise(F.lit("duplicate")),
    ).drop("_loaded")

    quarantine = replace_batches(quarantine_rows(staged), f"{keep_dir}/sales_amount_errors", loaded=batches)
    rejects = outcomes.where(~F.col("outcome").isin("loaded", "duplicate")).select(
        "batch_id", F.lit(source).alias("source"), "parcel_id", F.col("outcome").alias("reason"), raw_json().alias("raw")
    )
    rejects = replace_batches(rejects, f"{keep_dir}/rejects", loaded=batches)

    return SalesLoad(
        staged=staged,
        new_parcels=added_parcels,
        dim=dim,
        new_sales=added_fact,
        fact=fact,
        outcomes=outcomes,
        quarantine=quarantine.select(*QUARANTINE_COLUMNS),
        rejects=rejects,
    )


def dimension_after(
    spark: SparkSession, rows: DataFrame, stored_parcels: DataFrame, load_ts, out_dir: str,
    batch_seq: str = "batch_id", buckets=DEFAULT_ID_BUCKETS,
) -> DataFrame:
    """The dimension after adding the parcels of ``rows`` (no sales loaded)."""
    staged = write(stage_sales(rows, batch_seq).where("staged"), f"{out_dir}/staged_parcels")
    added = write(new_parcels(staged, stored_parcels, load_ts, buckets), f"{out_dir}/dim_parcel")
    return stored_parcels.select(*DIM_COLUMNS).unionByName(added)
