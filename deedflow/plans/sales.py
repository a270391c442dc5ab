"""Sales-extract jobs: cleaning reports, parcel keys and the warehouse loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..operators import loads as LD
from ..operators.keys import consecutive_ids, max_value
from ..operators.skew import join_dimension
from ..operators.staging import stage_sales
from ..schemas import EXTRACT_FIELDS
from ..session import run_dir
from ..sources.tables import Tables

DEFAULT_LOAD_TS = "2027-01-01 00:00:00"


# --- scalar cleaning reports ---------------------------------------------------

def sale_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw sale date: status, parsed date and the site's display form."""
    texts = Tables(spark, data_dir).sale_extracts.select("sales_date").distinct()
    parsed = texts.select("sales_date", C.sale_date("sales_date").alias("sale_date"), C.sale_date_status("sales_date").alias("status"))
    return parsed.select("sales_date", "status", "sale_date", C.display_date("sale_date").alias("display"))


def sale_amount_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw amount: status (ok, one_to_null, quarantine, missing, bad) and money value."""
    texts = Tables(spark, data_dir).sale_extracts.select("sales_amount").distinct()
    return texts.select("sales_amount", C.amount_status("sales_amount").alias("status"), C.amount_value("sales_amount").alias("amount"))


def land_use_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct land-use description split into one-character type and subtype."""
    texts = Tables(spark, data_dir).sale_extracts.select("land_use_description").distinct()
    return texts.select(
        "land_use_description",
        C.land_use_type("land_use_description").alias("land_use_type"),
        C.land_use_subtype("land_use_description").alias("land_use_subtype"),
    )


def parcel_key_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct extract parcel id, its 11-character key and whether it was cut."""
    ids = Tables(spark, data_dir).sale_extracts.where(F.col("parcel_id").isNotNull()).select("parcel_id").distinct()
    key = C.parcel_key("parcel_id")
    return ids.select("parcel_id", key.alias("parcel_key"), (key != F.col("parcel_id")).alias("truncated"))


def truncated_amount_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: rows routed to quarantine, to the fact side, and to neither."""
    amount = F.col("sales_amount")
    truncated = amount.contains("...")
    return Tables(spark, data_dir).sale_extracts.groupBy("batch_id").agg(
        F.count_if(truncated).alias("quarantine_rows"),
        F.count_if(amount.isNotNull() & ~truncated).alias("fact_rows"),
        F.count_if(amount.isNull()).alias("null_rows"),
    )


def distinct_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct combinations of the seven captured fields, with how often each was captured."""
    return Tables(spark, data_dir).sale_extracts.groupBy(*EXTRACT_FIELDS).agg(F.count(F.lit(1)).alias("copies"))


# --- keys and joins -------------------------------------------------------------

def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_sales(Tables(spark, data_dir).sale_extracts)


def sales_parcel_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extract row resolved to its stored parcel's surrogate key by exact parcel id."""
    t = Tables(spark, data_dir)
    rows = t.sale_extracts.select("batch_id", "row_no", "parcel_id")
    return join_dimension(rows, t.stored_parcels.select("parcel_id", "id"), "parcel_id").select(
        "batch_id", "row_no", "parcel_id", "id"
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive ids for the extract parcel keys that the dimension lacks."""
    t = Tables(spark, data_dir)
    keys = _staged(spark, data_dir).where("staged").select(F.col("pkey").alias("parcel_id")).distinct()
    fresh = keys.join(t.stored_parcels.select("parcel_id"), "parcel_id", "left_anti")
    return consecutive_ids(fresh, "parcel_id", max_value(t.stored_parcels, "id") + 1).select("parcel_id", "id")


def new_parcels_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch in load order: staged rows, distinct parcel keys, and keys new to the dimension."""
    t = Tables(spark, data_dir)
    staged = _staged(spark, data_dir)
    counts = staged.groupBy("batch_id").agg(
        F.count_if("staged").alias("staged"),
        F.count_distinct(F.when(F.col("staged"), F.col("pkey"))).alias("keys"),
    )
    first_batch = (
        staged.where("staged")
        .groupBy("pkey").agg(F.min("batch_id").alias("batch_id"))
        .join(t.stored_parcels.select(F.col("parcel_id").alias("pkey")), "pkey", "left_anti")
        .groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_parcels"))
    )
    return counts.join(first_batch, "batch_id", "left").select(
        "batch_id", "staged", "keys", F.coalesce("new_parcels", F.lit(0)).cast("bigint").alias("new_parcels")
    )


def parcel_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where captured rows describe a stored parcel differently from its dimension row."""
    t = Tables(spark, data_dir)
    staged = _staged(spark, data_dir).where("staged")
    stored = t.stored_parcels.select(
        "parcel_id",
        F.col("tax_map_id").alias("s_tax_map_id"),
        F.col("property_address").alias("s_property_address"),
        F.col("land_use_type").alias("s_land_use_type"),
        F.col("land_use_subtype").alias("s_land_use_subtype"),
    )
    pairs = {
        "tax_map_id": "tax_map_14",
        "property_address": "property_address",
        "land_use_type": "land_use_type",
        "land_use_subtype": "land_use_subtype",
    }
    # Pre-aggregate distinct extract values per parcel before the join.
    per_value = staged.select(
        "parcel_id",
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(src).alias("extract_value")) for a, src in pairs.items()])).alias("v"),
    ).groupBy("parcel_id", "v.attribute", "v.extract_value").agg(F.count(F.lit(1)).alias("rows"))
    joined = per_value.join(stored, "parcel_id")
    stored_value = (
        F.when(F.col("attribute") == "tax_map_id", F.col("s_tax_map_id"))
        .when(F.col("attribute") == "property_address", F.col("s_property_address"))
        .when(F.col("attribute") == "land_use_type", F.col("s_land_use_type"))
        .otherwise(F.col("s_land_use_subtype"))
    )
    return (
        joined.withColumn("stored_value", stored_value)
        .where(~F.col("stored_value").eqNullSafe(F.col("extract_value")))
        .select("parcel_id", "attribute", "stored_value", "extract_value", "rows")
    )


def extract_amount_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured sales whose amount disagrees with the stored sale of the same parcel and date."""
    t = Tables(spark, data_dir)
    rows = _staged(spark, data_dir).where(
        (F.col("date_status") == "ok") & F.col("amount_status").isin("ok", "one_to_null")
    ).select("batch_id", "row_no", "parcel_id", "sale_date", "amount")
    with_id = join_dimension(rows, t.stored_parcels.select("parcel_id", "id"), "parcel_id")
    stored = t.stored_sales.where(F.col("sales_date").isNotNull()).select(
        "id", F.col("sales_date").alias("sale_date"), F.col("sales_amount").alias("stored_amount")
    )
    return (
        with_id.join(stored, ["id", "sale_date"])
        .where(~F.col("stored_amount").eqNullSafe(F.col("amount")))
        .select("batch_id", "row_no", "parcel_id", F.col("sale_date").alias("sales_date"), "stored_amount", F.col("amount").alias("extract_amount"))
    )


# --- loads ---------------------------------------------------------------------

def run_sales_load(spark: SparkSession, data_dir: str, load_ts=DEFAULT_LOAD_TS, rows: DataFrame | None = None,
                   label: str = "sales-load", batch_seq: str = "batch_id", source: str = "sale_extracts") -> LD.SalesLoad:
    """Load captured rows (all extracts by default) onto the stored warehouse."""
    t = Tables(spark, data_dir)
    rows = t.sale_extracts if rows is None else rows
    return LD.load_sales(spark, rows, t.stored_parcels, t.stored_sales, load_ts, run_dir(spark, label),
                         batch_seq=batch_seq, source=source)


def sales_extract_load(spark: SparkSession, data_dir: str, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """The fact table after loading every captured extract batch, in batch order."""
    return run_sales_load(spark, data_dir, load_ts).fact


def dim_parcel_load(spark: SparkSession, data_dir: str, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """The parcel dimension after adding every new parcel seen in the extracts."""
    t = Tables(spark, data_dir)
    return LD.dimension_after(spark, t.sale_extracts, t.stored_parcels, load_ts, run_dir(spark, "dim-load"))


def fact_sales_load(spark: SparkSession, data_dir: str, batch_id: str | None = None, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """The sales one extract batch adds (the first batch when none is named)."""
    t = Tables(spark, data_dir)
    if batch_id is None:
        batch_id = t.sale_extracts.agg(F.min("batch_id")).first()[0]
    rows = t.sale_extracts.where(F.col("batch_id") == batch_id)
    return run_sales_load(spark, data_dir, load_ts, rows=rows, label="fact-load").new_sales


def amount_errors_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Truncated-amount rows copied unchanged to the quarantine, replacing each batch.

    Loads into the same ``out_dir`` build on each other; the default is a fresh folder.
    """
    rows = Tables(spark, data_dir).sale_extracts
    path = f"{out_dir or run_dir(spark, 'quarantine')}/sales_amount_errors"
    return LD.replace_batches(LD.quarantine_rows(rows), path, loaded=rows).select(*LD.QUARANTINE_COLUMNS)


def parcel_clean_sales(spark: SparkSession, data_dir: str, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Every clean sale after loading all extracts, joined to its parcel."""
    load = run_sales_load(spark, data_dir, load_ts)
    dim = load.dim.select("id", "parcel_id", "property_address", "land_use_type")
    return join_dimension(load.fact, dim, "id").select(
        "parcel_id", "property_address", "land_use_type", "sales_date", "sales_amount", "owner_name"
    )


def load_reconciliation(spark: SparkSession, data_dir: str, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Per batch, how many rows were loaded, duplicates, quarantined or rejected, by reason."""
    load = run_sales_load(spark, data_dir, load_ts)
    return load.outcomes.groupBy("batch_id", "outcome").agg(F.count(F.lit(1)).alias("rows"))
