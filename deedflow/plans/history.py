"""A sale over several captures, and a parcel over several owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..operators import pages as P
from ..operators.keys import nulls_last
from ..operators.loads import write
from ..operators.skew import join_dimension
from ..session import run_dir
from ..sources.tables import Tables
from .details import chosen_pages, load_history
from .sales import DEFAULT_LOAD_TS, run_sales_load


def ownership_spells(sales: DataFrame, parcels: DataFrame) -> DataFrame:
    """Who owned each parcel from when to when, from dated sales with at most a few a day.

    Of several sales on a date the smallest by amount and owner counts.
    Neighbouring sales with the same owner key are one spell; null and blank
    owners are one unknown owner.  A parcel has one sale a day after that, so
    even a parcel with very many sales fits one task.
    """
    dated = sales.where(F.col("sales_date").isNotNull()).groupBy("id", "sales_date").agg(
        F.min(F.struct(*[c.alias(f"_{i}") for i, c in enumerate(nulls_last("sales_amount", "owner_name"))])).alias("s"))
    keyed = dated.select("id", "sales_date", F.col("s._1").alias("price"), F.col("s._3").alias("owner_name")).withColumn(
        "owner_key", C.owner_key("owner_name"))
    in_order = Window.partitionBy("id").orderBy("sales_date")
    changed = F.lag("sales_date").over(in_order).isNull() | ~F.lag("owner_key").over(in_order).eqNullSafe(F.col("owner_key"))
    spells = keyed.withColumn("_new", changed).withColumn("_spell", F.count_if("_new").over(in_order)).groupBy("id", "_spell").agg(
        F.min(F.struct("sales_date", F.when(F.col("owner_key").isNotNull(), F.col("owner_name")).alias("owner_name"), "price")).alias("first"),
        F.count(F.lit(1)).alias("transfers"))
    spells = spells.withColumn("to_date", F.lead("first.sales_date").over(Window.partitionBy("id").orderBy("_spell")))
    # A parcel's rows lie together by now, so this join doesn't move them again.
    return spells.join(parcels.select("id", "parcel_id"), "id").select(
        "id", "parcel_id", F.col("first.sales_date").alias("from_date"), "to_date", "first.owner_name", "first.price", "transfers")


def ownership_timeline(spark: SparkSession, data_dir: str, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Every parcel's chain of owners, from stored sales, extracts and owner history pages."""
    load = run_sales_load(spark, data_dir, load_ts)
    out = run_dir(spark, "ownership")
    parts = write(P.parse_pages(chosen_pages(Tables(spark, data_dir).captured_pages, "site")), f"{out}/page_parts")
    history = load_history(spark, parts, load.dim, load.fact, out, load_ts)
    return ownership_spells(history.fact, load.dim)


def truncated_amount_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full amount of sales whose amount the site cut off, found in other captures or stored sales.

    A cut amount fits the full ones that start with its digits: 'repaired' if
    one fits, 'ambiguous' if several do, 'open' if none does.
    """
    t, sale = Tables(spark, data_dir), ["parcel_id", "sales_date"]
    fields = ["parcel_id", C.sale_date("sales_date").alias("sales_date"), "sales_amount"]
    captures = t.sale_extracts.select(*fields).unionByName(t.sale_feed.select(*fields)).where(
        ~C.is_blank("parcel_id") & F.col("sales_date").isNotNull()).groupBy(*sale, "sales_amount").agg(F.count(F.lit(1)).alias("captures"))
    captures = write(captures, f"{run_dir(spark, 'amount-repair')}/captures")
    digits = F.regexp_replace(F.substring_index("sales_amount", "...", 1), r"(?U)[$,\s]", "")
    cut = captures.where(F.col("sales_amount").contains("...")).withColumn("digits", digits)
    stored = t.stored_sales.where(F.col("sales_amount").isNotNull() & F.col("sales_date").isNotNull())
    stored = join_dimension(stored, t.stored_parcels.select("id", "parcel_id"), "id").select(*sale, F.col("sales_amount").alias("full"))
    full = captures.select(*sale, C.amount_value("sales_amount").alias("full")).where(F.col("full").isNotNull()).unionByName(stored).distinct()
    dollars = F.substring_index(F.col("full").cast("string"), ".", 1)
    fits = dollars.startswith(F.col("digits")) & (F.length(dollars) > F.length("digits"))
    fitting = cut.join(full, sale).where(fits).groupBy(*sale, "sales_amount").agg(F.count(F.lit(1)).alias("n"), F.min("full").alias("full"))
    return cut.join(fitting, [*sale, "sales_amount"], "left").select(
        *sale, "sales_amount", "captures",
        F.when(F.col("n") == 1, F.lit("repaired")).when(F.col("n") > 1, F.lit("ambiguous")).otherwise(F.lit("open")).alias("status"),
        F.when(F.col("n") == 1, F.col("full")).cast("decimal(19,2)").alias("amount"))


def capture_versions(captures: DataFrame) -> DataFrame:
    """Every version of each captured sale with the time it was current.

    A sale is a parcel, date and address.  It has at most one capture per
    instant after the first step, the one of the latest batch, and neighbouring
    captures with the same amount and owner are one version.  Captures without
    a parcel, a readable date or a readable amount are left out.
    """
    readable = captures.where(
        ~C.is_blank("parcel_id") & (C.sale_date_status("sales_date") == "ok") & C.amount_status("sales_amount").isin("ok", "one_to_null"))
    cleaned = readable.select("parcel_id", C.sale_date("sales_date").alias("sales_date"), "property_address", "captured_at", "batch_id", "row_no",
                              C.amount_value("sales_amount").alias("sales_amount"), "owner_name")
    sale, values = ["parcel_id", "sales_date", "address_key"], ["sales_amount", "owner_name"]
    latest = F.max(F.struct("batch_id", "row_no", *values)).alias("row")
    # Delivered copies are combined before the names are keyed in Python.
    one = cleaned.groupBy("parcel_id", "sales_date", "property_address", "captured_at").agg(latest).select("*", "row.*").drop("row")
    one = one.withColumn("address_key", C.owner_key("property_address")).groupBy(*sale, "captured_at").agg(latest)
    keyed = one.select(*sale, "captured_at", "row.sales_amount", "row.owner_name", C.owner_key("row.owner_name").alias("owner_key"))
    in_order = Window.partitionBy(*sale).orderBy("captured_at")
    same = F.lag("captured_at").over(in_order).isNotNull()
    for value in ("sales_amount", "owner_key"):
        same = same & F.lag(value).over(in_order).eqNullSafe(F.col(value))
    starts = keyed.withColumn("_same", same).where(~F.col("_same"))
    return starts.select(*sale, F.row_number().over(in_order).alias("version"), F.col("captured_at").alias("known_from"),
                         F.lead("captured_at").over(in_order).alias("known_to"), *values)


def sale_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the sales captured in the extracts and the sale feed."""
    t = Tables(spark, data_dir)
    fields = ["parcel_id", "property_address", "sales_date", "sales_amount", "owner_name", "captured_at", "batch_id", "row_no"]
    return capture_versions(t.sale_extracts.select(*fields).unionByName(t.sale_feed.select(*fields)))
