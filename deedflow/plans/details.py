"""Detail work lists and the site and residential detail loads.

The detail workflow fetches details for parcels that lack them.  Here the
captured pages stand in for the site: the work lists are anti joins, each
listed parcel's page is its first search hit, and the loads enrich the
dimension, add building rows and load owner history as sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import loads as LD
from ..operators import pages as P
from ..schemas import PARCEL_RESIDENTIAL, RESIDENTIAL_ATTRIBUTES, RESIDENTIAL_COUNTS
from ..session import run_dir, spread
from ..sources.tables import Tables
from .sales import DEFAULT_LOAD_TS

SITE_ENRICHED = ["legal_description", "municipality", "school_district", "property_type"]


# --- work lists ------------------------------------------------------------------

def residential_work_list(stored_parcels: DataFrame, stored_residential: DataFrame) -> DataFrame:
    return stored_parcels.join(stored_residential.select("id"), "id", "left_anti")


def site_work_list(stored_parcels: DataFrame) -> DataFrame:
    return stored_parcels.where(F.col("municipality").isNull())


def missing_residential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels with no building row (placeholders count as present), newest ids first."""
    t = Tables(spark, data_dir)
    return residential_work_list(t.stored_parcels, t.stored_residential).select("parcel_id").orderBy(F.col("parcel_id").desc())


def missing_site_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels whose municipality is still null ('' counts as filled), newest ids first."""
    return site_work_list(Tables(spark, data_dir).stored_parcels).select("parcel_id").orderBy(F.col("parcel_id").desc())


def pending_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested (kind, parcel) pairs with no successful attempt, and their failure count."""
    attempts = Tables(spark, data_dir).detail_attempts
    per_pair = attempts.groupBy("kind", "parcel_id").agg(
        F.count_if(F.col("status") == "ok").alias("_ok"),
        F.count_distinct(F.when(F.col("status").isin("failed", "timeout"), F.col("attempt_id"))).alias("failures"),
    )
    return per_pair.where(F.col("_ok") == 0).select("kind", "parcel_id", "failures")


def detail_work_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a stopped run: per kind, work-list parcels still to do, with their attempt history."""
    t = Tables(spark, data_dir)
    todo = site_work_list(t.stored_parcels).select(F.lit("site").alias("kind"), "parcel_id").unionByName(
        residential_work_list(t.stored_parcels, t.stored_residential).select(F.lit("residential").alias("kind"), "parcel_id")
    )
    history = t.detail_attempts.groupBy("kind", "parcel_id").agg(
        F.count_if(F.col("status") == "ok").alias("_ok"),
        F.count_distinct("attempt_id").cast("int").alias("attempts"),
        F.max("started_at").alias("last_started_at"),
        F.max_by("status", F.struct("started_at", "attempt_id")).alias("last_status"),
    )
    joined = todo.join(history, ["kind", "parcel_id"], "left").where(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
    return joined.select(
        "kind", "parcel_id", F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts"), "last_started_at", "last_status"
    )


def _id_list(spark: SparkSession, ids) -> DataFrame:
    if isinstance(ids, DataFrame):
        return ids.select("parcel_id").distinct()
    return spark.createDataFrame([(i,) for i in dict.fromkeys(ids)], "parcel_id string")


def parcel_lookup(spark: SparkSession, data_dir: str, parcel_ids: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Dimension rows and captured detail pages of the given parcel ids.

    The ids may be a list or a DataFrame with a ``parcel_id`` column; by
    default they are the parcels named in the detail-attempt log.
    """
    t = Tables(spark, data_dir)
    ids = _id_list(spark, t.detail_attempts if parcel_ids is None else parcel_ids)
    stored = t.stored_parcels.select("parcel_id", "id")
    pages = t.captured_pages.where(F.col("kind").isin("site", "residential")).join(ids, "parcel_id", "left_semi")
    page_rows = pages.select("parcel_id", "kind", "page_id").join(stored, "parcel_id", "left")
    parcel_rows = stored.join(ids, "parcel_id", "left_semi").select(
        "parcel_id", F.lit("parcel").alias("kind"), F.lit(None).cast("bigint").alias("page_id"), "id"
    )
    return page_rows.select("parcel_id", "kind", "page_id", "id").unionByName(parcel_rows)


# --- chosen pages -------------------------------------------------------------------

def running_attempts(attempts: DataFrame) -> DataFrame:
    """(started_at, running): how many attempts run at each moment at which one starts.

    An attempt runs until just before it finishes; one that never finished, or
    not after its start, runs only at the moment it starts.  Changes are summed
    per moment, then per hour, so that only one row per hour meets in one task.
    """
    lasting = F.coalesce(F.col("finished_at") > F.col("started_at"), F.lit(False))
    change = lambda at, lasting, brief: F.struct(F.col(at).alias("at"), lasting.alias("lasting"), brief.alias("brief"))
    changes = attempts.select(F.explode(F.array(
        change("started_at", F.when(lasting, 1).otherwise(0), F.when(lasting, 0).otherwise(1)),
        change("finished_at", F.when(lasting, -1), F.lit(0)))).alias("c")).select("c.*").where("lasting is not null")
    moments = changes.groupBy("at").agg(F.sum("lasting").alias("lasting"), F.sum("brief").alias("brief")).withColumn("hour", F.date_trunc("hour", "at"))
    hours = moments.groupBy("hour").agg(F.sum("lasting").alias("total"))
    earlier = hours.select("hour", (F.sum("total").over(Window.orderBy("hour")) - F.col("total")).alias("earlier"))
    within = F.sum("lasting").over(Window.partitionBy("hour").orderBy("at"))
    return moments.withColumn("within", within).join(earlier, "hour").select(
        F.col("at").alias("started_at"), (F.col("earlier") + F.col("within") + F.col("brief")).alias("running"))


def capture_pool_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes and mean duration of detail captures by kind and number of captures running at once."""
    attempts = Tables(spark, data_dir).detail_attempts.dropDuplicates(["attempt_id"])
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1_000_000
    timed = (F.col("status") == "ok") & (F.col("finished_at") > F.col("started_at"))
    return attempts.join(running_attempts(attempts), "started_at").groupBy("kind", "running").agg(
        F.count(F.lit(1)).alias("attempts"),
        *[F.count_if(F.col("status") == status).alias(status) for status in ("ok", "failed", "timeout")],
        F.count_if(F.col("status").isNull()).alias("unfinished"),
        F.avg(F.when(timed, seconds)).alias("mean_seconds"))


def chosen_pages(pages: DataFrame, kind: str, work: DataFrame | None = None) -> DataFrame:
    """Full page rows of each parcel's first hit of ``kind`` (optionally only listed parcels)."""
    first = P.first_hit_per_parcel(pages.where(F.col("kind") == kind))
    if work is not None:
        first = first.join(work.select("parcel_id"), "parcel_id", "left_semi")
    return spread(pages).join(first.select("page_id"), "page_id", "left_semi")


def staging_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged site rows (first-hit pages) of parcels whose municipality is not yet filled."""
    t = Tables(spark, data_dir)
    parts = LD.write(P.parse_pages(chosen_pages(t.captured_pages, "site")), f"{run_dir(spark, 'prune')}/page_parts")
    staged = P.site_columns(P.site_block_fields(parts))
    filled = t.stored_parcels.where(F.col("municipality").isNotNull()).select("parcel_id")
    return staged.join(filled, "parcel_id", "left_anti").select("page_id", "parcel_id", *P.SITE_STORED)


# --- residential load -------------------------------------------------------------------

def load_residential(spark: SparkSession, pages: DataFrame, stored_parcels: DataFrame,
                     stored_residential: DataFrame, out_dir: str) -> DataFrame:
    """Typed building rows for work-list parcels with a readable first-hit page.

    Writes ``stg_residential`` (text values), ``parcel_residential`` (rows
    added) and ``rejects`` (one per value failing its type).  A page without
    headings adds nothing; a page without a Card label adds a key-only row.
    Each page is handled on its own, so one bad page never stops the rest.
    """
    work = residential_work_list(stored_parcels, stored_residential)
    parts = LD.write(P.parse_pages(chosen_pages(pages, "residential", work)), f"{out_dir}/page_parts")
    columns = LD.write(P.residential_columns(parts), f"{out_dir}/stg_residential")
    placeholder = P.residential_placeholder(parts).select("page_id", "placeholder")
    typed = P.residential_types(columns).drop("parcel_id", "bad_numbers")
    rows = (
        P.heading_pages(parts)
        .join(placeholder, "page_id")
        .join(columns.drop("parcel_id", "acres", *RESIDENTIAL_COUNTS), "page_id", "left")
        .join(typed, "page_id", "left")
        .join(work.select("parcel_id", "id"), "parcel_id")
    )
    attrs = [
        F.when(~F.col("placeholder"), F.col(c)).cast(t).alias(c) for _, c, t in RESIDENTIAL_ATTRIBUTES
    ]
    added = LD.write(rows.select(F.col("id").cast("bigint"), *attrs), f"{out_dir}/parcel_residential")
    LD.write(
        P.bad_numbers(columns).join(placeholder.where(~F.col("placeholder")), "page_id", "left_semi").select(
            F.col("page_id").cast("string").alias("batch_id"), F.lit("captured_pages").alias("source"), "parcel_id",
            F.lit("bad_number").alias("reason"), F.to_json(F.struct("column", "value")).alias("raw"),
        ),
        f"{out_dir}/rejects",
    )
    return stored_residential.select(*PARCEL_RESIDENTIAL.fieldNames()).unionByName(added)


def residential_details_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building rows after loading the captured residential pages of work-list parcels."""
    t = Tables(spark, data_dir)
    return load_residential(spark, t.captured_pages, t.stored_parcels, t.stored_residential, run_dir(spark, "residential"))


# --- owner history and site load -----------------------------------------------------

def history_rows(parts: DataFrame) -> DataFrame:
    """Owner history of parsed site pages as captured sales rows (one batch per page)."""
    good, _ = P.owner_history_rows(parts)
    return good.select(
        F.col("page_id").cast("string").alias("batch_id"),
        "page_id",
        "row_no",
        "parcel_id",
        F.lit(None).cast("string").alias("tax_map_id"),
        F.col("owner").alias("owner_name"),
        F.lit(None).cast("string").alias("property_address"),
        F.col("sale_date").alias("sales_date"),
        F.col("sale_price").alias("sales_amount"),
        F.lit(None).cast("string").alias("land_use_description"),
    )


def load_history(spark: SparkSession, parts: DataFrame, stored_parcels: DataFrame, stored_sales: DataFrame,
                 out_dir: str, load_ts=DEFAULT_LOAD_TS, keep_dir: str | None = None) -> LD.SalesLoad:
    """Add owner history of parsed site pages to the fact under the sales rules."""
    rows = LD.write(history_rows(parts).join(stored_parcels.select("parcel_id"), "parcel_id", "left_semi"), f"{out_dir}/history_rows")
    LD.write(rows.select("parcel_id", F.col("owner_name").alias("owner"), F.col("sales_date").alias("sale_date"),
                         F.col("sales_amount").alias("sale_price")), f"{out_dir}/stg_sale_history")
    return LD.load_sales(spark, rows, stored_parcels, stored_sales, load_ts, f"{out_dir}/history",
                         batch_seq="page_id", source="owner_history", create_parcels=False, key_cols=("parcel_id",), keep_dir=keep_dir)


def sales_history_load(spark: SparkSession, data_dir: str, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Sales added to the fact from the owner history of each parcel's first-hit site page."""
    t = Tables(spark, data_dir)
    out = run_dir(spark, "history")
    parts = LD.write(P.parse_pages(chosen_pages(t.captured_pages, "site")), f"{out}/page_parts")
    return load_history(spark, parts, t.stored_parcels, t.stored_sales, out, load_ts).new_sales


def enrich_parcels(stored_parcels: DataFrame, site: DataFrame, load_ts) -> DataFrame:
    """Stored dimension with staged site values applied where they are not null."""
    staged = site.select("parcel_id", *[F.col(c).alias(f"_n_{c}") for c in SITE_ENRICHED], F.lit(True).alias("_hit"))
    joined = stored_parcels.join(staged, "parcel_id", "left")
    new_vals = {c: F.when(F.col("_hit") & F.col(f"_n_{c}").isNotNull(), F.col(f"_n_{c}")).otherwise(F.col(c)) for c in SITE_ENRICHED}
    changed = F.lit(False)
    for c in SITE_ENRICHED:
        changed = changed | ~new_vals[c].eqNullSafe(F.col(c))
    ts = LD.utc_timestamp(load_ts)
    out = joined.withColumns({**new_vals, "last_modified_date": F.when(changed, ts).otherwise(F.col("last_modified_date"))})
    return out.select(*stored_parcels.columns)


def load_site(pages: DataFrame, stored_parcels: DataFrame, stored_sales: DataFrame, load_ts, out_dir: str,
              keep_dir: str | None = None) -> tuple[DataFrame, LD.SalesLoad]:
    """Enrich work-list parcels from their first-hit site pages; returns the dimension and the owner-history load.

    Stages the site fields and owner history, loads the history into the fact,
    and keeps only staged site rows whose parcel is still unfilled.
    """
    parts = LD.write(P.parse_pages(chosen_pages(pages, "site", site_work_list(stored_parcels))), f"{out_dir}/page_parts")
    site = LD.write(P.site_columns(P.site_block_fields(parts)), f"{out_dir}/site_rows")
    history = load_history(pages.sparkSession, parts, stored_parcels, stored_sales, out_dir, load_ts, keep_dir)
    dim = LD.write(enrich_parcels(stored_parcels, site, load_ts), f"{out_dir}/dim_parcel")
    filled = dim.where(F.col("municipality").isNotNull()).select("parcel_id")
    LD.write(site.join(filled, "parcel_id", "left_anti"), f"{out_dir}/stg_site")
    return dim, history


def site_details_load(spark: SparkSession, data_dir: str, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """The dimension after enriching work-list parcels from their first-hit site pages."""
    t = Tables(spark, data_dir)
    return load_site(t.captured_pages, t.stored_parcels, t.stored_sales, load_ts, run_dir(spark, "site"))[0]
