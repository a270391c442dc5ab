"""Reports over the stored warehouse and the captured extracts."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..operators.loads import write
from ..operators.sequences import previous_row
from ..operators.skew import join_dimension
from ..schemas import RESIDENTIAL_COLUMNS
from ..session import run_dir
from ..sources.tables import Tables

INDEX_BASE_YEAR = 2000
# Characters of a parcel id that tell where the parcel lies.
PLACE_PREFIX = 2


# --- stored warehouse -------------------------------------------------------------

def municipality_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per municipality and year: sales, priced sales, their total and mean."""
    t = Tables(spark, data_dir)
    dated = t.stored_sales.where(F.col("sales_date").isNotNull())
    # Aggregate per parcel and year before joining, so a parcel with many
    # sales sends one row per year through the join.
    per_parcel = dated.groupBy("id", F.year("sales_date").alias("year")).agg(
        F.count(F.lit(1)).alias("sales"), F.count("sales_amount").alias("priced"), F.sum("sales_amount").alias("total")
    )
    joined = per_parcel.join(t.stored_parcels.select("id", "municipality"), "id")
    out = joined.groupBy("municipality", "year").agg(
        F.sum("sales").alias("sales"), F.sum("priced").alias("priced"), F.sum("total").alias("total_amount")
    )
    return out.select(
        "municipality", F.col("year").cast("int"), F.col("sales").cast("bigint"), F.col("priced").cast("bigint"),
        F.col("total_amount").cast("decimal(29,2)"),
        F.when(F.col("priced") > 0, F.col("total_amount").cast("double") / F.col("priced")).alias("mean_amount"),
    )


def latest_sale_per_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored parcel with its most recent dated sale and its count of sales."""
    t = Tables(spark, data_dir)
    per_id = t.stored_sales.groupBy("id").agg(
        F.max("sales_date").alias("last_date"),
        F.max_by(F.struct("sales_amount", "owner_name"), "sales_date").alias("_last"),
        F.count(F.lit(1)).alias("sales"),
    )
    joined = t.stored_parcels.select("parcel_id", "id").join(per_id, "id", "left")
    return joined.select(
        "parcel_id", "id", "last_date",
        F.col("_last.sales_amount").alias("last_amount"), F.col("_last.owner_name").alias("last_owner"),
        F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
    )


def _priced_pairs(stored_sales: DataFrame) -> DataFrame:
    priced = stored_sales.where(F.col("sales_date").isNotNull() & (F.col("sales_amount") > 0))
    seq = previous_row(priced.select("id", "sales_date", "sales_amount"), "id", "sales_date", F.trunc("sales_date", "month"), ["sales_amount"])
    return seq.where(F.col("prev_sales_date").isNotNull()).select(
        "id", "sales_date", "sales_amount",
        F.col("prev_sales_date").alias("prev_date"), F.col("prev_sales_amount").alias("prev_amount"),
        F.datediff("sales_date", "prev_sales_date").cast("int").alias("days"),
        (F.col("sales_amount").cast("double") / F.col("prev_sales_amount").cast("double")).alias("ratio"),
    )


def repeat_sales_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive priced sales of each parcel, with days between and price ratio."""
    return _priced_pairs(Tables(spark, data_dir).stored_sales)


def quick_resales(spark: SparkSession, data_dir: str, window_days: int = 365) -> DataFrame:
    """Sales that follow the parcel's previous dated sale within ``window_days``."""
    t = Tables(spark, data_dir)
    dated = t.stored_sales.where(F.col("sales_date").isNotNull()).select("id", "sales_date")
    seq = previous_row(dated, "id", "sales_date", F.trunc("sales_date", "month"), [])
    quick = seq.where(F.col("prev_sales_date").isNotNull()).withColumn(
        "days", F.datediff("sales_date", "prev_sales_date").cast("int")
    ).where(F.col("days") <= window_days)
    return join_dimension(quick, t.stored_parcels.select("id", "parcel_id"), "id", "left").select(
        "id", "parcel_id", F.col("prev_sales_date").alias("prev_date"), "sales_date", "days"
    )


def owner_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners ranked by parcels held, each parcel held by its latest buyer."""
    sales = Tables(spark, data_dir).stored_sales.where(F.col("sales_date").isNotNull())
    holders = sales.groupBy("id").agg(
        F.max_by("owner_name", "sales_date").alias("owner_name"), F.max("sales_date").alias("bought")
    )
    keyed = holders.withColumn("owner_key", C.owner_key("owner_name")).where(F.col("owner_key").isNotNull())
    return keyed.groupBy("owner_key").agg(
        F.count(F.lit(1)).alias("parcels"), F.max("bought").alias("last_purchase")
    ).orderBy(F.col("parcels").desc(), "owner_key")


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per municipality: exact count and approximate median and 90th percentile price."""
    t = Tables(spark, data_dir)
    priced = t.stored_sales.where(F.col("sales_amount") > 0).select("id", "sales_amount")
    joined = join_dimension(priced, t.stored_parcels.select("id", "municipality"), "id")
    out = joined.groupBy("municipality").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("sales_amount", [0.5, 0.9], accuracy).alias("q"),
    )
    return out.select(
        "municipality", F.col("n").cast("bigint"),
        F.col("q")[0].cast("decimal(19,2)").alias("median"), F.col("q")[1].cast("decimal(19,2)").alias("p90"),
    )


def detail_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per municipality: stored parcels, and how many have site and building details."""
    t = Tables(spark, data_dir)
    res = t.stored_residential.select("id", F.lit(True).alias("_res"), F.col("card").isNotNull().alias("_card"))
    joined = t.stored_parcels.select("id", "municipality").join(res, "id", "left")
    return joined.groupBy("municipality").agg(
        F.count(F.lit(1)).alias("parcels"),
        F.count_if(F.col("municipality").isNotNull()).alias("with_site"),
        F.count_if(F.coalesce("_res", F.lit(False))).alias("with_residential"),
        F.count_if(F.coalesce("_card", F.lit(False))).alias("with_card"),
    )


def residential_attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill rate and distinct values of every stored building attribute."""
    res = Tables(spark, data_dir).stored_residential
    total = res.count()
    cells = res.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in RESIDENTIAL_COLUMNS
    ])).alias("e")).select("e.attribute", "e.value").where(F.col("value").isNotNull())
    per_value = cells.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    per_attr = per_value.groupBy("attribute").agg(F.sum("n").alias("filled"), F.count(F.lit(1)).alias("distinct_values"))
    names = res.sparkSession.createDataFrame([(c,) for c in RESIDENTIAL_COLUMNS], "attribute string")
    return names.join(per_attr, "attribute", "left").select(
        "attribute", F.lit(total).cast("bigint").alias("rows"),
        F.coalesce("filled", F.lit(0)).cast("bigint").alias("filled"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
    )


# --- captured extracts ------------------------------------------------------------

def _ok_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    extracts = Tables(spark, data_dir).sale_extracts
    return extracts.withColumn("sale_date", C.sale_date("sales_date")).where(F.col("sale_date").isNotNull())


def approx_distinct_parcels_monthly(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per month of sale: approximate distinct parcels (HyperLogLog++) and exact rows."""
    rows = _ok_dated(spark, data_dir)
    return rows.groupBy(F.trunc("sale_date", "month").alias("month")).agg(
        F.approx_count_distinct("parcel_id", rsd).cast("bigint").alias("parcels"), F.count(F.lit(1)).alias("rows")
    )


def land_use_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured sales per land-use type and sale year: rows and distinct parcels."""
    rows = _ok_dated(spark, data_dir)
    return rows.groupBy(
        C.land_use_type("land_use_description").alias("land_use_type"), F.year("sale_date").cast("int").alias("year")
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("parcel_id").alias("parcels"))


def frequent_owners(spark: SparkSession, data_dir: str, share: float = 0.002) -> DataFrame:
    """Owner keys holding at least ``share`` of the captured rows with an owner.

    Counts are combined map-side per raw name, keyed once per distinct name
    and summed per key, so the counts are exact.  They are written once and read
    for the total and the result, so the captured rows are scanned once.
    """
    extracts = Tables(spark, data_dir).sale_extracts
    per_name = extracts.where(~C.is_blank("owner_name")).groupBy("owner_name").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_name.withColumn("owner_key", C.owner_key("owner_name")).where(F.col("owner_key").isNotNull()).groupBy(
        "owner_key").agg(F.sum("n").alias("rows"))
    per_key = write(per_key, f"{run_dir(spark, 'frequent-owners')}/counts")
    total = per_key.agg(F.sum("rows")).first()[0] or 0
    scale = 10**6
    # Rounded up here, where integers have no limit: a product of columns would overflow on large tables.
    least = -(-int(round(share * scale)) * total // scale)
    return per_key.where(F.col("rows") >= least).select("owner_key", F.col("rows").cast("bigint"))


# --- price index ------------------------------------------------------------------

def repeat_sales_index(spark: SparkSession, data_dir: str, base_year: int = INDEX_BASE_YEAR) -> DataFrame:
    """Yearly price index fitted by least squares on repeat-sale pairs, base year = 100.

    Pairs are reduced in Spark to one row per (earlier year, later year) with
    the pair count and the sum of log price ratios; the normal equations over
    the years (a matrix of years x years) are then solved on the driver.
    """
    pairs = _priced_pairs(Tables(spark, data_dir).stored_sales).select(
        F.year("prev_date").alias("y1"), F.year("sales_date").alias("y2"), F.ln("ratio").alias("lr")
    ).where((F.col("y1") != F.col("y2")) & (F.col("y1") >= base_year) & (F.col("y2") >= base_year))
    cells = pairs.groupBy("y1", "y2").agg(F.count(F.lit(1)).alias("n"), F.sum("lr").alias("s")).collect()
    years = sorted({r["y1"] for r in cells} | {r["y2"] for r in cells})
    index, counts = _solve_index(cells, years, base_year)
    rows = [(y, index.get(y), counts[y]) for y in years]
    return spark.createDataFrame(rows, "year int, index double, pairs bigint")


def _solve_index(cells, years, base_year):
    counts = {y: 0 for y in years}
    adj = {y: set() for y in years}
    for r in cells:
        counts[r["y1"]] += r["n"]
        counts[r["y2"]] += r["n"]
        adj[r["y1"]].add(r["y2"])
        adj[r["y2"]].add(r["y1"])
    if base_year not in adj:
        return {}, counts
    seen, todo = {base_year}, [base_year]
    while todo:
        for nb in adj[todo.pop()]:
            if nb not in seen:
                seen.add(nb)
                todo.append(nb)
    free = sorted(seen - {base_year})
    pos = {y: i for i, y in enumerate(free)}
    a = np.zeros((len(free), len(free)))
    b = np.zeros(len(free))
    for r in cells:
        if r["y1"] not in seen:
            continue
        # residual: lr - b[y2] + b[y1]; x = e[y2] - e[y1]
        terms = [(r["y2"], 1.0), (r["y1"], -1.0)]
        for yi, si in terms:
            if yi == base_year:
                continue
            b[pos[yi]] += si * r["s"]
            for yj, sj in terms:
                if yj != base_year:
                    a[pos[yi], pos[yj]] += si * sj * r["n"]
    sol = np.linalg.lstsq(a, b, rcond=None)[0] if free else np.zeros(0)
    index = {base_year: 100.0}
    for y in free:
        index[y] = 100.0 * math.exp(sol[pos[y]])
    return index, counts


# --- valuation ---------------------------------------------------------------------

COMPARABLES = 5


def comparable_sales(spark: SparkSession, data_dir: str, as_of: str = "2026-12-31", window_days: int = 365) -> DataFrame:
    """For every parcel with a floor area, the recent sales of its municipality closest in area.

    Parcels of one area share their candidates, and only the nearest areas on
    either side can hold them.  So areas are put in order, not parcels, and a
    municipality's parcels are never paired with each other.
    """
    t = Tables(spark, data_dir)
    digits = C.ws_trim(F.replace("base_area", F.lit(","), F.lit("")))
    areas = t.stored_residential.select("id", F.when(digits.rlike("^[0-9]{1,9}$"), digits.cast("bigint")).alias("area")).where(F.col("area").isNotNull())
    subjects = t.stored_parcels.where(~C.is_blank("municipality")).select("id", "municipality").join(areas, "id")
    recent = t.stored_sales.where((F.col("sales_amount") > 0) & F.col("sales_date").between(
        F.date_sub(F.lit(as_of).cast("date"), window_days), F.lit(as_of).cast("date")))
    last = recent.groupBy("id").agg(F.max(F.struct("sales_date", (-F.col("sales_amount")).alias("less"))).alias("s"))
    last = last.select("id", "s.sales_date", (-F.col("s.less")).cast("decimal(19,2)").alias("sales_amount"))

    # One more than asked for, as a parcel may find itself among its own candidates.
    wanted, place = COMPARABLES + 1, ["municipality", "area"]
    latest = Window.partitionBy(*place).orderBy(F.desc("sales_date"), "id")
    sold = subjects.join(last, "id").withColumn("_nth", F.row_number().over(latest)).where(F.col("_nth") <= wanted)
    sold = sold.groupBy(*place).agg(F.collect_list(F.struct("id", "sales_date", "sales_amount")).alias("sold"))
    in_order = Window.partitionBy("municipality").orderBy("area")
    ranked = subjects.select(*place).distinct().join(sold, place, "left").withColumn("_at", F.count("sold").over(in_order))
    near = ranked.select(*place, F.explode(F.sequence(F.col("_at") - wanted + 1, F.col("_at") + wanted)).alias("_at"))
    found = near.join(ranked.where(F.col("sold").isNotNull()).select("municipality", "_at", F.col("area").alias("other"), "sold"), ["municipality", "_at"])
    by_distance = F.struct(F.abs(F.col("other") - F.col("area")).alias("far"), (-F.unix_date("c.sales_date")).alias("age"), "c.id",
                           "c.sales_date", "c.sales_amount", (F.col("other") - F.col("area")).alias("area_diff"))
    lists = found.withColumn("c", F.explode("sold")).groupBy(*place).agg(F.slice(F.array_sort(F.collect_list(by_distance)), 1, wanted).alias("near"))
    others = F.slice(F.filter("near", lambda c: c["id"] != F.col("id")), 1, COMPARABLES)
    return join_dimension(subjects, lists, place).select("id", F.posexplode(others).alias("rank", "c")).select(
        "id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("c.id").alias("comparable_id"), "c.sales_date", "c.sales_amount", "c.area_diff")


def estimate_municipality(known: DataFrame, parcels: DataFrame) -> DataFrame:
    """Add ``municipality``, estimated from parcels whose municipality is known.

    It is the most frequent one among known parcels whose id starts with the same
    two characters, or among all of them if there are none; ties go to the first
    in code point order.  It is null only if no parcel is known.
    """
    prefix = F.substring("parcel_id", 1, PLACE_PREFIX)
    votes = known.groupBy(prefix.alias("prefix"), "municipality").agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct(-F.col("n"), "municipality"))["municipality"]
    overall = votes.groupBy("municipality").agg(F.sum("n").alias("n")).agg(first.alias("municipality")).first()["municipality"]
    local = votes.groupBy("prefix").agg(first.alias("_local"))
    return parcels.join(local, prefix == F.col("prefix"), "left").withColumn(
        "municipality", F.coalesce("_local", F.lit(overall).cast("string"))).drop("prefix", "_local")


def municipality_estimate(spark: SparkSession, data_dir: str, held_out_share: int = 5) -> DataFrame:
    """Estimated municipality of parcels without one, and of every fifth known parcel to measure the estimate."""
    parcels = Tables(spark, data_dir).stored_parcels.select("id", "parcel_id", "municipality")
    is_known, held_out = ~C.is_blank("municipality"), F.col("id") % held_out_share == 0
    wanted = parcels.where(~is_known | held_out).select("id", "parcel_id", F.when(is_known, F.col("municipality")).alias("actual"))
    return estimate_municipality(parcels.where(is_known & ~held_out), wanted).select("id", "parcel_id", "municipality", "actual")
