"""Street search over captured sales, and year-by-letter backfills.

The site's street search returns sales on streets starting with a prefix in a
date range.  A backfill walks years newest first and street letters a to z;
as one job, the slice order becomes the load order (``batch_seq``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..operators import loads as LD
from ..session import run_dir, spread
from ..sources.tables import Tables
from .sales import DEFAULT_LOAD_TS

LETTERS = "abcdefghijklmnopqrstuvwxyz"
DEFAULT_SPAN_DAYS = 365


def search(extracts: DataFrame, prefix: str, start_date, end_date) -> DataFrame:
    """Rows whose street starts with ``prefix`` (any case) and whose date is in range."""
    street = F.lower(C.street_of("property_address"))
    date = C.sale_date("sales_date")
    return extracts.where(
        F.col("property_address").isNotNull()
        & street.startswith(prefix.lower())
        & date.between(F.lit(start_date).cast("date"), F.lit(end_date).cast("date"))
    ).select("batch_id", "row_no", "parcel_id", "property_address", date.alias("sale_date"))


def sales_search(spark: SparkSession, data_dir: str, prefix: str = "m",
                 start_date: str = "1900-01-01", end_date: str = "2099-12-31") -> DataFrame:
    """Captured sales on streets starting with ``prefix`` within a date range, bounds included."""
    return search(Tables(spark, data_dir).sale_extracts, prefix, start_date, end_date)


def trailing_year_sales(spark: SparkSession, data_dir: str, as_of: str = "2026-12-31", prefix: str = "",
                        start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """The street search over the 365 days up to ``as_of``; each bound defaults on its own."""
    day = dt.date.fromisoformat(as_of)
    start = start_date or (day - dt.timedelta(days=DEFAULT_SPAN_DAYS)).isoformat()
    end = end_date or day.isoformat()
    return search(Tables(spark, data_dir).sale_extracts, prefix, start, end)


def _year_range(extracts: DataFrame, year_start, year_end) -> tuple[int, int]:
    if year_start is None or year_end is None:
        row = spread(extracts).select(F.year(C.sale_date("sales_date")).alias("y")).agg(F.min("y"), F.max("y")).first()
        year_start = row[0] if year_start is None else year_start
        year_end = row[1] if year_end is None else year_end
    if isinstance(year_start, bool) or isinstance(year_end, bool) or not isinstance(year_start, int) or not isinstance(year_end, int):
        raise TypeError("years must be integers")
    if year_start > year_end:
        raise ValueError(f"year_start {year_start} is after year_end {year_end}")
    return year_start, year_end


def slice_rows(extracts: DataFrame, year_start: int, year_end: int) -> DataFrame:
    """Extract rows with their backfill slice: year desc, then letter a to z."""
    year = F.year(C.sale_date("sales_date"))
    letter = C.street_letter("property_address")
    slice_no = (F.lit(year_end) - year) * 26 + (F.ascii(letter) - F.lit(ord("a"))) + 1
    return spread(extracts).withColumns({"_year": year, "_letter": letter}).where(
        F.col("_year").between(year_start, year_end) & F.col("_letter").rlike("^[a-z]$")
    ).withColumn("slice_no", slice_no.cast("int"))


def backfill_slices(spark: SparkSession, data_dir: str, year_start: int | None = None, year_end: int | None = None) -> DataFrame:
    """Year-and-letter slices of a backfill in load order, with each slice's captured sales."""
    extracts = Tables(spark, data_dir).sale_extracts
    year_start, year_end = _year_range(extracts, year_start, year_end)
    n = (year_end - year_start + 1) * 26
    slices = spark.range(1, n + 1).select(
        F.col("id").cast("int").alias("slice_no"),
        (F.lit(year_end) - F.floor((F.col("id") - 1) / 26)).cast("int").alias("year"),
        F.substring(F.lit(LETTERS), ((F.col("id") - 1) % 26 + 1).cast("int"), 1).alias("letter"),
    ).withColumns({
        "start_date": F.make_date("year", F.lit(1), F.lit(1)),
        "end_date": F.make_date("year", F.lit(12), F.lit(31)),
    })
    counts = slice_rows(extracts, year_start, year_end).groupBy("slice_no").agg(F.count(F.lit(1)).alias("sales"))
    return slices.join(counts, "slice_no", "left").select(
        "slice_no", "year", "letter", "start_date", "end_date", F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales")
    )


def year_backfill_load(spark: SparkSession, data_dir: str, year_start: int | None = None, year_end: int | None = None,
                       load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """The dimension after backfilling a year range in one job; newer slices win parcel attributes."""
    t = Tables(spark, data_dir)
    year_start, year_end = _year_range(t.sale_extracts, year_start, year_end)
    out = run_dir(spark, "backfill")
    rows = LD.write(slice_rows(t.sale_extracts, year_start, year_end).drop("_year", "_letter"), f"{out}/sliced_rows")
    load = LD.load_sales(spark, rows, t.stored_parcels, t.stored_sales, load_ts, out, batch_seq="slice_no")
    return load.dim
