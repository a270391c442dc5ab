"""Staging of captured sales rows: derived columns and the row's outcome class.

Every captured row, whatever its source (extract rows, CSV files or result
pages), is staged with the same derived columns:

* ``pkey``/``tax_map_14``/``land_use_type``/``land_use_subtype``: the
  dimension's forms of the parcel fields;
* ``sale_date``/``date_status`` and ``amount``/``amount_status``: the
  cleaned sale fields;
* ``staged``: whether the row may create a parcel (non-blank keys and a
  date that is blank or readable);
* ``pre_outcome``: the first rule that stops it before key resolution
  (``missing_key``, ``bad_date``, ``quarantined``, ``missing_amount``,
  ``bad_amount``, ``no_parcel``), or ``candidate``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..schemas import EXTRACT_FIELDS
from ..session import spread

OUTCOMES = (
    "missing_key",
    "bad_date",
    "quarantined",
    "missing_amount",
    "bad_amount",
    "no_parcel",
    "duplicate",
    "loaded",
)


def stage_sales(rows: DataFrame, batch_seq: str = "batch_id", key_cols=("parcel_id", "tax_map_id")) -> DataFrame:
    """Add the derived columns to rows holding the seven extract fields.

    ``batch_seq`` names the column whose ascending order is the load order of
    batches (``batch_id`` for extracts, page id for result pages, slice
    number for a backfill); it is copied to ``batch_seq``.
    """
    key_missing = F.lit(False)
    for k in key_cols:
        key_missing = key_missing | C.is_blank(k)
    if batch_seq != "batch_seq":
        rows = rows.withColumn("batch_seq", F.col(batch_seq))
    # Parse each field once; the statuses below only read the parsed columns.
    parsed = spread(rows).select(
        "*",
        C.sale_date("sales_date").alias("sale_date"),
        C.is_blank("sales_date").alias("_date_blank"),
        C.money_value("sales_amount").alias("_money"),
        C.is_blank("sales_amount").alias("_amount_blank"),
        key_missing.alias("_key_missing"),
    )
    date_status = (
        F.when(F.col("_date_blank"), F.lit("missing")).when(F.col("sale_date").isNotNull(), F.lit("ok")).otherwise(F.lit("bad"))
    )
    money = F.col("_money")
    amount_status = (
        F.when(F.col("sales_amount").contains("..."), F.lit("quarantine"))
        .when(F.col("_amount_blank"), F.lit("missing"))
        .when(money.isNull() | (F.abs(money) >= F.lit(C.MONEY_LIMIT)), F.lit("bad"))
        .when(money == F.lit(1), F.lit("one_to_null"))
        .otherwise(F.lit("ok"))
    )
    statused = parsed.withColumns({"date_status": date_status, "amount_status": amount_status})
    pre = (
        F.when(F.col("_key_missing"), F.lit("missing_key"))
        .when(F.col("date_status") == "bad", F.lit("bad_date"))
        .when(F.col("amount_status") == "quarantine", F.lit("quarantined"))
        .when(F.col("amount_status") == "missing", F.lit("missing_amount"))
        .when(F.col("amount_status") == "bad", F.lit("bad_amount"))
        .when(F.char_length("parcel_id") > C.PARCEL_KEY_LENGTH, F.lit("no_parcel"))
        .otherwise(F.lit("candidate"))
    )
    return statused.select(
        *rows.columns,
        C.parcel_key("parcel_id").alias("pkey"),
        C.tax_map_cut("tax_map_id").alias("tax_map_14"),
        C.land_use_type("land_use_description").alias("land_use_type"),
        C.land_use_subtype("land_use_description").alias("land_use_subtype"),
        "sale_date",
        "date_status",
        F.when(F.col("amount_status") == "ok", money.cast("decimal(19,2)")).alias("amount"),
        "amount_status",
        (~F.col("_key_missing") & (F.col("date_status") != "bad")).alias("staged"),
        pre.alias("pre_outcome"),
    )


def raw_json() -> F.Column:
    """The seven captured fields as JSON text, for reject records."""
    return F.to_json(F.struct(*EXTRACT_FIELDS))
