"""Scalar cleaning rules on hand-written values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from deedflow.functions import cleaning as C


def _one(spark, values, *exprs):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [tuple(r) for r in df.select("v", *exprs).collect()]


def test_parcel_key_cuts_to_eleven_characters(spark):
    rows = _one(spark, ["123456789012", "12345678901", " 1234567890", "αβγδεζηθικλμ", None], C.parcel_key("v"))
    assert [r[1] for r in rows] == ["12345678901", "12345678901", " 1234567890", "αβγδεζηθικλ", None]


def test_land_use_split(spark):
    rows = _one(spark, ["R - Two-Family", "Exempt", None, " R-Single Family", "-x", ""],
                C.land_use_type("v"), C.land_use_subtype("v"))
    assert rows == [
        ("R - Two-Family", "R", " Two"),
        ("Exempt", "E", ""),
        (None, None, None),
        (" R-Single Family", " ", "Single Family"),
        ("-x", "", "x"),
        ("", "", ""),
    ]


def test_amounts(spark):
    values = ["250000", "0", "1", "$1,200", "1,250,...", None, "N/A", "1.00", "-1", "+1", " $250,000.5 ",
              "12,34", "1234,567", " ", "123456789012345678", "-$5", "$-5"]
    rows = _one(spark, values, C.amount_status("v"), C.amount_value("v"))
    got = {v: (s, a) for v, s, a in rows}
    assert got["250000"] == ("ok", Decimal("250000.00"))
    assert got["0"] == ("ok", Decimal("0.00"))
    assert got["1"] == ("one_to_null", None)
    assert got["$1,200"] == ("ok", Decimal("1200.00"))
    assert got["1,250,..."] == ("quarantine", None)
    assert got[None] == ("missing", None)
    assert got["N/A"] == ("bad", None)
    assert got["1.00"] == ("one_to_null", None)
    assert got["+1"] == ("one_to_null", None)
    assert got["-1"] == ("ok", Decimal("-1.00"))
    assert got[" $250,000.5 "] == ("ok", Decimal("250000.50"))
    assert got["12,34"][0] == "bad"
    assert got["1234,567"][0] == "bad"
    assert got[" "] == ("missing", None)
    assert got["123456789012345678"] == ("bad", None)
    assert got["-$5"] == ("ok", Decimal("-5.00"))
    assert got["$-5"][0] == "bad"


def test_dates(spark):
    values = ["2/3/2020", "2020-02-03", "2/30/2020", "13/1/2020", "02/03/20", "", None, " 12/31/1999 ", "2020-2-3", "02/04/2011"]
    rows = _one(spark, values, C.sale_date_status("v"), C.sale_date("v"), C.display_date(C.sale_date("v")))
    got = {v: (s, d, disp) for v, s, d, disp in rows}
    assert got["2/3/2020"] == ("ok", dt.date(2020, 2, 3), "02/03/2020")
    assert got["2020-02-03"] == ("ok", dt.date(2020, 2, 3), "02/03/2020")
    assert got["2/30/2020"] == ("bad", None, None)
    assert got["13/1/2020"] == ("bad", None, None)
    assert got["02/03/20"] == ("bad", None, None)
    assert got[""][0] == "missing"
    assert got[None][0] == "missing"
    assert got[" 12/31/1999 "] == ("ok", dt.date(1999, 12, 31), "12/31/1999")
    assert got["2020-2-3"][0] == "bad"
    assert got["02/04/2011"][1] == dt.date(2011, 2, 4)


def test_owner_key_folds_case_space_and_width(spark):
    # Names made up for the test.
    values = ["Smith  John ", "SMITH JOHN", "ｓｍｉｔｈ john", "  ", None]
    rows = _one(spark, values, C.owner_key("v"))
    assert [r[1] for r in rows] == ["SMITH JOHN", "SMITH JOHN", "SMITH JOHN", None, None]


def test_street_of_strips_number(spark):
    rows = _one(spark, ["12 MAIN ST", "  7  elm st", "MAIN", "12", None], C.street_of("v"))
    assert [r[1] for r in rows] == ["MAIN ST", "elm st", "MAIN", "", None]
    assert spark.range(1).select(C.street_letter(F.lit("12 Main St"))).first()[0] == "m"
