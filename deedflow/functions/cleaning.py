"""Cleaning rules for captured sales text, as JVM-side column expressions.

Every rule here is a plain ``pyspark.sql.functions`` expression, so it stays
inside whole-stage code generation.  The only Python helper is the Unicode
NFKC step of the owner key, which Spark has no built-in for.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARCEL_KEY_LENGTH = 11
TAX_MAP_LENGTH = 14

_TRIM = r"(?U)^\s+|\s+$"
_MDY = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_ISO = r"^\d{4}-\d{2}-\d{2}$"
# Money text: optional sign, optional dollar sign, digits plain or grouped in
# threes by commas, optional one or two decimals.
_MONEY = r"^[+-]?\$?(\d+|\d{1,3}(,\d{3})+)(\.\d{1,2})?$"
MONEY_LIMIT = 10**17


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ws_trim(c) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_col(c), _TRIM, "")


def is_blank(c) -> Column:
    """True for null, empty or white-space-only text."""
    c = _col(c)
    return c.isNull() | ~c.rlike(r"(?U)\S")


def parcel_key(c) -> Column:
    """The warehouse's parcel key: the first 11 characters, untrimmed."""
    return F.substring(_col(c), 1, PARCEL_KEY_LENGTH)


def tax_map_cut(c) -> Column:
    """The stored tax map id: the first 14 characters."""
    return F.substring(_col(c), 1, TAX_MAP_LENGTH)


def land_use_type(c) -> Column:
    """First character of the text before the first dash ('' if none)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.substring(F.split_part(c, F.lit("-"), F.lit(1)), 1, 1))


def land_use_subtype(c) -> Column:
    """Text between the first and second dash, untrimmed; '' without a dash."""
    c = _col(c)
    return F.when(c.isNotNull(), F.split_part(c, F.lit("-"), F.lit(2)))


def sale_date(c) -> Column:
    """Parsed date of M/d/yyyy or yyyy-MM-dd text naming a real day, else null."""
    t = ws_trim(c)
    iso = (
        F.when(
            t.rlike(_MDY),
            F.concat_ws(
                "-",
                F.regexp_extract(t, _MDY, 3),
                F.lpad(F.regexp_extract(t, _MDY, 1), 2, "0"),
                F.lpad(F.regexp_extract(t, _MDY, 2), 2, "0"),
            ),
        ).when(t.rlike(_ISO), t)
    )
    return F.try_to_date(iso, "yyyy-MM-dd")


def sale_date_status(c) -> Column:
    """'missing' for null or blank text, 'ok' for a readable date, else 'bad'."""
    return F.when(is_blank(c), F.lit("missing")).when(sale_date(c).isNotNull(), F.lit("ok")).otherwise(F.lit("bad"))


def display_date(date_col) -> Column:
    """The site's month/day/year form, zero padded."""
    return F.date_format(_col(date_col), "MM/dd/yyyy")


def money_value(c) -> Column:
    """Money text as decimal(38,2), else null; no status rules applied."""
    t = ws_trim(c)
    number = F.regexp_replace(t, r"[$,+]", "").try_cast("decimal(38,2)")
    return F.when(t.rlike(_MONEY), number)


def amount_status(c) -> Column:
    """quarantine / missing / one_to_null / ok / bad for raw amount text."""
    c = _col(c)
    value = money_value(c)
    return (
        F.when(c.contains("..."), F.lit("quarantine"))
        .when(is_blank(c), F.lit("missing"))
        .when(value.isNull() | (F.abs(value) >= F.lit(MONEY_LIMIT)), F.lit("bad"))
        .when(value == F.lit(1), F.lit("one_to_null"))
        .otherwise(F.lit("ok"))
    )


def amount_value(c) -> Column:
    """Money value of amount text whose status is 'ok', else null."""
    value = money_value(c)
    ok = (
        ~_col(c).contains("...")
        & value.isNotNull()
        & (F.abs(value) < F.lit(MONEY_LIMIT))
        & (value != F.lit(1))
    )
    return F.when(ok, value.cast("decimal(19,2)"))


def street_of(c) -> Column:
    """Address without leading white space, house number and the space after it."""
    return F.regexp_replace(_col(c), r"(?U)^\s*\d*\s*", "")


def street_letter(c) -> Column:
    """Lower-cased first character of the street (used to slice searches)."""
    return F.lower(F.substring(street_of(c), 1, 1))


def _owner_key_text(name):
    if name is None:
        return None
    if not name.isascii():
        name = unicodedata.normalize("NFKC", name)
    key = " ".join(name.upper().split())
    return key or None


@F.pandas_udf(T.StringType())
def _owner_key_udf(names: pd.Series) -> pd.Series:
    return names.map(_owner_key_text, na_action="ignore")


def owner_key(c) -> Column:
    """Owner key: NFKC form, upper case, trimmed, white space runs as one space.

    Null or blank names give null.  Apply it to distinct names where possible:
    it is the one cleaning rule evaluated in Python (Arrow-batched).
    """
    return _owner_key_udf(_col(c))


def _fold_text(name):
    if name is None or name.isascii():
        return name
    decomposed = unicodedata.normalize("NFKD", name)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def _fold_udf(names: pd.Series) -> pd.Series:
    return names.map(_fold_text, na_action="ignore")


def fold_accents(c) -> Column:
    """Text with accents removed (compatibility decomposition, marks dropped)."""
    return _fold_udf(_col(c))
