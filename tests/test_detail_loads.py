"""Residential and site detail loads against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from deedflow.operators import pages as P
from deedflow.plans import details
from deedflow.schemas import RESIDENTIAL_ATTRIBUTES
from deedflow.sources.tables import Tables

LOAD_TS = dt.datetime(2027, 1, 1)


def _int(v):
    t = v.strip() if v is not None else None
    if t and re.fullmatch(r"\d+", t) and int(t) < 2**31:
        return int(t)
    return None


def _acres(v):
    t = v.strip() if v is not None else None
    if t and re.fullmatch(r"\d+(\.\d*)?|\.\d+", t):
        return float(t)
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_residential_load_equals_brute_force(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    t = Tables(spark, data_dir)
    work = details.residential_work_list(t.stored_parcels, t.stored_residential)
    ids = {r.parcel_id: r.id for r in work.collect()}
    parts = P.parse_pages(details.chosen_pages(t.captured_pages, "residential", work))
    headed = {r.page_id: r.parcel_id for r in P.heading_pages(parts).collect()}
    pairs = {}
    for r in P.label_value_pairs(parts).collect():
        pairs.setdefault(r.page_id, {})[r.label] = r.value
    want = []
    for page_id, parcel_id in headed.items():
        labels = pairs.get(page_id, {})
        row = [ids[parcel_id]]
        for label, col, dtype in RESIDENTIAL_ATTRIBUTES:
            value = labels.get(label) if "Card" in labels else None
            if col == "acres":
                value = _acres(value)
            elif dtype.simpleString() == "int":
                value = _int(value)
            row.append(value)
        want.append(tuple(row))
    got = details.residential_details_load(spark, data_dir).join(work.select("id"), "id", "left_semi")
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_site_load_equals_brute_force(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    t = Tables(spark, data_dir)
    work = details.site_work_list(t.stored_parcels)
    fields = {r.parcel_id: r for r in P.site_block_fields(P.parse_pages(details.chosen_pages(t.captured_pages, "site", work))).collect()}
    want = []
    for p in t.stored_parcels.collect():
        row = p.asDict()
        page = fields.get(p.parcel_id) if p.municipality is None else None
        if page is not None:
            changed = False
            for col in details.SITE_ENRICHED:
                if page[col] is not None and page[col] != row[col]:
                    row[col] = page[col]
                    changed = True
            if changed:
                row["last_modified_date"] = LOAD_TS
        want.append(tuple(row.values()))
    got = [tuple(r) for r in details.site_details_load(spark, data_dir).collect()]

    def norm(rows):
        return sorted((tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in rows), key=str)

    assert norm(got) == norm(want)
