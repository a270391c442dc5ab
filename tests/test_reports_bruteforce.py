"""Reports without a SQL statement, checked against plain-Python versions."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import pytest

from deedflow.operators import pages as P
from deedflow.plans import analytics, details
from deedflow.schemas import RESIDENTIAL_COLUMNS
from deedflow.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_root):
    return f"{data_root}/{request.param}"


def _key(name):
    if name is None:
        return None
    key = " ".join(unicodedata.normalize("NFKC", name).upper().split())
    return key or None


def test_owner_portfolios(spark, sf):
    latest = {}
    for r in Tables(spark, sf).stored_sales.where("sales_date is not null").collect():
        if r.id not in latest or r.sales_date > latest[r.id][0]:
            latest[r.id] = (r.sales_date, r.owner_name)
    want = {}
    for date, owner in latest.values():
        k = _key(owner)
        if k:
            n, last = want.get(k, (0, date))
            want[k] = (n + 1, max(last, date))
    got = {r.owner_key: (r.parcels, r.last_purchase) for r in analytics.owner_portfolios(spark, sf).collect()}
    assert got == want


def test_residential_attribute_profile(spark, sf):
    rows = Tables(spark, sf).stored_residential.collect()
    got = {r.attribute: (r.rows, r.filled, r.distinct_values) for r in analytics.residential_attribute_profile(spark, sf).collect()}
    assert set(got) == set(RESIDENTIAL_COLUMNS)
    for col in RESIDENTIAL_COLUMNS:
        values = [r[col] for r in rows if r[col] is not None]
        assert got[col] == (len(rows), len(values), len(set(values)))


def test_parcel_lookup(spark, sf):
    t = Tables(spark, sf)
    stored = {r.parcel_id: r.id for r in t.stored_parcels.collect()}
    ids = [r.parcel_id for r in t.stored_parcels.limit(5).collect()] + ["missing-id", "missing-id"]
    ids += [r.parcel_id for r in t.captured_pages.where("kind = 'site'").limit(3).collect()]
    want = [(r.parcel_id, r.kind, r.page_id, stored.get(r.parcel_id)) for r in t.captured_pages.collect()
            if r.kind in ("site", "residential") and r.parcel_id in ids]
    want += [(p, "parcel", None, stored[p]) for p in set(ids) if p in stored]
    got = [tuple(r) for r in details.parcel_lookup(spark, sf, ids).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_staging_prune(spark, sf):
    t = Tables(spark, sf)
    filled = {r.parcel_id for r in t.stored_parcels.where("municipality is not null").collect()}
    pages = details.chosen_pages(t.captured_pages, "site")
    staged = P.site_columns(P.site_block_fields(P.parse_pages(pages))).collect()
    want = sorted((r.page_id, r.parcel_id) for r in staged if r.parcel_id not in filled)
    got = sorted((r.page_id, r.parcel_id) for r in details.staging_prune(spark, sf).collect())
    assert got == want


def test_result_count_audit_counts_class_tokens(spark, sf):
    import re

    pages = Tables(spark, sf).captured_pages.where("kind = 'results'")
    audit = {r.page_id: r.listed for r in P.result_count_audit(pages, P.parse_pages(pages)).collect()}
    for r in pages.collect():
        tokens = sum("SearchResults" in m.split() for m in re.findall(r'class="([^"]*)"', r.html))
        assert audit[r.page_id] == tokens - 5


def test_municipality_estimate(spark, sf):
    rows = Tables(spark, sf).stored_parcels.collect()
    known = {r.id: r.municipality for r in rows if (r.municipality or "").strip()}
    votes, everywhere = defaultdict(Counter), Counter()
    for r in rows:
        if r.id in known and r.id % 5:
            votes[r.parcel_id[:2]][r.municipality] += 1
            everywhere[r.municipality] += 1
    best = {place: min(n, key=lambda m: (-n[m], m)) for place, n in [*votes.items(), (None, everywhere)]}
    want = {(r.id, r.parcel_id, best.get(r.parcel_id[:2], best[None]), known.get(r.id)) for r in rows if r.id not in known or r.id % 5 == 0}
    got = [tuple(r) for r in analytics.municipality_estimate(spark, sf).collect()]
    assert set(got) == want and len(got) == len(want)


def test_municipality_without_known_neighbours(spark):
    """Made-up parcels: a place without known parcels takes the most frequent municipality, ties the first in order."""
    parcels = spark.createDataFrame([("0199",), ("9999",)], "parcel_id string")
    known = spark.createDataFrame([("0101", "B"), ("0102", "A"), ("0201", "B")], "parcel_id string, municipality string")
    estimates = {r.parcel_id: r.municipality for r in analytics.estimate_municipality(known, parcels).collect()}
    assert estimates == {"0199": "A", "9999": "B"}
    assert {r.municipality for r in analytics.estimate_municipality(known.limit(0), parcels).collect()} == {None}
