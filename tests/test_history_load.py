"""Owner-history load against a plain-Python statement of the sale-key rules."""

from __future__ import annotations

import pytest

from deedflow.operators import pages as P
from deedflow.operators.staging import stage_sales
from deedflow.plans import details
from deedflow.sources.tables import Tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_load_equals_brute_force(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    t = Tables(spark, data_dir)
    parts = P.parse_pages(details.chosen_pages(t.captured_pages, "site"))
    staged = stage_sales(details.history_rows(parts), batch_seq="page_id", key_cols=("parcel_id",)).collect()
    ids = {r.parcel_id: r.id for r in t.stored_parcels.collect()}
    stored = t.stored_sales.collect()
    dated = {(r.id, r.sales_date) for r in stored if r.sales_date is not None}
    undated = {(r.id, r.sales_amount, r.owner_name) for r in stored if r.sales_date is None}

    def nl(v):
        return (v is None, v if v is not None else "")

    best = {}
    for r in staged:
        if r.pre_outcome != "candidate" or r.parcel_id not in ids:
            continue
        pid = ids[r.parcel_id]
        key = (pid, r.sale_date) if r.sale_date is not None else (pid, None, r.amount, r.owner_name)
        order = (r.page_id, nl(r.amount), nl(r.owner_name))
        if key not in best or order < best[key][0]:
            best[key] = (order, (pid, r.sale_date, r.amount, r.owner_name))
    want = sorted(
        (v for k, (_, v) in best.items()
         if not ((k[0], k[1]) in dated if len(k) == 2 else (k[0], k[2], k[3]) in undated)),
        key=str,
    )
    got = sorted((tuple(r) for r in details.sales_history_load(spark, data_dir).collect()), key=str)
    assert got == want
    assert got, "expected some history sales to load"
