"""Page extraction: round trips from rendered pages and malformed pages."""

from __future__ import annotations

from deedflow.functions.html_text import parse_page
from deedflow.operators import pages as P

from .pages_fixture import ERROR_PAGE, residential_page, results_page, site_page

SCHEMA = "page_id bigint, kind string, parcel_id string, hit_rank int, captured_at timestamp, html string"


def _pages(spark, rows):
    return spark.createDataFrame(
        [(i + 1, kind, pid, 1, None, html) for i, (kind, pid, html) in enumerate(rows)], SCHEMA
    )


# Rows made up for the test, with odd values: an ampersand, an empty cell,
# a comma and a quote.
SALES = [
    ("11000000001", "11-01-001:000", "DOE JANE & JOHN", "12 MAIN ST", "2/3/2020", "$250,000", "R-Single Family"),
    ("11000000002", "11-01-002:000", "ROE, RICHARD \"RR\"", "", "2020-02-03", "1,250,...", "Exempt"),
]


def test_result_rows_round_trip(spark):
    pages = _pages(spark, [("results", None, results_page(SALES)), ("results", None, ERROR_PAGE)])
    good, bad = P.result_rows(P.parse_pages(pages))
    got = sorted(tuple(r) for r in good.collect())
    assert got == [(1, i + 1, *row) for i, row in enumerate(SALES)]
    assert bad.count() == 0


def test_result_rows_with_other_widths_are_rejected(spark):
    short = [("11000000003", "x", "y")]
    pages = _pages(spark, [("results", None, results_page(SALES + short))])
    good, bad = P.result_rows(P.parse_pages(pages))
    assert good.count() == 2
    assert [tuple(r.fields) for r in bad.collect()] == [("11000000003", "x", "y")]


def test_map_link_dropped_wherever_it_is(spark):
    row = ("a", "Map Link", "b", "c", "d", "e", "f", "g")
    pages = _pages(spark, [("results", None, results_page([row], map_link=False))])
    good, _ = P.result_rows(P.parse_pages(pages))
    assert tuple(good.first())[2:] == ("a", "b", "c", "d", "e", "f", "g")


def test_result_count_audit(spark):
    pages = _pages(spark, [("results", None, results_page(SALES, extra_class_rows=3)), ("results", None, ERROR_PAGE)])
    got = {r.page_id: (r.listed, r.extracted, r.agrees) for r in P.result_count_audit(pages, P.parse_pages(pages)).collect()}
    # Two class-tagged lead rows, two data rows and three extra spans, minus 5.
    assert got[1] == (2, 2, True)
    assert got[2] == (-5, 0, False)


def test_visible_text_rules():
    page = (
        "<table id='t'><tr class='r'><td class='c'> a &amp;\n b <br> c&nbsp;d </td>"
        "<td><table><tr><td>x</td><td>y</td></tr><tr><td>z</td></tr></table></td></tr>"
        "<tr><td><script>no</script><style>no</style>e</td><td>trunc"
    )
    cells, tables, _, _ = parse_page(page)
    texts = {(t, r, c): (tid, rc, cc, text) for t, r, c, tid, rc, cc, text, _ in cells}
    assert texts[(1, 1, 1)] == ("t", "r", "c", "a & b\nc d")
    assert texts[(1, 1, 2)][3] == "x y\nz"
    assert texts[(2, 1, 1)][3] == "x"
    assert texts[(1, 2, 1)][3] == "e"
    assert texts[(1, 2, 2)][3] == "trunc"
    assert {(t, n) for t, _, _, _, n in tables} == {(1, 2), (2, 2)}


def test_label_pairs_positional_with_blank_and_repeat(spark):
    # Labels A, blank, A, B with values 1, x, 2: B has no value; A keeps its last.
    page = residential_page([("A", "1"), ("", "x"), ("A", "2")]).replace(
        "</table>", '<tr><td class="DataletSideHeading">B</td></tr></table>'
    )
    pages = _pages(spark, [("residential", "p1", page)])
    got = sorted(tuple(r) for r in P.label_value_pairs(P.parse_pages(pages)).select("label", "value").collect())
    assert got == [("A", "2")]


def test_residential_columns_types_and_placeholder(spark):
    full = residential_page([("Card", "1"), ("Number of Stories", "1.5"), ("Acres", ".25"), ("Total Rooms", " 7 "),
                             ("Bed Rooms", ""), ("Full Baths", "99999999999"), ("Heating Fuel Type", "GAS")])
    land = residential_page([("Land Only", "No residential card")])
    pages = _pages(spark, [("residential", "p1", full), ("residential", "p2", land), ("residential", "p3", ERROR_PAGE)])
    parts = P.parse_pages(pages)
    cols = P.residential_columns(parts)
    row = cols.where("page_id = 1").first()
    assert (row.card, row.number_of_stories, row.heat_fuel_type, row.style) == ("1", "1.5", "GAS", None)
    typed = P.residential_types(cols).where("page_id = 1").first()
    assert (typed.acres, typed.number_of_stories, typed.total_rooms, typed.bed_rooms, typed.full_baths) == (0.25, None, 7, None, None)
    assert typed.bad_numbers == 2
    flags = {r.page_id: r.placeholder for r in P.residential_placeholder(parts).collect()}
    assert flags == {1: False, 2: True}


SITE_LINES = [
    "<b>Site Location:</b> 12 MAIN ST",
    "<b>Legal Description:</b> LOT 4",
    "BLOCK: B",
    "<b>Map Number:</b> 11-01-001:000",
    "<b>Municipality:</b> ",
    "<b>School District</b> Elm School District",
    "<b>Property Type:</b> RESIDENTIAL",
    "<b>Homestead %</b> 50",
    "<b>Veteran's Exemption:</b> NO",
]


def test_site_block_fields(spark):
    pages = _pages(spark, [("site", "p1", site_page(SITE_LINES)), ("site", "p2", ERROR_PAGE)])
    rows = P.site_block_fields(P.parse_pages(pages)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.site_location == "12 MAIN ST"
    assert r.legal_description == "LOT 4 BLOCK B"
    assert r.map_number == "11-01-001 000"
    assert r.municipality == ""
    assert r.school_district == "Elm School District"
    assert r.homestead_pct == "50"
    assert r.homestead_next is None
    assert r.additional_info is None


def test_owner_history_rows(spark):
    history = [["Owner", "Book", "Page", "Sale Date", "Sale Price"], ["", "", "", "", ""],
               ["O'HARA", "12", "34", "2/3/2020", "$1"], ["TWO", "CELLS"], ["O'HARA", "12", "34", "2/3/2020", "$1"]]
    pages = _pages(spark, [("site", "p1", site_page(SITE_LINES, history)), ("site", "p2", site_page(SITE_LINES))])
    good, short = P.owner_history_rows(P.parse_pages(pages))
    assert sorted(tuple(r) for r in good.select("row_no", "owner", "sale_date", "sale_price").collect()) == [
        (3, "O'HARA", "2/3/2020", "$1"), (5, "O'HARA", "2/3/2020", "$1")
    ]
    assert [tuple(r.texts) for r in short.collect()] == [("TWO", "CELLS")]


def test_first_hit_per_parcel(spark):
    import datetime as dt

    rows = [
        (1, "site", "A", 2, dt.datetime(2026, 1, 1), "x"),
        (2, "site", "A", 1, dt.datetime(2025, 1, 1), "x"),
        (3, "site", "A", 1, dt.datetime(2025, 6, 1), "x"),
        (4, "residential", "A", None, dt.datetime(2026, 1, 1), "x"),
        (5, "residential", "A", None, dt.datetime(2026, 1, 1), "x"),
        (6, "results", None, None, dt.datetime(2026, 1, 1), "x"),
    ]
    pages = spark.createDataFrame(rows, SCHEMA)
    got = {(r.kind, r.parcel_id): r.page_id for r in P.first_hit_per_parcel(pages).collect()}
    assert got == {("site", "A"): 3, ("residential", "A"): 4}


def test_headings_on_any_element_and_class_tokens(spark):
    page = (
        '<html><body><div class="DataletSideHeading">Card</div><span class="x DataletData">2</span>'
        '<table><tr><td class="DataletSideHeading big">Style</td><td class="DataletData">RANCH</td></tr></table></body></html>'
    )
    pages = _pages(spark, [("residential", "p1", page)])
    got = sorted(tuple(r) for r in P.label_value_pairs(P.parse_pages(pages)).select("label", "value").collect())
    assert got == [("Card", "2"), ("Style", "RANCH")]


def test_cells_headings_and_cut_tags():
    """A made-up page: th cells, two non-breaking spaces, and an end inside a tag."""
    from deedflow.functions.html_text import parse_page

    page = '<table><tr><th class="h">Head</th><td>a&nbsp;&nbsp;b  c</td><td>d</td></tr></table><div id="x">value</b'
    cells, _, blocks, _, elements = parse_page(page, ("x",), (), ("h",), with_elements=True)
    assert "a  b c" in str(cells) and blocks == [("x", "value")] and elements[0][:2] == ("h", "Head")
