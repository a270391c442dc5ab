"""Extraction from captured HTML pages.

``parse_pages`` is the one Python step: an Arrow-batched ``mapInArrow`` over
the pages (no shuffle) that emits every page's cells, tables, labelled blocks
and class counts as rows.  All later steps (result rows, label pairs, site
fields, owner history) are built-in DataFrame operations over those rows.
Filter and project the pages before parsing: Catalyst cannot push work
through the Python step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..functions.html_text import parse_page
from ..schemas import EXTRACT_FIELDS, RESIDENTIAL_ATTRIBUTES, RESIDENTIAL_COUNTS

PARTS_SCHEMA = (
    "page_id bigint, parcel_id string, rec string, table_no int, row_no int, cell_no int, "
    "parent_table_no int, form_id string, table_id string, row_class string, cell_class string, "
    "text string, n bigint"
)
_PART_FIELDS = [f.split()[0] for f in PARTS_SCHEMA.split(", ")]

RESULTS_FORM = "Form1"
RESULTS_SKIP_ROWS = 4
RESULTS_COUNT_CLASS = "SearchResults"
RESULTS_COUNT_OFFSET = 5
MAP_LINK = "Map Link"
SITE_BLOCK = "Parcel"
OWNER_HISTORY = "Owner History"
HEADING_CLASS = "DataletSideHeading"
DATA_CLASS = "DataletData"

# Labels of the Parcel block on site pages, in page order, with the output
# column of each.  The last label only ends the one before it.
SITE_LABELS = [
    ("Site Location", "site_location"),
    ("Legal Description", "legal_description"),
    ("Map Number", "map_number"),
    ("Municipality", "municipality"),
    ("School District", "school_district"),
    ("Property Type", "property_type"),
    ("Homestead Status - Next School Bill Cycle", "homestead_next"),
    ("Homestead Status - Current School Bill Cycle", "homestead_current"),
    ("Homestead %", "homestead_pct"),
    ("Homestead Approved Year", "homestead_year"),
    ("Additional Info", "additional_info"),
    ("Veteran's Exemption", None),
]
# Labels written without a colon on the page; a colon is added after each.
SITE_COLONLESS = ["School District", "Homestead %", "Homestead Approved Year"]
# Column headings of sales tables, whatever the layout, and the field that each names.
SALE_HEADINGS = {
    "Parcel ID": "parcel_id",
    "Tax Map ID": "tax_map_id",
    "Owner": "owner_name",
    "Address": "property_address",
    "Sale Date": "sales_date",
    "Sale Price": "sales_amount",
    "Land Use": "land_use_description",
}
RENAMED_HEADINGS = {"Consideration": "Sale Price"}
NEEDED_HEADINGS = ["Owner", "Sale Date", "Sale Price"]
SITE_STORED = ["site_location", "legal_description", "municipality", "school_district", "property_type"]


PAGES_PER_OUTPUT_BATCH = 256


def _parse_batches(batches: Iterator[pa.RecordBatch], block_ids, class_tokens, text_classes) -> Iterator[pa.RecordBatch]:
    """Parse pages batch by batch, emitting output every few hundred pages to bound memory."""
    cols = {f: [] for f in _PART_FIELDS}

    def add(**values):
        for f in _PART_FIELDS:
            cols[f].append(values.get(f))

    pending = 0
    for batch in batches:
        page_ids = batch.column("page_id").to_pylist()
        parcels = batch.column("parcel_id").to_pylist()
        htmls = batch.column("html").to_pylist()
        for page_id, parcel_id, html in zip(page_ids, parcels, htmls):
            cells, tables, blocks, counts, elements = parse_page(html, block_ids, class_tokens, text_classes, with_elements=True)
            base = {"page_id": page_id, "parcel_id": parcel_id}
            for table_no, row_no, cell_no, table_id, row_class, cell_class, text, seq in cells:
                add(**base, rec="cell", table_no=table_no, row_no=row_no, cell_no=cell_no,
                    table_id=table_id, row_class=row_class, cell_class=cell_class, text=text, n=seq)
            for table_no, parent, form_id, table_id, rows in tables:
                add(**base, rec="table", table_no=table_no, parent_table_no=parent, form_id=form_id,
                    table_id=table_id, n=rows)
            for block_id, text in blocks:
                add(**base, rec="block", table_id=block_id, text=text)
            for token, count in counts.items():
                add(**base, rec="class", cell_class=token, n=count)
            for token, text, seq in elements:
                add(**base, rec="element", cell_class=token, text=text, n=seq)
            pending += 1
            if pending >= PAGES_PER_OUTPUT_BATCH:
                yield pa.RecordBatch.from_pydict(cols, schema=_ARROW_SCHEMA)
                cols = {f: [] for f in _PART_FIELDS}
                pending = 0
    if pending:
        yield pa.RecordBatch.from_pydict(cols, schema=_ARROW_SCHEMA)


_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
_ARROW_SCHEMA = pa.schema([(f.split()[0], _ARROW_TYPES[f.split()[1]]) for f in PARTS_SCHEMA.split(", ")])


def parse_pages(pages: DataFrame, block_ids: Sequence[str] = (SITE_BLOCK,),
                class_tokens: Sequence[str] = (RESULTS_COUNT_CLASS,),
                text_classes: Sequence[str] = (HEADING_CLASS, DATA_CLASS)) -> DataFrame:
    """Cells, tables, blocks, class counts and classed elements of every page (one Python pass).

    Write the result before using it more than once: each use parses again.
    """
    block_ids, class_tokens, text_classes = tuple(block_ids), tuple(class_tokens), tuple(text_classes)
    return pages.select("page_id", "parcel_id", "html").mapInArrow(
        lambda it: _parse_batches(it, block_ids, class_tokens, text_classes), PARTS_SCHEMA
    )


def pages_of(pages: DataFrame, kind: str) -> DataFrame:
    return pages.where(F.col("kind") == kind)


# --- cells -----------------------------------------------------------------------

def page_cells(parts: DataFrame) -> DataFrame:
    return parts.where(F.col("rec") == "cell").select(
        "page_id", "table_no", "row_no", "cell_no", "table_id", "row_class", "cell_class", "text"
    )


def _results_table(parts: DataFrame) -> DataFrame:
    """(page_id, table_no) of each page's results table.

    The layout table is the first top-level table of form Form1; the results
    table is the first table nested directly in it.
    """
    tables = parts.where(F.col("rec") == "table")
    layout = tables.where((F.col("form_id") == RESULTS_FORM) & F.col("parent_table_no").isNull()).groupBy("page_id").agg(
        F.min("table_no").alias("layout_no")
    )
    nested = tables.join(layout, "page_id").where(F.col("parent_table_no") == F.col("layout_no"))
    return nested.groupBy("page_id").agg(F.min("table_no").alias("table_no"), F.min_by("n", "table_no").alias("rows"))


def result_row_cells(parts: DataFrame) -> DataFrame:
    """Rows after the first four of each results table, Map Link cells dropped."""
    cells = parts.where(F.col("rec") == "cell").join(_results_table(parts).select("page_id", "table_no"), ["page_id", "table_no"])
    rows = cells.where(F.col("row_no") > RESULTS_SKIP_ROWS).groupBy("page_id", "row_no").agg(
        F.array_sort(F.collect_list(F.struct("cell_no", "text"))).alias("cells")
    )
    kept = F.filter(F.col("cells.text"), lambda t: t != F.lit(MAP_LINK))
    return rows.select("page_id", (F.col("row_no") - RESULTS_SKIP_ROWS).alias("row_no"), kept.alias("fields"))


def result_rows(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Seven-field sales rows of results pages, and the rows with another count."""
    rows = result_row_cells(parts)
    good = rows.where(F.size("fields") == len(EXTRACT_FIELDS)).select(
        "page_id", "row_no", *[F.col("fields")[i].alias(f) for i, f in enumerate(EXTRACT_FIELDS)]
    )
    bad = rows.where(F.size("fields") != len(EXTRACT_FIELDS))
    return good, bad


def headed_rows(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sales rows read by their column headings, and the rows whose cell count differs from the heading row's.

    A page's heading row is its first table row with the needed headings; it
    names the columns of the later rows of its table.  Ids, classes, column
    order and further columns don't matter.  A column without a heading is null.
    """
    rows = parts.where(F.col("rec") == "cell").groupBy("page_id", "parcel_id", "table_no", "row_no").agg(
        F.min("n").alias("place"), F.array_sort(F.collect_list(F.struct("cell_no", "text"))).alias("cells"))
    rows = rows.select("page_id", F.col("parcel_id").alias("page_parcel_id"), "table_no", "row_no", "place", F.col("cells.text").alias("fields"))
    renamed = F.create_map(*[F.lit(name) for pair in RENAMED_HEADINGS.items() for name in pair])
    names = F.transform("fields", lambda text: F.coalesce(F.try_element_at(renamed, text), text))
    headings = rows.select("page_id", "table_no", "row_no", "place", names.alias("names")).where(
        F.size(F.array_intersect("names", F.array(*[F.lit(h) for h in NEEDED_HEADINGS]))) == len(NEEDED_HEADINGS))
    first = headings.groupBy("page_id").agg(F.min_by(F.struct("table_no", "row_no", "names"), "place").alias("head"))
    later = rows.join(first, "page_id").where((F.col("table_no") == F.col("head.table_no")) & (F.col("row_no") > F.col("head.row_no")))
    fits = F.size("fields") == F.size("head.names")
    named = [F.get("fields", F.array_position("head.names", F.lit(heading)).cast("int") - 1).alias(field) for heading, field in SALE_HEADINGS.items()]
    return later.where(fits).select("page_id", "page_parcel_id", "row_no", *named), later.where(~fits).select("page_id", "page_parcel_id", "row_no", "fields")


def result_count_audit(pages: DataFrame, parts: DataFrame) -> DataFrame:
    """Reported count (SearchResults elements minus 5) beside the extracted row count."""
    listed = parts.where((F.col("rec") == "class") & (F.col("cell_class") == RESULTS_COUNT_CLASS)).select(
        "page_id", (F.col("n") - RESULTS_COUNT_OFFSET).alias("listed")
    )
    extracted = _results_table(parts).select(
        "page_id", F.greatest(F.col("rows") - RESULTS_SKIP_ROWS, F.lit(0)).cast("bigint").alias("extracted")
    )
    return (
        pages.select("page_id")
        .join(listed, "page_id", "left")
        .join(extracted, "page_id", "left")
        .select(
            "page_id",
            F.coalesce("listed", F.lit(-RESULTS_COUNT_OFFSET)).cast("bigint").alias("listed"),
            F.coalesce("extracted", F.lit(0)).cast("bigint").alias("extracted"),
        )
        .withColumn("agrees", F.col("listed") == F.col("extracted"))
    )


# --- residential pages ---------------------------------------------------------------

def has_class(token: str) -> F.Column:
    """Rows of ``parse_pages`` for elements (cells or others) carrying class ``token``."""
    cell = (F.col("rec") == "cell") & F.array_contains(F.split(F.coalesce(F.col("cell_class"), F.lit("")), r"\s+"), token)
    other = (F.col("rec") == "element") & (F.col("cell_class") == token)
    return cell | other


def classed_texts(parts: DataFrame) -> DataFrame:
    """Heading and data elements with their kind and document-order position."""
    kind = F.when(has_class(HEADING_CLASS), F.lit(HEADING_CLASS)).when(has_class(DATA_CLASS), F.lit(DATA_CLASS))
    return parts.where(has_class(HEADING_CLASS) | has_class(DATA_CLASS)).select(
        "page_id", "parcel_id", "text", "n", kind.alias("kind")
    )


def label_value_pairs(parts: DataFrame) -> DataFrame:
    """n-th side heading paired with the n-th data element; the last repeat of a label wins."""
    ordered = classed_texts(parts).withColumn(
        "k", F.row_number().over(Window.partitionBy("page_id", "kind").orderBy("n"))
    )
    heads = ordered.where(F.col("kind") == HEADING_CLASS).select("page_id", "parcel_id", "k", F.col("text").alias("label"))
    values = ordered.where(F.col("kind") == DATA_CLASS).select("page_id", "k", F.col("text").alias("value"))
    pairs = heads.join(values, ["page_id", "k"]).where(F.col("label") != "")
    return pairs.groupBy("page_id", "parcel_id", "label").agg(F.max_by("value", "k").alias("value"))


def heading_pages(parts: DataFrame) -> DataFrame:
    """Pages with at least one side-heading element (the others are failed captures)."""
    return parts.where(has_class(HEADING_CLASS)).select("page_id", "parcel_id").distinct()


def residential_placeholder(parts: DataFrame) -> DataFrame:
    """Pages with headings, and whether they lack a Card label (a key-only building row)."""
    has_card = label_value_pairs(parts).where(F.col("label") == "Card").select("page_id", F.lit(True).alias("_card"))
    return heading_pages(parts).join(has_card, "page_id", "left").select(
        "page_id", "parcel_id", F.col("_card").isNull().alias("placeholder")
    )


def residential_columns(parts: DataFrame) -> DataFrame:
    """The 28 building labels as text columns, one row per page with a pair."""
    pairs = label_value_pairs(parts)
    labels = [label for label, _, _ in RESIDENTIAL_ATTRIBUTES]
    packed = pairs.where(F.col("label").isin(labels)).groupBy("page_id").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "value"))).alias("m")
    )
    pages = pairs.select("page_id", "parcel_id").distinct()
    return pages.join(packed, "page_id", "left").select(
        "page_id", "parcel_id", *[F.col("m").getItem(label).alias(col) for label, col, _ in RESIDENTIAL_ATTRIBUTES]
    )


_DIGITS = r"^\d+$"
_DECIMAL = r"^(\d+(\.\d*)?|\.\d+)$"


def typed_acres(c) -> F.Column:
    t = C.ws_trim(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def typed_count(c) -> F.Column:
    t = C.ws_trim(c)
    return F.when(t.rlike(_DIGITS), t.try_cast("int"))


def residential_types(columns: DataFrame) -> DataFrame:
    """Acres as a double and nine counts as integers; ``bad_numbers`` counts failures."""
    numeric = ["acres", *RESIDENTIAL_COUNTS]
    typed = {"acres": typed_acres("acres"), **{c: typed_count(c) for c in RESIDENTIAL_COUNTS}}
    failed = [F.when(~C.is_blank(c) & typed[c].isNull(), 1).otherwise(0) for c in numeric]
    return columns.select(
        "page_id", "parcel_id", *[typed[c].alias(c) for c in numeric], sum(failed).cast("int").alias("bad_numbers")
    )


def bad_numbers(columns: DataFrame) -> DataFrame:
    """One row per residential value that is not blank yet fails its type."""
    numeric = ["acres", *RESIDENTIAL_COUNTS]
    typed = {"acres": typed_acres("acres"), **{c: typed_count(c) for c in RESIDENTIAL_COUNTS}}
    entries = F.array(*[
        F.when(~C.is_blank(c) & typed[c].isNull(), F.struct(F.lit(c).alias("column"), F.col(c).alias("value")))
        for c in numeric
    ])
    return columns.select("page_id", "parcel_id", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e")).select(
        "page_id", "parcel_id", "e.column", "e.value"
    )


# --- site pages ------------------------------------------------------------------------

def site_block_fields(parts: DataFrame) -> DataFrame:
    """The eleven labelled fields of the Parcel block; the last run of a label wins."""
    blocks = parts.where((F.col("rec") == "block") & (F.col("table_id") == SITE_BLOCK))
    text = F.col("text")
    for label in SITE_COLONLESS:
        text = F.replace(text, F.lit(label), F.lit(label + ":"))
    tokens = blocks.select("page_id", "parcel_id", F.posexplode(F.split(text, r"[:\n]")).alias("pos", "tok"))
    tokens = tokens.where(F.col("pos") > 0).withColumn("tok", C.ws_trim("tok"))
    labels = [label for label, _ in SITE_LABELS]
    is_label = F.col("tok").isin(labels)
    w = Window.partitionBy("page_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    tagged = tokens.withColumns({
        "label": F.last(F.when(is_label, F.col("tok")), ignorenulls=True).over(w),
        "run": F.sum(F.when(is_label, 1).otherwise(0)).over(w),
    }).where(F.col("label").isNotNull())
    runs = tagged.groupBy("page_id", "parcel_id", "label", "run").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.when(~is_label & (F.col("tok") != ""), F.struct("pos", "tok")))),
                lambda s: s["tok"],
            ),
            " ",
        ).alias("value")
    )
    last = runs.groupBy("page_id", "parcel_id", "label").agg(F.max_by("value", "run").alias("value"))
    packed = last.groupBy("page_id", "parcel_id").agg(F.map_from_entries(F.collect_list(F.struct("label", "value"))).alias("m"))
    out = blocks.select("page_id", "parcel_id").join(packed.drop("parcel_id"), "page_id", "left")
    return out.select("page_id", "parcel_id", *[F.col("m").getItem(label).alias(col) for label, col in SITE_LABELS if col])


def site_columns(fields: DataFrame) -> DataFrame:
    return fields.select("page_id", "parcel_id", *SITE_STORED)


def owner_history_cells(parts: DataFrame) -> DataFrame:
    """Rows of each page's first Owner History table as ordered text arrays."""
    cells = parts.where(F.col("rec") == "cell")
    first = parts.where((F.col("rec") == "table") & (F.col("table_id") == OWNER_HISTORY)).groupBy("page_id").agg(
        F.min("table_no").alias("table_no")
    )
    rows = cells.join(first, ["page_id", "table_no"]).groupBy("page_id", "parcel_id", "row_no").agg(
        F.array_sort(F.collect_list(F.struct("cell_no", "text"))).alias("cells")
    )
    rows = rows.select("page_id", "parcel_id", "row_no", F.col("cells.text").alias("texts"))
    first_text = F.col("texts")[0]
    return rows.where((first_text != "Owner") & (first_text != ""))


def owner_history_rows(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Owner, sale date and price of kept history rows, and the kept rows under three cells."""
    rows = owner_history_cells(parts)
    good = rows.where(F.size("texts") >= 3).select(
        "page_id", "parcel_id", "row_no",
        F.col("texts")[0].alias("owner"),
        F.element_at("texts", -2).alias("sale_date"),
        F.element_at("texts", -1).alias("sale_price"),
    )
    short = rows.where(F.size("texts") < 3)
    return good, short


def first_hit_per_parcel(pages: DataFrame) -> DataFrame:
    """Per (kind, parcel): the page with the smallest hit rank, then freshest, then smallest id."""
    details = pages.where(F.col("kind").isin("site", "residential") & F.col("parcel_id").isNotNull())
    best = details.groupBy("kind", "parcel_id").agg(
        F.min(F.struct(
            F.col("hit_rank").isNull().alias("a"), F.col("hit_rank").alias("b"),
            (-F.unix_micros("captured_at")).alias("c"), F.col("page_id").alias("d"),
            F.col("hit_rank").alias("hit_rank"), F.col("captured_at").alias("captured_at"),
        )).alias("w")
    )
    return best.select("kind", "parcel_id", F.col("w.d").alias("page_id"), "w.hit_rank", "w.captured_at")
