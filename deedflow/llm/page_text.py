"""Main text of web pages, by wrappers inferred per host.

Pages of one host come from the same template.  Aligning their tag streams
level by level gives a union-free pattern (a wrapper): an element that some
pages lack is optional, one that repeats among its siblings is a repeated
group, and a text that differs between pages is a slot.  Elements are aligned
by a hash of their path, so pages merge in any order through plain sums,
minimums and maximums, and a host of any size is combined before the shuffle.

Texts that different pages of a host share are then left out of its pages, or
only the elements marked as articles are read.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.loads import write
from ..session import run_dir
from ..sources.tables import read_table
from .url_filter import url_host

# Elements whose text stays within the block around them.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
APART = set("head title script style noscript template svg math nav footer aside form button select option menu dialog "
            "iframe object audio video canvas".split())
ARTICLE = {"article", "main"}
# An element that opens closes an open one of these by itself.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
BLOCKS_CLOSING_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
                       "section table ul".split())
# Words in class, id or role that name page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar|side|widget|footer|masthead|"
    r"comments?|respond|replies|cookies?|consent|notices?|popup|modal|newsletter|subscribe|share|social|related|search|login|"
    r"contentinfo|complementary)(?:$|[\s_-])", re.I)
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)|"
    r"<(/?)([a-zA-Z][^\s/>]*)((?:[^'\">]++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^>]*+(?:>|\Z)|</?[a-zA-Z][^>]*+(?:>|\Z)", re.S | re.I)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

WRAPPER_SCHEMA = ("host string, path long, parent long, name string, article boolean, apart boolean, pages long, repeats boolean, "
                  "chars long, text_low long, text_high long, page_low long, page_high long, url_low long, url_high long")


def blocks(page: str) -> Iterator[tuple[tuple, str | None]]:
    """(element, text) for each opened block element (text None) and each block of text in page order.

    An element is (path, parent path, name, in article, apart from the text).
    Tags left open or closed twice are taken as browsers take them; a tag cut
    off at the page's end is dropped.
    """
    top = (0, 0, "", False, False)
    stack, is_open, text = [top], {}, []

    def flush() -> Iterator[tuple[tuple, str]]:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            yield stack[-1], joined

    def close(name: str) -> None:
        while stack[-1][2].split(".", 1)[0] != name:
            is_open[stack.pop()[2].split(".", 1)[0]] -= 1
        is_open[name] -= 1
        stack.pop()

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            text.append(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name == "br":
            text.append(" ")
        if not name or name in INLINE or (name in VOID and name != "hr"):
            continue
        yield from flush()
        if token[2]:
            if is_open.get(name):
                close(name)
            continue
        if name in BLOCKS_CLOSING_P and is_open.get("p"):
            close("p")
        for other in CLOSES.get(name, ()):
            if stack[-1][2].split(".", 1)[0] == other:
                close(other)
        if name == "hr":
            continue
        # Numbers in an id tell pages apart (post-123), not elements.
        marks = " ".join(filter(None, (re.sub(r"\d+", "0", a or b or c) if kind.lower() == "id" else a or b or c
                                       for kind, a, b, c in NAMED.findall(token[4] or ""))))
        _, _, _, article, apart = parent = stack[-1]
        label = f"{name}.{marks}" if marks else name
        apart = apart or name in APART or (name == "header" and not article) or (
            name not in ("html", "body") and name not in ARTICLE and bool(FURNITURE.search(marks)))
        path = crc32(label.encode("utf-8", "surrogatepass"), parent[0] & 0xFFFFFFFF) | (len(stack) << 32)
        element = (path, parent[0], label, article or name in ARTICLE, apart)
        stack.append(element)
        is_open[name] = is_open.get(name, 0) + 1
        yield element, None
    if at < len(page):
        text.append(page[at:])
    yield from flush()


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Wrapper rows of all pages of a partition, one per host and element."""
    for batch in batches:
        merged: dict = {}
        for host, url, page in zip(*(batch.column(c).to_pylist() for c in ("host", "url", "html"))):
            here, whole, address = {}, 0, crc32((url or "").encode("utf-8", "surrogatepass"))
            for element, text in blocks(page or ""):
                row = here.setdefault(element[0], [element, 0, 0, 0])
                if text is None:
                    row[1] += 1
                else:
                    row[2] += len(text)
                    data = text.encode("utf-8", "surrogatepass")
                    row[3], whole = crc32(data, row[3]), crc32(data, whole)
            for path, (element, times, chars, key) in here.items():
                row = merged.setdefault((host, path), [*element[1:], 0, False, 0, key, key, whole, whole, address, address])
                row[4] += 1
                row[5] |= times > 1
                row[6] += chars
                row[7], row[8] = min(row[7], key), max(row[8], key)
                row[9], row[10] = min(row[9], whole), max(row[10], whole)
                row[11], row[12] = min(row[11], address), max(row[12], address)
        rows = [(*key, *row) for key, row in merged.items()]
        schema = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}[c.split()[1]])
                            for c in WRAPPER_SCHEMA.split(", ")])
        columns = list(zip(*rows)) or [[]] * len(schema)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One row per host and element of its wrapper.

    ``repeats`` marks repeated groups, ``optional`` elements that some pages
    with the parent lack, ``slot`` texts that differ between pages, and
    ``fixed`` texts that are the same on different pages.  Captures of one url
    and pages with the same text throughout count as one page.
    """
    rows = pages.select(url_host("url").alias("host"), "url", "html").mapInArrow(_align, WRAPPER_SCHEMA)
    merged = rows.groupBy("host", "path").agg(
        F.first("parent").alias("parent"), F.first("name").alias("name"), F.first("article").alias("article"), F.first("apart").alias("apart"),
        F.sum("pages").alias("pages"), F.max("repeats").alias("repeats"), F.sum("chars").alias("chars"),
        (F.min("text_low") != F.max("text_high")).alias("slot"),
        ((F.min("page_low") != F.max("page_high")) & (F.min("url_low") != F.max("url_high"))).alias("several"),
    ).withColumn("fixed", F.col("several") & ~F.col("slot")).drop("several")
    parents = merged.select("host", F.col("path").alias("parent"), F.col("pages").alias("parent_pages"))
    return merged.join(parents, ["host", "parent"], "left").withColumn("optional", F.coalesce(F.col("pages") < F.col("parent_pages"), F.lit(False)))


def reading_rules(wrappers: DataFrame) -> DataFrame:
    """(host, marked, fixed): how the pages of each host are read.

    A host is ``marked`` if its article elements hold at least half of the text
    outside page furniture.  ``fixed`` are the elements to leave out elsewhere;
    there are none if no text of the host differs (a single page, or copies of one).
    """
    texts = wrappers.where("chars > 0 and not apart")
    per_host = texts.groupBy("host").agg(
        F.coalesce(2 * F.sum(F.when(F.col("article"), F.col("chars"))) >= F.sum("chars"), F.lit(False)).alias("marked"),
        F.max("slot").alias("any_slot"),
        F.collect_list(F.when(F.col("fixed"), F.col("path"))).alias("fixed"))
    return per_host.select("host", "marked", F.when(F.col("any_slot"), F.col("fixed")).alias("fixed"))


def read_article(page: str | None, marked: bool | None, fixed: set[int]) -> str:
    """Text blocks of a page's article, one per line.

    A page without text in article elements is read as on a host that marks none.
    """
    texts = [(element, text) for element, text in blocks(page or "") if text is not None and not element[4]]
    inside = [text for element, text in texts if element[3]] if marked else []
    return "\n".join(inside or [text for element, text in texts if element[0] not in fixed])


def extract_pages(pages: DataFrame, out_dir: str) -> DataFrame:
    """One row per page: page_id, url, its article text and the text's length.

    Pages without a host are one group.  A null or empty page, and one with
    nothing but furniture, gives an empty text.  Repeated pages each get a row;
    other columns are not read.
    """
    rules = write(reading_rules(infer_wrappers(pages)), f"{out_dir}/rules").withColumnRenamed("host", "_host")

    @F.arrow_udf("string")
    def article(html_pages: pa.Array, marked: pa.Array, fixed: pa.Array) -> pa.Array:
        rows = zip(html_pages.to_pylist(), marked.to_pylist(), fixed.to_pylist())
        return pa.array([read_article(p, m, set(f or ())) for p, m, f in rows], pa.string())

    return pages.select("page_id", "url", "html").join(rules, url_host("url") == F.col("_host"), "left").select(
        "page_id", "url", article("html", "marked", "fixed").alias("text")
    ).withColumn("n_chars", F.length("text").cast("long"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every captured page."""
    return extract_pages(read_table(spark, data_dir, "pages"), run_dir(spark, "articles"))
