"""Visible text of captured HTML pages, as a browser would show it.

This is the per-page helper behind the page-extraction jobs.  It walks one page
with the standard library's ``html.parser`` and reports four kinds of record:

* ``cell``  one per ``td`` element: table, row and cell position, the table id,
  row and cell classes, the cell's visible text and its document-order number;
* ``table`` one per ``table`` element: its parent table, enclosing form, id
  and number of ``tr`` rows;
* ``block`` the visible text of the first element carrying a requested id;
* ``class`` how many elements carry a requested class token;
* ``element`` the visible text of each element other than a table cell that
  carries a requested text class, numbered in the same document order as
  cells (cells carrying the class are already ``cell`` records).

Visible text: character references decoded, ``script`` and ``style`` skipped,
``br`` and the end of a nested table row as line breaks, nested table cells
separated by white space, non-breaking spaces as spaces, white space runs inside
a line as one space, each line trimmed, and leading and trailing empty lines
dropped.  A truncated page still yields everything whose start tag it holds.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIP_TAGS = frozenset(("script", "style"))
OTHER_SPACE = re.compile(r"[^\S\xa0]+")


def visible_text(parts: list[str]) -> str:
    """Join collected text pieces and normalise them line by line.

    Each non-breaking space stays a space; runs of other white space become one.
    """
    lines = [OTHER_SPACE.sub(" ", line).replace("\xa0", " ").strip() for line in "".join(parts).split("\n")]
    start, end = 0, len(lines)
    while start < end and not lines[start]:
        start += 1
    while end > start and not lines[end - 1]:
        end -= 1
    return "\n".join(lines[start:end])


class _Cell:
    __slots__ = ("seq", "row_no", "cell_no", "row_class", "cell_class", "parts", "emit")

    def __init__(self, seq, row_no, cell_no, row_class, cell_class, emit):
        self.seq = seq
        self.row_no = row_no
        self.cell_no = cell_no
        self.row_class = row_class
        self.cell_class = cell_class
        self.parts: list[str] = []
        self.emit = emit


class _Table:
    __slots__ = ("table_no", "parent", "form_id", "table_id", "rows", "row_open", "row_class", "cells", "cell")

    def __init__(self, table_no, parent, form_id, table_id):
        self.table_no = table_no
        self.parent = parent
        self.form_id = form_id
        self.table_id = table_id
        self.rows = 0
        self.row_open = False
        self.row_class = None
        self.cells = 0
        self.cell: _Cell | None = None


class PageParser(HTMLParser):
    """Collects cell, table, block and class records of one page."""

    def __init__(self, block_ids=(), class_tokens=(), text_classes=()):
        super().__init__(convert_charrefs=True)
        self.text_classes = set(text_classes)
        self.captures: list[list] = []  # [token, tag, depth, parts, seq] of open elements
        self.elements_out: list[tuple] = []
        self.block_ids = set(block_ids)
        self.class_tokens = set(class_tokens)
        self.class_counts = {t: 0 for t in class_tokens}
        self.tables: list[_Table] = []
        self.forms: list[str | None] = []
        self.table_count = 0
        self.cell_count = 0
        self.skip = 0
        self.block = None  # [id, tag, depth, parts] while one is open
        self.blocks_seen: set[str] = set()
        self.cells_out: list[tuple] = []
        self.tables_out: list[tuple] = []
        self.blocks_out: list[tuple] = []

    # text sinks -----------------------------------------------------------
    def _sinks(self, below: int | None = None):
        """Open cells (of tables under index ``below``) and the open block."""
        stack = self.tables if below is None else self.tables[:below]
        out = [t.cell.parts for t in stack if t.cell is not None]
        if self.block is not None:
            out.append(self.block[3])
        out.extend(c[3] for c in self.captures)
        return out

    def _append(self, text: str, below: int | None = None):
        for parts in self._sinks(below):
            parts.append(text)

    # structure --------------------------------------------------------------
    def _close_cell(self, idx: int):
        table = self.tables[idx]
        cell = table.cell
        if cell is None:
            return
        table.cell = None
        if cell.emit:
            self.cells_out.append(
                (table.table_no, cell.row_no, cell.cell_no, table.table_id,
                 cell.row_class, cell.cell_class, visible_text(cell.parts), cell.seq)
            )
        self._append("\t", below=idx)

    def _close_row(self, idx: int):
        table = self.tables[idx]
        self._close_cell(idx)
        if table.row_open:
            table.row_open = False
            self._append("\n", below=idx)

    def _open_row(self, idx: int, row_class):
        table = self.tables[idx]
        self._close_row(idx)
        table.rows += 1
        table.row_open = True
        table.row_class = row_class
        table.cells = 0

    def _close_table(self):
        idx = len(self.tables) - 1
        self._close_row(idx)
        table = self.tables.pop()
        self.tables_out.append((table.table_no, table.parent, table.form_id, table.table_id, table.rows))

    def _close_block(self):
        bid, _, _, parts = self.block
        self.blocks_out.append((bid, visible_text(parts)))
        self.block = None

    # parser callbacks -------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        attr = dict(attrs)
        klass = attr.get("class")
        tokens = klass.split() if klass else []
        for token in tokens:
            if token in self.class_counts:
                self.class_counts[token] += 1
        for cap in self.captures:
            if cap[1] == tag and tag not in VOID_TAGS:
                cap[2] += 1
        if tag != "td" and tag not in VOID_TAGS and self.text_classes:
            for token in tokens:
                if token in self.text_classes:
                    self.cell_count += 1
                    self.captures.append([token, tag, 1, [], self.cell_count])
                    break
        if self.block is not None and tag == self.block[1] and tag not in VOID_TAGS:
            self.block[2] += 1
        elif self.block is None and attr.get("id") in self.block_ids and attr.get("id") not in self.blocks_seen:
            self.blocks_seen.add(attr["id"])
            if tag in VOID_TAGS:
                self.blocks_out.append((attr["id"], ""))
            else:
                self.block = [attr["id"], tag, 1, []]
        if tag in SKIP_TAGS:
            self.skip += 1
        elif tag == "br":
            self._append("\n")
        elif tag == "form":
            self.forms.append(attr.get("id"))
        elif tag == "table":
            self.table_count += 1
            parent = self.tables[-1].table_no if self.tables else None
            form_id = self.forms[-1] if self.forms else None
            self.tables.append(_Table(self.table_count, parent, form_id, attr.get("id")))
        elif tag == "tr" and self.tables:
            self._open_row(len(self.tables) - 1, klass)
        elif tag in ("td", "th") and self.tables:
            idx = len(self.tables) - 1
            table = self.tables[idx]
            self._close_cell(idx)
            if not table.row_open:
                self._open_row(idx, None)
            table.cells += tag == "td"
            self.cell_count += 1
            table.cell = _Cell(self.cell_count, table.rows, table.cells, table.row_class, klass, tag == "td")

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for cap in list(self.captures):
            if cap[1] == tag:
                cap[2] -= 1
                if cap[2] == 0:
                    self.captures.remove(cap)
                    self.elements_out.append((cap[0], visible_text(cap[3]), cap[4]))
        if tag in SKIP_TAGS:
            self.skip = max(0, self.skip - 1)
        elif tag == "form":
            if self.forms:
                self.forms.pop()
        elif tag == "table":
            if self.tables:
                self._close_table()
        elif tag == "tr":
            if self.tables:
                self._close_row(len(self.tables) - 1)
        elif tag in ("td", "th"):
            if self.tables:
                self._close_cell(len(self.tables) - 1)
        if self.block is not None and tag == self.block[1]:
            self.block[2] -= 1
            if self.block[2] == 0:
                self._close_block()

    def handle_data(self, data):
        if self.skip:
            return
        self._append(data.replace("\r", " ").replace("\n", " "))

    def finish(self):
        self.close()
        while self.tables:
            self._close_table()
        if self.block is not None:
            self._close_block()
        for cap in self.captures:
            self.elements_out.append((cap[0], visible_text(cap[3]), cap[4]))
        self.captures = []


def whole_tags(html: str) -> str:
    """A page without the tag that its end cuts off."""
    last = html.rfind("<")
    cut = last >= 0 and ">" not in html[last:] and html[last + 1:last + 2].isalpha() | (html[last + 1:last + 2] in ("/", "!", ""))
    return html[:last] if cut else html


def parse_page(html: str | None, block_ids=(), class_tokens=(), text_classes=(), with_elements=False):
    """Parse one page; returns (cells, tables, blocks, class_counts[, elements])."""
    parser = PageParser(block_ids, class_tokens, text_classes)
    if html:
        try:
            parser.feed(whole_tags(html))
        except Exception:
            pass
        parser.finish()
    out = (parser.cells_out, parser.tables_out, parser.blocks_out, parser.class_counts)
    return (*out, parser.elements_out) if with_elements else out
