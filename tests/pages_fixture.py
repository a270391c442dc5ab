"""Captured pages rendered from known values, in the site's three layouts.

All names, ids and values are made up for the tests.
"""

from __future__ import annotations

import html

HEAD = "<html><head><style>td{padding:2px}</style><script>var t='<td>not a cell</td>';</script></head><body>"


def results_page(rows, map_link=True, extra_class_rows=0):
    lead = (
        '<tr><td colspan="8" class="SearchResults">Search Results</td></tr>'
        '<tr><td colspan="8">Street Name begins with M</td></tr>'
        '<tr><td colspan="8">&nbsp;</td></tr>'
        '<tr class="SearchResults"><td>Parcel ID</td><td>Tax Map ID</td><td>Owner</td><td>Address</td>'
        '<td>Sale Date</td><td>Sale Price</td><td>Land Use</td><td></td></tr>'
    )
    body = ""
    for row in rows:
        cells = "".join(f"<td>{html.escape(v)}</td>" for v in row)
        if map_link:
            cells += '<td><a href="#">Map Link</a></td>'
        body += f'<tr class="SearchResults">{cells}</tr>'
    extra = '<span class="x SearchResults"></span>' * extra_class_rows
    return f'{HEAD}<form id="Form1"><table><tr><td><center><table>{lead}{body}</table></center></td></tr></table></form>{extra}</body></html>'


def residential_page(pairs):
    body = "".join(
        f'<tr><td class="DataletSideHeading">{html.escape(k)}</td><td class="DataletData">{html.escape(v)}</td></tr>'
        for k, v in pairs
    )
    return f'{HEAD}<form id="Form1"><table class="DataletTable" id="Residential">{body}</table></form></body></html>'


def site_page(lines, history=None):
    block = "<br>\n".join(lines)
    table = ""
    if history is not None:
        rows = "".join("<tr>" + "".join(f"<td>{html.escape(c)}</td>" for c in r) + "</tr>" for r in history)
        table = f'<table id="Owner History" class="DataletTable">{rows}</table>'
    return f'{HEAD}<form id="Form1"><div id="Parcel" class="DataletBlock"><span>Parcel</span><br>\n{block}</div>{table}</form></body></html>'


ERROR_PAGE = f"{HEAD}<h1>Server Error in '/' Application.</h1><p>Runtime Error</p></body></html>"
