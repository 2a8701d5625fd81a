"""Anchor extraction from landing pages, in Arrow batches.

``html.parser`` builds no tree, so the parser tracks the stack of open ``<div>``
elements itself. An anchor counts when any open div is a file panel (its class
attribute equals the panel class exactly); its ``href`` arrives with entities decoded.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PANEL_TAG = "div"
PANEL_CLASS = "panel panel-info"


class _PanelAnchors(HTMLParser):
    def __init__(self, tag: str, css_class: str):
        super().__init__(convert_charrefs=True)
        self.tag = tag
        self.css_class = css_class
        self.stack: list[bool] = []
        self.open_panels = 0
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == self.tag:
            cls = next((v for k, v in attrs if k == "class"), None)
            is_panel = cls == self.css_class
            self.stack.append(is_panel)
            self.open_panels += is_panel
        elif tag == "a" and self.open_panels:
            href = next((v for k, v in attrs if k == "href"), None)
            if href:
                self.hrefs.append(href)

    def handle_startendtag(self, tag, attrs):
        if tag == "a":
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == self.tag and self.stack:
            self.open_panels -= self.stack.pop()


def panel_hrefs_of(html: str | None, tag: str = PANEL_TAG, css_class: str = PANEL_CLASS) -> list[str] | None:
    """Non-empty hrefs of anchors inside the file panel(s) of one page, in order."""
    if html is None:
        return None
    parser = _PanelAnchors(tag, css_class)
    try:
        parser.feed(html)
        parser.close()
    except Exception:
        pass
    return parser.hrefs


def with_panel_hrefs(df: DataFrame, html_col: str = "html", out_col: str = "hrefs",
                     tag: str = PANEL_TAG, css_class: str = PANEL_CLASS, keep_html: bool = False) -> DataFrame:
    """Add ``hrefs`` (array<string>) from the panel anchors of ``html_col``."""
    fields = [f for f in df.schema.fields if keep_html or f.name != html_col]
    schema = T.StructType(fields + [T.StructField(out_col, T.ArrayType(T.StringType(), False), True)])
    names = [f.name for f in fields]

    def run(batches):
        for batch in batches:
            hrefs = [panel_hrefs_of(h, tag, css_class) for h in batch.column(html_col).to_pylist()]
            arrays = [batch.column(n) for n in names] + [pa.array(hrefs, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(arrays, names=names + [out_col])

    return df.mapInArrow(run, schema)
