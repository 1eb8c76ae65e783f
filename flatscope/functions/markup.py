"""HTML table extraction. Spark has no HTML parser, so these UDFs run Python's parser on Arrow batches."""

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum colspan and rowspan allowed by the HTML standard.
_MAX_SPANS = {"colspan": 1000, "rowspan": 65534}


def parse_html_table(page: Column, css_class: str) -> Column:
    """Parse the first table with ``css_class`` into rows of trimmed text, repeating cells across their spans."""

    @F.pandas_udf(ArrayType(ArrayType(StringType())))
    def html_table(pages: pd.Series) -> pd.Series:
        return pages.map(
            lambda text: _expand_spans(_parse(_TableParser(css_class), text).rows)
        )

    return html_table(page)


def data_cells(fragment: Column) -> Column:
    """Extract the untrimmed text of every ``td`` cell, in document order."""

    @F.pandas_udf(ArrayType(StringType()))
    def html_cells(fragments: pd.Series) -> pd.Series:
        return fragments.map(
            lambda text: ["".join(parts) for parts in _parse(_CellParser(), text).cells]
        )

    return html_cells(fragment)


class LenientParser(HTMLParser):
    """HTML parser that treats a malformed ``<![`` section as a comment, as browsers do, instead of failing."""

    def parse_marked_section(self, i, report=1):
        try:
            end = super().parse_marked_section(i, report)
        except AssertionError:
            end = -1
        return end if end >= 0 else self.parse_bogus_comment(i, report)


class _TableParser(LenientParser):
    """Collects one table's rows as lists of (text parts, rowspan, colspan)."""

    def __init__(self, css_class: str):
        super().__init__()
        self.rows = []
        self._css_class = css_class
        self._found = False
        self._depth = 0
        self._text = None

    def handle_starttag(self, tag, attrs):
        attributes = dict(attrs)
        if tag == "table" and self._depth:
            self._depth += 1
        elif (
            tag == "table"
            and not self._found
            and self._css_class in (attributes.get("class") or "").split()
        ):
            self._found, self._depth = True, 1
        elif self._depth == 1 and tag == "tr":
            self._text = None
            self.rows.append([])
        elif self._depth == 1 and tag in ("td", "th") and self.rows:
            self._text = []
            self.rows[-1].append(
                (
                    self._text,
                    _parse_span(attributes, "rowspan"),
                    _parse_span(attributes, "colspan"),
                )
            )

    def handle_endtag(self, tag):
        if self._depth == 1 and tag in ("td", "th", "tr", "table"):
            self._text = None
        if self._depth and tag == "table":
            self._depth -= 1

    def handle_data(self, data):
        if self._text is not None:
            self._text.append(data)


class _CellParser(LenientParser):
    """Collects the text parts of every ``td``. Text in a nested table is also added to the enclosing cell."""

    def __init__(self):
        super().__init__()
        self.cells = []
        self._open_by_depth = [None]

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._open_by_depth.append(None)
        elif tag == "td":
            self.cells.append([])
            self._open_by_depth[-1] = self.cells[-1]
        elif tag in ("th", "tr"):
            self._open_by_depth[-1] = None

    def handle_endtag(self, tag):
        if tag == "table" and len(self._open_by_depth) > 1:
            self._open_by_depth.pop()
        elif tag in ("td", "tr"):
            self._open_by_depth[-1] = None

    def handle_data(self, data):
        for cell in self._open_by_depth:
            if cell is not None:
                cell.append(data)


def _parse(parser: LenientParser, text: str | None) -> LenientParser:
    parser.feed(text or "")
    parser.close()
    return parser


def _parse_span(attributes: dict, name: str) -> int:
    try:
        return min(max(int(attributes.get(name) or 1), 1), _MAX_SPANS[name])
    except ValueError:
        return 1


def _expand_spans(rows: list) -> list[list[str | None]]:
    grid = [{} for _ in rows]
    for row_idx, cells in enumerate(rows):
        col_idx = 0
        for parts, rowspan, colspan in cells:
            while col_idx in grid[row_idx]:
                col_idx += 1
            text_by_col = dict.fromkeys(
                range(col_idx, col_idx + colspan), "".join(parts).strip()
            )
            for spanned_row in grid[row_idx : row_idx + rowspan]:
                spanned_row.update(text_by_col)
    return [[row.get(i) for i in range(max(row, default=-1) + 1)] for row in grid]
