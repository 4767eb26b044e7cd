"""Extract the cells of a page's number-ones table from raw HTML.

HTML has to be parsed, which no Spark expression does, so this is the one
place where Python runs per row: ``mapInArrow`` streams batches of
``(page_id, html)`` through the standard library's ``html.parser`` on the
executors and returns one row per cell.  One page at a time becomes a Python
text, and cells leave in small batches, so a task's memory does not grow with
the number of pages.  Everything after the cells (roles, records, fills, typing)
is plain Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

CELL_SCHEMA = "page_id bigint, pos int, text string"
#: Cells are handed back to Spark once this many are held, after whole pages.
BATCH_CELLS = 10_000
CHART_CLASSES = ("charttable", "numberones")


class _ChartTableCells(HTMLParser):
    """Collect the ``td`` texts of the first table whose classes include all ``wanted``."""

    def __init__(self, wanted=CHART_CLASSES):
        super().__init__(convert_charrefs=True)
        self.wanted = set(wanted)
        self.cells: list[str] = []
        self.found = False
        self.done = False
        self.table_depth = 0      # depth of nested tables inside the chart table
        self.section = None       # thead / tbody / tfoot of the chart table
        self.cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if not self.found:
            if tag == "table":
                classes = (dict(attrs).get("class") or "").split()
                if self.wanted.issubset(classes):
                    self.found = True
                    self.table_depth = 1
            return
        if tag == "table":
            self.table_depth += 1
            return
        if self.table_depth != 1:
            return
        if tag in ("thead", "tbody", "tfoot"):
            self._close_cell()
            self.section = tag
        elif tag == "tr":
            self._close_cell()
        elif tag in ("td", "th"):
            self._close_cell()
            if tag == "td" and self.section not in ("thead", "tfoot"):
                self.cell = []

    def handle_endtag(self, tag):
        if self.done or not self.found:
            return
        if tag == "table":
            self.table_depth -= 1
            if self.table_depth == 0:
                self._close_cell()
                self.done = True
            return
        if self.table_depth != 1:
            return
        if tag in ("td", "th", "tr"):
            self._close_cell()
        elif tag in ("thead", "tbody", "tfoot"):
            self._close_cell()
            self.section = None

    def handle_data(self, data):
        if self.cell is not None and not self.done:
            self.cell.append(data)

    def _close_cell(self):
        if self.cell is not None:
            self.cells.append("".join(self.cell))
            self.cell = None


def table_cells(html: str, wanted=CHART_CLASSES) -> list[str]:
    """Texts of the data cells of the first table carrying every class in ``wanted``."""
    parser = _ChartTableCells(wanted)
    parser.feed(html)
    parser.close()
    parser._close_cell()
    return parser.cells


def _cells_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, positions, texts = [], [], []

    def held() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"page_id": pa.array(ids, pa.int64()), "pos": pa.array(positions, pa.int32()),
                                           "text": pa.array(texts, pa.string())})

    for batch in batches:
        for page_id, html in zip(batch.column("page_id"), batch.column("html")):
            cells = table_cells(html.as_py()) if html.is_valid else []
            ids += [page_id.as_py()] * len(cells)
            positions += range(1, len(cells) + 1)
            texts += cells
            if len(ids) >= BATCH_CELLS:
                yield held()
                ids, positions, texts = [], [], []
    yield held()


def extract_table_cells(pages: DataFrame) -> DataFrame:
    """``(page_id, pos, text)`` for every data cell of each page's number-ones table.

    Only ``page_id`` and ``html`` reach Python.  A page without such a table,
    or with null html, gives no rows.
    """
    return (pages.select("page_id", "html").where("html IS NOT NULL")
            .mapInArrow(_cells_of_batches, CELL_SCHEMA))
