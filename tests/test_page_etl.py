"""Chart-page extraction on hand-written pages with the awkward cases."""

import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hitparade.plans import page_etl as P
from hitparade.sources import html_cells
from hitparade.sources.html_cells import table_cells

# Made-up pages for the test: a navigation table first, merged cells, nested
# markup, entities, footnotes, a title holding a month name, an all-digit
# artist and an impossible date.
PAGE_A = """<html><body>
<table class="navbox"><tr><td>1998</td><td>2000</td></tr></table>
<table class="wikitable numberones charttable"><thead><tr><th>Week</th><th>Song</th></tr></thead>
<tbody><tr><th>Week ending</th><th>Song</th><th>Artist</th><th>Sales</th></tr>
<tr><td>4 January</td><td rowspan="2">"<a href="/x">May Day</a>"</td><td rowspan="2">Salt &amp; Pepper</td><td>120,450
</td></tr>
<tr><td>11 January</td><td>98,000<sup>[3]</sup>
</td></tr>
<tr><td> 18 January</td><td>"Next"</td><td>213</td><td>98,000
</td></tr>
<tr><td>31 June</td><td>7,000
</td></tr>
</tbody></table>
<table class="charttable numberones"><tr><td>5 May</td></tr></table>
</body></html>"""

PAGE_B = """<table class="numberones charttable"><tbody>
<tr><td>7 March</td><td>1,000
</td></tr>
<tr><td>14 March</td><td>"Solo"</td><td>Ann</td><td>[3]</td></tr>
</tbody></table>"""

PAGE_C = "<html><body><p>No chart here.</p><table class='charttable'><tr><td>x</td></tr></table></body></html>"


def test_cells_leave_in_small_batches():
    n, each = 5000, len(table_cells(PAGE_A))
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(n)), "html": [PAGE_A] * n})
    sizes = [b.num_rows for b in html_cells._cells_of_batches(iter([pages]))]
    assert sum(sizes) == n * each and max(sizes) < html_cells.BATCH_CELLS + each


def test_table_cells_by_hand():
    cells = table_cells(PAGE_A)
    assert cells[0] == "4 January"
    assert cells[1] == '"May Day"'
    assert cells[2] == "Salt & Pepper"
    assert cells[3] == "120,450\n"
    assert cells[5] == "98,000[3]\n"
    assert "Week ending" not in cells and "1998" not in cells
    assert "5 May" not in cells
    assert table_cells(PAGE_C) == []


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(1, "u1", "Testland", 1999, datetime.datetime(2026, 1, 1), 200, PAGE_A),
            (2, "u2", "Testland", 2000, datetime.datetime(2026, 1, 1), 200, PAGE_B),
            (3, "u3", "Testland", 2001, datetime.datetime(2026, 1, 1), 200, PAGE_C),
            (4, "u1", "Testland", 1999, datetime.datetime(2025, 1, 1), 200, PAGE_B),
            (5, "u4", "Testland", 2002, datetime.datetime(2026, 1, 1), 503, None)]
    schema = ("page_id bigint, url string, market string, chart_year int, fetched_at timestamp_ntz, "
              "http_status int, html string")
    return spark.createDataFrame(rows, schema)


def test_typed_weeks_by_hand(pages):
    good = P.latest_good_fetches(pages)
    assert sorted(r.page_id for r in good.collect()) == [1, 2, 3]
    rows = {(r.page_id, r.pos): r for r in P.typed_weeks(good).collect()}
    a1, a2, a3, a4 = (rows[(1, i)] for i in range(1, 5))
    assert (a1.week_ending, a1.song, a1.artists, a1.sales) == (
        datetime.date(1999, 1, 4), "May Day", "Salt & Pepper", 120450)
    assert (a2.song, a2.artists, a2.sales) == ("May Day", "Salt & Pepper", None)
    assert (a3.week_ending, a3.song, a3.artists, a3.sales) == (
        datetime.date(1999, 1, 18), "Next", "213", 98000)
    assert (a4.week_ending, a4.song, a4.artists, a4.sales) == (None, "Next", "213", 7000)
    b1, b2 = rows[(2, 1)], rows[(2, 2)]
    assert (b1.song, b1.artists, b1.sales) == (None, None, 1000)
    assert (b2.song, b2.artists, b2.sales) == ("Solo", "Ann", None)
    assert not any(k[0] == 3 for k in rows)
    missing = [r.page_id for r in P.pages_without_table(good).collect()]
    assert missing == [3]


def test_records_match_date_cells(spark, sf_dir):
    cells = P.cell_roles(spark, sf_dir)
    recs = P.cells_to_records(spark, sf_dir)
    dates = cells.where(F.col("role") == "date").count()
    assert recs.count() == dates
    filled = P.fill_merged_cells(spark, sf_dir)
    # A filled value always appears on its own page.
    own = recs.select("page_id", F.col("title_text").alias("t")).where("t IS NOT NULL").distinct()
    bad = (filled.select("page_id", F.col("title_text").alias("t")).where("t IS NOT NULL")
           .join(own, ["page_id", "t"], "left_anti"))
    assert bad.count() == 0


def test_page_etl_runs(spark, sf_dir):
    out = P.chart_page_etl(spark, sf_dir)
    assert out.columns == ["page_id", "pos", "market", "chart_year", "week_ending", "song",
                           "artists", "sales"]
    assert out.count() > 0
    months = P.page_chart_monthly_average(spark, sf_dir)
    assert months.count() <= 12
