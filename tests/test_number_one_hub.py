"""The hub of number-one weeks and the gaps of chart pages against SQL over what they are built from."""

import duckdb
import pytest

from hitparade.plans import chart_weeks, number_one_hub, page_etl, replication
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_hub_and_page_gaps(spark, which, request):
    data_dir = request.getfixturevalue(which)
    pages = page_etl.chart_pages(spark, data_dir)
    weeks = {"page_weeks": page_etl.chart_page_etl(spark, data_dir),
             "repaired_weeks": chart_weeks.chart_week_repair(spark, data_dir),
             "replicated_weeks": replication.cdc_replicate(spark, data_dir)}
    tables = duckdb.connect()
    for name, table in (weeks | {"chart_pages": pages.drop("html")}).items():
        tables.register(name, table.toArrow())
    assert_same_rows(page_etl.incomplete_weeks(weeks["page_weeks"]), tables.sql(page_etl.CHART_PAGE_GAPS_SQL).df())
    hub = number_one_hub.number_one_hub(spark, data_dir)
    assert_same_rows(hub, tables.sql(number_one_hub.NUMBER_ONE_HUB_SQL).df())
    sources = [number_one_hub.page_rows(weeks["page_weeks"], pages), number_one_hub.entry_rows(weeks["repaired_weeks"]),
               number_one_hub.replica_rows(weeks["replicated_weeks"])]
    out = sum(r["rows"] for r in number_one_hub.left_out(sources).collect())
    assert out + hub.count() == sum(table.count() for table in weeks.values())
