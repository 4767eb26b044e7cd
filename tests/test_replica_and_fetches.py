"""The empty first version of the replica and the report on page fetches."""

from collections import Counter

from hitparade.plans import page_etl, replication


def test_replica_is_readable_before_its_first_load(spark, tiny_dir):
    rows = replication.replica_table_create(spark, tiny_dir).orderBy("version", "position").collect()
    names = [f.split() for f in replication.TARGET_SCHEMA.split(", ")]
    loaded = replication.full_load_publish(spark, tiny_dir).count()
    assert [tuple(r) for r in rows] == [(v, i, *column, n) for v, n in ((0, 0), (1, loaded))
                                        for i, column in enumerate(names, 1)]


def test_page_fetch_report(spark, tiny_dir):
    filled = {r.page_id for r in page_etl.page_table_cells(spark, tiny_dir).select("page_id").distinct().collect()}
    latest = {}
    for p in page_etl.chart_pages(spark, tiny_dir).collect():
        good = p.http_status == 200 and p.html is not None
        latest[p.url] = max(latest.get(p.url, ()), (good, p.fetched_at, p.page_id, p.http_status, p.market, p.chart_year))
    want = Counter()
    for good, _, page, status, market, year in latest.values():
        failed = {404: "not_found", 503: "unavailable"}.get(status, "other")
        want[market, year, ("ok" if page in filled else "no_table") if good else failed] += 1
    got = Counter()
    for r in page_etl.page_fetch_report(spark, tiny_dir).collect():
        parts = {o: r[o] for o in ("ok", "no_table", "not_found", "unavailable", "other")}
        assert r.urls == sum(parts.values()) and r.refetch == r.urls - r.ok
        got.update({(r.market, r.chart_year, o): n for o, n in parts.items() if n})
    assert got == want
