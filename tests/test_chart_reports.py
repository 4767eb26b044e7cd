import pytest

from hitparade.plans import chart_reports as R
from tests.oracle import assert_same_rows, duck

CASES = [
    (R.best_week, R.BEST_WEEK_SQL),
    (R.worst_week, R.WORST_WEEK_SQL),
    (R.average_weekly_sales, R.AVERAGE_WEEKLY_SALES_SQL),
    (R.one_word_artists, R.ONE_WORD_ARTISTS_SQL),
    (R.weeks_above_average, R.WEEKS_ABOVE_AVERAGE_SQL),
    (R.multi_week_songs, R.MULTI_WEEK_SONGS_SQL),
    (R.distinct_song_artists, R.DISTINCT_SONG_ARTISTS_SQL),
    (R.top_songs_by_sales, R.TOP_SONGS_BY_SALES_SQL),
    (R.bottom_songs_by_sales, R.BOTTOM_SONGS_BY_SALES_SQL),
    (R.top_artists_by_weeks, R.TOP_ARTISTS_BY_WEEKS_SQL),
    (R.cumulative_sales_share, R.CUMULATIVE_SALES_SHARE_SQL),
    (R.monthly_average_sales, R.MONTHLY_AVERAGE_SALES_SQL),
    (R.quarterly_average_sales, R.QUARTERLY_AVERAGE_SALES_SQL),
    (R.top_weeks_per_quarter, R.TOP_WEEKS_PER_QUARTER_SQL),
]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), duck(data_dir, sql, ["chart_weeks"]))
