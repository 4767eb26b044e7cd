import pytest

from hitparade.plans import track_profile as T
from tests.oracle import assert_same_rows, duck

CASES = [
    (T.track_null_profile, T.TRACK_NULL_PROFILE_SQL),
    (T.track_feature_summary, T.TRACK_FEATURE_SUMMARY_SQL),
    (T.genre_counts, T.GENRE_COUNTS_SQL),
    (T.genres_per_track, T.GENRES_PER_TRACK_SQL),
    (T.first_tracks, T.FIRST_TRACKS_SQL),
    (T.nameless_tracks, T.NAMELESS_TRACKS_SQL),
    (T.track_dedupe, T.TRACK_DEDUPE_SQL),
    (T.danceability_classes, T.DANCEABILITY_CLASSES_SQL),
    (T.track_training_table, T.TRACK_TRAINING_TABLE_SQL),
]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), duck(data_dir, sql, ["tracks"]))


def test_shape(spark, sf_dir):
    rows = T.track_shape(spark, sf_dir).orderBy("position").collect()
    assert [r.column_name for r in rows] == T.ALL_COLUMNS
    assert rows[0].data_type == "bigint" and rows[1].data_type == "string"
    assert {r.row_count for r in rows} == {10000} and {r.column_count for r in rows} == {21}


def test_approx_summary_within_rank_bound(spark, odd_dir):
    exact = {r.column_name: r for r in T.track_feature_summary(spark, odd_dir).collect()}
    approx = {r.column_name: r for r in T.track_feature_summary_approx(spark, odd_dir).collect()}
    tr = T.tracks(spark, odd_dir).toPandas()
    for c, e in exact.items():
        a = approx[c]
        assert (a["count"], a["min"], a["max"]) == (e["count"], e["min"], e["max"])
        vals = tr[c].astype("float64").dropna().sort_values().tolist()
        assert len(vals) == a["count"]
        n = len(vals)
        for q, v in ((0.25, a.p25), (0.5, a.p50), (0.75, a.p75)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.001 * n + 1


def test_correlations_symmetric(spark, sf_dir):
    rows = {(r.col_a, r.col_b): r.r for r in T.feature_correlations(spark, sf_dir).collect()}
    assert len(rows) == len(T.CORRELATION_COLUMNS) ** 2
    for (a, b), r in rows.items():
        assert rows[(b, a)] == r
        if a == b and r is not None:
            assert r == 1.0
    top = T.rank_features(spark, sf_dir).orderBy("position").collect()
    assert [t.position for t in top] == [1, 2, 3, 4]
    assert top[0].r >= top[-1].r
