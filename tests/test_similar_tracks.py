"""Similar tracks against a comparison of all pairs."""

import random

import pytest

from hitparade.plans import similar_tracks as S
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_similar_tracks(spark, which, request):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(S.similar_tracks(spark, data_dir), duck(data_dir, S.SIMILAR_TRACKS_SQL, ["tracks"]))


def test_many_tracks_with_one_sound(spark):
    """Made-up tracks, a third of which sound the same; the others often tie."""
    rng = random.Random(3)
    sounds = [(500.0, 500.0, 500.0) if i % 3 == 0 else tuple(float(rng.randint(490, 510)) for _ in range(3)) for i in range(90)]
    points = [(f"t{i}", (i * 37) % 90, *sound) for i, sound in enumerate(sounds)]
    found = {}
    table = spark.createDataFrame(points, "track_id string, row_id long, danceability double, energy double, valence double")
    for r in S.most_similar(table).orderBy("track_id", "rank").collect():
        found.setdefault(r.track_id, []).append((r.rank, r.similar_track_id))
    for name, row, *sound in points:
        near = sorted((sum((a - b) ** 2 for a, b in zip(sound, other[2:])), other[1], other[0])
                      for other in points if other[0] != name)[:10]
        assert found[name] == [(i, other[2]) for i, other in enumerate(near, 1)]
    few = S.most_similar(table.limit(3)).groupBy("track_id").count().collect()
    assert [r["count"] for r in few] == [2, 2, 2]


def test_track_without_an_id_and_plan_without_lists(spark):
    """Made-up tracks in a row; one of them has no id, so it gets no list and is left out of the others' lists."""
    points = [(None if i == 5 else f"t{i}", i, float(i // 2), 0.0, 0.0) for i in range(14)]
    table = spark.createDataFrame(points, "track_id string, row_id long, danceability double, energy double, valence double")
    near = S.most_similar(table)
    found = {}
    for r in near.orderBy("track_id", "rank").collect():
        found.setdefault(r.track_id, []).append((r.rank, r.similar_track_id))
    assert sorted(found) == sorted(name for name, *_ in points if name)
    for name, row, sound, *_ in points:
        if name:
            nearest = sorted((abs(sound - other[2]), other[1], other[0]) for other in points)[:11]
            others = [x[2] for x in nearest if x[2] not in (None, name)][:10]
            assert found[name] == list(enumerate(others, 1))
    # Lists of names would be sorted and held whole in each task.
    assert "collect_list" not in near._jdf.queryExecution().optimizedPlan().toString()
