"""Incremental replication against the batch job, on landing files made up for these tests."""

import datetime
import random

import pytest

from hitparade.plans.replication import replicate
from hitparade.session import work_path
from hitparade.sources.bucketed import last_published
from hitparade.streaming import replicate as S


def landing_rows(load_at):
    """Seven change files in mixed order, one delivered twice; a full load lands at ``load_at``, if at all."""
    rng = random.Random(4)
    line = lambda: f"C{rng.randrange(6)},2000-01-{rng.choice(['01', '08', '15', 'xx'])},song {rng.randrange(5)},\"a, {rng.randrange(9)}\",{rng.randrange(99)}"
    files = [(f"x/2025010{n}-000000000", "".join(f"{rng.choice(['I', 'U', 'U', 'D', 'X'])},{line()}\n" for _ in range(12)))
             for n in (3, 1, 6, 2, 5, 4, 7)]
    files.append(files[1])
    if load_at is not None:
        files.insert(load_at, ("x/LOAD00000001", "".join(line() + "\n" for _ in range(20))))
    day = datetime.datetime(2025, 2, 1)
    return [(i, "landing", day + datetime.timedelta(hours=i), key, len(body), body) for i, (key, body) in enumerate(files)]


def key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("load_at,cuts", [(0, [2, 5]), (4, [1, 2, 6]), (None, [3])])
def test_batches_end_like_one_job(spark, load_at, cuts):
    rows = landing_rows(load_at)
    run = work_path(spark, "stream_test")
    target, state = f"{run}/target", f"{run}/state"
    frames = [spark.createDataFrame(rows[a:b], S.LANDING_SCHEMA) for a, b in zip([0, *cuts], [*cuts, len(rows)])]
    apply = S._apply_batch(target, state)
    for n, frame in enumerate(frames):
        apply(frame, n)
        apply(frame, n)
    S.release_held_changes(spark, target, state)
    assert last_published(spark, target) == len(frames)
    whole = replicate(spark.createDataFrame(rows, S.LANDING_SCHEMA), f"{run}/whole", f"{run}/reports")
    assert sorted(S.read_target(spark, target).collect(), key=key) == sorted(whole.collect(), key=key)


def test_untouched_buckets_are_not_written(spark):
    run = work_path(spark, "stream_test")
    apply = S._apply_batch(f"{run}/target", f"{run}/state")
    row = lambda i, key, body: spark.createDataFrame([(i, "b", None, key, 1, body)], S.LANDING_SCHEMA)
    apply(row(0, "LOAD1", "".join(f"C{i},2000-01-01,s,a,1\n" for i in range(200))), 0)
    apply(row(1, "20250101", "U,C7,2000-01-01,s,new,1\n"), 1)
    parts = {r["part"] for r in spark.read.parquet(f"{run}/target/manifest/v=0000000002").collect()}
    buckets = spark.read.parquet(f"{run}/target/rows/part=2").select("bucket").distinct().count()
    assert parts == {1, 2} and buckets == 1
    assert S.read_target(spark, f"{run}/target").where("artists = 'new'").count() == 1
    assert S.read_target(spark, f"{run}/target").count() == 200
