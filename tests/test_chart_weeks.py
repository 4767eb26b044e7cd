"""Repaired weeks, stays, row history and landing delays against SQL and plain models."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from hitparade.operators import history
from hitparade.plans import chart_weeks, replication
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_repair_and_stays(spark, which, request):
    data_dir = request.getfixturevalue(which)
    repaired = chart_weeks.chart_week_repair(spark, data_dir)
    assert_same_rows(repaired, duck(data_dir, chart_weeks.CHART_WEEK_REPAIR_SQL, ["chart_weeks"]))
    assert_same_rows(chart_weeks.stays(repaired), duck(data_dir, chart_weeks.NUMBER_ONE_STAYS_SQL, ["chart_weeks"]))
    kept, left_out = chart_weeks.one_entry_per_week(repaired)
    again = chart_weeks.one_spelling(kept, "artists")
    assert left_out.isEmpty() and again.exceptAll(repaired).isEmpty() and again.count() == repaired.count()


def test_broken_key_stops_publication(spark, tmp_path):
    rows = spark.createDataFrame([("C", datetime.date(2000, 1, 1)), ("C", datetime.date(2000, 1, 1))],
                                 "chart_code string, week_ending date")
    with pytest.raises(replication.KeyViolation):
        replication.publish_checked(rows, str(tmp_path / "weeks"))
    assert not (tmp_path / "weeks").exists()


def model(base, changes):
    """Versions by applying one change after another."""
    live = [[k, v, 0, None, None, None] for k, v in base]
    done = []
    for seq, action, k, v, file in changes:
        if action in ("U", "D") and k is not None:
            hit = [r for r in live if r[0] == k]
            live = [r for r in live if r[0] != k]
            done += [[*r[:3], seq, r[4], file] for r in hit]
            if action == "U":
                live += [[k, v, seq, None, file, None] for _ in hit]
        elif action == "I":
            live.append([k, v, seq, None, file, None])
    return sorted(map(tuple, live + done), key=str)


@pytest.mark.parametrize("stretch", [3, 10_000])
def test_row_history(spark, monkeypatch, stretch):
    """One key holds half of the changes made up here; short stretches split it."""
    monkeypatch.setattr(history, "STRETCH", stretch)
    rng = random.Random(8)
    key = lambda: rng.choice(["hot", "hot", "hot", "a", "b", None])
    base = [(key(), f"load {i}") for i in range(12)]
    changes = [(i, rng.choice("IIUUUDX"), key(), rng.choice([None, f"new {i}"]), f"f{i // 9}") for i in range(1, 80)]
    got = history.row_history(spark.createDataFrame(base, "k string, v string"),
                              spark.createDataFrame(changes, "seq long, action string, k string, v string, file_name string"),
                              ["k"], ["v"])
    assert sorted(map(tuple, got.collect()), key=str) == model(base, changes)


def test_current_versions_are_the_target(spark, odd_dir):
    found = replication.chart_week_history(spark, odd_dir).where("to_seq is null").select(*replication.TARGET_COLUMNS)
    target = replication.cdc_replicate(spark, odd_dir)
    assert found.count() == target.count() and found.exceptAll(target).isEmpty()


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_replication_lag(spark, which, request):
    got = replication.replication_lag(spark, request.getfixturevalue(which)).toPandas()
    known = got[got.captured_at.notna()]
    for row in got.itertuples():
        name = row.object_key.rsplit("/", 1)[-1]
        try:
            captured = datetime.datetime.strptime(name[:18] + "000", "%Y%m%d-%H%M%S%f")
        except ValueError:
            assert row.out_of_order is None
            continue
        assert row.captured_at == captured and row.lag_seconds == (row.landed_at - captured).total_seconds()
        assert row.out_of_order == ((known.captured_at > captured) & (known.landed_at < row.landed_at)).any()
    landing = replication.landing_files(spark, request.getfixturevalue(which))
    assert got.deliveries.sum() == landing.where(~F.col("object_key").rlike(r"(^|/)LOAD[^/]*$")).count()
