"""Replication jobs against a line-by-line model written in plain Python."""

import datetime
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hitparade.operators import cdc
from hitparade.plans import replication as R
from tests.oracle import assert_same_rows

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
INT = re.compile(r"^[+-]?[0-9]+$")


def split_csv(line):
    """Fields of one CSV line; None for an empty unquoted field."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            closed = False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            if closed and (j == n or line[j] == ","):
                out.append("".join(buf))
                i = j
            else:
                k = line.find(",", i)
                k = n if k < 0 else k
                out.append(line[i:k])
                i = k
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            out.append(line[i:k] or None)
            i = k
        if i >= n:
            break
        i += 1
        if i == n:
            out.append(None)
            break
    return out


def to_date(s):
    if s is None or not ISO.match(s):
        return None
    try:
        return datetime.date.fromisoformat(s)
    except ValueError:
        return None


def to_int(s):
    if s is None or not INT.match(s):
        return None
    v = int(s)
    return v if -2**31 <= v < 2**31 else None


def model(data_dir):
    landing = pq.read_table(f"{data_dir}/landing_files.parquet").to_pandas()
    landing = landing.sort_values(["landed_at", "file_id"])
    first = landing.drop_duplicates("object_key", keep="first")
    load, changes, bad = [], [], []
    for rec in first.itertuples():
        name = rec.object_key.rsplit("/", 1)[-1]
        kind = "load" if name.startswith("LOAD") else "change"
        for no, line in enumerate(rec.body.split("\n"), start=1):
            if line == "":
                continue
            f = split_csv(line)
            shift = 1 if kind == "change" else 0
            g = f + [None] * 7

            def typed():
                return (g[shift], to_date(g[shift + 1]), g[shift + 2], g[shift + 3], to_int(g[shift + 4]))
            if kind == "load":
                load.append((name, no) + typed())
            else:
                changes.append((name, rec.object_key, no, g[0]) + typed())
            reason = None
            if len(f) != 5 + shift:
                reason = "fields"
            elif g[shift + 1] not in (None, "") and to_date(g[shift + 1]) is None:
                reason = "date"
            elif g[shift + 4] not in (None, "") and to_int(g[shift + 4]) is None:
                reason = "sales"
            elif kind == "change" and g[0] not in ("I", "U", "D"):
                reason = "action"
            if reason:
                bad.append((name, no, kind, line, reason))
    changes.sort(key=lambda r: (r[0], r[1], r[2]))
    changes = [(i + 1, r[0], r[2]) + r[3:] for i, r in enumerate(changes)]
    return load, changes, bad


def apply_sequential(rows, changes, update_idx):
    rows = [list(r) for r in rows]
    for ch in changes:
        action, vals = ch[3], list(ch[4:])
        key = vals[:2]
        if action == "I":
            rows.append(vals)
        elif action in ("U", "D") and None not in key:
            if action == "D":
                rows = [r for r in rows if r[:2] != key]
            else:
                for r in rows:
                    if r[:2] == key:
                        for i in update_idx:
                            r[i] = vals[i]
    return [tuple(r) for r in rows]


COLS = ["chart_code", "week_ending", "song", "artists", "sales"]


@pytest.fixture(scope="module", params=["sf_dir", "odd_dir"])
def case(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, model(data_dir)


def test_read_full_load(spark, case):
    data_dir, (load, _, _) = case
    exp = pd.DataFrame(load, columns=["file_name", "line_no"] + COLS)
    assert_same_rows(R.read_full_load(spark, data_dir), exp)


def test_read_change_files(spark, case):
    data_dir, (_, changes, _) = case
    exp = pd.DataFrame(changes, columns=["seq", "file_name", "line_no", "action"] + COLS)
    assert_same_rows(R.read_change_files(spark, data_dir), exp)


def test_bad_lines(spark, case):
    data_dir, (_, _, bad) = case
    exp = pd.DataFrame(bad, columns=["file_name", "line_no", "kind", "line", "reason"])
    assert_same_rows(R.cdc_bad_lines(spark, data_dir), exp)


def _base(load):
    return [r[2:] for r in load]


def test_full_load_publish(spark, case):
    data_dir, (load, _, _) = case
    assert_same_rows(R.full_load_publish(spark, data_dir), pd.DataFrame(_base(load), columns=COLS))


@pytest.mark.parametrize("name,actions,update_idx", [
    ("apply_changes", ("I", "U", "D"), [2, 3, 4]),
    ("cdc_replicate", ("I", "U", "D"), [3]),
    ("apply_artist_updates", ("U",), [3]),
    ("apply_inserts", ("I",), []),
    ("apply_deletes", ("D",), []),
])
def test_apply_matches_sequential_model(spark, case, name, actions, update_idx):
    data_dir, (load, changes, _) = case
    chosen = [c for c in changes if c[3] in actions]
    exp = pd.DataFrame(apply_sequential(_base(load), chosen, update_idx), columns=COLS)
    assert_same_rows(getattr(R, name)(spark, data_dir), exp)


def test_capture_changes_round_trip(spark, case):
    data_dir, _ = case
    feed = R.capture_changes(spark, data_dir)
    before = R.full_load_publish(spark, data_dir)
    after = R.cdc_replicate(spark, data_dir)
    bad = cdc.capture_exclusions(before, after, R.KEY).select(*R.KEY).distinct()
    seq_feed = feed.withColumn("seq", F.lit(1).cast("bigint"))
    rebuilt = cdc.apply_changes(before, seq_feed, R.KEY, R.VALUE_COLUMNS)

    def clean(df):
        ok = df.where(F.col("chart_code").isNotNull() & F.col("week_ending").isNotNull())
        return ok.join(bad, R.KEY, "left_anti")
    assert_same_rows(clean(rebuilt), clean(after).toPandas())


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql,table", [
    (R.route_landing_files, R.ROUTE_LANDING_FILES_SQL, "landing_files"),
    (R.chart_week_key_check, R.CHART_WEEK_KEY_CHECK_SQL, "chart_weeks"),
    (R.chart_dml_edits, R.CHART_DML_EDITS_SQL, "chart_weeks"),
], ids=["route_landing_files", "chart_week_key_check", "chart_dml_edits"])
def test_matches_sql(spark, request, which, query, sql, table):
    from tests.oracle import duck
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), duck(data_dir, sql, [table]))
