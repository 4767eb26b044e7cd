"""Replication of the chart table from change-capture landing files.

The landing table holds full loads (``LOAD...`` files) and change files.  The
batch job reads every delivered file once, applies the full load and then all
changes in capture order (file name, then line), checks the key and publishes
the target as a new complete version beside a quarantine of bad lines.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import quarter_label
from ..operators import analytics as A
from ..operators import cdc
from ..operators.history import row_history
from ..operators.profile import table_shape
from ..session import work_path
from ..sources import landing as L
from ..sources.tables import read_table
from ..sources.versioned import create_table, publish_next, publish_version, read_version

log = logging.getLogger(__name__)

KEY = ["chart_code", "week_ending"]
VALUE_COLUMNS = ["song", "artists", "sales"]
TARGET_COLUMNS = KEY + VALUE_COLUMNS
TARGET_SCHEMA = "chart_code string, week_ending date, song string, artists string, sales int"
# The replicated source applies an update to the artist credit only.
REPLICATED_UPDATE_COLUMNS = ["artists"]


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def route_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery with its file name, kind (load or change) and whether it is the first."""
    return L.route_landing_files(landing_files(spark, data_dir))


def read_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the full-load files, one per non-empty line."""
    return L.read_full_load(landing_files(spark, data_dir))


def read_change_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed change rows numbered by ``seq`` in capture order."""
    return L.read_change_files(landing_files(spark, data_dir))


def cdc_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines failing their file's layout or types, with the reason; written to a quarantine table."""
    bad = L.bad_lines(landing_files(spark, data_dir))
    quarantine = work_path(spark, "quarantine")
    bad.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine).drop("mistyped")


def _load_rows(landing: DataFrame) -> DataFrame:
    return L.read_full_load(landing).select(*TARGET_COLUMNS)


def report_key(df: DataFrame, report_dir: str | None = None) -> int:
    """Write the key violations of ``df`` (when ``report_dir`` is given) and return their count."""
    violations = cdc.key_violations(df, KEY)
    if report_dir:
        violations.write.mode("overwrite").parquet(report_dir)
        count = df.sparkSession.read.parquet(report_dir).count()
    else:
        count = violations.count()
    if count:
        log.warning("%d key groups are duplicated or have a null key part", count)
    return count


def full_load_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the target with the full-load snapshot, published as a new version.

    The key is checked and the violations are reported beside the target; the
    snapshot is published as it is, repeated rows included.
    """
    snapshot = _load_rows(landing_files(spark, data_dir))
    run = work_path(spark, "full_load")
    report_key(snapshot, f"{run}/key_report")
    publish_next(snapshot, f"{run}/target")
    return read_version(spark, f"{run}/target")


def replica_table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the target empty, then load it; one row per version and column with its type and row count."""
    table = work_path(spark, "replica")
    create_table(spark, table, TARGET_SCHEMA)
    publish_version(_load_rows(landing_files(spark, data_dir)).to(read_version(spark, table, 0).schema), table, 1)
    versions = [table_shape(read_version(spark, table, v)).select(
        F.lit(v).alias("version"), "position", "column_name", "data_type", "row_count") for v in (0, 1)]
    return versions[0].unionByName(versions[1])


def apply_artist_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded target after the update lines only: the last update per key sets the artist."""
    landing = landing_files(spark, data_dir)
    return cdc.apply_updates(_load_rows(landing), L.read_change_files(landing), KEY,
                             REPLICATED_UPDATE_COLUMNS)


def apply_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded target plus every insert line."""
    landing = landing_files(spark, data_dir)
    return cdc.apply_inserts(_load_rows(landing), L.read_change_files(landing))


def apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded target without rows whose key a delete line names."""
    landing = landing_files(spark, data_dir)
    return cdc.apply_deletes(_load_rows(landing), L.read_change_files(landing), KEY)


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded target after all inserts, updates (of every non-key column) and deletes in order."""
    landing = landing_files(spark, data_dir)
    return cdc.apply_changes(_load_rows(landing), L.read_change_files(landing), KEY, VALUE_COLUMNS)


def replicate(landing: DataFrame, target_dir: str, report_dir: str) -> DataFrame:
    """Replicate the source table from ``landing`` and publish it under ``target_dir``.

    Writes the quarantine of bad lines and the key report under ``report_dir``,
    then publishes the target as the next complete version and returns it.
    """
    spark = landing.sparkSession
    L.bad_lines(landing).write.mode("overwrite").parquet(f"{report_dir}/quarantine")
    failed = spark.read.parquet(f"{report_dir}/quarantine").where("mistyped").count()
    if failed:
        log.warning("%d landing lines have a field failing its type", failed)
    target = cdc.apply_changes(_load_rows(landing), L.read_change_files(landing), KEY,
                               REPLICATED_UPDATE_COLUMNS)
    staged = f"{report_dir}/staged_target"
    target.write.mode("overwrite").parquet(staged)
    staged_df = spark.read.parquet(staged)
    report_key(staged_df, f"{report_dir}/key_report")
    publish_next(staged_df, target_dir)
    return read_version(spark, target_dir)


def cdc_replicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the chart table from its landing files and return the published target."""
    run = work_path(spark, "replication")
    return replicate(landing_files(spark, data_dir), f"{run}/target", f"{run}/reports")


def chart_week_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every replicated row, with the changes that began and ended it."""
    landing = landing_files(spark, data_dir)
    path = work_path(spark, "history_changes")
    L.read_change_files(landing).write.parquet(path)
    return row_history(_load_rows(landing), spark.read.parquet(path), KEY, REPLICATED_UPDATE_COLUMNS)


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per change file the delay from capture to landing, and whether a later capture landed earlier."""
    return L.landing_delays(landing_files(spark, data_dir))


def capture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net insert / update / delete feed from the loaded snapshot to the replicated target."""
    landing = landing_files(spark, data_dir)
    before = _load_rows(landing)
    after = cdc_replicate(spark, data_dir)
    run = work_path(spark, "capture")
    cdc.capture_exclusions(before, after, KEY).write.mode("overwrite").parquet(f"{run}/excluded_keys")
    return cdc.capture_changes(before, after, KEY, VALUE_COLUMNS)


def replicated_top_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five sales weeks per quarter of the freshly replicated target, ties kept."""
    target = cdc_replicate(spark, data_dir)
    ranked = A.top_n_per_group(target, quarter_label(F.col("week_ending")), "sales", 5,
                               group_alias="quarter")
    return ranked.select("quarter", *TARGET_COLUMNS, "position")


# Source-side edits that feed replication: two artist updates, three inserts, one delete.
EDIT_UPDATE_WEEKS = [datetime.date(2000, 5, 6), datetime.date(2000, 5, 13)]
EDIT_UPDATE_ARTISTS = "NOBODY"
EDIT_INSERT_CHART = "NVL-SINGLES-999999"
EDIT_INSERT_SONG = "Paper Lanterns / Quiet Harbour"
EDIT_INSERT_ARTISTS = "The Tides"
EDIT_INSERT_WEEKS = [(datetime.date(2025, 1, 4), 231000), (datetime.date(2025, 1, 11), 34500),
                     (datetime.date(2025, 1, 18), 34738)]
EDIT_DELETE_WEEK = datetime.date(1995, 1, 7)

CHART_WEEK_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()), T.StructField("chart_code", T.StringType()),
    T.StructField("week_ending", T.DateType()), T.StructField("song", T.StringType()),
    T.StructField("artists", T.StringType()), T.StructField("sales", T.IntegerType()),
    T.StructField("entered_at", T.TimestampNTZType())])


def chart_dml_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source table after the edits: update two credits, insert three weeks, delete one week."""
    weeks = read_table(spark, data_dir, "chart_weeks")
    updated = cdc.update_where(weeks, F.col("week_ending").isin(*EDIT_UPDATE_WEEKS),
                               {"artists": F.lit(EDIT_UPDATE_ARTISTS)})
    new_rows = spark.createDataFrame(
        [(None, EDIT_INSERT_CHART, d, EDIT_INSERT_SONG, EDIT_INSERT_ARTISTS, s, None)
         for d, s in EDIT_INSERT_WEEKS], CHART_WEEK_SCHEMA)
    inserted = cdc.insert_rows(updated, new_rows)
    return cdc.delete_where(inserted, F.col("week_ending") == F.lit(EDIT_DELETE_WEEK))


def chart_week_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of chart_weeks breaking the (chart_code, week_ending) key."""
    weeks = read_table(spark, data_dir, "chart_weeks")
    v = cdc.key_violations(weeks, KEY, "entry_id")
    return v.select("chart_code", "week_ending", "problem", "rows", "first_entry_id", "last_entry_id")


class KeyViolation(Exception):
    """Raised to stop a publication when the table breaks its key."""


def publish_checked(df: DataFrame, table_dir: str, key=KEY) -> int:
    """Publish ``df`` as the next version only when it has no key violation."""
    bad = cdc.key_violations(df, key).limit(1).count()
    if bad:
        raise KeyViolation(f"table breaks its key {key}; publication stopped")
    return publish_next(df, table_dir)


def publish_chart_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish chart_weeks as version 1, then version 2 (rows with sales) computed from version 1.

    Version 2 is written to its own folder while version 1 stays readable, and a
    replayed publish of version 2 is skipped.  Returns the current version.
    """
    table = work_path(spark, "chart_versions")
    publish_version(read_table(spark, data_dir, "chart_weeks"), table, 1)
    v1 = read_version(spark, table, 1)
    v2 = v1.where(F.col("sales").isNotNull())
    publish_version(v2, table, 2)
    publish_version(v2, table, 2)
    return read_version(spark, table)


# The same results in portable SQL over views named like the tables.
ROUTE_LANDING_FILES_SQL = """
SELECT file_id, object_key, regexp_extract(object_key, '([^/]*)$', 1) AS file_name,
       CASE WHEN starts_with(regexp_extract(object_key, '([^/]*)$', 1), 'LOAD') THEN 'load'
            ELSE 'change' END AS kind,
       ROW_NUMBER() OVER (PARTITION BY object_key ORDER BY landed_at, file_id) = 1 AS first
FROM landing_files
"""
CHART_WEEK_KEY_CHECK_SQL = """
SELECT chart_code, week_ending,
       CASE WHEN week_ending IS NULL THEN 'null_key' ELSE 'duplicate' END AS problem,
       COUNT(*) AS rows, MIN(entry_id) AS first_entry_id, MAX(entry_id) AS last_entry_id
FROM chart_weeks GROUP BY chart_code, week_ending
HAVING COUNT(*) > 1 OR week_ending IS NULL
"""
CHART_DML_EDITS_SQL = """
SELECT * FROM (
  SELECT entry_id, chart_code, week_ending, song,
         CASE WHEN week_ending IN (DATE '2000-05-06', DATE '2000-05-13') THEN 'NOBODY'
              ELSE artists END AS artists, sales, entered_at
  FROM chart_weeks
  UNION ALL
  SELECT CAST(NULL AS BIGINT), 'NVL-SINGLES-999999', d, 'Paper Lanterns / Quiet Harbour',
         'The Tides', s, CAST(NULL AS TIMESTAMP)
  FROM (VALUES (DATE '2025-01-04', 231000), (DATE '2025-01-11', 34500),
               (DATE '2025-01-18', 34738)) AS v(d, s)) AS t
WHERE week_ending IS NULL OR week_ending <> DATE '1995-01-07'
"""
