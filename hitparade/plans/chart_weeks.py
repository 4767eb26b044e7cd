"""Repair of the weekly chart table and the stays at number one that follow from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.tables import read_table
from ..sources.versioned import read_version
from .replication import publish_checked

KEY = ["chart_code", "week_ending"]


def one_entry_per_week(weeks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest entry of every chart and week, and the entries left out with the ``reason``."""
    dated = weeks.where(F.col("week_ending").isNotNull())
    latest = dated.groupBy(*KEY).agg(F.max(F.struct("entered_at", "entry_id")).getField("entry_id").alias("entry_id"))
    latest = latest.select("entry_id", F.lit(True).alias("_kept"))
    marked = weeks.join(latest, "entry_id", "left")
    reason = F.when(F.col("week_ending").isNull(), "no week").otherwise("replaced by a later entry")
    return (marked.where("_kept").select(*weeks.columns),
            marked.where("_kept is null").select(*weeks.columns, reason.alias("reason")))


def one_spelling(rows: DataFrame, name: str) -> DataFrame:
    """Give every act in column ``name`` its most frequent spelling, ties to the first by code point.

    Spellings name one act when they agree without outer spaces and in lower case.
    They are counted per spelling first, so an act with many rows costs no more.
    """
    spelling: Column = F.trim(F.col(name))
    counts = rows.where(F.col(name).isNotNull()).groupBy(F.lower(spelling).alias("_act"), spelling.alias("_name")).count()
    chosen = counts.groupBy("_act").agg(F.min(F.struct(-F.col("count"), "_name")).getField("_name").alias("_name"))
    return (rows.withColumn("_act", F.lower(spelling)).join(chosen, "_act", "left")
            .withColumn(name, F.col("_name")).select(*rows.columns))


def chart_week_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per chart and week with one spelling per act; its key is checked before it is published.

    Entries left out are written to a table beside it, with the reason.
    """
    run = work_path(spark, "chart_week_repair")
    kept, left_out = one_entry_per_week(read_table(spark, data_dir, "chart_weeks"))
    left_out.write.parquet(f"{run}/left_out")
    publish_checked(one_spelling(kept.withColumn("song", F.trim("song")), "artists"), f"{run}/weeks")
    return read_version(spark, f"{run}/weeks")


def stays(weeks: DataFrame) -> DataFrame:
    """Unbroken runs of one song and act at number one, for a table with one row per chart and week.

    Such a table has at most one row per chart and day, which bounds the windows.
    """
    by_week = Window.partitionBy("chart_code").orderBy("week_ending")
    before = lambda c: F.lag(c).over(by_week)
    goes_on = ((F.date_diff("week_ending", before("week_ending")) == 7) & (F.col("song") == before("song"))
               & F.col("artists").eqNullSafe(before("artists")))
    runs = (weeks.withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
            .withColumn("_stay", F.sum("_new").over(by_week)))
    found = runs.groupBy("chart_code", "_stay", "song", "artists").agg(
        F.min("week_ending").alias("first_week"), F.max("week_ending").alias("last_week"),
        F.count(F.lit(1)).alias("weeks"), F.sum("sales").alias("total_sales"))
    visit = F.row_number().over(Window.partitionBy("chart_code", "song", "artists").orderBy("first_week"))
    return found.select("chart_code", "first_week", "last_week", "song", "artists", "weeks", "total_sales",
                        visit.alias("visit"))


def number_one_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken stay at number one in the repaired chart table, with its length, sales and visit."""
    return stays(chart_week_repair(spark, data_dir))


# The same results in portable SQL over a view named chart_weeks.
CHART_WEEK_REPAIR_SQL = """
WITH kept AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY chart_code, week_ending ORDER BY entered_at DESC, entry_id DESC) AS n
    FROM chart_weeks WHERE week_ending IS NOT NULL) WHERE n = 1),
spellings AS (
  SELECT lower(trim(artists, ' ')) AS act, trim(artists, ' ') AS name, count(*) AS n
  FROM kept WHERE artists IS NOT NULL GROUP BY ALL),
chosen AS (
  SELECT act, name FROM (SELECT *, row_number() OVER (PARTITION BY act ORDER BY n DESC, name) AS r FROM spellings)
  WHERE r = 1)
SELECT entry_id, chart_code, week_ending, trim(song, ' ') AS song, name AS artists, sales, entered_at
FROM kept LEFT JOIN chosen ON lower(trim(artists, ' ')) = act
"""
NUMBER_ONE_STAYS_SQL = f"""
WITH weeks AS ({CHART_WEEK_REPAIR_SQL}),
marked AS (
  SELECT *, CASE WHEN week_ending - lag(week_ending) OVER w = 7 AND song = lag(song) OVER w
                      AND artists IS NOT DISTINCT FROM lag(artists) OVER w THEN 0 ELSE 1 END AS new
  FROM weeks WINDOW w AS (PARTITION BY chart_code ORDER BY week_ending)),
runs AS (SELECT *, sum(new) OVER (PARTITION BY chart_code ORDER BY week_ending) AS stay FROM marked)
SELECT chart_code, min(week_ending) AS first_week, max(week_ending) AS last_week, song, artists, count(*) AS weeks,
       CAST(sum(sales) AS BIGINT) AS total_sales,
       CAST(row_number() OVER (PARTITION BY chart_code, song, artists ORDER BY min(week_ending)) AS INTEGER) AS visit
FROM runs GROUP BY chart_code, stay, song, artists
"""
