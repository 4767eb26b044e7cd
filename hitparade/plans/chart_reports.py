"""Reports over the weekly number-one table ``chart_weeks``.

Each report reads the whole table; every entry counts, re-entered weeks
included.  The SQL constants state the same results for an independent engine
and are used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import month_name, quarter_label
from ..operators import analytics as A
from ..sources.tables import read_table

WEEK_COLUMNS = ["entry_id", "chart_code", "week_ending", "song", "artists", "sales", "entered_at"]


def chart_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chart_weeks")


def best_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entry with the highest sales; equal sales go to the smallest entry_id."""
    return A.extreme_row(chart_weeks(spark, data_dir), "sales", largest=True, tie_break="entry_id")


def worst_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entry with the lowest sales; equal sales go to the smallest entry_id."""
    return A.extreme_row(chart_weeks(spark, data_dir), "sales", largest=False, tie_break="entry_id")


def average_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales of a number-one week, rounded down."""
    return A.floor_average(chart_weeks(spark, data_dir), "sales", "average_sales")


def one_word_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (song, artists) pairs whose credit has no space."""
    weeks = chart_weeks(spark, data_dir)
    return A.distinct_values(A.single_word(weeks, "artists"), ["song", "artists"])


def weeks_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries that sold strictly more than the floored mean week."""
    return A.above_average(chart_weeks(spark, data_dir), "sales")


def multi_week_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(song, artists) groups with more than one week at number one."""
    return A.repeated_groups(chart_weeks(spark, data_dir), ["song", "artists"], "number_of_weeks")


def distinct_song_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (song, artists) pair."""
    return A.distinct_values(chart_weeks(spark, data_dir), ["song", "artists"])


def _song_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.group_total(chart_weeks(spark, data_dir), ["song", "artists"], "sales", "total_sales")


def top_songs_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten (song, artists) groups with the largest total sales."""
    order = [F.col("total_sales").desc_nulls_last(), F.col("song").asc_nulls_last(),
             F.col("artists").asc_nulls_last()]
    top = A.top_groups(_song_totals(spark, data_dir), order, 10)
    return top.select("position", "song", "artists", "total_sales")


def bottom_songs_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten (song, artists) groups with the smallest total sales; groups without sales are left out."""
    order = [F.col("total_sales").asc(), F.col("song").asc_nulls_last(),
             F.col("artists").asc_nulls_last()]
    totals = _song_totals(spark, data_dir).where(F.col("total_sales").isNotNull())
    return A.top_groups(totals, order, 10).select("position", "song", "artists", "total_sales")


def top_artists_by_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five artist credits with the most weeks at number one."""
    weeks = chart_weeks(spark, data_dir).where(F.col("artists").isNotNull())
    counts = A.group_count(weeks, ["artists"], "number_of_weeks")
    order = [F.col("number_of_weeks").desc(), F.col("artists").asc()]
    return A.top_groups(counts, order, 5).select("position", "artists", "number_of_weeks")


def cumulative_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of sales by week date, and its share of all sales in percent."""
    weeks = chart_weeks(spark, data_dir).select(
        "entry_id", "chart_code", "week_ending", "song", "artists", "sales")
    out = A.running_share(weeks, "week_ending", "sales", "cumulative_sales", "percentage_sales")
    return out.select("entry_id", "chart_code", "week_ending", "song", "artists", "sales",
                      "cumulative_sales", "percentage_sales")


def monthly_average_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floored mean sales per calendar month, years pooled; a null date counts as December."""
    weeks = chart_weeks(spark, data_dir)
    return (weeks.groupBy(month_name(F.col("week_ending")).alias("month"))
            .agg(A.floored_mean("sales").alias("average_sales")))


def quarterly_average_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floored mean sales per quarter, years pooled; a null date counts as Q4."""
    weeks = chart_weeks(spark, data_dir)
    return (weeks.groupBy(quarter_label(F.col("week_ending")).alias("quarter"))
            .agg(A.floored_mean("sales").alias("average_sales")))


def top_weeks_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top five sales weeks of each quarter by rank, ties kept."""
    weeks = chart_weeks(spark, data_dir).select("entry_id", "week_ending", "song", "artists", "sales")
    ranked = A.top_n_per_group(weeks, quarter_label(F.col("week_ending")), "sales", 5,
                               group_alias="quarter")
    return ranked.select("quarter", "entry_id", "song", "artists", "sales", "position")


# The same reports in portable SQL over a view named chart_weeks.
BEST_WEEK_SQL = """
SELECT * FROM chart_weeks WHERE sales IS NOT NULL ORDER BY sales DESC, entry_id LIMIT 1
"""
WORST_WEEK_SQL = """
SELECT * FROM chart_weeks WHERE sales IS NOT NULL ORDER BY sales ASC, entry_id LIMIT 1
"""
AVERAGE_WEEKLY_SALES_SQL = """
SELECT CAST(FLOOR(AVG(sales)) AS BIGINT) AS average_sales FROM chart_weeks
"""
ONE_WORD_ARTISTS_SQL = """
SELECT DISTINCT song, artists FROM chart_weeks
WHERE artists IS NOT NULL AND strpos(artists, ' ') = 0
"""
WEEKS_ABOVE_AVERAGE_SQL = """
SELECT * FROM chart_weeks
WHERE sales > (SELECT FLOOR(AVG(sales)) FROM chart_weeks)
"""
MULTI_WEEK_SONGS_SQL = """
SELECT song, artists, COUNT(*) AS number_of_weeks FROM chart_weeks
GROUP BY song, artists HAVING COUNT(*) > 1
"""
DISTINCT_SONG_ARTISTS_SQL = """
SELECT DISTINCT song, artists FROM chart_weeks
"""
TOP_SONGS_BY_SALES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_sales DESC NULLS LAST, song ASC NULLS LAST,
                                  artists ASC NULLS LAST) AS INTEGER) AS position,
       song, artists, total_sales
FROM (SELECT song, artists, CAST(SUM(sales) AS BIGINT) AS total_sales
      FROM chart_weeks GROUP BY song, artists) AS t
ORDER BY position LIMIT 10
"""
BOTTOM_SONGS_BY_SALES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_sales ASC, song ASC NULLS LAST,
                                  artists ASC NULLS LAST) AS INTEGER) AS position,
       song, artists, total_sales
FROM (SELECT song, artists, CAST(SUM(sales) AS BIGINT) AS total_sales
      FROM chart_weeks GROUP BY song, artists HAVING SUM(sales) IS NOT NULL) AS t
ORDER BY position LIMIT 10
"""
TOP_ARTISTS_BY_WEEKS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY number_of_weeks DESC, artists ASC) AS INTEGER) AS position,
       artists, number_of_weeks
FROM (SELECT artists, COUNT(*) AS number_of_weeks FROM chart_weeks
      WHERE artists IS NOT NULL GROUP BY artists) AS t
ORDER BY position LIMIT 5
"""
CUMULATIVE_SALES_SHARE_SQL = """
WITH per_date AS (
  SELECT week_ending, SUM(COALESCE(sales, 0)) AS s FROM chart_weeks
  WHERE week_ending IS NOT NULL GROUP BY week_ending),
running AS (
  SELECT week_ending, SUM(s) OVER (ORDER BY week_ending) AS cum FROM per_date),
grand AS (SELECT SUM(COALESCE(sales, 0)) AS total FROM chart_weeks)
SELECT w.entry_id, w.chart_code, w.week_ending, w.song, w.artists, w.sales,
       CAST(CASE WHEN w.week_ending IS NULL THEN g.total ELSE r.cum END AS BIGINT) AS cumulative_sales,
       CASE WHEN g.total = 0 THEN NULL ELSE
         CAST(((CASE WHEN w.week_ending IS NULL THEN g.total ELSE r.cum END) * 20000 + g.total)
              // (2 * g.total) AS DOUBLE) / 100.0 END AS percentage_sales
FROM chart_weeks w LEFT JOIN running r ON w.week_ending = r.week_ending CROSS JOIN grand g
"""
MONTHLY_AVERAGE_SALES_SQL = """
SELECT COALESCE(strftime(week_ending, '%B'), 'December') AS month,
       CAST(FLOOR(AVG(sales)) AS BIGINT) AS average_sales
FROM chart_weeks GROUP BY 1
"""
QUARTERLY_AVERAGE_SALES_SQL = """
SELECT 'Q' || CAST(COALESCE(quarter(week_ending), 4) AS VARCHAR) AS quarter,
       CAST(FLOOR(AVG(sales)) AS BIGINT) AS average_sales
FROM chart_weeks GROUP BY 1
"""
TOP_WEEKS_PER_QUARTER_SQL = """
SELECT quarter, entry_id, song, artists, sales, position FROM (
  SELECT 'Q' || CAST(COALESCE(quarter(week_ending), 4) AS VARCHAR) AS quarter,
         entry_id, song, artists, sales,
         CAST(RANK() OVER (PARTITION BY COALESCE(quarter(week_ending), 4)
                           ORDER BY sales DESC NULLS LAST) AS INTEGER) AS position
  FROM chart_weeks) AS t
WHERE position <= 5
"""
