"""Chart pages to typed weekly number-one rows.

Fetched pages hold a number-ones table whose title and artist cells span the
weeks a song stayed on top.  The job extracts the table cells, classifies
them, groups them into one record per week, fills the merged title and artist
cells from the week above, types the values and appends the rows to a weekly
sales table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import month_name
from ..functions.text import cell_role, clean_number, parse_day_month, strip_quotes
from ..operators.analytics import floored_mean
from ..operators.records import cells_to_records as _records
from ..operators.records import forward_fill
from ..session import work_path
from ..sources.html_cells import extract_table_cells
from ..sources.tables import read_table

log = logging.getLogger(__name__)


def chart_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chart_pages")


def page_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data cell of each page's number-ones table, numbered in document order."""
    return extract_table_cells(chart_pages(spark, data_dir))


def roles(cells: DataFrame) -> DataFrame:
    return cells.withColumn("role", cell_role(F.col("text")))


def cell_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extracted cell classified as a date, a sales figure or a name."""
    return roles(page_table_cells(spark, data_dir))


def records_of(pages: DataFrame) -> DataFrame:
    return _records(roles(extract_table_cells(pages)))


def cells_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per date cell with its title, artist and sales texts."""
    return records_of(chart_pages(spark, data_dir))


def filled_records(pages: DataFrame) -> DataFrame:
    return forward_fill(records_of(pages), ["title_text", "artist_text"], "page_id", "record")


def fill_merged_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose missing title and artist are carried from the nearest earlier record of the page."""
    return filled_records(chart_pages(spark, data_dir))


def clean_sales_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales texts turned into integers."""
    recs = cells_to_records(spark, data_dir)
    return recs.select("page_id", "record", "sales_text",
                       clean_number(F.col("sales_text")).alias("sales"))


def strip_title_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled titles without their double quotes."""
    recs = fill_merged_cells(spark, data_dir)
    return recs.select("page_id", "record", "title_text", strip_quotes(F.col("title_text")).alias("song"))


def parse_week_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-and-month texts turned into dates of the page's chart year."""
    pages = chart_pages(spark, data_dir)
    recs = records_of(pages).join(pages.select("page_id", "chart_year"), "page_id")
    return recs.select("page_id", "record", "date_text", "chart_year",
                       parse_day_month(F.col("date_text"), F.col("chart_year")).alias("week_ending"))


def latest_good_fetches(pages: DataFrame) -> DataFrame:
    """Pages answered with status 200 and html, only the latest fetch of each url.

    The latest fetch per url is a partial aggregate joined back on the unique
    page_id, so a url fetched many times never gathers in one task.
    """
    ok = pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    latest = (ok.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).getField("page_id")
                                    .alias("page_id")))
    return ok.join(latest.select("page_id"), "page_id", "left_semi")


def typed_weeks(pages: DataFrame) -> DataFrame:
    """Typed weekly rows of ``pages``: ``page_id, pos, market, chart_year, week_ending, song, artists, sales``."""
    recs = filled_records(pages).join(pages.select("page_id", "market", "chart_year"), "page_id")
    return recs.select(
        "page_id", F.col("record").alias("pos"), "market", "chart_year",
        parse_day_month(F.col("date_text"), F.col("chart_year")).alias("week_ending"),
        strip_quotes(F.col("title_text")).alias("song"),
        F.col("artist_text").alias("artists"),
        clean_number(F.col("sales_text")).alias("sales"))


def pages_without_table(pages: DataFrame) -> DataFrame:
    """Pages whose html has no number-ones table (or no data cell in it)."""
    cells = extract_table_cells(pages).select("page_id").distinct()
    return pages.select("page_id", "url", "market", "chart_year").join(cells, "page_id", "left_anti")


def load_weekly_sales(pages: DataFrame, table_dir: str, report_dir: str) -> DataFrame:
    """Append the typed rows of ``pages`` to the weekly sales table and report pages without a table."""
    spark = pages.sparkSession
    good = latest_good_fetches(pages)
    pages_without_table(good).write.mode("overwrite").parquet(f"{report_dir}/pages_without_table")
    missing = spark.read.parquet(f"{report_dir}/pages_without_table").count()
    if missing:
        log.warning("%d fetched pages have no number-ones table", missing)
    rows = typed_weeks(good)
    rows.write.mode("append").parquet(table_dir)
    return rows


def chart_page_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed weekly number-one rows from the latest good fetch of every chart page."""
    run = work_path(spark, "page_etl")
    load_weekly_sales(chart_pages(spark, data_dir), f"{run}/weekly_sales", f"{run}/reports")
    return spark.read.parquet(f"{run}/weekly_sales")


def page_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market and year, how many chart urls are fine, lack their table or failed.

    A url is judged by its latest good fetch, else by its latest.  The urls to
    fetch again are written with the reason.
    """
    pages, run = chart_pages(spark, data_dir), work_path(spark, "page_fetches")
    good = (F.col("http_status") == 200) & F.col("html").isNotNull()
    fetch = F.struct(good.alias("good"), "fetched_at", "page_id", "market", "chart_year", "http_status")
    judged = pages.groupBy("url").agg(F.max(fetch).alias("fetch")).select("url", "fetch.*")
    filled = (extract_table_cells(pages.join(judged.where("good").select("page_id"), "page_id", "left_semi"))
              .select("page_id", F.lit(True).alias("filled")).distinct())
    outcome = (F.when(F.col("good") & F.col("filled").isNotNull(), "ok").when(F.col("good"), "no_table")
               .when(F.col("http_status") == 404, "not_found").when(F.col("http_status") == 503, "unavailable")
               .otherwise("other"))
    (judged.join(filled, "page_id", "left").select("url", "market", "chart_year", outcome.alias("outcome"))
     .write.parquet(f"{run}/outcomes"))
    outcomes = spark.read.parquet(f"{run}/outcomes")
    outcomes.where("outcome <> 'ok'").write.parquet(f"{run}/refetch")
    return outcomes.groupBy("market", "chart_year").agg(
        F.count("*").alias("urls"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("ok", "no_table", "not_found", "unavailable", "other")],
        F.count_if(F.col("outcome") != "ok").alias("refetch"))


def page_chart_monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floored mean sales per calendar month over every chart extracted from the pages."""
    rows = chart_page_etl(spark, data_dir)
    return (rows.groupBy(month_name(F.col("week_ending")).alias("month"))
            .agg(floored_mean("sales").alias("average_sales")))


def incomplete_weeks(rows: DataFrame) -> DataFrame:
    """Saturdays of a page's chart year for which ``rows`` (as ``typed_weeks`` gives) hold no complete row."""
    complete = F.col("song").isNotNull() & F.col("artists").isNotNull() & F.col("sales").isNotNull()
    listed = rows.groupBy("page_id", "week_ending").agg(F.bool_or(complete).alias("complete"))
    new_year = F.make_date("chart_year", F.lit(1), F.lit(1))
    saturdays = F.sequence(F.next_day(F.date_sub(new_year, 1), "SAT"), F.make_date("chart_year", F.lit(12), F.lit(31)),
                           F.expr("interval 7 days"))
    due = (rows.select("page_id", "market", "chart_year").distinct()
           .select("page_id", "market", "chart_year", F.explode(saturdays).alias("week_ending")))
    problem = F.when(F.col("complete").isNull(), "missing").otherwise("incomplete")
    return (due.join(listed, ["page_id", "week_ending"], "left").where("complete is null or not complete")
            .select("page_id", "market", "chart_year", "week_ending", problem.alias("problem")))


def chart_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks that an extracted page should list but lacks, or lists without song, artists or sales."""
    return incomplete_weeks(chart_page_etl(spark, data_dir))


# The same gaps in portable SQL over a view of the extracted weeks.
CHART_PAGE_GAPS_SQL = """
WITH due AS (
  SELECT page_id, market, chart_year, CAST(day AS DATE) AS week_ending
  FROM (SELECT DISTINCT page_id, market, chart_year FROM page_weeks),
       LATERAL (SELECT unnest(generate_series(make_date(chart_year, 1, 1), make_date(chart_year, 12, 31),
                                              INTERVAL 1 DAY)) AS day)
  WHERE dayofweek(day) = 6),
listed AS (
  SELECT page_id, week_ending, bool_or(song IS NOT NULL AND artists IS NOT NULL AND sales IS NOT NULL) AS complete
  FROM page_weeks GROUP BY page_id, week_ending)
SELECT page_id, market, chart_year, week_ending, CASE WHEN complete IS NULL THEN 'missing' ELSE 'incomplete' END AS problem
FROM due LEFT JOIN listed USING (page_id, week_ending) WHERE complete IS NOT TRUE
"""
