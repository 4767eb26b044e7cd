"""One hub of number-one weeks from scraped pages, entered charts and the replicated table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.versioned import read_version
from .chart_weeks import chart_week_repair, one_spelling
from .page_etl import chart_page_etl, chart_pages
from .replication import cdc_replicate, publish_checked

KEY = ["source", "chart", "week_ending"]
VALUES = ["song", "artists", "sales"]


def _in_form(rows: DataFrame, source: str, chart: str, preference: list[Column]) -> DataFrame:
    """Rows of one source in the hub's form; of the rows for one week, the least ``preference`` wins."""
    return rows.select(F.lit(source).alias("source"), F.col(chart).alias("chart"), "week_ending",
                       F.struct(*[p.alias(f"by{i}") for i, p in enumerate(preference)],
                                *[F.col(c).alias(c) for c in VALUES]).alias("entry"))


def _nulls_last(name: str) -> list[Column]:
    return [F.col(name).isNull(), F.col(name)]


def page_rows(weeks: DataFrame, pages: DataFrame) -> DataFrame:
    """Weeks extracted from pages; the latest fetch wins, then the larger page id and place on the page."""
    rows = weeks.join(pages.select("page_id", "fetched_at"), "page_id")
    age = F.expr("timestamp_ntz '2000-01-01 00:00:00' - fetched_at")
    return _in_form(rows, "pages", "market", [age, -F.col("page_id"), -F.col("pos")])


def entry_rows(weeks: DataFrame) -> DataFrame:
    """Weeks of the repaired chart table, which holds one row for each."""
    return _in_form(weeks, "entries", "chart_code", [])


def replica_rows(weeks: DataFrame) -> DataFrame:
    """Replicated weeks; the highest sales win, then the first song and artists by code point, nulls last."""
    return _in_form(weeks, "replica", "chart_code",
                    [F.col("sales").isNull(), -F.col("sales"), *_nulls_last("song"), *_nulls_last("artists")])


def pooled(sources: list[DataFrame]) -> DataFrame:
    """One row per source, chart and week, with one spelling for each act across all sources."""
    kept = [rows.where("chart is not null and week_ending is not null").groupBy(*KEY)
            .agg(F.min("entry").alias("entry")).select(*KEY, *[f"entry.{c}" for c in VALUES]) for rows in sources]
    return one_spelling(reduce(DataFrame.unionByName, kept).withColumn("song", F.trim("song")), "artists")


def left_out(sources: list[DataFrame]) -> DataFrame:
    """``source, reason, rows``: how many rows the hub leaves out."""
    counts = [rows.groupBy(*KEY).count() for rows in sources]
    reason = F.when(F.col("chart").isNull(), "no chart").when(F.col("week_ending").isNull(), "no week").otherwise("repeated week")
    out = F.when(F.col("chart").isNull() | F.col("week_ending").isNull(), F.col("count")).otherwise(F.col("count") - 1)
    return (reduce(DataFrame.unionByName, counts).groupBy("source", reason.alias("reason")).agg(F.sum(out).alias("rows"))
            .where("rows > 0"))


def number_one_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pooled weeks, published as one table; the rows left out are counted in a table beside it."""
    run = work_path(spark, "number_one_hub")
    sources = [page_rows(chart_page_etl(spark, data_dir), chart_pages(spark, data_dir)),
               entry_rows(chart_week_repair(spark, data_dir)), replica_rows(cdc_replicate(spark, data_dir))]
    left_out(sources).write.parquet(f"{run}/left_out")
    publish_checked(pooled(sources), f"{run}/weeks", KEY)
    return read_version(spark, f"{run}/weeks")


# The same hub in portable SQL over views of the three tables that it pools, and of the fetched pages.
NUMBER_ONE_HUB_SQL = """
WITH stacked AS (
  SELECT 'pages' AS source, w.market AS chart, week_ending, song, artists, sales,
         row_number() OVER (PARTITION BY w.market, week_ending ORDER BY fetched_at DESC, w.page_id DESC, pos DESC) AS n
  FROM page_weeks AS w JOIN chart_pages AS p ON w.page_id = p.page_id
  UNION ALL
  SELECT 'entries', chart_code, week_ending, song, artists, sales, 1 FROM repaired_weeks
  UNION ALL
  SELECT 'replica', chart_code, week_ending, song, artists, sales,
         row_number() OVER (PARTITION BY chart_code, week_ending
                            ORDER BY sales DESC NULLS LAST, song NULLS LAST, artists NULLS LAST)
  FROM replicated_weeks),
kept AS (SELECT *, trim(artists, ' ') AS name FROM stacked
         WHERE n = 1 AND chart IS NOT NULL AND week_ending IS NOT NULL),
spellings AS (SELECT lower(name) AS act, name, count(*) AS n FROM kept WHERE name IS NOT NULL GROUP BY ALL),
chosen AS (SELECT act, first(name ORDER BY n DESC, name) AS artists FROM spellings GROUP BY act)
SELECT source, chart, week_ending, trim(song, ' ') AS song, chosen.artists, sales
FROM kept LEFT JOIN chosen ON lower(name) = act
"""
