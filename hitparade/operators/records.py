"""Turn a flat, ordered cell sequence into records and fill merged cells.

Both steps are windows partitioned by page and ordered by position, so each
page is handled by one task and pages never mix.  The record step groups by
(page, record) on data already partitioned by page, which adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cells_to_records(cells: DataFrame, page: str = "page_id", pos: str = "pos",
                     role: str = "role", text: str = "text") -> DataFrame:
    """One row per date cell: ``page, record, date_text, title_text, artist_text, sales_text``.

    A cell's record number is the count of date cells at or before it; cells
    before the first date are dropped.  The title is the record's first name
    cell, the artist its second, and the sales its first sales cell.
    """
    upto = Window.partitionBy(page).orderBy(pos).rowsBetween(Window.unboundedPreceding,
                                                             Window.currentRow)
    is_date = (F.col(role) == "date").cast("int")
    is_name = (F.col(role) == "name").cast("int")
    numbered = (cells
                .withColumn("record", F.sum(is_date).over(upto).cast("int"))
                .withColumn("_names", F.sum(is_name).over(upto))
                .withColumn("_names_at_date",
                            F.max(F.when(F.col(role) == "date", F.col("_names"))).over(upto))
                .withColumn("_name_no", F.col("_names") - F.col("_names_at_date"))
                .where(F.col("record") > 0))

    def first_of(cond):
        return F.min_by(F.col(text), F.when(cond, F.col(pos)))

    return numbered.groupBy(page, "record").agg(
        first_of(F.col(role) == "date").alias("date_text"),
        first_of((F.col(role) == "name") & (F.col("_name_no") == 1)).alias("title_text"),
        first_of((F.col(role) == "name") & (F.col("_name_no") == 2)).alias("artist_text"),
        first_of(F.col(role) == "sales").alias("sales_text"))


def forward_fill(df: DataFrame, cols: Sequence[str], by: str, order: str) -> DataFrame:
    """Replace nulls in ``cols`` with the nearest earlier non-null value of the same ``by`` group."""
    upto = Window.partitionBy(by).orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                             Window.currentRow)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(upto) for c in cols})
