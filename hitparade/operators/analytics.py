"""Reporting operators over a weekly sales table: extremes, averages, rankings
and running totals.  All are declarative, so Catalyst prunes columns, pushes
filters into the scan and turns ``orderBy().limit()`` into a map-side top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordering import running_sum


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def extreme_row(df: DataFrame, col: str, largest: bool, tie_break: str) -> DataFrame:
    """The one row with the largest (or smallest) non-null ``col``; ties go to the smallest ``tie_break``.

    Planned as TakeOrderedAndProject: each task keeps its best row, so only one
    row per task crosses the network.
    """
    key = F.col(col).desc() if largest else F.col(col).asc()
    return df.where(F.col(col).isNotNull()).orderBy(key, F.col(tie_break).asc()).limit(1)


def floored_mean(col: str) -> Column:
    """Aggregate: the mean of a whole-number column rounded down, exact for any sum that fits in 64 bits; null without values."""
    total, rows = F.sum(F.col(col).cast("bigint")), F.nullif(F.count(col), F.lit(0))
    return F.call_function("div", total - F.pmod(total, rows), rows)


def floor_average(df: DataFrame, col: str, alias: str) -> DataFrame:
    """One row: the mean of the non-null ``col`` rounded down; null when there is none."""
    return df.agg(floored_mean(col).alias(alias))


def above_average(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is strictly above the floored mean of ``col``.

    The mean is a one-row aggregate, so broadcasting it is always safe.
    """
    mean = floor_average(df, col, "_floor_mean")
    return (df.crossJoin(F.broadcast(mean))
            .where(F.col(col) > F.col("_floor_mean"))
            .drop("_floor_mean"))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols`` (null is one value)."""
    return df.select(*cols).distinct()


def single_word(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is not null and contains no space character."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).contains(" "))


def group_count(df: DataFrame, keys: Sequence[str], alias: str) -> DataFrame:
    """Row count per group; partial counts are combined map-side, so a hot key costs nothing extra."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def repeated_groups(df: DataFrame, keys: Sequence[str], alias: str, more_than: int = 1) -> DataFrame:
    """Groups with more than ``more_than`` rows, with their row count."""
    return group_count(df, keys, alias).where(F.col(alias) > more_than)


def group_total(df: DataFrame, keys: Sequence[str], col: str, alias: str) -> DataFrame:
    """Sum of the non-null ``col`` per group as bigint; null when the group has none."""
    return df.groupBy(*keys).agg(F.sum(F.col(col).cast("bigint")).alias(alias))


def top_groups(grouped: DataFrame, order: Sequence[Column], k: int,
               position: str = "position") -> DataFrame:
    """The first ``k`` rows of ``grouped`` in ``order`` with their 1-based ``position``.

    ``order`` must be a total order.  The limit is a map-side top-k, and the
    numbering window sees only those ``k`` rows.
    """
    top = grouped.orderBy(*order).limit(k)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def running_total(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add the sum of ``value_col`` (null as 0) over all rows whose ``order_col`` is at or
    before this row's; equal keys share one value and null keys come after every key.

    Sums are taken per key first, the running sum runs over that key table, and
    the result joins back on the key.  A hot key adds no work: its rows are summed
    map-side and the join side has one row per key (AQE splits a skewed join).
    """
    value = F.coalesce(F.col(value_col).cast("bigint"), F.lit(0))
    per_key = df.groupBy(order_col).agg(F.sum(value).alias("_key_total"))
    grand = per_key.agg(F.coalesce(F.sum("_key_total"), F.lit(0)).alias("_grand_total"))
    keyed = per_key.where(F.col(order_col).isNotNull())
    cumulative = running_sum(keyed, order_col, "_key_total", out_col).drop("_key_total")
    return (df.join(cumulative, order_col, "left")
            .crossJoin(F.broadcast(grand))
            .withColumn(out_col, F.when(F.col(order_col).isNull(), F.col("_grand_total"))
                        .otherwise(F.col(out_col)))
            .withColumnRenamed("_grand_total", "_total"))


def exact_percent_half_up(df: DataFrame, part: str, whole: str, out_col: str,
                          places: int = 2) -> DataFrame:
    """Add ``part / whole * 100`` rounded half up to ``places``, computed exactly.

    Integer division on decimals avoids any binary rounding before the final
    rounding step.  For non-negative integers; null when ``whole`` is 0.
    """
    scale = 10 ** places
    return (df.withColumn("_num", F.col(part).cast("decimal(38,0)") * F.lit(200 * scale)
                          + F.col(whole).cast("decimal(38,0)"))
            .withColumn("_den", F.col(whole).cast("decimal(38,0)") * F.lit(2))
            .withColumn(out_col, F.when(F.col(whole) != 0,
                                        F.expr("_num div _den").cast("double") / F.lit(float(scale))))
            .drop("_num", "_den"))


def running_share(df: DataFrame, order_col: str, value_col: str, cum_col: str, pct_col: str) -> DataFrame:
    """:func:`running_total` plus the running total as a percentage of the grand total."""
    out = running_total(df, order_col, value_col, cum_col)
    return exact_percent_half_up(out, cum_col, "_total", pct_col).drop("_total")


def top_n_per_group(df: DataFrame, group: Column, col: str, n: int, position: str = "position",
                    group_alias: str = "group") -> DataFrame:
    """Rows ranked at most ``n`` by ``col`` descending within each group, ties kept (1, 1, 3).

    Null values rank after all others.  Spark plans a partial WindowGroupLimit
    before the shuffle, so each task sends only its own top rows per group.
    """
    w = Window.partitionBy(group_alias).orderBy(F.col(col).desc_nulls_last())
    return (df.withColumn(group_alias, group)
            .withColumn(position, F.rank().over(w).cast("int"))
            .where(F.col(position) <= n))
