"""Order-dependent building blocks that stay parallel: running sums and quotas.

A window with ``orderBy`` and no ``partitionBy`` runs in one task.  These helpers
first cut the ordered key space into ranges, sum each range in parallel, and
add every range's offset, so no task holds more than one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_path

DEFAULT_BUCKETS = 64


def _range_bounds(df: DataFrame, order_col: str, buckets: int, seed: int = 17) -> list:
    """Roughly equal-frequency cut points of ``order_col`` taken from a bounded sample."""
    n = df.count()
    target = max(buckets * 50, 1000)
    frac = min(1.0, target / max(n, 1))
    sample = [r[0] for r in df.sample(False, frac, seed).select(order_col)
              .where(F.col(order_col).isNotNull()).collect()]
    sample.sort()
    if not sample:
        return []
    bounds = []
    for i in range(1, buckets):
        v = sample[min(len(sample) - 1, i * len(sample) // buckets)]
        if not bounds or v > bounds[-1]:
            bounds.append(v)
    return bounds


def range_bucket(col: Column, bounds: list) -> Column:
    """Index of the range holding ``col``: the number of cut points at or below it."""
    if not bounds:
        return F.lit(0)
    return sum((F.when(col >= F.lit(b), 1).otherwise(0) for b in bounds), F.lit(0))


def running_sum(per_key: DataFrame, order_col: str, value_col: str, out_col: str,
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over rows with ``order_col`` at or before this row's.

    ``per_key`` holds one row per non-null ``order_col`` value.  The keys are cut
    into ranges, whose totals (at most ``buckets`` rows) are broadcast as offsets.
    It is written first, as finding the ranges reads it as well.
    """
    path = work_path(per_key.sparkSession, "per_key")
    per_key.write.parquet(path)
    per_key = per_key.sparkSession.read.schema(per_key.schema).parquet(path)
    bounds = _range_bounds(per_key, order_col, buckets)
    keyed = per_key.withColumn("_bucket", range_bucket(F.col(order_col), bounds))
    totals = keyed.groupBy("_bucket").agg(F.sum(value_col).alias("_bucket_total"))
    w_off = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_bucket_total").over(w_off), F.lit(0))
                            .alias("_offset"))
    w_in = (Window.partitionBy("_bucket").orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (keyed.withColumn("_within", F.sum(value_col).over(w_in))
            .join(F.broadcast(offsets), "_bucket")
            .withColumn(out_col, F.col("_offset") + F.col("_within"))
            .drop("_bucket", "_within", "_offset"))


def row_offsets(per_group: DataFrame, order_col: str, count_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: how many rows all groups ordered before this one hold."""
    summed = running_sum(per_group, order_col, count_col, "_through")
    return summed.withColumn(out_col, F.col("_through") - F.col(count_col)).drop("_through")


def ordered_quota(df: DataFrame, group_col: str, order_col: str, tie_col: str,
                  quotas: DataFrame, quota_col: str, flag_col: str,
                  prefix_chars: int = 3) -> DataFrame:
    """Flag the first ``quota`` rows of each group in (``order_col``, ``tie_col``) order.

    ``order_col`` is a hexadecimal hash text, so its first ``prefix_chars``
    characters spread rows evenly over 16**prefix_chars sub-ranges.  Rows are
    ranked inside (group, sub-range) in parallel and shifted by the row count of
    the earlier sub-ranges of the group, which gives the exact position in the
    group without a window over a whole group.
    """
    prefixed = df.withColumn("_prefix", F.substring(order_col, 1, prefix_chars))
    counts = prefixed.groupBy(group_col, "_prefix").agg(F.count(F.lit(1)).alias("_n"))
    # counts holds at most (#groups x 16**prefix_chars) rows.
    w_before = (Window.partitionBy(group_col).orderBy("_prefix")
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(group_col, "_prefix",
                            F.coalesce(F.sum("_n").over(w_before), F.lit(0)).alias("_offset"))
    w_in = Window.partitionBy(group_col, "_prefix").orderBy(order_col, tie_col)
    ranked = (prefixed.withColumn("_local", F.row_number().over(w_in))
              .join(offsets, [group_col, "_prefix"])
              .join(F.broadcast(quotas.select(group_col, quota_col)), group_col, "left"))
    position = F.col("_offset") + F.col("_local")
    return (ranked.withColumn(flag_col, position <= F.coalesce(F.col(quota_col), F.lit(0)))
            .drop("_prefix", "_local", "_offset", quota_col))
