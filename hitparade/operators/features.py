"""Feature preparation: deduplication, class targets, splits and scalers.

Scalers and splits need a few statistics of the whole table (a minimum, a
mean, a class count).  Those are computed by one aggregate that yields one
row (or one row per class) and joined back as a broadcast of that proven-tiny
result, so no task ever sees more than its own partition of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import bin_values, encode_ordinal, is_missing
from .ordering import ordered_quota
from .profile import _is_float


def dedupe(df: DataFrame, cols: Sequence[str], id_col: str) -> DataFrame:
    """One row per distinct combination of ``cols`` (null = null, NaN = NaN), keeping the smallest id.

    A partial aggregate: repeated rows collapse map-side, so a combination
    repeated in a third of the table costs no more than any other.
    """
    return df.groupBy(*cols).agg(F.min(id_col).alias(id_col)).select(id_col, *cols)


def dance_classes(df: DataFrame, col: str = "danceability") -> DataFrame:
    """Add ``dance_class`` (Low / Medium / High, right-closed bins) and ``dance_code`` (1 / 2 / 3)."""
    return (df.withColumn("dance_class", bin_values(F.col(col)))
            .withColumn("dance_code", encode_ordinal(F.col("dance_class")).cast("int")))


def all_present(df: DataFrame, cols: Sequence[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_missing(F.col(c), _is_float(df, c))
    return cond


def class_quotas(counts: list[tuple[int, int]], test_size: int) -> dict[int, int]:
    """Test rows per class: floor shares, then the rest by largest remainder (ties: smaller class).

    ``counts`` is ``[(class, rows), ...]``; exact integer arithmetic throughout.
    """
    n = sum(c for _, c in counts)
    if n == 0:
        return {k: 0 for k, _ in counts}
    quota = {k: (test_size * c) // n for k, c in counts}
    rest = test_size - sum(quota.values())
    order = sorted(counts, key=lambda kc: (-((test_size * kc[1]) % n), kc[0]))
    for k, _ in order[:rest]:
        quota[k] += 1
    return quota


def stratified_split(df: DataFrame, label: str, id_col: str, test_share: float = 0.2,
                     seed: int = 124, split_col: str = "split") -> DataFrame:
    """Mark ``ceil(test_share * n)`` rows ``test`` and the rest ``train``, keeping class shares.

    Per class the quota comes from the class counts (one row per class, the
    only thing collected).  Within a class rows are ordered by the hex MD5 of
    ``"<seed>:<id>"`` (ties by id) and the first quota rows are test; ranks come
    from hash-prefix ranges plus offsets, so no class gathers in one task.
    """
    counts = [(r[0], r[1]) for r in df.groupBy(label).count().collect()]
    n = sum(c for _, c in counts)
    test_size = -(-int(round(test_share * 10**9)) * n // 10**9)
    quotas = class_quotas(counts, test_size)
    spark = df.sparkSession
    quota_df = spark.createDataFrame(
        [(k, q) for k, q in quotas.items()],
        f"{label} {df.schema[label].dataType.simpleString()}, _quota long")
    hashed = df.withColumn("_md5", F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string"))))
    flagged = ordered_quota(hashed, label, "_md5", id_col, quota_df, "_quota", "_is_test")
    return (flagged.withColumn(split_col, F.when(F.col("_is_test"), F.lit("test")).otherwise(F.lit("train")))
            .drop("_md5", "_is_test"))


def min_max_scale(df: DataFrame, cols: Sequence[str], fit_on=None, suffix: str = "_s") -> DataFrame:
    """Add ``<col><suffix> = (x - lo) / (hi - lo)`` with lo, hi from the rows matching ``fit_on``.

    A zero range counts as 1, so a constant feature scales to 0; rows outside
    the fitted range are not clipped.
    """
    fit = df.where(fit_on) if fit_on is not None else df
    stats = fit.agg(*[F.min(c).alias(f"_lo_{c}") for c in cols],
                    *[F.max(c).alias(f"_hi_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(stats))
    for c in cols:
        rng = F.col(f"_hi_{c}") - F.col(f"_lo_{c}")
        rng = F.when(rng == 0, F.lit(1.0)).otherwise(rng)
        joined = joined.withColumn(f"{c}{suffix}", (F.col(c) - F.col(f"_lo_{c}")).cast("double") / rng)
    return joined.drop(*[f"_lo_{c}" for c in cols], *[f"_hi_{c}" for c in cols])


def standard_scale(df: DataFrame, cols: Sequence[str], suffix: str = "_z") -> DataFrame:
    """Add ``<col><suffix> = (x - mean) / population deviation``; a constant column becomes 0."""
    stats = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols],
                   *[F.when(F.min(c) != F.max(c), F.stddev_pop(c)).alias(f"_s_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(stats))
    for c in cols:
        scaled = F.coalesce((F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}"), F.lit(0.0))
        joined = joined.withColumn(f"{c}{suffix}", F.when(F.col(c).isNotNull(), scaled))
    return joined.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def feature_range(df: DataFrame, cols: Sequence[str], by: str) -> DataFrame:
    """Smallest and largest value over all ``cols`` together, per ``by`` group."""
    return df.groupBy(by).agg(F.min(F.least(*[F.col(c) for c in cols])).alias("min_value"),
                              F.max(F.greatest(*[F.col(c) for c in cols])).alias("max_value"))
