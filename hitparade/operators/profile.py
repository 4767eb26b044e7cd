"""Dataset profiling: shape, missing values, column summaries, counts and correlations.

Every profile is one aggregate pass (partial aggregates per task, one small
merge) followed by an unpivot of the one-row result, so the work grows with
the rows while the output grows only with the columns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import nan_to_null
from ..session import work_path

FLOAT_TYPES = (T.DoubleType, T.FloatType)
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DoubleType, T.FloatType,
                 T.DecimalType)


def _is_float(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, FLOAT_TYPES)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def present(df: DataFrame, col: str) -> Column:
    """The column as double with null and NaN both turned into null."""
    c = F.col(col).cast("double")
    return nan_to_null(c) if _is_float(df, col) else c


def _unpivot(one_row: DataFrame, cols: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate with columns ``<field>__<i>`` into one row per column."""
    structs = [F.struct(F.lit(c).alias("column_name"),
                        *[F.col(f"{f}__{i}").alias(f) for f in fields])
               for i, c in enumerate(cols)]
    return one_row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, Spark SQL type, row and column counts."""
    spark = df.sparkSession
    cols = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    meta = spark.createDataFrame(cols, "position int, column_name string, data_type string")
    rows = df.agg(F.count(F.lit(1)).alias("row_count"))
    return (meta.crossJoin(F.broadcast(rows))
            .withColumn("column_count", F.lit(len(cols)).cast("int")))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows that are null (or NaN in a floating column) and their percentage.

    The percentage has 3 decimals rounded half to even; it is null for an empty table.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        missing = F.col(c).isNull() | F.isnan(F.col(c)) if _is_float(df, c) else F.col(c).isNull()
        aggs.append(F.count_if(missing).alias(f"null_count__{i}"))
    one = df.agg(*aggs)
    long = one.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"null_count__{i}").alias("null_count"))
        for i, c in enumerate(cols)])).alias("_r")).select("_rows", "_r.*")
    pct = F.bround(F.try_divide(F.col("null_count") * F.lit(100.0), F.col("_rows").cast("double")), 3)
    return long.select("column_name", F.col("null_count").cast("bigint"), pct.alias("null_percent"))


QUARTILES = [0.25, 0.5, 0.75]


def exact_quantiles(values: DataFrame, group: str, shares: Sequence[float]) -> DataFrame:
    """``group`` and ``q``, the quantiles of column ``v`` in each group, interpolated linearly between neighbours.

    ``values`` holds both columns, with null values left out.  Equal values are counted
    first.  The counted values are sorted over all tasks, and the totals of the parts,
    one small row each, tell how many values of a group stand before a part.  So each
    task sees one range of values, however large a group is.
    """
    path = work_path(values.sparkSession, "value_counts")
    (values.where(F.col("v").isNotNull()).groupBy(group, "v").agg(F.count(F.lit(1)).alias("n")).orderBy(group, "v")
     .withColumn("part", F.spark_partition_id()).write.parquet(path))
    counts = values.sparkSession.read.parquet(path)
    parts = counts.groupBy(group, "part").agg(F.sum("n").alias("inside"))
    upto, whole = Window.partitionBy(group).orderBy("part"), Window.partitionBy(group)
    parts = parts.select(group, "part", (F.sum("inside").over(upto) - F.col("inside")).alias("before"),
                         F.sum("inside").over(whole).alias("rows"))
    end = F.col("before") + F.sum("n").over(Window.partitionBy(group, "part").orderBy("v"))
    placed = counts.join(parts, [group, "part"]).withColumn("end", end)

    def value_at(place: Column) -> Column:
        return F.max(F.when((place >= F.col("end") - F.col("n")) & (place < F.col("end")), F.col("v")))

    found = []
    for share in shares:
        place = (F.col("rows") - 1) * F.lit(share)
        low, high = value_at(F.floor(place)), value_at(F.ceil(place))
        found.append(low + (high - low) * F.max(place - F.floor(place)))
    return placed.groupBy(group).agg(F.array(*found).alias("q"))


def describe(df: DataFrame, cols: Sequence[str], exact: bool = True,
             accuracy: int = 100_000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each column over present values.

    ``exact`` interpolates between neighbours, as pandas does.  ``exact=False`` needs
    one pass and no sort: it uses ``percentile_approx`` with rank error at most
    ``1 / accuracy`` of the count and always returns a value of the column.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = present(df, c)
        aggs += [F.count(v).alias(f"count__{i}"), F.avg(v).alias(f"mean__{i}"),
                 F.stddev_samp(v).alias(f"std__{i}"), F.min(v).alias(f"min__{i}"), F.max(v).alias(f"max__{i}")]
        if not exact:
            aggs.append(F.percentile_approx(v, QUARTILES, accuracy).alias(f"q__{i}"))
    long = _unpivot(df.agg(*aggs), cols, ["count", "mean", "std", "min", "max", *([] if exact else ["q"])])
    if exact:
        values = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), present(df, c).alias("v"))
                                               for c in cols])).alias("_r")).select("_r.*")
        long = long.join(exact_quantiles(values, "column_name", QUARTILES), "column_name", "left")
    return long.select(
        "column_name", F.col("count").cast("bigint"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        F.col("q")[0].cast("double").alias("p25"), F.col("q")[1].cast("double").alias("p50"),
        F.col("q")[2].cast("double").alias("p75"), "max")


def value_counts(df: DataFrame, col: str, alias: str = "rows") -> DataFrame:
    """Rows per non-null value of ``col``."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(alias))


def count_per_key(df: DataFrame, key: str, col: str, alias: str) -> DataFrame:
    """Per non-null ``key``: rows with a non-null ``col`` (not a distinct count; may be 0)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(col).alias(alias))


def pearson(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Pearson r from co-moment sums; null when either side is constant or has < 2 rows."""
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def from_least(df: DataFrame, cols: Sequence[str]) -> dict[str, Column]:
    """Each column less its smallest value, so that the co-moments of a constant column are exactly 0."""
    least = df.agg(*[F.min(present(df, c)).alias(c) for c in cols]).first()
    return {c: present(df, c) - F.lit(least[c]) for c in cols}


MOMENTS = ["n", "sa", "sb", "saa", "sbb", "sab"]


def _pair_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of products of all column pairs over the rows of a batch where both are present."""
    for batch in batches:
        x = batch.to_numpy(dtype="float64", na_value=np.nan)
        here = ~np.isnan(x)
        x, m = np.where(here, x, 0.0), here.astype("float64")
        a, b = np.triu_indices(x.shape[1])
        found = [m.T @ m, x.T @ m, m.T @ x, (x * x).T @ m, m.T @ (x * x), x.T @ x]
        out = pd.DataFrame({"a": a, "b": b} | {name: f[a, b] for name, f in zip(MOMENTS, found)})
        for name, column, other in (("a", a, b), ("b", b, a)):
            low, high = np.where(here, x, np.inf), np.where(here, x, -np.inf)
            out[f"low_{name}"] = [low[here[:, j], i].min(initial=np.inf) for i, j in zip(column, other)]
            out[f"high_{name}"] = [high[here[:, j], i].max(initial=-np.inf) for i, j in zip(column, other)]
        yield out


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``cols`` over rows where both are present.

    Each batch of rows becomes a small matrix of moments about the column means, and one
    aggregate adds the matrices up.  r is null where a column is constant over the rows
    of the pair; the diagonal is 1 otherwise.
    """
    means = df.agg(*[F.avg(present(df, c)).alias(c) for c in cols]).first()
    centred = df.select(*[(present(df, c) - F.lit(means[c])).alias(c) for c in cols])
    ends = ["low_a", "high_a", "low_b", "high_b"]
    moments = centred.mapInPandas(_pair_moments, ", ".join(["a int, b int", *[f"{c} double" for c in MOMENTS + ends]]))
    total = moments.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in MOMENTS], *[
        (F.min if c.startswith("low") else F.max)(c).alias(c) for c in ends])
    about = lambda s, x, y: F.col(s) - F.col(x) * F.col(y) / F.col("n")
    varies = (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    r = F.when(varies, F.when(F.col("a") == F.col("b"), 1.0).otherwise(
        pearson(about("sab", "sa", "sb"), about("saa", "sa", "sa"), about("sbb", "sb", "sb"))))
    names = F.array(*map(F.lit, cols))
    pairs = total.select(names[F.col("a")].alias("col_a"), names[F.col("b")].alias("col_b"), r.alias("r"))
    every = df.sparkSession.createDataFrame([(a, b) for a in cols for b in cols], "col_a string, col_b string")
    mirrored = pairs.unionByName(pairs.where("col_a <> col_b").select(F.col("col_b").alias("col_a"),
                                                                      F.col("col_a").alias("col_b"), "r"))
    return every.join(mirrored, ["col_a", "col_b"], "left")


def correlation_with(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """Pearson r of each of ``cols`` with ``target``: ``(feature, r)``."""
    vals = from_least(df, [target, *cols])
    t, aggs = vals[target], []
    for i, c in enumerate(cols):
        v = vals[c]
        aggs += [F.regr_sxy(t, v).alias(f"sxy__{i}"), F.regr_sxx(t, v).alias(f"sxx__{i}"),
                 F.regr_syy(t, v).alias(f"syy__{i}")]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("feature"),
                        pearson(F.col(f"sxy__{i}"), F.col(f"sxx__{i}"), F.col(f"syy__{i}")).alias("r"))
               for i, c in enumerate(cols)]
    return one.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")
