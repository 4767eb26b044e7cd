"""Odd input that once gave wrong numbers: constant columns, long quoted fields, stray line ends."""

import numpy as np
from pyspark.sql import functions as F

from hitparade.functions import csvline, text
from hitparade.operators.clustering import assign, fit_kmeans
from hitparade.operators.features import standard_scale
from hitparade.operators.ordering import running_sum
from hitparade.operators.profile import correlation_matrix


def test_constant_column(spark):
    df = spark.range(0, 7000, 1, 7).select(F.lit(0.7).alias("flat"), F.rand(1).alias("noise"), F.rand(2).alias("other"))
    assert {r.flat_z for r in standard_scale(df, ["flat"]).select("flat_z").distinct().collect()} == {0.0}
    found = {(r.col_a, r.col_b): r.r for r in correlation_matrix(df, df.columns).collect()}
    assert found["flat", "flat"] is None and found["flat", "noise"] is None
    values = df.toPandas()
    assert abs(found["noise", "other"] - np.corrcoef(values.noise, values.other)[0, 1]) < 1e-9


def test_numbers_and_long_quoted_fields(spark):
    long = "a," * 50_000 + '""'
    row = spark.createDataFrame([("120\r", f'1,"{long}",2')], "n string, line string").select(
        text.to_int32(F.col("n")).alias("n"), csvline.fields(F.col("line")).alias("f")).first()
    assert row.n is None
    assert row.f == ["1", "a," * 50_000 + '"', "2"]


def test_running_sum_over_many_ranges(spark):
    df = spark.range(5000).select("id", (F.col("id") % 7).alias("v"))
    rows = running_sum(df, "id", "v", "total").orderBy("id").collect()
    assert [r.total for r in rows] == list(np.cumsum([r.v for r in rows]))


def test_clusters_end_in_a_fixed_point(spark):
    df = spark.range(2000).select(F.rand(3).alias("x"), F.rand(4).alias("y")).cache()
    centres = fit_kmeans(df, ["x", "y"], 4, max_iter=1)
    means = assign(df, ["x", "y"], centres).groupBy("cluster").agg(F.avg("x"), F.avg("y")).orderBy("cluster").collect()
    assert np.allclose([list(r)[1:] for r in means], centres, atol=1e-12)
