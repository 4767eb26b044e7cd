"""K-Means with a fixed start, polished to an exact fixed point.

MLlib's KMeans (k-means|| start with a fixed seed) finds the clustering.  Its
stopping rule leaves centres that may still move a little, so Lloyd steps
follow as DataFrame operations (assign to the nearest centre, average per
cluster) until no row changes its cluster: then every centre is the mean of its rows and
every row sits with its nearest centre.  Only the k centres reach the driver.
Clusters are numbered by ascending centre coordinates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sqdist(cols: Sequence[str], centre: Sequence[float]) -> Column:
    expr = None
    for c, v in zip(cols, centre):
        term = (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
        expr = term if expr is None else expr + term
    return expr


def nearest(cols: Sequence[str], centres: list[list[float]]) -> Column:
    """Index of the nearest centre (the first one on a tie)."""
    return F.least(*[F.struct(_sqdist(cols, c).alias("d"), F.lit(i).alias("i"))
                     for i, c in enumerate(centres)], F.lit(None))["i"]


def _means(df: DataFrame, cols: Sequence[str], centres: list[list[float]]) -> list[list[float]]:
    """The mean of each cluster; an empty one starts anew at the row farthest from its centre."""
    rows = df.groupBy(nearest(cols, centres).alias("_c")).agg(*[F.avg(c).alias(c) for c in cols]).collect()
    means = {r["_c"]: [r[c] for c in cols] for r in rows if r["_c"] is not None}
    empty = [i for i in range(len(centres)) if i not in means]
    if empty:
        gap = F.least(*[_sqdist(cols, c) for c in means.values()], F.lit(None))
        far = df.select(*cols).distinct().orderBy(F.desc(gap), *cols).limit(len(empty)).collect()
        means |= {i: [float(r[c]) for c in cols] for i, r in zip(empty, far)}
    return [means.get(i, c) for i, c in enumerate(centres)]


def fit_kmeans(df: DataFrame, cols: Sequence[str], k: int, seed: int = 42,
               max_iter: int = 300, tol: float = 0.0) -> list[list[float]]:
    """Centres of a k-means fixed point on ``cols``, sorted ascending."""
    assembled = VectorAssembler(inputCols=list(cols), outputCol="_features").transform(df)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_features").fit(assembled)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    while True:
        before, centres = centres, _means(df, cols, centres)
        if df.where(nearest(cols, before) != nearest(cols, centres)).isEmpty():
            return sorted(centres)


def assign(df: DataFrame, cols: Sequence[str], centres: list[list[float]], out: str = "cluster") -> DataFrame:
    return df.withColumn(out, nearest(cols, centres).cast("int"))


def cluster_summary(assigned: DataFrame, cols: Sequence[str], cluster: str = "cluster",
                    by: Sequence[str] = ()) -> DataFrame:
    """Size, centre and inertia (sum of squared distances to the centre) of each cluster."""
    keys = [*by, cluster]
    centres = assigned.groupBy(*keys).agg(F.count(F.lit(1)).alias("size"),
                                          *[F.avg(c).alias(f"center_{c}") for c in cols])
    joined = assigned.join(F.broadcast(centres), keys)
    sq = None
    for c in cols:
        term = (F.col(c) - F.col(f"center_{c}")) * (F.col(c) - F.col(f"center_{c}"))
        sq = term if sq is None else sq + term
    inertia = joined.groupBy(*keys).agg(F.sum(sq).alias("inertia"))
    return centres.join(inertia, keys)
