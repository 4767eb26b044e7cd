"""For every track the others that sound most like it, as a base for recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.neighbors import knn
from ..session import work_path
from .track_profile import tracks

SOUND = ["danceability", "energy", "valence"]
#: Features are compared in thousandths, as whole numbers, so distances have no rounding errors.
UNITS = 1000
LISTED = 10


def one_row_per_track(rows: DataFrame) -> DataFrame:
    """``track_id, row_id`` and the features in thousandths, from each track's first row that has them all."""
    known = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")) for c in SOUND]
    units = [F.round(F.round(c, 3) * UNITS).alias(c) for c in SOUND]
    return (rows.where(known[0] & known[1] & known[2]).groupBy("track_id")
            .agg(F.min(F.struct("row_id", *units)).alias("row")).select("track_id", "row.*"))


def most_similar(points: DataFrame, listed: int = LISTED) -> DataFrame:
    """``track_id, rank, similar_track_id, distance``: the nearest others of each track, ties to the smaller row_id.

    Tracks that sound the same share one search, which finds one neighbour more than needed, as the
    track itself may be among them.  ``points`` is what ``one_row_per_track`` gives.
    """
    spots = points.groupBy(*SOUND).agg(F.min("row_id").alias("spot"))
    nameless = F.col("track_id").isNull().cast("int").alias("nameless")
    near = knn(points.select("*", nameless), spots, SOUND, listed + 1, "row_id", "nameless", query_id_col="spot")
    # Tracks at the spot itself come first, by row_id, so a track has had its own turn once `same` reaches its row_id.
    nearest = Window.partitionBy("qid").orderBy("dist", "nid")
    near = near.where("nlabel = 0").select(F.col("qid").alias("spot"), "nid", "dist", F.row_number().over(nearest).alias("place"),
                                           F.max(F.when(F.col("dist") == 0, F.col("nid"))).over(nearest).alias("same"))
    names = points.select(F.col("row_id").alias("nid"), F.col("track_id").alias("similar_track_id"))
    rank = F.col("place") - (F.col("row_id") <= F.col("same")).cast("int")
    return (points.join(spots, SOUND).join(near.join(names, "nid").drop("nid"), "spot")
            .where((F.col("similar_track_id") != F.col("track_id")) & (rank <= listed))
            .select("track_id", rank.alias("rank"), "similar_track_id", (F.sqrt("dist") / UNITS).alias("distance")))


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other tracks of every track by danceability, energy and valence."""
    path = work_path(spark, "track_points")
    one_row_per_track(tracks(spark, data_dir)).write.parquet(path)
    return most_similar(spark.read.parquet(path))


SIMILAR_TRACKS_SQL = """
WITH points AS (
  SELECT track_id, min(row_id) AS row_id, arg_min(round(danceability * 1000), row_id) AS d,
         arg_min(round(energy * 1000), row_id) AS e, arg_min(round(valence * 1000), row_id) AS v
  FROM tracks WHERE isfinite(danceability) AND isfinite(energy) AND isfinite(valence) GROUP BY track_id),
pairs AS (
  SELECT a.track_id, b.track_id AS similar_track_id, b.row_id,
         (a.d - b.d) * (a.d - b.d) + (a.e - b.e) * (a.e - b.e) + (a.v - b.v) * (a.v - b.v) AS square
  FROM points AS a JOIN points AS b ON a.track_id <> b.track_id)
SELECT track_id, CAST(row_number() OVER near AS INTEGER) AS rank, similar_track_id, sqrt(square) / 1000 AS distance
FROM pairs WINDOW near AS (PARTITION BY track_id ORDER BY square, row_id) QUALIFY row_number() OVER near <= 10
"""
