"""Profiling and preparation of the ``tracks`` audio-feature table.

The prepared training table (deduplicated features and an encoded
danceability class) is the input of every model job; it is written once per
run and read back, which also cuts the lineage of the jobs built on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import features as FE
from ..operators import profile as PR
from ..session import work_path
from ..sources.tables import read_table

ID_COLUMNS = ["row_id", "track_id", "artists", "album_name", "track_name", "track_genre"]
FEATURE_COLUMNS = ["popularity", "duration_ms", "explicit", "danceability", "energy", "key",
                   "loudness", "mode", "speechiness", "acousticness", "instrumentalness",
                   "liveness", "valence", "tempo", "time_signature"]
SUMMARY_COLUMNS = ["popularity", "duration_ms", "danceability", "energy", "key", "loudness", "mode",
                   "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo",
                   "time_signature"]
# Columns that must be present for a row to be used in training.
REQUIRED_FEATURES = ["energy", "loudness", "valence", "time_signature"]
TRAINING_COLUMNS = ["row_id", "popularity", "duration_ms", "explicit", "energy", "key", "loudness",
                    "mode", "speechiness", "acousticness", "instrumentalness", "liveness", "valence",
                    "tempo", "time_signature", "dance_code"]
CORRELATION_COLUMNS = ["popularity", "duration_ms", "energy", "key", "loudness", "mode",
                       "speechiness", "acousticness", "instrumentalness", "liveness", "valence",
                       "tempo", "time_signature", "dance_code"]
CANDIDATE_FEATURES = CORRELATION_COLUMNS[:-1]

# Types of the CSV export that its values alone might not settle: ids grow, names may be all digits.
TRACK_TYPES = {"row_id": "bigint", "track_id": "string", "artists": "string", "album_name": "string",
               "track_name": "string", "track_genre": "string"}


def tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracks")


def track_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and every column's position, name and type."""
    return PR.table_shape(tracks(spark, data_dir))


def track_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null or NaN) per column, as a count and a percentage."""
    return PR.null_profile(tracks(spark, data_dir))


def track_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact interpolated quartiles and max per numeric column."""
    return PR.describe(tracks(spark, data_dir), SUMMARY_COLUMNS, exact=True)


def track_feature_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary with approximate quartiles that need no sort or value map."""
    return PR.describe(tracks(spark, data_dir), SUMMARY_COLUMNS, exact=False)


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-null genre."""
    return PR.value_counts(tracks(spark, data_dir), "track_genre")


def genres_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a genre per track (not a distinct count)."""
    return PR.count_per_key(tracks(spark, data_dir), "track_id", "track_genre", "genre_rows")


def first_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rows with the smallest row_id."""
    return tracks(spark, data_dir).orderBy("row_id").limit(5)


def nameless_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose artist, album and track names are all null."""
    t = tracks(spark, data_dir)
    cond = F.col("artists").isNull() & F.col("album_name").isNull() & F.col("track_name").isNull()
    return t.where(cond).select("row_id", "track_id", "popularity", "track_genre")


def deduped(t: DataFrame) -> DataFrame:
    return FE.dedupe(t, [c for c in FEATURE_COLUMNS], "row_id")


def track_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows without ids, names and genre, one per distinct combination."""
    return deduped(tracks(spark, data_dir))


def danceability_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Danceability binned into Low / Medium / High and coded 1 / 2 / 3."""
    t = tracks(spark, data_dir).select("row_id", "danceability")
    return FE.dance_classes(t)


def prepare_training(t: DataFrame) -> DataFrame:
    """Deduplicate, encode the class and keep rows with a class and all required features."""
    coded = FE.dance_classes(deduped(t))
    kept = coded.where(F.col("dance_code").isNotNull() & FE.all_present(coded, REQUIRED_FEATURES))
    return kept.select(*TRAINING_COLUMNS)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared training table for this run and return it read back."""
    path = work_path(spark, "training_table")
    prepare_training(tracks(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def track_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready track table."""
    return training_table(spark, data_dir)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r for every ordered pair of numeric training columns."""
    return PR.correlation_matrix(training_table(spark, data_dir), CORRELATION_COLUMNS)


def rank_features(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The ``k`` candidate features most positively correlated with the danceability class."""
    r = PR.correlation_with(training_table(spark, data_dir), "dance_code", CANDIDATE_FEATURES)
    top = r.orderBy(F.col("r").desc_nulls_last(), F.col("feature").asc()).limit(k)
    w = Window.orderBy(F.col("r").desc_nulls_last(), F.col("feature").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "feature", "r")


def _missing_sql(c: str, is_float: bool) -> str:
    return f"({c} IS NULL OR isnan({c}))" if is_float else f"{c} IS NULL"


FLOAT_COLUMNS = {"danceability", "energy", "loudness", "speechiness", "acousticness",
                 "instrumentalness", "liveness", "valence", "tempo"}
ALL_COLUMNS = ["row_id", "track_id", "artists", "album_name", "track_name", "popularity",
               "duration_ms", "explicit", "danceability", "energy", "key", "loudness", "mode",
               "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo",
               "time_signature", "track_genre"]

# The same profiles in portable SQL over a view named tracks.
TRACK_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({_missing_sql(c, c in FLOAT_COLUMNS)}) AS BIGINT)"
    f" AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(count_if("
    f"{_missing_sql(c, c in FLOAT_COLUMNS)}) * 100.0 / COUNT(*), 3) END AS null_percent FROM tracks"
    for c in ALL_COLUMNS)


def _present_sql(c: str) -> str:
    x = f"CAST({c} AS DOUBLE)"
    return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"


TRACK_FEATURE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(v) AS count, AVG(v) AS mean, "
    f"CASE WHEN COUNT(v) >= 2 THEN stddev_samp(v) END AS std, MIN(v) AS min, "
    f"quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, "
    f"MAX(v) AS max FROM (SELECT {_present_sql(c)} AS v FROM tracks) AS t"
    for c in SUMMARY_COLUMNS)

GENRE_COUNTS_SQL = """
SELECT track_genre, COUNT(*) AS rows FROM tracks WHERE track_genre IS NOT NULL GROUP BY track_genre
"""
GENRES_PER_TRACK_SQL = """
SELECT track_id, COUNT(track_genre) AS genre_rows FROM tracks GROUP BY track_id
"""
FIRST_TRACKS_SQL = """
SELECT * FROM tracks ORDER BY row_id LIMIT 5
"""
NAMELESS_TRACKS_SQL = """
SELECT row_id, track_id, popularity, track_genre FROM tracks
WHERE artists IS NULL AND album_name IS NULL AND track_name IS NULL
"""
TRACK_DEDUPE_SQL = f"""
SELECT MIN(row_id) AS row_id, {", ".join(FEATURE_COLUMNS)} FROM tracks
GROUP BY {", ".join(FEATURE_COLUMNS)}
"""
_DANCE_CLASS_SQL = """CASE WHEN danceability >= 0 AND danceability <= 0.333 THEN 'Low'
     WHEN danceability > 0.333 AND danceability <= 0.666 THEN 'Medium'
     WHEN danceability > 0.666 AND danceability <= 0.999 THEN 'High' END"""
DANCEABILITY_CLASSES_SQL = f"""
SELECT row_id, danceability, dance_class,
       CAST(CASE dance_class WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 END AS INTEGER)
         AS dance_code
FROM (SELECT row_id, danceability, {_DANCE_CLASS_SQL} AS dance_class FROM tracks) AS t
"""
TRACK_TRAINING_TABLE_SQL = f"""
SELECT {", ".join(TRAINING_COLUMNS)} FROM (
  SELECT *, CAST({_DANCE_CLASS_SQL.replace("'Low'", "1").replace("'Medium'", "2")
                       .replace("'High'", "3")} AS INTEGER) AS dance_code
  FROM ({TRACK_DEDUPE_SQL}) AS d) AS c
WHERE dance_code IS NOT NULL
  AND NOT ({_missing_sql("energy", True)}) AND NOT ({_missing_sql("loudness", True)})
  AND NOT ({_missing_sql("valence", True)}) AND time_signature IS NOT NULL
"""
