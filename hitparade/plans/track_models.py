"""Danceability classification and audio-feature clustering of tracks.

The prepared training table is split 80 / 20 per class (seeded MD5 order),
scaled with bounds fitted on the training rows, and classified by exact
nearest neighbours; metrics compare train and test.  Clustering standardises
four features, projects them on two principal components and runs k-means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import clustering as CL
from ..operators import decomposition as DE
from ..operators import features as FE
from ..operators import metrics as ME
from ..operators import neighbors as NB
from ..operators.density import density_clusters
from ..session import work_path
from .track_profile import training_table

MODEL_FEATURES = ["energy", "loudness", "valence", "time_signature"]
SCALED = [f"{c}_s" for c in MODEL_FEATURES]
CODES = [1, 2, 3]
SPLITS = ["train", "test"]
SEED = 124
TEST_SHARE = 0.2
K = 2
MAX_K = 39


def _split(prepared: DataFrame) -> DataFrame:
    return FE.stratified_split(prepared, "dance_code", "row_id", TEST_SHARE, SEED)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test for every prepared track, 80 / 20 within each class."""
    return _split(training_table(spark, data_dir)).select("row_id", "dance_code", "split")


def _scaled(prepared: DataFrame, cols=MODEL_FEATURES) -> DataFrame:
    split = _split(prepared)
    return FE.min_max_scale(split, cols, fit_on=F.col("split") == "train")


def scaled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rows with the four features scaled on train bounds, written once and read back."""
    path = work_path(spark, "scaled_tracks")
    out = _scaled(training_table(spark, data_dir)).select("row_id", "split", "dance_code", *SCALED)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four model features scaled to the range of the training rows."""
    return scaled_rows(spark, data_dir)


def feature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest scaled value per split."""
    return FE.feature_range(scaled_rows(spark, data_dir), SCALED, "split")


def classify(rows: DataFrame, cols, k: int = K) -> DataFrame:
    """Predict every row (train and test) from its k nearest train rows: ``row_id, split, dance_code, predicted``."""
    train = rows.where(F.col("split") == "train")
    nbrs = NB.knn(train, rows, cols, k, "row_id", "dance_code")
    pred = NB.vote(nbrs)
    return (rows.select("row_id", "split", "dance_code")
            .join(pred.withColumnRenamed("qid", "row_id"), "row_id", "left")
            .select("row_id", "split", "dance_code", "predicted"))


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Danceability class predicted from the two nearest training tracks."""
    return classify(scaled_rows(spark, data_dir), SCALED)


def error_by_k(train: DataFrame) -> DataFrame:
    """Share of ``train`` rows that their nearest train rows misclassify, for every k from 1 to 39."""
    n_train = train.count()
    nbrs = NB.knn(train, train, SCALED, MAX_K, "row_id", "dance_code")
    preds = NB.predictions_by_k(nbrs, CODES, MAX_K, max(n_train, 1))
    # Predictions lie by row already; without the hint all known classes would go through the driver.
    known = train.select(F.col("row_id").alias("qid"), "dance_code").hint("merge")
    miss = (F.col("predicted") != F.col("dance_code")).cast("double")
    return preds.join(known, "qid").groupBy("k").agg(F.avg(miss).alias("error_rate")).select(
        F.col("k").cast("int"), "error_rate")


def knn_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training error of the neighbour classifier for every k from 1 to 39."""
    return error_by_k(scaled_rows(spark, data_dir).where(F.col("split") == "train"))


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_path(spark, "knn_predictions")
    knn_classify(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of misclassified rows per split."""
    return ME.error_rate(_predictions(spark, data_dir), "split", "dance_code", "predicted", ("train", "test"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split, actual and predicted class, zero cells included."""
    return ME.confusion_matrix(_predictions(spark, data_dir), "split", "dance_code", "predicted",
                               CODES, SPLITS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F-score and support with accuracy and averages, per split."""
    return ME.classification_report(confusion_matrix(spark, data_dir), "split", CODES)


def _scores(preds: DataFrame, variant: str) -> DataFrame:
    conf = ME.confusion_matrix(preds, "split", "dance_code", "predicted", CODES, SPLITS)
    rep = ME.classification_report(conf, "split", CODES)
    wide = rep.groupBy("split").agg(
        F.max(F.when(F.col("label") == "accuracy", F.col("support"))).alias("rows"),
        F.max(F.when(F.col("label") == "accuracy", F.col("f1_score"))).alias("accuracy"),
        F.max(F.when(F.col("label") == "macro avg", F.col("f1_score"))).alias("macro_f1"),
        F.max(F.when(F.col("label") == "weighted avg", F.col("f1_score"))).alias("weighted_f1"))
    gap = wide.agg((F.max(F.when(F.col("split") == "train", F.col("accuracy")))
                    - F.max(F.when(F.col("split") == "test", F.col("accuracy")))).alias("gap"))
    return (wide.crossJoin(F.broadcast(gap))
            .select(F.lit(variant).alias("variant"), "split", "rows", "accuracy", "macro_f1",
                    "weighted_f1", "gap"))


def track_dance_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test scores of four neighbour-classifier feature variants, and their gap."""
    prepared = training_table(spark, data_dir)
    split = _split(prepared)
    fit = DE.fit_pca(prepared, MODEL_FEATURES)
    base = FE.min_max_scale(split, MODEL_FEATURES, fit_on=F.col("split") == "train")
    base = DE.project(base, fit, 3)
    path = work_path(spark, "classifier_features")
    base.select("row_id", "split", "dance_code", *SCALED, "pc1", "pc2", "pc3") \
        .write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    variants = [("minmax4", SCALED), ("minmax2", ["loudness_s", "valence_s"]),
                ("pca2", ["pc1", "pc2"]), ("pca3", ["pc1", "pc2", "pc3"])]
    out = None
    for name, cols in variants:
        pred_path = work_path(spark, "classifier_predictions", name)
        classify(rows, cols).write.mode("overwrite").parquet(pred_path)
        scored = _scores(spark.read.parquet(pred_path), name)
        out = scored if out is None else out.unionByName(scored)
    return out


STANDARD = [f"{c}_z" for c in MODEL_FEATURES]


def standardised(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.standard_scale(training_table(spark, data_dir), MODEL_FEATURES).select("row_id", *STANDARD)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four model features standardised over all prepared tracks."""
    return standardised(spark, data_dir)


def _pca_rows(spark: SparkSession, data_dir: str):
    path = work_path(spark, "standardised")
    standardised(spark, data_dir).write.mode("overwrite").parquet(path)
    z = spark.read.parquet(path)
    fit = DE.fit_pca(z, STANDARD)
    return z, fit


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standardised features projected on their first two principal components."""
    z, fit = _pca_rows(spark, data_dir)
    return DE.project(z, fit, 2).select("row_id", "pc1", "pc2")


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance share of each principal component and the running share."""
    _, fit = _pca_rows(spark, data_dir)
    return DE.explained_variance(fit, spark)


CLUSTER_KS = [3, 4]
KMEANS_SEED = 42


def _clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    z, fit = _pca_rows(spark, data_dir)
    path = work_path(spark, "components")
    DE.project(z, fit, 2).select("row_id", "pc1", "pc2").write.mode("overwrite").parquet(path)
    pcs = spark.read.parquet(path)
    out = None
    for k in CLUSTER_KS:
        centres = CL.fit_kmeans(pcs, ["pc1", "pc2"], k, seed=KMEANS_SEED)
        part = CL.assign(pcs, ["pc1", "pc2"], centres).withColumn("k", F.lit(k))
        out = part if out is None else out.unionByName(part)
    return out


def kmeans_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every prepared track for k = 3 and k = 4."""
    return _clustered(spark, data_dir).select("k", "row_id", "cluster")


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = CL.cluster_summary(_clustered(spark, data_dir), ["pc1", "pc2"], by=["k"])
    return s.select("k", "cluster", F.col("size").cast("bigint"), F.col("center_pc1"),
                    F.col("center_pc2"), "inertia")


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, centre and inertia per k and cluster, with the total inertia per k."""
    s = _summary(spark, data_dir)
    return s.withColumn("total_inertia", F.sum("inertia").over(Window.partitionBy("k")))


def track_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of tracks on two principal components for three and four clusters."""
    return _summary(spark, data_dir)


# Valence and energy have three decimals; time signatures are whole and thus never within the radius of another.
DENSITY_RADIUS, DENSITY_ROWS = 0.05, 5


def track_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of any shape among tracks alike in valence, energy and time signature; unusual tracks are noise."""
    whole = lambda c: F.round(F.col(c) * 1000).cast("long").alias(c)
    rows = training_table(spark, data_dir).select("row_id", "time_signature", whole("valence"), whole("energy"))
    return density_clusters(rows, "row_id", "valence", "energy", ["time_signature"], round(DENSITY_RADIUS * 1000),
                            DENSITY_ROWS)
