"""Nightly price models for short-stay listings.

Usable listings have a positive price and known bedrooms and nearness
scores.  Rows are split 80 / 20 by a seeded hash order (exact share), a
linear model and a random forest are fitted to the log price on the training
rows, and both are scored in price units on the test rows against the
baseline of predicting the mean training price.  Fitted models are saved
beside the run so new listings can be scored later.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as FE
from ..operators import regression as RG
from ..operators.profile import exact_quantiles
from ..session import work_path
from ..sources.tables import read_table

FEATURES = ["entire_home", "bedrooms", "restaurant_score", "attraction_score"]
ENTIRE_HOME = "entire home/apt"
SEED = 7
TEST_SHARE = 0.2
SEARCH_GRID = {"numTrees": [20, 40, 80], "maxDepth": [4, 6, 8, 10], "minInstancesPerNode": [1, 5, 20]}
SEARCH_TRIALS = 6


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def is_entire_home() -> Column:
    return F.coalesce(F.lower(F.trim(F.col("room_type"))) == ENTIRE_HOME, F.lit(False))


def priced() -> Column:
    """Whether a listing has a real price; NaN would pass as above 0."""
    return F.coalesce((F.col("price") > 0) & ~F.isnan("price"), F.lit(False))


def with_features(df: DataFrame) -> DataFrame:
    """Every listing with the model's features, null where they are missing."""
    return df.select("listing_id", "price", is_entire_home().cast("int").alias("entire_home"),
                     F.log1p(F.col("bedrooms").cast("double")).alias("bedrooms"), "restaurant_score",
                     "attraction_score")


def usable(df: DataFrame) -> DataFrame:
    """Listings with a positive price and every feature, plus the whole-home flag and log price."""
    ok = df.where(priced() & F.col("bedrooms").isNotNull()
                  & F.col("restaurant_score").isNotNull() & F.col("attraction_score").isNotNull())
    return with_features(ok).withColumn("log_price", F.log("price"))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable listings with ``split``; written once per run and read back."""
    rows = usable(listings(spark, data_dir)).withColumn("_all", F.lit(1))
    split = FE.stratified_split(rows, "_all", "listing_id", TEST_SHARE, SEED).drop("_all")
    path = work_path(spark, "listing_split")
    split.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def log_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with a positive price and its natural logarithm."""
    df = listings(spark, data_dir).select("listing_id", "price")
    return RG.log_target(df, "price", "log_price")


def _fit(spark: SparkSession, data_dir: str, kind: str):
    rows = split_rows(spark, data_dir)
    train = rows.where(F.col("split") == "train")
    if kind == "linear":
        model = RG.fit_linear(train, FEATURES, "log_price")
    else:
        model = RG.fit_forest(train, FEATURES, "log_price", seed=SEED)
    model.write().overwrite().save(work_path(spark, "models", kind))
    return rows, model


def _predictions(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    rows, model = _fit(spark, data_dir, kind)
    return RG.predict_exp(model, rows, "predicted_price").select(
        "listing_id", "split", "price", "predicted_price")


def price_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear model of log price; predictions in price units for every usable listing."""
    return _predictions(spark, data_dir, "linear")


def price_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of log price; predictions in price units for every usable listing."""
    return _predictions(spark, data_dir, "forest")


def price_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row RMSE in price units of the linear and forest models."""
    parts = []
    for kind in ("linear", "forest"):
        pred = _predictions(spark, data_dir, kind).where(F.col("split") == "test")
        parts.append(RG.rmse(pred, "price", "predicted_price").select(F.lit(kind).alias("model"),
                                                                      "rows", "rmse"))
    return parts[0].unionByName(parts[1])


def price_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the forest's impurity decrease carried by each feature."""
    _, model = _fit(spark, data_dir, "forest")
    return RG.feature_importance(model, FEATURES, spark)


def price_random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated RMSE of a seeded random sample of forest parameter combinations."""
    train = split_rows(spark, data_dir).where(F.col("split") == "train")
    return RG.random_search(train, FEATURES, "log_price", SEARCH_GRID, SEARCH_TRIALS, seed=SEED)


def listing_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows and RMSE in price units of the linear, forest and mean-price models."""
    rows = split_rows(spark, data_dir)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    out = []
    for kind, model in (("linear", RG.fit_linear(train, FEATURES, "log_price")),
                        ("forest", RG.fit_forest(train, FEATURES, "log_price", seed=SEED))):
        model.write().overwrite().save(work_path(spark, "models", kind))
        pred = RG.predict_exp(model, test, "predicted_price")
        out.append(RG.rmse(pred, "price", "predicted_price").select(F.lit(kind).alias("model"), "rows", "rmse"))
    mean = train.agg(F.avg("price").alias("_mean"))
    baseline = test.crossJoin(F.broadcast(mean)).withColumn("predicted_price", F.col("_mean"))
    out.append(RG.rmse(baseline, "price", "predicted_price").select(F.lit("mean").alias("model"), "rows", "rmse"))
    result = out[0].unionByName(out[1]).unionByName(out[2])
    return result.select("model", F.col("rows").alias("test_rows"), "rmse")


def fit_price_model(rows: DataFrame, path: str) -> None:
    """Fit the forest on all usable listings of ``rows`` and save it, with what fills missing features, under ``path``."""
    RG.fit_forest(usable(rows), FEATURES, "log_price", seed=SEED, fill=FEATURES[1:]).save(path)


def score_prices(rows: DataFrame, path: str) -> DataFrame:
    """Price every listing with the model saved under ``path``; a prediction depends on its own row alone."""
    return RG.predict_exp(PipelineModel.load(path), with_features(rows), "predicted_price").select(
        "listing_id", "price", "predicted_price")


def listing_price_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """A price for every listing, also without a price or with missing features, from a saved forest."""
    path = work_path(spark, "models", "scoring")
    fit_price_model(listings(spark, data_dir), path)
    return score_prices(listings(spark, data_dir), path)


def rental_pressure_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per neighbourhood the share of whole homes, those of hosts with several, and their exact median price."""
    rows = listings(spark, data_dir).select(F.struct("city", "neighbourhood").alias("area"), "host_id",
                                            is_entire_home().alias("home"), F.when(priced(), F.col("price")).alias("price"))
    several = rows.where("home").groupBy("host_id").count().where("count > 1").select("host_id", F.lit(True).alias("several"))
    homes = F.count_if("home")
    areas = rows.join(several, "host_id", "left").groupBy("area").agg(
        F.count(F.lit(1)).alias("listings"), homes.alias("entire_homes"),
        (homes / F.count(F.lit(1))).alias("entire_home_share"),
        F.count_if(F.col("home") & F.col("several")).alias("investor_homes"))
    median = exact_quantiles(rows.where("home").select("area", F.col("price").alias("v")), "area", [0.5])
    return areas.join(median, "area", "left").select(
        "area.*", "listings", "entire_homes", "entire_home_share", "investor_homes", F.col("q")[0].alias("median_price"))


RENTAL_PRESSURE_BY_AREA_SQL = """
WITH rows AS (SELECT *, coalesce(lower(trim(room_type, ' ')) = 'entire home/apt', false) AS home FROM listings),
several AS (SELECT host_id FROM rows WHERE home GROUP BY host_id HAVING count(*) > 1)
SELECT city, neighbourhood, count(*) AS listings, count(*) FILTER (home) AS entire_homes,
       count(*) FILTER (home) / count(*) AS entire_home_share,
       count(*) FILTER (home AND host_id IN (SELECT host_id FROM several)) AS investor_homes,
       quantile_cont(price, 0.5) FILTER (home AND price > 0 AND NOT isnan(price)) AS median_price
FROM rows GROUP BY city, neighbourhood
"""


def listing_price_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each real price beside the exact median price of like homes: same area, bedrooms and whole-home flag."""
    like = F.struct("city", "neighbourhood", is_entire_home().alias("entire_home"), "bedrooms")
    rows = (listings(spark, data_dir).where(priced() & (F.col("price") < float("inf")))
            .select("listing_id", "price", like.alias("like")))
    medians = exact_quantiles(rows.select("like", F.col("price").alias("v")), "like", [0.5])
    peers = rows.groupBy("like").agg(F.count(F.lit(1)).alias("peers")).join(medians, "like")
    return rows.join(peers, "like").select("listing_id", "price", "peers", F.col("q")[0].alias("peer_median"),
                                           (F.col("price") / F.col("q")[0]).alias("price_ratio"))


LISTING_PRICE_VS_PEERS_SQL = """
WITH used AS (SELECT *, coalesce(lower(trim(room_type, ' ')) = 'entire home/apt', false) AS home
              FROM listings WHERE price > 0 AND isfinite(price))
SELECT listing_id, price, count(*) OVER peers AS peers, quantile_cont(price, 0.5) OVER peers AS peer_median,
       price / quantile_cont(price, 0.5) OVER peers AS price_ratio
FROM used WINDOW peers AS (PARTITION BY city, neighbourhood, home, bedrooms)
"""
