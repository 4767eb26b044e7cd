"""Regression on a log target with MLlib: linear baseline, random forest, RMSE and tuning.

Models train on ``log(target)``; predictions are turned back with ``exp`` and
scored in the target's own units.  Training and scoring are MLlib jobs over the
distributed rows; only fitted model parameters live on the driver.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def log_target(df: DataFrame, col: str, out: str) -> DataFrame:
    """Rows with a positive ``col`` and its natural logarithm in ``out``."""
    return df.where(F.col(col).isNotNull() & (F.col(col) > 0)).withColumn(out, F.log(F.col(col)))


def _assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="_features")


def fit_linear(train: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    lr = LinearRegression(featuresCol="_features", labelCol=label, predictionCol="_log_pred")
    return Pipeline(stages=[_assembler(features), lr]).fit(train)


def fit_forest(train: DataFrame, features: Sequence[str], label: str, seed: int = 7,
               num_trees: int = 60, max_depth: int = 8, min_instances: int = 1,
               fill: Sequence[str] = ()) -> PipelineModel:
    """Fit a random forest; null and NaN in the columns ``fill`` count as the training rows' median, also when scoring."""
    rf = RandomForestRegressor(featuresCol="_features", labelCol=label, predictionCol="_log_pred",
                               numTrees=num_trees, maxDepth=max_depth,
                               minInstancesPerNode=min_instances, seed=seed)
    filled = [f"_{c}_filled" if c in fill else c for c in features]
    imputer = [Imputer(strategy="median", inputCols=list(fill), outputCols=[f"_{c}_filled" for c in fill])] if fill else []
    return Pipeline(stages=[*imputer, _assembler(filled), rf]).fit(train)


def predict_exp(model: PipelineModel, df: DataFrame, out: str) -> DataFrame:
    """Apply ``model`` and turn its log-scale prediction back into the target's units."""
    return model.transform(df).withColumn(out, F.exp("_log_pred")).drop("_features", "_log_pred")


def rmse(df: DataFrame, target: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows and root mean squared error of ``pred`` against ``target`` per group."""
    err = (F.col(target) - F.col(pred)) * (F.col(target) - F.col(pred))
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err)).alias("rmse"))


def feature_importance(model: PipelineModel, features: Sequence[str], spark) -> DataFrame:
    """``feature, importance``: each feature's share of the forest's total impurity decrease."""
    forest = model.stages[-1]
    imp = forest.featureImportances.toArray()
    rows = [(f, float(imp[i]) if i < len(imp) else 0.0) for i, f in enumerate(features)]
    return spark.createDataFrame(rows, "feature string, importance double")


def random_search(train: DataFrame, features: Sequence[str], label: str, grid: dict[str, list],
                  n: int, seed: int = 7, folds: int = 3) -> DataFrame:
    """Cross-validate a seeded random sample of ``n`` forest parameter combinations.

    Returns one row per sampled combination with its mean cross-validated RMSE
    (log units) and whether it was the best.
    """
    rf = RandomForestRegressor(featuresCol="_features", labelCol=label, predictionCol="_log_pred",
                               seed=seed)
    builder = ParamGridBuilder()
    for name, values in grid.items():
        builder = builder.addGrid(rf.getParam(name), values)
    full = builder.build()
    sample = random.Random(seed).sample(full, min(n, len(full)))
    evaluator = RegressionEvaluator(labelCol=label, predictionCol="_log_pred", metricName="rmse")
    cv = CrossValidator(estimator=Pipeline(stages=[_assembler(features), rf]),
                        estimatorParamMaps=sample, evaluator=evaluator, numFolds=folds, seed=seed,
                        parallelism=4)
    model = cv.fit(train)
    metrics = model.avgMetrics
    best = min(range(len(metrics)), key=lambda i: metrics[i])
    rows = []
    for i, params in enumerate(sample):
        named = {p.name: v for p, v in params.items()}
        rows.append((i + 1, int(named.get("numTrees", 20)), int(named.get("maxDepth", 5)),
                     int(named.get("minInstancesPerNode", 1)), float(metrics[i]), i == best))
    return train.sparkSession.createDataFrame(
        rows, "trial int, num_trees int, max_depth int, min_instances_per_node int, "
              "cv_rmse_log double, best boolean")
