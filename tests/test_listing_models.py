"""Price models checked by their laws: exact split share, positive predictions, sane scores."""

import math

import pytest
from pyspark.sql import functions as F

from hitparade.plans import listing_models as L
from hitparade.session import work_path
from tests.oracle import assert_same_rows, duck


@pytest.fixture(scope="module")
def forest(spark, sf_dir):
    return L.price_forest_model(spark, sf_dir).toPandas()


def test_split_share_and_forest_range(forest):
    share = (forest.split == "test").mean()
    assert 0.19 <= share <= 0.21
    train = forest[forest.split == "train"]
    assert (forest.predicted_price > 0).all()
    assert forest.predicted_price.min() >= train.price.min() - 1e-9
    assert forest.predicted_price.max() <= train.price.max() + 1e-9


def test_forest_is_reproducible(spark, sf_dir, forest):
    again = L.price_forest_model(spark, sf_dir).toPandas()
    a = forest.sort_values("listing_id").predicted_price.to_numpy()
    b = again.sort_values("listing_id").predicted_price.to_numpy()
    assert (a == b).all()


def test_model_comparison(spark, sf_dir):
    out = {r.model: r for r in L.listing_price_model(spark, sf_dir).collect()}
    assert set(out) == {"linear", "forest", "mean"}
    assert len({r.test_rows for r in out.values()}) == 1
    assert out["forest"].rmse < out["mean"].rmse
    assert out["linear"].rmse < out["mean"].rmse
    imp = L.price_feature_importance(spark, sf_dir).toPandas()
    assert math.isclose(imp.importance.sum(), 1.0) and (imp.importance >= 0).all()


def test_log_price_orders_as_price(spark, odd_dir):
    df = L.log_price(spark, odd_dir).toPandas()
    assert (df.price > 0).all()
    s = df.sort_values("price")
    assert s.log_price.is_monotonic_increasing
    raw = L.listings(spark, odd_dir).where(F.col("price") > 0).count()
    assert len(df) == raw


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_rental_pressure(spark, which, request):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(L.rental_pressure_by_area(spark, data_dir), duck(data_dir, L.RENTAL_PRESSURE_BY_AREA_SQL, ["listings"]))


def test_scoring_with_a_saved_model(spark, odd_dir):
    rows, path = L.listings(spark, odd_dir), work_path(spark, "test_model")
    L.fit_price_model(rows, path)
    found = L.score_prices(rows, path).toPandas()
    good = L.usable(rows).toPandas()
    assert len(found) == rows.count() and found.predicted_price.between(good.price.min(), good.price.max()).all()
    features = L.with_features(rows).toPandas().drop(columns="price").drop_duplicates("listing_id")
    same = found.drop_duplicates("listing_id").merge(features, on="listing_id").groupby(L.FEATURES, dropna=False)
    assert (same.predicted_price.nunique() == 1).all()
    fit = found.merge(good[["listing_id"]].drop_duplicates(), on="listing_id")
    fit = fit[fit.price > 0]
    error = lambda guess: ((guess - fit.price).abs() / fit.price).median()
    assert error(fit.predicted_price) < error(fit.price.median())
    few = L.score_prices(rows.where("listing_id % 7 = 0"), path).toPandas()
    assert set(map(tuple, few[["listing_id", "predicted_price"]].values)) <= set(
        map(tuple, found[["listing_id", "predicted_price"]].values))


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_price_vs_peers(spark, which, request):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(L.listing_price_vs_peers(spark, data_dir), duck(data_dir, L.LISTING_PRICE_VS_PEERS_SQL, ["listings"]))
