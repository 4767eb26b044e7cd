"""Classification and clustering jobs checked against plain NumPy versions and their laws."""

import hashlib
import math

import numpy as np
import pandas as pd
import pytest

from hitparade.operators import features as FE
from hitparade.plans import track_models as M
from hitparade.plans import track_profile as T


@pytest.fixture(scope="module")
def prepared(spark, odd_dir):
    return T.training_table(spark, odd_dir).toPandas()


def expected_split(pdf):
    n = len(pdf)
    t = math.ceil(0.2 * n)
    counts = sorted(pdf.dance_code.value_counts().items())
    quotas = FE.class_quotas(counts, t)
    pdf = pdf.assign(h=[hashlib.md5(f"124:{r}".encode()).hexdigest() for r in pdf.row_id])
    test = set()
    for code, grp in pdf.groupby("dance_code"):
        grp = grp.sort_values(["h", "row_id"])
        test |= set(grp.row_id.iloc[:quotas[code]])
    return {int(r): ("test" if r in test else "train") for r in pdf.row_id}, t


def test_class_quotas_largest_remainder():
    assert FE.class_quotas([(1, 5), (2, 3), (3, 2)], 3) == {1: 1, 2: 1, 3: 1}
    assert FE.class_quotas([(1, 5), (2, 5)], 1) == {1: 1, 2: 0}
    assert FE.class_quotas([(1, 1), (2, 1), (3, 1)], 1) == {1: 1, 2: 0, 3: 0}


def test_split_is_exact(spark, odd_dir, prepared):
    got = {r.row_id: r.split for r in M.stratified_split(spark, odd_dir).collect()}
    exp, t = expected_split(prepared)
    assert got == exp
    assert sum(1 for v in got.values() if v == "test") == t


@pytest.fixture(scope="module")
def scaled(spark, odd_dir):
    return M.min_max_scale(spark, odd_dir).toPandas()


def test_min_max_on_train_only(scaled, prepared):
    df = scaled.merge(prepared, on="row_id")
    train = df[df.split == "train"]
    for c in M.MODEL_FEATURES:
        lo, hi = train[c].min(), train[c].max()
        rng = (hi - lo) or 1.0
        assert np.allclose(df[f"{c}_s"], (df[c] - lo) / rng, rtol=0, atol=1e-12)


def brute_predict(scaled, cols, k):
    train = scaled[scaled.split == "train"].sort_values("row_id")
    t = train[cols].to_numpy(float)
    tid = train.row_id.to_numpy()
    lab = train.dance_code.to_numpy()
    out = {}
    for _, r in scaled.iterrows():
        d = (r[cols[0]] - t[:, 0]) ** 2
        for j in range(1, len(cols)):
            d = d + (r[cols[j]] - t[:, j]) ** 2
        order = np.lexsort((tid, d))[:k]
        votes = pd.Series(lab[order]).value_counts()
        best = votes[votes == votes.max()].index.min()
        out[int(r.row_id)] = int(best)
    return out


def test_knn_classify_matches_brute_force(spark, odd_dir, scaled):
    got = {r.row_id: r.predicted for r in M.classify(spark.createDataFrame(scaled), M.SCALED).collect()}
    sample = scaled.sample(n=600, random_state=3)
    exp = brute_predict(pd.concat([scaled[scaled.split == "train"], sample]).drop_duplicates("row_id"),
                        M.SCALED, 2)
    for rid in sample.row_id:
        assert got[int(rid)] == exp[int(rid)], rid


def test_error_curve_and_metrics(spark, sf_dir):
    curve = {r.k: r.error_rate for r in M.knn_error_curve(spark, sf_dir).collect()}
    assert sorted(curve) == list(range(1, 40))
    assert all(0 <= v <= 1 for v in curve.values())
    conf = M.confusion_matrix(spark, sf_dir).toPandas()
    assert len(conf) == 18
    err = {r.split: r for r in M.error_rate(spark, sf_dir).collect()}
    rep = M.classification_report(spark, sf_dir).toPandas()
    for split in ("train", "test"):
        c = conf[conf.split == split]
        correct = c[c.actual == c.predicted].n.sum()
        acc = rep[(rep.split == split) & (rep.label == "accuracy")].iloc[0]
        assert acc.support == c.n.sum() == err[split].rows
        assert math.isclose(acc.f1_score, correct / c.n.sum())
        assert math.isclose(err[split].error_rate, 1 - correct / c.n.sum())


def test_classifier_variants(spark, sf_dir):
    out = M.track_dance_classifier(spark, sf_dir).toPandas()
    assert sorted(set(out.variant)) == ["minmax2", "minmax4", "pca2", "pca3"]
    assert len(out) == 8
    for col in ("accuracy", "macro_f1", "weighted_f1"):
        assert out[col].between(0, 1).all()
    for _, g in out.groupby("variant"):
        tr = g[g.split == "train"].iloc[0]
        te = g[g.split == "test"].iloc[0]
        assert math.isclose(tr.gap, tr.accuracy - te.accuracy) and tr.gap == te.gap


def test_pca_and_clusters(spark, sf_dir):
    z = M.standard_scale(spark, sf_dir).toPandas()
    for c in M.STANDARD:
        assert abs(z[c].mean()) < 1e-9
    pcs = M.pca_project(spark, sf_dir).toPandas()
    assert abs(pcs.pc1.mean()) < 1e-9 and abs(np.corrcoef(pcs.pc1, pcs.pc2)[0, 1]) < 1e-6
    assert pcs.pc1.var() >= pcs.pc2.var()
    ev = M.explained_variance(spark, sf_dir).toPandas().sort_values("component")
    assert math.isclose(ev.cumulative.iloc[-1], 1.0) and (ev.ratio.diff().dropna() <= 1e-12).all()
    cl = M.kmeans_cluster(spark, sf_dir).toPandas().merge(pcs, on="row_id")
    summary = M.cluster_summary(spark, sf_dir).toPandas()
    for k in (3, 4):
        part = cl[cl.k == k]
        cents = part.groupby("cluster")[["pc1", "pc2"]].mean().sort_index()
        assert list(cents.index) == list(range(k))
        assert list(cents.pc1) == sorted(cents.pc1)
        d = ((part[["pc1", "pc2"]].to_numpy()[:, None, :] - cents.to_numpy()[None, :, :]) ** 2).sum(2)
        own = d[np.arange(len(part)), part.cluster.to_numpy()]
        assert (own <= d.min(1) + 1e-9).all()
        s = summary[summary.k == k]
        assert s["size"].sum() == len(pcs)
        assert math.isclose(s.total_inertia.iloc[0], s.inertia.sum())


def test_error_by_k_keeps_classes_out_of_the_driver(spark):
    """Of the joins only the one with the list of k may broadcast."""
    rows = pd.DataFrame({"row_id": range(60), "dance_code": [1, 2, 3] * 20} | {c: [i % 7 / 7 for i in range(60)] for c in M.SCALED})
    curve = M.error_by_k(spark.createDataFrame(rows))
    assert curve._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange") == 1
    assert {r.k for r in curve.collect()} == set(range(1, 40))
