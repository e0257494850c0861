"""Training against NumPy, planted-signal recovery, folds, sales and streaming."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from panelcast.operators import sales
from panelcast.operators import training as tr
from panelcast.sources.tables import MODELLING_SCHEMA, POS_SCHEMA, read_table
from panelcast.spec import DEFAULT_FEATURES

CUTOFF = dt.date(2021, 1, 1)


def planted_rows(spark, n_days=200, seed=0):
    """Made-up training rows with Qty = 5 + 0.5 * lag_7 + 3 * OnAd + noise, two segments."""
    rng = np.random.default_rng(seed)
    rows = []
    start = dt.date(2020, 1, 1)
    for seg in (0, 1):
        qty = [float(v) for v in rng.integers(0, 10, 7)]
        for i in range(n_days):
            on_ad = int(rng.random() < 0.3)
            q = float(5 + 0.5 * qty[-7] + 3 * on_ad + rng.normal(0, 0.5))
            qty.append(q)
            feats = [qty[-1 - 7] if len(qty) > 7 else None] * len(DEFAULT_FEATURES.names)
            feats[1] = qty[-8]
            rows.append((f"S{seg}", 2.0, "item", q, on_ad, 0, 0, 0, 0, 0, 0, 0, 0, 1, "cat",
                         start + dt.timedelta(days=i), seg, *[float(f) for f in feats]))
    return spark.createDataFrame(rows, MODELLING_SCHEMA)


def test_ridge_matches_numpy(spark):
    rows = tr.training_rows(planted_rows(spark), CUTOFF)
    fitted = tr.Fitted(tr.assign_folds(rows))
    got = {r[tr.GROUP]: (r["intercept"], r["_w"]) for r in
           fitted.ridge.filter(F.col(tr.FOLD) == -1).collect()}
    pdf = rows.toPandas()
    for seg, part in pdf.groupby("cluster_id"):
        x = part[tr.NUMERIC_FEATURES].astype(float)
        x = x.fillna(x.mean()).fillna(0.0).to_numpy()
        y = part["Qty"].to_numpy()
        xm, ym = x.mean(axis=0), y.mean()
        xc = x - xm
        w = np.linalg.solve(xc.T @ xc + np.eye(x.shape[1]), xc.T @ (y - ym))
        b0 = ym - xm @ w
        assert abs(got[seg][0] - b0) < 1e-6
        assert np.allclose(got[seg][1], w, atol=1e-6)


def test_planted_signal_is_recovered(spark):
    fitted = tr.Fitted(tr.assign_folds(tr.training_rows(planted_rows(spark), CUTOFF)))
    rec = {r[tr.GROUP]: r["candidate"] for r in tr.recommend(fitted.leaderboard()).collect()}
    assert rec == {0: "ridge", 1: "ridge"}
    onad = tr.NUMERIC_FEATURES.index("OnAd")
    for r in fitted.ridge.filter(F.col(tr.FOLD) == -1).collect():
        assert 2.5 < r["_w"][onad] < 3.5


def test_train_dates_precede_validate_dates(spark, sf_small):
    folded = tr.assign_folds(tr.training_rows(read_table(spark, sf_small, "modelling_rows"), dt.date(2018, 10, 1)))
    bounds = folded.groupBy(tr.GROUP, tr.FOLD).agg(
        F.max(F.when(F.col(tr.ROLE) == "train", F.col("Date"))).alias("last_train"),
        F.min(F.when(F.col(tr.ROLE) == "validate", F.col("Date"))).alias("first_valid")).collect()
    assert all(r["first_valid"] is None or r["last_train"] < r["first_valid"] for r in bounds)


def made_up_lines(spark):
    """Made-up point-of-sale lines: a replayed line, a late line and a return."""
    t = dt.datetime
    rows = [(1, 10, "A", 1, t(2018, 10, 1, 9), t(2018, 10, 1, 9, 5), 2.0, 1.5),
            (1, 10, "A", 1, t(2018, 10, 1, 9), t(2018, 10, 1, 9, 5), 2.0, 1.5),
            (2, 11, "A", 1, t(2018, 10, 1, 12), t(2018, 10, 4, 1), 5.0, None),
            (3, 12, "A", 1, t(2018, 10, 2, 8), t(2018, 10, 2, 9), -1.0, 1.5),
            (4, 13, "B", 2, t(2018, 10, 1, 23), t(2018, 10, 3, 23), 1.0, None)]
    return spark.createDataFrame(rows, POS_SCHEMA)


def test_daily_sales_count_replays_once(spark):
    got = {(r["SKU"], r["Date"].isoformat()): (r["qty"], r["n_lines"], r["revenue"])
           for r in sales.daily_sales(made_up_lines(spark)).collect()}
    assert got == {("A", "2018-10-01"): (7.0, 2, 3.0), ("A", "2018-10-02"): (-1.0, 1, -1.5),
                   ("B", "2018-10-01"): (1.0, 1, None)}


def test_trained_models_beat_the_segment_mean(spark, sf_small):
    from panelcast.plans import training_jobs

    mean = {(r["cluster_id"], r["fold"]): r["rmse"]
            for r in training_jobs.segment_mean_baseline(spark, sf_small).collect() if r["fold"] >= 0}
    poisson = training_jobs.poisson_glm_per_segment(spark, sf_small).collect()
    assert poisson and all(r["rmse"] < mean[(r["cluster_id"], r["fold"])] for r in poisson)
    trees = training_jobs.gbt_per_segment(spark, sf_small).collect()
    assert {(r["cluster_id"], r["fold"]) for r in trees} == set(mean)
    assert all(r["rmse"] < mean[(r["cluster_id"], r["fold"])] for r in trees)
    mean_score = {}
    for (seg, _), rmse in mean.items():
        mean_score.setdefault(seg, []).append(rmse)
    published = training_jobs.train_segment_models(spark, sf_small).collect()
    assert {r["cluster_id"] for r in published} == set(mean_score)
    for r in published:
        assert r["validation_rmse"] < sum(mean_score[r["cluster_id"]]) / 2
        assert r["id"] and r["deployment_id"] and r["url"]


def test_saved_models_load_from_their_url(spark, sf_small):
    from panelcast.operators.registry import load_saved_model
    from panelcast.plans import training_jobs

    published = training_jobs.model_registry_publish(spark, sf_small).collect()
    assert published
    for row in published:
        saved = load_saved_model(spark, row["url"]).collect()
        assert len(saved) == 1
        assert saved[0]["intercept"] == row["intercept"] and list(saved[0]["weights"]) == list(row["weights"])
        assert list(saved[0]["features"]) == list(row["features"])
    again = {r["cluster_id"]: r["deployment_id"] for r in training_jobs.model_registry_publish(spark, sf_small).collect()}
    assert again == {r["cluster_id"]: r["deployment_id"] for r in published}


def test_global_model_is_saved(spark, sf_small):
    from panelcast.operators.registry import load_saved_model
    from panelcast.plans import training_jobs

    (row,) = training_jobs.train_global_model(spark, sf_small).collect()
    (model,) = load_saved_model(spark, row["url"]).collect()
    assert row["cluster_id"] is None and model["id"] == row["id"] and row["model_type"] == "ridge_all"
    assert len(model["features"]) == len(model["weights"]) == len(model["impute"])


def test_upsert_replaces_trained_segments_only(spark, sf_small):
    from panelcast.operators.registry import segment_as_int
    from panelcast.plans import training_jobs
    from panelcast.sources.tables import read_registry

    before = {r["deployment_id"]: r["seg"] for r in read_registry(spark, sf_small).select(
        "deployment_id", segment_as_int("cluster_id").alias("seg")).collect()}
    trained = {r["cluster_id"] for r in training_jobs.recommended_model(spark, sf_small).collect()}
    after = training_jobs.registry_upsert(spark, sf_small).collect()
    kept = {r["deployment_id"] for r in after if r["deployment_id"] in before}
    assert kept == {d for d, segment in before.items() if segment not in trained}
    assert sorted(r["cluster_id"] for r in after if r["deployment_id"] not in before) == sorted(trained)
