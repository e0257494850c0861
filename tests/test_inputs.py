"""Models on all inputs: category means inside folds, ablation against NumPy, and short segments."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.operators import training as tr
from panelcast.operators.inputs import DAY_ZERO, INPUT_GROUPS, InputModels, learn_category_means
from panelcast.plans import training_jobs
from panelcast.sources.tables import MODELLING_SCHEMA
from panelcast.spec import CATEGORIES, DEFAULT_FEATURES, FLAG_COLUMNS

START = dt.date(2018, 5, 1)


def made_up_rows(days: dict[int, int], seed: int = 4) -> list[tuple]:
    """Made-up sales of six items in each segment; demand depends on the item, an ad and a trend."""
    draw = np.random.default_rng(seed)
    rows = []
    for segment, n_days in days.items():
        for item in range(6):
            for day in range(n_days):
                ad = int(draw.random() < 0.3)
                features = [float(v) if draw.random() > 0.1 else None for v in draw.normal(5, 1, len(DEFAULT_FEATURES.names))]
                qty = 3.0 * item + 2 * ad + 0.05 * day + draw.normal(0, 0.3)
                rows.append((f"{item}_1", float(item % 3), f"{item:03d}", float(qty), ad, *[0] * (len(FLAG_COLUMNS) - 1),
                             item % 2, "AB"[item // 3], START + dt.timedelta(days=day), segment, *features))
    return rows


def by_numpy(part: pd.DataFrame, left_out: list[str]) -> float:
    """Mean fold error of a ridge model, all inputs built by pandas."""
    errors = []
    last = part["Date"].max()
    for fold in (0, 1):
        low, high = (last - pd.Timedelta(days=28 * (fold + k)) for k in (1, 0))
        train, valid = part[part["Date"] <= low].copy(), part[(part["Date"] > low) & (part["Date"] <= high)].copy()
        if train.empty or valid.empty:
            continue
        overall = train["Qty"].mean()
        for frame in (train, valid):
            frame["Date_days"] = (frame["Date"] - pd.Timestamp(DAY_ZERO)).dt.days
        for c in CATEGORIES:
            means = train.groupby(c)["Qty"].mean()
            train[f"{c}_mean"], valid[f"{c}_mean"] = train[c].map(means), valid[c].map(means).fillna(overall)
        names = [c for c in [*tr.NUMERIC_FEATURES, "Date_days", *[f"{c}_mean" for c in CATEGORIES]] if c not in left_out]
        x, y = train[names].astype(float), train["Qty"] - overall
        x = x - x.mean()
        x = x.fillna(0.0)
        beta = np.linalg.solve(x.T @ x + np.eye(len(names)), x.T @ y)
        shifted = (valid[names].astype(float) - train[names].astype(float).mean()).fillna(0.0)
        errors.append(float(np.sqrt(((overall + shifted @ beta - valid["Qty"]) ** 2).mean())))
    return float(np.mean(errors))


def test_ablation_equals_separate_fits(spark):
    rows = made_up_rows({0: 120, 1: 70})
    frame = spark.createDataFrame(rows + rows[:50], MODELLING_SCHEMA)  # repeated rows change nothing
    folded = tr.assign_folds(tr.training_rows(frame, dt.date(2019, 1, 1))).filter(F.col(tr.FOLD) >= 0)
    left_out = {"none": [], **INPUT_GROUPS}
    errors = InputModels(folded, left_out).errors().groupBy(tr.GROUP, "left_out").agg(F.avg("rmse").alias("rmse"))
    found = {(r[tr.GROUP], r.left_out): r.rmse for r in errors.collect()}
    pdf = pd.DataFrame(rows, columns=MODELLING_SCHEMA.names).assign(Date=lambda d: pd.to_datetime(d["Date"]))
    expected = {(s, name): by_numpy(part, dropped) for s, part in pdf.groupby("cluster_id") for name, dropped in left_out.items()}
    assert found == pytest.approx(expected, rel=1e-6)
    assert found[0, "product"] > found[0, "none"]


def test_validation_rows_never_reach_category_means(spark):
    rows = made_up_rows({0: 100})
    last = max(r[15] for r in rows)
    changed = [tuple(1e6 if k == 3 and r[15] > last - dt.timedelta(days=28) else v for k, v in enumerate(r)) for r in rows]

    def means(of):
        folded = tr.assign_folds(tr.training_rows(spark.createDataFrame(of, MODELLING_SCHEMA), dt.date(2019, 1, 1)))
        return {(r.column, r.value): round(r["mean"], 9) for r in learn_category_means(folded).filter("fold = 0").collect()}

    assert means(rows) == means(changed) != {}


def test_short_segments_get_a_model_and_inputs_are_used(spark, tmp_path):
    folder = str(tmp_path / "tables")
    spark.createDataFrame(made_up_rows({0: 120, 5: 20}), MODELLING_SCHEMA).write.parquet(f"{folder}/modelling_rows.parquet")
    spark.createDataFrame([], "key string, value string, seq long, set_at timestamp").write.parquet(
        f"{folder}/run_settings.parquet")
    found = {r.cluster_id: r for r in training_jobs.train_segment_models(spark, folder).collect()}
    assert {s: r.model_type for s, r in found.items()} == {0: "ridge_all", 5: "mean"}
    assert found[0].validation_rmse < 1 and found[5].validation_rmse is None
    assert training_jobs.train_global_model(spark, folder).count() == 1
