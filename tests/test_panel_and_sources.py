"""Panel cleaning on the odd table, CSV round trips and prediction-body parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelcast.operators.panel import clean_panel, quarantine
from panelcast.operators.registry import registry_issues
from panelcast.sources.csv_io import parse_prediction_files, read_csv, write_csv
from panelcast.sources.settings import settings_map
from panelcast.sources.tables import PANEL_SCHEMA, PREDICTION_FILES_SCHEMA, read_panel, read_table
from tests.helpers import registry


def test_clean_panel_matches_pandas_on_odd_rows(spark, odd):
    raw = read_panel(spark, odd)
    got = clean_panel(raw).toPandas()
    pdf = raw.toPandas()
    pdf = pdf[pdf["SKU"].notna() & pdf["Date"].notna()].drop_duplicates()
    sizes = pdf.groupby(["SKU", "Date"]).size()
    sound = sizes[sizes == 1].index
    want = pdf.set_index(["SKU", "Date"]).loc[sound].reset_index()
    assert len(got) == len(want)
    assert not got.duplicated(["SKU", "Date"]).any()
    key = lambda df: set(zip(df["SKU"], df["Date"]))
    assert key(got) == key(want)


def test_quarantine_counts(spark, odd):
    bad = quarantine(read_table(spark, odd, "demand_panel")).collect()
    assert all(r["reason"] in ("conflict", "null_key") for r in bad)
    assert all(r["n_distinct"] > 1 for r in bad if r["reason"] == "conflict")
    assert all(r["n_rows"] >= r["n_distinct"] for r in bad)


def test_csv_round_trip_keeps_text_and_nulls(spark, tmp_path):
    # Made-up rows: a key with leading zeros and spaces, and null values.
    rows = [(" 007_1 ", "007", 1, None, dt.date(2020, 1, 1), None, 2.5, 0, None, 1, 0, 0, 0, 0, 0, 0, 0, 0),
            ("A_2", "A", 2, "", dt.date(2020, 1, 2), 3.0, None, None, 1.25, 0, 1, 0, 0, 0, 0, 0, 0, 1)]
    df = spark.createDataFrame(rows, PANEL_SCHEMA)
    path = str(tmp_path / "rows")
    write_csv(df, path)
    back = read_csv(spark, path, PANEL_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_prediction_bodies(spark):
    # Made-up response bodies: BOM, CRLF, blank lines, quotes, both column orders, NaN, empty, a bad line.
    bodies = [
        (1, "dep-a", dt.datetime(2020, 1, 1), '﻿SKU,Date,Qty_PREDICTION\r\n"0012345_7",2018-10-01,1.5\r\n\r\nB_1,2018-10-01,NaN\r\nE_5,2018-10-01,\r\n'),
        (2, None, dt.datetime(2020, 1, 1), 'Date,Qty_PREDICTION,SKU\n2018-10-02,,C_3\n2018-10-02,2.0\nnot-a-date,1.0,D_1\n'),
    ]
    files = spark.createDataFrame(bodies, PREDICTION_FILES_SCHEMA)
    rows, bad = parse_prediction_files(files)
    got = sorted((r["file_id"], r["SKU"], r["Date"].isoformat(), r["Qty_PREDICTION"]) for r in rows.collect())
    assert got == [(1, "0012345_7", "2018-10-01", 1.5), (1, "B_1", "2018-10-01", None),
                   (1, "E_5", "2018-10-01", None), (2, "C_3", "2018-10-02", None)]
    assert sorted(r["file_id"] for r in bad.collect()) == [2, 2]


def test_prediction_files_parse_without_loss(spark, sf_tiny):
    rows, bad = parse_prediction_files(read_table(spark, sf_tiny, "prediction_files"))
    assert rows.count() > 0
    assert rows.filter(F.col("SKU").isNull() | F.col("Date").isNull()).count() == 0


def test_settings_last_value_wins(spark, sf_tiny):
    values = settings_map(read_table(spark, sf_tiny, "run_settings")).first()["settings"]
    assert values["horizon"] == "7" and values["Horizon"] == "14"


def test_registry_issues(spark):
    reg = registry(spark, [("0", 1.0, ["lag_7"], [1.0], [0.0]), ("0", 1.0, ["lag_7"], [1.0], [0.0]),
                           ("x1", 1.0, ["lag_7"], [1.0], [0.0]), ("2", 1.0, ["nope", "lag_3"], [1.0], [0.0])])
    found = sorted((r["cluster_id"], r["reason"]) for r in registry_issues(reg).collect())
    assert found == [("0", "duplicate_segment"), ("0", "duplicate_segment"), ("2", "bad_feature"),
                     ("2", "misaligned"), ("x1", "bad_segment")]


def test_approximate_sketches_meet_their_bounds(spark, sf_small):
    from panelcast.plans import panel_jobs
    from panelcast.plans.common import FIRST_DATE, panel

    exact = {r["cluster_id"]: r["n"] for r in read_table(spark, sf_small, "demand_panel")
             .filter(F.col("cluster_id").isNotNull()).groupBy("cluster_id")
             .agg(F.count_distinct("SKU").alias("n")).collect()}
    approx = {r["cluster_id"]: r["n_series"] for r in panel_jobs.approx_series_per_segment(spark, sf_small).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    hist = panel(spark, sf_small).filter((F.col("Date") < F.lit(FIRST_DATE)) & F.col("Qty").isNotNull()
                                         & F.col("cluster_id").isNotNull()).select("cluster_id", "Qty").toPandas()
    for r in panel_jobs.approx_demand_quantiles(spark, sf_small).collect():
        values = hist.loc[hist["cluster_id"] == r["cluster_id"], "Qty"].sort_values().to_numpy()
        n = len(values)
        for q, name in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            lo, hi = (values < r[name]).sum(), (values <= r[name]).sum()
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["cluster_id"], name)
