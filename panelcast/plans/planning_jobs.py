"""Jobs that choose between models or plans by running the forecast for each of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators import forecast as fc
from panelcast.operators import training as tr
from panelcast.operators.registry import usable_registry
from panelcast.plans.common import FIRST_DATE, LONG_HORIZON, forecast_panel, modelling_rows, output_folder, registry
from panelcast.plans.forecast_jobs import backtest_rows
from panelcast.plans.training_jobs import merge_registry
from panelcast.session import reliable_checkpoint, table_folder
from panelcast.sources.formats import publish_version
from panelcast.spec import DEFAULT_FEATURES, PanelSpec

FIRST_BACKTEST = FIRST_DATE - dt.timedelta(days=LONG_HORIZON)
LAST_DATE = FIRST_DATE + dt.timedelta(days=LONG_HORIZON - 1)
# In a trial, a model forecasts a segment that need not be its own; cluster_id stays the row's segment.
TRIAL = PanelSpec(segment="trial")
WEEKS = 4


def trial_errors(history: DataFrame, models: DataFrame, first: dt.date, horizon: int) -> DataFrame:
    """``models`` with the rows scored (``n_rows``) and ``mae`` of each in a recursive backtest.

    ``models`` are usable registry rows with ``runs_on``, the segment that each
    is tried on; a segment may be tried by any number of models. All trials run
    in one job. Models without a row to score are left out.
    """
    order = Window.orderBy("runs_on", "cluster_id", "deployment_id")  # one row per model and segment
    numbered = reliable_checkpoint(models.withColumn("trial", F.row_number().over(order)))
    rows = history.filter(F.col("cluster_id").isNotNull())
    # Only the rows that features reach back to are repeated for every trial.
    recent = fc.trim_history(rows, first, DEFAULT_FEATURES.lookback, fc.SPEC)
    tried = recent.join(numbered.select("trial", F.col("runs_on").alias("cluster_id")), "cluster_id")
    as_registry = numbered.withColumn("cluster_id", F.col("trial").cast("string")).drop("trial", "runs_on")
    scored = backtest_rows(tried, as_registry, first, horizon, TRIAL)
    errors = scored.groupBy(F.col("cluster_id").alias("trial")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.abs(F.col("Qty_predicted") - F.col("Qty"))).alias("mae"))
    return numbered.join(errors, "trial").drop("trial")


def forecast_unmodelled_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast segments without a registered model, each by the registered model that errs least on its last four weeks."""
    models = usable_registry(registry(spark, data_dir))
    rows = forecast_panel(spark, data_dir, FIRST_BACKTEST, LAST_DATE)
    own = models.select("cluster_id")
    rows = rows.filter(F.col("cluster_id").isNotNull()).join(own, "cluster_id", "left_anti")
    # Every model is tried on every such segment; both tables have one row per segment.
    candidates = rows.select(F.col("cluster_id").alias("runs_on")).distinct().crossJoin(models)
    tried = trial_errors(rows.filter(F.col("Date") < F.lit(FIRST_DATE)), candidates, FIRST_BACKTEST, LONG_HORIZON)
    best = Window.partitionBy("runs_on").orderBy(F.round("mae", 6), "cluster_id")
    chosen = reliable_checkpoint(tried.withColumn("place", F.row_number().over(best)).filter("place = 1")
                                 .withColumn("cluster_id", F.col("runs_on").cast("string")))
    out = fc.recursive_forecast(rows, chosen.drop("place", "runs_on", "n_rows", "mae"), FIRST_DATE, LONG_HORIZON)
    errors = chosen.select(F.col("runs_on").alias("cluster_id"), F.col("mae").alias("backtest_mae"))
    return out.join(errors, "cluster_id").select(
        "SKU", "Date", "cluster_id", "deployment_id", "backtest_mae", "Qty_predicted")


def promotion_week_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total 28-day forecast of every series as planned (``ad_week`` 0) and with an ad in week 1, 2, 3 or 4.

    Each scenario is a series of its own, so an ad also moves the days after it.
    """
    rows = forecast_panel(spark, data_dir, FIRST_DATE, LAST_DATE).filter(F.col("cluster_id").isNotNull())
    recent = fc.trim_history(rows, FIRST_DATE, DEFAULT_FEATURES.lookback, fc.SPEC)
    week = F.floor(F.datediff("Date", F.lit(FIRST_DATE)) / 7) + 1  # history lies in week 0 or before
    scenarios = recent.withColumn("ad_week", F.explode(F.sequence(F.lit(0), F.lit(WEEKS)))).withColumn(
        "OnAd", F.when((F.col("ad_week") > 0) & (week == F.col("ad_week")), F.lit(1)).otherwise(F.col("OnAd")))
    # The forecast passes one column through as actuals: here whether the day has an ad.
    spec = PanelSpec(key="scenario", actuals="OnAd")
    out = fc.recursive_forecast(scenarios.withColumn("scenario", F.struct("SKU", "ad_week")), registry(spark, data_dir),
                                FIRST_DATE, LONG_HORIZON, spec=spec)
    return out.groupBy("cluster_id", "SKU.SKU", "SKU.ad_week").agg(
        F.count_if(F.col("Qty_actuals") == 1).alias("n_ad_days"), F.sum("Qty_predicted").alias("Qty_predicted"))


def promote_retrained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain every segment on the rows before the last four weeks, and register the new models that err less there.

    Old and new models forecast the same weeks recursively. The registry gets a
    new version in which promoted segments have their new model.
    """
    current = registry(spark, data_dir)
    folded = tr.assign_folds(reliable_checkpoint(tr.training_rows(modelling_rows(spark, data_dir), FIRST_BACKTEST)), 0)
    fitted = tr.Fitted(folded)
    ridge = fitted.stats.select(tr.GROUP, F.lit("ridge").alias("candidate"), F.lit(None).cast("double").alias("score"))
    folder = output_folder(spark, "promote_retrained_models")
    new = reliable_checkpoint(tr.registry_rows(tr.refit_rows(fitted, ridge), f"{folder}/models"))
    both = usable_registry(current).withColumn("is_new", F.lit(False)).unionByName(
        usable_registry(new).withColumn("is_new", F.lit(True)))
    history = forecast_panel(spark, data_dir, FIRST_BACKTEST, FIRST_DATE - dt.timedelta(days=1))
    tried = trial_errors(history, both.withColumn("runs_on", F.col("cluster_id")), FIRST_BACKTEST, LONG_HORIZON)
    old_or_new = {name: F.max(F.when(F.col("is_new") == is_new, F.col(column))) for name, is_new, column in (
        ("old_deployment_id", False, "deployment_id"), ("old_mae", False, "mae"), ("new_mae", True, "mae"))}
    better = F.col("new_mae").isNotNull() & (F.col("old_mae").isNull() | (F.col("new_mae") < F.col("old_mae")))
    report = reliable_checkpoint(tried.groupBy("cluster_id").agg(
        F.max("n_rows").alias("n_rows"), *[c.alias(name) for name, c in old_or_new.items()]).withColumn("promoted", better))
    promoted = new.join(report.filter("promoted").select(F.col("cluster_id").cast("string").alias("cluster_id")),
                        "cluster_id", "left_semi")
    promoted.write.partitionBy("deployment_id").parquet(f"{folder}/models")
    publish_version(merge_registry(current, promoted), table_folder(spark, "promoted_models"))
    return report
