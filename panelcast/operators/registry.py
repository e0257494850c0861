"""The model registry: one linear model per segment, and how rows find theirs.

The registry stores the segment as text. A row whose text is not an integer is
kept in the table (for history) but routes no rows; two rows for one integer
segment would duplicate forecasts, so jobs refuse such a registry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.spec import DEFAULT_FEATURES, ENCODED_COLUMNS, PANEL_COLUMNS, ROW_INPUTS, FeatureSpec


class RegistryError(ValueError):
    """The registry cannot be used for scoring."""


def segment_as_int(column: str | Column) -> Column:
    """Segment text read as an integer; text that is not exactly an integer gives null."""
    col = F.col(column) if isinstance(column, str) else column
    return F.when(col.rlike(r"^-?[0-9]+$"), col.try_cast("int"))


def model_columns(features: FeatureSpec = DEFAULT_FEATURES) -> list[str]:
    """Numeric columns a linear model may use, in densified order."""
    return features.names + list(ROW_INPUTS)


def registry_issues(registry: DataFrame, features: FeatureSpec = DEFAULT_FEATURES) -> DataFrame:
    """Registry rows that break a rule, one row per (row, rule).

    Rules: ``bad_segment`` (text not an integer), ``duplicate_segment``
    (another row has the same integer), ``misaligned`` (features, weights and
    impute are null or of different lengths), ``bad_feature`` (a name that is
    neither a feature nor a panel column).
    """
    allowed = F.array(*[F.lit(n) for n in features.names + list(PANEL_COLUMNS + ENCODED_COLUMNS)])
    seg = segment_as_int("cluster_id")
    counted = registry.select("id", "cluster_id", seg.alias("_seg"), "features", "weights", "impute").withColumn(
        "_dups", F.count(F.lit(1)).over(Window.partitionBy("_seg")))
    misaligned = (
        F.col("features").isNull() | F.col("weights").isNull() | F.col("impute").isNull()
        | (F.size("features") != F.size("weights")) | (F.size("features") != F.size("impute"))
    )
    bad_feature = F.exists(F.coalesce(F.col("features"), F.array().cast("array<string>")),
                           lambda f: f.isNull() | ~F.array_contains(allowed, f))
    reasons = F.array(
        F.when(F.col("_seg").isNull(), F.lit("bad_segment")),
        F.when(F.col("_seg").isNotNull() & (F.col("_dups") > 1), F.lit("duplicate_segment")),
        F.when(misaligned, F.lit("misaligned")),
        F.when(bad_feature, F.lit("bad_feature")),
    )
    return (
        counted.select("id", "cluster_id", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
    )


def usable_registry(registry: DataFrame, features: FeatureSpec = DEFAULT_FEATURES) -> DataFrame:
    """Registry rows that route rows, with ``cluster_id`` as an integer.

    Rows whose segment text is not an integer are skipped. Any other broken
    rule on a routable row fails the job, since scoring with it would give
    duplicate or wrong forecasts. So does a feature that is a panel column but
    no numeric input (see :func:`model_columns`).
    """
    known = F.array(*[F.lit(n) for n in model_columns(features)])
    unusable = registry.filter(segment_as_int("cluster_id").isNotNull() & (
        F.size(F.array_except("features", known)) > 0)).select("id", F.lit("unusable_feature").alias("reason"))
    problems = (
        registry_issues(registry, features).filter(F.col("reason") != "bad_segment")
        .select("id", "reason").unionByName(unusable).limit(5).collect()
    )
    if problems:
        found = ", ".join(f"{r['id']}: {r['reason']}" for r in problems)
        raise RegistryError(f"registry rows cannot be used for scoring: {found}")
    return registry.withColumn("cluster_id", segment_as_int("cluster_id")).filter(F.col("cluster_id").isNotNull())


def used_features(registry: DataFrame) -> set[str]:
    """Names any registered model uses (bounded by the candidate column list)."""
    return {r[0] for r in registry.select(F.explode("features")).distinct().collect() if r[0] is not None}


def first_deployment(registry: DataFrame) -> DataFrame:
    """The registry row with the smallest integer segment; a tie fails the job."""
    usable = registry.withColumn("cluster_id", segment_as_int("cluster_id")).filter(F.col("cluster_id").isNotNull())
    smallest = usable.agg(F.min("cluster_id").alias("cluster_id"))
    first = usable.join(smallest, "cluster_id", "left_semi")
    if first.limit(2).count() > 1:
        raise RegistryError("two registry rows share the smallest segment")
    return first.select("id", "project_id", "deployment_id", "url", "cluster_id")


def first_segment(registry: DataFrame) -> int | None:
    """Smallest integer segment in the registry (one scalar to the driver)."""
    return first_deployment(registry).first()["cluster_id"] if registry.limit(1).count() else None


def model_lookup(panel: DataFrame, registry: DataFrame) -> DataFrame:
    """Per distinct panel segment: its model's ids, kind, coefficients and feature mode."""
    segments = panel.select("cluster_id").filter(F.col("cluster_id").isNotNull()).distinct()
    models = usable_registry(registry).select(
        "cluster_id", "deployment_id", "model_type", "intercept", "features", "weights",
        F.col("feature_spec")["mode"].alias("mode"))
    return segments.join(models, "cluster_id", "left")


def route_models(panel: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach each panel row's model ids; rows of segments without a model drop out."""
    models = usable_registry(registry).select("cluster_id", "id", "deployment_id")
    return panel.filter(F.col("cluster_id").isNotNull()).join(models, "cluster_id", "inner")


def run_labels(registry: DataFrame) -> DataFrame:
    """Split each run label ``<name> cluster: <id> Time: <yy-MM-dd HH:mm:ss>`` into parts; its time is in UTC."""
    label = F.col("project_name")
    segment_text = F.split_part(label, F.lit(" "), F.lit(3))
    segment_text = F.when(label.isNotNull(), F.nullif(segment_text, F.lit("")))
    time_text = F.regexp_extract(label, r"Time: (.*)$", 1)
    return registry.select(
        "id",
        F.when(F.instr(label, " cluster: ") > 0, F.substring_index(label, " cluster: ", 1)).alias("name"),
        segment_text.alias("segment_text"),
        segment_as_int(segment_text).alias("segment"),
        F.try_to_timestamp(F.concat(F.nullif(time_text, F.lit("")), F.lit("Z")), F.lit("yy-MM-dd HH:mm:ssX")).alias("run_time"),
    )


def run_label(name: Column, segment: Column, ts: Column) -> Column:
    """Build the run label, in UTC, for a model trained at ``ts``."""
    return F.format_string("%s cluster: %s Time: %s", name, segment.cast("string"),
                           F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yy-MM-dd HH:mm:ss"))


def load_saved_model(spark, url: str) -> DataFrame:
    """Read the model saved where a registry row's ``url`` points (one row: intercept, features, weights, impute)."""
    return spark.read.parquet(url).select("id", "model_type", "intercept", "features", "weights", "impute")
