"""All training inputs of a segment, with item, store, category and date as numbers.

A category is replaced by the mean target of the training rows that hold it. The
means are learned inside each fold from its training rows alone, so a fold's
validation rows never reach the values that they are judged by. A category that
the training rows do not hold takes their overall mean. The date counts days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.linear import linear_prediction
from panelcast.operators import training as tr
from panelcast.session import reliable_checkpoint
from panelcast.spec import CATEGORIES, DATE_DAYS, DEFAULT_FEATURES, FLAG_COLUMNS, category_mean

DAY_ZERO = dt.date(2016, 10, 1)

ENCODED = [DATE_DAYS, *[category_mean(c) for c in CATEGORIES]]
ALL_INPUTS = [*tr.NUMERIC_FEATURES, *ENCODED]

# Groups of inputs that belong together, for judging what each adds.
INPUT_GROUPS = {
    "price": ["RetailPrc"],
    "promotion": list(FLAG_COLUMNS),
    "demand": DEFAULT_FEATURES.names,
    "product": [category_mean("Item"), category_mean("Cat")],
    "store": [category_mean("Store")],
    "date": [DATE_DAYS],
}


def days(date: str | Column = "Date") -> Column:
    return F.datediff(date, F.lit(DAY_ZERO)).cast("double")


def learn_category_means(folded: DataFrame, categories: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """Mean target per group, fold, category column and exact value, over training rows; nulls are no value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in categories])
    rows = folded.filter(F.col(tr.ROLE) == tr.TRAIN).select(tr.GROUP, tr.FOLD, "Qty", F.explode(pairs).alias("_c"))
    return (rows.select(tr.GROUP, tr.FOLD, "_c.*", "Qty").filter("value is not null")
            .groupBy(tr.GROUP, tr.FOLD, "column", "value").agg(F.avg("Qty").alias("mean")))


def with_category_means(rows: DataFrame, means: DataFrame, keys: list[str],
                        categories: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """Add the date in days and each category's mean, null where ``means`` does not know the value."""
    for c in categories:
        side = means.filter(F.col("column") == c).select(*keys, F.col("value").alias("_value"),
                                                         F.col("mean").alias(category_mean(c)))
        rows = rows.withColumn("_value", F.col(c).cast("string")).join(side, [*keys, "_value"], "left").drop("_value")
    return rows.withColumn(DATE_DAYS, days())


def solve_without(gram: DataFrame, inputs: list[str], left_out: dict[str, list[str]], l2: float = 1.0) -> DataFrame:
    """Ridge models per group, fold and entry of ``left_out``, each fitted without the inputs it names.

    All come from sub-blocks of one Gram matrix over ``inputs``, so the rows
    are read once however many models there are. Weights of inputs that are
    left out are 0.
    """
    p = len(inputs)
    upper = np.triu_indices(p)
    kept = {name: np.array([k for k, c in enumerate(inputs) if c not in dropped]) for name, dropped in left_out.items()}

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for g, fold, packed in zip(batch[tr.GROUP], batch[tr.FOLD], batch["s"]):
                s = np.asarray(packed, dtype=float)
                n, total, sums, products = s[0], s[1], s[3:3 + p], s[3 + p:3 + 2 * p]
                square = np.zeros((p, p))
                square[upper] = s[3 + 2 * p:]
                square = square + np.triu(square, 1).T - np.outer(sums, sums) / n
                products = products - sums * total / n
                for name, at in kept.items():
                    beta = np.zeros(p)
                    beta[at] = np.linalg.solve(square[np.ix_(at, at)] + l2 * np.eye(len(at)), products[at])
                    out.append((g, fold, name, (total - beta @ sums) / n, beta.tolist()))
            yield pd.DataFrame(out, columns=[tr.GROUP, tr.FOLD, "left_out", "b0", "beta"])

    return gram.filter(F.col("s")[0] > 0).select(tr.GROUP, tr.FOLD, "s").mapInPandas(
        solve, f"{tr.GROUP} int, {tr.FOLD} int, left_out string, b0 double, beta array<double>")


class InputModels:
    """Ridge models on all inputs of one set of folded rows, and the same without groups of inputs."""

    def __init__(self, folded: DataFrame, left_out: dict[str, list[str]] | None = None,
                 categories: tuple[str, ...] = CATEGORIES):
        self.inputs = [*tr.NUMERIC_FEATURES, DATE_DAYS, *[category_mean(c) for c in categories]]
        keys = [tr.GROUP, tr.FOLD]
        self.means = reliable_checkpoint(learn_category_means(folded, categories))
        overall = folded.filter(F.col(tr.ROLE) == tr.TRAIN).groupBy(*keys).agg(F.avg("Qty").alias("_overall"))
        rows = with_category_means(folded, self.means, keys, categories).join(reliable_checkpoint(overall), keys)
        # Unknown categories exist in validation rows only; there the overall mean stands in.
        self.rows = reliable_checkpoint(rows.select(*keys, tr.ROLE, "Qty", *[
            F.coalesce(c, "_overall").alias(c) if c in ENCODED or c not in tr.NUMERIC_FEATURES else F.col(c)
            for c in self.inputs]))
        self.stats = reliable_checkpoint(tr.fold_stats(self.rows, self.inputs))
        train = self.rows.filter(F.col(tr.ROLE) == tr.TRAIN).join(self.stats, keys)
        gram = tr.weighted_gram(train, tr.centered(self.inputs), F.col("Qty"), F.lit(1.0))
        models = reliable_checkpoint(solve_without(gram, self.inputs, left_out or {"none": []}))
        self.weights = reliable_checkpoint(tr.ridge_weights(models, self.stats, self.inputs, ["left_out"]))

    def errors(self) -> DataFrame:
        """RMSE, MAE and rows per group, fold and ``left_out`` on validation rows."""
        valid = self.rows.filter((F.col(tr.ROLE) == tr.VALIDATE) & (F.col(tr.FOLD) >= 0))
        err = linear_prediction(self.inputs) - F.col("Qty")
        return valid.join(self.weights, [tr.GROUP, tr.FOLD]).groupBy(tr.GROUP, tr.FOLD, "left_out").agg(
            F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"), F.count(err).alias("n_rows"))
