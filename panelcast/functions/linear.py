"""Linear model predictions as plain column expressions.

A registered model is an intercept plus aligned lists of feature names,
weights and imputation values. Scoring densifies those lists against a fixed
order of candidate columns, so the prediction is one arithmetic expression
inside whole-stage code generation, with no Python in the plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _named(field: str, name: str):
    """Element predicate ``z[field] == name`` (a one-argument lambda, as Spark expects)."""
    return lambda z: z[field] == F.lit(name)


def dense_weights(names: list[str], features: str = "features", weights: str = "weights") -> Column:
    """Weight per name in ``names`` order; a name listed twice adds up, an absent one is 0."""
    pairs = F.arrays_zip(F.col(features), F.col(weights))
    return F.array(*[
        F.aggregate(F.filter(pairs, _named(features, n)), F.lit(0.0),
                    lambda acc, z: acc + z[weights])
        for n in names
    ])


def dense_impute(names: list[str], features: str = "features", impute: str = "impute") -> Column:
    """Imputation value per name in ``names`` order (first listing wins), null if absent."""
    pairs = F.arrays_zip(F.col(features), F.col(impute))
    return F.array(*[
        F.get(F.filter(pairs, _named(features, n)), 0)[impute] for n in names
    ])


def linear_prediction(names: list[str], values: dict[str, Column] | None = None,
                      weights: str = "_w", impute: str = "_imp", intercept: str = "intercept") -> Column:
    """``intercept + sum(w[i] * coalesce(x_i, impute[i]))`` over the densified model.

    ``values`` maps a name to the expression giving its value; by default the
    column of that name. Unused names carry weight 0 and add nothing.
    """
    values = values or {}
    terms = [
        F.col(weights)[i] * F.coalesce(values.get(n, F.col(n)).cast("double"), F.col(impute)[i], F.lit(0.0))
        for i, n in enumerate(names)
    ]
    return reduce(lambda a, b: a + b, terms, F.col(intercept))
