"""Additive models of property attributes and location, fitted in two passes over the data.

Attributes such as type, tenure and period have low cardinality. Spark groups the rows by their
combinations, and the fit runs on those aggregates. Locations have high cardinality, so their
effects stay in Spark: each is its rows' mean residual, shrunk towards its parent location's effect.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    from_json,
    get,
    greatest,
    least,
    lit,
    xxhash64,
)

from undersold.functions.numbers import ConvergenceError, deterministic_sum, sigmoid
from undersold.functions.pricing import SERIES_BY_TYPE
from undersold.operators.joins import Dimension
from undersold.session import materialize

_NEWTON_STEPS = 200
# A fit has converged once a step improves the log-likelihood per row by less than this.
_GAIN_TOLERANCE = 1e-16
_WEAK_PENALTY = 1e-3


@dataclass(frozen=True)
class Attribute:
    """A low-cardinality feature, encoded as a non-null integer, with one effect per code.

    Attributes:
        code: The expression that encodes a row.
        is_ordered: Whether the feature is ordinal. If so, adjacent effects are smoothed and an
            unseen code is interpolated from its neighbours; otherwise its effect is zero.
        penalty: The regularisation strength, for smoothing or for shrinkage towards zero.
    """

    code: Column
    is_ordered: bool = False
    penalty: float = 1.0

    @classmethod
    def among(cls, value: Column, choices: Sequence) -> "Attribute":
        """Encode a categorical column with one code per choice, and 0 for null or other values."""
        return cls(coalesce(array_position(lit(list(choices)), value), lit(0)))


def home_attributes(new_build: str = "new_build") -> list[Attribute]:
    """Return the property type, tenure and new-build attributes."""
    return [
        Attribute.among(col("property_type"), SERIES_BY_TYPE),
        Attribute.among(col("tenure"), ["f", "l"]),
        Attribute.among(col(new_build), [False, True]),
    ]


def fit_and_predict(
    rows: DataFrame,
    target: Column,
    attributes: Sequence[Attribute],
    places: Sequence[str],
    place_prior: float,
    logistic: bool = False,
) -> DataFrame:
    """Train on the rows with a non-null ``target`` and add a ``prediction`` to every row.

    Args:
        rows: The rows to train on and to score. They are scanned three times.
        target: The target variable; 0 or 1 if ``logistic``.
        attributes: The low-cardinality features.
        places: The columns of the location hierarchy, from coarsest to finest.
        place_prior: The weight at which a location's effect is halfway between its parent's and
            its own mean: a row count, or if ``logistic`` the rows' summed variance.
        logistic: Whether the effects sum to log odds, and the prediction is a probability.
    """

    def inverse_link(score: Column) -> Column:
        return sigmoid(score) if logistic else score

    score = _fit_attributes(
        rows.filter(target.isNotNull()), target, attributes, logistic
    )
    level_keys = {f"_place_{n}": xxhash64(*places[: n + 1]) for n in range(len(places))}
    scored = rows.withColumns({"_score": score, "_effect": lit(0.0), **level_keys})

    expected = inverse_link(col("_score"))
    row_weight = expected * (1 - expected) if logistic else lit(1.0)
    leaf_totals = materialize(
        scored.filter(target.isNotNull())
        .groupBy(*level_keys)
        .agg(
            deterministic_sum(target - expected).alias("_residual"),
            deterministic_sum(row_weight).alias("_evidence"),
        )
    )
    sums = [
        deterministic_sum(col(name)).alias(name) for name in ("_residual", "_evidence")
    ]
    shrunk_effect = (col("_residual") + place_prior * col("_effect")) / (
        col("_evidence") + place_prior
    )
    for level_key in level_keys:
        level_totals = Dimension.computed(
            leaf_totals.groupBy(level_key).agg(*sums), [level_key]
        )
        scored = (
            level_totals.join(scored, costly=True)
            .withColumn("_effect", coalesce(shrunk_effect, "_effect"))
            .drop("_residual", "_evidence")
        )
    prediction = inverse_link(col("_score") + col("_effect"))
    return scored.select(*rows.columns, prediction.alias("prediction"))


def _fit_attributes(
    train_df: DataFrame, target: Column, attributes: Sequence[Attribute], logistic: bool
) -> Column:
    """Fit an intercept and the attribute effects, and return their sum as a column expression."""
    codes = [attribute.code for attribute in attributes]
    cells = (
        train_df.groupBy(*codes).agg(count("*"), deterministic_sum(target)).collect()
    )
    if not cells:
        return lit(0.0)
    *cell_codes, counts, totals = np.array(sorted(cells), dtype=float).T

    seen_codes = [np.unique(values) for values in cell_codes]
    indicators = [
        values[:, None] == distinct for values, distinct in zip(cell_codes, seen_codes)
    ]
    design = np.hstack([np.ones((len(counts), 1)), *indicators])
    offsets = np.cumsum([1, *map(len, seen_codes)])
    penalty = np.eye(design.shape[1]) * _WEAK_PENALTY
    for attribute, start, end in zip(attributes, offsets, offsets[1:]):
        penalty_op = (
            np.diff(np.eye(end - start), axis=0)
            if attribute.is_ordered
            else np.eye(end - start)
        )
        penalty[start:end, start:end] += attribute.penalty * penalty_op.T @ penalty_op

    intercept, *effects = np.split(
        _fit_newton(design, counts, totals, penalty, logistic), offsets[:-1]
    )
    return sum(
        map(_lookup_effect, attributes, seen_codes, effects), lit(float(intercept[0]))
    )


def _fit_newton(
    design: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
    penalty: np.ndarray,
    logistic: bool,
) -> np.ndarray:
    """Maximise the penalised likelihood, starting from and shrinking towards the global mean."""
    prior_mean = np.zeros(design.shape[1])
    prior_mean[0] = totals.sum() / counts.sum()
    if logistic:
        prior_mean[0] = np.log((totals.sum() + 1) / (counts.sum() - totals.sum() + 1))
    coefficients = prior_mean.copy()
    for _ in range(_NEWTON_STEPS):
        scores = design @ coefficients
        means = (1 + np.tanh(scores / 2)) / 2 if logistic else scores
        curvature = counts * means * (1 - means) if logistic else counts
        gradient = design.T @ (totals - counts * means) - penalty @ (
            coefficients - prior_mean
        )
        step = np.linalg.solve((design.T * curvature) @ design + penalty, gradient)
        coefficients += step / max(np.abs(step).max(), 1.0)
        if step @ gradient < _GAIN_TOLERANCE * counts.sum():
            return coefficients
    raise ConvergenceError(f"The effects didn't settle within {_NEWTON_STEPS} steps")


def _lookup_effect(
    attribute: Attribute, seen_codes: np.ndarray, effects: np.ndarray
) -> Column:
    """Look up the effect of a row's code in a table padded by one code at each end."""
    codes = np.arange(int(seen_codes[0]) - 1, int(seen_codes[-1]) + 2)
    table = np.interp(codes, seen_codes, effects)
    if not attribute.is_ordered:
        table[~np.isin(codes, seen_codes)] = 0.0
    index = least(greatest(attribute.code - int(codes[0]), lit(0)), lit(len(codes) - 1))
    return get(
        from_json(lit(json.dumps(table.tolist())), "array<double>"), index.cast("int")
    )
