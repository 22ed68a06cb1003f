"""Ordinary least squares regression of the discount, from moments aggregated in one pass."""

from collections.abc import Mapping
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop

from undersold.plans.discounts import positive_discounts

_RANK_TOLERANCE = 1e-11
_RESULT_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "coefficient": "double",
        "row_count": "int64",
        "r_squared": "double",
    }
)


def regress_discounts(resales: DataFrame) -> DataFrame:
    """Regress the positive discounts on holding period, market growth, property type and tenure.

    The baseline is a detached property that isn't known to be leasehold.
    """
    property_types = ("semi-detached", "terraced", "flat/maisonette")
    terms = {
        "years_held": col("months_since_last_sale") / 12,
        "hpi_ratio": col("hpi_ratio"),
        **{name: col("property_type") == name for name in property_types},
        "leasehold": col("tenure").eqNullSafe("l"),
    }
    fit = fit_least_squares(positive_discounts(resales), col("discount"), terms)
    return fit.withColumnRenamed("row_count", "resale_count")


def fit_least_squares(
    df: DataFrame, target: Column, terms: Mapping[str, Column]
) -> DataFrame:
    """Return the OLS ``coefficient`` of the intercept and of each term, with ``r_squared``.

    If terms are constant or collinear, this returns the minimum-norm solution, which MLlib's
    solvers don't guarantee. Empty input returns an empty DataFrame.
    """
    columns = [value.cast("double") for value in (*terms.values(), target)]
    column_pairs = combinations_with_replacement(columns, 2)
    row_count, means, upper_triangle = df.agg(
        count("*"),
        array(*map(avg, columns)),
        array(*(covar_pop(a, b) for a, b in column_pairs)),
    ).first()

    rows = []
    if row_count:
        covariance = np.zeros((len(columns), len(columns)))
        covariance[np.triu_indices(len(columns))] = upper_triangle
        covariance += np.triu(covariance, 1).T
        coefficients = _solve_coefficients(np.array(means), covariance)
        explained = coefficients[1:] @ covariance[:-1, -1]
        variance = covariance[-1, -1]
        metrics = {
            "row_count": row_count,
            "r_squared": explained / variance if variance else None,
        }
        names = ["intercept", *terms]
        rows = [
            {"term": name, "coefficient": c, **metrics}
            for name, c in zip(names, coefficients)
        ]
    return df.sparkSession.createDataFrame(pa.Table.from_pylist(rows, _RESULT_SCHEMA))


def _solve_coefficients(means: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    """Solve for the intercept and slopes from the moments of the terms and the target (last)."""
    stddevs = np.sqrt(np.diag(covariance)[:-1])
    scale = np.where(stddevs > 0, stddevs, 1.0)
    eigvals, eigvecs = np.linalg.eigh(covariance[:-1, :-1] / np.outer(scale, scale))
    eigvecs = eigvecs / scale[:, None]
    nonzero = eigvals > _RANK_TOLERANCE
    slopes = eigvecs[:, nonzero] @ (
        eigvecs[:, nonzero].T @ covariance[:-1, -1] / eigvals[nonzero]
    )
    solution = np.append(means[-1] - means[:-1] @ slopes, slopes)

    # The null-space component doesn't affect predictions, so project it out to minimise the norm.
    null_basis, _ = np.linalg.qr(
        np.vstack([-means[:-1] @ eigvecs[:, ~nonzero], eigvecs[:, ~nonzero]])
    )
    return solution - null_basis @ (null_basis.T @ solution)
