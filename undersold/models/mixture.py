"""Distinguish distressed resales from market-price ones within category b.

The register doesn't label which category b sales are repossessions. But buy-to-let and company
purchases are made at market prices while repossessions sell well below, so the discounts are
modelled as a two-component Gaussian mixture.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, rint, when

from undersold.functions.numbers import ConvergenceError, sigmoid

# Discounts outside this range are treated as price entry errors.
PLAUSIBLE_DISCOUNTS = (-0.5, 0.9)
MIN_RESALES = 20
MIN_DEVIATION = 0.01

# A hundredth of the minimum standard deviation, so the plausible range has 14,001 bins.
_BIN_WIDTH = 0.0001
_TOLERANCE = 1e-11
_MAX_ITERATIONS = 1_000_000
_COMPONENT_SCHEMA = pa.schema(
    {
        "component": pa.string(),
        "weight": "double",
        "mean_discount": "double",
        "sd_discount": "double",
        "resale_count": "int64",
    }
)


class Component(NamedTuple):
    """A Gaussian component of the discount distribution, with its mixing weight."""

    weight: float
    mean_discount: float
    sd_discount: float

    def log_density(self, discount: Column) -> Column:
        """Return the log of the weighted density, up to an additive constant."""
        z_score = (discount - self.mean_discount) / self.sd_discount
        return float(np.log(self.weight / self.sd_discount)) - z_score * z_score / 2


class Mixture(NamedTuple):
    """The fitted components and the number of resales they were fitted to."""

    market: Component
    forced: Component
    resale_count: int

    def forced_probability(self, discount: Column) -> Column:
        """Return the posterior probability that a resale with this discount is forced."""
        return sigmoid(
            self.forced.log_density(discount) - self.market.log_density(discount)
        )


def fit_mixture(resales: DataFrame) -> Mixture | None:
    """Fit a mixture to the plausible discounts, or return None if there are too few.

    Spark builds a fine-grained histogram in one pass, and expectation-maximisation runs on that.
    """
    bin_number = rint(col("discount") / _BIN_WIDTH)
    histogram = sorted(
        resales.filter(_is_plausible()).groupBy(bin_number).count().collect()
    )
    resale_count = sum(count for _, count in histogram)
    if resale_count < MIN_RESALES:
        return None
    bins, counts = np.array(histogram).T
    components = _run_em(bins * _BIN_WIDTH, counts / resale_count)
    return Mixture(
        *sorted(components, key=lambda component: component.mean_discount), resale_count
    )


def describe_mixture(spark: SparkSession, mixture: Mixture | None) -> DataFrame:
    """Return the fitted parameters, one row per component."""
    components = {"market": mixture.market, "forced": mixture.forced} if mixture else {}
    rows = [
        {"component": name, **component._asdict(), "resale_count": mixture.resale_count}
        for name, component in components.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _COMPONENT_SCHEMA))


def with_forced_probability(resales: DataFrame, mixture: Mixture | None) -> DataFrame:
    """Add ``forced_probability``, which is null for resales excluded from the fit."""
    posterior = mixture.forced_probability(col("discount")) if mixture else lit(None)
    return resales.withColumn(
        "forced_probability", when(_is_plausible(), posterior).cast("double")
    )


def _is_plausible() -> Column:
    return col("discount").between(*PLAUSIBLE_DISCOUNTS)


def _run_em(values: np.ndarray, frequencies: np.ndarray) -> list[Component]:
    """Run expectation-maximisation with the mean discounts initialised to 0 and 0.25."""
    weights, means, stddevs = np.array([[0.5, 0.5], [0.0, 0.25], [0.1, 0.1]])[
        :, :, None
    ]
    previous_log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        log_joint = np.log(weights / stddevs) - ((values - means) / stddevs) ** 2 / 2
        log_marginal = np.logaddexp(*log_joint)
        log_likelihood = frequencies @ log_marginal
        if log_likelihood - previous_log_likelihood < _TOLERANCE:
            return [
                Component(*row) for row in np.hstack([weights, means, stddevs]).tolist()
            ]
        previous_log_likelihood = log_likelihood
        posterior_mass = np.maximum(
            frequencies * np.exp(log_joint - log_marginal), np.finfo(float).tiny
        )
        weights = posterior_mass.sum(axis=1, keepdims=True)
        means = (posterior_mass * values).sum(axis=1, keepdims=True) / weights
        variances = (posterior_mass * (values - means) ** 2).sum(
            axis=1, keepdims=True
        ) / weights
        stddevs = np.maximum(np.sqrt(variances), MIN_DEVIATION)
    raise ConvergenceError(
        f"The mixture didn't settle within {_MAX_ITERATIONS} iterations"
    )
