"""Numeric helpers for fitting models."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, rint

_FIXED_POINT_SCALE = float(2**24)


class ConvergenceError(ArithmeticError):
    """Raised when a model fit does not converge within the iteration limit."""


def deterministic_sum(value: Column) -> Column:
    """Sum doubles deterministically, regardless of aggregation order.

    Each value is rounded to a multiple of 2 ** -24 and summed exactly as a fixed-point decimal.
    """
    return (
        F.sum(rint(value * _FIXED_POINT_SCALE).cast("decimal(38, 0)")).cast("double")
        / _FIXED_POINT_SCALE
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))
