"""Solvers for the small linear systems of repeat-sales indices, run inside Spark tasks.

The input is one location's cells: its sale pairs grouped by ``earlier`` and ``later`` period, with
their count ``n`` and their ``mean`` log return. The unknowns are the log index levels per period.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd

from undersold.session import register_module_by_value

register_module_by_value(__name__)

_MIN_VARIANCE = 0.001
_ROBUST_SCALE = 0.1
_ROBUST_TOLERANCE = 1e-10


class PeriodGraph:
    """The largest connected component of periods (the earliest on a tie) and its cells.

    Levels are only comparable between periods connected by sale pairs, so the rest have no index.
    """

    def __init__(self, cells: pd.DataFrame) -> None:
        periods, edges = _encode_periods(cells)
        component = np.arange(len(periods))
        while np.any(component[edges[:, 0]] != component[edges[:, 1]]):
            np.minimum.at(component, edges, component[edges[:, ::-1]])
        self.cells = cells[component[edges[:, 0]] == np.bincount(component).argmax()]
        self.periods, edges = _encode_periods(self.cells)
        self.earlier, self.later = edges.T
        self.counts = self.cells["n"].to_numpy(float)
        self.returns = self.cells["mean"].to_numpy()

    def solve(self, weights: np.ndarray) -> np.ndarray:
        """Solve for the log levels by weighted least squares, with the first period fixed at 0."""
        size = len(self.periods)
        adjacency = np.bincount(
            self.earlier * size + self.later, weights, size**2
        ).reshape(size, size)
        adjacency = adjacency + adjacency.T
        laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
        rhs = self._per_period(self.later, weights * self.returns)
        rhs -= self._per_period(self.earlier, weights * self.returns)
        return np.append(0.0, np.linalg.solve(laplacian[1:, 1:], rhs[1:]))

    def residuals(self, levels: np.ndarray) -> np.ndarray:
        """Return each cell's mean log return minus the return implied by ``levels``."""
        return self.returns - (levels[self.later] - levels[self.earlier])

    def pair_counts(self) -> np.ndarray:
        """Count the pairs that have a sale in each period."""
        later_counts = self._per_period(
            self.later, self.counts * (self.later != self.earlier)
        )
        return (self._per_period(self.earlier, self.counts) + later_counts).astype(
            "int64"
        )

    def _per_period(self, period_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(period_indices, values, len(self.periods))


def least_squares(graph: PeriodGraph) -> np.ndarray:
    """Fit the log levels with all pairs weighted equally (Bailey, Muth and Nourse, 1963)."""
    return graph.solve(graph.counts)


def variance_weighted(graph: PeriodGraph) -> np.ndarray:
    """Fit the log levels with inverse-variance weights by holding period (Case and Shiller, 1987).

    The cells must also include ``months`` held and the ``variance`` of their log returns.
    """
    mse = (
        graph.cells["variance"].to_numpy() + graph.residuals(least_squares(graph)) ** 2
    )
    months = graph.cells["months"].to_numpy(float)
    fitted_variance = np.full(len(months), np.average(mse, weights=graph.counts))
    if np.ptp(months) > 0:
        fitted_variance = np.polyval(
            np.polyfit(months, mse, 1, w=np.sqrt(graph.counts)), months
        )
    return graph.solve(graph.counts / np.maximum(fitted_variance, _MIN_VARIANCE))


def least_smooth_deviations(graph: PeriodGraph) -> np.ndarray:
    """Minimise the sum of sqrt(0.01 + error ** 2), by iteratively reweighted least squares."""
    levels = least_squares(graph)
    previous_loss = np.inf
    while True:
        losses = np.hypot(_ROBUST_SCALE, graph.residuals(levels))
        loss = graph.counts @ losses
        if not previous_loss - loss > _ROBUST_TOLERANCE * loss:
            return levels
        levels = graph.solve(graph.counts / losses)
        previous_loss = loss


def make_index_udf(solver: Callable[[PeriodGraph], np.ndarray]) -> Callable:
    """Return an ``applyInPandas`` function that fits an index to one location's cells."""

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        graph = PeriodGraph(cells)
        return pd.DataFrame(
            {
                "place": cells["place"].iloc[0],
                "period": graph.periods,
                "pair_count": graph.pair_counts(),
                "index_level": 100 * np.exp(solver(graph)),
            }
        )

    return fit


def _encode_periods(cells: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct periods, and each cell's two periods as indices into them."""
    periods, indices = np.unique(
        cells[["earlier", "later"]].to_numpy(), return_inverse=True
    )
    return periods, indices.reshape(-1, 2)
