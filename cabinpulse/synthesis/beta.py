"""Maximum likelihood estimation of four-parameter beta distributions.

For fixed support endpoints, the likelihood depends on the data only through the mean log distance to each.
One aggregation computes those means over a grid of endpoints for all columns, and the two shape parameters
are then solved from two equations per endpoint pair. Each subsequent pass refines the grid around the best pair.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from cabinpulse.schema import DOUBLE, INT, TEXT, build_schema
from cabinpulse.sizing import create_local_dataframe

# Minimum and maximum endpoint distance from the data, as multiples of the data range. A minimum is needed
# because, with a shape parameter below 1, the likelihood diverges as an endpoint approaches the data.
MARGINS = (1e-6, 1e2)
_GRID_SIZE = 33
_N_PASSES = 3
_NEWTON_STEPS = 40
_N_KNOT_SAMPLES = 1_000_000


@dataclass(frozen=True)
class BetaFit:
    """A beta distribution on ``[loc, loc + scale]``, fitted to values in ``[min_value, max_value]``."""

    n_values: int
    min_value: float
    max_value: float
    loc: float
    scale: float
    alpha: float | None = None
    beta: float | None = None
    log_likelihood: float | None = None
    # 'least' or 'greatest' if the endpoint was set by the minimum or maximum margin rather than by the data.
    lower_margin_hit: str | None = None
    upper_margin_hit: str | None = None

    def knots(self, n_parts: int) -> list[float]:
        """Estimate quantiles from a large seeded sample and clip them to the observed data range."""
        if self.scale == 0:
            return [self.loc] * (n_parts + 1)
        samples = self.loc + self.scale * np.random.default_rng(0).beta(
            self.alpha, self.beta, _N_KNOT_SAMPLES
        )
        return (
            np.quantile(samples, np.linspace(0, 1, n_parts + 1))
            .clip(self.min_value, self.max_value)
            .tolist()
        )


def fit_betas(
    counts: DataFrame, margins: tuple[float, float] = MARGINS
) -> dict[str, BetaFit]:
    """Fit each ``column_name`` from materialized ``value``/``n`` counts. Constant columns get no shape parameters."""
    finite_counts = counts.filter("abs(value) < double('Infinity')").select(
        "column_name", "value", "n"
    )
    stats = (
        finite_counts.groupBy("column_name")
        .agg(F.sum("n"), F.min("value"), F.max("value"))
        .collect()
    )
    fits = {
        name: BetaFit(n, minimum, maximum, minimum, maximum - minimum)
        for name, n, minimum, maximum in stats
    }
    grids = {
        name: np.geomspace([margins[0]] * 2, margins[1], _GRID_SIZE)
        for name in fits
        if fits[name].scale > 0
    }
    for _ in range(_N_PASSES):
        distance_rows = _mean_log_distances(finite_counts, fits, grids)
        for name, grid in grids.items():
            log_distances = np.array(
                [row[2:] for row in distance_rows if row["column_name"] == name]
            )
            fits[name], grids[name] = _search_grid(
                fits[name], grid, log_distances, margins
            )
    return fits


def _mean_log_distances(
    counts: DataFrame, fits: Mapping[str, BetaFit], grids: Mapping[str, np.ndarray]
) -> list[Row]:
    """Compute the mean log of the range-normalized distance to each endpoint, per column and grid step."""
    schema = build_schema(
        column_name=TEXT,
        step=INT,
        least=DOUBLE,
        greatest=DOUBLE,
        below=DOUBLE,
        above=DOUBLE,
    )
    grid_rows = [
        dict(
            zip(
                schema.names,
                (name, step, fits[name].min_value, fits[name].max_value, *margins),
            )
        )
        for name, grid in grids.items()
        for step, margins in enumerate(grid)
    ]
    means = (
        counts.join(
            broadcast(create_local_dataframe(counts.sparkSession, grid_rows, schema)),
            "column_name",
        )
        .groupBy("column_name", "step")
        .agg(
            expr("sum(n * ln((value - least) / (greatest - least) + below)) / sum(n)"),
            expr(
                "sum(n * ln((greatest - value) / (greatest - least) + above)) / sum(n)"
            ),
        )
    )
    return sorted(means.collect())


def _search_grid(
    fit: BetaFit,
    grid: np.ndarray,
    log_distances: np.ndarray,
    margins: tuple[float, float],
) -> tuple[BetaFit, np.ndarray]:
    """Return the maximum likelihood fit on the grid and a finer grid around its endpoints."""
    widths = 1 + grid[:, :1] + grid[:, 1]
    mean_logs = np.stack(
        [log_distances[:, :1] - np.log(widths), log_distances[:, 1] - np.log(widths)]
    )
    shapes = _fit_shapes_mle(mean_logs)
    log_gamma = np.vectorize(math.lgamma)
    mean_log_pdf = (
        ((shapes - 1) * mean_logs - log_gamma(shapes)).sum(axis=0)
        + log_gamma(shapes.sum(axis=0))
        - np.log(widths)
    )

    best_idx = np.unravel_index(np.nanargmax(mean_log_pdf), mean_log_pdf.shape)
    data_range, (alpha, beta) = (
        fit.max_value - fit.min_value,
        shapes[:, best_idx[0], best_idx[1]].tolist(),
    )
    loc = float(fit.min_value - grid[best_idx[0], 0] * data_range)
    scale = float(widths[best_idx] * data_range)
    log_likelihood = fit.n_values * (
        float(mean_log_pdf[best_idx]) - math.log(data_range)
    )
    start, stop = (
        grid[np.clip(np.add(best_idx, offset), 0, _GRID_SIZE - 1), [0, 1]]
        for offset in (-2, 2)
    )
    lower_hit, upper_hit = (
        _find_margin_hit(grid[best_idx[side], side], margins) for side in (0, 1)
    )
    best_fit = BetaFit(
        fit.n_values,
        fit.min_value,
        fit.max_value,
        loc,
        scale,
        alpha,
        beta,
        log_likelihood,
    )
    return replace(
        best_fit, lower_margin_hit=lower_hit, upper_margin_hit=upper_hit
    ), np.geomspace(start, stop, _GRID_SIZE)


def _find_margin_hit(distance: float, margins: tuple[float, float]) -> str | None:
    return next(
        (
            name
            for name, limit in zip(("least", "greatest"), margins)
            if math.isclose(distance, limit)
        ),
        None,
    )


def _fit_shapes_mle(mean_logs: np.ndarray) -> np.ndarray:
    """Solve digamma(shape) - digamma(alpha + beta) = mean log for both shape parameters by Newton's method."""
    shapes = 0.5 + np.exp(mean_logs) / (2 * (1 - np.exp(mean_logs).sum(axis=0)))
    for _ in range(_NEWTON_STEPS):
        (digamma, trigamma), (digamma_of_sum, trigamma_of_sum) = _digamma(
            shapes
        ), _digamma(shapes.sum(axis=0))
        residual = digamma - digamma_of_sum - mean_logs
        coupling = (residual / trigamma).sum(axis=0) / (
            1 / trigamma_of_sum - (1 / trigamma).sum(axis=0)
        )
        shapes = np.maximum(shapes - (residual + coupling) / trigamma, shapes / 2)
    return shapes


def _digamma(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute digamma and trigamma by recurrence from ``x + 10``, where their asymptotic series are accurate."""
    y = x + 10
    digamma = (
        np.log(y) - 1 / (2 * y) - 1 / (12 * y**2) + 1 / (120 * y**4) - 1 / (252 * y**6)
    )
    trigamma = (
        1 / y + 1 / (2 * y**2) + 1 / (6 * y**3) - 1 / (30 * y**5) + 1 / (42 * y**7)
    )
    return digamma - sum(1 / (x + k) for k in range(10)), trigamma + sum(
        1 / (x + k) ** 2 for k in range(10)
    )
