"""Ordinary least squares in a single aggregation, for one model or billions of small per-group models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landgauge.functions.expressions import double


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model: an intercept and a coefficient per feature column (``effects``)."""

    intercept: float
    effects: dict[str, float]

    def prediction(self) -> str:
        """Return a SQL expression that predicts the target from the feature columns."""
        terms = [
            double(self.intercept),
            *(
                f"{double(coefficient)} * {name}"
                for name, coefficient in self.effects.items()
            ),
        ]
        return f"({' + '.join(terms)})"


def fit_per_group(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    by: Sequence[str],
    also: Sequence[str] = (),
) -> DataFrame:
    """Fit one model per group, returning ``row_count``, ``intercept``, ``<feature>_effect`` and ``rmse``.

    ``also`` lists extra aggregates to compute in the same pass. Inputs must not contain nulls. The normal
    equations are solved by Gauss-Jordan elimination in column expressions; a constant feature yields nulls.
    """
    target_idx = len(features)
    moments = _compute_moments(df, [*features, target], by, also)
    matrix_indices = [
        (i, j) for i in range(target_idx + 1) for j in range(target_idx + 1)
    ]
    passthrough_columns = [
        name for name in moments.columns if not name.startswith("cov_")
    ]
    system = moments.selectExpr(
        *passthrough_columns,
        *(f"cov_{min(i, j)}_{max(i, j)} AS m_{i}_{j}" for i, j in matrix_indices),
    )
    for pivot in range(target_idx):
        pivot_row = {
            j: f"try_divide(m_{pivot}_{j}, m_{pivot}_{pivot})"
            for j in range(pivot + 1, target_idx + 1)
        }
        system = system.selectExpr(
            *passthrough_columns,
            *(
                f"{pivot_row[j] if i == pivot else f'm_{i}_{j} - m_{i}_{pivot} * {pivot_row[j]}'} AS m_{i}_{j}"
                for i, j in matrix_indices
                if j > pivot
            ),
        )
    return system.selectExpr(
        *(name for name in passthrough_columns if not name.startswith("mean_")),
        " - ".join(
            [
                f"mean_{target_idx}",
                *(f"m_{i}_{target_idx} * mean_{i}" for i in range(target_idx)),
            ]
        )
        + " AS intercept",
        *(f"m_{i}_{target_idx} AS {name}_effect" for i, name in enumerate(features)),
        f"sqrt(if(m_{target_idx}_{target_idx} < 0D, 0D, m_{target_idx}_{target_idx})) AS rmse",
    )


def fit_model(df: DataFrame, features: Sequence[str], target: str) -> LinearModel:
    """Fit one model to all rows. Constant or collinear features are allowed; empty input yields an all-zero model."""
    num_columns = len(features) + 1
    moments = _compute_moments(df, [*features, target]).first()
    if not moments.row_count:
        return LinearModel(0.0, dict.fromkeys(features, 0.0))
    means = np.array([moments[f"mean_{i}"] for i in range(num_columns)])
    covariance = np.array(
        [
            [moments[f"cov_{min(i, j)}_{max(i, j)}"] for j in range(num_columns)]
            for i in range(num_columns)
        ]
    )
    stddev = np.sqrt(np.diag(covariance)[:-1])
    scale = np.divide(
        1,
        stddev,
        out=np.zeros(num_columns - 1),
        where=stddev > 1e-9 * np.abs(means[:-1]),
    )
    correlation = covariance[:-1, :-1] * np.outer(scale, scale)
    coefficients = (
        np.linalg.lstsq(correlation, covariance[:-1, -1] * scale, rcond=1e-9)[0] * scale
    )
    # Floating-point sums depend on row order, so round to seven significant digits for reproducible results.
    intercept, *coefficients = (
        float(f"{value:.7g}")
        for value in (means[-1] - coefficients @ means[:-1], *coefficients)
    )
    return LinearModel(intercept, dict(zip(features, coefficients, strict=True)))


def _compute_moments(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    also: Sequence[str] = (),
) -> DataFrame:
    means = (f"avg({name}) AS mean_{i}" for i, name in enumerate(columns))
    covariances = (
        f"covar_pop({a}, {b}) AS cov_{i}_{j}"
        for (i, a), (j, b) in combinations_with_replacement(enumerate(columns), 2)
    )
    return df.groupBy(*by).agg(
        *map(expr, ["count(*) AS row_count", *also, *means, *covariances])
    )
