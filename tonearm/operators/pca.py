"""Feature scaling and PCA, computed from a single pass over the table.

MLlib's scaler and PCA take four passes for the same statistics and leave the component signs unspecified.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.numbers import double_or_nan
from tonearm.functions.vectors import weighted_sum
from tonearm.operators.matrices import columns_as_matrix, reduce_batches

SCORE_PREFIX = "pc"

# Loadings this close in magnitude count as tied when choosing a component's sign.
_SIGN_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Row count, means and sample covariances of numeric columns. With fewer than two rows, covariances are 0.

    Covariances are computed on the columns divided by `units`, scale factors that are 1 unless squaring would overflow.
    """

    names: tuple[str, ...]
    count: int
    means: np.ndarray
    covariance: np.ndarray
    units: np.ndarray

    @property
    def deviations(self) -> np.ndarray:
        """Sample standard deviations; exactly 0 for a constant column."""
        return np.sqrt(np.diag(self.covariance).clip(min=0)) * self.units

    @property
    def correlation(self) -> np.ndarray:
        """The correlation matrix; entries involving a constant column are 0."""
        scale = _safe_reciprocal(self.deviations / self.units)
        return (self.covariance * np.outer(scale, scale)).clip(-1, 1)


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of `columns`, which must hold only finite values. Overflow costs two extra passes."""
    initial, scales = np.zeros((len(columns) + 2, len(columns))), np.ones(len(columns))
    with np.errstate(over="ignore", invalid="ignore"):
        summary = reduce_batches(
            df.select(*columns), _summarize_batch, initial, _merge_summaries
        )
    if not np.isfinite(summary).all():
        # Dividing by a power of two is exact.
        max_abs = df.agg(
            *(F.max(F.abs(F.col(name).cast("double"))) for name in columns)
        ).first()
        scales = np.ldexp(0.5, np.frexp(max_abs)[1])
        scaled_cols = [
            (F.col(name) / scale).alias(name)
            for name, scale in zip(columns, scales.tolist(), strict=True)
        ]
        summary = reduce_batches(
            df.select(*scaled_cols), _summarize_batch, initial, _merge_summaries
        )
    count = int(summary[0, 0])
    return Moments(
        tuple(columns),
        count,
        summary[1] * scales,
        summary[2:] / max(count - 1, 1),
        scales,
    )


def scale_columns(df: DataFrame, moments: Moments) -> DataFrame:
    """Divide each column by its standard deviation, without centring. A constant column becomes 0."""
    column_stds = zip(moments.names, moments.deviations.tolist(), strict=True)
    return df.withColumns(
        {name: F.col(name) / std if std else F.lit(0.0) for name, std in column_stds}
    )


def compute_principal_components(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return the variances and loadings (one row per component) for the scaled columns, by descending variance.

    Each component's sign is chosen so that its largest-magnitude loading is positive.
    """
    variances, eigenvectors = np.linalg.eigh(moments.correlation)
    loadings = eigenvectors.T[::-1]
    magnitudes = np.abs(loadings)
    max_idx = np.argmax(
        magnitudes >= magnitudes.max(axis=1, keepdims=True) - _SIGN_TIE_TOLERANCE,
        axis=1,
    )
    signs = np.sign(loadings[np.arange(len(loadings)), max_idx])
    return variances[::-1].clip(min=0), loadings * signs[:, None]


@dataclass(frozen=True)
class Projection:
    """Fitted scaling and principal components, applied as native column expressions."""

    features: tuple[str, ...]
    deviations: np.ndarray
    loadings: np.ndarray
    fitted_rows: int

    @classmethod
    def from_moments(cls, moments: Moments, n_components: int) -> "Projection":
        """Create a projection onto the first `n_components` principal components."""
        if not 1 <= n_components <= len(moments.names):
            raise ValueError(
                f"components must be between 1 and {len(moments.names)}, not {n_components}"
            )
        _, loadings = compute_principal_components(moments)
        return cls(
            moments.names, moments.deviations, loadings[:n_components], moments.count
        )

    @property
    def score_names(self) -> list[str]:
        """The score column names: `pc1`, `pc2` and so on."""
        return [f"{SCORE_PREFIX}{i}" for i in range(1, len(self.loadings) + 1)]

    @property
    def is_defined(self) -> bool:
        """Whether the projection was fitted on at least two rows, the minimum for PCA."""
        return self.fitted_rows >= 2

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the uncentred score columns. The result is empty if the projection is undefined."""
        # Non-nullable inputs halve the generated code, which keeps it small enough for the JIT compiler.
        inputs = {f"_{name}": double_or_nan(name) for name in self.features}
        components = zip(self.score_names, self._weights, strict=True)
        scores = {
            name: weighted_sum(list(inputs), weights) for name, weights in components
        }
        scored = df.withColumns(inputs).withColumns(scores).drop(*inputs)
        return scored if self.is_defined else scored.filter("false")

    def points(self, df: DataFrame) -> DataFrame:
        """Project `df` and return only the score columns."""
        return self.transform(df).select(self.score_names)

    @property
    def _weights(self) -> np.ndarray:
        return self.loadings * _safe_reciprocal(self.deviations)


def score_names(df: DataFrame) -> list[str]:
    """Return the names of the score columns that a projection added to `df`."""
    return [
        name
        for name in df.columns
        if name.startswith(SCORE_PREFIX) and name[len(SCORE_PREFIX) :].isdigit()
    ]


def _summarize_batch(batch: pa.RecordBatch) -> np.ndarray:
    """Return a row of counts, a row of means and the co-moment matrix, stacked vertically."""
    values = columns_as_matrix(batch)
    # Shifting by the first row gives a constant column an exact mean, and therefore exactly zero variance.
    means = values[0] + (values - values[0]).mean(axis=0)
    centred = values - means
    return np.vstack([np.full_like(means, len(values)), means, centred.T @ centred])


def _merge_summaries(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge two summaries using the Chan-Golub-LeVeque pairwise update, which is numerically stable for large means."""
    counts = one[0] + other[0]
    delta = other[1] - one[1]
    weight = other[0] / np.maximum(counts, 1)
    return np.vstack(
        [
            counts,
            one[1] + weight * delta,
            one[2:] + other[2:] + np.outer(one[0] * weight * delta, delta),
        ]
    )


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(1.0, values, out=np.zeros_like(values), where=values > 0)
