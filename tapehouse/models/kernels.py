"""NumPy kernels that process batches of series inside pandas UDFs.

This module is pickled by value for the executors, so it must not import the rest of the package.
"""

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SKETCH_WORDS = 8
SKETCH_BITS = 64 * SKETCH_WORDS

# GARCH grid search settings. Grid points are (persistence, alpha / persistence).
_COARSE_GRID = list(
    itertools.product((0, 0.3, 0.6, 0.8, 0.9, 0.97), (0.03, 0.1, 0.25, 0.6))
)
_NEIGHBOUR_OFFSETS = np.array(list(itertools.product((0, -1, 1), repeat=2)))
_INITIAL_STEP_SIZE = 0.15
_STEP_DECAY = 0.65


def align_to_calendar(
    days: pd.Series, returns: pd.Series, calendar: np.ndarray
) -> np.ndarray:
    """Build a matrix with one row per series and one column per calendar day, NaN where missing."""
    matrix = np.full((len(days), len(calendar)), np.nan)
    row_indices = np.repeat(np.arange(len(days)), days.map(len))
    col_indices = np.searchsorted(calendar, np.concatenate(days.to_numpy()))
    matrix[row_indices, col_indices] = np.concatenate(returns.to_numpy())
    return matrix


def center_rows(matrix: np.ndarray) -> np.ndarray:
    """Subtract each row's mean and replace NaN with 0."""
    observed = ~np.isnan(matrix)
    mean = np.nansum(matrix, axis=1, keepdims=True) / observed.sum(
        axis=1, keepdims=True
    ).clip(1)
    return np.where(observed, matrix - mean, 0.0)


def to_unit_vectors(matrix: np.ndarray) -> np.ndarray:
    """Center and L2-normalize each row. Constant rows are only centered."""
    vectors = center_rows(matrix)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1.0)


def unit_sums(
    batches: Iterator[pd.DataFrame], calendar: np.ndarray
) -> Iterator[pd.DataFrame]:
    """Sum a partition's series as unit vectors, yielding one row per calendar index (`place`)."""
    total = np.zeros(len(calendar))
    for batch in batches:
        total += to_unit_vectors(
            align_to_calendar(batch["days"], batch["returns"], calendar)
        ).sum(axis=0)
    yield pd.DataFrame({"place": np.arange(len(total)), "total": total})


def partial_gram_matrix(
    batches: Iterator[pd.DataFrame], calendar: np.ndarray
) -> Iterator[pd.DataFrame]:
    """Compute the Gram matrix of a partition's returns, with one row of `sums` per day (`line`).

    An extra final row holds the sum of each day's returns.
    """
    sums = np.zeros((len(calendar) + 1, len(calendar)))
    for batch in batches:
        matrix = np.nan_to_num(
            align_to_calendar(batch["days"], batch["returns"], calendar)
        )
        sums[:-1] += matrix.T @ matrix
        sums[-1] += matrix.sum(axis=0)
    yield pd.DataFrame({"line": range(len(sums)), "sums": list(sums)})


def pairwise_correlations(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Count each row pair's common days and compute the correlation over them (0 if constant)."""
    overlap = ~np.isnan(a) & ~np.isnan(b)
    has_variance = np.ones(len(a), dtype=bool)
    for matrix in (a, b):
        row_min = matrix.min(axis=1, where=overlap, initial=np.inf)
        has_variance &= row_min < matrix.max(axis=1, where=overlap, initial=-np.inf)
    a, b = (center_rows(np.where(overlap, matrix, np.nan)) for matrix in (a, b))
    norm_product = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    correlation = np.divide(
        (a * b).sum(axis=1), norm_product, out=np.zeros(len(a)), where=has_variance
    )
    return pd.DataFrame(
        {"common_days": overlap.sum(axis=1), "correlation": correlation}
    )


def cross_polytope_hash(projections: np.ndarray) -> np.ndarray:
    """Encode the index and sign of the largest-magnitude projection along the last axis."""
    return np.concatenate([projections, -projections], axis=-1).argmax(axis=-1)


def compute_lsh_signatures(
    vectors: np.ndarray,
    shift: np.ndarray,
    num_bands: int,
    num_hashes: int,
    num_directions: int,
    seed: int,
) -> pd.DataFrame:
    """Compute each row's SimHash sketch and, after subtracting `shift`, its LSH bucket per band."""
    rng = np.random.default_rng(seed)
    num_days = vectors.shape[1]
    signs = vectors @ rng.standard_normal((num_days, SKETCH_BITS)) > 0
    sketches = np.packbits(signs, axis=1).view(np.int64)
    radix_weights = (2 * num_directions) ** np.arange(num_hashes)
    buckets = np.empty((len(vectors), num_bands), dtype=np.int64)
    shifted = vectors - shift
    for band in range(num_bands):
        axes = rng.standard_normal((num_days, num_hashes * num_directions))
        # Normalize the directions: even a slightly longer one would be the argmax far more often.
        projections = shifted @ (axes / np.linalg.norm(axes, axis=0))
        buckets[:, band] = (
            cross_polytope_hash(projections.reshape(-1, num_hashes, num_directions))
            @ radix_weights
        )
    return pd.DataFrame({"buckets": list(buckets), "sketch": list(sketches)})


def fit_garch(
    returns: pd.Series, max_persistence: float, refinements: int
) -> pd.DataFrame:
    """Fit GARCH(1,1) to each series by quasi maximum likelihood with variance targeting.

    Runs a grid search over persistence (alpha + beta) and the ratio alpha / persistence: first a
    coarse grid, then successively finer grids around each series' best parameters.
    """
    positions = returns.map(lambda values: np.arange(len(values)))
    matrix = align_to_calendar(positions, returns, np.arange(returns.map(len).max()))
    observed = ~np.isnan(matrix)
    squared_residuals = center_rows(matrix) ** 2
    variance = squared_residuals.sum(axis=1) / observed.sum(axis=1)
    shocks = squared_residuals / np.where(variance > 0, variance, 1.0)[:, None]

    def run_garch_filter(candidates: np.ndarray) -> tuple[np.ndarray, ...]:
        persistence = candidates[..., 0] * max_persistence
        alpha = persistence * candidates[..., 1]
        variance_ratio = np.ones_like(alpha)
        loss = np.zeros_like(alpha)
        for shock, is_observed in zip(
            shocks.T[..., None], observed.T[..., None], strict=True
        ):
            loss += is_observed * (np.log(variance_ratio) + shock / variance_ratio)
            next_ratio = (
                1 - persistence + alpha * shock + (persistence - alpha) * variance_ratio
            )
            variance_ratio = np.where(is_observed, next_ratio, variance_ratio)
        return loss, alpha, persistence, variance_ratio

    def select_best(candidates: np.ndarray) -> np.ndarray:
        return candidates[
            np.arange(len(candidates)),
            run_garch_filter(candidates)[0].argmin(axis=1),
            None,
        ]

    best = select_best(np.tile(_COARSE_GRID, (len(matrix), 1, 1)))
    for refinement in range(refinements):
        best = select_best(
            (
                best + _NEIGHBOUR_OFFSETS * _INITIAL_STEP_SIZE * _STEP_DECAY**refinement
            ).clip(0, 1)
        )
    _, alpha, persistence, variance_ratio = (
        column[:, 0] for column in run_garch_filter(best)
    )
    return pd.DataFrame(
        {
            "omega": variance * (1 - persistence),
            "alpha": alpha,
            "beta": persistence - alpha,
            "long_run_volatility": np.sqrt(variance),
            "forecast_volatility": np.sqrt(variance * variance_ratio),
        }
    )
