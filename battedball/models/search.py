"""Hyperparameter search: random sampling at first, then Bayesian optimization.

A trial is a point in the unit hypercube with one coordinate per hyperparameter. This module only
handles the small set of completed trials; the trials themselves run as Spark fits.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np

_NUM_CANDIDATES = 2000
_LENGTH_SCALES = (0.25, 0.5, 1.0, 2.0, 4.0)
_NOISE_LEVELS = (0.001, 0.03, 0.3)


@dataclass(frozen=True)
class IntRange:
    """Integers from ``low`` to ``high``, inclusive."""

    low: int
    high: int

    def at(self, position: float) -> int:
        return min(self.low + int(position * (self.high - self.low + 1)), self.high)


@dataclass(frozen=True)
class FloatRange:
    """Real numbers from ``low`` to ``high``, on a linear or logarithmic scale."""

    low: float
    high: float
    log: bool = False

    def at(self, position: float) -> float:
        if self.log:
            return float(self.low * (self.high / self.low) ** position)
        return float(self.low + position * (self.high - self.low))


@dataclass(frozen=True)
class Choice:
    """A categorical hyperparameter with unordered values."""

    values: Sequence

    def at(self, position: float) -> object:
        return self.values[IntRange(0, len(self.values) - 1).at(position)]


SearchSpace = Mapping[str, IntRange | FloatRange | Choice]


def override_ranges(
    spaces: Mapping[str, SearchSpace], overrides: Mapping[str, Sequence]
) -> dict[str, SearchSpace]:
    """Return the search spaces with new ``[low, high]`` bounds or choices for the named dimensions."""
    if unknown := set(overrides).difference(*spaces.values()):
        raise ValueError(f"no family is tuned over {sorted(unknown)}")

    def apply_override(
        dimension: IntRange | FloatRange | Choice, override: Sequence | None
    ) -> IntRange | FloatRange | Choice:
        if override is None:
            return dimension
        if isinstance(dimension, Choice):
            return Choice(tuple(override))
        return replace(dimension, low=min(override), high=max(override))

    return {
        family: {
            name: apply_override(dimension, overrides.get(name))
            for name, dimension in space.items()
        }
        for family, space in spaces.items()
    }


def decode_params(space: SearchSpace, point: np.ndarray) -> dict[str, object]:
    """Convert a point in the unit hypercube to hyperparameter values."""
    return {
        name: space[name].at(position)
        for name, position in zip(space, point, strict=True)
    }


def _encode_points(space: SearchSpace, points: np.ndarray) -> np.ndarray:
    """Encode points for the kernel, one-hot encoding choices so that their values are 1 apart."""
    columns = []
    for dimension, positions in zip(space.values(), points.T, strict=True):
        if isinstance(dimension, Choice):
            num_choices = len(dimension.values)
            columns.append(
                np.eye(num_choices)[(positions * num_choices).astype(int)]
                / math.sqrt(2)
            )
        else:
            columns.append(positions[:, None])
    return np.hstack(columns)


def _matern_kernel(
    left: np.ndarray, right: np.ndarray, length_scale: float
) -> np.ndarray:
    distance = (
        math.sqrt(5)
        * np.linalg.norm(left[:, None] - right[None], axis=2)
        / length_scale
    )
    return (1 + distance + distance**2 / 3) * np.exp(-distance)


def _filter_untried(
    space: SearchSpace, tried_points: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return the candidates with untried hyperparameters, or all of them if none is new."""
    tried_params = [decode_params(space, point) for point in tried_points]
    is_new = [decode_params(space, point) not in tried_params for point in candidates]
    return candidates[is_new] if any(is_new) else candidates


def suggest_next_point(
    space: SearchSpace,
    tried_points: np.ndarray,
    scores: Sequence[float],
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the point with the highest expected improvement under a Gaussian process of the scores.

    See Snoek, Larochelle and Adams, "Practical Bayesian Optimization of Machine Learning
    Algorithms", 2012.
    """
    observed = _encode_points(space, tried_points)
    targets = (np.asarray(scores) - np.mean(scores)) / (np.std(scores) or 1.0)

    def neg_log_likelihood(covariance: np.ndarray) -> float:
        return (
            targets @ np.linalg.solve(covariance, targets)
            + np.linalg.slogdet(covariance)[1]
        )

    kernels = [
        (
            scale,
            _matern_kernel(observed, observed, scale) + noise * np.eye(len(observed)),
        )
        for scale in _LENGTH_SCALES
        for noise in _NOISE_LEVELS
    ]
    length_scale, covariance = min(
        kernels, key=lambda kernel: neg_log_likelihood(kernel[1])
    )
    candidates = _filter_untried(
        space, tried_points, rng.random((_NUM_CANDIDATES, len(space)))
    )
    cross_covariance = _matern_kernel(
        observed, _encode_points(space, candidates), length_scale
    )
    weights = np.linalg.solve(covariance, cross_covariance)
    mean_gain = weights.T @ targets - targets.max()
    posterior_std = np.sqrt(
        np.maximum(1 - (weights * cross_covariance).sum(axis=0), 1e-12)
    )
    normal = NormalDist()
    expected_improvement = posterior_std * [
        z * normal.cdf(z) + normal.pdf(z) for z in mean_gain / posterior_std
    ]
    return candidates[np.argmax(expected_improvement)]
