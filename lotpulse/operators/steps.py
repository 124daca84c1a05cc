"""Step (level shift) detection over roughly one day of a single sensor's data.

Levels are normalized to fractions of the sensor's range, and times are in minutes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

# Maps each fit's window half-width in minutes to the degree of its polynomial trend.
# The short window is unaffected by distant surges; the long one is more robust to noise.
FITS = {30: 1, 60: 2, 180: 3}

_MIN_POINTS_PER_SIDE = 4
_MAX_GAP = 20

# In multiples of sensor noise: a fit's maximum residual standard error, and the spike threshold.
_MAX_SCATTER, _SPIKE = 1.4, 4.0

# As fractions of the step size: the minimum change between consecutive points, the minimum
# estimate from the shortest fit, and the change in any peer group at which a step is rejected.
_AT_ONCE, _IN_SHORTEST, _IN_PEERS = 0.5, 0.7, 0.75

# Ridge penalty that shrinks peer coefficients unless they substantially improve the fit.
_PEER_PENALTY = 0.002
_NOISE_FLOOR = 1e-4


@dataclass(frozen=True)
class LevelShift:
    """A shift of `size` from `level`, first seen at `minute`; `strength` is in standard errors."""

    minute: int
    level: float
    size: float
    strength: float


@dataclass(frozen=True)
class LevelSeries:
    """A sensor's `levels` at ascending `minutes`, with one column in `peers` per peer group."""

    minutes: np.ndarray
    levels: np.ndarray
    peers: np.ndarray

    def steps(self, min_size: float, min_strength: float) -> list[LevelShift]:
        """Return the steps not explained by a smooth trend or by peers, strongest first."""
        active = self._where(~self._is_frozen())
        if len(active.levels) < 2 * _MIN_POINTS_PER_SIDE:
            return []
        # The median absolute difference of two i.i.d. normal values is 0.954 standard deviations.
        noise = np.median(np.abs(np.diff(active.levels))) / 0.954 + _NOISE_FLOOR
        medians = np.full(len(active.levels), np.nan)
        medians[1:-1] = np.sort(
            [active.levels[:-2], active.levels[1:-1], active.levels[2:]], axis=0
        )[1]
        despiked = active._where(~(np.abs(active.levels - medians) >= _SPIKE * noise))

        candidates = despiked._steps_at(despiked._jumps(min_size), noise, min_size)
        accepted = []
        for step in sorted(candidates, key=lambda step: -step.strength):
            same_direction = (other for other in accepted if other.size * step.size > 0)
            is_distinct = all(
                abs(other.minute - step.minute) > min(FITS) for other in same_direction
            )
            if is_distinct and step.strength >= min_strength:
                accepted.append(step)
        return accepted

    def _where(self, mask: np.ndarray) -> LevelSeries:
        return LevelSeries(self.minutes[mask], self.levels[mask], self.peers[mask])

    def _is_frozen(self) -> np.ndarray:
        """Return a boolean mask of the points in runs of three or more equal levels."""
        run_ids = np.cumsum(np.abs(np.diff(self.levels, prepend=np.inf)) > 1e-9)
        return np.bincount(run_ids)[run_ids] >= 3

    def _jumps(self, min_size: float) -> np.ndarray:
        """Return the indices of candidate change points, where an abrupt change is sustained."""
        deltas = np.diff(self.levels, prepend=np.nan)
        means = pd.Series(self.levels).rolling(3).mean().to_numpy()
        mean_shifts = np.full(len(means), np.nan)
        mean_shifts[1:-2] = (means[3:] - means[:-3]) * np.sign(deltas[1:-2])
        within_max_gap = np.diff(self.minutes, prepend=-np.inf) <= _MAX_GAP
        return np.flatnonzero(
            within_max_gap
            & (np.minimum(abs(deltas), mean_shifts) >= _AT_ONCE * min_size)
        )

    def _steps_at(
        self, indices: np.ndarray, noise: float, min_size: float
    ) -> list[LevelShift]:
        """Fit a step just before each index and return one `LevelShift` per valid fit."""
        shifts = []
        shortest_fit_size = np.full(len(indices), np.nan)
        for reach in FITS:
            if not len(indices):
                break
            (level, size, variance, residual_std), squared_errors = self._fit(
                indices, reach, noise
            )
            shortest_fit_size = np.where(
                np.isnan(shortest_fit_size), size, shortest_fit_size
            )
            delta = self.levels[indices] - self.levels[indices - 1]
            is_valid_fit = (
                (np.abs(size) >= min_size)
                & (residual_std <= _MAX_SCATTER * noise)
                & (delta / size >= _AT_ONCE)
                & (shortest_fit_size / size >= _IN_SHORTEST)
            )
            for i in np.flatnonzero(is_valid_fit):
                index = indices[i]
                if (self._peer_changes(index) / size[i] < _IN_PEERS).all():
                    local_rmse = self._close_scatter(index, reach, squared_errors[i])
                    strength = abs(size[i]) / (
                        max(noise, local_rmse) * np.sqrt(variance[i])
                    )
                    shifts.append(
                        LevelShift(
                            int(self.minutes[index]), level[i], size[i], strength
                        )
                    )
            # Prune candidates whose shortest-fit estimate is too small for any longer fit to pass.
            is_candidate = ~(
                shortest_fit_size * np.sign(delta) < _IN_SHORTEST * min_size
            )
            indices = indices[is_candidate]
            shortest_fit_size = shortest_fit_size[is_candidate]
        return shifts

    def _peer_changes(self, index: int) -> np.ndarray:
        """Return each peer group's change in level around the step just before `index`."""
        bounds = (
            self.minutes[index - 1 : index + 1].mean()
            + np.array([-_MAX_GAP, _MAX_GAP]) / 2
        )
        return np.ravel(
            [np.diff(np.interp(bounds, self.minutes, peer)) for peer in self.peers.T]
        )

    def _close_scatter(
        self, index: int, reach: int, squared_errors: np.ndarray
    ) -> float:
        """Return the RMSE of the points nearest a step, given the squared errors within `reach`."""
        distances = np.abs(self.minutes - self.minutes[index - 1 : index + 1].mean())
        distances = distances[distances <= reach]
        num_nearest = max(10, np.sum(distances < min(FITS) / 2))
        return np.sqrt(np.mean(squared_errors[np.argsort(distances)[:num_nearest]]))

    def _fit(
        self, indices: np.ndarray, reach: int, noise: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Regress the levels on a step, a polynomial trend and peer levels, for all indices at once.

        Returns two arrays. The first has four rows: level, step size, its unscaled variance and
        residual standard error, all NaN where either side has too few points. The second has one
        row of squared errors per fit.
        """
        centres = (self.minutes[indices - 1] + self.minutes[indices]) / 2
        start = np.searchsorted(self.minutes, centres - reach)
        end = np.searchsorted(self.minutes, centres + reach, side="right")
        can_fit = np.minimum(indices - start, end - indices) >= _MIN_POINTS_PER_SIDE
        positions = np.arange((end - start).max())
        fits = np.full((4, len(indices)), np.nan)
        all_squared_errors = np.zeros((len(indices), len(positions)))
        if not can_fit.any():
            return fits, all_squared_errors
        indices, centres, start, end = (
            array[can_fit, None] for array in (indices, centres, start, end)
        )

        # Zero-pad the windows to a common width; the padding does not affect any sum.
        in_window = start + positions < end
        window = np.minimum(start + positions, end - 1)
        offsets = self.minutes[window] - centres
        levels = self.levels[window] * in_window
        trend_basis = np.polynomial.polynomial.polyvander(offsets / reach, FITS[reach])
        design_matrix = np.dstack(
            [offsets > 0, trend_basis, self.peers[window] - self.peers[indices]]
        )
        design_matrix[~in_window] = 0
        transposed = np.ascontiguousarray(design_matrix.swapaxes(1, 2))
        penalty = np.diag(
            [1e-9] * (1 + trend_basis.shape[2]) + [_PEER_PENALTY] * self.peers.shape[1]
        )

        # M-estimation by iteratively reweighted least squares: each pass downweights outliers.
        weights = np.ones(levels.shape)
        for _ in range(5):
            weighted = transposed * weights[:, None]
            normal_matrix = weighted @ design_matrix + penalty
            coefficients = np.linalg.solve(normal_matrix, weighted @ levels[..., None])
            squared_errors = np.square(levels - (design_matrix @ coefficients)[..., 0])
            weights = 1 / (1 + np.square(squared_errors / (3 * noise) ** 2))

        residual_std = np.sqrt(
            squared_errors.sum(axis=1)
            / (in_window.sum(axis=1) - trend_basis.shape[2] - 2)
        )
        size = coefficients[:, 0, 0]
        level = coefficients[:, 1, 0]
        fits[:, can_fit] = (
            level,
            size,
            np.linalg.inv(normal_matrix)[:, 0, 0],
            residual_std,
        )
        all_squared_errors[can_fit] = squared_errors
        return fits, all_squared_errors
