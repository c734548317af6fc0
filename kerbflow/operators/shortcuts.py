"""Simplify short tracks to the fewest points from which the rest can be interpolated in time.

A *shortcut* connects two points if linear interpolation in time reproduces every intermediate point
within the tolerance. The optimal simplification is a shortest path in the shortcut graph (Imai and
Iri, 1988). Each skipped point constrains the velocity to a disc. Inscribed and circumscribed
polygons of those discs accept or reject almost all shortcuts in constant time, and the rest are
checked point by point.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_NUM_AXES = 4
_ROTATIONS = np.exp(-1j * np.pi * np.arange(_NUM_AXES) / _NUM_AXES)[:, None]
# Centre-to-side distances of a unit disc's inscribed and circumscribed polygons.
_APOTHEMS = np.array([np.cos(np.pi / 2 / _NUM_AXES) - 1e-6, 1 + 1e-6])[:, None, None]
_POINTS_PER_CHUNK = 4096


def simplify_track(track: Column, tolerance: float) -> Column:
    """Simplify a non-empty, time-ordered array of ``n``, ``micros``, ``x`` and ``y`` structs.

    Time and memory can be quadratic in the array length, so callers should keep it bounded.
    """

    def simplify_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tracks in filter(len, batches):
            chunk_ids = tracks.offsets.to_numpy()[:-1] // _POINTS_PER_CHUNK
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(tracks)]
            ):
                yield _simplify_track_batch(tracks[start:end], tolerance)

    return arrow_udf(
        simplify_batches, "array<struct<n: long, micros: long, x: double, y: double>>"
    )(track)


def _simplify_track_batch(tracks: pa.Array, tolerance: float) -> pa.Array:
    points = tracks.flatten()
    sizes = tracks.value_lengths().to_numpy()
    offsets = np.append(0, np.cumsum(sizes))
    times, x, y = (points.field(name).to_numpy() for name in ("micros", "x", "y"))
    shortcuts = _find_valid_shortcuts(
        times, x + 1j * y, np.repeat(offsets[1:], sizes), tolerance
    )
    path_indices = _find_shortest_path_points(shortcuts, offsets[:-1], offsets[1:] - 1)
    return pa.ListArray.from_arrays(
        np.searchsorted(path_indices, offsets), points.take(path_indices)
    )


def _find_valid_shortcuts(
    times: np.ndarray, coords: np.ndarray, track_end: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask where ``[i, k]`` marks a valid shortcut from point ``i`` to ``i + k + 1``."""
    starts = np.arange(len(times))
    high = np.full((len(_APOTHEMS), _NUM_AXES, len(times)), np.inf)
    low, columns = -high, []
    while len(starts):
        step = len(columns) + 1
        is_feasible = (starts + step < track_end[starts]) & (low[1] <= high[1]).all(
            axis=0
        )
        starts, low, high = (
            array.compress(is_feasible, axis=-1) for array in (starts, low, high)
        )
        elapsed = times[starts + step] - times[starts]
        velocity = (
            (coords[starts + step] - coords[starts]) / elapsed * _ROTATIONS
        ).real
        is_valid, maybe_valid = ((low <= velocity) & (velocity <= high)).all(axis=1)
        needs_check = maybe_valid & ~is_valid
        is_valid[needs_check] = (
            _max_interpolation_errors(times, coords, starts[needs_check], step)
            <= tolerance
        )
        columns.append(np.zeros(len(times), bool))
        columns[-1][starts] = is_valid
        margin = _APOTHEMS * (tolerance / elapsed)
        low, high = np.maximum(low, velocity - margin), np.minimum(
            high, velocity + margin
        )
    return np.column_stack(columns)


def _max_interpolation_errors(
    times: np.ndarray, coords: np.ndarray, starts: np.ndarray, step: int
) -> np.ndarray:
    indices = starts + np.arange(step)[:, None]
    ends = starts + step
    fraction = (times[indices] - times[starts]) / (times[ends] - times[starts])
    return np.abs(
        coords[starts] + (coords[ends] - coords[starts]) * fraction - coords[indices]
    ).max(axis=0)


def _find_shortest_path_points(
    shortcuts: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Search all tracks breadth-first at once and return the indices of one shortest path each."""
    predecessors = np.full(len(shortcuts), -1)
    predecessors[sources] = frontier = sources
    while len(frontier):
        rows, num_skipped = np.nonzero(shortcuts[frontier])
        successors = frontier[rows] + num_skipped + 1
        unvisited = predecessors[successors] < 0
        predecessors[successors[unvisited]] = frontier[rows[unvisited]]
        frontier = np.unique(successors[unvisited])
    on_path = np.zeros(len(shortcuts), bool)
    while len(targets := targets[~on_path[targets]]):
        on_path[targets] = True
        targets = predecessors[targets]
    return np.flatnonzero(on_path)
