"""Banded alignment of two sequences of words."""

import numpy as np

_UNREACHED = -(2**40)
_MAX_COMPARISONS = 2**18


def edit_distance(source: np.ndarray, target: np.ndarray, max_edits: int) -> int | None:
    """Return the Levenshtein distance between two sequences, or None if it exceeds ``max_edits``.

    The band around the main diagonal widens by one per edit, and only the furthest point on each diagonal
    is kept (Ukkonen's algorithm). The cost is therefore quadratic in the distance rather than the length.
    """
    final_diagonal = len(target) - len(source)
    if abs(final_diagonal) > max_edits:
        return None
    # Distinct sentinels terminate every run of matches at the end of either sequence.
    left = np.append(source.astype(np.int64), -1)
    right = np.append(target.astype(np.int64), -2)
    furthest = np.full(2 * max_edits + 3, _UNREACHED)
    furthest[max_edits + 1] = -1
    for edits in range(max_edits + 1):
        remaining = max_edits - edits
        band = np.arange(
            max(-edits, final_diagonal - remaining, -len(source)),
            min(edits, final_diagonal + remaining, len(target)) + 1,
        )
        idx = band + max_edits + 1
        rows = np.maximum(
            np.maximum(furthest[idx], furthest[idx + 1]) + 1, furthest[idx - 1]
        )
        furthest[idx] = _extend_diagonals(
            left,
            right,
            np.minimum(rows, np.minimum(len(source), len(target) - band)),
            band,
        )
        if furthest[final_diagonal + max_edits + 1] == len(source):
            return edits
    return None


def _extend_diagonals(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, band: np.ndarray
) -> np.ndarray:
    """Advance along each diagonal to the first mismatch."""
    active = np.flatnonzero(left[rows] == right[rows + band])
    window_size = 32
    while len(active):
        window_size = max(min(4 * window_size, _MAX_COMPARISONS // len(active)), 1)
        positions = rows[active, None] + np.arange(window_size)
        mismatches = left.take(positions, mode="clip") != right.take(
            positions + band[active, None], mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        rows[active] += np.where(has_mismatch, mismatches.argmax(axis=1), window_size)
        active = active[~has_mismatch]
    return rows
