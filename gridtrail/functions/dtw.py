"""Dynamic time warping kernels (numpy), used inside Spark tasks.

Cost ``c(i, j) = (b[i] - a[j])**2`` with ``i`` over the route ``b`` and ``j``
over the trip ``a``; ``D(0, 0) = c(0, 0)`` and
``D(i, j) = c(i, j) + min(D(i-1, j-1), D(i-1, j), D(i, j-1))`` over the cells
that exist.  The distance is ``D(m-1, n-1)`` with no square root and no band
(Sakoe and Chiba, 1978).

The matrix is filled one anti-diagonal at a time, each diagonal vectorised
across all routes at once; every cell is computed with exactly the same
operations as the cell-by-cell recurrence, so results are bit-identical to
it.  Only the last diagonals are kept; alignments also keep costs at intervals
and one byte a cell between two of them.
"""

from __future__ import annotations

import math

import numpy as np


def distances_to_routes(a: np.ndarray, routes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """DTW distance of ``a`` to each route.

    ``routes`` is an ``(R, M)`` array of route values padded on the right
    (padding is never read into a result), ``lengths`` the true length of
    each route.  Returns ``R`` distances; NaN where ``a`` or a route is empty.

    Three diagonal buffers are rotated; each step writes its diagonal's cells
    and resets the two cells just outside it, which are the only other cells
    the next two steps read, so no buffer is ever refilled whole.
    """
    n = len(a)
    r_count, m_max = routes.shape if routes.ndim == 2 else (0, 0)
    out = np.full(r_count, np.nan)
    if n == 0 or r_count == 0 or m_max == 0:
        return out
    a = np.ascontiguousarray(a, dtype=float)
    routes = np.ascontiguousarray(routes, dtype=float)
    # Diagonal buffers are indexed by i + 1; cells outside a diagonal hold +inf.
    bufs = [np.full((r_count, m_max + 2), np.inf) for _ in range(3)]
    finish = lengths + n - 2  # diagonal holding D(m-1, n-1) per route
    pending = lengths > 0
    last_diag = int(finish[pending].max()) if pending.any() else -1
    for d in range(min(m_max + n - 1, last_diag + 1)):
        prev2, prev1, cur = bufs[(d + 1) % 3], bufs[(d + 2) % 3], bufs[d % 3]
        i_lo = max(0, d - n + 1)
        i_hi = min(d, m_max - 1)
        cost = routes[:, i_lo : i_hi + 1] - a[d - i_hi : d - i_lo + 1][::-1]
        cost *= cost
        if d == 0:
            cur[:, 1] = cost[:, 0]
        else:
            best = np.minimum(prev2[:, i_lo : i_hi + 1], prev1[:, i_lo : i_hi + 1])
            np.minimum(best, prev1[:, i_lo + 1 : i_hi + 2], out=best)
            np.add(cost, best, out=cur[:, i_lo + 1 : i_hi + 2])
        cur[:, i_lo] = np.inf
        cur[:, i_hi + 2] = np.inf
        done = np.nonzero(pending & (finish == d))[0]
        if done.size:
            out[done] = cur[done, lengths[done]]
    return out


def paired_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """DTW distance of each column of ``a`` to the same column of ``b``; both have the shape (entries, pairs)."""
    n, pairs = a.shape
    a, b = np.ascontiguousarray(a[::-1]), np.ascontiguousarray(b)
    # Diagonals are indexed by i + 1; cells outside a diagonal hold +inf.
    before2, before1, here = (np.full((n + 2, pairs), np.inf) for _ in range(3))
    before2[0] = 0  # leads to the first cell at no cost
    for d in range(2 * n - 1):
        low, high = max(0, d - n + 1), min(d, n - 1)
        cost = b[low : high + 1] - a[n - 1 - d + low : n - d + high]
        cost *= cost
        best = np.minimum(before1[low : high + 1], before1[low + 1 : high + 2])
        np.minimum(best, before2[low : high + 1], out=best)
        np.add(cost, best, out=here[low + 1 : high + 2])
        here[low], here[high + 2] = np.inf, np.inf
        before2, before1, here = before1, here, before2
    return before1[n]


# Trips scored together in one vectorised sweep, and how unequal their
# lengths may be (padding cells are computed but never read into a result).
TRIP_GROUP = 32
LENGTH_SLACK = 1.5


def _group_distances(trips: list[np.ndarray], routes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``(len(trips), R)`` distances of non-empty trips of similar length.

    ``routes`` must be sorted by length, longest first: a diagonal whose
    cells all lie beyond a route's end cannot reach that route's result, so
    each step only advances the prefix of routes still longer than the
    diagonal's first row.
    """
    g = len(trips)
    r_count, m_max = routes.shape
    n_t = np.array([len(t) for t in trips])
    n_max = int(n_t.max())
    a = np.zeros((g, n_max))
    for k, t in enumerate(trips):
        a[k, : len(t)] = t
    out = np.full((g, r_count), np.nan)
    bufs = [np.full((g, r_count, m_max + 2), np.inf) for _ in range(3)]
    finish = n_t[:, None] + lengths[None, :] - 2
    pending = np.broadcast_to(lengths[None, :] > 0, finish.shape)
    if not pending.any():
        return out
    last_diag = int(finish[pending].max())
    route_rows = routes[None, :, :]
    # Number of routes longer than i, for every row i (lengths sorted descending).
    longer = np.searchsorted(-lengths, -np.arange(m_max + 1), side="left")
    for d in range(last_diag + 1):
        prev2, prev1, cur = bufs[(d + 1) % 3], bufs[(d + 2) % 3], bufs[d % 3]
        i_lo = max(0, d - n_max + 1)
        i_hi = min(d, m_max - 1)
        r = int(longer[i_lo])
        if r == 0:
            break
        cost = route_rows[:, :r, i_lo : i_hi + 1] - a[:, d - i_hi : d - i_lo + 1][:, None, ::-1]
        cost *= cost
        if d == 0:
            cur[:, :r, 1] = cost[:, :, 0]
        else:
            best = np.minimum(prev2[:, :r, i_lo : i_hi + 1], prev1[:, :r, i_lo : i_hi + 1])
            np.minimum(best, prev1[:, :r, i_lo + 1 : i_hi + 2], out=best)
            np.add(cost, best, out=cur[:, :r, i_lo + 1 : i_hi + 2])
        cur[:, :r, i_lo] = np.inf
        cur[:, :r, i_hi + 2] = np.inf
        tt, rr = np.nonzero(pending[:, :r] & (finish[:, :r] == d))
        if tt.size:
            out[tt, rr] = cur[tt, rr, lengths[rr]]
    return out


def distances_for_trips(
    trips: list[np.ndarray], routes: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """``(len(trips), R)`` DTW distances of many trips to every route.

    Trips are sorted by length and swept in groups of similar length, so one
    vectorised anti-diagonal step advances up to ``TRIP_GROUP`` trips against
    all routes at once.  Empty trips give NaN rows.  Every cell is computed
    with the same operations as the cell-by-cell recurrence.
    """
    out = np.full((len(trips), routes.shape[0] if routes.ndim == 2 else 0), np.nan)
    if out.size == 0 or routes.shape[1] == 0:
        return out
    by_length = np.argsort(-lengths, kind="stable")
    routes, lengths = routes[by_length], lengths[by_length]
    sorted_out = np.full_like(out, np.nan)
    order = sorted((k for k, t in enumerate(trips) if len(t)), key=lambda k: len(trips[k]))
    start = 0
    while start < len(order):
        stop = start + 1
        n_min = len(trips[order[start]])
        while (
            stop < len(order)
            and stop - start < TRIP_GROUP
            and len(trips[order[stop]]) <= LENGTH_SLACK * n_min + 8
        ):
            stop += 1
        members = order[start:stop]
        sorted_out[members] = _group_distances([trips[k] for k in members], routes, lengths)
        start = stop
    out[:, by_length] = sorted_out
    return out


# Steps back from a cell: to the row before, the column before, or both.  Of
# equally cheap ones the first is taken.
BACK = ((1, 0), (0, 1), (1, 1))


# Bytes of steps that an alignment keeps without working any of them out twice.
STEP_BYTES = 1 << 26


def _advance(
    a: np.ndarray, b: np.ndarray, costs: list[np.ndarray], first: int, last: int, steps: np.ndarray | None = None
) -> list[np.ndarray]:
    """Fill the diagonals from ``first`` up to, without, ``last``.

    ``costs`` has the two diagonals before and a third array to write to, by ``i + 1`` with
    infinity outside a diagonal; the arrays that come back are those for the next diagonals.  In ``steps``
    each cell gets the number of the step of ``BACK`` that leads to it at the least cost.
    """
    n, m = len(a), len(b)
    before2, before1, here = costs
    for d in range(first, last):
        low, high = max(0, d - n + 1), min(d, m - 1)
        cost = b[low : high + 1] - a[d - high : d - low + 1][::-1]
        cost *= cost
        if d:
            up, left, both = before1[low : high + 1], before1[low + 1 : high + 2], before2[low : high + 1]
            best = np.minimum(up, left)
            if steps is not None:
                step = steps[d - first, low : high + 1]
                np.less(left, up, out=step.view(bool))
                step[both < best] = 2
            cost += np.minimum(best, both, out=best)
        here[low], here[high + 2] = np.inf, np.inf
        here[low + 1 : high + 2] = cost
        before2, before1, here = before1, here, before2
    return [before2, before1, here]


def warping_path(a: np.ndarray, b: np.ndarray, step_bytes: int = STEP_BYTES) -> np.ndarray:
    """Cells ``(i, j)`` of the warping path from ``(0, 0)`` to ``(m-1, n-1)``, one a row.

    A first sweep keeps the costs at intervals.  The way back works out the steps of one interval
    at a time from there.  Apart from the path itself that takes at most ``step_bytes``, or
    ``8 * m * sqrt(m + n)`` bytes if that is more.
    """
    n, m = len(a), len(b)
    if n == 0 or m == 0:
        return np.empty((0, 2), dtype=np.int32)
    diagonals = m + n - 1
    every = max(step_bytes // m, 4 * math.isqrt(diagonals) + 1)
    costs, kept = [np.full(m + 2, np.inf) for _ in range(3)], []
    for first in range(0, diagonals, every):
        kept.append([c.copy() for c in costs[:2]])
        if first + every < diagonals:
            costs = _advance(a, b, costs, first, first + every)
    i, j = m - 1, n - 1
    path = np.empty((diagonals, 2), dtype=np.int32)
    at, first = diagonals - 1, diagonals
    path[at] = i, j
    while i or j:
        if i + j < first:
            first = (i + j) // every * every
            steps = np.zeros((i + j + 1 - first, m), dtype=np.uint8)
            _advance(a, b, [*kept.pop(), np.full(m + 2, np.inf)], first, i + j + 1, steps)
        up, left = BACK[steps[i + j - first, i]] if i and j else (int(i > 0), int(j > 0))
        i, j, at = i - up, j - left, at - 1
        path[at] = i, j
    return path[at:]
