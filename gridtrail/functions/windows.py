"""Feature windows over a trip's compressed path.

A window is first a list of *positions*: given the number of entries ``n`` of a
path, which entries belong to it, 0-based and in output order.  Positions need
no path, so a job can find out where the wanted entries lie before it gathers
any (:func:`gridtrail.operators.trips.windowed_trips`).  The ``*_window``
functions apply the same positions to a path held as an array.

With ``m = (n - 1) div 2`` the (lower) midpoint, ``q = max(middle div 2 - 1, 0)``
is the half-width of a middle window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _listed(positions: list[Column]) -> Column:
    return F.array(*positions) if positions else F.array().cast("array<int>")


def _where_at_least(n: Column, least: int, positions: list[Column]) -> Column:
    return F.when(n >= F.lit(least), _listed(positions)).otherwise(_listed([]))


def _half_width(middle: int) -> int:
    return max(middle // 2 - 1, 0)


def _midpoint(n: Column) -> Column:
    return F.floor((n - F.lit(1)) / F.lit(2)).cast("int")


def _front(quantity: int, pos: int = 0) -> list[Column]:
    return [F.lit(pos + k) for k in range(quantity)]


def _back(n: Column, quantity: int) -> list[Column]:
    return [(n - F.lit(quantity - k)).cast("int") for k in range(quantity)]


def _middle(n: Column, middle: int) -> list[Column]:
    q = _half_width(middle)
    steps = [*range(-q, 0), 0, *range(2 - q, 2)]
    return [_midpoint(n) + F.lit(step) for step in steps]


def front_positions(n: Column, pos: int = 0, quantity: int = 3) -> Column:
    """Positions ``pos .. pos + quantity - 1`` that exist."""
    return F.filter(_listed(_front(quantity, pos)), lambda p: p < n)


def back_positions(n: Column, quantity: int = 2) -> Column:
    """The last ``quantity`` positions in forward order (fewer for shorter paths)."""
    return F.filter(_listed(_back(n, quantity)), lambda p: p >= F.lit(0))


def middle_positions(n: Column, middle: int = 6) -> Column:
    """The default middle window of the destination features.

    Positions ``m-q .. m-1``, then ``m``, then ``m-q+2 .. m+1``: for ``q >= 2``
    the right part starts before the centre and repeats entries (of ten
    entries and with ``middle = 6`` it gives ``2, 3, 4, 4, 5``).  Empty for
    paths with fewer than ``middle`` entries.
    """
    return _where_at_least(n, middle, _middle(n, middle))


def centred_middle_positions(n: Column, middle: int = 6) -> Column:
    """Positions ``m - q .. m + q``; empty for paths with fewer than ``middle`` entries."""
    q = _half_width(middle)
    return _where_at_least(n, middle, [_midpoint(n) + F.lit(k) for k in range(-q, q + 1)])


def feature_positions(n: Column, front: int = 3, back: int = 0, middle: int = 0) -> Column:
    """Front, middle and back windows in this order; empty if the path is too short.

    A window with a size of 0 contributes nothing.  The result has a fixed
    length for every path with at least ``front + back + middle`` entries.
    """
    positions = _front(front) + (_middle(n, middle) if middle > 0 else []) + _back(n, back)
    return _where_at_least(n, front + back + middle, positions)


def _window(arr: Column | str, positions, *sizes: int) -> Column:
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.transform(positions(F.size(a), *sizes), lambda p: F.get(a, p))


def front_window(arr: Column | str, pos: int = 0, quantity: int = 3) -> Column:
    """The array's elements at :func:`front_positions`."""
    return _window(arr, front_positions, pos, quantity)


def back_window(arr: Column | str, quantity: int = 2) -> Column:
    """The array's elements at :func:`back_positions`."""
    return _window(arr, back_positions, quantity)


def middle_window(arr: Column | str, middle: int = 6) -> Column:
    """The array's elements at :func:`middle_positions`."""
    return _window(arr, middle_positions, middle)


def centred_middle_window(arr: Column | str, middle: int = 6) -> Column:
    """The array's elements at :func:`centred_middle_positions`."""
    return _window(arr, centred_middle_positions, middle)


def fixed_length_features(
    arr: Column | str, front: int = 3, back: int = 0, middle: int = 0
) -> Column:
    """The array's elements at :func:`feature_positions`."""
    return _window(arr, feature_positions, front, back, middle)


def per_axis(trip_id: str, lat_values: Column, lon_values: Column) -> list[Column]:
    """Select list that turns one row per trip into one row per trip and axis."""
    rows = F.array(
        F.struct(F.lit("lat").alias("axis"), lat_values.alias("values")),
        F.struct(F.lit("lon").alias("axis"), lon_values.alias("values")),
    )
    return [F.col(trip_id), F.inline(rows)]
