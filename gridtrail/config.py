"""Fixed parameters of the analysis: the grid and the experiment defaults."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Grid:
    """A rectangular grid of cells in units of ``1/scale`` degree.

    A coordinate maps to a cell by ``trunc(value * scale)`` (toward zero, in
    double precision).  The bounds are inclusive cell indices.  ``stride`` is
    the row width used to number sectors row-major; the default of 90 makes
    cells ``(r, 90)`` and ``(r + 1, 0)`` share a number, which the
    destination labels rely on.  A stride of 91 numbers every cell uniquely.
    """

    min_y: int = 34200
    max_y: int = 34290
    min_x: int = 108910
    max_x: int = 109000
    scale: float = 1000.0
    stride: int = 90

    def with_stride(self, stride: int) -> "Grid":
        return replace(self, stride=stride)

    def with_scale(self, scale: float) -> "Grid":
        """The same area in cells of ``1/scale`` degree: bounds and stride follow the scale."""
        low_y, high_y, low_x, high_x = (
            round(bound * scale / self.scale)
            for bound in (self.min_y, self.max_y, self.min_x, self.max_x)
        )
        stride = high_x - low_x + self.stride - (self.max_x - self.min_x)
        return Grid(low_y, high_y, low_x, high_x, scale, stride)

    @property
    def collision_free_stride(self) -> int:
        return self.max_x - self.min_x + 1


# Analysis grid: latitude cells 34.200..34.290, longitude cells 108.910..109.000,
# 0.001-degree resolution, row stride 90.
DEFAULT_GRID = Grid()

# Trip paths shorter than this many compressed entries are not used for training.
MIN_TRAINING_LENGTH = 50

# Feature windows: the first 3 compressed entries, no back or middle window.
DEFAULT_FRONT = 3
DEFAULT_BACK = 0
DEFAULT_MIDDLE = 0

# Seeded 70/20/10 split into train, unused and evaluation parts.
SPLIT_SEED = 42
SPLIT_BOUNDS = (70, 90)

# Tree ensemble sizes: 20 trees per forest, 20 boosting rounds.
NUM_TREES = 20
GBT_ROUNDS = 20

# Width of the time chunks that split one trip across tasks (see operators.trips).
CHUNK_SECONDS = 600
