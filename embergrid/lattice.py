"""Integer index space of a raster, independent of its geographic coordinates."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

Cell = tuple[int, ...]


@dataclass(frozen=True)
class Axis:
    """An index column with values from 0 to `size - 1`.

    `size` may be a column name instead of a number, so that each group of rows can have its own lattice.
    """

    name: str
    size: int | str
    wraps: bool = False

    def __post_init__(self) -> None:
        if self.wraps and int(self.size) < 3:
            raise ValueError(
                f"an axis that wraps needs at least 3 cells, not {self.size}"
            )

    def moved(self, step: str) -> str:
        """Return SQL for the index shifted by `step`. The result may be out of bounds unless the axis wraps."""
        return (
            f"pmod({self.name} + {step}, {self.size})"
            if self.wraps
            else f"({self.name} + {step})"
        )

    def holds(self, index: str) -> str:
        """Return a SQL predicate that checks whether `index` is within bounds."""
        return f"({index} >= 0 AND {index} < {self.size})"

    def span(self, radius: int = 1) -> str:
        """Return SQL for the number of indices within `radius` of the row's index, including that index."""
        if self.wraps:
            return f"least({2 * radius + 1}, {self.size})"
        return f"(least({self.name} + {radius}, {self.size} - 1) - greatest({self.name} - {radius}, 0) + 1)"


@dataclass(frozen=True)
class Lattice:
    """The Cartesian product of a set of axes, with cells in row-major order."""

    axes: tuple[Axis, ...]

    @property
    def names(self) -> list[str]:
        return [axis.name for axis in self.axes]

    @property
    def shape(self) -> tuple[int, ...]:
        """The axis sizes. Only defined when they are the same for all rows."""
        return tuple(int(axis.size) for axis in self.axes)

    @property
    def n_cells(self) -> int:
        return math.prod(self.shape)

    def longest_first(self) -> list[Axis]:
        """Return the axes by descending size. Axes with a per-row size may be arbitrarily long, so they sort first."""
        return sorted(
            self.axes,
            key=lambda axis: -math.inf if isinstance(axis.size, str) else -axis.size,
        )

    def volume(self) -> str:
        """Return SQL for the number of cells, as a double to avoid overflow on fine grids."""
        return f"(1D * {' * '.join(str(axis.size) for axis in self.axes)})"

    def block_size(self, radius: int = 1) -> str:
        """Return SQL for the number of cells within `radius` on every axis."""
        return f"(1L * {' * '.join(axis.span(radius) for axis in self.axes)})"

    def cell_id(self) -> str:
        """Return SQL for a cell's flat, row-major index."""
        return f"({' + '.join(f'{axis.name} * {stride}L' for axis, stride in self._strides())})"

    def indices_of(self, cell_id: str, prefix: str = "") -> list[str]:
        """Return select expressions that decode a `cell_id` into index columns."""
        return [
            f"int({cell_id} div {stride}L % {axis.size}) AS {prefix}{axis.name}"
            for axis, stride in self._strides()
        ]

    def around(self, cell: Cell, offsets: Iterable[tuple[int, ...]]) -> Iterator[Cell]:
        """Yield the in-bounds neighbours of `cell` at the given `offsets`."""
        shape = self.shape
        for offset in offsets:
            shifted = (index + step for index, step in zip(cell, offset))
            neighbour = tuple(
                index % size if axis.wraps else index
                for index, size, axis in zip(shifted, shape, self.axes)
            )
            if all(0 <= index < size for index, size in zip(neighbour, shape)):
                yield neighbour

    def _strides(self) -> list[tuple[Axis, int]]:
        return [
            (axis, math.prod(self.shape[dim + 1 :]))
            for dim, axis in enumerate(self.axes)
        ]
