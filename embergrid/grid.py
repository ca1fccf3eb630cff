"""The study area and its division into grid squares and time layers."""

import math
from dataclasses import dataclass, replace
from decimal import Decimal

from embergrid.functions.literals import double
from embergrid.lattice import Axis, Lattice
from embergrid.layers import DayOfMonth, TimeLayers

# Prevents floating-point error in `extent / cell_size` from adding a spurious row or column.
AXIS_TOLERANCE = 1e-9
MAX_AXIS_SIZE = 2**31 - 2


@dataclass(frozen=True)
class Envelope:
    """A bounding box in degrees, inclusive on all four edges, with local degree-to-metre scale factors.

    The default scale suits latitudes near 40.7; elsewhere pass `metres_per_lon = 111320 * cos(latitude)`.
    """

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float
    metres_per_lat: float = 111_000.0
    metres_per_lon: float = 84_400.0

    def __post_init__(self) -> None:
        for low, high in ((self.lat_min, self.lat_max), (self.lon_min, self.lon_max)):
            if not -math.inf < low < high < math.inf:
                raise ValueError(
                    f"bounds must be finite and ascending, not {low} to {high}"
                )

    def contains(self, lat: str = "lat", lon: str = "lon") -> str:
        """Return a SQL predicate for points inside the bounding box. NULL and NaN coordinates never match."""
        return (
            f"({lat} >= {double(self.lat_min)} AND {lat} <= {double(self.lat_max)}"
            f" AND {lon} >= {double(self.lon_min)} AND {lon} <= {double(self.lon_max)})"
        )

    def east(self, lon: str = "lon") -> str:
        """Return SQL for the offset in metres east of the western edge."""
        return f"({double(self.metres_per_lon)} * ({lon} - {double(self.lon_min)}))"

    def north(self, lat: str = "lat") -> str:
        """Return SQL for the offset in metres north of the southern edge."""
        return f"({double(self.metres_per_lat)} * ({lat} - {double(self.lat_min)}))"

    def metres(self, d_lat: str, d_lon: str) -> str:
        """Return SQL for the Euclidean distance in metres, given latitude and longitude deltas in degrees."""
        north = f"({double(self.metres_per_lat)} * ({d_lat}))"
        east = f"({double(self.metres_per_lon)} * ({d_lon}))"
        return f"sqrt({north} * {north} + {east} * {east})"


NEW_YORK = Envelope(lat_min=40.5, lat_max=40.9, lon_min=-74.25, lon_max=-73.7)


def bin_index(
    value: str, low: str, cell_size: str, n_bins: int | str, index_type: str = "int"
) -> str:
    """Return SQL for the bin index of an in-range value. The upper bound belongs to the last bin.

    The order of operations (subtract, then divide, in doubles) determines the bin of a point on a grid line.
    """
    return f"{index_type}(least(floor(({value} - {low}) / {cell_size}), {n_bins} - 1))"


@dataclass(frozen=True)
class Grid:
    """A grid of `cell_size`-degree squares over an envelope: a space-time cube with `layers`, otherwise 2D."""

    envelope: Envelope = NEW_YORK
    cell_size: float = 0.01
    layers: TimeLayers | None = DayOfMonth()

    def __post_init__(self) -> None:
        if not 0 < self.cell_size < math.inf:
            raise ValueError(
                f"cell_size must be positive and finite, not {self.cell_size}"
            )
        if max(self.n_lat, self.n_lon) > MAX_AXIS_SIZE:
            raise ValueError(
                f"cell_size {self.cell_size} is too small for 32-bit indices"
            )

    @property
    def n_lat(self) -> int:
        return self._bins(self.envelope.lat_max - self.envelope.lat_min)

    @property
    def n_lon(self) -> int:
        return self._bins(self.envelope.lon_max - self.envelope.lon_min)

    @property
    def squares(self) -> Lattice:
        """The lattice of the two spatial axes."""
        return Lattice((Axis("lat_idx", self.n_lat), Axis("lon_idx", self.n_lon)))

    @property
    def lattice(self) -> Lattice:
        """The full lattice: the spatial axes, followed by the time axis `t_idx` if there is one."""
        if self.layers is None:
            return self.squares
        return Lattice(
            (*self.squares.axes, Axis("t_idx", self.layers.size, self.layers.wraps))
        )

    def with_layers(self, layers: TimeLayers | None) -> "Grid":
        """Return a copy of this grid with a different time axis."""
        return replace(self, layers=layers)

    def lat_index(self, lat: str = "lat") -> str:
        """Return SQL for the row index of a latitude within the envelope."""
        return bin_index(
            lat, double(self.envelope.lat_min), double(self.cell_size), self.n_lat
        )

    def lon_index(self, lon: str = "lon") -> str:
        """Return SQL for the column index of a longitude within the envelope."""
        return bin_index(
            lon, double(self.envelope.lon_min), double(self.cell_size), self.n_lon
        )

    def square_id(self, lat: str = "lat", lon: str = "lon") -> str:
        """Return SQL for the cell id in `squares` of a point within the envelope."""
        return f"({self.lat_index(lat)} * {self.n_lon}L + {self.lon_index(lon)})"

    def centre_lat(self, lat_idx: str = "lat_idx") -> str:
        """Return SQL for the centre latitude of a grid row."""
        return self._centre(self.envelope.lat_min, lat_idx)

    def centre_lon(self, lon_idx: str = "lon_idx") -> str:
        """Return SQL for the centre longitude of a grid column."""
        return self._centre(self.envelope.lon_min, lon_idx)

    @property
    def label_offsets(self) -> tuple[int, int]:
        """The south-west corner in units of `cell_size`, latitude first."""
        cell_size = _to_decimal(self.cell_size)
        bounds = self.envelope
        return math.floor(_to_decimal(bounds.lat_min) / cell_size), math.floor(
            _to_decimal(bounds.lon_min) / cell_size
        )

    def _bins(self, extent: float) -> int:
        return max(1, math.ceil(extent / self.cell_size - AXIS_TOLERANCE))

    def _centre(self, low: float, index: str) -> str:
        first_centre = float(_to_decimal(low) + _to_decimal(self.cell_size) / 2)
        return f"({double(first_centre)} + {double(self.cell_size)} * {index})"


def _to_decimal(value: float) -> Decimal:
    return Decimal(str(value))
