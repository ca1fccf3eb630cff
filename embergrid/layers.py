"""Time axes that map wall-clock timestamps to layers of the cube."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date

from embergrid.functions.clock import to_date
from embergrid.functions.literals import day


class TimeLayers(ABC):
    """A time axis with `size` layers. If `wraps` is true, the last layer is adjacent to the first."""

    size: int
    wraps = False

    @abstractmethod
    def index(self, ts: str) -> str:
        """Return SQL for the zero-based layer index of a timestamp covered by the axis."""

    def covers(self, ts: str) -> str:
        """Return a SQL predicate that checks whether the axis covers a timestamp."""
        return f"{ts} IS NOT NULL"


@dataclass(frozen=True)
class DayOfMonth(TimeLayers):
    """31 layers, one per day of the month, regardless of month and year."""

    size = 31

    def index(self, ts: str) -> str:
        return f"(dayofmonth({ts}) - 1)"


@dataclass(frozen=True)
class HourOfDay(TimeLayers):
    """A cyclic axis over the 24 hours of the day."""

    size = 24
    wraps = True

    def index(self, ts: str) -> str:
        return f"hour({ts})"


@dataclass(frozen=True)
class HourOfWeek(TimeLayers):
    """A cyclic axis over the 168 hours of the week, starting on Monday at 00:00."""

    size = 168
    wraps = True

    def index(self, ts: str) -> str:
        return f"(24 * weekday({ts}) + hour({ts}))"


@dataclass(frozen=True)
class _DateRangeLayers(TimeLayers):
    """A linear time axis from `first_day` to `last_day`, inclusive."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"the period ends on {self.last_day}, before it starts on {self.first_day}"
            )

    @property
    def n_days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    def covers(self, ts: str) -> str:
        return f"{to_date(ts)} BETWEEN {day(self.first_day)} AND {day(self.last_day)}"

    def _days_in(self, ts: str) -> str:
        return f"datediff({to_date(ts)}, {day(self.first_day)})"


@dataclass(frozen=True)
class DateSteps(_DateRangeLayers):
    """Layers of `step_days` days each; the last one may be shorter."""

    step_days: int = 1

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.step_days < 1:
            raise ValueError(f"step_days must be at least 1, not {self.step_days}")

    @property
    def size(self) -> int:
        return -(-self.n_days // self.step_days)

    def index(self, ts: str) -> str:
        return f"int({self._days_in(ts)} div {self.step_days})"

    def start(self, layer: str) -> str:
        """Return SQL for the start date of a layer."""
        return f"date_add({day(self.first_day)}, ({layer}) * {self.step_days})"


@dataclass(frozen=True)
class HourSteps(_DateRangeLayers):
    """One layer per wall-clock hour."""

    @property
    def size(self) -> int:
        return 24 * self.n_days

    def index(self, ts: str) -> str:
        return f"(24 * {self._days_in(ts)} + hour({ts}))"


@dataclass(frozen=True)
class BeforeAfterLayers(_DateRangeLayers):
    """Two layers: dates before `change_day`, and dates on or after it."""

    change_day: date
    size = 2

    def index(self, ts: str) -> str:
        return f"int({to_date(ts)} >= {day(self.change_day)})"
