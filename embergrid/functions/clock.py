"""Wall-clock arithmetic on TIMESTAMP_NTZ values.

`date_trunc`, `unix_micros` and `timestampdiff` convert through the session time zone, which shifts timestamps that
fall in a daylight-saving gap. The functions in this module are independent of the session time zone.
"""

MINUTES_PER_DAY = 1440
MICROS_PER_SECOND = 1_000_000
# This epoch keeps slot indices non-negative, so integer division is equivalent to floor division.
_YEAR_ONE_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def to_date(ts: str) -> str:
    """Cast a timestamp to its calendar date."""
    return f"CAST({ts} AS DATE)"


def truncate_to_month(ts: str) -> str:
    """Truncate a timestamp to the first day of its calendar month."""
    return f"trunc({to_date(ts)}, 'MM')"


def to_time_slot(ts: str, minutes: int) -> str:
    """Return the index of the `minutes`-long time slot containing `ts`, counted from 0001-01-01."""
    if minutes <= 0 or MINUTES_PER_DAY % minutes:
        raise ValueError(f"a day does not divide into slots of {minutes} minutes")
    return f"(({ts} - {_YEAR_ONE_EPOCH}) div INTERVAL '{minutes}' MINUTE)"


def slot_start_time(slot: str, minutes: int) -> str:
    """Return the start time for a slot index produced by `to_time_slot`."""
    return f"({_YEAR_ONE_EPOCH} + ({slot}) * INTERVAL '{minutes}' MINUTE)"


def to_micros(ts: str) -> str:
    """Convert a timestamp to microseconds since 0001-01-01."""
    return f"(({ts} - {_YEAR_ONE_EPOCH}) div INTERVAL '0.000001' SECOND)"
