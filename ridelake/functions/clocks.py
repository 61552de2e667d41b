"""Timetable time parsing and time-of-day bands.

Times are ``H:MM:SS`` or ``HH:MM:SS`` measured from midnight of the service date, so the hour may
exceed 23. The maximum is 99:99:99, so a group with one row per distinct second never exceeds
362,440 rows, regardless of the number of trips.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    pmod,
    regexp_replace,
    split,
    substring,
    substring_index,
    when,
)

from ridelake import lookups
from ridelake.functions.dates import DAY_SECONDS
from ridelake.functions.values import first_match

_TIME_PATTERN = r"\A[0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"

# The (hour, minute) multipliers for each output unit.
_UNIT_MULTIPLIERS = {"seconds": (3600, 60), "hhmmss": (10000, 100)}


def clock_number(text: Column, unit: str = "seconds") -> Column:
    """Parse a time string to ``seconds`` or an ``hhmmss`` integer. Malformed input yields null."""
    if unit not in _UNIT_MULTIPLIERS:
        raise ValueError(
            f"Unknown clock unit {unit!r}; choose one of {sorted(_UNIT_MULTIPLIERS)}"
        )
    per_hour, per_minute = _UNIT_MULTIPLIERS[unit]
    hours = substring_index(text, ":", 1).try_cast("int")
    minutes = substring(text, -5, 2).try_cast("int")
    seconds = substring(text, -2, 2).try_cast("int")
    return when(
        text.rlike(_TIME_PATTERN), hours * per_hour + minutes * per_minute + seconds
    )


def time_band(
    seconds: Column, labels: Iterable[str] = tuple(lookups.TIME_BANDS.values())
) -> Column:
    """Return the band containing a time, modulo 24 hours. Each band lasts until the next one starts."""
    time_of_day = pmod(seconds, lit(DAY_SECONDS))
    labels_desc = sorted(labels, reverse=True)
    conditions = {
        label: time_of_day >= int(label[:2]) * 3600 + int(label[3:5]) * 60
        for label in labels_desc
    }
    return when(seconds.isNotNull(), first_match(conditions, otherwise=labels_desc[0]))


def parse_band_bounds(label: Column) -> tuple[Column, Column]:
    """Return a band's start and end as ``HH:mm:ss``, e.g. ``06H45-08H45`` starts at ``06:45:00``."""
    bounds = split(regexp_replace(label, r"(\d\d)H(\d\d)", "$1:$2:00"), "-")
    return get(bounds, 0), get(bounds, 1)


def day_part(time_of_day: Column) -> Column:
    """Return the day part for an ``HH:mm:ss`` string. Boundary values belong to the earlier part."""
    conditions = {
        name: time_of_day.between(*bounds) for name, bounds in lookups.DAY_PARTS.items()
    }
    return first_match(conditions, otherwise=lookups.NIGHT)
