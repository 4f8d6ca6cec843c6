"""Wall-clock arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert to the session time zone first
and give incorrect results around daylight saving transitions, so these helpers avoid them.
"""

from datetime import timedelta

from hailhouse.domain import DAY_PERIODS, NIGHT, PEAK_HOURS


def date_id(timestamp: str) -> str:
    """Return the date as a YYYYMMDD integer key, or -1 for null."""
    return _non_null_key(
        f"year({timestamp}) * 10000 + month({timestamp}) * 100 + day({timestamp})"
    )


def month_id(timestamp: str) -> str:
    """Return the month as a YYYYMM integer key, or -1 for null."""
    return _non_null_key(f"year({timestamp}) * 100 + month({timestamp})")


def time_id(timestamp: str) -> str:
    """Return the hour of the day, or -1 for null."""
    hour = _non_null_key(f"hour({timestamp})")
    return f"CAST({hour} AS SMALLINT)"


def at_hour(day: str, hour: str) -> str:
    """Return the timestamp at the start of the given hour on a date."""
    return f"(CAST({day} AS TIMESTAMP_NTZ) + make_dt_interval(0, {hour}))"


def period_start(timestamp: str, duration: timedelta) -> str:
    """Truncate the timestamp to the start of its window. ``duration`` must divide a day evenly.

    This uses a tumbling window, which is plain integer arithmetic and so several times faster than
    calendar functions. Spark allows one per select list, and drops rows where the timestamp is null.
    """
    return f"window({timestamp}, '{duration.total_seconds():.0f} seconds').start"


def hour_start(timestamp: str) -> str:
    return period_start(timestamp, timedelta(hours=1))


def day_start(timestamp: str) -> str:
    return period_start(timestamp, timedelta(days=1))


def is_weekend(day: str) -> str:
    return f"(weekday({day}) >= 5)"


def hour_and_day_type(timestamp: str) -> str:
    """Encode weekday hours as 0 to 23 and weekend hours as 24 to 47."""
    return f"(hour({timestamp}) + if({is_weekend(timestamp)}, 24, 0))"


def period_of_day(hour: str) -> str:
    period_by_hour = {
        h: name
        for name, (first, last) in DAY_PERIODS.items()
        for h in range(first, last + 1)
    }
    return f"array({', '.join(repr(period_by_hour.get(h, NIGHT)) for h in range(24))})[{hour}]"


def is_peak_hour(hour: str) -> str:
    hours = (str(h) for first, last in PEAK_HOURS for h in range(first, last + 1))
    return f"({hour} IN ({', '.join(hours)}))"


def seconds_between(start: str, end: str) -> str:
    """Return elapsed seconds as a double, including fractional seconds."""
    return f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE)"


def micros_between(start: str, end: str) -> str:
    """Return elapsed microseconds as an integer."""
    return f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) * 1000000 AS BIGINT)"


def centiminutes_between(start: str, end: str) -> str:
    """Return elapsed hundredths of a minute, rounded half away from zero.

    Interval division rounds to whole microseconds, giving one microsecond per 0.6 seconds elapsed.
    The result is then scaled from microseconds to seconds so that the cast returns that count.
    """
    return f"CAST(({end} - {start}) / 600000 * 1000000 AS BIGINT)"


def _non_null_key(key_expr: str) -> str:
    """Coalesce a null key to -1. Joining on a nullable key evaluates it again per row just for the null check."""
    return f"coalesce({key_expr}, -1)"
