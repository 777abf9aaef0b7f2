"""Date and time expressions that are independent of the session time zone.

Spark's built-in `date_trunc`, `to_date`, `hour` and `date_format` depend on `spark.sql.session.timeZone`. Keys
and partitions must not, so this module uses arithmetic on epoch microseconds.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    dayofweek,
    from_utc_timestamp,
    get,
    lit,
    lpad,
    pmod,
    split,
    timestamp_micros,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

LOCAL_ZONE = "Europe/Paris"
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

SUNDAY, SATURDAY = 1, 7


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string into a UTC datetime, assuming UTC if it has no offset."""
    dt = datetime.fromisoformat(text)
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def utc_midnight(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime.combine(day, time(), UTC)


def day_number(day: date) -> int:
    """Return the number of days since the epoch."""
    return (day - EPOCH.date()).days


def to_micros(dt: datetime) -> int:
    """Convert a timezone-aware datetime to epoch microseconds."""
    return (dt - EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal."""
    return timestamp_micros(lit(to_micros(dt)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def add_micros(timestamp: Column | str, micros: int) -> Column:
    """Add a fixed number of microseconds to the timestamp."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods of length `period_micros` since the epoch."""
    micros = unix_micros(timestamp)
    divisor = lit(period_micros)
    return call_function("div", micros - pmod(micros, divisor), divisor)


def hour_number(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the epoch."""
    return period_number(timestamp, MICROS_PER_HOUR)


def hour_start(epoch_hour: Column) -> Column:
    """Return the start timestamp of the given epoch hour."""
    return timestamp_micros(epoch_hour * MICROS_PER_HOUR)


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(MICROS_PER_HOUR)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(period_number(timestamp, MICROS_PER_DAY))


def is_on_days(column: str, days: Collection[date]) -> Column:
    """Check whether a timestamp falls on one of the given UTC days. The range bounds allow predicate pushdown."""
    if not days:
        return lit(False)
    start = timestamp_literal(utc_midnight(min(days)))
    stop = timestamp_literal(utc_midnight(max(days) + timedelta(days=1)))
    matches_day = period_number(column, MICROS_PER_DAY).isin(
        sorted(map(day_number, days))
    )
    return (col(column) >= start) & (col(column) < stop) & matches_day


def to_local_time(timestamp: Column | str) -> Column:
    """Shift the timestamp so that this module's UTC functions return local time values."""
    return from_utc_timestamp(timestamp, LOCAL_ZONE)


def local_date(timestamp: Column | str) -> Column:
    """Return the date of the timestamp in the network's local time zone."""
    return utc_date(to_local_time(timestamp))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return pmod(hour_number(timestamp), lit(24)).cast("int")


def day_of_week(timestamp: Column | str) -> Column:
    """Return the UTC day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return dayofweek(utc_date(timestamp))


def is_weekend(timestamp: Column | str) -> Column:
    """Check whether the UTC date is a Saturday or a Sunday."""
    return day_of_week(timestamp).isin(SUNDAY, SATURDAY)


def calendar_columns(timestamp: Column | str) -> list[Column]:
    """Return the calendar columns shared by the dashboard and the hour dimension."""
    return [
        utc_date(timestamp).alias("date"),
        hour_of_day(timestamp).alias("heure"),
        day_of_week(timestamp).alias("jour_semaine"),
        is_weekend(timestamp).alias("est_weekend"),
    ]


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Fixed-width UTC text such as `2026-10-19 07:00:05.120000`, for use inside keys."""
    micros = unix_micros(timestamp)
    # An array lookup is faster than formatting and zero-padding each two-digit value.
    two_digit_lookup = split(
        lit(" ".join(f"{number:02d}" for number in range(60))), " "
    )

    def format_component(
        separator: str, unit_micros: int, period_micros: int
    ) -> Column:
        component = call_function(
            "div", pmod(micros, lit(period_micros)), lit(unit_micros)
        )
        return concat(lit(separator), get(two_digit_lookup, component.cast("int")))

    return concat(
        utc_date(timestamp).cast("string"),
        format_component(" ", MICROS_PER_HOUR, MICROS_PER_DAY),
        format_component(":", MICROS_PER_MINUTE, MICROS_PER_HOUR),
        format_component(":", MICROS_PER_SECOND, MICROS_PER_MINUTE),
        lit("."),
        lpad(pmod(micros, lit(MICROS_PER_SECOND)).cast("string"), 6, "0"),
    )
