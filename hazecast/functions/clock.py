"""UTC hours, days and calendar fields.

All values are derived from the timestamp's epoch offset. Built-ins such as ``date_trunc`` and
``hour`` depend on the session time zone and require a time zone lookup per row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    month,
    pmod,
    raise_error,
    substr,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

HOUR_SECONDS = 3600
HOUR_MICROS = HOUR_SECONDS * 1_000_000
GRACE_HOURS = 2

_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?\z"
)
_MINUTE_PREFIX_LENGTH = len("yyyy-MM-ddTHH:mm")


def epoch_hour(instant: Column | str) -> Column:
    """Return the number of whole hours since 1970-01-01 00:00 UTC."""
    return floor(unix_seconds(instant) / HOUR_SECONDS)


def epoch_day(instant: Column | str) -> Column:
    """Return the number of whole days since 1970-01-01 00:00 UTC."""
    return floor(unix_seconds(instant) / (24 * HOUR_SECONDS)).cast("int")


def floor_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(epoch_hour(instant) * HOUR_SECONDS)


def ceil_hour(instant: Column | str) -> Column:
    """Return the first UTC hour boundary at or after the timestamp."""
    micros = unix_micros(instant)
    return timestamp_micros(micros + pmod(-micros, HOUR_MICROS))


def is_on_the_hour(instant: Column | str) -> Column:
    return unix_micros(instant) % HOUR_MICROS == 0


def add_hours(instant: Column | str, hours: Column | int) -> Column:
    return timestamp_micros(unix_micros(instant) + lit(HOUR_MICROS) * hours)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole hours from ``start`` to ``end``."""
    return floor(micros_between(start, end) / HOUR_MICROS)


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(epoch_day(instant))


def utc_month(instant: Column | str) -> Column:
    """Return the UTC month as ``yyyy-MM``."""
    return substring(utc_date(instant).cast("string"), 1, 7)


def calendar_fields(instant: Column | str = "datetime") -> dict[str, Column]:
    """Return the UTC ``hour`` (0-23), ``day_of_week`` (Monday is 0) and ``month`` (1-12)."""
    day = utc_date(instant)
    return {
        "hour": pmod(epoch_hour(instant), 24).cast("int"),
        "day_of_week": weekday(day),
        "month": month(day),
    }


def arrival_deadline(
    event_time: Column | str = "datetime", grace_hours: int = GRACE_HOURS
) -> Column:
    """Return a reading's inclusive arrival deadline: ``grace_hours`` after its hour ends."""
    return add_hours(floor_hour(event_time), 1 + grace_hours)


def is_late(grace_hours: int = GRACE_HOURS) -> Column:
    """Check whether ``received_at`` is past the arrival deadline; null if ``datetime`` is null."""
    return col("received_at") > arrival_deadline("datetime", grace_hours)


def try_parse_utc(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, returning null for invalid input.

    Seconds are optional, and the offset defaults to UTC. Spark's cast needs both to be explicit
    and also accepts bare years or dates, so the format is validated and normalized first.
    """
    suffix = substr(text, lit(_MINUTE_PREFIX_LENGTH + 1))
    normalized = concat(
        substring(text, 1, _MINUTE_PREFIX_LENGTH),
        when(suffix.startswith(":"), "").otherwise(":00"),
        suffix,
        when(
            suffix.endswith("Z") | suffix.contains("+") | suffix.contains("-"), ""
        ).otherwise("Z"),
    )
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), normalized.try_cast("timestamp"))


def require_parsed(instant: Column, text: Column, source: Column) -> Column:
    """Return ``instant``, failing the job if a non-null ``text`` could not be parsed."""
    message = concat(lit("unreadable datetime '"), text, lit("' in "), source)
    return when(text.isNotNull(), coalesce(instant, raise_error(message)))
