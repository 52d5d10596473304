"""UTC timestamp helpers that are independent of the session time zone.

All timestamps are `timestamp_ntz` values in UTC. The time-zone-aware `timestamp` type is avoided
because it would shift values that fall in a daylight-saving gap of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, trunc

from daybook.functions.sql_text import let_sql, string_sql

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

# ISO-8601 date and time (group 1), followed by an optional `Z` or UTC offset.
_ISO_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"


def utc_time_sql(text: str) -> str:
    """Parse ISO-8601 `text` to a UTC timestamp, or null if invalid. A missing offset means UTC."""
    local_time = f"try_cast(regexp_extract({text}, {string_sql(_ISO_TIMESTAMP_PATTERN)}, 1) AS timestamp_ntz)"
    offset = (
        f"if(substr({text}, -6, 1) = '+' OR substr({text}, -6, 1) = '-',"
        f" try_cast(substr({text}, -6) AS INTERVAL HOUR TO MINUTE), INTERVAL '0:0' HOUR TO MINUTE)"
    )
    return let_sql(
        "_utc",
        f"{local_time} - {offset}",
        "if(year(_utc) >= 1 AND year(_utc) <= 9999, _utc, NULL)",
    )


def iso_text_sql(time: str) -> str:
    """Format a timestamp as `YYYY-MM-DDTHH:MM:SS[.ffffff]Z`, omitting an all-zero fraction."""
    padded = f"concat(cast({time} AS string), '000000')"
    return (
        f"regexp_replace({padded}, r'^(.{{10}}) (.{{8}})(\\.\\d{{6}})?0*', '$1T$2$3Z')"
    )


def normalize_timestamp_sql(valid_text: str) -> str:
    """Normalize valid ISO-8601 text to the `iso_text_sql` format, which most input already uses."""
    is_normalized = (
        f"endswith({valid_text}, 'Z') AND (length({valid_text}) = 20"
        f" OR (length({valid_text}) = 27 AND NOT endswith({valid_text}, '.000000Z')))"
    )
    return f"if(NOT ({is_normalized}), {iso_text_sql(utc_time_sql(valid_text))}, {valid_text})"


def time_literal(time: datetime) -> Column:
    """Return a UTC timestamp literal. A naive `time` is treated as UTC."""
    if time.tzinfo is not None:
        time = time.astimezone(UTC).replace(tzinfo=None)
    return lit(time.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` as an exact decimal."""
    return (end - start).cast("decimal(18, 6)")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`."""
    return (seconds_between(start, end) * MICROS_PER_SECOND).cast("bigint")


def week_start(time: Column) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(time.cast("date"), "week")


def month_start(time: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(time.cast("date"), "month")
