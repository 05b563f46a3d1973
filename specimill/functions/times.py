"""Convert between epoch values and UTC timestamps independently of the session time zone.

``date_format``, ``date_trunc`` and ``unix_micros`` all go through the session time zone, which
shifts times in a daylight-saving gap. These functions use ``timestamp_ntz`` throughout instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MAX_REPRESENTABLE_MILLIS = 9 * 10**15
# The Gregorian calendar repeats every 400 years.
_GREGORIAN_CYCLE_MILLIS = 146_097 * 86_400_000


def second_text(millis: Column) -> Column:
    """Format epoch milliseconds, floored to the second, as ``yyyy-MM-dd HH:mm:ss``.

    Years outside 0000-9999 are signed. Values outside the timestamp range are reduced by whole
    400-year cycles, which are then added back to the year.
    """
    cycle_offset = F.pmod(millis, _GREGORIAN_CYCLE_MILLIS)
    cycles = F.rint(
        (millis.cast("double") - cycle_offset) / _GREGORIAN_CYCLE_MILLIS
    ).cast("bigint")
    year = F.format_string(
        "%+d", F.year(_to_second_timestamp(cycle_offset)) + 400 * cycles
    )
    overflow_text = F.concat(
        year, F.substr(_to_second_timestamp(cycle_offset).cast("string"), F.lit(5))
    )
    is_in_range = millis.between(-_MAX_REPRESENTABLE_MILLIS, _MAX_REPRESENTABLE_MILLIS)
    return F.when(is_in_range, _to_second_timestamp(millis).cast("string")).otherwise(
        overflow_text
    )


def _to_second_timestamp(millis: Column) -> Column:
    seconds = ((millis - F.pmod(millis, 1000)) / 1000).cast("bigint")
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH))


def compact_text(millis: Column) -> Column:
    """Format epoch milliseconds as ``yyyyMMddHHmmssSSS``."""
    fraction = F.lpad(F.pmod(millis, 1000).cast("string"), 3, "0")
    return F.concat(
        F.regexp_replace(second_text(millis), r"(?<=\d)[-: ]", ""), fraction
    )


def epoch_micros(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch microseconds."""
    return ((timestamp - F.expr(_EPOCH)).cast("decimal(19,6)") * 1_000_000).cast(
        "bigint"
    )


def micros_to_millis(micros: Column) -> Column:
    """Floor microseconds to milliseconds, including for times before 1970."""
    return F.floor(micros.cast("decimal(19,0)") / 1000).cast("bigint")


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )
