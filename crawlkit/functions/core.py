"""Time, text and identity expressions."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_millis(value) -> int:
    """Epoch milliseconds of a datetime (naive means UTC), an ISO string or an int."""
    if isinstance(value, bool):
        raise TypeError("a time must be a datetime, an ISO string or epoch milliseconds")
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return int(round(value.timestamp() * 1000))
    raise TypeError(f"cannot read a time from {value!r}")


def timestamp_of(value) -> Column:
    """A timestamp literal for ``value``, free of the session time zone."""
    return F.timestamp_millis(F.lit(to_millis(value)))


def add_ms(ts: Column, ms) -> Column:
    """``ts`` plus ``ms`` milliseconds; ``ms`` may be a column or a number."""
    quantity = ms if isinstance(ms, Column) else F.lit(int(ms))
    return F.timestamp_add("MILLISECOND", quantity, ts)


def null_if_empty(col: Column) -> Column:
    """NULL for NULL or empty text, else the text unchanged."""
    return F.when(col == F.lit(""), F.lit(None).cast("string")).otherwise(col)


def cut(col: Column, limit: int) -> Column:
    """The first ``limit`` characters of the text; NULL for NULL or empty text."""
    return F.substring(null_if_empty(col), 1, limit)


def fingerprint(*cols: Column) -> Column:
    """A 96-bit fingerprint of a row's values, NULLs included.

    Two independent hashes (xxHash64 and Murmur3) are combined with a bit mask of
    which values are NULL, so that moving a value between columns changes the result.
    Deduplication compares the narrow columns exactly and the wide ones through this
    fingerprint, which keeps long texts out of the shuffle.
    """
    mask = reduce(
        lambda acc, ic: acc + F.when(ic[1].isNull(), F.lit(1 << ic[0])).otherwise(F.lit(0)),
        enumerate(cols),
        F.lit(0),
    )
    return F.struct(F.xxhash64(*cols, mask).alias("h64"), F.hash(*cols, mask).alias("h32"))


_MICROS_PER = {"minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def utc_trunc(ts: Column, unit: str) -> Column:
    """``ts`` truncated to the UTC minute, hour or day, whatever the session time zone."""
    step = _MICROS_PER[unit]
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER["day"])).cast("int"))


def millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in milliseconds, as a double that keeps microseconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000.0)
