"""Time conversions that do not depend on the session time zone.

Shop times are wall-clock UTC values without a zone (``TIMESTAMP_NTZ``);
topic record times are instants (``TIMESTAMP``). These helpers convert
between them through epoch microseconds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch_ntz() -> Column:
    return F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz")


def ntz_from_micros(micros: Column) -> Column:
    """UTC wall-clock time of an epoch-microsecond count."""
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())


def micros_of_ntz(ts: Column) -> Column:
    """Epoch microseconds of a UTC wall-clock time."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), ts)


def micros_of_instant(ts: Column) -> Column:
    return F.unix_micros(ts)


def instant_from_micros(micros: Column) -> Column:
    return F.timestamp_micros(micros)


def utc_wall(ts: Column) -> Column:
    """UTC wall-clock time (``TIMESTAMP_NTZ``) of an instant."""
    return ntz_from_micros(F.unix_micros(ts))


def instant_of_utc_wall(ts: Column) -> Column:
    """Instant (``TIMESTAMP``) of a UTC wall-clock time."""
    return F.timestamp_micros(micros_of_ntz(ts))


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC of an instant."""
    return F.to_date(utc_wall(ts))


def iso_utc_text(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS.ffffffZ' text of an instant, in UTC."""
    return F.date_format(utc_wall(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def space_text(ts_ntz: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS.ffffff' text of a wall-clock time."""
    return F.date_format(ts_ntz, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def seconds_between(a_micros: Column, b_micros: Column) -> Column:
    """Fractional seconds from ``a`` to ``b``, both in epoch microseconds."""
    return (b_micros - a_micros).cast("double") / F.lit(1_000_000.0)
