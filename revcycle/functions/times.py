"""Timestamps without a time zone, independent of the session's and the driver's zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def moment(value: _dt.datetime) -> Column:
    """A zone-free timestamp literal of the given wall-clock time.

    A datetime literal would be read in the driver's zone and shown in the
    session's; text has neither.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def timestamp_text(c: Column) -> Column:
    """A zone-free timestamp as 'yyyy-MM-dd HH:mm:ss.SSS'."""
    text = c.cast("string")
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 3), 3, "0"))
