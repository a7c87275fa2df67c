"""Time literals and calendar helpers for zone-less (``timestamp_ntz``) columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: str | _dt.datetime | _dt.date) -> Column:
    """A ``timestamp_ntz`` literal.  Casting from text keeps it independent of the session
    time zone, and Catalyst folds the cast away."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


#: End of an open (current) version in a Type 2 history.
OPEN_END_TEXT = "9999-12-31 00:00:00"
#: Watermark used when a target holds no change time at all.
FLOOR_TEXT = "1900-01-01 00:00:00"


def open_end() -> Column:
    """The end of an open version, 9999-12-31 00:00:00."""
    return ts_lit(OPEN_END_TEXT)


def floor_ts() -> Column:
    """The watermark of a target without change times, 1900-01-01 00:00:00."""
    return ts_lit(FLOOR_TEXT)


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp, as a date (null stays null)."""
    return F.trunc(F.to_date(F.col(ts) if isinstance(ts, str) else ts), "month")
