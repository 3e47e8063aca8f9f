"""Time handling for zoneless (wall-clock) timestamps.

Source systems send times as text. A text time is accepted only in the form
``yyyy-MM-dd HH:mm:ss`` with an optional fraction of one to six digits; anything
else, or an impossible date, reads as NULL so that the row can be quarantined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cursor value used when a stored cursor is absent, NULL or unreadable.
DEFAULT_CURSOR = dt.datetime(2022, 1, 1, 0, 0, 0)
# Upper end of an open validity range.
OPEN_END = dt.datetime(2099, 12, 31, 0, 0, 0)

_TEXT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
_WHOLE_SECOND_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_text_time(c: Column | str) -> Column:
    """Text to TIMESTAMP_NTZ; NULL unless the strict form matches and the date exists."""
    c = _col(c)
    return F.when(c.rlike(_TEXT_TIME), c.try_cast("timestamp_ntz"))


def parse_whole_second_time(c: Column | str) -> Column:
    """Like :func:`parse_text_time`, but a fraction makes the text unreadable."""
    c = _col(c)
    return F.when(c.rlike(_WHOLE_SECOND_TIME), c.try_cast("timestamp_ntz"))


def truncate_to_second(c: Column | str) -> Column:
    """Cut a TIMESTAMP_NTZ down to the whole second, without any time-zone step."""
    c = _col(c)
    fraction = F.date_part(F.lit("SECOND"), c) - F.second(c)
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)


def time_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal that Catalyst folds and pushes into scans."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def format_micros(c: Column | str) -> Column:
    """Render a time as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` (used in composite row keys)."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")
