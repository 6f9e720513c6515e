"""Date and time column operators.

Three clocks meet in this data: the change time (``ddMMMyyyy HH:mm:ss.SSS``
with no zone), the profile creation time, and epoch-second record times.
Versions are computed from timestamp-without-time-zone values, so they do not
depend on the session time zone; texts are produced through Spark's
formatter, so jobs should run with ``spark.sql.session.timeZone=UTC``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# How producers write the change time; the fraction is optional and may have
# one to three digits, and the month abbreviation may be in any letter case.
CHANGE_TIME_PATTERN = "ddMMMyyyy HH:mm:ss[.SSS]"
# Sortable, fixed-width form in which change times are stored.
STORED_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"
# Change time given to a message that states none.
UNKNOWN_CHANGE_TIME = "1985-01-01 01:01:01.001"
# Creation time given to child entries of a profile that states none.
UNKNOWN_CREATION_TIME = "1985-01-01 00:00:00.000"
# How producers write signing dates, and how they are stored.
SIGNED_DATE_PATTERN = "dMMMyyyy"
PROCESSING_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"



def parse_change_time(c: Column) -> Column:
    """Parsed change time, or null when ``c`` is not a real time in the producer format."""
    return F.try_to_timestamp(c, F.lit(CHANGE_TIME_PATTERN))


def is_valid_change_time(c: Column) -> Column:
    """True when ``c`` is null or a real change time; false for junk or impossible dates."""
    return c.isNull() | parse_change_time(c).isNotNull()


def normalize_change_time(c: Column) -> Column:
    """Rewrite ``ddMMMyyyy HH:mm:ss.SSS`` as ``yyyy-MM-dd HH:mm:ss.SSS``; null on failure."""
    return F.date_format(parse_change_time(c), STORED_TIME_PATTERN)


def change_time_or_default(c: Column) -> Column:
    """Normalised change time, with the 1985 sentinel when the message states none."""
    return F.when(c.isNull(), F.lit(UNKNOWN_CHANGE_TIME)).otherwise(normalize_change_time(c))


def version_millis(stored_text: Column) -> Column:
    """Epoch milliseconds of a stored ``yyyy-MM-dd HH:mm:ss.SSS`` text read as UTC."""
    ntz = F.to_timestamp_ntz(stored_text, F.lit(STORED_TIME_PATTERN))
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.timestamp_diff("MILLISECOND", epoch, ntz)


def creation_date(c: Column) -> Column:
    """Date of a creation-time text read as a timestamp, null when unreadable."""
    return F.to_date(c.try_cast("timestamp_ntz"))


def date_partitions(c: Column) -> dict[str, Column]:
    """``created_date``, ``created_year`` and ``created_month`` of a creation-time text."""
    d = creation_date(c)
    return {
        "created_date": F.date_format(d, "yyyy-MM-dd"),
        "created_year": F.date_format(d, "yyyy"),
        "created_month": F.date_format(d, "MM"),
    }


def normalize_signed_date(c: Column) -> Column:
    """Rewrite ``ddMMMyyyy`` as ``yyyy-MM-dd 00:00:00``; null when unreadable or impossible."""
    d = F.try_to_date(c, SIGNED_DATE_PATTERN)
    return F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(" 00:00:00"))


def processing_time(now: _dt.datetime | str | None = None) -> Column:
    """Wall clock to the second; ``now`` pins it (for reproducible runs)."""
    if now is None:
        return F.date_format(F.current_timestamp(), PROCESSING_TIME_PATTERN)
    if isinstance(now, _dt.datetime):
        now = now.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(now)
