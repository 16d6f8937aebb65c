"""Date column expressions for crawl times and run stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_stamp(at: dt.datetime | None = None) -> Column:
    """One ``yyMMddHHmmss`` UTC stamp for a whole run, as a BIGINT literal.

    The value is fixed on the driver once, so every row of the run carries the
    same stamp and reruns of a task cannot change it.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    if at.tzinfo is not None:
        at = at.astimezone(dt.timezone.utc)
    return F.lit(int(at.strftime("%y%m%d%H%M%S"))).cast("long")


def crawl_timestamp(crawl_date: Column | str) -> Column:
    """``yyyyMMddHHmmss`` digits as a UTC wall-clock time (``TIMESTAMP_NTZ``).

    Null unless the value has 14 digits forming a valid date and time. Built
    from its fields, so the result does not depend on the session time zone.
    """
    c = F.col(crawl_date) if isinstance(crawl_date, str) else crawl_date
    s = c.cast("string")

    def part(start: int, size: int) -> Column:
        return F.substring(s, start, size).try_cast("int")

    valid = s.rlike("^[0-9]{14}$")
    return F.when(valid, F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2),
                                                  part(9, 2), part(11, 2), part(13, 2)))


def timestamp_to_crawl_date(ts: Column | str) -> Column:
    """A timestamp as ``yyyyMMddHHmmss`` digits (BIGINT)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyyMMddHHmmss").cast("long")
