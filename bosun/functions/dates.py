"""Date and time column expressions.

Two clocks appear in the feeds:

* ISO-8601 text with its own offset (`2026-05-06T16:00:00-0400`). Reports
  use its wall-clock reading in that offset, so it is parsed as
  `timestamp_ntz`; a timestamp with zone could move a late-evening time
  into the next day or year.
* Epoch seconds from the card processor. They are instants and become
  wall-clock time only in a named zone (UTC by default).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_DATE_FORMAT = "MMMM dd yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_wall_clock(c: Column | str) -> Column:
    """ISO text as its wall-clock time in its own offset (`timestamp_ntz`); bad text gives null."""
    return _col(c).try_cast("timestamp_ntz")


def iso_instant(c: Column | str) -> Column:
    """ISO text as an instant (`timestamp`), honouring its offset; bad text gives null."""
    return _col(c).try_cast("timestamp")


def iso_year(c: Column | str) -> Column:
    """Calendar year of an ISO time in its own offset."""
    return F.year(iso_wall_clock(c))


def year_bounds(year: int) -> tuple[str, str]:
    """Half-open wall-clock bounds `[Y-01-01, Y+1-01-01)` as ISO date text."""
    return f"{year:04d}-01-01", f"{year + 1:04d}-01-01"


def in_year(ts: Column | str, year: int) -> Column:
    """A `timestamp_ntz` lies in the calendar year; written as a range so it prunes scans."""
    lo, hi = year_bounds(year)
    t = _col(ts)
    return (t >= F.lit(lo).cast("timestamp_ntz")) & (t < F.lit(hi).cast("timestamp_ntz"))


def in_window(ts: Column | str, lo: str, hi: str) -> Column:
    """`lo <= ts < hi` for wall-clock bounds given as ISO text."""
    t = _col(ts)
    return (t >= F.lit(lo).cast("timestamp_ntz")) & (t < F.lit(hi).cast("timestamp_ntz"))


def epoch_wall_clock(seconds: Column | str, zone: str = "UTC") -> Column:
    """Epoch seconds as wall-clock `timestamp_ntz` in `zone`, independent of the session zone."""
    utc = F.timestamp_add("SECOND", _col(seconds), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if zone.upper() in ("UTC", "Z", "+00:00"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def report_date(ts: Column | str) -> Column:
    """`March 05 2023`: English month, two-digit day, four-digit year."""
    return F.date_format(_col(ts), REPORT_DATE_FORMAT)
