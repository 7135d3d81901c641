"""Strict parsing of reading time strings into UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes after trimming: date, a space or 'T', time, an optional
# fraction of 1 to 6 digits and an optional 'Z'. Everything is UTC.
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


_WHITE_SPACE = " \t\n\r\f\u000b"


def parse_utc_time(c) -> Column:
    """Parse a reading time string into a timestamp, NULL when it does not parse.

    The accepted shape is checked first; the text is then cast with an
    explicit 'Z', so the instant is UTC whatever the session time zone is, and
    impossible dates and times give NULL rather than an error, even with ANSI
    mode on.
    """
    s = F.trim(_col(c), F.lit(_WHITE_SPACE))
    parsed = F.concat(F.rtrim(s, F.lit("Z")), F.lit("Z")).try_cast("timestamp")
    return F.when(s.rlike(TIME_SHAPE), parsed)


def time_parses(c) -> Column:
    return parse_utc_time(c).isNotNull()


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp, the fraction dropped."""
    return F.unix_seconds(_col(ts))
