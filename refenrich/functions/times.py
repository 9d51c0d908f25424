"""Time parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from refenrich.functions.keys import col_of

# Layout of trade time text, e.g. 30-DEC-2022 18.25.22.124 (always UTC).
TRADE_TIME_PATTERN = "dd-MMM-yyyy HH.mm.ss.SSS"
# Exact shape of that layout; the datetime parser alone would also take a
# shorter fraction such as ".5".
TRADE_TIME_SHAPE = r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]{3}\z"


def trade_time_millis(c: Column | str) -> Column:
    """Epoch milliseconds of a ``dd-MMM-yyyy HH.mm.ss.SSS`` UTC text, else null.

    The month is matched in any case; impossible dates, other layouts, extra
    text and nulls give null.  An explicit +0000 offset makes the result
    independent of the session time zone.
    """
    c = col_of(c)
    parsed = F.try_to_timestamp(F.concat(c, F.lit(" +0000")),
                                F.lit(TRADE_TIME_PATTERN + " Z"))
    return F.when(c.rlike(TRADE_TIME_SHAPE), F.unix_millis(parsed))


def is_valid_trade_time(c: Column | str) -> Column:
    """True when the text is a real time in the trade time layout."""
    return F.coalesce(trade_time_millis(c).isNotNull(), F.lit(False))


def utc_date_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd`` of a timestamp in UTC, whatever the session zone."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int")).cast("string")


def utc_day_end(date_text: Column | str) -> Column:
    """The first instant after the UTC day named by ``yyyy-MM-dd`` text."""
    start = F.try_to_timestamp(F.concat(col_of(date_text), F.lit(" +0000")),
                               F.lit("yyyy-MM-dd Z"))
    return F.timestamp_micros(F.unix_micros(start) + 86_400_000_000)


def whole_number(c: Column | str) -> Column:
    """BIGINT value of text holding a whole number (optional sign), else null."""
    c = col_of(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("bigint"))


def utc_timestamp(text: str) -> Column:
    """A literal UTC timestamp from ISO text such as ``2026-03-16T00:00:00Z``."""
    return F.to_timestamp(F.lit(text.replace("Z", "+00:00")), "yyyy-MM-dd'T'HH:mm:ssXXX")
