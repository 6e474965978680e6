"""Time expressions: event-time parsing, calendar keys and display texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 as the point-of-sale terminals send it: date, 'T' or a space, time
# with an optional fraction of up to six digits, then 'Z', an offset or nothing.
ISO_EVENT_TIME = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
)
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"

# Serving-table time text, 'yyyy-MM-dd HH:mm:ss'.
SERVING_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text to a timestamp; text without a zone is UTC.

    Anything else (other layouts, epoch numbers, impossible dates such as
    February 30th) gives NULL instead of failing the query.  A 'Z' is added to
    zone-less text, so the result does not depend on the session time zone.
    """
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_EVENT_TIME), zoned.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp (the session must be UTC; see use_utc)."""
    return F.to_date(ts)


def date_key(d: Column) -> Column:
    """Integer yyyyMMdd key of a date or timestamp, such as 20240708."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_month_of_key(key: Column) -> Column:
    """yyyyMM from a yyyyMMdd key (integer division)."""
    return F.floor(key / 100).cast("int")


def date_of_key(key: Column) -> Column:
    """Date from a yyyyMMdd key; NULL for NULL or impossible keys."""
    return F.try_to_date(F.lpad(key.cast("string"), 8, "0"), "yyyyMMdd")


def weekday_name(d: Column) -> Column:
    """Full English weekday name, such as 'Monday'."""
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    """Full English month name, such as 'July'."""
    return F.date_format(d, "MMMM")


def serving_time_text(ts: Column) -> Column:
    """A timestamp as the serving table stores it: 'yyyy-MM-dd HH:mm:ss' (UTC)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def parse_serving_time(text: Column) -> Column:
    """Serving-table time text back to a timestamp; anything else is NULL."""
    return F.when(
        text.rlike(SERVING_TIME),
        F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z")).try_cast("timestamp"),
    )


def clock_or_na(text: Column) -> Column:
    """'HH:mm:ss' of a serving time text, or 'N/A' when it does not parse."""
    return F.coalesce(F.date_format(parse_serving_time(text), "HH:mm:ss"), F.lit("N/A"))
