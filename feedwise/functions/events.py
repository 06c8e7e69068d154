"""Expressions over log rows: action normalisation and calendar parts of the time."""

from pyspark.sql import Column, functions as F


def normalized_action(action: Column) -> Column:
    """Action with outer white space removed and lower-cased."""
    return F.lower(F.regexp_replace(action, r"^\s+|\s+$", ""))


def event_day(ts: Column) -> Column:
    """Calendar date of a timestamp as stored (no time zone)."""
    return F.to_date(ts)


def is_labelled(target: Column) -> Column:
    return target.isNotNull()


def clock_seconds(at: Column) -> Column:
    """Seconds of a time without zone, exact to the microsecond; no session setting enters."""
    days = F.unix_date(F.to_date(at)).cast("decimal(12,0)")
    return days * 86400 + F.hour(at) * 3600 + F.minute(at) * 60 + F.extract(F.lit("SECOND"), at)
