"""Rendering records as export lines with readable UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickweave.functions.text import or_null_text

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _ntz_from_ms(ms: Column) -> Column:
    return F.timestamp_add("MILLISECOND", ms, F.expr(_EPOCH_NTZ))


def _ntz_from_micros(us: Column) -> Column:
    return F.timestamp_add("MICROSECOND", us, F.expr(_EPOCH_NTZ))


def readable_millis(ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.f`` in UTC: the milliseconds with trailing zeros
    removed but at least one digit (``.0``, ``.25``, ``.125``). Null stays null."""
    base = F.date_format(_ntz_from_ms(ms), "yyyy-MM-dd HH:mm:ss")
    frac = F.regexp_replace(F.lpad(F.pmod(ms, F.lit(1000)).cast("string"), 3, "0"), "0+$", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    return F.when(ms.isNull(), F.lit(None)).otherwise(F.concat(base, F.lit("."), frac))


def utc_hour_bucket(ts: Column) -> Column:
    """The UTC hour of a timestamp as ``yyyy-MM-dd--HH``, whatever the session zone."""
    return F.date_format(_ntz_from_micros(F.unix_micros(ts)), "yyyy-MM-dd--HH")


def event_line(user: Column, url: Column, ts_ms: Column) -> Column:
    """``Event{user='U', url='L', timestamp=T}``; nulls print as ``null``."""
    return F.concat(F.lit("Event{user='"), or_null_text(user), F.lit("', url='"), or_null_text(url),
                    F.lit("', timestamp="), or_null_text(readable_millis(ts_ms)), F.lit("}"))


def url_view_count_line(url: Column, cnt: Column, start_ms: Column, end_ms: Column) -> Column:
    """``UrlViewCount{url='U', count=C, windowStart=S, windowEnd=E}``."""
    return F.concat(F.lit("UrlViewCount{url='"), or_null_text(url), F.lit("', count="), cnt.cast("string"),
                    F.lit(", windowStart="), readable_millis(start_ms),
                    F.lit(", windowEnd="), readable_millis(end_ms), F.lit("}"))


def click_sentence(user: Column, ts_ms: Column, url: Column) -> Column:
    """The one-line description ``用户U在T访问了L`` (user U visited L at T)."""
    return F.concat(F.lit("用户"), or_null_text(user), F.lit("在"), or_null_text(ts_ms),
                    F.lit("访问了"), or_null_text(url))
