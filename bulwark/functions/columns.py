"""Column expressions: day ages, timestamp parsing, banding and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_age(x: str | Column, upload: str | Column = "upload_timestamp") -> Column:
    """Calendar days from the date of ``x`` to the date of ``upload``.

    NULL when either side is NULL, so a NULL age never satisfies a test.
    """
    return F.datediff(F.to_date(_col(upload)), F.to_date(_col(x)))


def iso_date(x: str | Column) -> Column:
    """``YYYY-MM-DD`` text of a timestamp or date."""
    return F.date_format(_col(x), "yyyy-MM-dd")


def iso_seconds(x: str | Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text of a timestamp."""
    return F.date_format(_col(x), "yyyy-MM-dd HH:mm:ss")


def parse_utc(text: str | Column, whole_seconds: bool = True) -> Column:
    """Read ISO-8601 text as a UTC wall-clock ``timestamp_ntz``.

    Any fraction length and ``Z`` or numeric offsets are accepted; text that is
    empty, unparseable or only a time of day gives NULL.  The text is read as an instant in the
    session's UTC zone first, so a numeric offset shifts the clock reading.
    """
    text = _col(text)
    ts = F.when(text.rlike(r"^\s*\d{4}"), text.try_cast("timestamp"))
    if whole_seconds:
        ts = F.date_trunc("second", ts)
    return ts.cast("timestamp_ntz")


def json_is_true(variant: Column, path: str) -> Column:
    """True only when the JSON value at ``path`` is the literal ``true``."""
    return F.coalesce(
        F.to_json(F.try_variant_get(variant, path, "variant")) == F.lit("true"),
        F.lit(False))


def nullif_blank(c: str | Column) -> Column:
    """NULL for the empty string, the value otherwise (no trimming)."""
    c = _col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def rag(score: Column, limit: Column, target: Column) -> Column:
    """Red below the limit, green at or above the target, amber otherwise.

    Values are rounded to 9 places first so a score equal to a threshold does
    not flip with summation order; a NULL score is amber.
    """
    s, lo, hi = F.round(score, 9), F.round(limit, 9), F.round(target, 9)
    return (F.when(s < lo, F.lit("red"))
            .when(s >= hi, F.lit("green"))
            .otherwise(F.lit("amber")))


def surrogate_key(metric_id: str | Column, day: str | Column) -> Column:
    """Lower-case hex MD5 of ``metric_id-YYYY-MM-DD``."""
    return F.md5(F.concat_ws("-", _col(metric_id), iso_date(day)))
