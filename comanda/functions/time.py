"""Parsing order and sign-up times, and the calendar attributes reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of every time written as text in the sources.
TS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(
    col: str | Column,
    fmt: str = TS_FORMAT,
    *,
    guard: Column | None = None,
    required: bool = True,
    what: str = "time",
) -> Column:
    """Strictly parse text into ``TIMESTAMP_NTZ``; a bad value fails the job.

    * The pattern is strict: field widths, real calendar dates and the whole
      text must match (``2026-02-30 12:00:00`` and ISO ``T``/``Z`` forms fail).
    * ``guard`` limits parsing to rows where it holds; other rows give NULL and
      can never raise.  Jobs pass the amount-validity predicate here so a
      malformed time on a dropped row is harmless, wherever the optimizer
      places the expression.
    * ``required`` makes a NULL time on a guarded row an error too.

    The failure does not depend on ANSI mode: with ANSI on Spark's parser raises
    itself, with ANSI off the NULL it returns is turned into an error.
    """
    raw = _col(col)
    src = raw if guard is None else F.when(guard, raw)
    parsed = F.to_timestamp_ntz(src, F.lit(fmt))
    bad = src.isNotNull() & parsed.isNull()
    if required:
        in_scope = F.lit(True) if guard is None else guard
        bad = bad | (in_scope & raw.isNull())
    message = F.concat(
        F.lit(f"cannot parse {what} as {fmt}: "), F.coalesce(raw, F.lit("NULL"))
    )
    return F.when(bad, F.raise_error(message)).otherwise(parsed)


def is_parsable_timestamp(col: str | Column, fmt: str = TS_FORMAT) -> Column:
    """True when the text is a real date and time in ``fmt`` (NULL text is false)."""
    return F.try_to_timestamp(_col(col), F.lit(fmt)).isNotNull()


def date_key(col: str | Column) -> Column:
    """Calendar date of a timestamp (drops the time of day)."""
    return _col(col).cast("date")


def date_parts(col: str | Column) -> tuple[Column, Column, Column]:
    """Year, month (1-12) and day of month as ``INT``."""
    c = _col(col)
    return F.year(c), F.month(c), F.dayofmonth(c)


def weekday_name(col: str | Column, pad: bool = True) -> Column:
    """English weekday name, right-padded to nine characters (``'Monday   '``)."""
    name = F.date_format(_col(col), "EEEE")
    return F.rpad(name, 9, " ") if pad else name


def month_start(col: str | Column) -> Column:
    """First day of the calendar month of a date or timestamp, as ``DATE``."""
    return F.trunc(_col(col).cast("date"), "month")


_EPOCH = "1970-01-01 00:00:00"


def epoch_micros(col: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a ``TIMESTAMP_NTZ``, with no time-zone step."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _col(col))


def from_epoch_micros(col: str | Column) -> Column:
    """Inverse of ``epoch_micros``: a ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", _col(col).cast("bigint"), F.lit(_EPOCH).cast("timestamp_ntz"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds (fractional, possibly negative) as ``DOUBLE``."""
    return (epoch_micros(end) - epoch_micros(start)).cast("double") / F.lit(1_000_000.0)
