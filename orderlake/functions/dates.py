"""Strict, zone-free timestamp parsing and calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: a date, optionally with hours and minutes, seconds
# and a fraction of a second.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"


def _col(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(col: str | Column, label: str | None = None) -> Column:
    """Parse ``YYYY-MM-DD[ HH:MM[:SS]]`` text into a ``timestamp_ntz``.

    Null and the empty string give null; any other text that does not parse
    fails the job with an error naming the column.  Minute precision gets zero
    seconds and a bare date midnight.  A column that is already a timestamp is
    handled by :func:`orderlake.operators.columns.to_timestamps`, which leaves
    it alone, so parsing twice changes nothing.  The result never depends on
    the session time zone or ANSI setting.
    """
    c = _col(col)
    name = label or (col if isinstance(col, str) else "timestamp column")
    parsed = c.try_cast("timestamp_ntz")
    return (
        F.when(c.isNull() | (c == F.lit("")), F.lit(None).cast("timestamp_ntz"))
        .when(c.rlike(TIMESTAMP_TEXT) & parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit(f"unparseable timestamp in {name}: "), c)))
    )


def week_start(ts: str | Column) -> Column:
    """The Monday of the week holding ``ts``, as a date."""
    return F.trunc(_col(ts).cast("date"), "week")


def month_start(ts: str | Column) -> Column:
    """The first day of the month holding ``ts``, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")
