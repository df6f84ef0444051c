"""Snapshot dates arrive as free text; curation works on calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day is read only from text that starts with YYYY-MM-DD and then ends, or goes on with
# a space or 'T' (a time of day). '\z' is the true end of input: '$' would also accept a
# trailing newline.
_DAY_PREFIX = r"^(\d{4}-\d{2}-\d{2})(?:[ T]|\z)"


def snapshot_day(text: Column) -> Column:
    """Calendar day of a snapshot's date text, or NULL when it holds no valid leading day.

    '2025-01-03 02:34:48', '2025-01-03' and '2025-01-03T02:34:48Z' give 2025-01-03; 'N/A',
    '08/02/2025', '', '0000-00-00' and impossible days such as '2025-02-30' give NULL.
    """
    return F.regexp_extract(text, _DAY_PREFIX, 1).try_cast("date")


def utc_day(moment: Column) -> Column:
    """Calendar day in UTC of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int"))
