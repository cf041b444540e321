"""Literal timestamps and dates, independent of the session and process time zones."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly the given wall-clock time."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")


# The placeholder date the ledger stores for "no deposit" and "no bank date".
NO_DATE = "0001-01-01"


def no_date() -> Column:
    return F.lit(NO_DATE).cast("date")
