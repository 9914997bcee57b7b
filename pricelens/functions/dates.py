"""Reporting days and the old archive's path layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def reporting_day(run_day: dt.date) -> dt.date:
    """The day a nightly run reports on: the day before the run."""
    return run_day - dt.timedelta(days=1)


def compact_day(c: Column) -> Column:
    """A ``yyyyMMdd`` text as a date."""
    return F.to_date(c, "yyyyMMdd")


def legacy_folder(day: Column, table: Column) -> Column:
    """The old archive's folder of one table-day: ``yyyy/MM/dd/<table>``."""
    return F.concat(F.date_format(day, "yyyy/MM/dd/"), table)
