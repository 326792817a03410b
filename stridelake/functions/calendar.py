"""Wall-clock start times and calendar fields.

``start_date_local`` is local wall-clock text ending in ``Z``; the ``Z`` does
not mean UTC and no offset is applied. The date is the text before the
``T``. Unparseable text gives nulls in every derived field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def start_local(text: Column) -> Column:
    return text.try_cast("timestamp_ntz")


def start_date(text: Column) -> Column:
    return F.when(start_local(text).isNotNull(), F.substring_index(text, "T", 1).try_cast("date"))


def calendar_parts(date: Column) -> list[Column]:
    """Weekday (Monday 0 to Sunday 6), year, month and day of month of a date."""
    return [
        F.weekday(date).alias("weekday"),
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day_of_month"),
    ]
