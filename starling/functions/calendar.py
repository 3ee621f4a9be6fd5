"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(date: Column | str, key_name: str = "Date_Key") -> list[Column]:
    """Date key, year, month, day, quarter, short English weekday (``Sun``) and full month name (``February``)."""
    d = F.col(date) if isinstance(date, str) else date
    return [
        d.alias(key_name),
        F.year(d).alias("Year"),
        F.month(d).alias("Month"),
        F.dayofmonth(d).alias("Day"),
        F.quarter(d).alias("Quarter"),
        F.date_format(d, "EEE").alias("Day_Of_Week"),
        F.date_format(d, "MMMM").alias("Month_Name"),
    ]
