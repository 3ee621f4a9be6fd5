"""Repeated loads, the reporting table and rebuilt history."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starling.operators.history import history_problems, merge_late_changes
from starling.schema import CUSTOMER


def test_late_sales_correct_only_their_own_days(spark):
    """Made-up history of one customer in three towns, with a gap, and sales that arrive late."""
    stored = spark.createDataFrame(
        [("Ada", "x", "Ayr", "2014-01-01", "2014-03-01"), ("Ada", "x", "Bonn", "2014-05-01", None)],
        "Customer_Name string, Address string, City string, Valid_From string, Valid_Until string",
    ).selectExpr("*", "'S' AS State", "'Home' AS Customer_Type")
    stored = stored.withColumns({c: F.col(c).cast("date") for c in ("Valid_From", "Valid_Until")})
    sales = spark.createDataFrame(
        [("Ada", "Cork", "2014-02-01"), ("Ada", "Cork", "2014-04-01"), ("Ada", "Bonn", "2014-06-01"), ("Bo", "Ayr", "2014-01-05")],
        "Customer_Name string, City string, day string",
    ).selectExpr("Customer_Name", "'x' AS Address", "City", "'S' AS State", "'Home' AS Customer_Type", "date(day) AS Order_Date")

    def shown(dim):
        return sorted((r.Customer_Name, str(r.Valid_From), r.City, str(r.Valid_Until)) for r in dim.collect())

    merged = merge_late_changes(stored, sales, CUSTOMER)
    assert shown(merged) == [
        ("Ada", "2014-01-01", "Ayr", "2014-02-01"),
        ("Ada", "2014-02-01", "Cork", "2014-03-01"),
        ("Ada", "2014-04-01", "Cork", "2014-05-01"),
        ("Ada", "2014-05-01", "Bonn", "None"),
        ("Bo", "2014-01-05", "Ayr", "None"),
    ]
    assert shown(merge_late_changes(merged, sales, CUSTOMER)) == shown(merged)
    assert history_problems(merged, CUSTOMER).isEmpty()
