"""Keys of the versions in force, attached to sales without moving the sales."""

from __future__ import annotations

import datetime

import pytest

from starling.functions import member_key
from starling.operators.joins import CLOSED, HALF_OPEN, point_in_time_join, with_version_key
from starling.schema import CUSTOMER

D = datetime.date


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up members: one open version, a change, overlapping versions, a foreign key, none in force.
    stored = [
        ("One", D(2015, 1, 1), None, None),
        ("Changed", D(2015, 1, 1), D(2015, 3, 1), None),
        ("Changed", D(2015, 3, 1), None, None),
        ("Twice", D(2015, 1, 1), None, None),
        ("Twice", D(2015, 2, 1), None, "other"),
        ("Foreign", D(2015, 1, 1), None, "foreign"),
        ("Later", D(2016, 1, 1), None, None),
    ]
    dim = spark.createDataFrame(stored, "Customer_Name string, Valid_From date, Valid_Until date, given string")
    dim = dim.selectExpr("coalesce(given, md5(Customer_Name)) AS Customer_Key", "Customer_Name", "Valid_From", "Valid_Until")
    names = ["One", "Changed", "Twice", "Foreign", "Later", "Absent", None]
    sales = [(name, day) for name in names for day in (D(2015, 3, 1), D(2015, 6, 1), None)] * 2
    return spark.createDataFrame(sales, "Customer_Name string, Order_Date date"), dim


@pytest.mark.parametrize("bounds", [HALF_OPEN, CLOSED])
@pytest.mark.parametrize("latest_only", [False, True])
def test_keys_equal_those_of_the_lookup_of_every_sale(tables, bounds, latest_only):
    sales, dim = tables
    columns = ["Customer_Name", "Order_Date", "Customer_Key"]
    expected = point_in_time_join(sales, dim, CUSTOMER, bounds=bounds, latest_only=latest_only).select(columns)
    got = with_version_key(sales, dim, CUSTOMER, bounds=bounds, latest_only=latest_only).select(columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_sales_are_not_shuffled_to_find_their_keys(spark, tmp_path):
    sales = spark.range(1000).selectExpr("concat('Person ', id % 50) AS Customer_Name", "DATE'2015-06-01' AS Order_Date")
    people = sales.select("Customer_Name").distinct()
    dim = people.select(
        member_key("Customer_Name").alias("Customer_Key"), "Customer_Name"
    ).selectExpr("*", "DATE'2015-01-01' AS Valid_From", "CAST(NULL AS DATE) AS Valid_Until")
    sales.write.parquet(f"{tmp_path}/sales")
    keyed = with_version_key(spark.read.parquet(f"{tmp_path}/sales"), dim, CUSTOMER)
    plan = keyed._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan.split("InMemoryRelation")[0]
    assert keyed.where("Customer_Key = md5(Customer_Name)").count() == 1000
