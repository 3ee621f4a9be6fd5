"""Erasure of customers who stopped buying."""

from __future__ import annotations

from pyspark.sql import functions as F

from starling.operators.erasure import ERASED
from starling.plans import erasure, inputs
from starling.plans.star import StarLocations
from starling.schema import CLEAN_SCHEMA, CUSTOMER, FACT_SCHEMA, SOURCE_COLUMNS
from starling.sources.tables import table_scan
from tests.oracle import assert_same_rows, duck
from tests.test_sources import scratch


def test_lines_match_reference(spark, odd_dir):
    assert_same_rows(erasure.customer_erasure(spark, odd_dir), duck(odd_dir, erasure.CUSTOMER_ERASURE_SQL))


def _lines(spark, rows):
    """Made-up lines: order number, date, customer and total."""
    given = dict.fromkeys(SOURCE_COLUMNS, "1")
    made = [{**given, "order_no": n, "order_date": d, "customer_name": c, "total": t, "order_total": t} for n, d, c, t in rows]
    return spark.createDataFrame([tuple(r[c] for c in SOURCE_COLUMNS) for r in made], ", ".join(f"{c} string" for c in SOURCE_COLUMNS))


def test_no_sale_is_lost_and_no_name_is_left(spark, small_dir):
    lines = _lines(
        spark,
        [
            ("1", "01-01-2010", "Ada  Old", "5"),
            ("1", "01-01-2010", "Bob Old", "5"),
            ("2", "01-01-2010", "CY NEW", "7"),
            ("3", "02-01-2014", "Cy New ", "7"),
            ("4", "01-01-2010", None, "1"),
            ("5", "no date", "ada old", "1"),
        ],
    )
    stored = inputs.customer_versions(spark, small_dir).limit(3)
    where = StarLocations(scratch())
    once = erasure.erase_customers(lines, stored, where)
    names = sorted(str(r[0]) for r in once.select("customer_name").collect())
    assert names == ["CY NEW", "Cy New ", ERASED, ERASED, ERASED, "None"]
    facts = table_scan(spark, where.facts, FACT_SCHEMA)
    assert facts.count() == 5 and facts.where(F.col("Customer_Key").isNull()).isEmpty()
    assert facts.where(F.col("Customer_Key") == F.md5(F.lit(ERASED).cast("binary"))).agg(F.sum("Total")).first()[0] == 10
    customers = table_scan(spark, where.customers, CUSTOMER.schema)
    assert {r[0] for r in customers.select("Customer_Name").collect()} == {ERASED, "CY NEW", "Cy New ", "Unknown"}
    assert table_scan(spark, where.clean, CLEAN_SCHEMA).where(F.col("Customer_Name").contains("Old")).isEmpty()
    again = erasure.erase_customers(once, customers, StarLocations(scratch()))
    assert sorted(map(str, again.collect())) == sorted(map(str, once.collect()))


def test_nobody_expires_without_an_order_date(spark, small_dir):
    lines = _lines(spark, [("1", "no date", "Ada", "5")])
    kept = erasure.erase_customers(lines, inputs.customer_versions(spark, small_dir), StarLocations(scratch()))
    assert kept.first().customer_name == "Ada"
