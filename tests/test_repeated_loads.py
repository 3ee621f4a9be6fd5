"""Loads that follow other loads, scans under changing parallelism, and text rules. All rows are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starling.functions import parse_int, parse_money, parse_percent
from starling.functions.text import name_fold
from starling.operators.reports import order_number
from starling.plans.history import incremental_load
from starling.plans.inputs import order_lines
from starling.plans.star import StarLocations, rebuild_star
from starling.schema import CUSTOMER, DATE_DIM_SCHEMA, FACT_SCHEMA, SOURCE_COLUMNS
from starling.sources import tables
from tests.test_sources import scratch, values


def test_trailing_line_breaks_are_not_numbers(spark):
    row = spark.createDataFrame([("7\n",)], "t string").select(parse_money("t"), parse_int("t"), parse_percent("t")).first()
    assert list(row) == [None, None, None]


def test_order_number_and_folded_names(spark):
    df = spark.createDataFrame([("10\n7-2", "ΟΔΟΣ"), ("10\n7-3", "οδοσ"), ("x", "οδος")], "o string, n string")
    assert [r[0] for r in df.select(order_number("o")).collect()] == ["10\n7", "10\n7", "x"]
    assert df.select(name_fold("n")).distinct().count() == 1


def test_names_fold_as_unicode_says(spark):
    """Made-up names: letters with several lower-case forms are one, letters that only full folding joins are not."""
    pairs = [("µ", "Μ"), ("ϐϑϕϖϰϱϵ", "ΒΘΦΠΚΡΕ"), ("ſ", "S"), ("ẞ", "ß"), ("𐐀", "𐐨"), (" A\t b ", "a B")]
    df = spark.createDataFrame([*pairs, ("ß", "ss"), ("İ", "i")], "a string, b string")
    same = [r[0] for r in df.select(name_fold("a") == name_fold("b")).collect()]
    assert same == [True] * len(pairs) + [False, False]


def test_loads_follow_a_rebuild(spark, small_dir):
    lines = order_lines(spark, small_dir)
    year = F.substring("order_date", 7, 4)
    where = StarLocations(scratch())
    rebuild_star(lines.where(year <= "2014").select(*SOURCE_COLUMNS), where)

    def days(before: str) -> list:
        rows = tables.table_scan(spark, where.facts, FACT_SCHEMA).where(F.col("Partition_Date") < before)
        return sorted(map(str, rows.collect()))

    first, versions = days("2015-01-01"), tables.table_scan(spark, where.customers, CUSTOMER.schema).count()
    dates = tables.table_scan(spark, where.dates, DATE_DIM_SCHEMA).count()
    assert first
    incremental_load(lines.where(year == "2015").select(*SOURCE_COLUMNS), where)
    second = days("2016-01-01")
    incremental_load(lines.where(year == "2016").select(*SOURCE_COLUMNS), where)
    assert days("2015-01-01") == first
    assert days("2016-01-01") == second and len(second) > len(first)
    assert len(days("2017-01-01")) > len(second)
    assert tables.table_scan(spark, where.customers, CUSTOMER.schema).count() > versions
    assert tables.table_scan(spark, where.dates, DATE_DIM_SCHEMA).count() > dates


def test_a_failed_switch_leaves_the_old_rows(spark, monkeypatch):
    location = scratch()
    tables.write_generation(spark.range(3), location)
    for step in ("switch_to", "put_text", "_write_new_text"):
        with monkeypatch.context() as broken:

            def fail(*_args, **_more):
                raise OSError("made-up failure")

            broken.setattr(tables, step, fail)
            with pytest.raises(OSError):
                tables.write_generation(spark.range(9), location)
        assert tables.table_scan(spark, location, spark.range(1).schema).count() == 3
    tables.write_generation(spark.range(9), location)
    assert tables.table_scan(spark, location, spark.range(1).schema).count() == 9
