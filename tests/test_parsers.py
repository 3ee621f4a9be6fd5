"""Parser, placeholder and key rules on small made-up values, including odd ones."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from starling.functions import (
    fill_unknown,
    member_key,
    name_fold,
    parse_day_first_date,
    parse_int,
    parse_money,
    parse_percent,
)


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("$1,011.52", 1011.52),
        ("-$5.00", -5.0),
        (" $7.00 ", 7.0),
        ("1e3", 1000.0),
        ("1.234,56", 1.23456),
        ("120.00", 120.0),
        ("($5.00)", None),
        ("oops", None),
        ("#VALUE!", None),
        ("--", None),
        ("n/a", None),
        ("TBD", None),
        ("", None),
        (None, None),
        ("1.5d", None),
        ("\t7", None),
    ],
)
def test_money(spark, text, expected):
    assert one(spark, parse_money, text) == expected


def test_money_nan(spark):
    assert math.isnan(one(spark, parse_money, "NaN"))


@pytest.mark.parametrize(
    "text, expected",
    [("9%", 0.09), ("10%", 0.1), (" 3% ", 0.03), ("5", 0.05), ("0.05", 0.0005), ("x", None), (None, None), ("$5%", None)],
)
def test_percent(spark, text, expected):
    got = one(spark, parse_percent, text)
    assert (got is None and expected is None) or abs(got - expected) < 1e-12


@pytest.mark.parametrize(
    "text, expected",
    [
        (" 7 ", 7),
        ("7.", 7),
        ("+4", 4),
        ("3.0", 3),
        ("12.5", 12),
        ("-3.7", -3),
        (".5", None),
        ("1e1", None),
        ("1,000", None),
        ("2147483648", None),
        ("2147483647", 2147483647),
        ("", None),
        (None, None),
    ],
)
def test_int(spark, text, expected):
    assert one(spark, parse_int, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("01-02-2015", datetime.date(2015, 2, 1)),
        ("29-02-2016", datetime.date(2016, 2, 29)),
        ("1-2-2015", None),
        ("31-02-2015", None),
        ("2015-02-01", None),
        ("01/02/2015", None),
        (" 01-02-2015", None),
        ("01-02-2015 ", None),
        ("00-00-0000", None),
        ("TBC", None),
        ("", None),
        (None, None),
    ],
)
def test_day_first_date(spark, text, expected):
    assert one(spark, parse_day_first_date, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        (None, "Unknown"),
        ("", "Unknown"),
        ("  ", "Unknown"),
        (" NA ", "Unknown"),
        ("n/a", "Unknown"),
        ("N/A", "Unknown"),
        ("NULL", "Unknown"),
        ("nan", "Unknown"),
        ("\tNA", "\tNA"),
        ("None", "None"),
        ("-", "-"),
        ("N/A.", "N/A."),
        ("Acme ", "Acme "),
        ("Unknown", "Unknown"),
    ],
)
def test_fill_unknown(spark, text, expected):
    assert one(spark, fill_unknown, text) == expected


def test_member_key(spark):
    assert one(spark, member_key, "Unknown") == "88183b946cc5f0e8c96b2e66e1c74a7e"
    keys = {one(spark, member_key, v) for v in ("Acme", "ACME", "Acme ")}
    assert len(keys) == 3


def test_name_fold(spark):
    assert one(spark, name_fold, "  Jane   DOE ") == "jane doe"
    assert one(spark, name_fold, "Zoë\tAnn") == "zoë ann"


def test_calendar(spark):
    from starling.functions import calendar_columns

    row = spark.createDataFrame([(datetime.date(2015, 2, 1),)], "d date").select(*calendar_columns("d")).first()
    assert tuple(row) == (datetime.date(2015, 2, 1), 2015, 2, 1, 1, "Sun", "February")


def test_signs_are_dropped_without_a_regular_expression(spark):
    row = spark.createDataFrame([("-$1,011.50", " 9 %%")], "money string, percent string")
    parsed = row.select(parse_money("money").alias("m"), parse_percent("percent").alias("p"))
    assert tuple(parsed.first()) == (-1011.5, 0.09)
    assert "regexp_replace" not in parsed._jdf.queryExecution().analyzed().toString()
