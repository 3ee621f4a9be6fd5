"""Derived tables that are kept current load by load equal those built anew."""

from __future__ import annotations

from pyspark.sql import functions as F
from starling.operators.profile import parts_schema, profile_history
from starling.plans import inputs, upkeep
from starling.sources.tables import table_scan
from tests.oracle import Result, assert_same_rows, duck
from tests.test_sources import scratch


def test_profile_history_matches_reference(spark, odd_dir):
    got = upkeep.column_profile_history(spark, odd_dir).persist()
    want = duck(odd_dir, upkeep.COLUMN_PROFILE_HISTORY_SQL)
    place = want.columns.index("distinct_values")
    exact = {row[:2]: row[place] for row in want.rows}
    without = Result([c for c in want.columns if c != "distinct_values"], [r[:place] + r[place + 1 :] for r in want.rows])
    assert_same_rows(got.drop("distinct_estimate"), without)
    for row in got.collect():
        assert abs(row.distinct_estimate - exact[row.delivery_month, row.column_name]) <= 0.05 * exact[row.delivery_month, row.column_name]
    got.unpersist()


def test_profile_extends_month_by_month(spark, odd_dir):
    lines, landing = inputs.order_lines(spark, odd_dir), inputs.landing_files(spark, odd_dir)
    # Lines of a made-up early cut: the month of the cut is incomplete at first.
    arrivals = sorted(r[0] for r in landing.select("delivered_at").collect())
    location, schema = scratch(), parts_schema("delivery_month")
    for cut in (arrivals[3], arrivals[3], arrivals[-1]):
        upkeep.extend_column_profile(lines, landing.where(F.col("delivered_at") <= F.lit(cut)), location)
    grown = profile_history(table_scan(spark, location, schema), "delivery_month")
    at_once = upkeep.column_profile_history(spark, odd_dir)
    assert sorted(map(str, grown.collect())) == sorted(map(str, at_once.collect()))


def test_months_without_lines_keep_the_profile(spark, small_dir):
    lines, landing = inputs.order_lines(spark, small_dir), inputs.landing_files(spark, small_dir)
    # A made-up delivery without lines, a year after the others.
    later = landing.limit(1).withColumns(
        {"delivery_id": F.lit(-1).cast("bigint"), "delivered_at": F.timestamp_seconds(F.lit(1_900_000_000))}
    )
    location = scratch()
    upkeep.extend_column_profile(lines, landing.unionByName(later), location)
    history = profile_history(table_scan(spark, location, parts_schema("delivery_month")), "delivery_month")
    last = history.where("delivery_month = '2030-03-01' and column_name = 'city'").first()
    assert last.rows == lines.count() and last.min_value is not None


def test_refresh_finds_dates_of_changed_members(spark):
    """Made-up rows: a version change alters a sale on a date for which the load brought none."""
    day = "Date_Key string, city string"
    before = spark.createDataFrame([("2014-01-01", "Ayr"), ("2014-01-02", "Ayr"), ("2014-01-02", "Ayr")], day)
    now = spark.createDataFrame([("2014-01-01", "Ayr"), ("2014-01-02", "Ayr"), ("2014-01-02", "Bonn"), ("2014-01-03", None)], day)
    assert sorted(map(tuple, upkeep.differing_dates(before, now).collect())) == [("2014-01-02", 0, 1), ("2014-01-03", 1, 0)]


def test_comparing_dates_shuffles_no_wide_rows(spark):
    columns = "Date_Key string, city string, total double"
    before = spark.createDataFrame([("2014-01-01", None, 0.0), ("2014-01-01", "", float("nan"))], columns)
    now = spark.createDataFrame([("2014-01-01", None, -0.0), ("2014-01-01", "", float("nan")), ("2014-01-02", "", None)], columns)
    differing = upkeep.differing_dates(before, now)
    assert list(map(tuple, differing.collect())) == [("2014-01-02", 1, 0)]
    exchanges = [line for line in differing._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert exchanges and not any("city" in line or "total" in line for line in exchanges)
