"""Star builders and history jobs against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from starling.plans import history, star
from tests.oracle import assert_same_rows, duck

CASES = {
    "dim_customers_build": (star.dim_customers_build, star.DIM_CUSTOMERS_BUILD_SQL),
    "dim_products_build": (star.dim_products_build, star.DIM_PRODUCTS_BUILD_SQL),
    "dim_date_build": (star.dim_date_build, star.DIM_DATE_BUILD_SQL),
    "fact_sales_build": (star.fact_sales_build, star.FACT_SALES_BUILD_SQL),
    "scd2_init": (star.scd2_init, star.SCD2_INIT_SQL),
    "dim_date_merge": (star.dim_date_merge, star.DIM_DATE_MERGE_SQL),
    "current_versions": (history.current_versions, history.CURRENT_VERSIONS_SQL),
    "customer_as_of": (history.customer_as_of, history.CUSTOMER_AS_OF_SQL),
    "point_in_time_join": (history.point_in_time_join, history.POINT_IN_TIME_JOIN_SQL),
    "point_in_time_join_closed": (history.point_in_time_join_closed, history.POINT_IN_TIME_JOIN_CLOSED_SQL),
    "detect_changes": (history.detect_changes, history.DETECT_CHANGES_SQL),
    "scd2_summary": (history.scd2_summary, history.SCD2_SUMMARY_SQL),
    "scd2_late_changes": (history.scd2_late_changes, history.SCD2_LATE_CHANGES_SQL),
    "scd2_merge": (history.scd2_merge, history.SCD2_MERGE_SQL),
    "scd2_product_merge": (history.scd2_product_merge, history.SCD2_PRODUCT_MERGE_SQL),
    "scd2_history_check": (history.scd2_history_check, history.SCD2_HISTORY_CHECK_SQL),
    "fact_lookup_misses": (history.fact_lookup_misses, history.FACT_LOOKUP_MISSES_SQL),
    "sales_per_customer_version": (history.sales_per_customer_version, history.SALES_PER_CUSTOMER_VERSION_SQL),
}
WRITING = {
    "silver_full_rebuild": (star.silver_full_rebuild, star.SILVER_FULL_REBUILD_SQL),
    "silver_incremental_load": (history.silver_incremental_load, history.SILVER_INCREMENTAL_LOAD_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_matches_reference(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, base), duck(base, sql))


@pytest.mark.parametrize("name", sorted(WRITING))
def test_written_tables_match_reference(spark, odd_dir, name):
    job, sql = WRITING[name]
    assert_same_rows(job(spark, odd_dir), duck(odd_dir, sql))


OWN = {
    "scd2_product_summary": (history.scd2_product_summary, history.SCD2_PRODUCT_SUMMARY_SQL),
    "scd2_product_history_check": (history.scd2_product_history_check, history.SCD2_PRODUCT_HISTORY_CHECK_SQL),
    "fact_sales_closed_bounds": (star.fact_sales_closed_bounds, star.FACT_SALES_CLOSED_BOUNDS_SQL),
    "scd2_product_late_changes": (history.scd2_product_late_changes, history.SCD2_PRODUCT_LATE_CHANGES_SQL),
    "customer_change_frequency": (history.customer_change_frequency, history.CUSTOMER_CHANGE_FREQUENCY_SQL),
    "fact_sales_closed_after_merge": (history.fact_sales_closed_after_merge, history.FACT_SALES_CLOSED_AFTER_MERGE_SQL),
}


@pytest.mark.parametrize("name", sorted(OWN))
@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_product_side_and_closed_facts_match_reference(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    job, sql = OWN[name]
    assert_same_rows(job(spark, base), duck(base, sql))


def test_written_star_holds_together(spark, odd_dir):
    rows = {r["check"]: (r["violations"], r["passed"]) for r in star.star_consistency_check(spark, odd_dir).collect()}
    assert len(rows) == 7
    assert all(v == (0, True) for v in rows.values()), rows
