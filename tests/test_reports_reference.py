"""Sales reports against their DuckDB reference SQL, and the estimates against exact figures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starling.operators import baskets
from starling.plans import reports
from tests.oracle import assert_same_rows, duck

CASES = {
    "monthly_sales_summary": (reports.monthly_sales_summary, reports.MONTHLY_SALES_SUMMARY_SQL),
    "top_products_by_revenue": (reports.top_products_by_revenue, reports.TOP_PRODUCTS_BY_REVENUE_SQL),
    "account_manager_performance": (reports.account_manager_performance, reports.ACCOUNT_MANAGER_PERFORMANCE_SQL),
    "ship_lag_stats": (reports.ship_lag_stats, reports.SHIP_LAG_STATS_SQL),
    "discount_band_summary": (reports.discount_band_summary, reports.DISCOUNT_BAND_SUMMARY_SQL),
    "state_quarter_rollup": (reports.state_quarter_rollup, reports.STATE_QUARTER_ROLLUP_SQL),
    "running_monthly_revenue": (reports.running_monthly_revenue, reports.RUNNING_MONTHLY_REVENUE_SQL),
    "order_totals": (reports.order_totals, reports.ORDER_TOTALS_SQL),
    "late_revenue_restatement": (reports.late_revenue_restatement, reports.LATE_REVENUE_RESTATEMENT_SQL),
    "products_bought_together": (reports.products_bought_together, reports.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "product_category_mix": (reports.product_category_mix, reports.PRODUCT_CATEGORY_MIX_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_matches_reference(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, base), duck(base, sql))


def test_distinct_customer_estimates_within_bound(spark, medium_dir):
    from starling.plans.cleansing import clean_sales

    exact = clean_sales(spark, medium_dir).groupBy(F.trunc("Order_Date", "month").alias("month")).agg(
        F.count_distinct("Customer_Name").alias("exact")
    )
    est = reports.approx_distinct_customers_by_month(spark, medium_dir)
    rows = est.join(exact, "month", "full_outer").collect()
    assert rows
    for r in rows:
        assert r["customers_estimate"] is not None and r["exact"] is not None
        bound = 5 if r["exact"] < 100 else 0.05 * r["exact"]
        assert abs(r["customers_estimate"] - r["exact"]) <= bound


def test_percentiles_within_rank_error(spark, medium_dir):
    from starling.plans.cleansing import clean_sales

    est = {r["Product_Category"]: r for r in reports.approx_total_percentiles(spark, medium_dir).collect()}
    clean = clean_sales(spark, medium_dir).filter(F.col("Total").isNotNull() & ~F.isnan("Total"))
    values = {}
    for r in clean.select("Product_Category", "Total").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(values) == set(est)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert est[cat]["lines"] == n
        for qn, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = est[cat][col]
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            target = min(max(qn * n, 1), n)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (cat, col, v, lo, hi, target)


def test_large_orders_are_paired_in_parts(spark, monkeypatch):
    """Made-up orders: one with more products than are paired at once, one that shares two of them."""
    monkeypatch.setattr(baskets, "PRODUCTS_AT_ONCE", 3)
    items = [("1", f"p{i}") for i in range(10)] + [("2", "p0"), ("2", "p1"), ("3", "p0")]
    rows = baskets.bought_together(spark.createDataFrame(items, "order_number string, Product_Name string")).collect()
    assert len(rows) == len({(r.product_a, r.product_b) for r in rows}) == 45
    assert [tuple(r)[2:] for r in rows if (r.product_a, r.product_b) == ("p0", "p1")] == [(2, 3, 2, 1.0)]
