"""Sales reports over the clean rows of all landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import baskets, cleanse, reports
from starling.operators.deliveries import attach_deliveries, delivery_month
from starling.plans import inputs
from starling.plans import sql_text as _sql
from starling.plans.cleansing import clean_sales
from starling.schema import CLEAN_COLUMNS
from starling.sources.tables import table_scan, write_generation
from starling.sources.workspace import new_work_dir


def monthly_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, lines, units, discounts and revenue per calendar month."""
    return reports.monthly_sales_summary(clean_sales(spark, base_dir))


def top_products_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten highest-revenue products of each category."""
    return reports.top_products_by_revenue(clean_sales(spark, base_dir))


def account_manager_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, customers, revenue, revenue share and mean discount per account manager."""
    return reports.account_manager_performance(clean_sales(spark, base_dir))


def ship_lag_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-to-shipment lag per ship mode, with missing and early shipments."""
    return reports.ship_lag_stats(clean_sales(spark, base_dir))


def discount_band_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per discount band."""
    return reports.discount_band_summary(clean_sales(spark, base_dir))


def state_quarter_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by state, year and quarter with subtotals and a grand total."""
    return reports.state_quarter_rollup(clean_sales(spark, base_dir))


def running_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue per customer type with its running total."""
    return reports.running_monthly_revenue(clean_sales(spark, base_dir))


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales lines rolled up to whole orders."""
    return reports.order_totals(clean_sales(spark, base_dir))


def product_category_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each product category in each customer type's revenue."""
    return reports.product_category_mix(clean_sales(spark, base_dir))


def approx_distinct_customers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct customers per month (HyperLogLog++, about 1% standard error)."""
    return reports.approx_distinct_customers_by_month(clean_sales(spark, base_dir))


def approx_total_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of line totals per category."""
    return reports.approx_total_percentiles(clean_sales(spark, base_dir))


def late_revenue_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of each order month by the month in which its sales were first delivered, with its running total."""
    manifest = inputs.landing_files(spark, base_dir).select("delivery_id", delivery_month())
    typed = cleanse.quality_filter(cleanse.apply_types(inputs.order_lines(spark, base_dir), keep=("delivery_id",)))
    # Lines that are equal once typed are one sale, received with the first of them.
    first = attach_deliveries(typed, manifest, "inner").groupBy(*CLEAN_COLUMNS).agg(F.min("delivery_month").alias("delivery_month"))
    return reports.revenue_restatement(first)


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products that share orders, with the orders of each and the lift over chance."""
    items, location = baskets.basket_items(clean_sales(spark, base_dir)), new_work_dir(spark, "basket_items")
    write_generation(items, location)
    return baskets.bought_together(table_scan(spark, location, items.schema))


# Reference SQL (DuckDB) stating what each report returns.
_CLEAN = f"WITH {_sql.clean_cte()}"

MONTHLY_SALES_SUMMARY_SQL = (
    f"{_CLEAN} SELECT CAST(date_trunc('month', \"Order_Date\") AS DATE) AS month, "
    "count(DISTINCT \"Order_No\") AS orders, count(*) AS lines, CAST(sum(\"Order_Quantity\") AS BIGINT) AS units, "
    "sum(\"Discount_Amount\") AS discount_amount, sum(\"Total\") AS revenue FROM clean GROUP BY 1"
)
TOP_PRODUCTS_BY_REVENUE_SQL = (
    f"{_CLEAN}, p AS (SELECT \"Product_Category\", \"Product_Name\", sum(\"Total\") AS revenue, count(*) AS lines "
    "FROM clean GROUP BY 1, 2), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY \"Product_Category\" "
    "ORDER BY revenue DESC NULLS LAST, \"Product_Name\") AS INTEGER) AS rank FROM p) "
    "SELECT \"Product_Category\", rank, \"Product_Name\", revenue, lines FROM r WHERE rank <= 10"
)
ACCOUNT_MANAGER_PERFORMANCE_SQL = (
    f"{_CLEAN} SELECT \"Account_Manager\", count(*) AS lines, count(DISTINCT \"Customer_Name\") AS customers, "
    "sum(\"Total\") AS revenue, sum(\"Total\") / (SELECT sum(\"Total\") FROM clean) AS revenue_share, "
    "avg(\"Discount_Percent\") AS avg_discount FROM clean GROUP BY 1"
)
SHIP_LAG_STATS_SQL = (
    f"{_CLEAN}, l AS (SELECT \"Ship_Mode\", \"Ship_Date\", \"Ship_Date\" - \"Order_Date\" AS lag FROM clean) "
    "SELECT \"Ship_Mode\", count(*) AS lines, count(*) FILTER (WHERE \"Ship_Date\" IS NULL) AS no_ship_date, "
    "avg(lag) AS avg_lag, CAST(min(lag) AS INTEGER) AS min_lag, CAST(max(lag) AS INTEGER) AS max_lag, "
    "count(*) FILTER (WHERE lag < 0) AS shipped_before_order FROM l GROUP BY 1"
)
DISCOUNT_BAND_SUMMARY_SQL = (
    f"{_CLEAN}, b AS (SELECT CASE WHEN \"Discount_Percent\" IS NULL OR isnan(\"Discount_Percent\") THEN 'unknown' "
    "WHEN \"Discount_Percent\" = 0 THEN 'none' WHEN \"Discount_Percent\" > 0 AND \"Discount_Percent\" <= 0.05 THEN 'low' "
    "WHEN \"Discount_Percent\" > 0.05 AND \"Discount_Percent\" <= 0.10 THEN 'mid' ELSE 'high' END AS band, * FROM clean) "
    "SELECT band, count(*) AS lines, sum(\"Total\") AS revenue, avg(\"Order_Total\") AS avg_order_total FROM b GROUP BY 1"
)
STATE_QUARTER_ROLLUP_SQL = (
    f"{_CLEAN}, s AS (SELECT \"State\", CAST(year(\"Order_Date\") AS INTEGER) AS y, "
    "CAST(quarter(\"Order_Date\") AS INTEGER) AS qr, \"Total\" FROM clean) "
    "SELECT 3 AS level, \"State\", y AS \"Year\", qr AS \"Quarter\", count(*) AS lines, sum(\"Total\") AS revenue "
    "FROM s GROUP BY 2, 3, 4 UNION ALL "
    "SELECT 2, \"State\", y, CAST(NULL AS INTEGER), count(*), sum(\"Total\") FROM s GROUP BY 2, 3 UNION ALL "
    "SELECT 1, \"State\", CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), count(*), sum(\"Total\") FROM s GROUP BY 2 "
    "UNION ALL SELECT 0, CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), count(*), sum(\"Total\") FROM s"
)
RUNNING_MONTHLY_REVENUE_SQL = (
    f"{_CLEAN}, m AS (SELECT \"Customer_Type\", CAST(date_trunc('month', \"Order_Date\") AS DATE) AS month, "
    "sum(\"Total\") AS revenue FROM clean GROUP BY 1, 2) SELECT \"Customer_Type\", month, revenue, "
    "sum(revenue) OVER (PARTITION BY \"Customer_Type\" ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) "
    "AS running_revenue FROM m"
)
ORDER_TOTALS_SQL = (
    f"{_CLEAN} SELECT CASE WHEN strpos(\"Order_No\", '-') > 0 THEN regexp_extract(\"Order_No\", '^(.*)-[^-]*$', 1) "
    "ELSE \"Order_No\" END AS order_number, count(*) AS lines, count(DISTINCT \"Product_Name\") AS products, "
    "min(\"Order_Date\") AS first_order_date, max(\"Order_Date\") AS last_order_date, sum(\"Total\") AS revenue "
    "FROM clean GROUP BY 1"
)
PRODUCT_CATEGORY_MIX_SQL = (
    f"{_CLEAN}, m AS (SELECT \"Customer_Type\", \"Product_Category\", sum(\"Total\") AS revenue FROM clean GROUP BY 1, 2), "
    "t AS (SELECT *, sum(revenue) OVER (PARTITION BY \"Customer_Type\") AS tt FROM m) "
    "SELECT \"Customer_Type\", \"Product_Category\", revenue, CASE WHEN tt = 0 OR tt IS NULL THEN NULL "
    "ELSE revenue / tt END AS share FROM t"
)
LATE_REVENUE_RESTATEMENT_SQL = (
    f"WITH typed AS (SELECT {_sql.typed_select(False)}, CAST(date_trunc('month', delivered_at AT TIME ZONE 'UTC') AS DATE) AS dm "
    "FROM order_lines JOIN landing_files USING (delivery_id)), first AS (SELECT * EXCLUDE (dm), min(dm) AS delivery_month "
    f"FROM typed GROUP BY ALL), m AS (SELECT CAST(date_trunc('month', \"Order_Date\") AS DATE) AS order_month, delivery_month, "
    f"count(*) AS lines, sum(\"Total\") AS revenue FROM first WHERE {_sql.passes()} GROUP BY 1, 2) SELECT *, sum(revenue) OVER "
    "(PARTITION BY order_month ORDER BY delivery_month) AS revenue_to_date FROM m"
)
PRODUCTS_BOUGHT_TOGETHER_SQL = (
    f"{_CLEAN}, i AS (SELECT DISTINCT CASE WHEN strpos(\"Order_No\", '-') > 0 THEN regexp_extract(\"Order_No\", "
    "'^(.*)-[^-]*$', 1) ELSE \"Order_No\" END AS o, \"Product_Name\" AS p FROM clean), "
    "k AS (SELECT * FROM i WHERE regexp_matches(o, '\\S') AND p <> 'Unknown'), n AS (SELECT p, count(*) AS n FROM k GROUP BY 1) "
    "SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders, any_value(na.n) AS orders_a, any_value(nb.n) AS orders_b, "
    "count(*) * (SELECT count(DISTINCT o) FROM k)::DOUBLE / (any_value(na.n) * any_value(nb.n)) AS lift "
    "FROM k a JOIN k b ON a.o = b.o AND a.p < b.p JOIN n na ON na.p = a.p JOIN n nb ON nb.p = b.p GROUP BY 1, 2"
)
