"""Sales reports over clean rows: monthly, per manager, per band, rollups and estimates.

All are grouped aggregations with map-side partial aggregation; windows run
only over already-aggregated rows, and distinct counts that must be exact use
the grouping key plus the distinct column as a two-level aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _month(col: str = "Order_Date"):
    return F.trunc(F.col(col), "month")


def monthly_sales_summary(clean: DataFrame) -> DataFrame:
    """Per calendar month: distinct orders, lines, units, discount amount and revenue."""
    return (
        clean.groupBy(_month().alias("month"))
        .agg(
            F.count_distinct("Order_No").alias("orders"),
            F.count("*").alias("lines"),
            F.sum("Order_Quantity").cast("bigint").alias("units"),
            F.sum("Discount_Amount").alias("discount_amount"),
            F.sum("Total").alias("revenue"),
        )
    )


def top_products_by_revenue(clean: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue in each category (revenue desc, NULL last, then name)."""
    per_product = clean.groupBy("Product_Category", "Product_Name").agg(
        F.sum("Total").alias("revenue"), F.count("*").alias("lines")
    )
    w = Window.partitionBy("Product_Category").orderBy(F.col("revenue").desc_nulls_last(), F.col("Product_Name").asc())
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("Product_Category", "rank", "Product_Name", "revenue", "lines")
    )


def account_manager_performance(clean: DataFrame) -> DataFrame:
    """Per account manager: lines, distinct customers, revenue, share of all revenue, mean discount.

    The overall revenue is summed over the per-manager rows (one per manager),
    so no join and no pass over the sales is added for it.
    """
    per_manager = clean.groupBy("Account_Manager").agg(
        F.count("*").alias("lines"),
        F.count_distinct("Customer_Name").alias("customers"),
        F.sum("Total").alias("revenue"),
        F.avg("Discount_Percent").alias("avg_discount"),
    )
    overall = F.sum("revenue").over(Window.partitionBy())
    return per_manager.select(
        "Account_Manager",
        "lines",
        "customers",
        "revenue",
        (F.col("revenue") / overall).alias("revenue_share"),
        "avg_discount",
    )


def ship_lag_stats(clean: DataFrame) -> DataFrame:
    """Per ship mode: lines, missing ship dates, mean/min/max lag in days and shipments before the order."""
    lag = F.datediff(F.col("Ship_Date"), F.col("Order_Date"))
    return clean.groupBy("Ship_Mode").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("Ship_Date").isNull()).alias("no_ship_date"),
        F.avg(lag).alias("avg_lag"),
        F.min(lag).alias("min_lag"),
        F.max(lag).alias("max_lag"),
        F.count_if(lag < 0).alias("shipped_before_order"),
    )


def discount_band(p: str = "Discount_Percent"):
    c = F.col(p)
    return (
        F.when(c.isNull() | F.isnan(c), F.lit("unknown"))
        .when(c == 0, F.lit("none"))
        .when((c > 0) & (c <= 0.05), F.lit("low"))
        .when((c > 0.05) & (c <= 0.10), F.lit("mid"))
        .otherwise(F.lit("high"))
    )


def discount_band_summary(clean: DataFrame) -> DataFrame:
    """Lines, revenue and mean order total per discount band."""
    return clean.groupBy(discount_band().alias("band")).agg(
        F.count("*").alias("lines"), F.sum("Total").alias("revenue"), F.avg("Order_Total").alias("avg_order_total")
    )


def state_quarter_rollup(clean: DataFrame) -> DataFrame:
    """Revenue by (state, year, quarter) with subtotals per (state, year), per state and overall."""
    rolled = (
        clean.select("State", F.year("Order_Date").alias("Year"), F.quarter("Order_Date").alias("Quarter"), "Total")
        .rollup("State", "Year", "Quarter")
        .agg(
            F.count("*").alias("lines"),
            F.sum("Total").alias("revenue"),
            F.grouping_id("State", "Year", "Quarter").alias("_gid"),
        )
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "State", "Year", "Quarter", "lines", "revenue")


def running_monthly_revenue(clean: DataFrame) -> DataFrame:
    """Monthly revenue per customer type and its running total; the window runs over monthly rows only."""
    monthly = clean.groupBy("Customer_Type", _month().alias("month")).agg(F.sum("Total").alias("revenue"))
    w = Window.partitionBy("Customer_Type").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("running_revenue", F.sum("revenue").over(w))


def order_number(order_no: str = "Order_No"):
    """Order number: the text before the last ``-`` of an order line number, or all of it."""
    c = F.col(order_no)
    return F.when(F.instr(c, "-") > 0, F.regexp_extract(c, r"(?s)^(.*)-[^-]*\z", 1)).otherwise(c)


def order_totals(clean: DataFrame) -> DataFrame:
    """Per order: lines, distinct products, first and last order date and revenue."""
    return clean.groupBy(order_number().alias("order_number")).agg(
        F.count("*").alias("lines"),
        F.count_distinct("Product_Name").alias("products"),
        F.min("Order_Date").alias("first_order_date"),
        F.max("Order_Date").alias("last_order_date"),
        F.sum("Total").alias("revenue"),
    )


def product_category_mix(clean: DataFrame) -> DataFrame:
    """Revenue per (customer type, category) and its share of the customer type's revenue."""
    mix = clean.groupBy("Customer_Type", "Product_Category").agg(F.sum("Total").alias("revenue"))
    w = Window.partitionBy("Customer_Type")
    type_total = F.sum("revenue").over(w)
    return mix.withColumn(
        "share", F.when((type_total == 0) | type_total.isNull(), F.lit(None)).otherwise(F.col("revenue") / type_total)
    )


def approx_distinct_customers_by_month(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customer names per month (relative standard deviation ``rsd``)."""
    return clean.groupBy(_month().alias("month")).agg(
        F.approx_count_distinct("Customer_Name", rsd).cast("double").alias("customers_estimate")
    )


def approx_total_percentiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of line totals per category from a mergeable quantile sketch."""
    valid = clean.filter(F.col("Total").isNotNull() & ~F.isnan("Total"))
    q = F.percentile_approx("Total", [0.5, 0.9, 0.99], accuracy)
    return valid.groupBy("Product_Category").agg(F.count("*").alias("lines"), q.alias("_q")).select(
        "Product_Category",
        "lines",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def sales_per_version(dim: DataFrame, clean: DataFrame, name: str, key: str) -> DataFrame:
    """Sales count and total for every distinct version (key, Valid_From, Valid_Until), zero-sale versions kept.

    Sales are first summed per (name, date) so the range join sees one row per
    member-day instead of one per line.
    """
    daily = clean.groupBy(name, "Order_Date").agg(
        F.count("*").alias("_n"), F.sum("Total").alias("_t"), F.count("Total").alias("_tn")
    )
    versions = dim.select(key, name, "Valid_From", "Valid_Until").distinct()
    vu = F.col("Valid_Until")
    cond = (
        (versions[name] == daily[name])
        & (F.col("Valid_From") <= F.col("Order_Date"))
        & (vu.isNull() | (F.col("Order_Date") < vu))
    )
    joined = versions.join(daily, cond, "left")
    summed = joined.groupBy(key, "Valid_From", "Valid_Until").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("sales"),
        F.sum("_t").alias("_sum"),
        F.sum("_tn").alias("_cnt"),
    )
    return summed.select(
        key,
        "Valid_From",
        "Valid_Until",
        "sales",
        F.when(F.col("_cnt") > 0, F.col("_sum")).alias("total_amount"),
    )


def revenue_restatement(received: DataFrame) -> DataFrame:
    """Revenue of each order month as it grew with the months in which its sales were received.

    ``received`` has ``Order_Date``, ``Total`` and ``delivery_month``, one row per clean sale.
    """
    months = received.groupBy(_month().alias("order_month"), "delivery_month").agg(
        F.count("*").alias("lines"), F.sum("Total").alias("revenue")
    )
    so_far = Window.partitionBy("order_month").orderBy("delivery_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("revenue_to_date", F.sum("revenue").over(so_far))
