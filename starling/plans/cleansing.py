"""Jobs that type, validate and cleanse landed sales lines.

Each job takes a session and the folder holding the input tables and returns
a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions import fill_unknown as fill_unknown_col
from starling.functions import (
    member_key,
    parse_day_first_date,
    parse_int,
    parse_money,
    parse_percent,
)
from starling.operators import cleanse, history
from starling.operators.star import date_dimension
from starling.plans import inputs
from starling.plans import sql_text as _sql
from starling.schema import (
    CLEAN_SCHEMA,
    CUSTOMER,
    DESCRIPTIVE_COLUMNS,
    MONEY_COLUMNS,
    SOURCE_TO_CLEAN,
)
from starling.sources.tables import table_scan, write_generation
from starling.sources.workspace import new_work_dir

CLEAN_TO_SOURCE = {v: k for k, v in SOURCE_TO_CLEAN.items()}


def apply_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed lines under clean names with money, percent, quantity and dates parsed; lineage kept."""
    return cleanse.apply_types(inputs.order_lines(spark, base_dir))


def parse_money_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight money columns of every landed line as doubles."""
    lines = inputs.order_lines(spark, base_dir)
    return lines.select("delivery_id", "line_no", *[parse_money(CLEAN_TO_SOURCE[c]).alias(c) for c in MONEY_COLUMNS])


def parse_percent_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """The discount percent of every landed line as a fraction."""
    lines = inputs.order_lines(spark, base_dir)
    return lines.select("delivery_id", "line_no", parse_percent("discount_percent").alias("Discount_Percent"))


def parse_int_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order quantity of every landed line as a 32-bit integer."""
    lines = inputs.order_lines(spark, base_dir)
    return lines.select("delivery_id", "line_no", parse_int("order_quantity").alias("Order_Quantity"))


def parse_date_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order and ship dates of every landed line, parsed strictly day first."""
    lines = inputs.order_lines(spark, base_dir)
    return lines.select(
        "delivery_id",
        "line_no",
        parse_day_first_date("order_date").alias("Order_Date"),
        parse_day_first_date("ship_date").alias("Ship_Date"),
    )


def fill_unknown(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eleven descriptive columns of every landed line with missing values as ``Unknown``."""
    lines = inputs.order_lines(spark, base_dir)
    return lines.select(
        "delivery_id", "line_no", *[fill_unknown_col(CLEAN_TO_SOURCE[c]).alias(c) for c in DESCRIPTIVE_COLUMNS]
    )


def add_partition_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partition date (strict day-first order date) and partition month of every landed line."""
    lines = inputs.order_lines(spark, base_dir)
    day = parse_day_first_date("order_date")
    return lines.select("delivery_id", "line_no", day.alias("Partition_Date"), F.trunc(day, "month").alias("Partition_Month"))


def hash_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer and product keys of every landed line: MD5 of the filled business names."""
    lines = inputs.order_lines(spark, base_dir)
    customer = fill_unknown_col("customer_name")
    product = fill_unknown_col("product_name")
    return lines.select(
        "delivery_id",
        "line_no",
        customer.alias("Customer_Name"),
        member_key(customer).alias("Customer_Key"),
        product.alias("Product_Name"),
        member_key(product).alias("Product_Key"),
    )


def calendar_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar attributes of every distinct order or ship date found in the landed lines."""
    lines = inputs.order_lines(spark, base_dir)
    dates = lines.select(parse_day_first_date("order_date").alias("d")).unionByName(
        lines.select(parse_day_first_date("ship_date").alias("d"))
    )
    return date_dimension(dates, "d")


def normalize_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean column name of every distinct header field delivered; fails if two fields clash."""
    landing = inputs.landing_files(spark, base_dir)
    fields = landing.select(F.explode("header").alias("field"))
    return cleanse.header_name_map(fields)


def quality_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed landed lines that pass validation, repeats and lineage kept."""
    return cleanse.quality_filter(cleanse.apply_types(inputs.order_lines(spark, base_dir)))


def dedup_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct rows of the 24 typed columns."""
    return cleanse.dedup_rows(cleanse.apply_types(inputs.order_lines(spark, base_dir), keep=()))


def clean_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, deduplicated, validated and filled sales rows."""
    return cleanse.clean_sales(inputs.order_lines(spark, base_dir))


def staged_clean_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same rows written once and read back, for jobs that need them several times."""
    location = new_work_dir(spark, "clean_sales")
    write_generation(clean_sales(spark, base_dir), location)
    return table_scan(spark, location, CLEAN_SCHEMA)


def one_row_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer name, the earliest clean order, ties broken by the tracked attributes."""
    return history.one_row_per_key(clean_sales(spark, base_dir), CUSTOMER)


# Reference SQL (DuckDB) stating what each cleansing job returns.

APPLY_TYPES_SQL = f"SELECT {_sql.typed_select(True)} FROM order_lines"
PARSE_MONEY_SQL = "SELECT delivery_id, line_no, " + ", ".join(
    f"{_sql.money(s)} AS {_sql.q(c)}" for s, c in SOURCE_TO_CLEAN.items() if c in MONEY_COLUMNS
) + " FROM order_lines"
PARSE_PERCENT_SQL = f"SELECT delivery_id, line_no, {_sql.percent('discount_percent')} AS \"Discount_Percent\" FROM order_lines"
PARSE_INT_SQL = f"SELECT delivery_id, line_no, {_sql.integer('order_quantity')} AS \"Order_Quantity\" FROM order_lines"
PARSE_DATE_SQL = (
    f"SELECT delivery_id, line_no, {_sql.day_first('order_date')} AS \"Order_Date\", "
    f"{_sql.day_first('ship_date')} AS \"Ship_Date\" FROM order_lines"
)
FILL_UNKNOWN_SQL = "SELECT delivery_id, line_no, " + ", ".join(
    f"{_sql.fill(CLEAN_TO_SOURCE[c])} AS {_sql.q(c)}" for c in DESCRIPTIVE_COLUMNS
) + " FROM order_lines"
ADD_PARTITION_DATE_SQL = (
    f"SELECT delivery_id, line_no, {_sql.day_first('order_date')} AS \"Partition_Date\", "
    f"CAST(date_trunc('month', {_sql.day_first('order_date')}) AS DATE) AS \"Partition_Month\" FROM order_lines"
)
HASH_KEY_SQL = (
    f"SELECT delivery_id, line_no, {_sql.fill('customer_name')} AS \"Customer_Name\", "
    f"md5({_sql.fill('customer_name')}) AS \"Customer_Key\", {_sql.fill('product_name')} AS \"Product_Name\", "
    f"md5({_sql.fill('product_name')}) AS \"Product_Key\" FROM order_lines"
)


def _calendar_sql(source: str) -> str:
    return (
        "SELECT d AS \"Date_Key\", CAST(year(d) AS INTEGER) AS \"Year\", CAST(month(d) AS INTEGER) AS \"Month\", "
        "CAST(day(d) AS INTEGER) AS \"Day\", CAST(quarter(d) AS INTEGER) AS \"Quarter\", "
        "strftime(d, '%a') AS \"Day_Of_Week\", strftime(d, '%B') AS \"Month_Name\" "
        f"FROM (SELECT DISTINCT d FROM ({source}) WHERE d IS NOT NULL)"
    )


CALENDAR_COLUMNS_SQL = _calendar_sql(
    f"SELECT {_sql.day_first('order_date')} AS d FROM order_lines UNION ALL "
    f"SELECT {_sql.day_first('ship_date')} AS d FROM order_lines"
)
NORMALIZE_NAMES_SQL = (
    "SELECT source_name, replace(replace(replace(source_name, ' ', '_'), '%', 'Percent'), '$', 'Amount') AS clean_name "
    "FROM (SELECT DISTINCT unnest(header) AS source_name FROM landing_files)"
)
QUALITY_FILTER_SQL = f"SELECT * FROM (SELECT {_sql.typed_select(True)} FROM order_lines) WHERE {_sql.passes()}"
DEDUP_ROWS_SQL = f"SELECT DISTINCT {_sql.typed_select(False)} FROM order_lines"
CLEAN_SALES_SQL = f"WITH {_sql.clean_cte()} SELECT * FROM clean"
ONE_ROW_PER_KEY_SQL = (
    f"WITH {_sql.clean_cte()}, {_sql.chosen_cte('Customer_Name', CUSTOMER.tracked)} SELECT * FROM chosen"
)
