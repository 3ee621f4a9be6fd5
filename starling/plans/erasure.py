"""Erasure of customers who stopped buying from the raw lines, the customer dimension and the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.operators import cleanse, erasure, history, star
from starling.plans import inputs
from starling.plans import sql_text as _sql
from starling.plans.star import StarLocations
from starling.schema import CUSTOMER, PRODUCT
from starling.sources.tables import table_scan, write_generation
from starling.sources.workspace import new_work_dir

#: Days after their last order for which customers are kept.
KEPT_DAYS = 730


def erase_customers(lines: DataFrame, customers: DataFrame, where: StarLocations, days: int = KEPT_DAYS) -> DataFrame:
    """Write raw lines, customer dimension and facts under ``where`` without the names of customers who stopped buying.

    Persons expire as a whole, in all spellings of their name. Facts are built from sales whose
    repeats were removed before names were erased, so no two sales become one. Nothing that
    holds an erased name is written, not even in passing. The tables given are left as they
    are: remove them once readers use the new ones. Returns the written lines.
    """
    active = erasure.active_persons(lines, days)
    clean = cleanse.clean_sales(lines)
    if active is not None:
        write_generation(active, f"{where.root}/active_persons")
        active = table_scan(lines.sparkSession, f"{where.root}/active_persons", active.schema)
        lines = erasure.erase_names(lines, "customer_name", "address", active)
        clean = erasure.erase_names(clean, "Customer_Name", "Address", active)
        customers = erasure.erase_versions(customers, active)
    write_generation(lines, f"{where.root}/bronze")
    write_generation(clean, where.clean)
    clean = table_scan(lines.sparkSession, where.clean, clean.schema)
    merged = history.scd2_merge(customers, history.incoming_members(clean.where(clean[CUSTOMER.name] != erasure.ERASED), CUSTOMER), CUSTOMER)
    write_generation(merged, where.customers)
    facts = star.fact_sales_latest(
        clean, table_scan(lines.sparkSession, where.customers, CUSTOMER.schema), star.build_dimension(clean, PRODUCT)
    )
    write_generation(facts.hint("rebalance", "Partition_Date"), where.facts, ("Partition_Date",))
    return table_scan(lines.sparkSession, f"{where.root}/bronze", lines.schema)


def customer_erasure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Erase customers without an order in the last two years of sales; returns the raw lines afterwards."""
    where = StarLocations(new_work_dir(spark, "erased"))
    return erase_customers(inputs.order_lines(spark, base_dir), inputs.customer_versions(spark, base_dir), where)


# Reference SQL (DuckDB) stating the raw lines after the erasure.
_FOLD = "trim(regexp_replace(lower(customer_name), '\\s+', ' ', 'g'), ' ')"
CUSTOMER_ERASURE_SQL = (
    f"WITH p AS (SELECT *, CASE WHEN {_sql.fill('customer_name')} <> 'Unknown' AND {_FOLD} NOT IN ('unknown', 'erased') "
    f"THEN {_FOLD} END AS person, {_sql.day_first('order_date')} AS day FROM order_lines), "
    "e AS (SELECT *, person IS NOT NULL AND coalesce(max(day) OVER (PARTITION BY person), DATE '0001-01-01') "
    "< max(day) OVER () - 730 AS gone FROM p) SELECT * EXCLUDE (person, day, gone) REPLACE ("
    "CASE WHEN gone THEN 'Erased' ELSE customer_name END AS customer_name, "
    "CASE WHEN gone THEN 'Erased' ELSE address END AS address) FROM e"
)
