"""Jobs that build, write and check the star schema: dimensions, facts and their maintenance."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starling.operators import cleanse, star
from starling.operators.deliveries import attach_deliveries
from starling.plans import inputs
from starling.plans import sql_text as _sql
from starling.plans.cleansing import clean_sales, staged_clean_sales
from starling.schema import (
    CLEAN_SCHEMA,
    CUSTOMER,
    DATE_DIM_SCHEMA,
    FACT_SCHEMA,
    PRODUCT,
)
from starling.sources.tables import (
    compact_table,
    enforce_schema as check_schema,
    table_scan,
    write_generation,
)
from starling.sources.workspace import new_work_dir

log = logging.getLogger(__name__)

# Deliveries that arrived before this instant (2015-01-01 00:00 UTC, in Unix seconds) form the early batch.
EARLY_BATCH_END_SECONDS = 1_420_070_400


def arrived_early(delivered_at: str = "delivered_at"):
    """Whether a delivery arrived before 2015-01-01 00:00 UTC, whatever the session time zone."""
    return F.col(delivered_at) < F.timestamp_seconds(F.lit(EARLY_BATCH_END_SECONDS))


@dataclass(frozen=True)
class StarLocations:
    """Locations of the four star tables (and the staged clean rows) under one root."""

    root: str

    @property
    def customers(self) -> str:
        return f"{self.root}/dim_customers"

    @property
    def products(self) -> str:
        return f"{self.root}/dim_products"

    @property
    def dates(self) -> str:
        return f"{self.root}/dim_date"

    @property
    def facts(self) -> str:
        return f"{self.root}/fact_sales"

    @property
    def clean(self) -> str:
        return f"{self.root}/clean_sales"


def dim_customers_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-load customer dimension: one open version per clean customer name."""
    return star.build_dimension(clean_sales(spark, base_dir), CUSTOMER)


def dim_products_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-load product dimension: one open version per clean product name."""
    return star.build_dimension(clean_sales(spark, base_dir), PRODUCT)


def dim_date_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date dimension over the distinct order dates of the clean rows."""
    return star.date_dimension(clean_sales(spark, base_dir))


def fact_sales_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales facts keyed to the first-load customer and product versions in force on each order date."""
    clean = staged_clean_sales(spark, base_dir)
    return star.fact_sales(clean, star.build_dimension(clean, CUSTOMER), star.build_dimension(clean, PRODUCT))


def fact_sales_closed_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales facts keyed to first-load versions under the inclusive validity rule (``Valid_From <= d <= end``).

    On a first load every member has one open version, so this equals the
    half-open facts; it is the comparison point for history where a change day
    makes the inclusive rule count a sale twice.
    """
    from starling.operators.joins import CLOSED

    clean = staged_clean_sales(spark, base_dir)
    return star.fact_sales(clean, star.build_dimension(clean, CUSTOMER), star.build_dimension(clean, PRODUCT), CLOSED)


def scd2_init(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-load versions of both dimensions in one table: dimension, business name, key, validity."""
    clean = staged_clean_sales(spark, base_dir)
    parts = []
    for spec in (CUSTOMER, PRODUCT):
        dim = star.build_dimension(clean, spec)
        parts.append(
            dim.select(
                F.lit(spec.label).alias("dimension"),
                F.col(spec.name).alias("business_name"),
                F.col(spec.key).alias("member_key"),
                "Valid_From",
                "Valid_Until",
            )
        )
    return parts[0].unionByName(parts[1])


def write_star(clean: DataFrame, where: StarLocations) -> None:
    """Stage the clean rows once, then build and write the four star tables from the staged copy."""
    spark = clean.sparkSession
    write_generation(clean, where.clean)
    staged = table_scan(spark, where.clean, CLEAN_SCHEMA)
    customers = star.build_dimension(staged, CUSTOMER)
    products = star.build_dimension(staged, PRODUCT)
    write_generation(customers, where.customers)
    write_generation(products, where.products)
    write_generation(star.date_dimension(staged), where.dates)
    stored_customers = table_scan(spark, where.customers, CUSTOMER.schema)
    stored_products = table_scan(spark, where.products, PRODUCT.schema)
    facts = check_schema(star.fact_sales(staged, stored_customers, stored_products), FACT_SCHEMA)
    write_generation(facts.hint("rebalance", "Partition_Date"), where.facts, ("Partition_Date",))


def observed_clean_sales(lines: DataFrame) -> tuple[DataFrame, Observation]:
    """Clean rows plus an observation that counts deduplicated and rejected rows when they are computed."""
    obs = Observation("cleansing")
    deduped = cleanse.dedup_rows(cleanse.apply_types(lines, keep=())).observe(
        obs,
        F.count(F.lit(1)).alias("deduplicated_rows"),
        F.count_if(~cleanse.passes_quality()).alias("rejected_rows"),
    )
    return cleanse.fill_unknown(cleanse.quality_filter(deduped)), obs


def rebuild_star(lines: DataFrame, where: StarLocations) -> dict[str, int] | None:
    """Full rebuild of the star schema from raw source lines; returns the cleansing counts.

    Nothing is written, and None returned, when there are no lines.
    """
    if lines.isEmpty():
        log.info("silver rebuild skipped: no input rows")
        return None
    clean, obs = observed_clean_sales(lines)
    write_star(clean, where)
    counts = {k: int(v) for k, v in obs.get.items()}
    log.info("silver rebuild: %d deduplicated rows, %d rejected", counts["deduplicated_rows"], counts["rejected_rows"])
    if counts["rejected_rows"] > 0:
        log.warning("data quality: %d rows rejected", counts["rejected_rows"])
    return counts


def silver_full_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and write the whole star schema from all landed lines; returns the written facts."""
    where = StarLocations(new_work_dir(spark, "silver"))
    rebuild_star(inputs.source_lines(spark, base_dir), where)
    return table_scan(spark, where.facts, FACT_SCHEMA)


def early_and_late_lines(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Lines of deliveries that arrived before 2015 and all other lines."""
    lines = inputs.order_lines(spark, base_dir)
    landing = inputs.landing_files(spark, base_dir).select("delivery_id", "delivered_at")
    tagged = attach_deliveries(lines, landing)
    early = arrived_early()
    return tagged.filter(early).drop("delivered_at"), tagged.filter(~early | F.col("delivered_at").isNull()).drop(
        "delivered_at"
    )


def dim_date_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date dimension of the early batch, stored, then extended with the later batch's order dates."""
    early, late = early_and_late_lines(spark, base_dir)
    location = new_work_dir(spark, "dim_date")
    write_generation(star.date_dimension(cleanse.clean_sales(early)), location)
    stored = table_scan(spark, location, DATE_DIM_SCHEMA)
    write_generation(star.merge_date_dimension(stored, cleanse.clean_sales(late)), location)
    return table_scan(spark, location, DATE_DIM_SCHEMA)


def consistency_checks(
    clean: DataFrame, facts: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame
) -> DataFrame:
    """Seven integrity checks of a written star schema, one row each with its violations."""
    from starling.operators.history import history_problems

    signed = facts.select(F.lit(1).alias("_s")).unionByName(clean.select(F.lit(-1).alias("_s")))
    rows_diff = signed.agg(F.abs(F.coalesce(F.sum("_s"), F.lit(0))).alias("violations")).select(
        F.lit("facts_equal_clean_rows").alias("check"), "violations"
    )
    missing_dates = facts.join(dates.select("Date_Key"), "Date_Key", "left_anti").agg(F.count("*").alias("violations"))
    checks = [rows_diff, missing_dates.select(F.lit("fact_dates_in_dim_date").alias("check"), "violations")]
    for label, spec, dim in (("customer", CUSTOMER, customers), ("product", PRODUCT, products)):
        keys = dim.select(spec.key).distinct()
        unresolved = facts.join(keys, spec.key, "left_anti").agg(F.count("*").alias("violations"))
        checks.append(unresolved.select(F.lit(f"{label}_keys_resolve").alias("check"), "violations"))
        open_per_key = dim.groupBy(spec.key).agg(F.count_if(F.col("Valid_Until").isNull()).alias("_open"))
        bad_open = open_per_key.filter(F.col("_open") != 1).agg(F.count("*").alias("violations"))
        checks.append(bad_open.select(F.lit(f"one_open_version_per_{label}").alias("check"), "violations"))
    overlaps = None
    for spec, dim in ((CUSTOMER, customers), (PRODUCT, products)):
        problems = history_problems(dim, spec).filter(F.col("problem") == "overlap")
        overlaps = problems if overlaps is None else overlaps.unionByName(problems, allowMissingColumns=True)
    checks.append(overlaps.agg(F.count("*").alias("violations")).select(F.lit("no_overlapping_versions").alias("check"), "violations"))
    result = checks[0]
    for c in checks[1:]:
        result = result.unionByName(c)
    return result.select("check", F.col("violations").cast("bigint"), (F.col("violations") == 0).alias("passed"))


def star_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild and write the star schema, then check that the written tables hold together."""
    where = StarLocations(new_work_dir(spark, "silver"))
    rebuild_star(inputs.source_lines(spark, base_dir), where)
    clean = table_scan(spark, where.clean, CLEAN_SCHEMA)
    return consistency_checks(
        clean,
        table_scan(spark, where.facts, FACT_SCHEMA),
        table_scan(spark, where.customers, CUSTOMER.schema),
        table_scan(spark, where.products, PRODUCT.schema),
        table_scan(spark, where.dates, DATE_DIM_SCHEMA),
    )


def table_compaction(spark: SparkSession, base_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rebuild the star schema, then rewrite facts and both dimensions into few large files."""
    where = StarLocations(new_work_dir(spark, "silver"))
    rebuild_star(inputs.source_lines(spark, base_dir), where)
    compacted = StarLocations(new_work_dir(spark, "silver-compacted"))
    compact_table(spark, where.facts, compacted.facts, FACT_SCHEMA, "Partition_Date", rows_per_file)
    compact_table(spark, where.customers, compacted.customers, CUSTOMER.schema, None, rows_per_file)
    compact_table(spark, where.products, compacted.products, PRODUCT.schema, None, rows_per_file)
    return table_scan(spark, compacted.facts, FACT_SCHEMA)


def enforce_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check fact rows against the fact schema before writing them; only conforming rows are written."""
    facts = check_schema(fact_sales_build(spark, base_dir), FACT_SCHEMA)
    location = new_work_dir(spark, "fact_sales")
    write_generation(facts.hint("rebalance", "Partition_Date"), location, ("Partition_Date",))
    return table_scan(spark, location, FACT_SCHEMA)


# Reference SQL (DuckDB) stating what the star builders return.
_C_DATE = 'c."Order_Date"'


def dimension_ctes() -> str:
    return (
        f"{_sql.clean_cte()}, {_sql.chosen_cte(CUSTOMER.name, CUSTOMER.tracked, 'cc')}, "
        f"{_sql.chosen_cte(PRODUCT.name, PRODUCT.tracked, 'pc')}, "
        f"dim_c AS ({_sql.dimension_select(CUSTOMER)} cc), dim_p AS ({_sql.dimension_select(PRODUCT)} pc)"
    )


DIM_CUSTOMERS_BUILD_SQL = f"WITH {dimension_ctes()} SELECT * FROM dim_c"
DIM_PRODUCTS_BUILD_SQL = f"WITH {dimension_ctes()} SELECT * FROM dim_p"
DIM_DATE_BUILD_SQL = (
    f"WITH {_sql.clean_cte()} SELECT d AS \"Date_Key\", CAST(year(d) AS INTEGER) AS \"Year\", "
    "CAST(month(d) AS INTEGER) AS \"Month\", CAST(day(d) AS INTEGER) AS \"Day\", CAST(quarter(d) AS INTEGER) AS \"Quarter\", "
    "strftime(d, '%a') AS \"Day_Of_Week\", strftime(d, '%B') AS \"Month_Name\" "
    "FROM (SELECT DISTINCT \"Order_Date\" AS d FROM clean)"
)
FACT_SALES_BUILD_SQL = (
    f"WITH {dimension_ctes()} SELECT {_sql.FACT_SELECT} FROM clean c "
    f"LEFT JOIN dim_c dc ON c.\"Customer_Name\" = dc.\"Customer_Name\" AND {_sql.in_force('dc', _C_DATE)} "
    f"LEFT JOIN dim_p dp ON c.\"Product_Name\" = dp.\"Product_Name\" AND {_sql.in_force('dp', _C_DATE)}"
)
SCD2_INIT_SQL = (
    f"WITH {dimension_ctes()} SELECT 'customer' AS dimension, \"Customer_Name\" AS business_name, "
    "\"Customer_Key\" AS member_key, \"Valid_From\", \"Valid_Until\" FROM dim_c UNION ALL "
    "SELECT 'product', \"Product_Name\", \"Product_Key\", \"Valid_From\", \"Valid_Until\" FROM dim_p"
)
SILVER_FULL_REBUILD_SQL = FACT_SALES_BUILD_SQL
ENFORCE_SCHEMA_SQL = FACT_SALES_BUILD_SQL
TABLE_COMPACTION_SQL = FACT_SALES_BUILD_SQL
# Order dates of either batch: a line's validity does not depend on its batch, so this is every clean order date.
DIM_DATE_MERGE_SQL = DIM_DATE_BUILD_SQL
FACT_SALES_CLOSED_BOUNDS_SQL = (
    f"WITH {dimension_ctes()} SELECT {_sql.FACT_SELECT} FROM clean c "
    f"LEFT JOIN dim_c dc ON c.\"Customer_Name\" = dc.\"Customer_Name\" AND {_sql.in_force('dc', _C_DATE, True)} "
    f"LEFT JOIN dim_p dp ON c.\"Product_Name\" = dp.\"Product_Name\" AND {_sql.in_force('dp', _C_DATE, True)}"
)
