"""Jobs that keep derived tables current by working on what a load changed, not on the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.keys import row_digest
from starling.operators import profile, star
from starling.operators.deliveries import attach_deliveries, delivery_month
from starling.plans import inputs
from starling.plans import sql_text as _sql
from starling.plans.star import StarLocations
from starling.plans.warehouse import read_star, yearly_loads
from starling.schema import CLEAN_SCHEMA, CUSTOMER, LINEAGE_COLUMNS, PRODUCT, SOURCE_COLUMNS, DimensionSpec
from starling.sources.tables import add_load, overwrite_partitions, table_scan, write_generation
from starling.sources.workspace import new_work_dir

CHANGES_SCHEMA = "load_year int, Date_Key date, new_sales bigint, changed_sales bigint"


def extend_column_profile(lines: DataFrame, landing: DataFrame, location: str) -> None:
    """Profile the lines of months that the stored column profile lacks, each month from its own lines alone.

    The last stored month is profiled again, because it may have received more since. All missing
    months are profiled in one pass, so a first run over years of lines reads them once.
    """
    spark = lines.sparkSession
    schema = profile.parts_schema("delivery_month")
    last = table_scan(spark, location, schema).agg(F.max("delivery_month")).first()[0]
    manifest = landing.select("delivery_id", delivery_month())
    if last:
        manifest = manifest.where(F.col("delivery_month") >= F.lit(last))
    parts = profile.profile_parts(attach_deliveries(lines, manifest, "inner"), "delivery_month")
    # A month whose deliveries were empty has parts too, without rows.
    columns = F.explode(F.array(*map(F.lit, lines.columns))).alias("column_name")
    every = manifest.select("delivery_month").distinct().select("delivery_month", columns)
    parts = every.join(parts, ["delivery_month", "column_name"], "left").na.fill(0, ["rows", "nulls"])
    overwrite_partitions(parts.select(*schema.names), location, "delivery_month")


def column_profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column profile of the landed lines as it stood after each month's deliveries."""
    location = new_work_dir(spark, "column_profile")
    extend_column_profile(inputs.order_lines(spark, base_dir), inputs.landing_files(spark, base_dir), location)
    return profile.profile_history(table_scan(spark, location, profile.parts_schema("delivery_month")), "delivery_month")


def _dates_of_changed_members(before: DataFrame, now: DataFrame, facts: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Dates with sales of members whose versions changed, from the first day on which a lookup may differ."""
    changed = now.exceptAll(before).groupBy(spec.key).agg(F.min(F.coalesce("Valid_Until", "Valid_From")).alias("since"))
    sold = facts.select(spec.key, "Date_Key").distinct()
    return sold.join(changed, spec.key).where(F.col("Date_Key") >= F.col("since")).select("Date_Key")


def differing_dates(before: DataFrame, now: DataFrame) -> DataFrame:
    """Dates on which two versions of the reporting table differ, counting repeats.

    ``new_sales`` is how many more rows the date has now; ``changed_sales`` how many of its earlier
    rows have no equal row any more. Rows are told apart by a digest, so their many columns aren't shuffled.
    """
    sides = before.withColumn("side", F.lit(-1)).unionByName(now.withColumn("side", F.lit(1)))
    surplus = sides.groupBy("Date_Key", row_digest(now.schema).alias("row")).agg(F.sum("side").alias("surplus"))
    dates = surplus.groupBy("Date_Key").agg(
        F.sum("surplus").alias("new_sales"), F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("changed_sales")
    )
    return dates.where((F.col("new_sales") != 0) | (F.col("changed_sales") != 0))


def refresh_sales_mart(before: star.StarTables, where: StarLocations, location: str, year: int) -> DataFrame:
    """Bring the reporting table at ``location`` in line with a star that a load has just changed.

    ``before`` are the star tables as they were before the load. Only dates for which the load
    brought sales, or on which a changed customer or product has some, are read and compared, and
    of these only the ones that differ are written. Returns them with what changed. The dates, at
    most one for each day of the calendar, pass through the driver to select partitions.
    """
    spark = before.facts.sparkSession
    now = read_star(spark, where)
    dates = table_scan(spark, where.clean, CLEAN_SCHEMA).select(F.col("Order_Date").alias("Date_Key"))
    for spec, old, new in ((CUSTOMER, before.customers, now.customers), (PRODUCT, before.products, now.products)):
        dates = dates.unionByName(_dates_of_changed_members(old, new, now.facts, spec))

    touched = [r[0] for r in dates.distinct().collect()]
    facts = now.facts.where(F.col("Partition_Date").isin(touched))
    flat = star.flatten_sales(star.StarTables(now.customers, now.products, now.dates, facts))
    # Stored before they are compared, so that the joins run once and not again for the dates that differ.
    write_generation(flat, f"{location}_touched")
    rows = table_scan(spark, f"{location}_touched", flat.schema)
    stored = table_scan(spark, location, rows.schema).where(F.col("Date_Key").isin(touched))
    changes = differing_dates(stored, rows).select(F.lit(year), "Date_Key", "new_sales", "changed_sales").collect()
    if changes:
        overwrite_partitions(rows.where(F.col("Date_Key").isin([r.Date_Key for r in changes])), location, "Date_Key")
    return spark.createDataFrame(changes, CHANGES_SCHEMA)


def sales_mart_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load a star year by year, refresh the reporting table after each load, and return the dates that changed."""
    where = StarLocations(new_work_dir(spark, "star"))
    before = read_star(spark, where)
    for year in yearly_loads(inputs.order_lines(spark, base_dir), inputs.landing_files(spark, base_dir), where):
        add_load(refresh_sales_mart(before, where, f"{where.root}/sales_mart", year), f"{where.root}/sales_mart_changes")
        before = read_star(spark, where)
    schema = spark.createDataFrame([], CHANGES_SCHEMA).schema
    return table_scan(spark, f"{where.root}/sales_mart_changes", schema)


# Reference SQL (DuckDB): the column profile with exact distinct counts.
_VALUES = " UNION ALL ".join(
    f"SELECT delivery_month, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"{c if c in LINEAGE_COLUMNS else 'NULL'} AS number FROM dated"
    for c in (*LINEAGE_COLUMNS, *SOURCE_COLUMNS)
)
COLUMN_PROFILE_HISTORY_SQL = (
    "WITH dated AS (SELECT CAST(date_trunc('month', delivered_at AT TIME ZONE 'UTC') AS DATE) AS delivery_month, l.* "
    f"FROM order_lines l JOIN landing_files USING (delivery_id)), v AS ({_VALUES}), "
    "m AS (SELECT DISTINCT delivery_month FROM dated) "
    "SELECT m.delivery_month, column_name, count(*) AS rows, count(*) - count(value) AS nulls, "
    "count(DISTINCT value) AS distinct_values, coalesce(CAST(min(number) AS VARCHAR), min(value)) AS min_value, "
    "coalesce(CAST(max(number) AS VARCHAR), max(value)) AS max_value "
    "FROM m JOIN v ON v.delivery_month <= m.delivery_month GROUP BY 1, 2"
)
