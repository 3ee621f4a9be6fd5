"""Corrected copies of files that were loaded before: sales that only the old copies held go, new ones come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.operators import cleanse, history, star
from starling.plans.history import merge_and_write
from starling.plans.star import StarLocations, write_star
from starling.schema import BRONZE_SCHEMA, CLEAN_COLUMNS, CLEAN_SCHEMA, CUSTOMER, PRODUCT, SOURCE_COLUMNS
from starling.sources.tables import overwrite_partitions, table_scan, write_generation

#: Raw lines with the name of the file that they came in.
FILE_LINES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), *BRONZE_SCHEMA.fields])


def _dated(lines: DataFrame) -> DataFrame:
    return cleanse.add_partition_date(lines.select("file_name", *SOURCE_COLUMNS))


def _on(days: list) -> Column:
    """Whether a line belongs to one of some order dates, which may include None."""
    day = F.col("Partition_Date")
    return day.isin([d for d in days if d]) | (day.isNull() if None in days else F.lit(False))


def load_files(lines: DataFrame, where: StarLocations) -> None:
    """First load: write the lines of some files, with their ``file_name``, and the star that they give."""
    write_generation(_dated(lines).hint("rebalance", "Partition_Date"), f"{where.root}/bronze", ("Partition_Date",))
    write_star(cleanse.clean_sales(table_scan(lines.sparkSession, f"{where.root}/bronze", FILE_LINES_SCHEMA)), where)


def changed_sales(before: DataFrame, after: DataFrame) -> DataFrame:
    """Clean sales that one side has more often than the other: ``withdrawn`` or ``added``, as many rows as the difference."""
    sides = before.withColumn("side", F.lit(-1)).unionByName(after.withColumn("side", F.lit(1)))
    surplus = sides.groupBy(*CLEAN_COLUMNS).agg(F.sum("side").alias("surplus")).where("surplus <> 0")
    action = F.when(F.col("surplus") < 0, "withdrawn").otherwise("added").alias("action")
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.abs("surplus"))).alias("copy")
    return surplus.select(action, *CLEAN_COLUMNS, copies).drop("copy")


def load_corrected_files(files: DataFrame, lines: DataFrame, where: StarLocations) -> DataFrame:
    """Replace all lines of the given files by ``lines``; returns the sales withdrawn and added by that.

    ``files`` names the corrected files, so one that has no lines any more is emptied. Only the order
    dates on which an old or new copy has lines are read, and of the facts only dates with a changed
    sale are written. A sale stays if a line of another file still holds it. The dates, at most
    one for each day of the calendar, pass through the driver to select partitions.
    """
    spark: SparkSession = lines.sparkSession
    location = f"{where.root}/bronze"
    bronze, corrected = table_scan(spark, location, FILE_LINES_SCHEMA), _dated(lines)
    names = files.select("file_name").distinct()
    old = bronze.join(names, "file_name", "left_semi")
    touched = [r[0] for r in old.select("Partition_Date").unionByName(corrected.select("Partition_Date")).distinct().collect()]
    before = bronze.where(_on(touched))
    after = before.join(names, "file_name", "left_anti").select(*FILE_LINES_SCHEMA.names).unionByName(corrected)
    overwrite_partitions(after, location, "Partition_Date", emptied=touched)
    after = table_scan(spark, location, FILE_LINES_SCHEMA).where(_on(touched))

    write_generation(cleanse.clean_sales(after), where.clean)
    clean = table_scan(spark, where.clean, CLEAN_SCHEMA)
    changes = changed_sales(cleanse.clean_sales(before), clean)
    write_generation(changes, f"{where.root}/corrections")
    changes = table_scan(spark, f"{where.root}/corrections", changes.schema)

    days = [r[0] for r in changes.select("Order_Date").distinct().collect()]
    if days:
        added = changes.where("action = 'added'")
        customers, products = (
            merge_and_write(table_scan(spark, at, spec.schema), history.incoming_members(added, spec), spec, at)
            for spec, at in ((CUSTOMER, where.customers), (PRODUCT, where.products))
        )
        facts = star.fact_sales_latest(clean.where(F.col("Order_Date").isin(days)), customers, products)
        overwrite_partitions(facts, where.facts, "Partition_Date", emptied=days)
    return changes
