"""Loading the input tables of a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.schema import SOURCE_COLUMNS
from starling.sources.tables import read_table


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed sales lines: delivery_id, line_no and the 24 source text columns."""
    return read_table(spark, base_dir, "order_lines")


def source_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 24 source columns of the landed lines, lineage dropped."""
    return order_lines(spark, base_dir).select(*SOURCE_COLUMNS)


def landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest of deliveries: id, file name, arrival time, sender and header fields."""
    return read_table(spark, base_dir, "landing_files")


def customer_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored customer dimension from earlier loads."""
    return read_table(spark, base_dir, "customer_versions")


def product_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored product dimension from earlier loads."""
    return read_table(spark, base_dir, "product_versions")
