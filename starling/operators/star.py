"""Star-schema builders: customer, product and date dimensions and the sales fact table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions import calendar_columns
from starling.operators.history import incoming_members, scd2_init
from starling.operators.joins import HALF_OPEN, resolve_versions, with_version_key
from starling.schema import CUSTOMER, FACT_COLUMNS, PRODUCT, DimensionSpec


def build_dimension(clean: DataFrame, spec: DimensionSpec) -> DataFrame:
    """First-load SCD2 dimension: one open version per distinct name, from its earliest order."""
    return scd2_init(incoming_members(clean, spec), spec).select(*spec.columns)


def date_dimension(dates: DataFrame, date_col: str = "Order_Date") -> DataFrame:
    """One row per distinct non-NULL date with its calendar attributes."""
    distinct = dates.select(F.col(date_col).alias("_d")).filter(F.col("_d").isNotNull()).distinct()
    return distinct.select(*calendar_columns("_d"))


def merge_date_dimension(stored: DataFrame, dates: DataFrame, date_col: str = "Order_Date") -> DataFrame:
    """Stored date dimension plus the calendar rows of dates it does not hold yet."""
    new_dates = date_dimension(dates, date_col).join(stored.select("Date_Key"), "Date_Key", "left_anti")
    return stored.select(*new_dates.columns).unionByName(new_dates)


def fact_projection(df: DataFrame) -> DataFrame:
    """The 19 fact columns; measures are copied, never recomputed."""
    return df.select(
        *[
            F.col("Order_Date").alias(c) if c in ("Date_Key", "Partition_Date") else F.col(c)
            for c in FACT_COLUMNS
        ]
    )


def fact_sales(clean: DataFrame, customers: DataFrame, products: DataFrame, bounds: str = HALF_OPEN) -> DataFrame:
    """Each clean sale with the customer and product versions in force on its order date."""
    with_customer = with_version_key(clean, customers, CUSTOMER, bounds=bounds)
    return fact_projection(with_version_key(with_customer, products, PRODUCT, bounds=bounds))


def fact_sales_latest(clean: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows against stored history that may overlap: one version per lookup, greatest ``Valid_From`` wins."""
    with_customer = with_version_key(clean, customers, CUSTOMER, latest_only=True)
    return fact_projection(with_version_key(with_customer, products, PRODUCT, latest_only=True))


@dataclass(frozen=True)
class StarTables:
    """The four silver tables as DataFrames."""

    customers: DataFrame
    products: DataFrame
    dates: DataFrame
    facts: DataFrame


def star_schema(clean: DataFrame, previous: StarTables | None = None) -> StarTables:
    """Star tables for a batch of clean rows.

    Without ``previous`` it is a first load. With it, both dimensions are
    merged into the previous ones, new order dates extend the date dimension,
    and the facts cover this batch only, keyed to the merged versions
    (greatest ``Valid_From`` where stored history overlaps).
    """
    from starling.operators.history import incoming_members, scd2_merge

    if previous is None:
        customers = build_dimension(clean, CUSTOMER)
        products = build_dimension(clean, PRODUCT)
        return StarTables(customers, products, date_dimension(clean), fact_sales(clean, customers, products))
    customers = scd2_merge(previous.customers, incoming_members(clean, CUSTOMER), CUSTOMER)
    products = scd2_merge(previous.products, incoming_members(clean, PRODUCT), PRODUCT)
    dates = merge_date_dimension(previous.dates, clean)
    return StarTables(customers, products, dates, fact_sales_latest(clean, customers, products))


def flatten_sales(tables: StarTables) -> DataFrame:
    """Every fact row with the customer, product and calendar attributes that applied on its order date.

    A fact without a key keeps its row, with NULL attributes. Validity intervals of one member must not overlap.
    """
    flat = tables.facts.drop("Partition_Date")
    for spec, dim in ((CUSTOMER, tables.customers), (PRODUCT, tables.products)):
        out = (spec.name, *spec.tracked)
        found = resolve_versions(tables.facts.where(F.col(spec.key).isNotNull()), dim, spec.key, "Date_Key", out)
        attributes = found.select(spec.key, "Date_Key", *[F.col(f"_r_{c}").alias(c) for c in out])
        flat = flat.join(attributes, [spec.key, "Date_Key"], "left")
    calendar = ("Year", "Month", "Day", "Quarter", "Day_Of_Week", "Month_Name")
    flat = flat.join(tables.dates.select("Date_Key", *calendar), "Date_Key", "left")
    facts = [c for c in FACT_COLUMNS if c != "Partition_Date"]
    return flat.select(*facts, *[c for s in (CUSTOMER, PRODUCT) for c in (s.name, *s.tracked)], *calendar)
