"""Erasing the personal data of customers who stopped buying, without losing a sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.functions import member_key, parse_day_first_date
from starling.functions.text import is_missing, name_fold
from starling.schema import CUSTOMER, UNKNOWN

ERASED = "Erased"


def person(name: str) -> Column:
    """The person behind a customer name, whatever its case and white space; NULL for a missing, unknown or erased name."""
    fold = name_fold(name)
    return F.when(~is_missing(F.col(name)) & ~fold.isin(UNKNOWN.lower(), ERASED.lower()), fold)


def active_persons(lines: DataFrame, days: int) -> DataFrame | None:
    """Persons with an order in the last ``days`` days before the latest order of all lines.

    None if no line has an order date, since nobody can be told to have stopped buying then.
    """
    dated = lines.select(person("customer_name").alias("person"), parse_day_first_date("order_date").alias("day"))
    latest = dated.agg(F.max("day")).first()[0]
    if latest is None:
        return None
    return dated.where(F.col("day") >= F.date_sub(F.lit(latest), days)).select("person").dropna().distinct()


def expired(rows: DataFrame, name: str, active: DataFrame) -> DataFrame:
    """``rows`` with a last column ``is_expired``: whether the customer is a person who is not active."""
    found = active.select(F.col("person").alias("_active"))
    flag = F.col("_person").isNotNull() & F.col("_active").isNull()
    joined = rows.withColumn("_person", person(name)).join(found, F.col("_person") == F.col("_active"), "left")
    return joined.select(*rows.columns, flag.alias("is_expired"))


def erase_names(rows: DataFrame, name: str, address: str, active: DataFrame) -> DataFrame:
    """``rows`` with ``Erased`` as name and address of expired persons; all else, and the number of rows, stays."""
    marked = expired(rows, name, active)
    return marked.select(
        *[F.when(F.col("is_expired"), F.lit(ERASED)).otherwise(F.col(c)).alias(c) if c in (name, address) else c for c in rows.columns]
    )


def erase_versions(customers: DataFrame, active: DataFrame) -> DataFrame:
    """The customer dimension without any version of an expired person, and with one member for all of them.

    That member is valid on every day, so erased sales of any date find its key.
    """
    kept = expired(customers, CUSTOMER.name, active).where(~F.col("is_expired") & (F.col(CUSTOMER.name) != ERASED))
    member = {c: F.lit(ERASED if c in (CUSTOMER.name, "Address") else UNKNOWN) for c in (CUSTOMER.name, *CUSTOMER.tracked)}
    one = customers.sparkSession.range(1).select(
        member_key(F.lit(ERASED)).alias(CUSTOMER.key),
        *[value.alias(c) for c, value in member.items()],
        F.lit("0001-01-01").cast("date").alias("Valid_From"),
        F.lit(None).cast("date").alias("Valid_Until"),
    )
    return kept.select(*CUSTOMER.columns).unionByName(one)
