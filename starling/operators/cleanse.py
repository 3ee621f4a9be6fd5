"""Cleansing of landed sales lines: names, types, duplicates, validation and placeholders.

The order of the steps is part of the result. Typing comes before duplicate
removal, so ``$1,000.00`` and ``1000`` collapse; duplicate removal comes before
validation, so a repeated bad line is rejected once; placeholders are filled
last, so lines differing only by ``NA`` versus NULL both survive.
"""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.functions import (
    fill_unknown as fill_unknown_col,
)
from starling.functions import (
    parse_day_first_date,
    parse_int,
    parse_money,
    parse_percent,
)
from starling.schema import (
    CLEAN_COLUMNS,
    DATE_COLUMNS,
    DESCRIPTIVE_COLUMNS,
    HIVE_DEFAULT_PARTITION,
    INTEGER_COLUMNS,
    LINEAGE_COLUMNS,
    MONEY_COLUMNS,
    PERCENT_COLUMNS,
    SOURCE_TO_CLEAN,
    clean_name,
)


def typed_value(source_col: str, prefix: str = "") -> Column:
    """Typed expression of one source column under its clean name (with an optional prefix)."""
    target = SOURCE_TO_CLEAN[source_col]
    c = F.col(source_col)
    if target in MONEY_COLUMNS:
        expr = parse_money(c)
    elif target in PERCENT_COLUMNS:
        expr = parse_percent(c)
    elif target in INTEGER_COLUMNS:
        expr = parse_int(c)
    elif target in DATE_COLUMNS:
        expr = parse_day_first_date(c)
    else:
        expr = c
    return expr.alias(f"{prefix}{target}")


def apply_types(df: DataFrame, keep: tuple[str, ...] = LINEAGE_COLUMNS) -> DataFrame:
    """Rename the 24 source columns to clean names and parse them, in one projection.

    Columns named in ``keep`` that exist (lineage such as delivery_id, line_no)
    pass through first; other columns are dropped.
    """
    kept = [F.col(c) for c in keep if c in df.columns]
    return df.select(*kept, *[typed_value(s) for s in SOURCE_TO_CLEAN])


def normalize_names(df: DataFrame) -> DataFrame:
    """Give every column its clean name (space to ``_``, ``%`` to ``Percent``, ``$`` to ``Amount``).

    Raises when two columns would end with the same name.
    """
    names = [clean_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both become {new!r}")
        seen[new] = original
    return df.toDF(*names)


def header_name_map(headers: DataFrame, field: str = "field") -> DataFrame:
    """One row per distinct header field: its source_name and clean_name.

    The job fails (lazily, on the executors) if two distinct fields clean to the same name.
    """
    distinct = headers.select(F.col(field).alias("source_name")).distinct()
    cleaned = distinct.withColumn(
        "clean_name",
        F.replace(
            F.replace(F.replace(F.col("source_name"), F.lit(" "), F.lit("_")), F.lit("%"), F.lit("Percent")),
            F.lit("$"),
            F.lit("Amount"),
        ),
    )
    clashes = (
        cleaned.groupBy("clean_name")
        .agg(F.count("*").alias("_sources"), F.min("source_name").alias("_first"), F.max("source_name").alias("_last"))
        .filter(F.col("_sources") > 1)
    )
    checked = cleaned.join(clashes, "clean_name", "left").select(
        "source_name",
        F.when(
            F.col("_sources").isNotNull(),
            F.raise_error(
                F.concat(
                    F.lit("header fields clean to the same name "),
                    F.col("clean_name"),
                    F.lit(": "),
                    F.col("_first"),
                    F.lit(" / "),
                    F.col("_last"),
                )
            ).cast("string"),
        )
        .otherwise(F.col("clean_name"))
        .alias("clean_name"),
    )
    return checked


def add_partition_date(
    df: DataFrame,
    source: str = "order_date",
    fmt: str = "dd-MM-yyyy",
    fallback: str | None = None,
    grain: str = "day",
    name: str = "Partition_Date",
) -> DataFrame:
    """Add the partition date of each row, parsed from ``source`` (NULL when it does not parse).

    When the source column is absent the fallback date (or today's date) is
    used for every row. ``grain="month"`` truncates to the first of the month.
    """
    from starling.functions import parse_day_first_date

    if source in df.columns:
        day = parse_day_first_date(source) if fmt == "dd-MM-yyyy" else F.try_to_date(F.col(source), fmt)
    else:
        day = F.lit(fallback).cast("date") if fallback else F.current_date()
    if grain == "month":
        day = F.trunc(day, "month")
    elif grain != "day":
        raise ValueError(f"unknown grain {grain!r}")
    return df.withColumn(name, day)


def dedup_rows(typed: DataFrame) -> DataFrame:
    """One row per distinct combination of the 24 typed columns (NULLs equal, NaN equal).

    A hash aggregate with a map-side partial step: exact repeats collapse
    before the shuffle, so even a heavily repeated line costs one row per task.
    """
    return typed.select(*CLEAN_COLUMNS).distinct()


def quality_rules(prefix: str = "") -> "OrderedDict[str, Column]":
    """Validation rules as failure conditions over typed columns (named ``<prefix><clean name>``), in reporting order."""
    order_no = F.col(f"{prefix}Order_No")
    return OrderedDict(
        [
            ("order_no", order_no.isNull() | order_no.isin("", HIVE_DEFAULT_PARTITION)),
            ("order_date", F.col(f"{prefix}Order_Date").isNull()),
            ("order_quantity", F.col(f"{prefix}Order_Quantity").isNull()),
            ("order_total", F.col(f"{prefix}Order_Total").isNull()),
            ("total", F.col(f"{prefix}Total").isNull()),
        ]
    )


def passes_quality(rules: "OrderedDict[str, Column] | None" = None) -> Column:
    """True when no rule fails."""
    rules = rules or quality_rules()
    failed = None
    for cond in rules.values():
        failed = cond if failed is None else (failed | cond)
    return ~failed


def quality_filter(typed: DataFrame) -> DataFrame:
    """Keep typed rows that carry an order number, order date, quantity, order total and total."""
    return typed.filter(passes_quality())


def failed_rules(rules: "OrderedDict[str, Column] | None" = None) -> Column:
    """Array of the names of the failed rules, in rule order (empty when the row passes)."""
    rules = rules or quality_rules()
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))


def fill_unknown(df: DataFrame, columns: tuple[str, ...] = DESCRIPTIVE_COLUMNS) -> DataFrame:
    """Replace missing values of the descriptive columns by ``Unknown``, keeping column order."""
    wanted = set(columns)
    return df.select(*[fill_unknown_col(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def clean_sales(lines: DataFrame) -> DataFrame:
    """Typed, deduplicated, validated sales rows with placeholders filled: the input of every star table."""
    return fill_unknown(quality_filter(dedup_rows(apply_types(lines, keep=()))))
