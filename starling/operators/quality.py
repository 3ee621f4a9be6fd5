"""Data-quality reports on landed and cleansed sales lines.

Counts are single aggregations (one pass, partial aggregation per task);
per-column reports unpivot with ``stack`` after the row-level work so each
row is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions import name_fold, parse_day_first_date
from starling.operators.deliveries import attach_deliveries
from starling.operators.cleanse import (
    apply_types,
    failed_rules,
    passes_quality,
    quality_rules,
    typed_value,
)
from starling.schema import (
    CLEAN_COLUMNS,
    DESCRIPTIVE_COLUMNS,
    INTEGER_COLUMNS,
    MONEY_COLUMNS,
    PERCENT_COLUMNS,
    SOURCE_COLUMNS,
    SOURCE_HEADERS,
    SOURCE_TO_CLEAN,
    SOURCE_TO_HEADER,
    UNKNOWN,
)


def quality_report(lines: DataFrame) -> DataFrame:
    """Raw, deduplicated, rejected and kept counts of a batch and how many deduplicated rows break each rule.

    One keyed aggregate both removes duplicates and counts copies, so the raw
    count comes from the same pass.
    """
    rules = quality_rules()
    groups = apply_types(lines, keep=()).groupBy(*CLEAN_COLUMNS).agg(F.count("*").alias("_copies"))
    failed = ~passes_quality(rules)
    per_rule = {
        "order_no": "bad_order_no",
        "order_date": "null_order_date",
        "order_quantity": "null_quantity",
        "order_total": "null_order_total",
        "total": "null_total",
    }
    return groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count("*").alias("deduplicated_rows"),
        F.count_if(failed).alias("rejected_rows"),
        F.count_if(~failed).alias("clean_rows"),
        *[F.count_if(cond).alias(per_rule[name]) for name, cond in rules.items()],
    )


RULE_SOURCES = ("order_no", "order_date", "order_quantity", "order_total", "total")


def rejected_rows(lines: DataFrame) -> DataFrame:
    """Every landed line failing validation after typing, with the failed rules and its raw values.

    Lineage (delivery_id, line_no) is kept, so repeats appear separately and a
    row can be fixed and delivered again.
    """
    flagged = lines.select(
        "delivery_id", "line_no", *SOURCE_COLUMNS, *[typed_value(s, prefix="_t_") for s in RULE_SOURCES]
    ).withColumn("reasons", failed_rules(quality_rules("_t_")))
    return flagged.filter(F.size("reasons") > 0).select("delivery_id", "line_no", "reasons", *SOURCE_COLUMNS)


def duplicate_groups(lines: DataFrame) -> DataFrame:
    """Groups of lines equal in all 24 typed columns with more than one member, and where they occur."""
    typed = apply_types(lines)
    first = F.min(F.struct("delivery_id", "line_no"))
    grouped = typed.groupBy(*CLEAN_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.count_distinct("delivery_id").alias("deliveries"),
        first.alias("_first"),
    )
    return grouped.filter(F.col("copies") > 1).select(
        "Order_No",
        "Order_Date",
        "copies",
        "deliveries",
        F.col("_first.delivery_id").alias("first_delivery_id"),
        F.col("_first.line_no").alias("first_line_no"),
    )


def batch_profile(df: DataFrame) -> DataFrame:
    """Per column: position, rows, NULLs, exact distinct non-NULL values, min and max (as text).

    Two passes, each a single partial-then-final aggregation: one wide
    aggregate gives row, NULL, min and max figures of every column (min and
    max compare in the column's own type, so numbers sort numerically), and
    one long-form pass (``stack`` into (column, value) pairs, distinct per
    pair, then counted per column) gives the exact distinct counts without
    expanding each row once per column inside one aggregate.
    """
    fields = df.schema.fields
    n = len(fields)
    aggs = [F.count("*").alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [
            F.count_if(c.isNull()).alias(f"_n{i}"),
            F.min(c).cast("string").alias(f"_lo{i}"),
            F.max(c).cast("string").alias(f"_hi{i}"),
        ]
    wide = df.agg(*aggs)
    parts = ", ".join(f"{i + 1}, _n{i}, _lo{i}, _hi{i}" for i in range(n))
    figures = wide.selectExpr("_rows", f"stack({n}, {parts}) as (position, nulls, min_value, max_value)")

    pairs = ", ".join(f"{i + 1}, cast(`{f.name}` as string)" for i, f in enumerate(fields))
    values = df.selectExpr(f"stack({n}, {pairs}) as (position, value)").filter(F.col("value").isNotNull())
    distinct = values.distinct().groupBy("position").agg(F.count("*").alias("distinct_values"))

    names = df.sparkSession.createDataFrame([(i + 1, f.name) for i, f in enumerate(fields)], "position int, column_name string")
    out = names.join(figures, "position").join(distinct, "position", "left")
    return out.select(
        "column_name",
        F.col("position").cast("int"),
        F.col("_rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        "min_value",
        "max_value",
    )


def unknown_fill_counts(clean: DataFrame, columns: tuple[str, ...] = DESCRIPTIVE_COLUMNS) -> DataFrame:
    """Per descriptive column, clean rows holding exactly ``Unknown``, beside the clean row count."""
    aggs = [F.count("*").alias("_rows")] + [F.count_if(F.col(c) == UNKNOWN).alias(f"_u{i}") for i, c in enumerate(columns)]
    wide = clean.agg(*aggs)
    parts = ", ".join(f"'{c}', _u{i}" for i, c in enumerate(columns))
    return wide.selectExpr(f"stack({len(columns)}, {parts}) as (column_name, unknown_rows)", "_rows").select(
        "column_name", F.col("unknown_rows").cast("bigint"), F.col("_rows").cast("bigint").alias("rows")
    )


def name_variant_keys(clean: DataFrame, name: str = "Customer_Name") -> DataFrame:
    """Folds (lower case, collapsed spaces) shared by several exact names, with the names and their rows."""
    per_name = clean.groupBy(name).agg(F.count("*").alias("_rows"))
    folded = per_name.withColumn("fold", name_fold(name))
    grouped = folded.groupBy("fold").agg(
        F.array_sort(F.collect_list(name)).alias("variants"), F.sum("_rows").cast("bigint").alias("rows")
    )
    return grouped.filter(F.size("variants") >= 2).select("fold", "variants", "rows")


def _long_form(lines: DataFrame, columns: list[str], value_alias: str = "raw_value") -> DataFrame:
    parts = ", ".join(f"'{SOURCE_TO_HEADER[c]}', `{c}`" for c in columns)
    return lines.selectExpr("delivery_id", f"stack({len(columns)}, {parts}) as (column_name, {value_alias})")


def number_parse_failures(lines: DataFrame) -> DataFrame:
    """Distinct non-NULL money, quantity and percent texts that do not parse, with occurrences and deliveries."""
    numeric_sources = [
        s for s in SOURCE_COLUMNS if SOURCE_TO_CLEAN[s] in (*MONEY_COLUMNS, *INTEGER_COLUMNS, *PERCENT_COLUMNS)
    ]
    header_to_clean = {SOURCE_TO_HEADER[s]: SOURCE_TO_CLEAN[s] for s in numeric_sources}
    long = _long_form(lines, numeric_sources).filter(F.col("raw_value").isNotNull())
    from starling.functions import parse_int, parse_money, parse_percent

    parsed = None
    for header, clean in header_to_clean.items():
        if clean in MONEY_COLUMNS:
            expr = parse_money(F.col("raw_value"))
        elif clean in INTEGER_COLUMNS:
            expr = parse_int(F.col("raw_value")).cast("double")
        else:
            expr = parse_percent(F.col("raw_value"))
        parsed = (F.when(F.col("column_name") == header, expr)) if parsed is None else parsed.when(
            F.col("column_name") == header, expr
        )
    failures = long.filter(parsed.isNull())
    return failures.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("occurrences"), F.count_distinct("delivery_id").alias("deliveries")
    )


def _real_date(text, fmt: str, pattern: str):
    return F.when(text.rlike(pattern), F.try_to_date(text, fmt)).isNotNull()


def date_parse_failures(lines: DataFrame) -> DataFrame:
    """Distinct non-NULL order and ship date texts failing strict day-first parsing, and whether they can be recovered.

    Recoverable: trimmed of spaces, a real date written ``yyyy-MM-dd``, ``d-M-yyyy`` or ``dd/MM/yyyy``.
    """
    long = _long_form(lines, ["order_date", "ship_date"]).filter(F.col("raw_value").isNotNull())
    failures = long.filter(parse_day_first_date(F.col("raw_value")).isNull())
    t = F.trim(F.col("raw_value"))
    recoverable = (
        _real_date(t, "yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        | _real_date(t, "d-M-yyyy", r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$")
        | _real_date(t, "dd/MM/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$")
    )
    return failures.groupBy("column_name", "raw_value").agg(
        F.first(recoverable).alias("recoverable"), F.count("*").alias("occurrences")
    )


def header_drift(landing: DataFrame) -> DataFrame:
    """Per delivery: expected fields missing from its header, unexpected extra fields, and reordering."""
    expected = F.array(*[F.lit(h) for h in SOURCE_HEADERS])
    header = F.col("header")
    missing = F.filter(expected, lambda x: ~F.array_contains(header, x))
    extra = F.filter(header, lambda x: ~F.array_contains(expected, x))
    present_in_header = F.filter(header, lambda x: F.array_contains(expected, x))
    present_in_expected = F.filter(expected, lambda x: F.array_contains(header, x))
    reordered = present_in_header != present_in_expected
    out = landing.select(
        "delivery_id",
        "file_name",
        missing.alias("missing"),
        extra.alias("extra"),
        reordered.alias("reordered"),
    )
    return out.withColumn("ok", (F.size("missing") == 0) & (F.size("extra") == 0) & ~F.col("reordered"))


def delivery_order(landing: DataFrame):
    """Sort key of deliveries: arrival time, then delivery id."""
    return F.struct(landing["delivered_at"], landing["delivery_id"])


def delivery_reconciliation(lines: DataFrame, landing: DataFrame) -> DataFrame:
    """Per delivery: lines, repeats of earlier lines, rejected non-repeats and kept lines.

    A line repeats when its typed values equal a line of an earlier delivery
    (arrival order) or an earlier line of the same delivery. The first
    occurrence of each distinct typed row is found with one keyed ``min``
    aggregate (partial per task, so heavily repeated rows stay cheap); every
    other occurrence is a repeat.
    """
    order = landing.select("delivery_id", F.struct("delivered_at", "delivery_id").alias("_order"))
    typed = attach_deliveries(apply_types(lines), order)
    first = typed.groupBy(*CLEAN_COLUMNS).agg(
        F.min(F.struct("_order", "line_no")).alias("_first"), F.count("*").alias("_copies")
    )
    first_rows = first.select(
        F.col("_first._order.delivery_id").alias("delivery_id"),
        F.lit(1).alias("_firsts"),
        (~passes_quality()).cast("int").alias("_rejected"),
    )
    per_delivery_first = first_rows.groupBy("delivery_id").agg(
        F.sum("_firsts").alias("_firsts"), F.sum("_rejected").alias("_rejected")
    )
    per_delivery_lines = lines.groupBy("delivery_id").agg(F.count("*").alias("_lines"))
    out = (
        landing.select("delivery_id", "file_name", "delivered_at")
        .join(per_delivery_lines, "delivery_id", "left")
        .join(per_delivery_first, "delivery_id", "left")
    )
    n_lines = F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint")
    firsts = F.coalesce(F.col("_firsts"), F.lit(0)).cast("bigint")
    rejected = F.coalesce(F.col("_rejected"), F.lit(0)).cast("bigint")
    return out.select(
        "delivery_id",
        "file_name",
        "delivered_at",
        n_lines.alias("lines"),
        (n_lines - firsts).alias("repeats"),
        rejected.alias("rejected"),
        (firsts - rejected).alias("kept"),
    )


def redelivered_files(lines: DataFrame, landing: DataFrame) -> DataFrame:
    """Deliveries of a file name already delivered earlier, and whether their lines equal the first copy's.

    Lines are compared exactly: each later copy's lines are full-outer-joined
    with the first copy's lines on line number, and any unmatched line or
    differing value (NULL equal to NULL) makes the copy different.
    """
    w = Window.partitionBy("file_name").orderBy("delivered_at", "delivery_id")
    ranked = landing.select(
        "delivery_id",
        "file_name",
        F.row_number().over(w).alias("_nth"),
        F.first("delivery_id").over(w).alias("first_delivery_id"),
    )
    later = ranked.filter(F.col("_nth") > 1).select("delivery_id", "file_name", "first_delivery_id")
    pairs = later.select("delivery_id", "first_delivery_id")
    mine = attach_deliveries(lines, pairs, "inner").select(
        F.col("delivery_id").alias("_d"), "line_no", *[F.col(c).alias(f"_m_{c}") for c in SOURCE_COLUMNS]
    )
    theirs = (
        attach_deliveries(lines.withColumnRenamed("delivery_id", "first_delivery_id"), pairs, "inner", "first_delivery_id")
        .select(F.col("delivery_id").alias("_d"), "line_no", *[F.col(c).alias(f"_f_{c}") for c in SOURCE_COLUMNS])
        .withColumn("_in_first", F.lit(True))
    )
    mine = mine.withColumn("_in_mine", F.lit(True))
    compared = mine.join(theirs, ["_d", "line_no"], "full_outer")
    equal = F.col("_in_mine").isNotNull() & F.col("_in_first").isNotNull()
    for c in SOURCE_COLUMNS:
        equal = equal & F.col(f"_m_{c}").eqNullSafe(F.col(f"_f_{c}"))
    per_delivery = compared.groupBy("_d").agg(
        F.count_if(~equal).alias("_differences"), F.count("_in_mine").alias("_lines")
    )
    out = later.join(per_delivery, later["delivery_id"] == per_delivery["_d"], "left")
    return out.select(
        "delivery_id",
        "file_name",
        "first_delivery_id",
        (F.coalesce(F.col("_differences"), F.lit(0)) == 0).alias("same_content"),
        F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def utc_date(ts):
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def late_rows_by_partition(lines: DataFrame, landing: DataFrame) -> DataFrame:
    """Per (delivery, order month): late lines, and all lines of that month a partition rewrite must include.

    A line is late when its order month is before its delivery's month minus one month.
    """
    month = F.trunc(parse_day_first_date(F.col("order_date")), "month")
    with_month = lines.select("delivery_id", month.alias("Partition_Month"))
    delivered = landing.select(
        "delivery_id", F.add_months(F.trunc(utc_date(F.col("delivered_at")), "month"), -1).alias("_limit")
    )
    late = (
        attach_deliveries(with_month, delivered, "inner")
        .filter(F.col("Partition_Month") < F.col("_limit"))
        .groupBy("delivery_id", "Partition_Month")
        .agg(F.count("*").alias("late_lines"))
    )
    per_month = with_month.filter(F.col("Partition_Month").isNotNull()).groupBy("Partition_Month").agg(
        F.count("*").alias("lines_in_partition")
    )
    return late.join(per_month, "Partition_Month").select(
        "delivery_id", "Partition_Month", "late_lines", "lines_in_partition"
    )
