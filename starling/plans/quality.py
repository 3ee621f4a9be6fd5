"""Quality and reconciliation jobs over landed lines and the delivery manifest."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from starling.operators import quality
from starling.plans import inputs
from starling.plans import sql_text as _sql
from starling.plans.cleansing import clean_sales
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
)
from starling.sources.tables import table_scan
from starling.sources.workspace import new_work_dir

log = logging.getLogger(__name__)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw, deduplicated, rejected and kept counts and per-rule failures of all landed lines.

    The one-row report is computed once; a positive rejected count is logged
    as a warning, not raised.
    """
    report = quality.quality_report(inputs.order_lines(spark, base_dir))
    rows = report.collect()
    result = spark.createDataFrame(rows, report.schema)
    warn_on_rejections(result)
    return result


def warn_on_rejections(report: DataFrame) -> int:
    """Log a warning when a quality report shows rejected rows; returns their number."""
    row = report.select("rejected_rows").first()
    rejected = int(row[0]) if row else 0
    if rejected > 0:
        log.warning("data quality: %d rows rejected", rejected)
    return rejected


def rejected_rows_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the lines failing validation, with reasons and raw values, to a quarantine table and read it back."""
    rejected = quality.rejected_rows(inputs.order_lines(spark, base_dir))
    location = new_work_dir(spark, "quarantine")
    rejected.write.parquet(location)
    return table_scan(spark, location, rejected.schema)


def duplicate_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of exact repeats after typing, with copies, deliveries and first occurrence."""
    return quality.duplicate_groups(inputs.order_lines(spark, base_dir))


def batch_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column of the landed lines: rows, NULLs, distinct values, min and max."""
    return quality.batch_profile(inputs.order_lines(spark, base_dir))


def unknown_fill_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows holding ``Unknown`` per descriptive column."""
    return quality.unknown_fill_counts(clean_sales(spark, base_dir))


def name_variant_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer names that split into several members only by case or spacing."""
    return quality.name_variant_keys(clean_sales(spark, base_dir))


def money_parse_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct unparseable money, quantity and percent texts with their counts."""
    return quality.number_parse_failures(inputs.order_lines(spark, base_dir))


def date_parse_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct order and ship date texts failing strict parsing, and whether they are recoverable."""
    return quality.date_parse_failures(inputs.order_lines(spark, base_dir))


def header_drift_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, extra and reordered header fields of every delivery."""
    return quality.header_drift(inputs.landing_files(spark, base_dir))


def delivery_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, repeats, rejected and kept lines of every delivery."""
    return quality.delivery_reconciliation(inputs.order_lines(spark, base_dir), inputs.landing_files(spark, base_dir))


def redelivered_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated deliveries of a file name and whether their content changed."""
    return quality.redelivered_files(inputs.order_lines(spark, base_dir), inputs.landing_files(spark, base_dir))


def late_rows_by_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Old order-month partitions touched by each delivery's late lines."""
    return quality.late_rows_by_partition(inputs.order_lines(spark, base_dir), inputs.landing_files(spark, base_dir))


# Reference SQL (DuckDB) stating what the quality jobs return.
_Q = _sql.q


def _typed_lines(extra: str = "") -> str:
    return f"typed AS (SELECT {_sql.typed_select(True)}{extra} FROM order_lines)"


def _fails() -> str:
    return f"NOT ({_sql.passes()})"


def _rules(prefix: str = "") -> tuple[tuple[str, str, str], ...]:
    """(rule name, failure condition over ``<prefix><typed column>``, report column) in reporting order."""
    def col(c: str) -> str:
        return _Q(prefix + c)

    return (
        ("order_no", f"{col('Order_No')} IS NULL OR {col('Order_No')} IN ('', '__HIVE_DEFAULT_PARTITION__')", "bad_order_no"),
        ("order_date", f"{col('Order_Date')} IS NULL", "null_order_date"),
        ("order_quantity", f"{col('Order_Quantity')} IS NULL", "null_quantity"),
        ("order_total", f"{col('Order_Total')} IS NULL", "null_order_total"),
        ("total", f"{col('Total')} IS NULL", "null_total"),
    )


_TYPED_COLS = ", ".join(_Q(c) for c in CLEAN_COLUMNS)

QUALITY_REPORT_SQL = (
    f"WITH {_typed_lines()}, d AS (SELECT DISTINCT {_TYPED_COLS} FROM typed) SELECT "
    "(SELECT count(*) FROM order_lines) AS raw_rows, count(*) AS deduplicated_rows, "
    f"count(*) FILTER (WHERE {_fails()}) AS rejected_rows, count(*) FILTER (WHERE {_sql.passes()}) AS clean_rows, "
    + ", ".join(f"count(*) FILTER (WHERE {cond}) AS {alias}" for _, cond, alias in _rules())
    + " FROM d"
)
_RULE_SOURCES = ("order_no", "order_date", "order_quantity", "order_total", "total")
REJECTED_ROWS_QUARANTINE_SQL = (
    "WITH t AS (SELECT o.*, "
    + ", ".join(f"{_sql.typed(s)} AS {_Q('t_' + SOURCE_TO_CLEAN[s])}" for s in _RULE_SOURCES)
    + " FROM order_lines o), r AS (SELECT *, list_filter(["
    + ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond, _ in _rules("t_"))
    + "], lambda x: x IS NOT NULL) AS reasons FROM t) SELECT delivery_id, line_no, reasons, "
    + ", ".join(SOURCE_COLUMNS)
    + " FROM r WHERE len(reasons) > 0"
)
DUPLICATE_ROWS_REPORT_SQL = (
    f"WITH {_typed_lines()}, g AS (SELECT *, count(*) OVER w AS copies, count(DISTINCT delivery_id) OVER w AS deliveries, "
    f"row_number() OVER (w ORDER BY delivery_id, line_no) AS rn FROM typed WINDOW w AS (PARTITION BY {_TYPED_COLS})) "
    "SELECT \"Order_No\", \"Order_Date\", copies, deliveries, delivery_id AS first_delivery_id, line_no AS first_line_no "
    "FROM g WHERE copies > 1 AND rn = 1"
)


def _profile_sql() -> str:
    parts = []
    cols = ["delivery_id", "line_no", *SOURCE_COLUMNS]
    for i, c in enumerate(cols):
        parts.append(
            f"SELECT '{c}' AS column_name, {i + 1} AS position, count(*) AS rows, count(*) - count({c}) AS nulls, "
            f"count(DISTINCT {c}) AS distinct_values, CAST(min({c}) AS VARCHAR) AS min_value, "
            f"CAST(max({c}) AS VARCHAR) AS max_value FROM order_lines"
        )
    return " UNION ALL ".join(parts)


BATCH_PROFILE_SQL = _profile_sql()
UNKNOWN_FILL_COUNTS_SQL = (
    f"WITH {_sql.clean_cte()} "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_Q(c)} = 'Unknown') AS unknown_rows, count(*) AS rows FROM clean"
        for c in DESCRIPTIVE_COLUMNS
    )
)
NAME_VARIANT_KEYS_SQL = (
    f"WITH {_sql.clean_cte()}, n AS (SELECT \"Customer_Name\" AS name, count(*) AS r FROM clean GROUP BY 1), "
    "f AS (SELECT trim(regexp_replace(lower(name), '\\s+', ' ', 'g'), ' ') AS fold, name, r FROM n) "
    "SELECT fold, list_sort(list(name)) AS variants, CAST(sum(r) AS BIGINT) AS rows FROM f GROUP BY fold HAVING count(*) >= 2"
)


def _number_failures_sql() -> str:
    parts = []
    for s in SOURCE_COLUMNS:
        c = SOURCE_TO_CLEAN[s]
        if c in (*MONEY_COLUMNS, *INTEGER_COLUMNS, *PERCENT_COLUMNS):
            parts.append(
                f"SELECT '{SOURCE_TO_HEADER[s]}' AS column_name, {s} AS raw_value, delivery_id FROM order_lines "
                f"WHERE {s} IS NOT NULL AND {_sql.typed(s)} IS NULL"
            )
    return (
        "SELECT column_name, raw_value, count(*) AS occurrences, count(DISTINCT delivery_id) AS deliveries FROM ("
        + " UNION ALL ".join(parts)
        + ") GROUP BY 1, 2"
    )


MONEY_PARSE_FAILURES_SQL = _number_failures_sql()


def _real(text: str, fmt: str, pattern: str) -> str:
    return f"(regexp_matches({text}, '{pattern}') AND try_strptime({text}, '{fmt}') IS NOT NULL)"


def _date_failures_sql() -> str:
    parts = [
        f"SELECT '{SOURCE_TO_HEADER[s]}' AS column_name, {s} AS raw_value FROM order_lines "
        f"WHERE {s} IS NOT NULL AND {_sql.day_first(s)} IS NULL"
        for s in ("order_date", "ship_date")
    ]
    t = "trim(raw_value, ' ')"
    recoverable = " OR ".join(
        [
            _real(t, "%Y-%m-%d", "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
            _real(t, "%d-%m-%Y", "^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"),
            _real(t, "%d/%m/%Y", "^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
        ]
    )
    return (
        f"SELECT column_name, raw_value, ({recoverable}) AS recoverable, count(*) AS occurrences FROM ("
        + " UNION ALL ".join(parts)
        + ") GROUP BY 1, 2"
    )


DATE_PARSE_FAILURES_SQL = _date_failures_sql()
_EXPECTED = "[" + ", ".join(f"'{h}'" for h in SOURCE_HEADERS) + "]"
HEADER_DRIFT_CHECK_SQL = (
    f"WITH h AS (SELECT delivery_id, file_name, header, {_EXPECTED} AS expected FROM landing_files), "
    "d AS (SELECT delivery_id, file_name, list_filter(expected, lambda x: NOT list_contains(header, x)) AS missing, "
    "list_filter(header, lambda x: NOT list_contains(expected, x)) AS extra, "
    "list_filter(header, lambda x: list_contains(expected, x)) <> list_filter(expected, lambda x: list_contains(header, x)) "
    "AS reordered FROM h) SELECT *, len(missing) = 0 AND len(extra) = 0 AND NOT reordered AS ok FROM d"
)
DELIVERY_RECONCILIATION_SQL = (
    f"WITH {_typed_lines()}, t AS (SELECT typed.*, l.delivered_at FROM typed LEFT JOIN landing_files l USING (delivery_id)), "
    f"r AS (SELECT *, row_number() OVER (PARTITION BY {_TYPED_COLS} ORDER BY delivered_at, delivery_id, line_no) AS rn FROM t), "
    f"per AS (SELECT delivery_id, count(*) AS lines, count(*) FILTER (WHERE rn > 1) AS repeats, "
    f"count(*) FILTER (WHERE rn = 1 AND {_fails()}) AS rejected FROM r GROUP BY 1) "
    "SELECT l.delivery_id, l.file_name, l.delivered_at, coalesce(per.lines, 0) AS lines, coalesce(per.repeats, 0) AS repeats, "
    "coalesce(per.rejected, 0) AS rejected, coalesce(per.lines, 0) - coalesce(per.repeats, 0) - coalesce(per.rejected, 0) AS kept "
    "FROM landing_files l LEFT JOIN per USING (delivery_id)"
)
REDELIVERED_FILES_SQL = (
    "WITH r AS (SELECT delivery_id, file_name, row_number() OVER (PARTITION BY file_name ORDER BY delivered_at, delivery_id) AS nth, "
    "first_value(delivery_id) OVER (PARTITION BY file_name ORDER BY delivered_at, delivery_id) AS first_delivery_id FROM landing_files), "
    "c AS (SELECT delivery_id, list(struct_pack(line_no := line_no, " + ", ".join(f"{s} := {s}" for s in SOURCE_COLUMNS)
    + ") ORDER BY line_no) AS content, count(*) AS lines FROM order_lines GROUP BY 1) "
    "SELECT r.delivery_id, r.file_name, r.first_delivery_id, "
    "coalesce(m.content, []) IS NOT DISTINCT FROM coalesce(f.content, []) AS same_content, coalesce(m.lines, 0) AS lines "
    "FROM r LEFT JOIN c m ON m.delivery_id = r.delivery_id LEFT JOIN c f ON f.delivery_id = r.first_delivery_id WHERE r.nth > 1"
)
LATE_ROWS_BY_PARTITION_SQL = (
    f"WITH m AS (SELECT delivery_id, CAST(date_trunc('month', {_sql.day_first('order_date')}) AS DATE) AS pm FROM order_lines), "
    "lim AS (SELECT delivery_id, CAST(date_trunc('month', CAST(timezone('UTC', delivered_at) AS DATE)) - INTERVAL 1 MONTH AS DATE) AS lim "
    "FROM landing_files), late AS (SELECT m.delivery_id, pm, count(*) AS late_lines FROM m JOIN lim USING (delivery_id) "
    "WHERE pm < lim GROUP BY 1, 2), per AS (SELECT pm, count(*) AS n FROM m WHERE pm IS NOT NULL GROUP BY 1) "
    "SELECT late.delivery_id, late.pm AS \"Partition_Month\", late.late_lines, per.n AS lines_in_partition FROM late JOIN per USING (pm)"
)
