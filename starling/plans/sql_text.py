"""DuckDB SQL fragments that state the cleansing rules independently of the Spark code.

They serve as reference queries: the tests run them in DuckDB over the same
input tables (registered as views under their names) and compare results
with the Spark jobs.
"""

from __future__ import annotations

from starling.functions.parsing import DAY_FIRST_PATTERN, DECIMAL_PATTERN, INTEGER_PATTERN
from starling.schema import (
    CLEAN_COLUMNS,
    DATE_COLUMNS,
    DESCRIPTIVE_COLUMNS,
    HIVE_DEFAULT_PARTITION,
    INTEGER_COLUMNS,
    MONEY_COLUMNS,
    NULL_TOKENS,
    PERCENT_COLUMNS,
    SOURCE_TO_CLEAN,
    UNKNOWN,
)


def q(name: str) -> str:
    return f'"{name}"'


def decimal(text: str) -> str:
    t = f"trim({text}, ' ')"
    return (
        f"(CASE WHEN {t} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_matches({t}, '{DECIMAL_PATTERN}') THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def money(col: str) -> str:
    return decimal(f"replace(replace({col}, '$', ''), ',', '')")


def percent(col: str) -> str:
    stripped = f"replace({col}, '%', '')"
    return f"({decimal(stripped)} / 100.0)"


def integer(col: str) -> str:
    t = f"trim({col}, ' ')"
    return (
        f"(CASE WHEN regexp_matches({t}, '{INTEGER_PATTERN}') "
        f"THEN TRY_CAST(regexp_extract({t}, '{INTEGER_PATTERN}', 1) AS INTEGER) END)"
    )


def day_first(col: str) -> str:
    return f"(CASE WHEN regexp_matches({col}, '{DAY_FIRST_PATTERN}') THEN CAST(try_strptime({col}, '%d-%m-%Y') AS DATE) END)"


def fill(col: str) -> str:
    tokens = ", ".join(f"'{t}'" for t in ("", *NULL_TOKENS))
    return f"(CASE WHEN {col} IS NULL OR lower(trim({col}, ' ')) IN ({tokens}) THEN '{UNKNOWN}' ELSE {col} END)"


def typed(source: str) -> str:
    clean = SOURCE_TO_CLEAN[source]
    if clean in MONEY_COLUMNS:
        return money(source)
    if clean in PERCENT_COLUMNS:
        return percent(source)
    if clean in INTEGER_COLUMNS:
        return integer(source)
    if clean in DATE_COLUMNS:
        return day_first(source)
    return source


def typed_select(lineage: bool) -> str:
    cols = ["delivery_id", "line_no"] if lineage else []
    cols += [f"{typed(s)} AS {q(c)}" for s, c in SOURCE_TO_CLEAN.items()]
    return ", ".join(cols)


def passes() -> str:
    return (
        f'"Order_No" IS NOT NULL AND "Order_No" NOT IN (\'\', \'{HIVE_DEFAULT_PARTITION}\') '
        'AND "Order_Date" IS NOT NULL AND "Order_Quantity" IS NOT NULL '
        'AND "Order_Total" IS NOT NULL AND "Total" IS NOT NULL'
    )


def filled_select() -> str:
    return ", ".join(f"{fill(q(c))} AS {q(c)}" if c in DESCRIPTIVE_COLUMNS else q(c) for c in CLEAN_COLUMNS)


def clean_cte(source: str = "order_lines") -> str:
    """``typed``, ``deduped`` and ``clean`` common table expressions over a table of landed lines."""
    return (
        f"typed AS (SELECT {typed_select(False)} FROM {source}), "
        "deduped AS (SELECT DISTINCT * FROM typed), "
        f"clean AS (SELECT {filled_select()} FROM deduped WHERE {passes()})"
    )


def chosen_cte(name: str, tracked: tuple[str, ...], cte: str = "chosen") -> str:
    """Earliest clean row per name, ties by the tracked attributes."""
    order = ", ".join(q(c) for c in ("Order_Date", *tracked))
    cols = ", ".join(q(c) for c in (name, *tracked, "Order_Date"))
    return (
        f"{cte} AS (SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {q(name)} ORDER BY {order}) AS rn "
        f"FROM clean) WHERE rn = 1)"
    )


def incoming_cte(spec, cte: str = "incoming") -> str:
    """Chosen row per name with its member key (``Order_Date`` kept)."""
    return (
        f"{chosen_cte(spec.name, spec.tracked, cte + '_rows')}, "
        f"{cte} AS (SELECT md5({q(spec.name)}) AS {q(spec.key)}, * FROM {cte}_rows)"
    )


def classified_cte(spec, stored: str, prefix: str = "") -> str:
    """``<prefix>classified``: incoming rows with the current version's columns (``c_*``) and the merge action."""
    same = "(" + " AND ".join(f"(i.{q(c)} IS NOT DISTINCT FROM c.{q(c)})" for c in spec.tracked) + ")"
    cur_cols = ", ".join(f"c.{q(c)} AS {q('c_' + c)}" for c in ("Valid_From", *spec.tracked, spec.name))
    greatest = ", ".join(f"c.{q(c)} DESC NULLS LAST" for c in (*spec.tracked, spec.name))
    return (
        f"{prefix}classified AS (SELECT i.*, {cur_cols}, CASE WHEN c.{q(spec.key)} IS NULL THEN 'new' "
        f"WHEN {same} THEN 'unchanged' WHEN i.\"Order_Date\" >= c.\"Valid_From\" THEN 'changed' ELSE 'late' END AS action "
        f"FROM {prefix}incoming i LEFT JOIN (SELECT * FROM {stored} WHERE \"Valid_Until\" IS NULL) c "
        f"ON i.{q(spec.key)} = c.{q(spec.key)} QUALIFY row_number() OVER (PARTITION BY i.{q(spec.key)} "
        f"ORDER BY c.\"Valid_From\" DESC NULLS LAST, {same} DESC, {greatest}) = 1)"
    )


def merged_cte(spec, stored: str, cte: str = "merged", prefix: str = "") -> str:
    """Full dimension after merging the batch's chosen rows into ``stored`` (needs ``clean``)."""
    cols = ", ".join(q(c) for c in spec.columns)
    match = " AND ".join(
        [f"s.{q(spec.key)} = x.{q(spec.key)}", 's."Valid_Until" IS NULL', 's."Valid_From" = x."c_Valid_From"']
        + [f"s.{q(c)} IS NOT DISTINCT FROM x.{q('c_' + c)}" for c in (*spec.tracked, spec.name)]
    )
    kept_cols = ", ".join(f"s.{q(c)}" for c in spec.columns if c != "Valid_Until")
    ins_cols = ", ".join(q(c) for c in (spec.key, spec.name, *spec.tracked))
    return (
        f"{incoming_cte(spec, prefix + 'incoming')}, {classified_cte(spec, stored, prefix)}, "
        f"{prefix}stored_rows AS (SELECT {cols} FROM {stored}), "
        f"{cte} AS (SELECT {kept_cols}, coalesce(x.\"Order_Date\", s.\"Valid_Until\") AS \"Valid_Until\" "
        f"FROM {prefix}stored_rows s LEFT JOIN (SELECT * FROM {prefix}classified WHERE action = 'changed') x ON {match} "
        f"UNION ALL SELECT {ins_cols}, \"Order_Date\" AS \"Valid_From\", CAST(NULL AS DATE) AS \"Valid_Until\" "
        f"FROM {prefix}classified WHERE action IN ('new', 'changed'))"
    )


def dimension_select(spec) -> str:
    cols = ", ".join(q(c) for c in (spec.name, *spec.tracked))
    return (
        f"SELECT md5({q(spec.name)}) AS {q(spec.key)}, {cols}, \"Order_Date\" AS \"Valid_From\", "
        "CAST(NULL AS DATE) AS \"Valid_Until\" FROM "
    )


def in_force(alias: str, at: str, closed: bool = False) -> str:
    if closed:
        return f"{alias}.\"Valid_From\" <= {at} AND {at} <= coalesce({alias}.\"Valid_Until\", DATE '2099-12-31')"
    return f"{alias}.\"Valid_From\" <= {at} AND ({alias}.\"Valid_Until\" IS NULL OR {at} < {alias}.\"Valid_Until\")"


FACT_SELECT = (
    "c.\"Order_No\", dc.\"Customer_Key\", dp.\"Product_Key\", c.\"Account_Manager\", c.\"Order_Date\" AS \"Date_Key\", "
    "c.\"Ship_Date\", c.\"Order_Priority\", c.\"Ship_Mode\", c.\"Cost_Price\", c.\"Retail_Price\", c.\"Profit_Margin\", "
    "c.\"Order_Quantity\", c.\"Sub_Total\", c.\"Discount_Percent\", c.\"Discount_Amount\", c.\"Order_Total\", "
    "c.\"Shipping_Cost\", c.\"Total\", c.\"Order_Date\" AS \"Partition_Date\""
)
