"""Cleansing jobs against their DuckDB reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from starling.plans import cleansing
from tests.oracle import assert_same_rows, duck

CASES = {
    "apply_types": (cleansing.apply_types, cleansing.APPLY_TYPES_SQL),
    "parse_money": (cleansing.parse_money_columns, cleansing.PARSE_MONEY_SQL),
    "parse_percent": (cleansing.parse_percent_column, cleansing.PARSE_PERCENT_SQL),
    "parse_int": (cleansing.parse_int_column, cleansing.PARSE_INT_SQL),
    "parse_date": (cleansing.parse_date_columns, cleansing.PARSE_DATE_SQL),
    "fill_unknown": (cleansing.fill_unknown, cleansing.FILL_UNKNOWN_SQL),
    "add_partition_date": (cleansing.add_partition_date, cleansing.ADD_PARTITION_DATE_SQL),
    "hash_key": (cleansing.hash_key, cleansing.HASH_KEY_SQL),
    "calendar_columns": (cleansing.calendar_columns, cleansing.CALENDAR_COLUMNS_SQL),
    "normalize_names": (cleansing.normalize_names, cleansing.NORMALIZE_NAMES_SQL),
    "quality_filter": (cleansing.quality_filter, cleansing.QUALITY_FILTER_SQL),
    "dedup_rows": (cleansing.dedup_rows, cleansing.DEDUP_ROWS_SQL),
    "clean_sales": (cleansing.clean_sales, cleansing.CLEAN_SALES_SQL),
    "one_row_per_key": (cleansing.one_row_per_key, cleansing.ONE_ROW_PER_KEY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_matches_reference(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, base), duck(base, sql))
