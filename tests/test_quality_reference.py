"""Quality and reconciliation jobs against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from starling.plans import quality
from tests.oracle import assert_same_rows, duck

CASES = {
    "quality_report": (quality.quality_report, quality.QUALITY_REPORT_SQL),
    "rejected_rows_quarantine": (quality.rejected_rows_quarantine, quality.REJECTED_ROWS_QUARANTINE_SQL),
    "duplicate_rows_report": (quality.duplicate_rows_report, quality.DUPLICATE_ROWS_REPORT_SQL),
    "batch_profile": (quality.batch_profile, quality.BATCH_PROFILE_SQL),
    "unknown_fill_counts": (quality.unknown_fill_counts, quality.UNKNOWN_FILL_COUNTS_SQL),
    "name_variant_keys": (quality.name_variant_keys, quality.NAME_VARIANT_KEYS_SQL),
    "money_parse_failures": (quality.money_parse_failures, quality.MONEY_PARSE_FAILURES_SQL),
    "date_parse_failures": (quality.date_parse_failures, quality.DATE_PARSE_FAILURES_SQL),
    "header_drift_check": (quality.header_drift_check, quality.HEADER_DRIFT_CHECK_SQL),
    "delivery_reconciliation": (quality.delivery_reconciliation, quality.DELIVERY_RECONCILIATION_SQL),
    "redelivered_files": (quality.redelivered_files, quality.REDELIVERED_FILES_SQL),
    "late_rows_by_partition": (quality.late_rows_by_partition, quality.LATE_ROWS_BY_PARTITION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_matches_reference(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, base), duck(base, sql))
