"""Delivery replay on the input tables against a brute-force loop of one merge per delivery."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starling.operators import cleanse, history
from starling.plans import history as history_jobs
from starling.plans import inputs
from starling.schema import CUSTOMER, PRODUCT


def summary(dim, incoming, spec):
    """Keys per merge action, in the order new, unchanged, changed, late."""
    rows = history.scd2_summary(history.classify_changes(dim, incoming, spec)).collect()
    return sorted(rows, key=lambda r: history.ACTIONS.index(r["action"]))


def sequential(spark, base, spec, stored):
    lines = inputs.order_lines(spark, base)
    order = [r[0] for r in inputs.landing_files(spark, base).orderBy("delivered_at", "delivery_id").select("delivery_id").collect()]
    current, counts = stored, []
    for d in order:
        incoming = history.incoming_members(cleanse.clean_sales(lines.filter(F.col("delivery_id") == d)), spec)
        counts.append((d, *[r["keys"] for r in summary(current, incoming, spec)]))
        merged = history.scd2_merge(current, incoming, spec)
        current = spark.createDataFrame(merged.collect(), spec.schema)
    return current, counts


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("spec", [CUSTOMER, PRODUCT], ids=["customer", "product"])
def test_replay_equals_one_merge_per_delivery(spark, request, folder, spec):
    base = request.getfixturevalue(folder)
    stored = (inputs.customer_versions if spec is CUSTOMER else inputs.product_versions)(spark, base).select(*spec.columns)
    lines, landing = inputs.order_lines(spark, base), inputs.landing_files(spark, base)
    replayed, _ = history_jobs.replay_deliveries(lines, landing, stored, spec, at_once=3)
    expected, counts = sequential(spark, base, spec, stored)
    assert replayed.exceptAll(expected).count() == 0
    assert expected.exceptAll(replayed).count() == 0
    if spec is PRODUCT:
        assert sorted(map(tuple, history_jobs.scd2_product_replay_summary(spark, base).collect())) == sorted(counts)
