"""Properties of the jobs: independence from input partitioning, count identities, parser rules."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starling.functions import parse_int, parse_money, parse_percent
from starling.operators import cleanse, history, quality, star
from starling.plans import inputs
from starling.schema import CUSTOMER, PRODUCT


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_do_not_depend_on_partitioning(spark, medium_dir):
    lines = inputs.order_lines(spark, medium_dir)
    shuffled = lines.repartition(7, "line_no")
    assert same_rows(cleanse.clean_sales(lines), cleanse.clean_sales(shuffled))
    clean_a, clean_b = cleanse.clean_sales(lines), cleanse.clean_sales(shuffled)
    for spec in (CUSTOMER, PRODUCT):
        assert same_rows(star.build_dimension(clean_a, spec), star.build_dimension(clean_b, spec))


def test_raw_rows_are_repeats_plus_rejected_plus_kept(spark, odd_dir):
    lines = inputs.order_lines(spark, odd_dir)
    r = quality.quality_report(lines).first()
    assert r["deduplicated_rows"] == r["rejected_rows"] + r["clean_rows"]
    assert r["clean_rows"] == cleanse.clean_sales(lines).count()
    recon = quality.delivery_reconciliation(lines, inputs.landing_files(spark, odd_dir)).agg(
        F.sum("lines"), F.sum("repeats"), F.sum("rejected"), F.sum("kept")
    ).first()
    assert recon[0] == r["raw_rows"] and recon[0] == recon[1] + recon[2] + recon[3]
    assert recon[3] == r["clean_rows"] and recon[2] == r["rejected_rows"]


def test_first_load_facts_equal_clean_rows_with_every_key(spark, odd_dir):
    clean = cleanse.clean_sales(inputs.order_lines(spark, odd_dir))
    facts = star.fact_sales(clean, star.build_dimension(clean, CUSTOMER), star.build_dimension(clean, PRODUCT))
    assert facts.count() == clean.count()
    assert facts.filter(F.col("Customer_Key").isNull() | F.col("Product_Key").isNull()).count() == 0


def test_merge_keeps_at_most_one_new_open_version_per_key(spark, odd_dir):
    stored = inputs.customer_versions(spark, odd_dir).select(*CUSTOMER.columns)
    incoming = history.incoming_members(cleanse.clean_sales(inputs.order_lines(spark, odd_dir)), CUSTOMER)
    merged = history.scd2_merge(stored, incoming, CUSTOMER)
    before = stored.filter(F.col("Valid_Until").isNull()).groupBy(CUSTOMER.key).count().withColumnRenamed("count", "b")
    after = merged.filter(F.col("Valid_Until").isNull()).groupBy(CUSTOMER.key).count().withColumnRenamed("count", "a")
    grown = after.join(before, CUSTOMER.key, "left").filter(F.col("a") > F.coalesce(F.col("b"), F.lit(0)) + 1)
    assert grown.count() == 0
    inverted = merged.filter(F.col("Valid_Until") < F.col("Valid_From")).count()
    assert inverted == stored.filter(F.col("Valid_Until") < F.col("Valid_From")).count()
    again = history.scd2_merge(spark.createDataFrame(merged.collect(), merged.schema), incoming, CUSTOMER)
    assert same_rows(again, merged)


DECIMAL = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")
INTEGER = re.compile(r"^([+-]?[0-9]+)([.][0-9]*)?$")


def money_rule(text):
    if text is None:
        return None
    s = text.replace("$", "").replace(",", "").strip(" ")
    if s == "NaN":
        return float("nan")
    return float(s) if DECIMAL.match(s) else None


def percent_rule(text):
    if text is None:
        return None
    s = text.replace("%", "").strip(" ")
    if s == "NaN":
        return float("nan")
    return float(s) / 100 if DECIMAL.match(s) else None


def int_rule(text):
    if text is None:
        return None
    s = text.strip(" ")
    m = INTEGER.match(s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


pieces = st.sampled_from(["$", ",", ".", "-", "+", "e", "E", "%", " ", "0", "1", "7", "9", "12", "NaN", "x", "\t"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=8).map("".join))


def eq(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b or abs(a - b) <= 1e-12 * max(1.0, abs(a))


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=50, max_size=80))
def test_number_parsers_follow_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string").select(
        "v", parse_money("v").alias("m"), parse_percent("v").alias("p"), parse_int("v").alias("i")
    )
    for r in df.collect():
        assert eq(r["m"], money_rule(r["v"])), r
        assert eq(r["p"], percent_rule(r["v"])), r
        assert eq(r["i"], int_rule(r["v"])), r
