"""SCD2 merge, point-in-time and history-check rules on small made-up dimensions."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from starling.functions import member_key
from starling.operators import history
from starling.operators.joins import CLOSED, HALF_OPEN, point_in_time_join
from starling.plans.history import replay_batches
from starling.schema import DimensionSpec

# A one-attribute dimension keeps the cases readable.
SPEC = DimensionSpec(label="customer", name="Customer_Name", key="Customer_Key", tracked=("City",))
D = datetime.date


def dim(spark, rows):
    df = spark.createDataFrame(rows, "Customer_Name string, City string, Valid_From date, Valid_Until date")
    return df.select(member_key("Customer_Name").alias("Customer_Key"), *df.columns)


def incoming(spark, rows):
    df = spark.createDataFrame(rows, "Customer_Name string, City string, Order_Date date")
    return df.select(member_key("Customer_Name").alias("Customer_Key"), *df.columns)


def _key(v):
    return tuple((x is None, x) for x in v)


def versions(df):
    return sorted(((r["Customer_Name"], r["City"], r["Valid_From"], r["Valid_Until"]) for r in df.collect()), key=_key)


START = [("K", "Sydney", D(2015, 1, 10), None)]


def test_of_equally_old_open_versions_the_incoming_one_is_current(spark):
    since = D(2015, 1, 1)
    stored = dim(spark, [("K", "Sydney", since, None), ("K", "Perth", since, None), ("K", "Zeehan", D(2014, 1, 1), None)])
    same = history.classify_changes(stored, incoming(spark, [("K", "Perth", D(2016, 1, 1))]), SPEC)
    assert [r["action"] for r in same.collect()] == ["unchanged"]
    merged = history.scd2_merge(stored, incoming(spark, [("K", "Hobart", D(2016, 1, 1))]), SPEC)
    assert [v[1] for v in versions(merged) if v[3]] == ["Sydney"]


@pytest.mark.parametrize(
    "batch, action, expected",
    [
        ([("K", "Sydney", D(2015, 3, 1))], "unchanged", [("K", "Sydney", D(2015, 1, 10), None)]),
        (
            [("K", "Perth", D(2015, 3, 1))],
            "changed",
            [("K", "Perth", D(2015, 3, 1), None), ("K", "Sydney", D(2015, 1, 10), D(2015, 3, 1))],
        ),
        (
            [("K", None, D(2015, 3, 1))],
            "changed",
            [("K", None, D(2015, 3, 1), None), ("K", "Sydney", D(2015, 1, 10), D(2015, 3, 1))],
        ),
        (
            [("K", "Perth", D(2015, 1, 10))],
            "changed",
            [("K", "Perth", D(2015, 1, 10), None), ("K", "Sydney", D(2015, 1, 10), D(2015, 1, 10))],
        ),
        ([("K", "Perth", D(2014, 12, 1))], "late", [("K", "Sydney", D(2015, 1, 10), None)]),
    ],
)
def test_merge_cases(spark, batch, action, expected):
    stored = dim(spark, START)
    inc = incoming(spark, batch)
    classified = history.classify_changes(stored, inc, SPEC)
    assert [r["action"] for r in classified.collect()] == [action]
    assert versions(history.scd2_merge(stored, inc, SPEC)) == sorted(expected, key=_key)


def test_replaying_a_batch_changes_nothing(spark):
    stored = dim(spark, START)
    inc = incoming(spark, [("K", "Perth", D(2015, 3, 1))])
    once = history.scd2_merge(stored, inc, SPEC)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = history.scd2_merge(once, inc, SPEC)
    assert versions(twice) == versions(once)
    assert [r["action"] for r in history.classify_changes(once, inc, SPEC).collect()] == ["unchanged"]


def test_new_member_and_absent_member(spark):
    stored = dim(spark, START)
    merged = history.scd2_merge(stored, incoming(spark, [("M", "Perth", D(2015, 3, 1))]), SPEC)
    assert versions(merged) == [("K", "Sydney", D(2015, 1, 10), None), ("M", "Perth", D(2015, 3, 1), None)]


def test_closed_history_and_repeats_are_kept(spark):
    stored = dim(
        spark,
        [
            ("K", "Hobart", D(2014, 1, 1), D(2015, 1, 10)),
            ("K", "Hobart", D(2014, 1, 1), D(2015, 1, 10)),
            ("K", "Sydney", D(2015, 1, 10), None),
        ],
    )
    merged = history.scd2_merge(stored, incoming(spark, [("K", "Perth", D(2015, 3, 1))]), SPEC)
    assert versions(merged) == sorted(
        [
            ("K", "Hobart", D(2014, 1, 1), D(2015, 1, 10)),
            ("K", "Hobart", D(2014, 1, 1), D(2015, 1, 10)),
            ("K", "Sydney", D(2015, 1, 10), D(2015, 3, 1)),
            ("K", "Perth", D(2015, 3, 1), None),
        ],
        key=_key,
    )


def test_summary_has_every_action(spark):
    stored = dim(spark, START)
    classified = history.classify_changes(stored, incoming(spark, [("M", "Perth", D(2015, 3, 1))]), SPEC)
    rows = {r["action"]: (r["keys"], r["rows_inserted"], r["rows_closed"]) for r in history.scd2_summary(classified).collect()}
    assert rows == {"new": (1, 1, 0), "unchanged": (0, 0, 0), "changed": (0, 0, 0), "late": (0, 0, 0)}


def test_late_change_lists_changed_columns(spark):
    spec = DimensionSpec(label="customer", name="Customer_Name", key="Customer_Key", tracked=("City", "State"))
    stored = spark.createDataFrame(
        [("K", "Sydney", "NSW", D(2015, 1, 10), None)],
        "Customer_Name string, City string, State string, Valid_From date, Valid_Until date",
    ).select(member_key("Customer_Name").alias("Customer_Key"), "*")
    inc = spark.createDataFrame(
        [("K", "Sydney", "nsw", D(2014, 5, 1))], "Customer_Name string, City string, State string, Order_Date date"
    ).select(member_key("Customer_Name").alias("Customer_Key"), "*")
    late = history.late_changes(history.classify_changes(stored, inc, spec), spec).first()
    assert late["changed_columns"] == ["State"] and late["current_valid_from"] == D(2015, 1, 10)


@pytest.mark.parametrize(
    "sale, half_open, closed",
    [
        (D(2015, 1, 9), [None], [None]),
        (D(2015, 1, 10), ["Sydney"], ["Sydney"]),
        (D(2015, 3, 1), ["Perth"], ["Perth", "Sydney"]),
        (D(2100, 1, 1), ["Perth"], [None]),
    ],
)
def test_point_in_time_bounds(spark, sale, half_open, closed):
    versions_df = dim(spark, [("K", "Sydney", D(2015, 1, 10), D(2015, 3, 1)), ("K", "Perth", D(2015, 3, 1), None)])
    facts = spark.createDataFrame([("1-1", sale, "K")], "Order_No string, Order_Date date, Customer_Name string")
    for bounds, expected in ((HALF_OPEN, half_open), (CLOSED, closed)):
        got = point_in_time_join(facts, versions_df, SPEC, bounds=bounds, carry=("City",), prefix="v_")
        assert sorted(r["v_City"] or "" for r in got.collect()) == sorted(e or "" for e in expected)


def test_latest_version_wins_on_overlap(spark):
    versions_df = dim(spark, [("K", "Sydney", D(2015, 1, 1), None), ("K", "Perth", D(2015, 2, 1), None)])
    facts = spark.createDataFrame(
        [("1-1", D(2015, 3, 1), "K"), ("1-1", D(2015, 3, 1), "K"), ("1-2", D(2015, 1, 15), "K")],
        "Order_No string, Order_Date date, Customer_Name string",
    )
    got = point_in_time_join(facts, versions_df, SPEC, carry=("City",), prefix="v_", latest_only=True)
    assert sorted((r["Order_No"], r["v_City"]) for r in got.collect()) == [("1-1", "Perth"), ("1-1", "Perth"), ("1-2", "Sydney")]


def test_history_problems(spark):
    rows = [
        ("A", "x", D(2015, 1, 1), None),
        ("A", "y", D(2015, 2, 1), None),
        ("B", "x", D(2015, 3, 1), D(2015, 2, 1)),
        ("C", "x", D(2015, 3, 1), D(2015, 3, 1)),
        ("D", "x", D(2015, 1, 1), D(2015, 6, 1)),
        ("D", "x", D(2015, 1, 1), D(2015, 6, 1)),
        ("E", "x", D(2015, 1, 1), D(2015, 2, 1)),
        ("E", "y", D(2015, 2, 1), None),
    ]
    stored = dim(spark, rows)
    wrong = spark.createDataFrame([("0" * 32, "F", "x", D(2015, 1, 1), None)], stored.schema)
    problems = history.history_problems(stored.unionByName(wrong), SPEC)
    got = sorted((r["Customer_Name"], r["problem"]) for r in problems.collect())
    assert got == sorted(
        [
            ("A", "multiple_open"),
            ("A", "multiple_open"),
            ("A", "overlap"),
            ("A", "overlap"),
            ("B", "inverted"),
            ("C", "empty"),
            ("D", "overlap"),
            ("D", "overlap"),
            ("D", "repeated"),
            ("D", "repeated"),
            ("F", "key_mismatch"),
        ]
    )


def test_one_row_per_key_picks_earliest_then_smallest(spark):
    clean = spark.createDataFrame(
        [
            ("K", "b", D(2015, 1, 2)),
            ("K", "z", D(2015, 1, 1)),
            ("K", "a", D(2015, 1, 1)),
            ("k", "q", D(2016, 1, 1)),
        ],
        "Customer_Name string, City string, Order_Date date",
    )
    got = sorted(tuple(r) for r in history.one_row_per_key(clean, SPEC).collect())
    assert got == [("K", "a", D(2015, 1, 1)), ("k", "q", D(2016, 1, 1))]


def test_replay_matches_sequential_merges(spark):
    stored = dim(spark, [("K", "Sydney", D(2015, 1, 10), None), ("L", "Hobart", D(2015, 1, 1), None)])
    batches = [
        [("K", "Perth", D(2015, 3, 1)), ("M", "Darwin", D(2015, 3, 5))],
        [("K", "Perth", D(2015, 4, 1)), ("L", "Cairns", D(2014, 1, 1))],
        [("K", "Sydney", D(2015, 5, 1)), ("M", "Darwin", D(2015, 6, 1))],
        [("K", "Adelaide", D(2015, 2, 1)), ("L", "Cairns", D(2015, 7, 1))],
    ]
    current = stored
    for b in batches:
        merged = history.scd2_merge(current, incoming(spark, b), SPEC)
        current = spark.createDataFrame(merged.collect(), merged.schema)
    events = None
    for i, b in enumerate(batches):
        part = incoming(spark, b).withColumn("_order", F.lit(i))
        events = part if events is None else events.unionByName(part)
    for at_once in (1, 3, 500):
        replayed, actions = replay_batches(stored, events, SPEC, "_order", at_once)
        assert versions(replayed) == versions(current)
        done = actions.groupBy("_order", "action").count().collect()
        assert sorted(map(tuple, done)) == [
            (0, "changed", 1), (0, "new", 1), (1, "late", 1), (1, "unchanged", 1),
            (2, "changed", 1), (2, "unchanged", 1), (3, "changed", 1), (3, "late", 1),
        ]


def test_star_schema_first_load_then_incremental(spark):
    from starling.operators.star import star_schema
    from starling.schema import CLEAN_SCHEMA

    def clean(rows):
        base = {c.name: None for c in CLEAN_SCHEMA.fields}
        out = []
        for order_no, day, name, city, product in rows:
            r = dict(base, Order_No=order_no, Order_Date=day, Customer_Name=name, City=city, Address="a", State="s",
                     Customer_Type="t", Product_Name=product, Product_Category="c", Product_Container="Box", Total=1.0)
            out.append(tuple(r[c.name] for c in CLEAN_SCHEMA.fields))
        return spark.createDataFrame(out, CLEAN_SCHEMA)

    first = star_schema(clean([("1-1", D(2015, 1, 1), "K", "Perth", "P"), ("1-2", D(2015, 1, 5), "K", "Perth", "P")]))
    assert first.facts.filter(F.col("Customer_Key").isNull()).count() == 0 and first.facts.count() == 2
    second = star_schema(clean([("2-1", D(2015, 2, 1), "K", "Hobart", "P")]), first)
    assert sorted((r["City"], r["Valid_Until"]) for r in second.customers.collect()) == [
        ("Hobart", None),
        ("Perth", D(2015, 2, 1)),
    ]
    assert second.dates.count() == 3
    fact = second.facts.first()
    assert fact["Order_No"] == "2-1" and fact["Customer_Key"] is not None
