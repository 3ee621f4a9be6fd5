"""Corrected copies of delivered files. All lines are made up for the tests."""

from __future__ import annotations

from starling.plans import corrections
from starling.plans.star import StarLocations
from starling.schema import FACT_SCHEMA, SOURCE_COLUMNS
from starling.sources.tables import table_scan
from tests.test_sources import scratch

COLUMNS = ", ".join(f"{c} string" for c in ("file_name", *SOURCE_COLUMNS))


def _lines(spark, rows):
    given = dict.fromkeys(SOURCE_COLUMNS, "1")
    made = [(f, {**given, "order_no": n, "order_date": d, "customer_name": c}) for f, n, d, c in rows]
    return spark.createDataFrame([(f, *(r[c] for c in SOURCE_COLUMNS)) for f, r in made], COLUMNS)


def test_only_changed_dates_are_written(spark):
    where = StarLocations(scratch())
    first = [
        ("a", "1", "01-01-2014", "Ada"),
        ("a", "2", "02-01-2014", "Ada"),
        ("a", "3", "03-01-2014", "Ada"),
        ("a", "4", "no date", "Ada"),
        ("b", "2", "02-01-2014", "Ada"),
        ("b", "5", "04-01-2014", "Bo"),
    ]
    corrections.load_files(_lines(spark, first), where)

    def facts():
        return table_scan(spark, where.facts, FACT_SCHEMA)

    untouched = {f for f in facts().inputFiles() if "2014-01-02" in f or "2014-01-04" in f}
    corrected = _lines(spark, [("a", "1", "01-01-2014", "Ada"), ("a", "6", "01-01-2014", "Cy")])
    for expected in ([("added", "6", "Cy"), ("withdrawn", "3", "Ada")], []):
        changes = corrections.load_corrected_files(corrected, corrected, where)
        assert sorted((r.action, r.Order_No, r.Customer_Name) for r in changes.collect()) == expected
        rows = facts().collect()
        # The second sale stays, since another file holds it too; the third was the only one of its date.
        assert sorted(r.Order_No for r in rows) == ["1", "2", "5", "6"] and all(r.Customer_Key for r in rows)
        assert untouched <= set(facts().inputFiles())
    gone = corrections.load_corrected_files(spark.createDataFrame([("b",)], "file_name string"), corrected.where("false"), where)
    assert sorted((r.action, r.Order_No) for r in gone.collect()) == [("withdrawn", "2"), ("withdrawn", "5")]
    assert sorted(r.Order_No for r in facts().collect()) == ["1", "6"]
