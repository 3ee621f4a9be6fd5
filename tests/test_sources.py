"""CSV extracts, table storage and schema rules on small made-up files and rows."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starling.schema import BRONZE_SCHEMA, CUSTOMER, FACT_SCHEMA, SOURCE_HEADERS
from starling.sources import tables


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def write_csv(folder: str, name: str, header: list[str], rows: list[list[str]]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(",".join(header) + "\r\n" if name.endswith("crlf.csv") else ",".join(header) + "\n")
        for r in rows:
            f.write(",".join(r) + "\n")


def values(overrides: dict[str, str]) -> dict[str, str]:
    base = {h: f"v-{i}" for i, h in enumerate(SOURCE_HEADERS)}
    base.update(overrides)
    return base


def test_table_scan_of_absent_or_empty_location(spark):
    root = scratch()
    assert tables.table_scan(spark, os.path.join(root, "nothing"), CUSTOMER.schema).count() == 0
    os.makedirs(os.path.join(root, "empty"))
    df = tables.table_scan(spark, os.path.join(root, "empty"), CUSTOMER.schema)
    assert df.count() == 0 and df.schema == CUSTOMER.schema


def test_partitioned_write_keeps_null_partition_typed(spark):
    root = os.path.join(scratch(), "bronze")
    rows = spark.createDataFrame(
        [tuple(["x"] * 24) + (None,), tuple(["y"] * 24) + (None,)], BRONZE_SCHEMA
    )
    tables.partitioned_write(rows, root, "Partition_Date")
    assert any(n.startswith("Partition_Date=__HIVE_DEFAULT_PARTITION__") for n in os.listdir(root))
    back = tables.table_scan(spark, root, BRONZE_SCHEMA)
    assert dict(back.dtypes)["Partition_Date"] == "date" and back.count() == 2


def test_overwrite_partitions_replaces_only_present_ones(spark):
    root = os.path.join(scratch(), "t")
    schema = "v string, p date"
    d1, d2 = datetime.date(2015, 1, 1), datetime.date(2015, 1, 2)
    tables.partitioned_write(spark.createDataFrame([("a", d1), ("b", d2), ("n", None)], schema), root, "p")
    tables.overwrite_partitions(spark.createDataFrame([("c", d2), ("c", d2)], schema), root, "p")
    fields = spark.createDataFrame([], schema).schema

    def stored() -> list:
        rows = tables.table_scan(spark, root, fields).collect()
        return sorted((r["v"], r["p"] or datetime.date.min) for r in rows)

    want = sorted([("a", d1), ("c", d2), ("c", d2), ("n", datetime.date.min)])
    assert stored() == want
    tables.overwrite_partitions(spark.createDataFrame([("m", None)], schema), root, "p")
    assert stored() == sorted([("a", d1), ("c", d2), ("c", d2), ("m", datetime.date.min)])
    tables.write_generation(spark.createDataFrame([("z", d1)], schema), root, ("p",))
    tables.overwrite_partitions(spark.createDataFrame([("y", d2)], schema), root, "p")
    assert stored() == [("y", d2), ("z", d1)]


def test_a_failed_overwrite_leaves_every_old_row(spark, monkeypatch):
    root = os.path.join(scratch(), "t")
    rows = spark.range(20).selectExpr("cast(id as int) as v", "cast(id % 4 as int) as p")
    tables.write_generation(rows, root, ("p",))

    def stored() -> list[int]:
        return sorted(r["v"] for r in tables.table_scan(spark, root, rows.schema).collect())

    breaks = F.when(F.col("v") == 7, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("v")).cast("int")
    with pytest.raises(Exception, match="made-up failure"):
        tables.overwrite_partitions(rows.where("p > 1").withColumn("v", breaks), root, "p")
    assert stored() == list(range(20))
    with monkeypatch.context() as broken:

        def fail(*_args):
            raise OSError("made-up failure")

        broken.setattr(tables, "_write_new_text", fail)
        with pytest.raises(OSError):
            tables.overwrite_partitions(rows.where("v = 3"), root, "p")
    assert stored() == list(range(20))
    tables.overwrite_partitions(rows.where("v = 3"), root, "p")
    assert stored() == [v for v in range(20) if v % 4 != 3 or v == 3]


def test_labelled_loads_are_added_once_and_read_alone(spark):
    root = os.path.join(scratch(), "t")
    rows = spark.range(6).selectExpr("id", "id % 2 as p")
    assert tables.add_load(rows.where("id < 4"), root, "p", "monday")
    assert tables.add_load(rows.where("id > 2"), root, "p", "tuesday")
    assert not tables.add_load(rows, root, "p", "monday")
    assert tables.load_labels(spark, root) == ["monday", "tuesday"]
    assert sorted(r["id"] for r in tables.table_scan(spark, root, rows.schema).collect()) == [0, 1, 2, 3, 3, 4, 5]
    assert sorted(r["id"] for r in tables.table_scan(spark, root, rows.schema, "tuesday").collect()) == [3, 4, 5]
    assert tables.table_scan(spark, root, rows.schema, "sunday").count() == 0


def test_generation_switch_never_exposes_a_partial_table(spark):
    root = os.path.join(scratch(), "dim")
    first = spark.createDataFrame([("k", "n", "a", "c", "s", "t", datetime.date(2015, 1, 1), None)], CUSTOMER.schema)
    tables.write_generation(first, root)
    bad = first.select(*[F.col(c) for c in CUSTOMER.columns[:-1]], F.raise_error(F.lit("boom")).cast("date").alias("Valid_Until"))
    with pytest.raises(Exception):
        tables.write_generation(bad, root)
    assert tables.table_scan(spark, root, CUSTOMER.schema).count() == 1
    tables.write_generation(first.union(first), root)
    assert tables.table_scan(spark, root, CUSTOMER.schema).count() == 2


def test_enforce_schema(spark):
    row = tuple(None for _ in FACT_SCHEMA.fields)
    ok = spark.createDataFrame([row], FACT_SCHEMA)
    assert tables.enforce_schema(ok.select(*reversed(ok.columns)), FACT_SCHEMA).columns == ok.columns
    with pytest.raises(tables.SchemaMismatch, match="Customer_Name"):
        tables.enforce_schema(ok.withColumn("Customer_Name", F.lit("x")), FACT_SCHEMA)
    with pytest.raises(tables.SchemaMismatch, match="Order_Quantity"):
        tables.enforce_schema(ok.withColumn("Order_Quantity", F.col("Order_Quantity").cast("bigint")), FACT_SCHEMA)
    with pytest.raises(tables.SchemaMismatch, match="Total"):
        tables.enforce_schema(ok.drop("Total"), FACT_SCHEMA)
    with pytest.raises(tables.SchemaMismatch, match="order_no"):
        tables.enforce_schema(ok.withColumnRenamed("Order_No", "order_no"), FACT_SCHEMA)


def test_widening_append(spark):
    root = os.path.join(scratch(), "wide")
    spark.createDataFrame([(1, "a")], "id bigint, x string").write.parquet(root)
    tables.append_widening(spark.createDataFrame([(2, "b", "s")], "id bigint, x string, ship string"), root)
    got = sorted(tuple(r) for r in tables.read_widened(spark, root).select("id", "x", "ship").collect())
    assert got == [(1, "a", None), (2, "b", "s")]


def test_compaction_limits_files_and_keeps_rows(spark):
    root = scratch()
    src = os.path.join(root, "facts")
    base = spark.range(0, 5000).select(
        *[
            (F.date_add(F.lit("2015-01-01").cast("date"), (F.col("id") % 3).cast("int")) if f.name in ("Date_Key", "Partition_Date") else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in FACT_SCHEMA.fields
        ]
    ).withColumn("Order_No", F.col("Order_No").cast("string"))
    tables.write_generation(base.repartition(40), src, ("Partition_Date",))
    out = tables.compact_table(spark, src, os.path.join(root, "compact"), FACT_SCHEMA, "Partition_Date", rows_per_file=1000)
    for d in os.listdir(out):
        if d.startswith("Partition_Date="):
            files = [f for f in os.listdir(os.path.join(out, d)) if f.endswith(".parquet")]
            # 1,667 rows or so in each partition: two writers.
            assert len(files) == 2
    assert tables.table_scan(spark, os.path.join(root, "compact"), FACT_SCHEMA).count() == 5000
    assert tables.table_scan(spark, src, FACT_SCHEMA).count() == 5000


def test_header_name_clash_fails(spark):
    from starling.operators.cleanse import header_name_map

    fields = spark.createDataFrame([("Order No",), ("Order_No",), ("Total",)], "field string")
    with pytest.raises(Exception, match="same name"):
        header_name_map(fields).collect()
    assert header_name_map(spark.createDataFrame([("Discount %",), ("Discount $",)], "field string")).count() == 2


def test_add_partition_date_grains_and_fallback(spark):
    from starling.operators.cleanse import add_partition_date

    df = spark.createDataFrame([("15-02-2015",), ("1-2-2015",), (None,)], "order_date string")
    days = [r["Partition_Date"] for r in add_partition_date(df).collect()]
    assert days == [datetime.date(2015, 2, 15), None, None]
    months = [r["Partition_Date"] for r in add_partition_date(df, grain="month").collect()]
    assert months == [datetime.date(2015, 2, 1), None, None]
    other = spark.createDataFrame([("x",)], "order_no string")
    assert add_partition_date(other, fallback="2016-01-31").first()["Partition_Date"] == datetime.date(2016, 1, 31)
    assert add_partition_date(other).first()["Partition_Date"] is not None
