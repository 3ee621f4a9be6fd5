"""Streaming jobs and the restartable run on small made-up deliveries and extracts."""

from __future__ import annotations

import datetime
import os
import tempfile
from starling.schema import SOURCE_COLUMNS, SOURCE_HEADERS
from starling.streaming import deliveries


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def line(order_no: str, day: str, total: str, name: str = "Ann Lee", city: str = "Perth") -> dict:
    # Made-up sales line; only the fields the tests look at vary.
    v = {c: "x" for c in SOURCE_COLUMNS}
    v.update(
        order_no=order_no,
        order_date=day,
        customer_name=name,
        city=city,
        order_quantity="2",
        order_total=total,
        total=total,
        ship_date=day,
        discount_percent="1%",
    )
    for c in ("cost_price", "retail_price", "profit_margin", "sub_total", "discount_amount", "shipping_cost"):
        v[c] = "$1.00"
    return v


def write_delivery(spark, folder: str, delivery_id: int, arrival: datetime.datetime, lines: list[dict]) -> None:
    rows = [
        {"delivery_id": delivery_id, "line_no": i + 2, **ln, "delivered_at": arrival} for i, ln in enumerate(lines)
    ]
    df = spark.createDataFrame(rows, deliveries.delivery_schema())
    tmp = os.path.join(scratch(), "d")
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"delivery-{delivery_id:05d}.parquet")
    os.replace(os.path.join(tmp, part), target)
    stamp = 1_600_000_000 + delivery_id
    os.utime(target, (stamp, stamp))


T0 = datetime.datetime(2015, 1, 1, tzinfo=datetime.timezone.utc)


def test_clean_stream_drops_lines_seen_before_across_restarts(spark):
    root = scratch()
    stream = os.path.join(root, "stream")
    a = line("1-1", "01-02-2015", "$10.00")
    b = line("1-2", "02-02-2015", "$5.00")
    bad = line("1-3", "02-02-2015", "oops")
    write_delivery(spark, stream, 1, T0, [a, b, a, bad])
    deliveries.run_clean_sales(spark, stream, f"{root}/out", f"{root}/ckpt")
    late_repeat = dict(a, total="10")  # equal to line a once typed
    write_delivery(spark, stream, 2, T0 + datetime.timedelta(days=1), [late_repeat, line("2-1", "01-01-2014", "$1.00")])
    deliveries.run_clean_sales(spark, stream, f"{root}/out", f"{root}/ckpt")
    deliveries.run_clean_sales(spark, stream, f"{root}/out", f"{root}/ckpt")
    got = sorted(r["Order_No"] for r in deliveries.read_clean_sales(spark, f"{root}/out").collect())
    assert got == ["1-1", "1-2", "2-1"]


def test_daily_revenue_updates_days_again(spark):
    root = scratch()
    stream = os.path.join(root, "stream")
    write_delivery(spark, stream, 1, T0, [line("1-1", "01-02-2015", "$10.00"), line("1-2", "02-02-2015", "$5.00")])
    deliveries.run_daily_revenue(spark, stream, f"{root}/daily", f"{root}/ckpt")
    write_delivery(spark, stream, 2, T0, [line("2-1", "01-02-2015", "$2.50")])
    deliveries.run_daily_revenue(spark, stream, f"{root}/daily", f"{root}/ckpt")
    from starling.sources.tables import table_scan
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField("Order_Date", T.DateType()), T.StructField("lines", T.LongType()), T.StructField("revenue", T.DoubleType())]
    )
    got = {r["Order_Date"]: (r["lines"], r["revenue"]) for r in table_scan(spark, f"{root}/daily", schema).collect()}
    assert got == {datetime.date(2015, 2, 1): (2, 12.5), datetime.date(2015, 2, 2): (1, 5.0)}


def test_waiting_deliveries_add_to_daily_revenue_in_turn_in_one_micro_batch(spark):
    from starling.sources.tables import table_scan

    root = scratch()
    a, b, c = line("1-1", "01-02-2015", "$10.00"), line("1-2", "02-02-2015", "$5.00"), line("1-3", "01-02-2015", "$2.50")
    # The second delivery repeats lines of the first only, and one line of the last is invalid.
    for delivery, lines in enumerate(([a, b, a], [b, a], [c, a, line("", "01-02-2015", "$1.00")]), 1):
        write_delivery(spark, f"{root}/stream", delivery, T0 + datetime.timedelta(days=delivery), lines)
    deliveries.run_daily_revenue(spark, f"{root}/stream", f"{root}/daily", f"{root}/ckpt")
    assert len([f for f in os.listdir(f"{root}/ckpt/commits") if f.isdigit()]) == 1
    write_delivery(spark, f"{root}/stream", 4, T0, [c, b, line("4-1", "02-02-2015", "$1.00")])
    deliveries.run_daily_revenue(spark, f"{root}/stream", f"{root}/daily", f"{root}/ckpt")

    def days(table):
        return {r["Order_Date"].day: (r["lines"], r["revenue"]) for r in table.collect()}

    after = [days(deliveries.daily_revenue_after(spark, f"{root}/daily", delivery)) for delivery in (1, 2, 3, 4)]
    first = {1: (1, 10.0), 2: (1, 5.0)}
    last = {1: (2, 12.5), 2: (2, 6.0)}
    assert after == [first, first, {1: (2, 12.5), 2: (1, 5.0)}, last]
    schema = deliveries.daily_revenue_after(spark, f"{root}/daily", 4).schema
    assert days(table_scan(spark, f"{root}/daily", schema)) == last


def test_quality_monitor_one_row_per_delivery(spark):
    root = scratch()
    stream = os.path.join(root, "stream")
    write_delivery(spark, stream, 1, T0, [line("1-1", "01-02-2015", "$10.00"), line("", "01-02-2015", "$1.00")])
    deliveries.run_quality_monitor(spark, stream, f"{root}/q", f"{root}/ckpt")
    write_delivery(spark, stream, 2, T0, [line("2-1", "TBC", "$1.00")])
    deliveries.run_quality_monitor(spark, stream, f"{root}/q", f"{root}/ckpt")
    got = sorted((r["delivery_id"], r["lines"], r["rejected"], r["reject_rate"]) for r in deliveries.read_quality_monitor(spark, f"{root}/q").collect())
    assert got == [(1, 2, 1, 0.5), (2, 1, 1, 1.0)]


def test_waiting_deliveries_are_judged_in_one_micro_batch(spark):
    root = scratch()
    for delivery in (1, 2, 3):
        lines = [line(f"{delivery}-{i}", "01-02-2015", "$1.00") for i in range(delivery)] + [line("", "TBC", "$1.00")]
        write_delivery(spark, f"{root}/stream", delivery, T0, lines)
    deliveries.run_quality_monitor(spark, f"{root}/stream", f"{root}/q", f"{root}/ckpt")
    got = sorted((r["delivery_id"], r["lines"], r["rejected"]) for r in deliveries.read_quality_monitor(spark, f"{root}/q").collect())
    assert got == [(1, 2, 1), (2, 3, 1), (3, 4, 1)]
    assert len([f for f in os.listdir(f"{root}/ckpt/commits") if f.isdigit()]) == 1


def test_dimension_stream_merges_each_delivery_once(spark):
    from starling.schema import CUSTOMER
    from starling.sources.tables import table_scan

    root = scratch()
    stream = os.path.join(root, "stream")
    start = spark.createDataFrame([], CUSTOMER.schema)
    write_delivery(spark, stream, 1, T0, [line("1-1", "01-02-2015", "$1.00", city="Perth")])
    deliveries.run_dimension_merge(spark, stream, f"{root}/dim", f"{root}/ckpt", start)
    write_delivery(spark, stream, 2, T0 + datetime.timedelta(days=1), [line("2-1", "01-03-2015", "$1.00", city="Hobart")])
    deliveries.run_dimension_merge(spark, stream, f"{root}/dim", f"{root}/ckpt", start)
    deliveries.run_dimension_merge(spark, stream, f"{root}/dim", f"{root}/ckpt", start)
    got = sorted((r["City"], r["Valid_From"], r["Valid_Until"]) for r in table_scan(spark, f"{root}/dim", CUSTOMER.schema).collect())
    assert got == [("Hobart", datetime.date(2015, 3, 1), None), ("Perth", datetime.date(2015, 2, 1), datetime.date(2015, 3, 1))]


def test_dimension_stream_merges_deliveries_that_arrive_out_of_order(spark):
    from starling.schema import CUSTOMER
    from starling.sources.tables import table_scan

    root = scratch()
    stream = os.path.join(root, "stream")
    start = spark.createDataFrame([], CUSTOMER.schema)
    for delivery, days, name in ((1, 5, "Ann Lee"), (2, 1, "Bo Ek"), (3, 5, "Cy Orr")):
        write_delivery(spark, stream, delivery, T0 + datetime.timedelta(days=days), [line("1-1", "01-02-2015", "$1.00", name)])
        deliveries.run_dimension_merge(spark, stream, f"{root}/dim", f"{root}/ckpt", start)
    names = {r["Customer_Name"] for r in table_scan(spark, f"{root}/dim", CUSTOMER.schema).collect()}
    assert names == {"Ann Lee", "Bo Ek", "Cy Orr"}


def test_a_delivery_rewrites_only_the_buckets_that_it_changes(spark):
    from starling.schema import CUSTOMER
    from starling.sources.tables import loads_in_use, table_scan

    root = scratch()
    stream, dim = os.path.join(root, "stream"), f"{root}/dim"
    start = spark.createDataFrame([], CUSTOMER.schema)
    people = [f"Person {i}" for i in range(40)]
    write_delivery(spark, stream, 1, T0, [line(f"1-{i}", "01-02-2015", "$1.00", name) for i, name in enumerate(people)])
    deliveries.run_dimension_merge(spark, stream, dim, f"{root}/ckpt", start, buckets=8)
    before = loads_in_use(spark, dim)
    # All members come again, but only one of them has changed.
    again = [line(f"2-{i}", "01-03-2015", "$1.00", name, "Hobart" if i == 3 else "Perth") for i, name in enumerate(people)]
    write_delivery(spark, stream, 2, T0 + datetime.timedelta(days=1), again)
    deliveries.run_dimension_merge(spark, stream, dim, f"{root}/ckpt", start, buckets=8)
    (new,) = loads_in_use(spark, dim) - before
    assert len([d for d in os.listdir(new) if d.startswith("bucket=")]) == 1
    assert before <= loads_in_use(spark, dim)
    assert table_scan(spark, dim, CUSTOMER.schema).count() == 41


def test_waiting_deliveries_are_merged_in_turn_in_one_micro_batch(spark):
    from starling.schema import CUSTOMER
    from starling.sources.tables import table_scan

    root = scratch()
    start = spark.createDataFrame([], CUSTOMER.schema)
    for delivery, city in enumerate(("Perth", "Hobart", "Hobart", "Perth"), 1):
        lines = [line(f"{delivery}-1", f"0{delivery}-02-2015", "$1.00", city=city)]
        write_delivery(spark, f"{root}/stream", delivery, T0 + datetime.timedelta(days=delivery), lines)
    deliveries.run_dimension_merge(spark, f"{root}/stream", f"{root}/dim", f"{root}/ckpt", start)
    assert len([f for f in os.listdir(f"{root}/ckpt/commits") if f.isdigit()]) == 1

    def versions(dim):
        return sorted((r["Valid_From"].day, r["City"], r["Valid_Until"] and r["Valid_Until"].day) for r in dim.collect())

    after = [versions(deliveries.dimension_after(spark, f"{root}/dim", delivery)) for delivery in (1, 2, 3, 4)]
    second = [(1, "Perth", 2), (2, "Hobart", None)]
    last = [(1, "Perth", 2), (2, "Hobart", 4), (4, "Perth", None)]
    assert after == [[(1, "Perth", None)], second, second, last]
    assert versions(table_scan(spark, f"{root}/dim", CUSTOMER.schema)) == last


def test_state_store_setting_is_put_back(spark):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    with deliveries.state_on_disk(spark):
        assert "RocksDB" in spark.conf.get(name)
    assert spark.conf.get(name) == before


def test_no_more_state_stores_than_cores(spark):
    root, name = scratch(), "spark.sql.shuffle.partitions"
    write_delivery(spark, os.path.join(root, "stream"), 1, T0, [line("1-1", "01-02-2015", "$10.00")])
    before, cores = spark.conf.get(name), spark.sparkContext.defaultParallelism
    spark.conf.set(name, str(3 * cores))
    try:
        deliveries.run_clean_sales(spark, f"{root}/stream", f"{root}/out", f"{root}/ckpt")
        assert spark.conf.get(name) == str(3 * cores)
    finally:
        spark.conf.set(name, before)
    stores = [d for d in os.listdir(f"{root}/ckpt/state/0") if d.isdigit()]
    assert len(stores) == cores


def test_daily_revenue_has_one_state_store_per_core(spark):
    root = scratch()
    write_delivery(spark, f"{root}/stream", 1, T0, [line("1-1", "01-02-2015", "$10.00")])
    before, cores = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", str(2 * cores))
    try:
        deliveries.run_daily_revenue(spark, f"{root}/stream", f"{root}/daily", f"{root}/ckpt")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for operator in ("0", "1"):
        assert len([d for d in os.listdir(f"{root}/ckpt/state/{operator}") if d.isdigit()]) == cores


def test_streams_update_once_per_delivery(spark):
    root = scratch()
    stream = os.path.join(root, "stream")
    for delivery in (1, 2, 3):
        write_delivery(spark, stream, delivery, T0, [line(f"{delivery}-1", "01-02-2015", "$1.00")])
    deliveries.run_clean_sales(spark, stream, f"{root}/out", f"{root}/ckpt")
    assert len([f for f in os.listdir(f"{root}/ckpt/commits") if f.isdigit()]) == 3


def write_extract(folder: str, name: str, lines: list[dict]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(",".join(SOURCE_HEADERS) + "\n")
        for ln in lines:
            f.write(",".join(ln[c] for c in SOURCE_COLUMNS) + "\n")
