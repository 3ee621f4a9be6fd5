"""Streaming jobs over deliveries of sales lines, one file per delivery.

A file stream meets deliveries in arrival order, each whole within one
micro-batch. Progress lives in each query's checkpoint; sinks are either
Spark's exactly-once file sink or per-batch folders replaced on retry, so a
restart neither loses nor double counts a delivery.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions.keys import row_digest
from starling.operators import cleanse, history
from starling.schema import CLEAN_SCHEMA, CUSTOMER, DimensionSpec
from starling.sources.tables import (
    add_load,
    drop_generation,
    generation_note,
    load_labels,
    loads_in_use,
    table_scan,
    write_generation,
)

log = logging.getLogger(__name__)

_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}
BUCKET = "bucket"
#: Label of the rows that a dimension starts with.
START_LABEL = "start"
#: What orders merged deliveries: the micro-batch that brought them, then their arrival.
_MERGE_ORDER = [
    T.StructField("batch", T.LongType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("delivery_id", T.LongType()),
]
#: Lines and revenue per order date, and what each delivery added to them.
_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("Order_Date", T.DateType()),
        T.StructField("lines", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)
_ADDED_SCHEMA = T.StructType([*_DAILY_SCHEMA.fields, *_MERGE_ORDER])

DELIVERY_FIELDS = [
    T.StructField("delivery_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
]


def delivery_schema() -> T.StructType:
    """Schema of delivery files: lineage, the 24 source columns and the arrival time."""
    from starling.schema import SOURCE_SCHEMA

    return T.StructType(DELIVERY_FIELDS + SOURCE_SCHEMA.fields + [T.StructField("delivered_at", T.TimestampType())])


def delivery_stream(spark: SparkSession, stream_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Deliveries as a stream, one delivery file per micro-batch by default."""
    reader = spark.readStream.schema(delivery_schema()).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_dir)


def line_digest() -> Column:
    """Digest of the 24 typed values of a line: equal for lines that are equal in all of them, and only for those."""
    return row_digest(CLEAN_SCHEMA)


def clean_stream(deliveries: DataFrame) -> DataFrame:
    """Typed lines, with any line equal in all 24 typed values to one seen before dropped, then validated and filled.

    The seen-line state holds a digest per line and has no time limit, so
    a late repeat is still recognised; it lives in the query checkpoint.
    """
    typed = cleanse.apply_types(deliveries, keep=())
    first_seen = typed.withColumn("_digest", line_digest()).dropDuplicates(["_digest"]).drop("_digest")
    return cleanse.fill_unknown(cleanse.quality_filter(first_seen))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB files, not in executor memory, with one store per core.

    Every micro-batch opens and commits all stores, so with many more of them than cores, that
    takes far longer than the delivery itself. A query that has run before keeps its number of stores.
    """
    partitions = "spark.sql.shuffle.partitions"
    stores = min(int(spark.conf.get(partitions)), spark.sparkContext.defaultParallelism)
    chosen = {**STATE_ON_DISK, partitions: str(stores)}
    before = {name: spark.conf.get(name, None) for name in chosen}
    for name, value in chosen.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_clean_sales(
    spark: SparkSession, stream_dir: str, output_dir: str, checkpoint_dir: str, files_per_trigger: int = 1
) -> None:
    """Append the clean rows of every new delivery to ``output_dir`` (exactly-once file sink), then stop."""
    writer = (
        clean_stream(delivery_stream(spark, stream_dir, files_per_trigger))
        .writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    with state_on_disk(spark):
        query = writer.start()
    query.awaitTermination()


def read_clean_sales(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rows committed by :func:`run_clean_sales` (the sink's log decides which files count)."""
    from starling.sources.tables import path_exists

    if not path_exists(spark, output_dir):
        return spark.createDataFrame([], CLEAN_SCHEMA)
    return spark.read.schema(CLEAN_SCHEMA).parquet(output_dir)


def first_arrivals(deliveries: DataFrame) -> DataFrame:
    """Valid lines that differ in their typed values, each with the first delivery that brought it; and every delivery once.

    A micro-batch gives all lines that it met, ``is_new`` telling those that no earlier one had. All
    rows of a micro-batch share their reading time, so a line is new if it was only read at one. The row of
    a delivery has no ``Order_Date``. The state holds a digest per line and has no time limit.
    """
    typed = cleanse.quality_filter(cleanse.apply_types(deliveries, keep=("delivered_at", "delivery_id")))
    arrival = F.struct("delivered_at", "delivery_id", "Order_Date", "Total").alias("first")
    met = typed.select(line_digest().alias("_digest"), arrival, F.current_timestamp().alias("read_at"))
    lines = met.groupBy("_digest").agg(F.min("first").alias("first"), (F.min("read_at") == F.max("read_at")).alias("is_new"))
    arrived = deliveries.select("delivered_at", "delivery_id").dropDuplicates()
    nothing = (F.lit(None).cast("date").alias("Order_Date"), F.lit(None).cast("double").alias("Total"), F.lit(True).alias("is_new"))
    return lines.select("first.*", "is_new").unionByName(arrived.select("*", *nothing))


def run_daily_revenue(
    spark: SparkSession, stream_dir: str, table_dir: str, checkpoint_dir: str, files_per_trigger: int = 1000
) -> None:
    """Keep a table of lines and revenue per order date current; late lines update their day again.

    Up to ``files_per_trigger`` deliveries that wait are read in one micro-batch. What each of them
    adds to its days is recorded, so :func:`daily_revenue_after` gives the table after any of them. The
    sums of a micro-batch then go into a new generation of the table. Of the generations that this run writes, the
    last two are kept.
    """
    written: list[str] = []

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session, label = batch.sparkSession, str(batch_id)
        if label in load_labels(session, _changes_dir(table_dir)):
            # A repeated micro-batch is recorded already, but its state of seen lines has to be computed again.
            batch.write.format("noop").mode("overwrite").save()
        else:
            added = batch.where("is_new").groupBy("delivered_at", "delivery_id", "Order_Date").agg(
                F.count("Order_Date").alias("lines"), F.sum("Total").alias("revenue")
            )
            added = added.withColumn("batch", F.lit(batch_id).cast("bigint"))
            add_load(added.select(*_ADDED_SCHEMA.names), _changes_dir(table_dir), label=label)
        done = generation_note(session, table_dir)
        if done is not None and int(done) >= batch_id:
            return
        added = table_scan(session, _changes_dir(table_dir), _ADDED_SCHEMA, label)
        current = table_scan(session, table_dir, _DAILY_SCHEMA)
        written.append(write_generation(_daily(current.unionByName(added.select(*current.columns))), table_dir, note=label))
        if len(written) > 2:
            drop_generation(session, written.pop(0))

    writer = (
        first_arrivals(delivery_stream(spark, stream_dir, files_per_trigger))
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("update")
        .trigger(availableNow=True)
    )
    with state_on_disk(spark):
        query = writer.start()
    query.awaitTermination()


def _daily(added: DataFrame) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("lines", "revenue")]
    return added.where(F.col("Order_Date").isNotNull()).groupBy("Order_Date").agg(*sums)


def daily_revenue_after(spark: SparkSession, table_dir: str, delivery_id: int) -> DataFrame:
    """The table kept by :func:`run_daily_revenue` as it stood once a delivery had been read."""
    return _daily(_until_delivery(table_scan(spark, _changes_dir(table_dir), _ADDED_SCHEMA), delivery_id))


def delivery_quality(batch: DataFrame) -> DataFrame:
    """Per delivery of a batch: lines, lines failing validation after typing, and the reject rate."""
    typed = cleanse.apply_types(batch, keep=("delivery_id", "delivered_at"))
    counts = typed.groupBy("delivery_id", "delivered_at").agg(
        F.count("*").alias("lines"), F.count_if(~cleanse.passes_quality()).alias("rejected")
    )
    return counts.withColumn(
        "reject_rate", F.when(F.col("lines") > 0, F.col("rejected") / F.col("lines"))
    ).select("delivery_id", "delivered_at", "lines", "rejected", "reject_rate")


def run_quality_monitor(
    spark: SparkSession, stream_dir: str, output_dir: str, checkpoint_dir: str, files_per_trigger: int = 100
) -> None:
    """Append one quality row per delivery as it is read; warn on deliveries with rejected lines.

    Deliveries are judged apart from each other, so up to ``files_per_trigger`` that wait are read in one micro-batch.
    """

    def report(batch: DataFrame, batch_id: int) -> None:
        rows = delivery_quality(batch)
        rows.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/batch={batch_id}")
        written = batch.sparkSession.read.parquet(f"{output_dir.rstrip('/')}/batch={batch_id}")
        deliveries, rejected = written.where("rejected > 0").agg(F.count("*"), F.sum("rejected")).first()
        if deliveries:
            log.warning("batch %d: %d lines of %d deliveries rejected", batch_id, rejected, deliveries)

    query = (
        delivery_stream(spark, stream_dir, files_per_trigger)
        .writeStream.foreachBatch(report)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_quality_monitor(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("delivery_id", T.LongType()),
            T.StructField("delivered_at", T.TimestampType()),
            T.StructField("lines", T.LongType()),
            T.StructField("rejected", T.LongType()),
            T.StructField("reject_rate", T.DoubleType()),
            T.StructField("batch", T.LongType()),
        ]
    )
    from starling.sources.tables import path_exists

    if not path_exists(spark, output_dir):
        return spark.createDataFrame([], schema).drop("batch")
    return spark.read.schema(schema).option("basePath", output_dir).parquet(output_dir).drop("batch")


def _last_merged(spark: SparkSession, dim_dir: str) -> int:
    """The last micro-batch that has changed a dimension, from the label of its newest load."""
    label = load_labels(spark, dim_dir)[-1]
    return int(label) if label.isdigit() else -1


def _bucket(spec: DimensionSpec, buckets: int) -> Column:
    return F.pmod(F.xxhash64(spec.key), F.lit(buckets)).cast("int").alias(BUCKET)


def _in_buckets(stored: DataFrame, chosen: list[int], buckets: int) -> DataFrame:
    """Rows of some buckets; without a filter if these are all, so that Spark can use compiled code again."""
    return stored if len(chosen) == buckets else stored.where(F.col(BUCKET).isin(sorted(chosen)))


def _changes_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}_changes"


def _until_delivery(changes: DataFrame, delivery_id: int) -> DataFrame:
    """The recorded changes of a delivery and of all that were taken before it."""
    order = F.struct(*[f.name for f in _MERGE_ORDER])
    at = changes.where(F.col("delivery_id") == delivery_id).agg(F.max(order).alias("_at"))
    return changes.join(F.broadcast(at), order <= F.col("_at"))


def _changes_schema(spec: DimensionSpec) -> T.StructType:
    """Versions of a dimension with the number of copies that a delivery added (or, below zero, took away)."""
    return T.StructType([*spec.schema.fields, T.StructField("copies", T.LongType()), *_MERGE_ORDER])


def _changes(folded: DataFrame, events: DataFrame, spec: DimensionSpec) -> DataFrame:
    """What each delivery did to the dimension, from the outcome of folding them (see :func:`history.fold_batches`)."""
    did = folded.select(spec.key, F.explode("actions").alias("_did")).where("_did.action IN ('new', 'changed')")
    opened = events.join(did.select(spec.key, F.col("_did.o").alias("_order")), [spec.key, "_order"]).select(
        spec.key, spec.name, *spec.tracked, F.col(spec.date).alias("Valid_From"), F.lit(None).cast("date").alias("Valid_Until"),
        F.lit(1).cast("bigint").alias("copies"), "_order.*",
    )
    # A change closes one version, so both lists of a member run side by side.
    changes = F.filter("actions", lambda a: a["action"] == "changed").alias("by")
    closed = folded.select(spec.key, F.explode(F.arrays_zip("closed", changes)).alias("z")).select(spec.key, "z.closed", "z.by.o")
    version = [F.col("closed.n").alias(spec.name), *[F.col(f"closed.a{i}").alias(c) for i, c in enumerate(spec.tracked)]]
    ends = F.array(
        F.struct(F.lit(None).cast("date").alias("Valid_Until"), (-F.col("closed.m")).alias("copies")),
        F.struct(F.col("closed.u").alias("Valid_Until"), F.col("closed.m").alias("copies")),
    )
    closed = closed.select(spec.key, *version, F.col("closed.f").alias("Valid_From"), F.explode(ends).alias("end"), "o")
    return opened.unionByName(closed.select(spec.key, spec.name, *spec.tracked, "Valid_From", "end.*", "o.*"))


def merge_deliveries(lines: DataFrame, dim_dir: str, spec: DimensionSpec, buckets: int, batch_id: int) -> str:
    """Merge the deliveries of a micro-batch, each in its turn, into a dimension stored in key buckets.

    Members don't affect each other's history, so all of them go through their deliveries side by
    side. Only the buckets of the deliveries' members are read, and only those with a new or changed
    member are written again. What each delivery changed is recorded, so the dimension can be read as
    it stood after any of them. Returns the folder written, or an empty text if nothing changed.
    """
    spark = lines.sparkSession
    arrival = F.struct(F.lit(batch_id).cast("bigint").alias("batch"), "delivered_at", "delivery_id")
    typed = cleanse.apply_types(lines, keep=("delivered_at", "delivery_id"))
    clean = cleanse.fill_unknown(cleanse.quality_filter(typed)).withColumn("_order", arrival)
    events = history.batch_events(clean, spec, "_order").select("*", F.lit(False).alias("more"), _bucket(spec, buckets)).persist()
    held = [r[0] for r in events.select(BUCKET).distinct().collect()]
    stored = table_scan(spark, dim_dir, T.StructType([*spec.schema.fields, T.StructField(BUCKET, T.IntegerType())]))
    known = _in_buckets(stored, held, buckets).join(events.select(spec.key).distinct(), spec.key, "left_semi")
    folded = history.fold_batches(history.open_state(known, spec), events.drop(BUCKET), spec, "_order")
    folded = folded.where(F.exists("actions", lambda a: a["action"].isin("new", "changed")))
    folded = folded.select("*", _bucket(spec, buckets)).persist()
    touched = [r[0] for r in folded.select(BUCKET).distinct().collect()]

    delivered = lines.select(arrival.alias("_order")).distinct().select("_order.*")
    changes = _changes(folded, events, spec).unionByName(delivered, allowMissingColumns=True)
    add_load(changes.select(*_changes_schema(spec).names), _changes_dir(dim_dir), label=str(batch_id))
    written = ""
    if touched:
        kept = _in_buckets(stored, touched, buckets).join(folded.select(spec.key, F.lit(True).alias("_again")), spec.key, "left")
        kept = kept.where(F.col("_again").isNull() | F.col("Valid_Until").isNotNull()).select(*spec.columns)
        merged = kept.unionByName(history.folded_versions(folded, spec, "open"))
        merged = merged.unionByName(history.folded_versions(folded, spec, "closed")).select("*", _bucket(spec, buckets))
        written = add_load(merged, dim_dir, BUCKET, str(batch_id), replace=True, remember=False)
    folded.unpersist()
    events.unpersist()
    return written


def dimension_after(spark: SparkSession, dim_dir: str, delivery_id: int, spec: DimensionSpec = CUSTOMER) -> DataFrame:
    """The dimension kept by :func:`run_dimension_merge` as it stood once a delivery had been merged."""
    changes = table_scan(spark, _changes_dir(dim_dir), _changes_schema(spec))
    until = _until_delivery(changes, delivery_id).where(F.col("copies").isNotNull())
    copies = until.groupBy(*spec.columns).agg(F.sum("copies").alias("copies")).where("copies > 0")
    return copies.select(*spec.columns, F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")).alias("_copy")).drop("_copy")


def run_dimension_merge(
    spark: SparkSession,
    stream_dir: str,
    dim_dir: str,
    checkpoint_dir: str,
    start: DataFrame,
    spec: DimensionSpec = CUSTOMER,
    buckets: int = 16,
    files_per_trigger: int = 1000,
) -> None:
    """Merge each delivery, in arrival order, into the dimension at ``dim_dir``, and record it as it is after each one.

    Up to ``files_per_trigger`` deliveries that wait are merged in one micro-batch, one after
    another for every member; :func:`dimension_after` gives the dimension after each of them. It is
    stored in ``buckets`` of keys, the same number in every run, and a micro-batch
    rewrites those that it changes. The label of each load records the micro-batch, so a retried
    one is not merged again; ``start`` seeds the dimension on the first run. Loads that this run has
    written are deleted once later ones have replaced all their buckets and one more has followed.
    """
    if not load_labels(spark, dim_dir):
        seeded = start.select(*spec.columns, F.lit(1).cast("bigint").alias("copies"), F.lit(-1).cast("bigint").alias("batch"))
        seeded = spark.createDataFrame([], _changes_schema(spec)).unionByName(seeded, allowMissingColumns=True)
        add_load(seeded, _changes_dir(dim_dir), label=START_LABEL)
        add_load(start.select(*spec.columns, _bucket(spec, buckets)), dim_dir, BUCKET, START_LABEL, replace=True)
    in_use: list[str] = []
    replaced: list[str] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch_id <= _last_merged(session, dim_dir):
            return
        written = merge_deliveries(batch, dim_dir, spec, buckets, batch_id)
        if written:
            while replaced:
                drop_generation(session, replaced.pop())
            used = loads_in_use(session, dim_dir)
            replaced.extend(f for f in in_use if f not in used)
            in_use[:] = [f for f in [*in_use, written] if f in used]

    query = (
        delivery_stream(spark, stream_dir, files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
