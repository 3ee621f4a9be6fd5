"""Reading and writing the warehouse tables as Parquet.

Tables are addressed by location. A managed table keeps each complete write
in its own generation folder; small numbered pointer files name them, and the
highest number is current. Replacing a table deletes nothing that readers use: a
new generation is written next to the old one, and one more pointer appears in a
single rename after the write has committed. Plain Parquet folders (tables written by other
tools) are read as they are.

A table can also grow by loads. Each load has its own folder, and the pointer then lists the
loads that make up the table, with the partitions that still count where a later load has
replaced others. So appending to a table or replacing some of its partitions switches in the
same way, and until then readers see the table as it was.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.schema import HIVE_DEFAULT_PARTITION

POINTER = "_current"
GENERATION_PREFIX = "_gen-"
LOAD_COLUMN = "load"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A given input table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        line = reader.readLine()
        return line.strip() if line else None
    finally:
        stream.close()


def _write_new_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a one-line file under a temporary name, then rename it to ``path``; False if that exists."""
    fs, p = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.exists(p) and fs.rename(tmp, p):
        return True
    fs.delete(tmp, False)
    return False


def _latest(spark: SparkSession, path: str) -> int:
    """Highest number of the files ``<path>-<number>``, or 0."""
    fs, _ = _fs(spark, path)
    found = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}-*")) or []
    names = [str(s.getPath().getName()) for s in found]
    return max((int(n.rsplit("-", 1)[1]) for n in names if n.rsplit("-", 1)[1].isdigit()), default=0)


def put_text(spark: SparkSession, path: str, text: str) -> None:
    """Record a new line of text under ``path``; what was recorded before stays until the new line is there."""
    while not _write_new_text(spark, f"{path}-{_latest(spark, path) + 1:010d}", text):
        pass


def get_text(spark: SparkSession, path: str) -> str | None:
    """The line of text last recorded under ``path``, or None."""
    number = _latest(spark, path)
    return _read_text(spark, f"{path}-{number:010d}") if number else None


def current_generation(spark: SparkSession, location: str) -> str | None:
    """Folder of the current generation of a managed table; None if it has none or consists of loads."""
    name = get_text(spark, f"{location.rstrip('/')}/{POINTER}")
    return f"{location.rstrip('/')}/{name}" if name and not name.startswith("{") else None


def table_scan(spark: SparkSession, location: str, schema: T.StructType, label: str | None = None) -> DataFrame:
    """Load a table with a fixed schema; an absent or empty table gives zero rows, not an error.

    Columns come back in schema order whatever the stored order. Partition
    columns named in the schema keep their declared type. With ``label``, only the rows
    that the load of that name brought.
    """
    _, loads = _stored_loads(spark, location)
    root, names = location.rstrip("/"), [f.name for f in schema.fields]
    # Loads are partitions of the table's folder; what else it holds has no such partition and is read apart.
    inside: dict[tuple[str, bool], list[str]] = {}
    for load in loads:
        if label is None or load["label"] == label:
            folder = f"{root}/{load['folder']}".rstrip("/")
            is_load = load["folder"].startswith(f"{LOAD_COLUMN}=")
            paths = [folder] if load["partitions"] is None else [f"{folder}/{p}" for p in load["partitions"]]
            inside.setdefault((root if is_load else folder, is_load), []).extend(paths)
    frames = []
    for (base, is_load), paths in inside.items():
        if paths:
            fields = [*schema.fields, *[T.StructField(LOAD_COLUMN, T.StringType())] * is_load]
            reader = spark.read.schema(T.StructType(fields))
            reader = reader if paths == [base] else reader.option("basePath", base)
            frames.append(reader.parquet(*paths).select(*names))
    return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], schema)


def _children(spark: SparkSession, folder: str) -> list[str]:
    """Partitions or data files in a folder, without loads and hidden files."""
    fs, p = _fs(spark, folder)
    names = [str(s.getPath().getName()) for s in fs.listStatus(p)]
    return sorted(n for n in names if not n.startswith(("_", ".", f"{LOAD_COLUMN}=")))


def _stored_loads(spark: SparkSession, location: str) -> tuple[int, list[dict]]:
    """Number of the current pointer of a table, and the loads that make it up.

    A load has a ``folder``, a ``label`` and its ``partitions`` that count, or None for all. A
    generation or a plain folder counts as one load.
    """
    root = location.rstrip("/")
    number = _latest(spark, f"{root}/{POINTER}")
    text = _read_text(spark, f"{root}/{POINTER}-{number:010d}") if number else ""
    if text and text.startswith("{"):
        return number, json.loads(text)["loads"]
    exists = path_exists(spark, f"{root}/{text}" if text else root)
    return number, [{"folder": text or "", "label": "", "partitions": None}] if exists else []


def load_labels(spark: SparkSession, location: str) -> list[str]:
    """Labels of the loads that a table has received, oldest first."""
    return [load["label"] for load in _stored_loads(spark, location)[1] if load["label"]]


def loads_in_use(spark: SparkSession, location: str) -> set[str]:
    """Folders of the loads that still hold rows of a table."""
    loads = _stored_loads(spark, location)[1]
    return {f"{location.rstrip('/')}/{load['folder']}" for load in loads if load["partitions"] != []}


def add_load(
    df: DataFrame,
    location: str,
    by: str | None = None,
    label: str = "",
    replace: bool = False,
    remember: bool = True,
    emptied: Iterable[object] = (),
) -> str:
    """Add the rows of ``df`` to a table; with ``replace``, in place of the partitions that they fall into.

    The rows are written to a folder of their own and count from the moment the pointer names
    it. A load that fails before then, or a lost executor, changes nothing for readers. A load
    whose ``label`` the table has already is not written again, so a failed job can be repeated.
    Returns the new folder, or an empty text if nothing was written. Without ``remember``, the table
    forgets the labels of loads of which nothing is left, which suits tables with very many loads.
    With ``replace``, the partitions of the values ``emptied`` go too, even if no new row falls into them.
    """
    spark, root = df.sparkSession, location.rstrip("/")
    if label and label in load_labels(spark, root):
        return ""
    folder = f"{LOAD_COLUMN}={uuid.uuid4().hex[:16]}"
    writer = df.hint("rebalance", by).write.partitionBy(by) if by else df.write
    writer.parquet(f"{root}/{folder}")
    written = _children(spark, f"{root}/{folder}") if replace else None
    gone = {f"{by}={HIVE_DEFAULT_PARTITION if value is None else value}" for value in emptied}.union(written or ())
    while True:
        number, loads = _stored_loads(spark, root)
        if label and label in [load["label"] for load in loads]:
            return ""
        for load in loads:
            if load["partitions"] is None and (replace or not load["folder"]):
                load["partitions"] = _children(spark, f"{root}/{load['folder']}")
            if replace:
                load["partitions"] = sorted(set(load["partitions"]) - gone)
        loads = [load for load in loads if remember or load["partitions"] != []]
        loads.append({"folder": folder, "label": label, "partitions": written})
        if _write_new_text(spark, f"{root}/{POINTER}-{number + 1:010d}", json.dumps({"loads": loads})):
            return f"{root}/{folder}"


def write_generation(
    df: DataFrame,
    location: str,
    partition_by: tuple[str, ...] = (),
    rows_per_file: int | None = None,
    note: str = "",
    switch: bool = True,
) -> str:
    """Write ``df`` as a new generation of a managed table and (unless ``switch`` is False) make it current.

    The previous generation stays readable until the switch, and a failed
    write leaves the pointer where it was. ``note`` is stored beside the
    pointer (for example the last delivery applied). Returns the new folder;
    :func:`switch_to` makes an unswitched generation current later.
    """
    spark = df.sparkSession
    gen = f"{GENERATION_PREFIX}{uuid.uuid4().hex[:16]}"
    folder = f"{location.rstrip('/')}/{gen}"
    writer = df.write.mode("errorifexists")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    if note:
        put_text(spark, f"{folder}/_note", note)
    if switch:
        switch_to(spark, location, folder)
    return folder


def switch_to(spark: SparkSession, location: str, folder: str) -> None:
    """Make a generation folder of ``location`` its current content."""
    put_text(spark, f"{location.rstrip('/')}/{POINTER}", folder.rstrip("/").rsplit("/", 1)[-1])


def overwrite_table(df: DataFrame, location: str) -> str:
    """Replace an unpartitioned table, even with rows computed from the table itself.

    The rows are written next to the current generation, which stays readable
    (and is what ``df`` reads) until the new one has committed.
    """
    return write_generation(df, location)


def generation_note(spark: SparkSession, location: str) -> str | None:
    gen = current_generation(spark, location)
    return get_text(spark, f"{gen}/_note") if gen else None


def drop_generation(spark: SparkSession, folder: str) -> None:
    """Delete a superseded generation or load; only for one that the caller has written itself in the same run."""
    fs, p = _fs(spark, folder)
    fs.delete(p, True)


def partitioned_write(df: DataFrame, path: str, by: str, mode: str = "errorifexists") -> None:
    """Write a table partitioned by one column; NULL values go to the default partition.

    The rebalance hint clusters rows of a partition value into few tasks (few
    files per folder) while adaptive execution splits a value too large for one task.
    """
    df.hint("rebalance", by).write.mode(mode).partitionBy(by).parquet(path)


def overwrite_partitions(df: DataFrame, location: str, by: str, label: str = "", emptied: Iterable[object] = ()) -> str:
    """Replace only the partitions present in ``df`` or named by ``emptied``; all others stay, and so does everything if the write fails.

    The values ``emptied`` are dates, whole numbers, plain words or None. The table must be read
    with :func:`table_scan` from then on. See :func:`add_load`.
    """
    return add_load(df, location, by, label, replace=True, emptied=emptied)


def evolve_schema(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Rows of both frames under the widened schema; columns missing on one side are NULL."""
    return existing.unionByName(incoming, allowMissingColumns=True)


def append_widening(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table even if they carry extra columns; read with :func:`read_widened`."""
    df.write.mode("append").parquet(path)


def read_widened(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table whose files have different columns, merging their schemas."""
    return spark.read.option("mergeSchema", "true").parquet(path)


class SchemaMismatch(ValueError):
    """Rows do not conform to the target schema of a table."""


def enforce_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Return ``df`` in target column order if its columns and types match ``schema`` exactly.

    Raises :class:`SchemaMismatch` naming the column on an extra, missing or
    differently typed column; nothing is ever dropped or cast silently.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in schema.fields}
    for name in df.columns:
        if name not in want:
            raise SchemaMismatch(f"column {name!r} is not in the target schema")
    for f in schema.fields:
        if f.name not in have:
            raise SchemaMismatch(f"column {f.name!r} is missing")
        if have[f.name] != f.dataType:
            raise SchemaMismatch(
                f"column {f.name!r} has type {have[f.name].simpleString()}, expected {f.dataType.simpleString()}"
            )
    return df.select(*[f.name for f in schema.fields])


def compact_table(
    spark: SparkSession,
    source: str,
    destination: str,
    schema: T.StructType,
    partition_by: str | None = None,
    rows_per_file: int = 1_000_000,
) -> str:
    """Rewrite a table into few large files as a new generation at ``destination``.

    A partition value gets as many writers, and so files, as ``rows_per_file`` rows fit into its
    rows, rounded up, so a very large one is written by several tasks. Rows are dealt at random,
    which may make a file up to a fifth larger. An unpartitioned table is spread evenly
    over writers in the same way. The source is only read, so it stays
    readable and unchanged while the copy is written, and the copy becomes
    current only after its row count matches the source's. Returns the new
    generation folder.
    """
    df = table_scan(spark, source, schema)
    before = df.count()
    if partition_by:
        large = df.groupBy(F.col(partition_by).alias("_value")).agg(F.ceil(F.count("*") / rows_per_file).alias("_writers"))
        dealt = df.withColumn("_row", F.monotonically_increasing_id()).join(
            large.where("_writers > 1"), F.col(partition_by).eqNullSafe(F.col("_value")), "left"
        )
        writer = F.pmod(F.xxhash64("_row"), F.coalesce("_writers", F.lit(1)))
        spread = dealt.repartition(partition_by, writer).select(*df.columns)
        folder = write_generation(spread, destination, (partition_by,), rows_per_file + rows_per_file // 5, switch=False)
    else:
        files = max(1, -(-before // rows_per_file))
        folder = write_generation(df.repartition(files), destination, (), rows_per_file, switch=False)
    after = spark.read.schema(schema).parquet(folder).count()
    if after != before:
        raise RuntimeError(f"compaction of {source} wrote {after} rows instead of {before}; not switched")
    switch_to(spark, destination, folder)
    return folder
