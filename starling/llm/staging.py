"""Tables that jobs write once and read again, and small DataFrame helpers.

A staged table lives under the shared checkpoint folder, so a lost executor costs
the tasks it was running and nothing that has been written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.sources.workspace import new_work_dir


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_shuffle(df: DataFrame) -> DataFrame:
    """``df`` for a join that shuffles both sides: a table that grows with the corpus must not be
    gathered on Spark's driver to be broadcast, however small Spark takes it to be."""
    return df.hint("merge")


def free_shuffle_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of jobs that have ended.

    It does so when the driver's garbage collector finds them unused, which may be long after
    the next large shuffle has been written beside them. Python passes on which DataFrames
    it has released with a short delay, so this is best called after another job.
    """
    spark.sparkContext._jvm.System.gc()


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text`` of a document table, a NULL text as the empty text."""
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def id_fold(column: str = "doc_id", folds: int = 5) -> Column:
    """Fold number of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def short_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in batches of some megabytes, since several are in memory at once."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table of an input folder, to be read in short batches."""
    short_batches(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
