"""Token counts from a digest cache.

A text's count depends only on its content after the tokenizer's own normalisation and on
the tokenizer, so counts are stored by the digests of both. A run looks its documents up,
encodes each distinct text that is missing once, and appends what it learnt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm import bpe
from starling.llm.staging import id_and_text, stage
from starling.sources.tables import path_exists

CACHE = T.StructType(
    [
        T.StructField("tokenizer", T.StringType()),
        T.StructField("digest", T.BinaryType()),
        T.StructField("n_tokens", T.LongType()),
    ]
)


class Counter:
    """Counts tokens with the library that reads the given tokenizer file's content."""

    def __init__(self, content: bytes, sentence_pieces: bool):
        if sentence_pieces:
            from sentencepiece import SentencePieceProcessor

            pieces = SentencePieceProcessor(model_proto=content)
            self.count, self.normalise = lambda text: len(pieces.encode(text)), None
        else:
            use = bpe.encoder(content.decode())
            rule = use.tokenizer.normalizer
            self.count = lambda text: len(use.encode(text)) // 4
            # Added tokens are found in the text as it stands, so it is only normalised where there are none.
            self.normalise = rule.normalize_str if rule and not use.special else None


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document; a NULL text is empty.

    ``cache_path`` is a Parquet folder of stored counts that this run extends; it need not
    exist yet. No special tokens are added, and texts are neither cut nor padded.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as f:
        content = f.read()
    pieces = tokenizer_path.endswith(".model")
    version = hashlib.sha256(content).hexdigest()
    spread = spark.sparkContext.broadcast(content)

    def normalised(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        use = Counter(spread.value, pieces)
        for column in texts:
            yield pa.array([use.normalise(x.as_py()) for x in column], pa.string())

    def counted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        use = Counter(spread.value, pieces)
        for column in texts:
            yield pa.array([use.count(x.as_py()) for x in column], pa.int64())

    for f in (normalised, counted):
        f.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}

    rows = id_and_text(docs)
    key = F.arrow_udf(normalised, T.StringType())("text") if Counter(content, pieces).normalise else F.col("text")
    rows = rows.withColumn("digest", F.unhex(F.sha2(key, 256)))
    wanted = stage(rows.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "text-digests")
    stored = read_cache(spark, cache_path).where(F.col("tokenizer") == version).select("digest", "n_tokens")

    missing = wanted.select("digest").distinct().join(stored, "digest", "left_anti")
    texts = rows.select("digest", "text").join(missing, "digest", "left_semi").dropDuplicates(["digest"])
    learnt = texts.select(F.lit(version).alias("tokenizer"), "digest", F.arrow_udf(counted, T.LongType())("text").alias("n_tokens"))
    learnt.write.mode("append").parquet(cache_path)

    now = read_cache(spark, cache_path).where(F.col("tokenizer") == version)
    # Runs that learnt the same text at the same time have both appended its one count.
    counts = now.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return wanted.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    """Stored counts, or no rows before the first run."""
    if not path_exists(spark, cache_path):
        return spark.createDataFrame([], CACHE)
    return spark.read.schema(CACHE).parquet(cache_path)
