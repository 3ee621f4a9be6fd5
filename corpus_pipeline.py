"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before it kept, as ``(spark, docs, base_dir)``,
and its result is written before the next one reads it. All but the last return the columns
of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import packing, quality, repeats, simhash, toxicity
from starling.llm.staging import by_shuffle, documents, free_name, short_batches, stage


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the base limits or the learned quality rules reject."""
    short_batches(spark)
    rules = quality.fit_rules(docs, _labels(spark, base_dir))
    judged = quality.judge(docs, rules)
    return judged.where(F.col(judged.columns[-1])).select(*docs.columns)


def keep_civil_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    short_batches(spark)
    weights = toxicity.fit_toxicity(docs, _labels(spark, base_dir))
    return docs.where(toxicity.toxicity_score(F.col("text"), weights) < 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group, that with the smallest id; ids may repeat or be missing."""
    short_batches(spark)
    row = free_name(docs, "row")
    # Written once, so that a row keeps its number however often it is read.
    rows = stage(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), shingle_words=4, max_bits=4)
    groups = groups.select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col(row).alias("row"))
    first = rows.select(row, "doc_id").join(by_shuffle(groups), row).groupBy("component_id").agg(F.min(order).alias("first"))
    kept = stage(first.select(F.col("first.row").alias(row)), "near-duplicates")
    return rows.join(by_shuffle(kept), row, "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove passages that occur more than once; a character that is only partly repeated stays."""
    short_batches(spark)
    cut = repeats.remove_repeats(docs)
    kept = F.col(cut.columns[-3])
    text = free_name(cut, "remaining")
    out = cut.withColumn(text, repeats.remaining_text(F.col("text"), *[F.col(c) for c in cut.columns[-2:]]))
    changed = {"text": F.when(F.octet_length(kept) < F.octet_length("text"), F.col(text)).otherwise(F.col("text"))}
    out = out.withColumns(changed)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place all that is left in training sequences."""
    short_batches(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("toxicity", keep_civil_texts),
    ("SimHash near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def _labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of an input folder."""
    docs = documents(spark, base_dir)
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, base_dir), name.replace(" ", "-").lower())
    return docs
