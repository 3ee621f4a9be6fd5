"""Corpus jobs over an input folder: each reads its whole table and returns one row per document or vector."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import (
    bpe,
    concatenation,
    counts,
    cover_tree,
    filter_audit,
    language_model,
    licenses,
    packing,
    quality,
    repeats,
    simhash,
    toxicity,
)
from starling.llm.staging import documents, id_and_text, id_fold
from starling.sources.workspace import new_work_dir

#: Tokens above which a document counts as over the limit.
TOKEN_LIMIT = 512


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, base_dir), _vocabulary("byte_bpe_50k.json"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document loses when passages of 200 bytes that occur elsewhere are removed."""
    cut = repeats.remove_repeats(id_and_text(documents(spark, base_dir)))
    size = F.octet_length("text").cast("long")
    return cut.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed_starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, base_dir), shingle_words=4, max_bits=4)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; one labelled fifth is held out from training."""
    docs = documents(spark, base_dir)
    weights = toxicity.fit_toxicity(docs, _table(spark, base_dir, "labels").where(id_fold() != 0))
    scored = docs.select(
        "doc_id", (id_fold() == 0).alias("held_out"), toxicity.toxicity_score(F.col("text"), weights).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of the corpus."""
    scored = language_model.score_texts(documents(spark, base_dir), id_fold() != 1)
    return scored.withColumn("held_out", id_fold() == 1).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document, and whether base limits and learned rules keep it."""
    docs = documents(spark, base_dir)
    rules = quality.fit_rules(docs, _table(spark, base_dir, "labels"))
    judged = quality.judge(docs.select("doc_id", "text"), rules)
    base = [F.col(f"stats.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *base, quality.base_failed(F.col("stats")).alias("base_failed"), "kept", "rule")


def byte_pair_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    path = _vocabulary("byte_bpe_50k.tiktoken")
    encoded = bpe.encode_documents(documents(spark, base_dir), path)
    decoded = encoded.withColumn("decoded", bpe.decode_column(F.col("ids"), bpe.read_definition(path)))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, from a cache that this run fills."""
    cache = new_work_dir(spark, "token-counts")
    counted = counts.count_tokens(documents(spark, base_dir), _vocabulary("byte_bpe_50k.json"), cache)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every license notice in the documents, with its coverage and place."""
    return licenses.scan_licenses(documents(spark, base_dir))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding at a cosine of 0.95."""
    return cover_tree.near_duplicate_vectors(_table(spark, base_dir, "embeddings"), min_cosine=0.95)


def filter_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove from the documents of each language, in every order."""
    return filter_audit.audit_filters(documents(spark, base_dir), _table(spark, base_dir, "labels"))


def concatenated_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every piece of every document in full training sequences of 4096 tokens."""
    return concatenation.concatenate_documents(documents(spark, base_dir), _vocabulary("word_bpe_49k.json"))
