"""The text operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, reads whole tables and returns one
row per document or page.  Where an operator returns texts or lists that only
serve comparison here, the query reduces them to digests.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (contamination, language, page_text, pieces, repetition, simhash, suffix_dedup, token_files, token_pairs, toxic, url_rules,
               window_dedup)
from .components import shared_folder

#: Host, path and verdict of each rule for URLs.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: A document counts as toxic from this score on.
TOXIC_FROM = 0.7


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _documents(spark, data_dir).select("doc_id", "text")


def _held_out() -> Column:
    """A third of all documents, which no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def tokenizer_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default that in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct segmentations of every document, checked by decoding."""
    return pieces.sample_pieces(_texts(spark, data_dir), tokenizer_model())


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition in every document, and whether to keep it."""
    return repetition.repetition_rules(_texts(spark, data_dir), keep_text=False)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = _documents(spark, data_dir).select("doc_id", "text", "lang")
    model = language.fit(docs.where(~_held_out()))
    found = language.identify(docs.select("doc_id", "text"), model, keep_text=False)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without byte strings that occur more than once."""
    cut = suffix_dedup.remove_repeats(_texts(spark, data_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that appeared earlier."""
    cut = window_dedup.remove_seen(_texts(spark, data_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from labels of those not held out."""
    docs, labels = _texts(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = toxic.score_toxicity(docs, toxic.fit(docs, labels.where(~_held_out())), keep_text=False)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return page_text.extract_text(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "html"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = contamination.find_contamination(_texts(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), keep_text=False)
    listed = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), listed, "contaminated")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the rules allow or block every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"), rules).drop("url")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every document and the near copies it belongs with."""
    found = simhash.near_copies(_texts(spark, data_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def _byte_tokenizer(folder: str | None = None) -> str:
    """The definition of the byte-level tokenizer in ``folder``, by default that in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level tokenizer and the SentencePiece model cut every document."""
    found = token_pairs.align_tokens(_texts(spark, data_dir), _byte_tokenizer(), tokenizer_model())
    listed = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", listed).drop("groups")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of every document, written to files and read back."""
    path = f"{shared_folder(spark)}/tokens-{uuid4().hex}"
    token_files.write_tokens(_texts(spark, data_dir), path, _byte_tokenizer(), end_id=0)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
