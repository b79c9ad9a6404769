"""From raw documents to training tokens, in five stages.

``STAGES`` lists them in order.  Each takes ``(spark, docs, data_dir)`` and returns
what it keeps, with the columns of ``docs``; the last returns token ids.  ``run``
stores every stage's result before the next one reads it, so a lost executor
never costs more than a stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.llm import contamination, pieces, repetition, simhash, suffix_dedup
from recaudo.llm.components import shared_folder
from recaudo.llm.queries import tokenizer_model


def drop_repetitive(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that fail the rules on repetition."""
    return repetition.repetition_rules(docs).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long strings that occur more than once; documents stay, if only with what is left."""
    cut = suffix_dedup.remove_repeats(docs, whole_characters=True).withColumn("text", F.col("kept").cast("string"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark.

    Items shorter than a passage, such as "Yes", say nothing about where a text is from and drop no document.
    """
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    items = items.where(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")) >= contamination.WINDOW)
    return contamination.find_contamination(docs, items).where("not contaminated").select(docs.columns)


def to_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Two distinct segmentations of every text as SentencePiece ids."""
    return pieces.sample_pieces(docs.select("doc_id", "text"), tokenizer_model())


STAGES = [
    ("quality rules", drop_repetitive),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    folder = f"{shared_folder(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
