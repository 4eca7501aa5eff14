"""Prepares a corpus for training: five stages over the ``documents`` table.

Each stage takes (spark, documents, folder of the tables) and returns a
DataFrame, which is written as Parquet and read again as the next stage's
documents.  All but the last keep the columns of ``documents``.

Null and empty texts go in the first stage, since they have no language.  Rows
that repeat a ``doc_id`` are reduced to one by the second.  Rows with a null
``doc_id`` pass all stages up to packing.  An empty table stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm import decontamination, language_id, line_dedup, packing, simhash_dedup
from eventfold.llm.jobs import default_tokenizer, fitted_language_model
from eventfold.llm.tables import read_table
from eventfold.session import job_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language can't be determined, as they have no letters."""
    if docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.predicted_language(fitted_language_model(docs), F.col("text"))
    return docs.where(found["lang_pred"] != language_id.UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash_dedup.keep_representatives(docs, simhash_dedup.near_duplicates(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has, and counts the characters anew."""
    cut = line_dedup.remove_spans(docs, line_dedup.repeated_spans(docs))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    found = decontamination.contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.without_contaminated(docs, found)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document's tokens in training sequences."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    folder = job_dir(spark, "text", f"pipeline-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
