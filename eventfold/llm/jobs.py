"""Runnable text jobs: one function per operator, taking (spark, root).

``root`` is the folder that holds ``documents``, ``labels``, ``pages``,
``embeddings`` and ``benchmark`` as ``<table>.parquet``.  Each job applies its
operator to the whole table.
"""

from __future__ import annotations

import os
import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm import (
    centroid_clustering,
    decontamination,
    harmonic_packing,
    language_id,
    license_scan,
    line_dedup,
    merkle_manifest,
    packing,
    simhash_dedup,
    topk_search,
    toxicity,
    warc_archive,
)
from eventfold.llm.tables import read_table, split_number, store
from eventfold.session import job_dir

#: The part of the documents that training leaves out, as (number of parts, part).
LANGUAGE_HELD_OUT = (3, 1)
TOXICITY_HELD_OUT = (5, 0)


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file used for packing, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fitted_language_model(documents: DataFrame) -> language_id.LanguageModel:
    """A model of the documents' ``lang`` values, learned without the held-out part."""
    parts, part = LANGUAGE_HELD_OUT
    known = documents.where(split_number(F.col("doc_id"), parts) != part)
    return language_id.fit(language_id.training_sample(known))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    documents = read_table(spark, root, "documents")
    model = fitted_language_model(documents)
    parts, part = LANGUAGE_HELD_OUT
    found = documents.select("doc_id", (split_number(F.col("doc_id"), parts) == part).alias("held_out"),
                             language_id.predicted_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash_dedup.near_duplicates(read_table(spark, root, "documents"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes every page to a WARC archive, indexes it and reads each record back through the index."""
    path = job_dir(spark, "text", f"archive-{uuid.uuid4().hex}")
    warc_archive.write_archive(read_table(spark, root, "pages"), path)
    records = store(warc_archive.read_archive(spark, path), "archive-records")
    return warc_archive.archived_pages(records, warc_archive.build_index(records))


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest whole-number inner products of every twentieth embedding with all others."""
    rows = read_table(spark, root, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    odd = F.exists("x", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = rows.where(~odd).select("vec_id", F.transform("x", lambda c: F.floor(64 * c)).alias("vector"))
    return topk_search.top_scores(whole, F.col("vec_id") % 20 == 0, k=20)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens, packed into sequences of at most 4096."""
    return packing.pack(read_table(spark, root, "documents"), default_tokenizer())


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    parts, part = TOXICITY_HELD_OUT
    known = labels.where(split_number(F.col("doc_id"), parts) != part)
    model = toxicity.fit(toxicity.training_sample(documents, known))
    scored = documents.select("doc_id", (split_number(F.col("doc_id"), parts) == part).alias("held_out"),
                              toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def find_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage that repeats an earlier one, with its place in the document."""
    return line_dedup.repeated_spans(read_table(spark, root, "documents"))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document declares."""
    return license_scan.declared_licenses(read_table(spark, root, "documents"))


def find_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return decontamination.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The nearest of 16 centroids for every embedding of 64 components, after three rounds of k-means."""
    return centroid_clustering.cluster(read_table(spark, root, "embeddings"), size=64)


def pack_documents_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens, packed harmonically into sequences of at most 1024."""
    return harmonic_packing.pack_harmonic(read_table(spark, root, "documents"), default_tokenizer("byte_bpe_50k.json"))


def prove_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's proof in the Merkle manifest of all documents, checked.

    As a trial of the proofs, a third of the documents is checked with its text in lower case.
    """
    documents = read_table(spark, root, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = merkle_manifest.row_digest(documents, columns, {
        "text": F.translate("text", string.ascii_uppercase, string.ascii_lowercase)})
    rows = documents.select(F.col("doc_id").alias("key"), F.col("lang").alias("part"),
                            merkle_manifest.row_digest(documents, columns).alias("leaf"),
                            F.when(split_number(F.col("doc_id"), 3) == 0, lowered).alias("lowered"))
    rows = rows.withColumn("lowered", F.coalesce("lowered", "leaf"))
    checked = merkle_manifest.check_proofs(merkle_manifest.manifest(rows), candidate="lowered")
    return checked.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root",
                          (F.col("folded_root") == F.col("root")).alias("verified"))
