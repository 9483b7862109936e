"""Corpus jobs: each applies one operator to the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm import (
    chat_format, decontamination, exact_dedup, filter_audit, language_id, language_model, license_scan, near_dedup, packing, page_text, repeated_text,
    toxicity,
)
from tracelake.llm.texts import fold_case, table

TOXIC_FROM = 0.3


def tokenizer_json(path: str | None = None) -> bytes:
    """The packing tokenizer: ``path``, or byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


def fold(id_col: str, folds: int) -> Column:
    """A stable fold number from a row's id."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which of them stays."""
    digest = F.sha2(fold_case(F.col("text")), 256).alias("text_sha256")
    return exact_dedup.duplicate_groups(table(spark, data_dir, "documents"), extra=[digest])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_dedup.near_duplicate_groups(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = packing.pack(table(spark, data_dir, "documents"), tokenizer_json())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """A model fitted to the labelled documents outside the held-out fold."""
    return toxicity.fit(docs, table(docs.sparkSession, data_dir, "labels").where(fold("doc_id", 4) != 2))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it was held out from fitting."""
    docs = table(spark, data_dir, "documents")
    return toxicity.score(docs, toxicity_model(docs, data_dir)).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of which items."""
    found = decontamination.phrase_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from the documents outside the held-out fold."""
    return language_model.score_texts(table(spark, data_dir, "documents"), fold("doc_id", 10) == 0)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as training text, once for each of its participants."""
    return chat_format.rotate_perspectives(table(spark, data_dir, "conversations"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = license_scan.scan(table(spark, data_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"), F.array_max("phrases.first_word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"), joined(F.concat("phrases.label", "blocks.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.containment"), F.lit(0.0))).alias("score"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return page_text.main_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without any copy of the passages that the corpus repeats."""
    left = repeated_text.without_repeats(table(spark, data_dir, "documents"), keep_first=False)
    return left.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in every order in which they could be applied."""
    return filter_audit.audit_orders(filter_audit.failure_masks(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fold."""
    docs, held_out = table(spark, data_dir, "documents"), fold("doc_id", 3) == 1
    found = language_id.identify(docs, language_id.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
