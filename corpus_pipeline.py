"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before kept, as a table read from Parquet.  ``run`` writes every result to the shared
checkpoint folder and reads it back, so a failure never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm import decontamination, exact_dedup, jobs, near_dedup, packing, toxicity
from tracelake.llm.texts import parquet_place, table
from tracelake.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return toxicity.without_toxic(docs, jobs.toxicity_model(docs, sf_dir), jobs.TOXIC_FROM, key=parquet_place())


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.without_duplicates(docs, key=parquet_place())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar fingerprints."""
    return near_dedup.without_near_duplicates(docs, key=parquet_place())


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.without_benchmark_text(docs, table(spark, sf_dir, "benchmark"), key=parquet_place())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences; one row per piece, with its token ids."""
    return packing.pack(docs, jobs.tokenizer_json()).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
