"""Text rules and table access shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.session import checkpoint_root, ensure_utc, fresh_dir

# What stands between words of letters and digits; every character outside ASCII counts as a letter.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SENT_BYTES = 32 << 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    ensure_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold_case(text: Column) -> Column:
    """Lower-case A-Z only; null gives the empty text.

    ``lower`` also changes accented letters, so it serves texts that are plain ASCII (where it is
    much faster) and ``translate`` the others.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """The words of a text, in order, A-Z lower-cased."""
    return F.array_remove(F.split(fold_case(text), BETWEEN_WORDS), "")


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a result once and keep it in the cluster's shared checkpoint folder.

    Later steps read it from there, so a lost executor costs no recomputation of what came before.
    """
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def sendable(frame: DataFrame, row_bytes: int | Column) -> DataFrame:
    """Compute a side of a join once; if its rows of ``row_bytes`` take at most SENT_BYTES, Spark sends it to every task.

    The other side, often whole texts or one with a very frequent key, then needs no shuffle.
    """
    kept = materialize(frame)
    size = kept.agg(F.sum(row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(kept) if size <= SENT_BYTES else kept


def parquet_place() -> Column:
    """A key for the rows of a table just read from Parquet: the file and the place in it, however often it is read."""
    path = F.col("_metadata.file_path")
    return F.struct(F.xxhash64(path).alias("file"), F.crc32(path.cast("binary")).alias("check"), F.col("_metadata.row_index").alias("at"))


def with_row_keys(docs: DataFrame, key: Column | None = None) -> tuple[DataFrame, str]:
    """Give every row a key of its own, also rows without id and repeated ones; returns the name of its column too.

    Without a ``key`` that tells all rows apart, they are numbered and written with their numbers, so that
    every later step sees the same ones.
    """
    name = "row_key"
    while name in docs.columns:
        name += "_"
    if key is not None:
        return docs.withColumn(name, key), name
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "keyed_rows"), name


def without_keys(keyed: DataFrame, name: str, dropped: DataFrame) -> DataFrame:
    """The rows whose key is not in the one column of ``dropped``, without the key column ``name``."""
    return keyed.join(sendable(dropped.toDF(name), 64), name, "left_anti").drop(name)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a large result as a Parquet table in the shared folder and read it from there.

    Columns compress far better than the whole rows that ``materialize`` keeps, and later steps read only
    those that they need.  The order of rows and their partitions are not kept.
    """
    path = fresh_dir(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
