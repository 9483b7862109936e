"""Exact duplicates by progressive refinement: length, then hash of the first characters, then full hash.

Each level only looks at rows whose group survived the level before.  Which groups survived is kept
as a bitmap of fixed size, so it can be broadcast at any corpus size and no text is ever shuffled.
A bit shared by two groups by chance only costs an unneeded full hash, never a wrong result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.texts import fold_case, sendable, with_row_keys, without_keys

BITMAP_BITS = 1 << 23          # one megabyte


def _repeated_bits(slots: DataFrame) -> DataFrame:
    """Bitmap rows (piece, bits) of the slots that hold two rows or more."""
    repeated = slots.groupBy("slot").count().where("count > 1")
    return repeated.groupBy(F.bitmap_bucket_number("slot").alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))


def _with_survival(rows: DataFrame, slot: Column, bitmap: DataFrame, name: str) -> DataFrame:
    """Add the column ``name``: does the row's slot hold other rows too?"""
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = byte.bitwiseAND(F.pow(F.lit(2), position % 8).cast("int")) != 0
    return (rows.withColumn("piece", F.bitmap_bucket_number(slot))
            .join(F.broadcast(bitmap), "piece", "left")
            .withColumn(name, F.coalesce(found, F.lit(False))).drop("piece", "bits"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     extra: Sequence[Column] = (), prefix_chars: int = 128) -> DataFrame:
    """One row per document: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and the ``extra`` columns.

    Texts are equal when identical after lower-casing A-Z; null counts as the empty text.  The row with
    the largest id of each group stays.  Rows that repeat the kept id itself are all marked as kept, and
    a row without id stays only if its whole group has none (its ``keep_id`` is then null).  An empty
    table gives an empty result; other columns of ``docs`` do not matter.
    """
    raw = F.coalesce(F.col(text_col), F.lit(""))
    slot_count = F.lit(BITMAP_BITS)
    by_length = F.pmod(F.xxhash64(F.octet_length(raw)), slot_count)
    by_prefix = F.pmod(F.xxhash64(F.octet_length(raw), fold_case(F.substring(raw, 1, prefix_chars))), slot_count)

    lengths = _repeated_bits(docs.select(by_length.alias("slot")))
    same_length = _with_survival(docs.select(F.col(text_col)), by_length, lengths, "again").where("again")
    prefixes = _repeated_bits(same_length.select(by_prefix.alias("slot")))

    # Only rows that share length and prefix with another row are hashed in full.  The others get a key
    # of their own, which spreads them over all tasks of the join below.
    rows = _with_survival(docs.select(F.col(id_col), F.col(text_col), *extra), by_prefix, prefixes, "again")
    rows = rows.withColumn("group_key", F.when(F.col("again"), F.sha2(fold_case(F.col(text_col)), 256))
                           .otherwise(F.concat(F.lit("row "), F.coalesce(F.col(id_col).cast("string"), F.lit(""))))).drop(text_col, "again")
    groups = (rows.where(~F.col("group_key").startswith("row ")).groupBy("group_key")
              .agg(F.max(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1"))
    joined = rows.join(sendable(groups, 128), "group_key", "left").drop("group_key")
    size = F.coalesce("group_size", F.lit(1).cast("long"))
    keep = F.when(size > 1, F.col("keep_id")).otherwise(F.col(id_col))
    return joined.withColumns({"keep_id": keep, "group_size": size, "kept": F.col(id_col).eqNullSafe(keep)})


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", key: Column | None = None) -> DataFrame:
    """One row of each group of equal texts, with all its columns: that with the largest id, also if ids repeat or are null."""
    keyed, name = with_row_keys(docs, key)
    rows = keyed.select(F.struct(F.col(id_col).alias("id"), F.col(name).alias("key")).alias("row"), F.col(text_col).alias("text"))
    return without_keys(keyed, name, duplicate_groups(rows, "row", "text").where(~F.col("kept")).select("row.key"))
