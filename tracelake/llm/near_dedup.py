"""Near duplicates by SimHash fingerprints, matched by meet-in-the-middle ball hashing.

Two fingerprints that differ in r bits have a value between them that differs from either in at most
r/2 bits.  So every fingerprint emits all variants within half the radius, and two that are close
enough emit a common one.  In 64 bits that would be 2,081 variants for a radius of 4.  The 64 bits are
therefore cut into three parts, and one part at a time is left out: if it is the part with the most
differing bits, at most two of four differing bits remain, and 130 variants within one bit find
exactly the same pairs.  Colliding pairs are compared over all 64 bits.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.components import connected_components
from tracelake.llm.texts import materialize, sendable, with_row_keys, without_keys
from tracelake.session import ensure_utc

SHINGLE_WORDS = 4
MAX_BITS = 4
PARTS = ((0, 21), (21, 42), (42, 64))
_FOLD = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles: a bit is set if it is in over half of their hashes.

    Words are runs of anything but white space, A-Z lower-cased.  A text of fewer words than a shingle
    is one shingle; a text without words, or null, has the fingerprint 0.
    """
    found = (text or "").encode("utf-8", "replace").translate(_FOLD).split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(found))
    starts, ends = starts[:len(found) - width + 1], ends[width - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _HASHES_AT_ONCE):
        part = slice(at, at + _HASHES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], 42)
                           for i, j in zip(starts[part].tolist(), ends[part].tolist())], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fp) for every row; ``fp`` holds the 64 bits as a signed number."""
    ensure_utc(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["id", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, fp bigint")


def _variants(max_bits: int) -> list[tuple[int, np.ndarray]]:
    """For each part left out: the mask of the other bits, and the changes to make to them."""
    radius = -(-(max_bits * 2 // 3) // 2)
    out = []
    for tag, (low, high) in enumerate(PARTS):
        kept = [b for b in range(64) if not low <= b < high]
        flips = [sum(1 << b for b in chosen) | tag << low for n in range(radius + 1) for chosen in combinations(kept, n)]
        out.append((sum(1 << b for b in kept), np.array(flips, np.uint64)))
    return out


def _spanning_links(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is within ``max_bits``, at most one for each value.

    Every value is compared with those that nothing has reached yet, so a dense group costs little
    more than one pass.
    """
    left = values
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            near = np.bitwise_count(left ^ one) <= max_bits
            for other in left[near]:
                yield int(one), int(other)
            queue += list(left[near])
            left = left[~near]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links between distinct fingerprints ``fp`` that connect all pairs within ``max_bits``.

    Of a group of similar fingerprints only a spanning set of links is returned, not every pair.
    """
    if not 0 <= max_bits <= 8:
        raise ValueError("max_bits must lie between 0 and 8")
    ensure_utc(prints.sparkSession)
    plans = _variants(max_bits)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(values), 4096):
                part = values[at:at + 4096]
                for mask, flips in plans:
                    keys = ((part & np.uint64(mask))[:, None] ^ flips[None, :]).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.view(np.int64)), pa.array(np.repeat(part, len(flips)).view(np.int64))], ["key", "fp"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate((keys, batch.column(0).to_numpy(zero_copy_only=False)))
            values = np.concatenate((values, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)))
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last group may go on
            yield links(keys[:last], values[:last])
            keys, values = keys[last:], values[last:]
        yield links(keys, values)

    def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.diff(keys)) + 1
        starts, ends = np.concatenate(([0], edges)), np.concatenate((edges, [len(keys)]))
        pairs = starts[ends - starts == 2]
        pairs = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= max_bits]
        found = [np.stack((values[pairs], values[pairs + 1]), 1)]
        for k in np.flatnonzero(ends - starts > 2):
            found.append(np.array(list(_spanning_links(values[starts[k]:ends[k]], max_bits)), np.uint64).reshape(-1, 2))
        both = np.unique(np.concatenate(found), axis=0).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    return (prints.select("fp").distinct().mapInArrow(emit, "key bigint, fp bigint")
            .repartition("key").sortWithinPartitions("key").mapInArrow(meet, "a bigint, b bigint").distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    Rows are linked when their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is the
    smallest id that links reach.  Texts without words and null texts share the fingerprint 0.  Repeated
    rows are linked like others; rows without id get the component of their fingerprint.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    classes = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    member = connected_components(near_links(prints, max_bits)).withColumnRenamed("node", "fp")
    named = classes.join(member, "fp", "left").withColumn("lone", F.when(F.col("component").isNull(), True))
    # Most fingerprints stand alone; only those of components need the lowest id of theirs.
    linked = named.where(F.col("lone").isNull())
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = linked.join(sendable(lowest, 64), "component").select("fp", "component_id").unionByName(
        named.where("lone").select("fp", F.col("first_id").alias("component_id")))
    return prints.join(by_print, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, key: Column | None = None) -> DataFrame:
    """One row of each group, with all its columns: that with the smallest id, or any if the group has no ids."""
    keyed, name = with_row_keys(docs, key)
    rows = keyed.select(F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col(name).alias("key")).alias("row"), F.col(text_col).alias("text"))
    groups = near_duplicate_groups(rows, "row", "text", shingle_words, max_bits)
    return without_keys(keyed, name, groups.where(F.col("row") != F.col("component_id")).select("row.key"))
