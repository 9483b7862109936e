"""Long byte strings that a corpus repeats, found with longest-previous-factor arrays.

In suffix order, the closest suffixes that start earlier in the corpus are the previous and the next
smaller position; the longer of the two common prefixes is the longest match with anything earlier (the
longest previous factor).  Sorting all suffixes of a corpus in one place is out of the question, and
only matches of ``min_bytes`` matter.  So windows of that length are grouped first:

1. Consecutive windows that share their smallest hash of 64 bytes form a stretch, and equal windows lie in
   stretches with the same hash.  Stretches whose hash is unique hold no match.  If all stretches with one
   hash are equal, each of their windows is repeated, and the earliest stretch has the first copies.
2. Where they differ, one of each kind is cut into blocks of up to 32 windows, which are grouped by what
   all of their windows have in common, and treated alike.
3. What still differs, mostly around the ends of copied passages, is put in suffix order group by group.
   Groups of very many blocks are counted window by window instead, which no single task has to hold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.texts import materialize, stored
from tracelake.session import ensure_utc

MIN_BYTES = 400
GRAM = 64
BLOCK = 32
SORTED_BLOCKS = 1000           # blocks of a group that one task puts in suffix order
BITMAP_BITS = 1 << 23
_SEGMENT = 1 << 20             # windows looked at together; their places need 20 bits
_ODD = np.uint64(0x9E3779B97F4A7C15)
STRETCH = "key bigint, digest bigint, doc {id}, start bigint, n bigint"


def gram_hashes(data: bytes) -> np.ndarray:
    """A hash of the 64 bytes from each position."""
    hashes = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)) * _ODD
    width = 8
    while width < GRAM:
        hashes ^= hashes >> np.uint64(29)
        hashes = (hashes[:-width] * _ODD + hashes[width:]) * _ODD
        width *= 2
    return hashes ^ hashes >> np.uint64(32)


def stretches(data: bytes, min_bytes: int = MIN_BYTES) -> Iterator[tuple[int, int, int, int]]:
    """(key, first window, windows, place of the key's bytes) of a text's stretches."""
    width = min_bytes - GRAM + 1
    low = np.uint64(_SEGMENT * 2 - 1)
    for begin in range(0, len(data) - min_bytes + 1, _SEGMENT):
        hashes = gram_hashes(data[begin:begin + _SEGMENT + min_bytes - 1])
        count = len(hashes) - width + 1
        # The smallest hash of each window, the leftmost of equal ones: running minima from both sides of every block.
        placed = np.full(-(-len(hashes) // width) * width, ~np.uint64(0))
        placed[:len(hashes)] = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
        blocks = placed.reshape(-1, width)
        after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        until = np.minimum.accumulate(blocks, 1).ravel()
        places = (np.minimum(after[:count], until[width - 1:width - 1 + count]) & low).astype(np.int64)
        edges = np.concatenate(([0], np.flatnonzero(np.diff(places)) + 1, [count]))
        keys = hashes[places[edges[:-1]]].view(np.int64).tolist()
        for key, first, end, place in zip(keys, edges[:-1].tolist(), edges[1:].tolist(), places[edges[:-1]].tolist()):
            yield key, begin + first, end - first, begin + place


def blocks_of(data: bytes, first: int, n: int, place: int, min_bytes: int) -> Iterator[tuple[int, int, int]]:
    """(key, first window, windows) of a stretch's blocks, aligned to the place of its smallest hash."""
    while n:
        number = (place - first) // BLOCK
        latest = place - number * BLOCK                  # the last window that the block can hold
        size = min(n, latest - first + 1)
        core = data[latest:latest - BLOCK + 1 + min_bytes]
        yield xxhash.xxh3_64_intdigest(core, number) - (1 << 63), first, size
        first, n = first + size, n - size


def previous_factors(suffixes: list[bytes], positions: list) -> list[int]:
    """For each suffix, the length of its longest common prefix with one at an earlier position.

    ``suffixes`` have equal lengths.  Each is compared with the previous and the next smaller position in
    suffix order only.
    """
    order = sorted(range(len(suffixes)), key=lambda i: (suffixes[i], positions[i]))
    longest = [0] * len(suffixes)

    def common(a: bytes, b: bytes) -> int:
        return len(a) - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8

    for direction in (order, order[::-1]):
        smaller: list[int] = []
        for i in direction:
            while smaller and positions[smaller[-1]] >= positions[i]:
                smaller.pop()
            if smaller:
                longest[i] = max(longest[i], common(suffixes[smaller[-1]], suffixes[i]))
            smaller.append(i)
    return longest


class _Slots:
    """A set of numbers as a bitmap of fixed size; others may seem to belong to it, which only costs work."""

    def __init__(self, numbers: DataFrame):
        slot = F.col("number").bitwiseAND(F.lit(BITMAP_BITS - 1))
        rows = numbers.groupBy(F.bitmap_bucket_number(slot).alias("piece")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
        self.bits = bytearray(BITMAP_BITS // 8)
        for row in rows:                                 # Spark numbers pieces of 32,768 values from 1
            if row.piece:
                self.bits[(row.piece - 1) * 4096:row.piece * 4096] = row.bits
        self.any = bool(rows)

    def __contains__(self, number: int) -> bool:
        slot = (number & BITMAP_BITS - 1) - 1
        return slot < 0 or bool(self.bits[slot >> 3] >> (slot & 7) & 1)


class _Open:
    """Which stretches or blocks still have to be compared with different ones of the same key.

    Of equal ones, the first stands for all.
    """

    def __init__(self, kinds: DataFrame):
        self.keys = _Slots(kinds.select(F.col("key").alias("number")))
        place = F.crc32(F.concat_ws(" ", F.col("earliest.doc").cast("string"), F.col("earliest.start").cast("string")))
        self.rows = _Slots(kinds.select(F.col("key").bitwiseXOR(F.col("digest")).bitwiseXOR(F.when(F.col("size") > 1, place).otherwise(F.lit(0))).alias("number")))

    def has(self, key: int, digest: int, doc, start: int) -> bool:
        return (key ^ digest) in self.rows or (key ^ digest ^ zlib.crc32(f"{doc} {start}".encode())) in self.rows


def _compared(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What stands more than once among (key, digest, doc, start, n), and what is still open.

    The first result is (doc, start, n, later), where ``later`` is false for the earliest of equal rows.  The
    second has each distinct (key, digest) of the keys that have several, with its ``size`` and ``earliest``.
    """
    # Equal rows are counted before anything is dealt out by key alone, so a passage with very many copies is a few rows there.
    alike = stored(rows.groupBy("key", "digest").agg(F.count(F.lit(1)).alias("size"), F.min(F.struct("doc", "start")).alias("earliest")), "alike")
    differing = alike.groupBy("key").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("key")
    kinds = materialize(alike.join(differing, "key"))
    equal = alike.where("size > 1").select("key", "digest", "earliest")
    found = rows.join(equal, ["key", "digest"]).select("doc", "start", "n", (F.struct("doc", "start") != F.col("earliest")).alias("later"))
    return found, kinds


def _batch(columns: list, kinds: list, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns or [[]] * len(kinds), kinds)], names)


def repeated_windows(docs: DataFrame, min_bytes: int = MIN_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, start, n, later): runs of ``n`` byte positions from which ``min_bytes`` bytes also start elsewhere.

    ``later`` tells that the same bytes start at an earlier position of the corpus too (by id, then place).
    """
    if min_bytes < GRAM + BLOCK:
        raise ValueError(f"min_bytes must be at least {GRAM + BLOCK}")
    spark = docs.sparkSession
    ensure_utc(spark)
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("doc IS NOT NULL")
    id_type = docs.schema[id_col].dataType.simpleString()
    long = pa.int64()

    def each_text(batches: Iterator[pa.RecordBatch], rows_of, kinds: list, names: list[str]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            types = [batch.schema.field(0).type if k is None else k for k in kinds]
            for doc, text in zip(batch.column(0), batch.column(1)):
                data = (text.as_py() or "").encode("utf-8", "replace")
                if len(data) >= min_bytes:
                    rows.extend(rows_of(doc.as_py(), data))
                if len(rows) > 20_000:
                    yield _batch(list(zip(*rows)), types, names)
                    rows = []
            yield _batch(list(zip(*rows)), types, names)

    def digest(data: bytes, first: int, n: int, aligned: int) -> int:
        return xxhash.xxh3_64_intdigest(data[first:first + n - 1 + min_bytes], aligned) - (1 << 63)

    def whole(batches):
        rows_of = lambda doc, data: ((key, digest(data, first, n, place - first), doc, first, n)
                                     for key, first, n, place in stretches(data, min_bytes))
        return each_text(batches, rows_of, [long, long, None, long, long], ["key", "digest", "doc", "start", "n"])

    found, kinds = _compared(stored(texts.mapInArrow(whole, STRETCH.format(id=id_type)), "stretches"))
    open_stretches = spark.sparkContext.broadcast(_Open(kinds))

    def blocks(doc, data: bytes) -> Iterator[tuple[int, int, int, int]]:
        for key, first, n, place in stretches(data, min_bytes):
            if key in open_stretches.value.keys and open_stretches.value.has(key, digest(data, first, n, place - first), doc, first):
                for key, first, n in blocks_of(data, first, n, place, min_bytes):
                    # Blocks of one key start at the same distance before what they share, or later if cut short.
                    yield key, digest(data, first, n, 0), first, n

    def cut(batches):
        rows_of = lambda doc, data: ((key, value, doc, first, n) for key, value, first, n in blocks(doc, data))
        return each_text(batches, rows_of, [long, long, None, long, long], ["key", "digest", "doc", "start", "n"])

    more, kinds = _compared(stored(texts.mapInArrow(cut, STRETCH.format(id=id_type)), "blocks"))
    found = found.unionByName(more)
    sizes = kinds.groupBy("key").agg(F.count(F.lit(1)).alias("kinds"))
    few = spark.sparkContext.broadcast(_Open(kinds.join(sizes.where(f"kinds <= {SORTED_BLOCKS}"), "key")))
    many = spark.sparkContext.broadcast(_Open(kinds.join(sizes.where(f"kinds > {SORTED_BLOCKS}"), "key")))

    def pieces(batches):
        rows_of = lambda doc, data: ((key, doc, first, data[first:first + n - 1 + min_bytes])
                                     for key, value, first, n in blocks(doc, data) if key in few.value.keys and few.value.has(key, value, doc, first))
        return each_text(batches, rows_of, [long, None, long, pa.binary()], ["key", "doc", "start", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, last, kind = [], None, None
        for batch in batches:
            out: list[tuple] = []
            kind = batch.schema.field(1).type
            for key, doc, start, data in zip(*(c.to_pylist() for c in batch.columns)):
                if key != last:
                    out += matches(group)
                    group, last = [], key
                group.append((doc, start, data))
            yield _batch(list(zip(*out)), [kind, long, long, pa.bool_()], ["doc", "start", "n", "later"])
        if group:
            yield _batch(list(zip(*matches(group))), [kind, long, long, pa.bool_()], ["doc", "start", "n", "later"])

    def matches(group: list[tuple]) -> list[tuple]:
        if len(group) < 2:
            return []
        places = [(doc, start + k) for doc, start, data in group for k in range(len(data) - min_bytes + 1)]
        suffixes = [data[k:k + min_bytes] for _, _, data in group for k in range(len(data) - min_bytes + 1)]
        numbers = [0] * len(places)
        for number, i in enumerate(sorted(range(len(places)), key=places.__getitem__)):
            numbers[i] = number
        earlier = previous_factors(suffixes, numbers)
        following = previous_factors(suffixes, [-x for x in numbers])
        return [(*place, 1, a >= min_bytes) for place, a, b in zip(places, earlier, following) if max(a, b) >= min_bytes]

    sorted_groups = (texts.mapInArrow(pieces, f"key bigint, doc {id_type}, start bigint, bytes binary")
                     .repartition("key").sortWithinPartitions("key").mapInArrow(compare, f"doc {id_type}, start bigint, n bigint, later boolean"))
    found = found.unionByName(sorted_groups)
    if many.value.keys.any:
        def windows(batches):
            def rows_of(doc, data):
                for key, value, first, n in blocks(doc, data):
                    if key in many.value.keys and many.value.has(key, value, doc, first):
                        for start in range(first, first + n):
                            window = data[start:start + min_bytes]
                            yield xxhash.xxh3_64_intdigest(window) - (1 << 63), xxhash.xxh64_intdigest(window) - (1 << 63), doc, start, 1
            return each_text(batches, rows_of, [long, long, None, long, long], ["key", "digest", "doc", "start", "n"])

        found = found.unionByName(_compared(stored(texts.mapInArrow(windows, STRETCH.format(id=id_type)), "windows"))[0])
    return found


def without_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES, keep_first: bool = True, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that are left.

    Removes every byte that lies in a string of ``min_bytes`` bytes which also starts elsewhere, in the same
    document or another; with ``keep_first`` its first copy stays.  Matches never cross documents.  A null
    text is empty.  Rows without id are ignored as copies.  Rows that repeat an id are copies of each other
    and lose the same places.
    """
    found = (repeated_windows(docs, min_bytes, id_col, text_col).where("later" if keep_first else "true")
             .groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("places")))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    joined = rows.join(found, F.col("id").eqNullSafe(F.col("doc")), "left").select("id", "text", "places.start", "places.n")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                out = []
                for text, starts, counts in zip(*part.columns[1:]):
                    data = np.frombuffer((text.as_py() or "").encode("utf-8", "replace"), np.uint8)
                    change = np.zeros(len(data) + 1, np.int64)
                    if starts.is_valid:
                        begin = starts.values.to_numpy()
                        end = np.minimum(begin + counts.values.to_numpy() - 1 + min_bytes, len(data))
                        np.add.at(change, np.minimum(begin, len(data)), 1)
                        np.add.at(change, end, -1)
                    gone = np.cumsum(change)[:-1] > 0
                    spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                    out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                    [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    return joined.mapInArrow(run, f"{id_col} {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
