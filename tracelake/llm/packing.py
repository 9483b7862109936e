"""Mixture-controlled packing of tokenized documents into sequences of one length.

Every source has a queue of documents and a deficit: the tokens it is owed by its target share, less
those it has had.  The source with the largest deficit supplies the next part of a sequence, at most a
quarter of it, from the document at the head of its queue; the rest of that document stays there.  So every
sequence is mixed, however long single documents are.  Deficits carry on from one sequence to the next and
from one partition to the next: all tokens of the earlier partitions are counted first, so each partition knows
its starting deficits and all are packed at once.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict, deque
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.texts import materialize
from tracelake.session import ensure_utc

SEQUENCE_TOKENS = 2048
PART_TOKENS = 512             # what a source supplies at a time
END_ID = 1
QUEUED_TOKENS = 4 << 20        # what a task holds in its queues to choose from
KNOWN_WORDS = 600_000          # words whose ids a Python process remembers; a word takes about 200 bytes
_WORD_START = re.compile(r" (?=\S)")
_ODD_SPACE = re.compile(r" (?:\s|$)")

PIECES = ("doc_id {id}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")


class _WordIds(dict):
    """Token ids of words that follow a space, as bytes; a byte-level BPE never merges across that space."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(self) < KNOWN_WORDS:                      # what comes first is mostly what is frequent
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def text_encoder(tokenizer: bytes):
    """A function from a text to its ids as little-endian 32-bit numbers, for a byte-level BPE in JSON form.

    It is kept for the next task of the same Python process, with the words that it knows.
    """
    from tokenizers import Tokenizer

    model = Tokenizer.from_buffer(tokenizer)

    def encode(text: str) -> bytes:
        return array("I", model.encode(text, add_special_tokens=False).ids).tobytes()

    known = _WordIds(encode)
    # In ids of words put together, a word starts where a token starts with its space.
    space = model.encode(" ", add_special_tokens=False).tokens[0][:1]
    starts = np.zeros(model.get_vocab_size(), bool)
    starts[[i for token, i in model.get_vocab().items() if token.startswith(space)]] = True

    def run(text: str) -> bytes:
        if _ODD_SPACE.search(text):
            first, *rest = _WORD_START.split(text)
            return encode(first) + b"".join(map(known.__getitem__, rest))
        first, *rest = text.split(" ")
        ids = list(map(known.get, rest))
        if None in ids:
            # One call for all new words of a text costs far less than one for each.
            new = list(dict.fromkeys(word for word, x in zip(rest, ids) if x is None))
            data = encode(" " + " ".join(new))
            ends = [*(4 * np.flatnonzero(starts[np.frombuffer(data, "<u4")])).tolist(), len(data)]
            found = {word: data[a:b] for word, a, b in zip(new, ends, ends[1:])}
            if len(known) < KNOWN_WORDS:                 # what comes first is mostly what is frequent
                known.update(found)
            ids = [found[word] if x is None else x for word, x in zip(rest, ids)]
        return encode(first) + b"".join(ids)

    return run


def tokenize(docs: DataFrame, tokenizer: bytes, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", end_id: int = END_ID) -> DataFrame:
    """(doc_id, source, n_tokens, ids): each text's ids and ``end_id``, stored as 16-bit numbers where they fit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = [np.frombuffer(encode(text.as_py() or "") + end, "<u4") for text in part.column(2)]
                stored = [(x.astype("<u2") if x.max() < 1 << 16 else x).tobytes() for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(map(len, ids), pa.int64()), pa.array(stored, pa.binary())],
                    ["doc_id", "source", "n_tokens", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"), F.col(text_col))
            .mapInArrow(run, f"doc_id {kind}, source string, n_tokens bigint, ids binary"))


def starting_deficits(counts: Mapping[tuple[int, str], int], shares: Mapping[str, float]) -> dict[int, dict[str, float]]:
    """For each partition: the tokens that each source is owed by the partitions before it."""
    owed, out = dict.fromkeys(shares, 0.0), {}
    by_part: dict[int, dict[str, int]] = defaultdict(dict)
    for (part, source), n in counts.items():
        by_part[part][source] = n
    for part in sorted(by_part):
        out[part] = dict(owed)
        total = sum(by_part[part].values())
        for source, share in shares.items():
            owed[source] += share * total - by_part[part].get(source, 0)
    return out


def deal(documents: Iterator[tuple], shares: Mapping[str, float], owed: Mapping[str, float],
         queued_tokens: int = QUEUED_TOKENS, part_tokens: int = PART_TOKENS) -> Iterator[tuple]:
    """Order parts of (id, source, ids) by deficit, as (id, source, ids, start, end) with the whole document's ids.

    At most about ``queued_tokens`` wait in the queues.
    """
    queues: dict[str, deque] = {}
    balance: dict[str, float] = defaultdict(float, owed)      # what a source was owed at first, less what it has had
    dealt = waiting = 0

    def serve() -> tuple:
        nonlocal dealt
        source = max((balance[s] + shares.get(s, 0.0) * dealt, s) for s in queues)[1]
        queue = queues[source]
        doc_id, _, ids, start = queue.popleft()
        end = min(start + part_tokens, len(ids))
        if end < len(ids):
            queue.appendleft((doc_id, source, ids, end))
        elif not queue:
            del queues[source]
        dealt += end - start
        balance[source] -= end - start
        return doc_id, source, ids, start, end

    for doc_id, source, ids in documents:
        queues.setdefault(source, deque()).append((doc_id, source, ids, 0))
        waiting += len(ids)
        while waiting > queued_tokens:
            part = serve()
            waiting -= part[4] - part[3]
            yield part
    while queues:
        yield serve()


def cut(parts: Iterator[tuple], size: int, first_sequence: int) -> Iterator[tuple]:
    """Cut parts (id, source, ids, start, end) into pieces (id, start, ids, total, sequence, offset) that fill sequences of ``size``.

    Parts that follow each other in their document as well form one piece.  What is left for the last
    sequence is cut into sequences whose lengths are powers of two, which need no padding.
    """
    sequence, held, used = first_sequence, [], 0
    for doc_id, _, ids, start, end in parts:
        while start < end:
            n = min(size - used, end - start)
            if held and held[-1][2] is ids and held[-1][1] + held[-1][3] == start:
                held[-1][3] += n
            else:
                held.append([doc_id, start, ids, n, used])
            start, used = start + n, used + n
            if used == size:
                yield from ((i, s, x[s:s + n], len(x), sequence, o) for i, s, x, n, o in held)
                sequence, held, used = sequence + 1, [], 0
    begin = 0
    while used > begin:
        end = begin + (1 << ((used - begin).bit_length() - 1))
        for doc_id, start, ids, n, offset in held:
            low, high = max(begin, offset), min(end, offset + n)
            if low < high:
                yield doc_id, start + low - offset, ids[start + low - offset:start + high - offset], len(ids), sequence, low - begin
        begin, sequence = end, sequence + 1


def pack(docs: DataFrame, tokenizer: bytes, mixture: Mapping[str, float] | None = None, size: int = SEQUENCE_TOKENS,
         id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per piece of a document in a sequence: where it lies in both, and its ids (32-bit, little-endian).

    ``mixture`` gives target shares by source; by default they are the shares of the corpus.  Sources
    outside it are owed nothing and follow when the others are used up.  A null text is empty and gives
    one piece with the end id; a null source counts as the source ''.  Documents are dealt over the
    partitions by their row's hash, so that a corpus stored source by source is mixed too.  Every
    id of every document lies in exactly one piece; an empty table gives none.
    """
    ensure_utc(docs.sparkSession)
    spread = docs.select(id_col, source_col, text_col).repartition(F.xxhash64(id_col, F.octet_length(text_col)))
    tokens = materialize(tokenize(spread, tokenizer, id_col, text_col, source_col).withColumn("part", F.spark_partition_id()))
    # One number for each partition and source comes to the driver.
    counts = {(r.part, r.source): r.n for r in tokens.groupBy("part", "source").agg(F.sum("n_tokens").alias("n")).collect()}
    total = sum(mixture.values()) if mixture else sum(counts.values())
    shares: dict[str, float] = defaultdict(float)
    for name, n in (mixture.items() if mixture else ((source, n) for (_, source), n in counts.items())):
        shares[name] += n / total
    shares = dict(shares)
    owed = starting_deficits(counts, shares)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return

        def documents() -> Iterator[tuple]:
            for batch in chain([first], batches):
                for doc_id, source, n, ids in zip(*(batch.column(k) for k in range(4))):
                    data = ids.as_py()
                    yield doc_id.as_py(), source.as_py(), np.frombuffer(data, "<u2" if len(data) == 2 * n.as_py() else "<u4")

        part = first.column(4)[0].as_py()
        rows: list[tuple] = []
        for piece in cut(deal(documents(), shares, owed[part]), size, part << 32):
            rows.append(piece)
            if len(rows) == 1024:
                yield _pieces(rows, first.schema.field(0).type)
                rows = []
        yield _pieces(rows, first.schema.field(0).type)

    kind = docs.schema[id_col].dataType.simpleString()
    return tokens.mapInArrow(run, PIECES.format(id=kind))


def _pieces(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    ids, starts, data, totals, sequences, offsets = zip(*rows) if rows else [()] * 6
    longs = [pa.array(x, pa.int64()) for x in (starts, [len(x) for x in data], totals, sequences, offsets)]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, id_type), *longs, pa.array([x.astype("<u4").tobytes() for x in data], pa.binary())],
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
