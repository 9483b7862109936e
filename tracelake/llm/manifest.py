"""A digest over a whole dataset, with a short proof for every row that it belongs to it.

Rows are leaves of one tree per source, and the sources' roots are leaves of a last tree.  Three
neighbouring nodes have a common parent, whose digest is that of theirs in a row.  A builder takes an
aligned block of leaves and appends every node to its log as soon as its last child is there.  A node's
place in such a log follows from the sizes of the subtrees before it, so a proof reads the siblings on
its way up from known places.  Blocks of blocks are built the same way until each tree has one root: no
task ever holds more than one block, however many rows a source has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.llm.texts import stored
from tracelake.session import ensure_utc

FAN_OUT = 3
LEVELS = 6
BLOCK = FAN_OUT ** LEVELS
DIGEST_CHARS = 64

STEP = "struct<before:string,after:string>"
_ARROW_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or a dash for null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def log_position(level: int, node: int, leaves: int) -> int:
    """Where the log of a tree of ``leaves`` has a node, counted from 0; leaves are level 0.

    A node follows its last leaf and the nodes of lower levels that end with it.  Before that leaf lie all
    earlier leaves and every subtree that they complete.
    """
    before = rest = min((node + 1) * FAN_OUT ** level, leaves) - 1
    while rest:
        rest //= FAN_OUT
        before += rest
    return before + level


def _levels(total: int) -> int:
    """How many levels a block is reduced by: all if its tree goes on above it, else until one node is left."""
    return next((k for k in range(LEVELS) if FAN_OUT ** k >= total), LEVELS)


def build_log(leaves: Sequence[str], levels: int) -> list[str]:
    """The digests of all nodes of a tree over ``leaves``, in the order in which they are complete."""
    log: list[str] = []
    for at, leaf in enumerate(leaves):
        log.append(leaf)
        node, last = at, at == len(leaves) - 1
        for level in range(levels):
            if node % FAN_OUT != FAN_OUT - 1 and not last:
                break
            run = range(node - node % FAN_OUT, node + 1)
            log.append(hashlib.sha256("".join(log[log_position(level, k, len(leaves))] for k in run).encode()).hexdigest())
            node //= FAN_OUT
    return log


def read_proofs(log: Sequence[str], leaves: int, levels: int, above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """For each leaf, the siblings before and after each node on its way up, followed by the steps ``above`` the tree."""
    found = [above]
    for level in reversed(range(levels)):
        width = -(-leaves // FAN_OUT ** level)
        nodes = [log[log_position(level, k, leaves)] for k in range(width)]
        runs = [k - k % FAN_OUT for k in range(width)]
        found = [[("".join(nodes[run:k]), "".join(nodes[k + 1:run + FAN_OUT])), *found[k // FAN_OUT]] for k, run in enumerate(runs)]
    return found


def _numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``at``, the place of each leaf in its ``tree``, and ``total``, the tree's number of leaves.

    Rows are sorted in ranges, and a small table of how much of each tree every range holds gives the
    places, so one huge tree is numbered by as many tasks as it has ranges.
    """
    leaves = stored(leaves.withColumn("copy", F.monotonically_increasing_id()), "manifest_leaves")
    by = ["tree", *order, "digest", "copy"]
    ordered = stored(leaves.repartitionByRange(*by).sortWithinPartitions(*by).drop(*order, "copy")
                     .withColumn("place", F.monotonically_increasing_id()).withColumn("range", F.shiftright("place", 33)), "manifest_order")
    whole = Window.partitionBy("tree")
    ranges = (ordered.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
              .select(F.col("tree").alias("of"), F.col("range").alias("part"), "first", F.sum("n").over(whole).alias("total"),
                      (F.sum("n").over(whole.orderBy("range")) - F.col("n")).alias("before")))
    joined = ordered.join(ranges, F.col("tree").eqNullSafe(F.col("of")) & (F.col("range") == F.col("part")))
    return joined.select("tree", "total", (F.col("before") + F.col("place") - F.col("first")).alias("at"), "digest", "row")


def _built(leaves: DataFrame) -> DataFrame:
    """One row per block of leaves: ``tree``, ``total``, ``block``, its ``leaves`` in order and its ``log``."""
    blocks = (leaves.groupBy("tree", "total", F.floor(F.col("at") / BLOCK).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("at", "digest", "row"))).alias("leaves")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, leaves = batch.column("total").to_pylist(), batch.column("leaves")
            logs = ["".join(build_log(leaves[k].values.field("digest").to_pylist(), _levels(total))) for k, total in enumerate(totals)]
            yield batch.append_column("log", pa.array(logs, pa.string()))

    kinds = ", ".join(f"{name} {kind}" for name, kind in blocks.dtypes)
    return stored(blocks.mapInArrow(run, f"{kinds}, log string"), "manifest_log")


def _build_trees(leaves: DataFrame, order: Sequence[str]) -> list[DataFrame]:
    """The blocks of all trees; those of the second frame have the first one's blocks as leaves, and so on."""
    tiers = [_built(_numbered(leaves, order))]
    while (tiers[-1].agg(F.max("total")).first()[0] or 0) > BLOCK:
        tiers.append(_built(tiers[-1].where(F.col("total") > BLOCK).select(
            "tree", F.ceil(F.col("total") / BLOCK).alias("total"), F.col("block").alias("at"),
            F.right("log", F.lit(DIGEST_CHARS)).alias("digest"), F.struct("block").alias("row"))))
    return tiers


def _roots(tiers: Sequence[DataFrame]) -> DataFrame:
    """(tree, digest): the root of every tree."""
    tops = [tier.where(F.col("total") <= BLOCK).select("tree", F.right("log", F.lit(DIGEST_CHARS)).alias("digest")) for tier in tiers]
    every = tops[0]
    for top in tops[1:]:
        every = every.unionByName(top)
    return every


def _proofs(tiers: Sequence[DataFrame], outer: DataFrame | None = None) -> DataFrame:
    """(tree, digest, row, roots, steps) of every leaf; ``outer(tree, roots, steps)`` goes on above the trees' roots."""
    spark = tiers[0].sparkSession
    columns = [F.lit(0).cast("bigint").alias("block"), F.lit(True).alias("top"), "roots", "steps"]
    if outer is None:
        tree = tiers[0].schema["tree"].dataType.simpleString()
        outer = spark.createDataFrame([], f"tree {tree}, roots array<string>, steps array<{STEP}>")
    outer = outer.select(F.col("tree").alias("of"), *columns)
    below, found = None, None
    for tier in reversed(tiers):
        above = outer if below is None else outer.unionByName(below)
        above = above.withColumnsRenamed({"block": "above_block"})
        rows = tier.join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("above_block"))
                         & ((F.col("total") <= BLOCK) == F.col("top")), "left").select("tree", "total", "leaves", "log", "roots", "steps")
        found = rows.mapInArrow(_read_block, _proof_schema(tier))
        below = found.select(F.col("tree").alias("of"), F.col("row.*"), F.lit(False).alias("top"), "roots", "steps") if tier is not tiers[0] else None
    return found


def _proof_schema(tier: DataFrame) -> str:
    row = tier.schema["leaves"].dataType.elementType["row"].dataType.simpleString()
    return f"tree {tier.schema['tree'].dataType.simpleString()}, digest string, row {row}, roots array<string>, steps array<{STEP}>"


def _read_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The proofs of all leaves of each block."""
    for batch in batches:
        for k in range(batch.num_rows):
            total, text, above = (batch.column(name)[k].as_py() for name in ("total", "log", "steps"))
            leaves, roots = batch.column("leaves")[k].values, batch.column("roots")[k].as_py() or []
            log = [text[i:i + DIGEST_CHARS] for i in range(0, len(text), DIGEST_CHARS)]
            steps = read_proofs(log, len(leaves), _levels(total), [(s["before"], s["after"]) for s in above or []])
            roots = [log[-1], *roots] if total <= BLOCK else roots
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column("tree")[k].as_py()] * len(leaves), batch.schema.field("tree").type), leaves.field("digest"),
                 leaves.field("row"), pa.array([roots] * len(leaves), pa.list_(pa.string())), pa.array(steps, _ARROW_STEPS)],
                ["tree", "digest", "row", "roots", "steps"])


def prove_rows(docs: DataFrame, columns: Sequence[str], source_col: str = "source", id_col: str = "doc_id",
               received: Sequence[str] | None = None) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``leaf``, ``subroot``, ``root`` and the proof ``steps``.

    ``columns`` are what a row's digest covers.  Within a source, rows are in the order of their id, null
    first; equal ids are in the order of their digests, and equal rows count as often as they occur.
    Sources are in the order of their bytes, and rows without one form a source of their own that comes
    first.  With ``received``, the names of columns that hold the same values as they came back from
    elsewhere, ``received_leaf`` is their digest.  An empty table has no rows and no root.
    """
    ensure_utc(docs.sparkSession)
    leaf = row_digest([F.col(c) for c in columns])
    changed = [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(columns, received or columns)]
    unchanged = F.forall(F.array(*changed), lambda same: same)
    other = F.when(~unchanged, row_digest([F.col(c) for c in received or columns])) if received else F.lit(None).cast("string")
    leaves = docs.select(F.col(source_col).cast("string").alias("tree"), F.col(id_col).alias("id"), leaf.alias("digest"),
                         F.struct(F.col(id_col).alias("id"), other.alias("other")).alias("row"))
    sources = _build_trees(leaves, ["id"])
    tops = _roots(sources).select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "digest", F.struct(F.col("tree").alias("source")).alias("row"))
    outer = _proofs(_build_trees(tops, ["source"])).select(F.col("row.source").alias("tree"), "roots", "steps")
    found = _proofs(sources, outer).select(
        F.col("row.id").alias(id_col), F.col("digest").alias("leaf"), F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"),
        "steps", F.coalesce("row.other", "digest").alias("received_leaf"))
    return found if received else found.drop("received_leaf")


def check_received(docs: DataFrame, columns: Sequence[str], received: Sequence[str], source_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """Does every row that came back still belong to the dataset?

    Adds to the proofs of ``prove_rows`` the ``folded_root`` that the received values lead to and whether
    it is the root (``verified``).  ``proof_sha256`` is the digest of all siblings, level by level.
    """
    found = prove_rows(docs, columns, source_col, id_col, received)
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["before"], s["after"])), "")
    found = found.withColumns({"proof_sha256": F.sha2(siblings, 256), "folded_root": fold(F.col("received_leaf"), F.col("steps"))})
    return found.select(id_col, "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
