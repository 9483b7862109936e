"""Regression forest whose trees may have very many small nodes.

How often a row is in the bootstrap sample of each tree follows from the row itself, so samples need no
storage.  While a node holds more rows than one task should take, Spark adds up histograms of them to find
its split.  The rows of each smaller node go to one task, which grows the rest of that branch.

A node's number is 1 for the root, and 2n and 2n + 1 for the children of node n.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BINS = 32                      # a feature is split at up to 31 values
BRANCH_ROWS = 50_000           # nodes of up to so many rows are grown by one task
GROUP_TREES = 10               # trees of a stored forest that a task holds at a time
BLOCK_CELLS = 1_000_000        # combinations of bins that a task scores at a time
NODES = "tree int, node bigint, feature int, cut int, value double"
# Instead of a feature: a leaf, a node to be split by histograms, a branch for one task.
LEAF, LARGE, BRANCH = -1, -2, -3
_TIMES = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


class Forest:
    """Fitted trees: rows of ``NODES`` and the values at which each feature may be split."""

    def __init__(self, cuts: dict[str, list[float]], nodes: pd.DataFrame):
        nodes = nodes.sort_values(["tree", "node"])
        self.cuts = {name: np.array(values, float) for name, values in cuts.items()}
        self.tree, self.node = nodes["tree"].to_numpy(np.int64), nodes["node"].to_numpy(np.int64)
        self.feature, self.cut = nodes["feature"].to_numpy(np.int8), nodes["cut"].to_numpy(np.int8)
        self.value = nodes["value"].to_numpy(float)
        left = np.searchsorted((self.tree << 40) + self.node, (self.tree << 40) + 2 * self.node)
        self.roots = np.flatnonzero(self.node == 1).astype(np.int32)
        # Where a row goes from each node: to ``after``, or to the place behind it if its bin is above ``above``.  Ends lead to themselves.
        inner = self.feature >= 0
        self.asked = np.where(inner, self.feature, 0).astype(np.int32)
        self.above = np.where(inner, self.cut, BINS).astype(np.uint8)
        self.after = np.where(inner, left, np.arange(len(left))).astype(np.int32)

    def binned(self, batch: pa.RecordBatch) -> np.ndarray:
        return np.stack([np.searchsorted(cuts, batch.column(name).to_numpy(zero_copy_only=False)) for name, cuts in self.cuts.items()], 1).astype(np.uint8)

    def ends(self, bins: np.ndarray) -> np.ndarray:
        """Where each row ends in each tree, as places in the arrays of nodes."""
        flat, starts = bins.ravel(), np.arange(0, bins.size, bins.shape[1], dtype=np.int32)[:, None]
        at, before = np.repeat(self.roots[None], len(bins), 0), None
        while before is None or (at != before).any():
            before = at
            at = self.after[at] + (flat[starts + self.asked[at]] > self.above[at])
        return at

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """``df`` with the mean of all trees."""
        shared = df.sparkSession.sparkContext.broadcast(self)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            forest = shared.value
            for part in _parts(batches, 1000):
                yield part.append_column(out, pa.array(forest.value[forest.ends(forest.binned(part))].mean(axis=1)))

        return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(out, T.DoubleType())]))


class StoredForest:
    """A fitted forest that stays in its table, as deep trees of large training sets take much memory.

    A prediction depends only on the bins that a row's features fall into.  So each group of trees scores the distinct
    combinations of bins, in blocks, and rows get the mean of all trees by their combination.
    """

    def __init__(self, cuts: dict[str, list[float]], nodes: DataFrame):
        self.cuts, self.nodes = cuts, nodes

    def cell(self) -> Column:
        """The combination of bins as one number, five bits for each feature."""
        bins = (F.size(F.filter(F.lit(list(cuts)), lambda cut: cut < F.col(name))) if cuts else F.lit(0) for name, cuts in self.cuts.items())
        return reduce(Column.__add__, (F.shiftleft(x.cast("long"), 5 * k) for k, x in enumerate(bins)))

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """``df`` with the mean of all trees."""
        cuts, places = self.cuts, 5 * np.arange(len(self.cuts))

        def score(key: tuple, nodes: pa.Table, cells: pa.Table) -> pa.Table:
            forest, numbers = Forest(cuts, nodes.to_pandas()), cells["_cell"].to_numpy()
            parts = (numbers[at:at + 5000, None] >> places & BINS - 1 for at in range(0, len(numbers), 5000))
            sums = [forest.value[forest.ends(bins.astype(np.uint8))].sum(axis=1) for bins in parts]
            return pa.table({"_cell": numbers, "trees": np.full(len(numbers), len(forest.roots)), "group": np.full(len(numbers), key[0].as_py()),
                             "sum": np.concatenate([np.empty(0), *sums])})

        rows = df.withColumn("_cell", self.cell())
        cells = rows.select("_cell").distinct()
        blocks = cells.count() // BLOCK_CELLS + 1
        group = F.floor(F.col("tree") / GROUP_TREES)
        up_to = lambda last: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long")))
        nodes = self.nodes.withColumn("group", group).withColumn("block", up_to(blocks - 1))
        cells = (cells.withColumn("block", F.pmod(F.xxhash64("_cell"), F.lit(blocks).cast("long")))
                 .withColumn("group", up_to(self.nodes.agg(F.max(group)).first()[0])))
        # A fixed number of tasks: the rows are few bytes, but much work.
        deal = lambda frame: frame.repartition(2 * df.sparkSession.sparkContext.defaultParallelism, "group", "block").groupBy("group", "block")
        sums = deal(nodes).cogroup(deal(cells)).applyInArrow(score, "_cell long, trees long, group long, sum double")
        # Added up in the order of the groups, so that the last digits are the same each time.
        total = F.aggregate(F.array_sort(F.collect_list(F.struct("group", "sum"))), F.lit(0.0), lambda so_far, x: so_far + x["sum"])
        means = sums.groupBy("_cell").agg((total / F.sum("trees")).alias(out))
        return rows.join(means, "_cell").select(*df.columns, out)


def _parts(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows))


def split_values(rows: DataFrame, features: list[str]) -> dict[str, list[float]]:
    """The values at which to split: between all values of a feature if these are few, else at its quantiles."""
    pairs = F.explode(F.array(*(F.struct(F.lit(f).alias("name"), F.col(f).alias("x")) for f in features)))
    few = rows.select(pairs.alias("pair")).select("pair.*").distinct().withColumn("nth", F.row_number().over(Window.partitionBy("name").orderBy("x")))
    values: dict[str, list[float]] = {f: [] for f in features}
    for name, x in few.where(F.col("nth") <= BINS + 1).select("name", "x").collect():
        values[name].append(x)
    shares = [k / BINS for k in range(1, BINS)]
    quantiles = rows.agg(*(F.percentile_approx(f, shares, 10_000).alias(f) for f in features)).first()
    between = lambda xs: [(a + b) / 2 for a, b in zip(xs, xs[1:])]
    return {f: between(sorted(xs)) if len(xs) <= BINS else sorted(set(quantiles[f])) for f, xs in values.items()}


def _times(keys: np.ndarray, trees: int) -> np.ndarray:
    """How often each row is in each tree's sample: Poisson numbers from hashes of the row's key and the tree."""
    x = keys[:, None] + np.arange(1, trees + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(_TIMES, (x ^ x >> np.uint64(31)) / 2.0 ** 64).astype(np.uint8)


def _sampled(batches: Iterator[pa.RecordBatch], top: Forest, kind: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sampled rows that end in nodes of a kind: places of these nodes, ascending, and the rows."""
    for part in _parts(batches, 5000):
        bins = top.binned(part)
        at = top.ends(bins)
        times = _times(part.column("_key").to_numpy().view(np.uint64), at.shape[1])
        row, tree = np.nonzero((times > 0) & (top.feature[at] == kind))
        at = at[row, tree]
        order = np.argsort(at, kind="stable")
        row, tree = row[order], tree[order]
        rows = np.empty(len(row), [("bins", np.uint8, bins.shape[1]), ("times", np.uint8), ("label", np.float64)])
        rows["bins"], rows["times"], rows["label"] = bins[row], times[row, tree], part.column("label").to_numpy()[row]
        yield at[order], rows


def _histogram(rows: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Rows, sampled rows and their sum of labels (first axis) by node, feature and bin."""
    width = rows["bins"].shape[1]
    cells = ((at[:, None] * width + np.arange(width)) * BINS + rows["bins"]).ravel()
    numbers = (None, rows["times"].astype(float), rows["times"] * rows["label"])
    return np.stack([np.bincount(cells, x if x is None else np.repeat(x, width), n * width * BINS).reshape(n, width, BINS).astype(float) for x in numbers])


def _best_splits(histogram: np.ndarray, leaf_rows: int, split_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature (or ``LEAF``) and bin after which to split each node, for the largest fall in squared error."""
    left = histogram.cumsum(axis=-1)
    total = left[..., -1:]
    right = total - left
    allowed = (left[0] >= leaf_rows) & (right[0] >= leaf_rows) & (total[0] >= split_rows)
    before = total[2] ** 2 / total[1]
    fall = np.where(allowed, left[2] ** 2 / np.maximum(left[1], 1) + right[2] ** 2 / np.maximum(right[1], 1) - before, 0.0).reshape(len(before), -1)
    best = fall.argmax(axis=1)
    found = fall[np.arange(len(best)), best] > 1e-10 * before[:, 0, 0]
    return np.where(found, best // BINS, LEAF), best % BINS


def _branch(rows: np.ndarray, root: int, depth: int, leaf_rows: int, split_rows: int) -> pd.DataFrame:
    """All nodes of the branch that starts at ``root`` with these rows."""
    todo, out = [(rows, np.zeros(len(rows), np.int64), np.array([root]))], []
    while todo:
        rows, at, nodes = todo.pop()
        if len(nodes) > 2000:                            # the histograms of a level in bounded parts
            half = len(nodes) // 2
            first = at < half
            todo += [(rows[first], at[first], nodes[:half]), (rows[~first], at[~first] - half, nodes[half:])]
            continue
        value = np.bincount(at, rows["times"] * rows["label"]) / np.bincount(at, rows["times"])
        feature, cut = np.full(len(nodes), LEAF), np.zeros(len(nodes), int)
        large = (np.bincount(at) >= split_rows) & (nodes < 1 << depth)
        if large.any():
            inside = large[at]
            feature[large], cut[large] = _best_splits(_histogram(rows[inside], (np.cumsum(large) - 1)[at[inside]], large.sum()), leaf_rows, split_rows)
        out.append(pd.DataFrame({"node": nodes, "feature": feature, "cut": cut, "value": value}))
        inner = feature >= 0
        if inner.any():
            inside = inner[at]
            rows, at = rows[inside], at[inside]
            right = rows["bins"][np.arange(len(rows)), feature[at]] > cut[at]
            todo.append((rows, 2 * (np.cumsum(inner) - 1)[at] + right, (2 * nodes[inner, None] + (0, 1)).ravel()))
    return pd.concat(out)


def _split_large(data: DataFrame, top: Forest, leaf_rows: int, split_rows: int) -> pd.DataFrame:
    """The splits of all large nodes, with rows and mean label of both sides, from histograms that Spark adds up."""
    shared, width = data.sparkSession.sparkContext.broadcast(top), len(top.cuts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = shared.value
        large = np.flatnonzero(top.feature == LARGE)
        found = np.zeros((3, len(large), width, BINS))
        for at, rows in _sampled(batches, top, LARGE):
            found += _histogram(rows, np.searchsorted(large, at), len(large))
        seen = np.flatnonzero(found[0].any(axis=(1, 2)))
        yield pa.RecordBatch.from_arrays([pa.array(top.tree[large[seen]], pa.int32()), pa.array(top.node[large[seen]]),
                                          pa.array([found[:, k].tobytes() for k in seen], pa.binary())], ["tree", "node", "histogram"])

    def split(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        histogram = sum(np.frombuffer(x).reshape(3, 1, width, BINS) for x in parts["histogram"])
        (feature,), (cut,) = _best_splits(histogram, leaf_rows, split_rows)
        sides = histogram[:, 0, max(feature, 0)]
        left, right = sides[:, :cut + 1].sum(axis=1), sides[:, cut + 1:].sum(axis=1)
        mean = lambda x: x[2] / max(x[1], 1)
        return pd.DataFrame([(*key, feature, cut, mean(left + right), left[0], mean(left), right[0], mean(right))])

    return (data.mapInArrow(count, "tree int, node bigint, histogram binary").groupBy("tree", "node")
            .applyInPandas(split, f"{NODES}, rows0 double, value0 double, rows1 double, value1 double").toPandas())


def grow(train: DataFrame, features: list[str], trees: int, depth: int, leaf_rows: int, split_rows: int, seed: int,
         branch_rows: int = BRANCH_ROWS) -> tuple[dict[str, list[float]], DataFrame]:
    """Fit trees to ``label``; returns the split values and the rows of ``NODES``.

    Leaves hold at least ``leaf_rows`` rows, and nodes under ``split_rows`` are not split.
    """
    cuts = split_values(train, features)
    data = train.select(*features, "label", F.xxhash64(F.lit(seed), *train.columns).alias("_key"))
    kind = lambda rows: np.where(rows > branch_rows, LARGE, BRANCH)
    nodes = pd.DataFrame({"tree": range(trees), "node": 1, "feature": int(kind(train.count())), "cut": 0, "value": 0.0})
    while (nodes["feature"] == LARGE).any():
        found = _split_large(data, Forest(cuts, nodes), leaf_rows, split_rows)
        inner = found[found["feature"] >= 0]
        children = [pd.DataFrame({"tree": inner["tree"], "node": 2 * inner["node"] + k, "cut": 0, "value": inner[f"value{k}"],
                                  "feature": np.where(2 * inner["node"] >= 1 << depth, LEAF, kind(inner[f"rows{k}"]))}) for k in (0, 1)]
        nodes = pd.concat([nodes[nodes["feature"] != LARGE], found[list(nodes.columns)], *children], ignore_index=True)
    shared = train.sparkSession.sparkContext.broadcast(Forest(cuts, nodes))
    kinds = [("bins", np.uint8, len(features)), ("times", np.uint8), ("label", np.float64)]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = shared.value
        for at, rows in _sampled(batches, top, BRANCH):
            places, starts = np.unique(at, return_index=True)
            parts = [rows[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(rows)])]
            yield pa.RecordBatch.from_arrays([pa.array(top.tree[places], pa.int32()), pa.array(top.node[places]), pa.array(parts, pa.binary())],
                                             ["tree", "node", "rows"])

    def finish(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        branch = _branch(np.frombuffer(b"".join(parts["rows"]), kinds), key[1], depth, leaf_rows, split_rows)
        return branch.assign(tree=key[0])[["tree", "node", "feature", "cut", "value"]]

    # A fixed number of tasks: the rows are few bytes, but much work.
    tasks = 2 * train.sparkSession.sparkContext.defaultParallelism
    branches = (data.mapInArrow(send, "tree int, node bigint, rows binary").repartition(tasks, "tree", "node")
                .groupBy("tree", "node").applyInPandas(finish, NODES))
    top = nodes[nodes["feature"] != BRANCH]
    return cuts, branches.unionByName(train.sparkSession.createDataFrame(top, NODES)) if len(top) else branches
