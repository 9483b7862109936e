"""What each of several filters removes from a corpus, for every order in which they could be applied.

A document is described by its mask: the set of filters that it fails.  For an order of the filters, it
is removed by the first one in its mask.  All orders that share the filters up to that one are neighbours
in the dictionary's order, so their ranks (Lehmer codes) form an interval.  Documents are counted by mask
once; each count is then added where an interval begins and taken off where it ends, and a running sum
over the ranks gives what every filter removes at every step of every order.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.llm.texts import materialize
from tracelake.session import ensure_utc

LETTERS = "ABCDE"
BETWEEN_BLANKS = r"[\x20\x09-\x0D]+"
MEASURES = ("removed", "good_lost", "toxic_lost")


def order_rank(prefix: str, letters: str = LETTERS) -> int:
    """Rank, among all orders of ``letters`` in the dictionary's order, of the first that begins with ``prefix``."""
    left, rank = sorted(letters), 0
    for letter in prefix:
        rank += left.index(letter) * factorial(len(left) - 1)
        left.remove(letter)
    return rank


def removal_intervals(letters: str = LETTERS) -> list[tuple[int, int, int, int]]:
    """(mask, step, first, end): the orders with ranks from ``first`` to before ``end`` remove documents of ``mask`` at ``step``."""
    bit = {letter: 1 << k for k, letter in enumerate(letters)}
    rows = []
    for step in range(1, len(letters) + 1):
        for prefix in map("".join, permutations(letters, step)):
            first, width = order_rank(prefix, letters), factorial(len(letters) - step)
            *earlier, last = (bit[letter] for letter in prefix)
            rows += [(mask, step, first, first + width) for mask in range(1 << len(letters)) if mask & last and not mask & sum(earlier)]
    return rows


def text_failures(text: Column) -> list[Column]:
    """Does a text fail the filters that look at it alone?

    They are: under 100 words; fewer than 80 distinct words in 100; more than 10 capitals (A-Z) in 100
    characters; any of ``#$%&*|``.  Words stand between ASCII blanks.  Null counts as the empty text.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, BETWEEN_BLANKS), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [F.size(words) < 100, 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            100 * capitals > 10 * F.length(text), text.rlike("[#$%&*|]")]


def failure_masks(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """(part, mask, good, toxic) of every document; bit k of ``mask`` is set if it fails filter k.

    The last filter removes texts that are identical to that of any smaller id in the whole table.  Rows
    without id, and all rows that repeat a text's smallest id, pass it.  A null part is the empty one.
    ``good`` and ``toxic`` tell whether any label row of the id says so.
    """
    mask = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(text_failures(F.col(text_col)))), F.lit(0))
    rows = materialize(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), mask.alias("mask"),
                                   F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest")))
    # Equal texts are reduced to their smallest id before any shuffle, and rows find it by text and id, so
    # thousands of copies of one text never meet in one task.
    first = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    marked = (labels.where("quality = 1 OR toxic = 1").groupBy(F.col(id_col).alias("id"))
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    copied = F.when(F.col("first").isNull() & F.col("id").isNotNull(), 1 << len(LETTERS) - 1).otherwise(0)
    return rows.join(first, ["digest", "id"], "left").join(marked, "id", "left").select(
        "part", (F.col("mask") + copied).alias("mask"), *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))


def audit_orders(masks: DataFrame, letters: str = LETTERS) -> DataFrame:
    """One row per part, order of the filters and step, with counts of documents of the part.

    ``kept`` is what is left after the step and ``removed`` what it removes; ``redundant`` documents fail
    its filter but are gone already, and ``unique_fails`` fail no other one.  ``good_lost`` and
    ``toxic_lost`` count labelled documents among the removed.  ``shapley`` sums what the filter removes
    over all orders, so shares of it are fair shares of all that the filters remove together.  An empty
    table has no parts and gives no rows.
    """
    spark, n = masks.sparkSession, len(letters)
    ensure_utc(spark)
    counts = materialize(masks.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost")))

    # Both tables depend on the number of filters alone: 840 intervals and 600 steps for five filters.
    intervals = spark.createDataFrame(removal_intervals(letters), "mask int, step int, first int, end int")
    steps = spark.createDataFrame([(rank, "".join(order), step, order[step - 1], letters.index(order[step - 1])) for rank, order
                                   in enumerate(permutations(sorted(letters))) for step in range(1, n + 1)],
                                  "rank int, filter_order string, step int, letter string, bit int")

    ends = F.explode(F.array(F.struct(F.col("first").alias("rank"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("rank"), F.lit(-1).alias("sign"))))
    changes = (counts.join(F.broadcast(intervals), "mask").select("part", "step", ends.alias("at"), *MEASURES)
               .groupBy("part", "step", F.col("at.rank").alias("rank")).agg(*(F.sum(F.col("at.sign") * F.col(m)).alias(m) for m in MEASURES)))

    alone = lambda bit: F.sum(F.when(F.col("mask") == F.lit(1 << bit), F.col("removed")).otherwise(0))
    fails = lambda bit: F.sum(F.when(F.col("mask").bitwiseAND(F.lit(1 << bit)) != 0, F.col("removed")).otherwise(0))
    parts = counts.groupBy("part").agg(F.sum("removed").alias("documents"), F.array(*map(alone, range(n))).alias("alone"), F.array(*map(fails, range(n))).alias("fails"))
    grid = parts.withColumn("step_of", F.explode(F.array(*(F.lit(k) for k in range(1, n + 1))))).join(F.broadcast(steps), F.col("step_of") == F.col("step")).drop("step_of")

    up_to_rank = Window.partitionBy("part", "step").orderBy("rank")
    up_to_step = Window.partitionBy("part", "rank").orderBy("step")
    rows = grid.join(changes, ["part", "step", "rank"], "left")
    rows = rows.withColumns({m: F.sum(F.coalesce(m, F.lit(0))).over(up_to_rank) for m in MEASURES})
    at = lambda counts: F.get(counts, F.col("bit"))
    return rows.select(
        "part", "filter_order", "step", (F.col("documents") - F.sum("removed").over(up_to_step)).alias("kept"), "removed",
        (at("fails") - F.col("removed")).alias("redundant"), at("alone").alias("unique_fails"), "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "letter")).alias("shapley"))
