"""Positions and pages over large ordered results without a single-task window.

``row_number()`` over a window with no (or a very skewed) partition key sends
every row to one task.  ``sequence_by_bucket`` numbers rows inside small time
buckets in parallel, then adds the number of rows of all earlier buckets,
taken from a per-bucket count table that is tiny next to the data.  Results
are identical to a single global ``row_number()``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_by_bucket(df: DataFrame, keys: list[str], bucket: Column, order: list[Column],
                       bucket_ascending: bool, out: str) -> DataFrame:
    """1-based position of each row within ``keys`` (all rows when empty) in ``order``.

    ``bucket`` must be monotone with the first ordering column (ascending or
    descending as given), so that rows of an earlier bucket always come first.
    """
    with_b = df.withColumn("_bkt", bucket)
    local = with_b.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*keys, "_bkt").orderBy(*order)))
    # Counting reads only the key and bucket columns and is aggregated map-side, which is
    # cheaper than deriving the counts from the numbered (sorted) rows.
    counts = with_b.groupBy(*keys, "_bkt").agg(F.count(F.lit(1)).alias("_n"))
    border = F.col("_bkt").asc() if bucket_ascending else F.col("_bkt").desc()
    before = Window.partitionBy(*keys).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = local.join(offsets, on=[*keys, "_bkt"], how="inner")
    return joined.withColumn(out, (F.col("_off") + F.col("_local")).cast("long")).drop("_bkt", "_local", "_off")


def page(df: DataFrame, order: list[Column], page_number: int, limit: int) -> DataFrame:
    """Rows ``(page-1)*limit+1 .. page*limit`` of ``order`` with a ``position`` column.

    Only ``page*limit`` rows are kept by a top-k (``TakeOrderedAndProject``),
    so the full result is never sorted in one task.
    """
    if page_number < 1 or limit < 0:
        raise ValueError("page must be >= 1 and limit >= 0")
    top = df.orderBy(*order).limit(page_number * limit)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.filter(F.col("position") > (page_number - 1) * limit)


def with_totals(page_rows: DataFrame, matches: DataFrame, limit: int | None) -> DataFrame:
    """Attach the total match count (and page count) as scalar-subquery columns."""
    total = matches.agg(F.count(F.lit(1)).cast("long")).scalar()
    out = page_rows.withColumn("total", total)
    if limit is not None:
        pages = F.lit(1).cast("long") if limit == 0 else F.ceil(total / F.lit(float(limit))).cast("long")
        out = out.withColumn("total_pages", pages)
    return out
