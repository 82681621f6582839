"""Join of points with the intervals that hold them.

The range is cut into buckets.  A point lies in one bucket and an interval is
copied only to those it touches, so the join is one of equal keys and buckets,
in which a bucket that is too full is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.operators.grid_join import BLOCK_ROWS, grid_join


def _bucket(value: Column, width: int) -> Column:
    return ((value - F.pmod(value, F.lit(width))) / width).cast("bigint")


def join_on_intervals(
    points: DataFrame, intervals: DataFrame, keys: list[str], at: str, start: str, end: str,
    width: int, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Pairs of a point and an interval with equal ``keys`` and ``start <= at < end``.

    ``at``, ``start`` and ``end`` name whole-number columns; ``width`` is that of a
    bucket, best near the usual length of an interval.  Rows with a null among keys
    or bounds, and intervals that end before they start, match nothing.  Apart from
    the keys the tables share no column names, and none is named ``_bucket``.
    """
    first, last = _bucket(F.col(start), width), _bucket(F.col(end) - 1, width)
    placed = points.withColumn("_bucket", _bucket(F.col(at), width))
    touched = intervals.filter(F.col(start) < F.col(end)).withColumn("_bucket", F.explode(F.sequence(first, last)))
    pairs = grid_join(placed, touched, [*keys, "_bucket"], block_rows)
    return pairs.filter((F.col(start) <= F.col(at)) & (F.col(at) < F.col(end))).drop("_bucket")
