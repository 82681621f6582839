"""Reproducible sampling, previews and two-way splits.

Randomness is keyed on row ids (see ``functions.keyed``), so samples and
splits never depend on partitioning.  Exact-n samples are a top-k on the
keyed uniform: each task keeps its n best rows and only those are merged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.shipping import ship_with_tasks

ship_with_tasks(__name__)


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows by a total order (planned as a per-task top-k, then a merge)."""
    return df.orderBy(*order).limit(n)


def _smallest_distinct(n: int):
    """The ``n`` smallest distinct rows of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            names = rows.column_names
            rows = (rows if best is None else pa.concat_tables([best, rows])).group_by(names).aggregate([]).select(names)
            best = rows.sort_by([(name, "ascending") for name in names]).slice(0, n).combine_chunks()
        if best is not None:
            yield from best.to_batches()

    return run


def top_n_distinct(df: DataFrame, n: int, order_cols: Sequence[str], key: str) -> DataFrame:
    """The first ``n`` distinct ``key`` rows by ascending ``order_cols``, where rows sharing
    a key are identical copies (``order_cols`` non-null, ending in a unique tie-break).

    Two passes whatever the number of copies, and no full de-duplication: each
    task keeps its ``n`` smallest distinct order keys, the n-th of them all is the
    bound, and only rows up to it are de-duplicated.  A filter on the first order
    column alone lets the scan skip what lies beyond.
    """
    spark = df.sparkSession
    keys = df.select(*order_cols)
    firsts = keys.mapInArrow(_smallest_distinct(n), keys.schema).distinct().orderBy(*order_cols).limit(n)
    last = firsts.select(F.max(F.struct(*order_cols)).alias("k")).first()["k"]
    if last is None:
        return df.limit(0)
    bound = spark.createDataFrame([tuple(last)], keys.schema)
    within = df.filter(F.col(order_cols[0]) <= bound.select(order_cols[0]).scalar()).filter(
        F.struct(*order_cols) <= bound.select(F.struct(*order_cols)).scalar()
    )
    return within.dropDuplicates([key]).orderBy(*order_cols).limit(n)


def top_n_per_group(df: DataFrame, n: int, group_cols: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows of each group by a total order.

    Spark plans ``row_number() <= n`` over a window as a group-limit: each task
    keeps at most n rows per group before the shuffle, so a hot group sends
    only n rows per task, never the whole group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n).drop("_rank")


def partition_by_predicate(predicate: Column, yes: str = "yes", no: str = "no") -> Column:
    """Side label: ``yes`` when the predicate holds, ``no`` when it is false or null."""
    return F.when(F.coalesce(predicate, F.lit(False)), F.lit(yes)).otherwise(F.lit(no))


def weighted_split(u: Column, weights: Sequence[float], names: Sequence[str]) -> Column:
    """Assign a side by cumulative normalised weights on a keyed uniform ``u``."""
    total = float(sum(weights))
    expr = None
    acc = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = (F.when(u < F.lit(acc), F.lit(name)) if expr is None
                else expr.when(u < F.lit(acc), F.lit(name)))
    return F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
