"""Order-dependent sums without funnelling a group through one task.

A window ``PARTITION BY g ORDER BY s`` puts every row of a group in one task;
when one group (a hot country, or the whole table for a global ranking) holds a
large share of the rows that task becomes the job.  ``running_totals`` instead
range-partitions on ``(g, s)`` so a hot group is spread over many tasks:

1. range-partition and sort on the group and order columns;
2. per partition, compute running sums within each group slice (Arrow batches,
   carrying the running sum across batches);
3. write that to the shared folder, so both later uses see the same
   partitioning even if an executor is lost;
4. sum each partition's group slices (at most partitions + groups rows) and
   turn them into per-slice offsets with a small window;
5. add the offsets back with a join on (partition, group).

``roc_auc`` builds exact and binned areas under the ROC curve on top of it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.shipping import ship_with_tasks
from tablewise.workspace import materialised

ship_with_tasks(__name__)


def _partition_count(df: DataFrame) -> int:
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, spark.sparkContext.defaultParallelism, 1)


def _equal(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Position by position: equal values, both null or both NaN (compared in their own type, never as doubles)."""
    same = pc.or_(pc.fill_null(pc.equal(a, b), False), pc.and_(pc.is_null(a), pc.is_null(b)))
    if pa.types.is_floating(a.type):
        same = pc.or_(same, pc.fill_null(pc.and_(pc.is_nan(a), pc.is_nan(b)), False))
    return same.to_numpy(zero_copy_only=False)


def _local_running(group_cols: list[str], order_col: str, value_cols: list[str]):
    """Per-partition running sums (exclusive) and previous order value within consecutive group slices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        last, carry = None, dict.fromkeys(value_cols, 0.0)
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            before = last or batch.slice(0, 1)

            def shifted(name: str) -> pa.Array:
                return pa.concat_arrays([before.column(name), batch.column(name).slice(0, n - 1)])

            starts = np.zeros(n, bool)
            for g in group_cols:
                starts |= ~_equal(batch.column(g), shifted(g))
            starts[0] |= last is None
            # The row at which each row's slice starts; -1 where it goes on from the batch before.
            first = np.maximum.accumulate(np.where(starts, np.arange(n), -1))
            sums = []
            for v in value_cols:
                values = batch.column(v).cast(pa.float64()).fill_null(0.0).to_numpy(zero_copy_only=False)
                running = np.cumsum(values) - values
                running = running - np.where(first >= 0, running[first], -carry[v])
                carry[v] = running[-1] + values[-1]
                sums.append(pa.array(running))
            order = shifted(order_col)
            previous = pc.if_else(pa.array(starts), pa.scalar(None, order.type), order)
            last = batch.slice(n - 1, 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *sums, previous, pa.array(np.full(n, part, np.int32))],
                [*batch.schema.names, *[f"{v}_before" for v in value_cols], f"{order_col}_before", "_part"],
            )

    return run


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<v>_before``: the sum of ``v`` over earlier rows of the same group,
    and ``<order_col>_before``: the order value of the row before (null at a group's first row).

    Rows must be unique in ``group_cols + [order_col]`` (aggregate first); the
    order is ascending with nulls first.  Adds columns only.
    """
    group_cols = list(group_cols)
    value_cols = list(value_cols)
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + [F.col(order_col).asc_nulls_first()]
    ranged = df.repartitionByRange(_partition_count(df), *keys).sortWithinPartitions(*keys)
    out_schema = T.StructType(
        list(df.schema.fields)
        + [T.StructField(f"{v}_before", T.DoubleType(), True) for v in value_cols]
        + [T.StructField(f"{order_col}_before", df.schema[order_col].dataType, True)]
        + [T.StructField("_part", T.IntegerType(), False)]
    )
    # Both uses below must see one partitioning: the written table pins it.
    local = materialised(ranged.mapInArrow(_local_running(group_cols, order_col, value_cols), out_schema), "running-totals")

    totals = local.groupBy("_part", *group_cols).agg(
        F.max(order_col).alias("_last"), *[F.sum(F.col(v).cast("double")).alias(f"_{v}_slice") for v in value_cols]
    )
    w = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialised(totals.select(
        F.col("_part").alias("_o_part"),
        *[F.col(g).alias(f"_o_{g}") for g in group_cols],
        F.max("_last").over(w).alias("_o_last"),
        *[F.coalesce(F.sum(f"_{v}_slice").over(w), F.lit(0.0)).alias(f"_{v}_offset") for v in value_cols],
    ), "running-offsets")
    cond = [F.col("_part") == F.col("_o_part")] + [
        F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in group_cols
    ]
    joined = local.join(offsets, cond, "inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"{v}_before") + F.col(f"_{v}_offset")).alias(f"{v}_before") for v in value_cols],
        F.coalesce(f"{order_col}_before", "_o_last").alias(f"{order_col}_before"),
    )


def _class_counts(df: DataFrame, group_cols: list[str], score: Column, label: Column,
                  positive, negative) -> DataFrame:
    """Per (group, score): positives and negatives.  ``negative=None`` means every other label
    (one class against the rest, for labels with more than two classes)."""
    used = df.select(*group_cols, score.alias("_score"), label.alias("_label")).filter(
        F.col("_score").isNotNull() & F.col("_label").isNotNull()
    )
    is_pos = F.col("_label") == positive
    is_neg = ~is_pos if negative is None else F.col("_label") == negative
    if negative is not None:
        used = used.filter(F.col("_label").isin(positive, negative))
    return used.groupBy(*group_cols, "_score").agg(
        F.sum(F.when(is_pos, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(is_neg, 1).otherwise(0)).cast("bigint").alias("neg"),
    )


def roc_auc(
    df: DataFrame,
    score: str | Column,
    label: str | Column,
    group_cols: Sequence[str] = (),
    positive=1,
    negative=0,
) -> DataFrame:
    """Exact area under the ROC curve per group, ties counting one half.

    Returns ``group_cols..., positives, negatives, auc``; auc is null when a
    class is absent.  Rows with a null score or another label are ignored;
    with ``negative=None`` every label other than ``positive`` is negative.
    """
    group_cols = list(group_cols)
    score_c = F.col(score) if isinstance(score, str) else score
    label_c = F.col(label) if isinstance(label, str) else label
    counts = _class_counts(df, group_cols, score_c, label_c, positive, negative)
    ranked = running_totals(counts, group_cols, "_score", ["neg"])
    area = ranked.groupBy(*group_cols).agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("_num"),
    )
    return area.select(
        *group_cols,
        "positives",
        "negatives",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_num") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
        ).alias("auc"),
    )


def roc_auc_binned(
    df: DataFrame,
    score: str | Column,
    label: str | Column,
    group_cols: Sequence[str] = (),
    num_bins: int = 1000,
    positive=1,
    negative=0,
) -> DataFrame:
    """Approximate ROC AUC from a curve down-sampled to at most ``num_bins`` points.

    Consecutive distinct scores of a group are merged into chunks of
    ``ceil(distinct / num_bins)`` scores and each chunk counts as one tied score, which is how a binned evaluator
    thins the curve.  Output as ``roc_auc``.
    """
    score_c = F.col(score) if isinstance(score, str) else score
    label_c = F.col(label) if isinstance(label, str) else label
    visible = list(group_cols)
    if not visible:
        df = df.withColumn("_all", F.lit(0))
    group_cols = visible or ["_all"]
    counts = _class_counts(df, group_cols, score_c, label_c, positive, negative).withColumn(
        "one", F.lit(1)
    )
    ranked = running_totals(counts, group_cols, "_score", ["one"])
    # Distinct scores per group, from the written running totals (no second pass over the input).
    sizes = materialised(
        ranked.groupBy(*group_cols).agg((F.max("one_before") + 1).cast("long").alias("_distinct")), "distinct-scores"
    )
    grouped = ranked.join(
        sizes.select(*[F.col(g).alias(f"_s_{g}") for g in group_cols], "_distinct"),
        [F.col(g).eqNullSafe(F.col(f"_s_{g}")) for g in group_cols],
        "inner",
    )
    chunk = F.floor(F.col("one_before") / F.ceil(F.col("_distinct") / F.lit(num_bins)))
    binned = grouped.groupBy(*group_cols, chunk.alias("_chunk")).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    # At most num_bins chunks per group: a small window.
    w = Window.partitionBy(*group_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    area = binned.withColumn("neg_before", F.coalesce(F.sum("neg").over(w), F.lit(0))).groupBy(
        *group_cols
    ).agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("_num"),
    )
    return area.select(
        *visible,
        "positives",
        "negatives",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_num") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
        ).alias("auc"),
    )
