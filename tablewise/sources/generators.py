"""Generated tables sized by real tables: integer ranges and labelled point sets.

Each generated row depends only on its id and the parameters (keyed
randomness), never on partitioning; ``spark.range`` spreads ids over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.keyed import keyed_normal


def range_parts(spark: SparkSession, n: int, minimum: int | None = None, rows_per_part: int = 1_000_000) -> int:
    """Partitions for n generated rows: about ``rows_per_part`` each, at least ``minimum``
    (default: the cluster's parallelism)."""
    floor = spark.sparkContext.defaultParallelism if minimum is None else minimum
    return max(floor, -(-n // rows_per_part), 1)


def integer_range(spark: SparkSession, start: int, end: int, step: int = 1, parts: int | None = None) -> DataFrame:
    """``id`` from start up to (not including) end by step; step 0 is an error."""
    if step == 0:
        raise ValueError("step must not be 0")
    n = max(0, -(-(end - start) // step))
    return spark.range(start, end, step, parts or range_parts(spark, n))


def ramp_points(spark: SparkSession, n: int, dims: int = 2, scale: float = 0.7, threshold: int = 50) -> DataFrame:
    """``id, features, label``: every coordinate is id * scale; label 0 below ``threshold``."""
    ids = spark.range(1, n + 1, 1, range_parts(spark, n))
    x = F.col("id").cast("double") * F.lit(float(scale))
    return ids.select(
        "id",
        F.array_repeat(x, dims).alias("features"),
        F.when(F.col("id") < threshold, 0).otherwise(1).cast("int").alias("label"),
    )


def gaussian_points(spark: SparkSession, n: int, dims: int = 2, scale: float = 0.7, seed: int = 42) -> DataFrame:
    """``id, features, label``: label = id parity; coordinate d = N(0, 1) + label * scale."""
    ids = spark.range(1, n + 1, 1, range_parts(spark, n))
    label = (F.col("id") % 2).cast("int")
    feats = [
        keyed_normal(F.col("id"), seed, f"g{d}a", f"g{d}b") + label.cast("double") * F.lit(float(scale))
        for d in range(1, dims + 1)
    ]
    return ids.select("id", F.array(*feats).alias("features"), label.alias("label"))
