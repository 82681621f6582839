"""Sparse linear algebra on coordinate tables ``(matrix_id, i, j, value)``.

Matrices and vectors stay in coordinate form: a product is an equi-join on
the shared index followed by a grouped sum, so work spreads over all tasks
by (matrix, index) and no matrix is ever materialised densely in one place.
Dense outputs (every row/column index of the declared shape) come from the
small shape table, exploded per vector, then left-joined to the sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.grid_join import BLOCK_ROWS, grid_join
from tablewise.workspace import materialised


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One row per (matrix_id, i, j); repeated rows are identical copies."""
    return cells.dropDuplicates(["matrix_id", "i", "j"])


def cells_in_shape(cells: DataFrame, shapes: DataFrame) -> DataFrame:
    """Distinct cells inside their matrix's declared shape (cells of undeclared matrices dropped)."""
    s = shapes.select("matrix_id", "n_rows", "n_cols")
    joined = distinct_cells(cells).join(s, "matrix_id", "inner")
    return joined.filter(
        (F.col("i") >= 0) & (F.col("i") < F.col("n_rows")) & (F.col("j") >= 0) & (F.col("j") < F.col("n_cols"))
    ).select("matrix_id", "i", "j", "value")


def identity(spark: SparkSession, n: int) -> DataFrame:
    """n x n identity: n rows (i, i, 1.0)."""
    return spark.range(0, n).select(F.col("id").alias("i"), F.col("id").alias("j"), F.lit(1.0).alias("value"))


def scale(cells: DataFrame, c: float) -> DataFrame:
    """Every distinct cell's value times ``c`` (zero cells kept)."""
    return distinct_cells(cells).select("matrix_id", "i", "j", (F.col("value") * F.lit(float(c))).alias("value"))


def _dense_frame(vectors: DataFrame, shapes: DataFrame, length_col: str, index_name: str) -> DataFrame:
    s = shapes.select("matrix_id", length_col)
    ids = vectors.select("vector_id", "matrix_id").distinct()
    return ids.join(s, "matrix_id", "inner").select(
        "vector_id", "matrix_id",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col(length_col) - 1)).alias(index_name),
    ).filter(F.col(length_col) > 0)


def matrix_vector(cells: DataFrame, shapes: DataFrame, vectors: DataFrame) -> DataFrame:
    """``vector_id, matrix_id, i, value`` = sum_j M[i, j] x[j] for every row i of the shape."""
    m = cells_in_shape(cells, shapes)
    x = vectors.dropDuplicates(["vector_id", "i"]).select(
        "vector_id", "matrix_id", F.col("i").alias("j"), F.col("value").alias("x")
    )
    sums = m.join(x, ["matrix_id", "j"], "inner").groupBy("vector_id", "i").agg(
        F.sum(F.col("value") * F.col("x")).alias("_sum")
    )
    frame = _dense_frame(vectors, shapes, "n_rows", "i")
    return frame.join(sums, ["vector_id", "i"], "left").select(
        "vector_id", "matrix_id", "i", F.coalesce("_sum", F.lit(0.0)).alias("value")
    )


def vector_matrix(cells: DataFrame, shapes: DataFrame, vectors: DataFrame) -> DataFrame:
    """``vector_id, matrix_id, j, value`` = sum_i x[i] M[i, j] for every column j of the shape."""
    m = cells_in_shape(cells, shapes)
    x = vectors.dropDuplicates(["vector_id", "i"]).select("vector_id", "matrix_id", "i", F.col("value").alias("x"))
    sums = m.join(x, ["matrix_id", "i"], "inner").groupBy("vector_id", "j").agg(
        F.sum(F.col("x") * F.col("value")).alias("_sum")
    )
    frame = _dense_frame(vectors, shapes, "n_cols", "j")
    return frame.join(sums, ["vector_id", "j"], "left").select(
        "vector_id", "matrix_id", "j", F.coalesce("_sum", F.lit(0.0)).alias("value")
    )


def multiply_by_transposed(cells: DataFrame, shapes: DataFrame, pairs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``matrix_id, other_id, i, j, value`` of each matrix times the transpose of its partner, zeros included.

    ``pairs`` has one ``other_id`` per ``matrix_id``, with equally many columns.  Cells
    meet on their common column; one that is very dense in both is spread over tasks.
    """
    # Every matrix stands on both sides, so its distinct cells are found once and kept.
    m = materialised(cells_in_shape(cells, shapes), "cells-in-shape")
    left = m.join(pairs, "matrix_id").select("matrix_id", F.col("j").alias("k"), "i", F.col("value").alias("a"))
    right = m.withColumnRenamed("matrix_id", "other_id").join(pairs, "other_id").select(
        "matrix_id", F.col("j").alias("k"), F.col("i").alias("j"), F.col("value").alias("b"))
    sums = grid_join(left, right, ["matrix_id", "k"], block_rows).groupBy("matrix_id", "i", "j").agg(F.sum(F.col("a") * F.col("b")).alias("_sum"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    others = shapes.select(F.col("matrix_id").alias("other_id"), F.col("n_rows").alias("other_rows"))
    frame = (pairs.join(shapes.select("matrix_id", "n_rows"), "matrix_id").join(others, "other_id").filter("n_rows > 0 AND other_rows > 0")
             .withColumn("i", every("n_rows")).withColumn("j", every("other_rows")))
    return frame.join(sums, ["matrix_id", "i", "j"], "left").select(
        "matrix_id", "other_id", "i", "j", F.coalesce("_sum", F.lit(0.0)).alias("value"))


def shape_check(cells: DataFrame, shapes: DataFrame) -> DataFrame:
    """Per matrix: declared shape, distinct cells, repeated rows, cells outside the shape, non-zeros."""
    per_cell = cells.groupBy("matrix_id", "i", "j").agg(
        F.count(F.lit(1)).alias("_copies"), F.max("value").alias("_value")
    )
    s = shapes.select(F.col("matrix_id").alias("_m"), F.col("n_rows").alias("_r"), F.col("n_cols").alias("_c"))
    located = per_cell.join(s, per_cell["matrix_id"] == s["_m"], "left")
    outside = (F.col("_r").isNull() | (F.col("i") < 0) | (F.col("i") >= F.col("_r"))
               | (F.col("j") < 0) | (F.col("j") >= F.col("_c")))
    stats = located.groupBy("matrix_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum(F.col("_copies") - 1).alias("repeats"),
        F.sum(F.when(outside, 1).otherwise(0)).alias("outside"),
        F.sum(F.when(F.col("_value") != 0.0, 1).otherwise(0)).alias("nonzero"),
    )
    joined = shapes.select("matrix_id", "n_rows", "n_cols").join(stats, "matrix_id", "full_outer")
    return joined.select(
        "matrix_id", "n_rows", "n_cols",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["cells", "repeats", "outside", "nonzero"]],
    )


def sparse_from_cells(vectors: DataFrame) -> DataFrame:
    """``vector_id, matrix_id, indices, vals``: one sparse vector per id, indices ascending."""
    entries = vectors.dropDuplicates(["vector_id", "i"])
    grouped = entries.groupBy("vector_id").agg(
        F.first("matrix_id").alias("matrix_id"),
        F.array_sort(F.collect_list(F.struct(F.col("i").cast("int").alias("i"), F.col("value").alias("v")))).alias("_e"),
    )
    return grouped.select(
        "vector_id", "matrix_id",
        F.transform("_e", lambda e: e["i"]).alias("indices"),
        F.transform("_e", lambda e: e["v"]).alias("vals"),
    )


def densify(vectors: DataFrame) -> DataFrame:
    """``vector_id, dense``: length max(i) + 1, absent positions 0.0."""
    entries = vectors.dropDuplicates(["vector_id", "i"])
    grouped = entries.groupBy("vector_id").agg(F.array_sort(F.collect_list(F.struct("i", "value"))).alias("_cells"))

    def with_gap(cell: Column, at: Column) -> Column:
        """The zeros since the cell before, then the cell's value."""
        before = F.when(at == 0, F.lit(-1).cast("long")).otherwise(F.get(F.col("_cells"), at - 1).getField("i"))
        zeros = F.array_repeat(F.lit(0.0), (cell.getField("i") - before - 1).cast("int"))
        return F.concat(zeros, F.array(F.coalesce(cell.getField("value"), F.lit(0.0))))

    return grouped.select("vector_id", F.flatten(F.transform("_cells", with_gap)).alias("dense"))
