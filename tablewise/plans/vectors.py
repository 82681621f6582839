"""Vector-pair, sparse-vector and coordinate-matrix jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions import vectors as V
from tablewise.operators import linalg
from tablewise.workspace import scratch_path, table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _pair_status(df: DataFrame):
    return (
        F.when(F.col("a").isNull() | F.col("b").isNull(), F.lit("missing vector"))
        .when(F.size("a") != F.size("b"), F.lit("unequal lengths"))
    )


def vector_add(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Element-wise float sum of equal-length a and b per pair.

    Pairs that cannot be added are written with pair_id and reason to
    ``rejects_dir`` (a new folder under the shared checkpoint folder by default).
    """
    pairs = _read(spark, data_dir, "vector_pairs")
    rejects = pairs.select("pair_id", _pair_status(pairs).alias("reason")).filter(F.col("reason").isNotNull())
    rejects.write.mode("overwrite").parquet(rejects_dir or scratch_path(spark, "vector_add_rejects"))
    ok = pairs.filter(_pair_status(pairs).isNull())
    return ok.select("pair_id", V.add_float(F.col("a"), F.col("b")).alias("total"))


def vector_add_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs that cannot be added, with the reason."""
    pairs = _read(spark, data_dir, "vector_pairs")
    return pairs.select("pair_id", _pair_status(pairs).alias("reason")).filter(F.col("reason").isNotNull())


def vector_add_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of added / rejected pairs and of float sums disagreeing with a double-precision check."""
    pairs = _read(spark, data_dir, "vector_pairs")
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    added = both & (F.size("a") == F.size("b"))
    return pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum(F.when(added, 1).otherwise(0)).cast("bigint").alias("added"),
        F.sum(F.when(both & ~added, 1).otherwise(0)).cast("bigint").alias("unequal"),
        F.sum(F.when(~both, 1).otherwise(0)).cast("bigint").alias("missing"),
        F.sum(F.when(added, F.size("a")).otherwise(0)).cast("bigint").alias("elements"),
        F.sum(F.when(added, V.float_sum_mismatches(F.col("a"), F.col("b"))).otherwise(0)).cast("bigint").alias("mismatches"),
    )


def vector_scale(spark: SparkSession, data_dir: str, c: float = 10.0) -> DataFrame:
    """a widened to double and multiplied by c."""
    return _read(spark, data_dir, "vector_pairs").select("pair_id", V.scale_double(F.col("a"), c).alias("scaled"))


def sparse_vector_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and first fault of each (size, indices, vals) sparse vector."""
    sv = _read(spark, data_dir, "sparse_vectors")
    fault = V.sparse_fault(F.col("size"), F.col("indices"), F.col("vals"))
    return sv.select(
        "vec_id", fault.isNull().alias("valid"), fault.alias("reason"),
        F.when(F.col("indices").isNotNull(), F.size("indices")).cast("int").alias("nnz"),
    )


def sparse_vectors_from_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate rows collected into one sparse vector per id."""
    return linalg.sparse_from_cells(_read(spark, data_dir, "vector_cells"))


def densify_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate vectors as dense arrays, absent positions zero."""
    return linalg.densify(_read(spark, data_dir, "vector_cells"))


def identity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity of order n = largest declared column count, as n coordinate rows."""
    n = _read(spark, data_dir, "matrix_shapes").agg(F.max("n_cols")).first()[0] or 0
    return linalg.identity(spark, int(n))


def matrix_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matrix times each of its vectors (column vector), dense over the rows."""
    return linalg.matrix_vector(
        _read(spark, data_dir, "matrix_cells"), _read(spark, data_dir, "matrix_shapes"),
        _read(spark, data_dir, "vector_cells"),
    )


def vector_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector (row vector) times its matrix, dense over the columns."""
    return linalg.vector_matrix(
        _read(spark, data_dir, "matrix_cells"), _read(spark, data_dir, "matrix_shapes"),
        _read(spark, data_dir, "vector_cells"),
    )


def matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matrix times the transpose of the next one with as many columns; the last one's next is the first."""
    shapes = _read(spark, data_dir, "matrix_shapes")
    same = Window.partitionBy("n_cols")
    following = F.coalesce(F.lead("matrix_id").over(same.orderBy("matrix_id")), F.min("matrix_id").over(same))
    pairs = shapes.select("matrix_id", following.alias("other_id"))
    return linalg.multiply_by_transposed(_read(spark, data_dir, "matrix_cells"), shapes, pairs)


def matrix_scale(spark: SparkSession, data_dir: str, c: float = 10.0) -> DataFrame:
    """Every distinct cell times c."""
    return linalg.scale(_read(spark, data_dir, "matrix_cells"), c)


def matrix_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared shape, distinct/repeated/outside/non-zero cell counts per matrix."""
    return linalg.shape_check(_read(spark, data_dir, "matrix_cells"), _read(spark, data_dir, "matrix_shapes"))


# ------------------------------------------------------------- reference SQL
# Independent statements of exact results, in DuckDB SQL over tables of the
# same names; the tests compare the jobs above with them.

IDENTITY_MATRIX_SQL = """
SELECT CAST(i AS BIGINT) AS i, CAST(i AS BIGINT) AS j, CAST(1.0 AS DOUBLE) AS value
FROM (SELECT unnest(range(0, (SELECT max(n_cols) FROM matrix_shapes))) AS i)
"""

MATRIX_SCALE_SQL = """
SELECT matrix_id, i, j, value * CAST(10.0 AS DOUBLE) AS value
FROM (SELECT DISTINCT matrix_id, i, j, value FROM matrix_cells)
"""

MATRIX_SHAPE_CHECK_SQL = """
WITH cell AS (SELECT matrix_id, i, j, count(*) AS copies, max(value) AS v FROM matrix_cells GROUP BY 1, 2, 3),
st AS (SELECT c.matrix_id, count(*) AS cells, sum(c.copies - 1) AS repeats,
              sum(CASE WHEN s.matrix_id IS NULL OR c.i < 0 OR c.i >= s.n_rows OR c.j < 0 OR c.j >= s.n_cols
                       THEN 1 ELSE 0 END) AS outside,
              sum(CASE WHEN c.v <> 0 THEN 1 ELSE 0 END) AS nonzero
       FROM cell c LEFT JOIN matrix_shapes s ON c.matrix_id = s.matrix_id GROUP BY c.matrix_id)
SELECT coalesce(s.matrix_id, st.matrix_id) AS matrix_id, s.n_rows, s.n_cols,
       CAST(coalesce(st.cells, 0) AS BIGINT) AS cells, CAST(coalesce(st.repeats, 0) AS BIGINT) AS repeats,
       CAST(coalesce(st.outside, 0) AS BIGINT) AS outside, CAST(coalesce(st.nonzero, 0) AS BIGINT) AS nonzero
FROM matrix_shapes s FULL OUTER JOIN st ON s.matrix_id = st.matrix_id
"""

MATRIX_VECTOR_SQL = """
WITH m AS (SELECT DISTINCT c.matrix_id, c.i, c.j, c.value FROM matrix_cells c
           JOIN matrix_shapes s ON c.matrix_id = s.matrix_id
           WHERE c.i >= 0 AND c.i < s.n_rows AND c.j >= 0 AND c.j < s.n_cols),
v AS (SELECT DISTINCT vector_id, matrix_id FROM vector_cells),
frame AS (SELECT v.vector_id, v.matrix_id, CAST(r AS BIGINT) AS i
          FROM v JOIN matrix_shapes s ON v.matrix_id = s.matrix_id, range(0, s.n_rows) t(r)),
sums AS (SELECT x.vector_id, m.i, sum(m.value * x.value) AS total
         FROM m JOIN vector_cells x ON m.matrix_id = x.matrix_id AND m.j = x.i GROUP BY x.vector_id, m.i)
SELECT frame.vector_id, frame.matrix_id, frame.i, coalesce(sums.total, 0.0) AS value
FROM frame LEFT JOIN sums ON frame.vector_id = sums.vector_id AND frame.i = sums.i
"""

MATRIX_PRODUCT_SQL = """
WITH m AS (SELECT DISTINCT c.matrix_id, c.i, c.j, c.value FROM matrix_cells c
           JOIN matrix_shapes s ON c.matrix_id = s.matrix_id
           WHERE c.i >= 0 AND c.i < s.n_rows AND c.j >= 0 AND c.j < s.n_cols),
p AS (SELECT matrix_id, n_rows, coalesce(lead(matrix_id) OVER (PARTITION BY n_cols ORDER BY matrix_id),
                                         min(matrix_id) OVER (PARTITION BY n_cols)) AS other_id FROM matrix_shapes),
frame AS (SELECT p.matrix_id, p.other_id, CAST(x AS BIGINT) AS i, CAST(y AS BIGINT) AS j
          FROM p JOIN matrix_shapes o ON o.matrix_id = p.other_id, range(0, p.n_rows) t(x), range(0, o.n_rows) u(y)),
sums AS (SELECT p.matrix_id, a.i, b.i AS j, sum(a.value * b.value) AS total
         FROM p JOIN m a ON a.matrix_id = p.matrix_id JOIN m b ON b.matrix_id = p.other_id AND b.j = a.j GROUP BY ALL)
SELECT frame.matrix_id, frame.other_id, frame.i, frame.j, coalesce(sums.total, 0.0) AS value
FROM frame LEFT JOIN sums ON frame.matrix_id = sums.matrix_id AND frame.i = sums.i AND frame.j = sums.j
"""

VECTOR_MATRIX_SQL = """
WITH m AS (SELECT DISTINCT c.matrix_id, c.i, c.j, c.value FROM matrix_cells c
           JOIN matrix_shapes s ON c.matrix_id = s.matrix_id
           WHERE c.i >= 0 AND c.i < s.n_rows AND c.j >= 0 AND c.j < s.n_cols),
v AS (SELECT DISTINCT vector_id, matrix_id FROM vector_cells),
frame AS (SELECT v.vector_id, v.matrix_id, CAST(r AS BIGINT) AS j
          FROM v JOIN matrix_shapes s ON v.matrix_id = s.matrix_id, range(0, s.n_cols) t(r)),
sums AS (SELECT x.vector_id, m.j, sum(x.value * m.value) AS total
         FROM m JOIN vector_cells x ON m.matrix_id = x.matrix_id AND m.i = x.i GROUP BY x.vector_id, m.j)
SELECT frame.vector_id, frame.matrix_id, frame.j, coalesce(sums.total, 0.0) AS value
FROM frame LEFT JOIN sums ON frame.vector_id = sums.vector_id AND frame.j = sums.j
"""

VECTOR_ADD_CHECK_SQL = """
SELECT CAST(count(*) AS BIGINT) AS pairs,
       CAST(sum(CASE WHEN a IS NOT NULL AND b IS NOT NULL AND len(a) = len(b) THEN 1 ELSE 0 END) AS BIGINT) AS added,
       CAST(sum(CASE WHEN a IS NOT NULL AND b IS NOT NULL AND len(a) <> len(b) THEN 1 ELSE 0 END) AS BIGINT) AS unequal,
       CAST(sum(CASE WHEN a IS NULL OR b IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing,
       CAST(sum(CASE WHEN a IS NOT NULL AND b IS NOT NULL AND len(a) = len(b) THEN len(a) ELSE 0 END) AS BIGINT)
         AS elements,
       CAST(0 AS BIGINT) AS mismatches
FROM vector_pairs
"""

VECTOR_SCALE_SQL = """
SELECT pair_id, list_transform(a, lambda x: CAST(x AS DOUBLE) * CAST(10.0 AS DOUBLE)) AS scaled FROM vector_pairs
"""

SPARSE_VECTOR_CHECK_SQL = """
WITH r AS (
  SELECT vec_id, indices,
         CASE WHEN indices IS NULL OR vals IS NULL THEN 'null'
              WHEN len(indices) <> len(vals) THEN 'length'
              WHEN len(list_filter(indices, lambda x: x IS NULL OR x < 0 OR x >= size)) > 0 THEN 'range'
              WHEN len(list_filter(range(2, len(indices) + 1), lambda k: indices[k] <= indices[k - 1])) > 0 THEN 'order'
         END AS reason
  FROM sparse_vectors)
SELECT vec_id, reason IS NULL AS valid, reason, CAST(len(indices) AS INTEGER) AS nnz FROM r
"""

DENSIFY_VECTORS_SQL = """
WITH e AS (SELECT DISTINCT vector_id, i, value FROM vector_cells),
mx AS (SELECT vector_id, max(i) AS m FROM e GROUP BY vector_id),
grid AS (SELECT mx.vector_id, CAST(k AS BIGINT) AS k FROM mx, range(0, mx.m + 1) t(k))
SELECT grid.vector_id, list(coalesce(e.value, 0.0) ORDER BY grid.k) AS dense
FROM grid LEFT JOIN e ON grid.vector_id = e.vector_id AND grid.k = e.i
GROUP BY grid.vector_id
"""

SPARSE_VECTORS_FROM_CELLS_SQL = """
WITH e AS (SELECT DISTINCT vector_id, matrix_id, i, value FROM vector_cells)
SELECT vector_id, min(matrix_id) AS matrix_id, list(CAST(i AS INTEGER) ORDER BY i) AS indices,
       list(value ORDER BY i) AS vals
FROM e GROUP BY vector_id
"""

VECTOR_ADD_SQL = """
SELECT pair_id, list_transform(range(1, len(a) + 1), lambda i: a[i] + b[i]) AS total
FROM vector_pairs WHERE a IS NOT NULL AND b IS NOT NULL AND len(a) = len(b)
"""
