"""Generated tables sized by the bid and matrix tables: integer ranges, partition functions, pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.partitions import double_values, map_partitions
from tablewise.sources.bids import read_bids
from tablewise.sources.generators import integer_range, range_parts
from tablewise.workspace import table_path

RANGE_START = 1
RANGE_STEP = 1
RANGE_PARTS = 10


def _bid_rows(spark: SparkSession, data_dir: str) -> int:
    return read_bids(spark, data_dir).count()


def range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integers start .. start + N - 1 (N = stored bid rows) as a partitioned ``id`` column."""
    n = _bid_rows(spark, data_dir)
    return integer_range(spark, RANGE_START, RANGE_START + n, RANGE_STEP, range_parts(spark, n, RANGE_PARTS))


def map_partitions_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bid-sized range passed partition by partition through a doubling function."""
    n = _bid_rows(spark, data_dir)
    ids = integer_range(spark, RANGE_START, RANGE_START + n, RANGE_STEP, range_parts(spark, n, RANGE_PARTS))
    return map_partitions(ids, double_values("id", "value"), "id long, value long")


def filtered_cross_join(spark: SparkSession, data_dir: str, v: int = 3) -> DataFrame:
    """Pairs (matrix_id, j) for j in 0..v-1 passing the predicate 'j is even'.

    The right side is a small generated range, so each left row expands to
    its passing partners in place (a generator), with no cartesian product.
    """
    shapes = spark.read.parquet(table_path(data_dir, "matrix_shapes"))
    partners = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(v - 1).cast("long")), lambda j: j % 2 == 0)
    return shapes.select(F.col("matrix_id").alias("i"), F.explode(partners).alias("j"))


# ------------------------------------------------------------- reference SQL
# Independent statements of exact results, in DuckDB SQL over tables of the
# same names; the tests compare the jobs above with them.

RANGE_SCAN_SQL = "SELECT unnest(range(1, (SELECT count(*) FROM bids) + 1)) AS id"

MAP_PARTITIONS_SQL = """
SELECT id, id * 2 AS value FROM (SELECT unnest(range(1, (SELECT count(*) FROM bids) + 1)) AS id)
"""

FILTERED_CROSS_JOIN_SQL = """
SELECT matrix_id AS i, CAST(j AS BIGINT) AS j FROM matrix_shapes, range(0, 3) t(j) WHERE j % 2 = 0
"""
