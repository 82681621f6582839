"""Array, map and struct jobs over list rows: each is one projection, no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions import collections as C
from tablewise.workspace import table_path


def read_int_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "int_lists"))


def array_range(spark: SparkSession, data_dir: str, step: int = 3) -> DataFrame:
    """Per list: min, min + step, ... below max of its non-null elements."""
    df = read_int_lists(spark, data_dir)
    lo, hi = C.array_min_max(F.col("xs"))
    return df.select("list_id", C.range_exclusive(lo, hi, step).cast("array<int>").alias("seq"))


def array_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element doubled (nulls stay null)."""
    return read_int_lists(spark, data_dir).select("list_id", C.double_each(F.col("xs")).alias("doubled"))


def array_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Even elements, in order."""
    return read_int_lists(spark, data_dir).select("list_id", C.keep_even(F.col("xs")).alias("evens"))


def array_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """xs and tags paired by position up to the shorter one."""
    return read_int_lists(spark, data_dir).select(
        "list_id", C.zip_shortest(F.col("xs"), F.col("tags")).alias("pairs")
    )


def array_drop(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """xs without its first n elements."""
    return read_int_lists(spark, data_dir).select("list_id", C.drop_first(F.col("xs"), n).alias("rest"))


def array_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-fold sum of xs from 0 as bigint."""
    return read_int_lists(spark, data_dir).select("list_id", C.fold_sum(F.col("xs")).alias("total"))


def array_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner arrays of nested concatenated in order."""
    return read_int_lists(spark, data_dir).select("list_id", C.flatten_one(F.col("nested")).alias("flat"))


def array_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each inner array doubled, then concatenated."""
    return read_int_lists(spark, data_dir).select(
        "list_id", C.flat_map_double(F.col("nested")).alias("doubled_flat")
    )


def array_get_set(spark: SparkSession, data_dir: str, position: int = 2, value: int = 30) -> DataFrame:
    """Element at a zero-based position, and xs with that element replaced."""
    return read_int_lists(spark, data_dir).select(
        "list_id", C.get_at(F.col("xs"), position).alias("at_p"),
        C.set_at(F.col("xs"), position, value).alias("replaced"),
    )


def array_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null elements, ascending."""
    return read_int_lists(spark, data_dir).select("list_id", C.distinct_sorted(F.col("xs")).alias("distinct_values"))


def map_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key 1's value, key 10's value or 'Not found', and codes with key 2 set to 'two'."""
    m = F.col("codes")
    return read_int_lists(spark, data_dir).select(
        "list_id",
        F.when(m.isNull(), F.lit(None)).otherwise(F.try_element_at(m, F.lit(1))).alias("at_1"),
        C.map_get_or_default(m, 10, "Not found").alias("at_10"),
        F.when(m.isNull(), F.lit(None)).otherwise(C.map_put(m, 2, "two")).alias("updated"),
    )


def struct_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """A record (id, n, first_tag) per list, and its fields read back out."""
    df = read_int_lists(spark, data_dir)
    n = F.when(F.col("xs").isNull(), F.lit(None)).otherwise(F.size("xs")).cast("int")
    rec = F.struct(F.col("list_id").alias("id"), n.alias("n"), F.get(F.col("tags"), 0).alias("first_tag"))
    packed = df.select("list_id", rec.alias("rec"))
    return packed.select("list_id", "rec", F.col("rec.n").alias("n"), F.col("rec.first_tag").alias("first_tag"))


def prefix_strings(spark: SparkSession, data_dir: str, prefix: str = "tag") -> DataFrame:
    """'tag_' + each tag, nulls kept."""
    return read_int_lists(spark, data_dir).select("list_id", C.prefix_each(F.col("tags"), prefix).alias("prefixed"))


def collection_tour(spark: SparkSession, data_dir: str) -> DataFrame:
    """All collection operations side by side, one row per list.

    Ranges, maps (doubling), filters (evens), zips, folds (sums), sets
    (distinct values), options (map lookups with a default) and flattening,
    applied to every list row.
    """
    df = read_int_lists(spark, data_dir)
    lo, hi = C.array_min_max(F.col("xs"))
    return df.select(
        "list_id",
        C.range_exclusive(lo, hi, 3).cast("array<int>").alias("seq"),
        C.double_each(F.col("xs")).alias("doubled"),
        C.keep_even(F.col("xs")).alias("evens"),
        F.size(C.zip_shortest(F.col("xs"), F.col("tags"))).alias("zipped_pairs"),
        C.fold_sum(F.col("xs")).alias("total"),
        C.distinct_sorted(F.col("xs")).alias("distinct_values"),
        C.map_get_or_default(F.col("codes"), 10, "Not found").alias("at_10"),
        C.flatten_one(F.col("nested")).alias("flat"),
    )


# ------------------------------------------------------------- reference SQL
# Independent statements of exact results, in DuckDB SQL over tables of the
# same names; the tests compare the jobs above with them.

ARRAY_RANGE_SQL = """
SELECT list_id, CAST(range(list_min(xs), list_max(xs), 3) AS INTEGER[]) AS seq FROM int_lists
"""

ARRAY_MAP_SQL = "SELECT list_id, list_transform(xs, lambda x: x * 2) AS doubled FROM int_lists"

ARRAY_FILTER_SQL = "SELECT list_id, list_filter(xs, lambda x: x % 2 = 0) AS evens FROM int_lists"

ARRAY_DROP_SQL = """
SELECT list_id, CASE WHEN len(xs) <= 5 THEN CAST([] AS INTEGER[]) ELSE list_slice(xs, 6, len(xs)) END AS rest
FROM int_lists
"""

ARRAY_FOLD_SQL = """
SELECT list_id,
       CAST(CASE WHEN xs IS NULL THEN NULL
                 WHEN list_count(xs) < len(xs) THEN NULL
                 ELSE coalesce(list_sum(xs), 0) END AS BIGINT) AS total
FROM int_lists
"""

ARRAY_FLATTEN_SQL = """
SELECT list_id,
       CASE WHEN nested IS NULL OR len(list_filter(nested, lambda a: a IS NULL)) > 0 THEN NULL
            ELSE flatten(nested) END AS flat
FROM int_lists
"""

ARRAY_FLAT_MAP_SQL = """
SELECT list_id,
       CASE WHEN nested IS NULL OR len(list_filter(nested, lambda a: a IS NULL)) > 0 THEN NULL
            ELSE flatten(list_transform(nested, lambda a: list_transform(a, lambda x: x * 2))) END AS doubled_flat
FROM int_lists
"""

ARRAY_GET_SET_SQL = """
SELECT list_id, xs[3] AS at_p,
       CASE WHEN xs IS NULL THEN NULL
            ELSE list_transform(range(1, len(xs) + 1), lambda i: CASE WHEN i = 3 THEN 30 ELSE xs[i] END) END AS replaced
FROM int_lists
"""

ARRAY_DISTINCT_SQL = "SELECT list_id, list_sort(list_distinct(xs)) AS distinct_values FROM int_lists"

PREFIX_STRINGS_SQL = "SELECT list_id, list_transform(tags, lambda t: 'tag_' || t) AS prefixed FROM int_lists"

MAP_LOOKUP_SQL = """
SELECT list_id,
       CASE WHEN codes IS NULL THEN NULL ELSE codes[1] END AS at_1,
       CASE WHEN codes IS NULL THEN NULL
            WHEN list_contains(map_keys(codes), 10) THEN codes[10] ELSE 'Not found' END AS at_10,
       CASE WHEN codes IS NULL THEN NULL
            ELSE map_concat(map_from_entries(list_filter(map_entries(codes), lambda e: e.key <> 2)),
                            MAP {2: 'two'}) END AS updated
FROM int_lists
"""
