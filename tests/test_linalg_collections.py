"""Coordinate-matrix products against NumPy, histogram laws and collection edge cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewise.functions import collections as C
from tablewise.functions.vectors import sparse_fault
from tablewise.operators import linalg
from tablewise.operators.profile import histogram


def test_non_square_products_match_numpy(spark):
    rng = np.random.default_rng(1)
    m = np.round(rng.normal(size=(3, 5)), 3)
    m[1, 2] = 0.0
    cells = [(7, i, j, float(m[i, j])) for i in range(3) for j in range(5) if (i, j) != (0, 0)]
    cells += [cells[3], (7, 3, 0, 99.0)]  # a repeated row and a cell outside the shape
    m[0, 0] = 0.0
    x_col = np.array([1.0, 0.0, 2.0, -1.0, 0.5])
    x_row = np.array([2.0, -3.0, 0.0])
    vec = [(1, 7, i, float(v)) for i, v in enumerate(x_col) if v != 0.0] + [(1, 7, 9, 5.0)]
    vec += [(2, 7, i, float(v)) for i, v in enumerate(x_row) if v != 0.0]
    cells_df = spark.createDataFrame(cells, "matrix_id long, i long, j long, value double")
    shapes = spark.createDataFrame([(7, 3, 5)], "matrix_id long, n_rows long, n_cols long")
    vec_df = spark.createDataFrame(vec, "vector_id long, matrix_id long, i long, value double")
    mv = {(r["vector_id"], r["i"]): r["value"] for r in linalg.matrix_vector(cells_df, shapes, vec_df).collect()}
    assert [mv[(1, i)] for i in range(3)] == pytest.approx(list(m @ x_col))
    vm = {(r["vector_id"], r["j"]): r["value"] for r in linalg.vector_matrix(cells_df, shapes, vec_df).collect()}
    assert [vm[(2, j)] for j in range(5)] == pytest.approx(list(x_row @ m))
    check = linalg.shape_check(cells_df, shapes).first()
    assert (check["cells"], check["repeats"], check["outside"]) == (15, 1, 1)


def test_identity_leaves_vector_unchanged(spark):
    eye = linalg.identity(spark, 4).withColumn("matrix_id", F.lit(1).cast("long"))
    shapes = spark.createDataFrame([(1, 4, 4)], "matrix_id long, n_rows long, n_cols long")
    vec = spark.createDataFrame([(5, 1, 0, 1.5), (5, 1, 3, -2.0)], "vector_id long, matrix_id long, i long, value double")
    out = {r["i"]: r["value"] for r in linalg.matrix_vector(eye, shapes, vec).collect()}
    assert out == {0: 1.5, 1: 0.0, 2: 0.0, 3: -2.0}


def test_histogram_laws(spark):
    rows = [("a", float(v)) for v in [0, 1, 2, 3, 10]] + [("const", 4.0)] * 3 + [("a", None), ("a", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    out = histogram(df, "v", ["g"], 20).collect()
    a = sorted((r for r in out if r["g"] == "a"), key=lambda r: r["bin"])
    assert len(a) == 20 and sum(r["count"] for r in a) == 5
    assert a[-1]["count"] == 1 and a[-1]["high"] == 10.0 and a[0]["low"] == 0.0
    const = [r for r in out if r["g"] == "const"]
    assert sum(r["count"] for r in const) == 3 and [r["count"] for r in const if r["bin"] == 1] == [3]


def test_collection_edge_cases(spark):
    df = spark.createDataFrame(
        [(1, [1, 2, 3, 4, 5, 6, 7, 8], ["a", "b"]), (2, [], []), (3, None, None), (4, [5, None, 5], ["x"])],
        "id int, xs array<int>, tags array<string>",
    )
    got = {r["id"]: r for r in df.select(
        "id",
        C.range_exclusive(F.array_min("xs"), F.array_max("xs"), 3).alias("seq"),
        C.zip_shortest(F.col("xs"), F.col("tags")).alias("z"),
        C.drop_first(F.col("xs"), 5).alias("rest"),
        C.fold_sum(F.col("xs")).alias("total"),
        C.set_at(F.col("xs"), 2, 30).alias("set"),
        C.distinct_sorted(F.col("xs")).alias("d"),
        C.keep_even(F.col("xs")).alias("ev"),
    ).collect()}
    assert got[1]["seq"] == [1, 4, 7] and got[1]["rest"] == [6, 7, 8] and got[1]["total"] == 36
    assert [tuple(p) for p in got[1]["z"]] == [(1, "a"), (2, "b")]
    assert got[1]["set"] == [1, 2, 30, 4, 5, 6, 7, 8] and got[1]["ev"] == [2, 4, 6, 8]
    assert got[2]["seq"] is None and got[2]["z"] == [] and got[2]["rest"] == [] and got[2]["total"] == 0
    assert all(got[3][k] is None for k in ["seq", "z", "rest", "total", "set", "d"])
    assert got[4]["total"] is None and got[4]["d"] == [5] and got[4]["seq"] == []


def test_map_put_replaces_and_lookup_defaults(spark):
    df = spark.createDataFrame([({1: "one", 2: "old", 10: None},), ({},), (None,)], "m map<int,string>")
    got = df.select(C.map_put(F.col("m"), 2, "two").alias("u"), C.map_get_or_default(F.col("m"), 10, "Not found").alias("d")).collect()
    assert got[0]["u"] == {1: "one", 2: "two", 10: None} and got[0]["d"] is None
    assert got[1]["u"] == {2: "two"} and got[1]["d"] == "Not found"
    assert got[2]["d"] is None


def test_sparse_fault_order(spark):
    df = spark.createDataFrame(
        [(5, [1, 3], [1.0, 2.0]), (5, [1, 5], [1.0, 2.0]), (5, [3, 1], [1.0, 2.0]), (5, [1, 1], [1.0, 2.0]),
         (5, [1], [1.0, 2.0]), (5, None, [1.0]), (5, [], [])],
        "size int, indices array<int>, vals array<double>",
    )
    got = [r[0] for r in df.select(sparse_fault(F.col("size"), F.col("indices"), F.col("vals"))).collect()]
    assert got == [None, "range", "order", "order", "length", "null", None]


def test_long_values_keeps_a_column_that_is_also_unpivoted(spark):
    from tablewise.operators.features import long_values

    df = spark.createDataFrame([(1, "a", 5), (2, None, 6)], "id long, c1 string, c2 int")
    rows = sorted(map(tuple, long_values(df, ["c1", "c2"], ["id", "c1"]).collect()), key=repr)
    assert rows == sorted([(1, "a", "c1", "a"), (1, "a", "c2", "5"), (2, None, "c1", None), (2, None, "c2", "6")], key=repr)
