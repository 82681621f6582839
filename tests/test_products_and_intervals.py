"""Matrix products against NumPy and AUC intervals against plain resampling; all values are made up for the test."""

import hashlib
import math
import time

import numpy as np
import pytest

from tablewise.operators import linalg
from tablewise.operators.bootstrap import auc_intervals, resample_counts
from tablewise.operators.linalg import multiply_by_transposed


@pytest.mark.parametrize("block_rows", [4, 20_000])
def test_products_equal_numpy(spark, block_rows):
    rng = np.random.default_rng(4)
    a, b, c = rng.integers(-3, 4, (7, 30)) * 0.5, rng.integers(-3, 4, (12, 30)) * 0.5, np.zeros((2, 30))
    a[:, 1:] *= rng.random((7, 29)) < 0.2  # column 0 is dense in both
    b[:, 1:] *= rng.random((12, 29)) < 0.2
    matrices = {1: a, 2: b, 3: c}
    cells = [(m, int(i), int(j), float(x[i, j])) for m, x in matrices.items() for i, j in zip(*np.nonzero(x))]
    cells += cells[:5] + [(1, 7, 0, 9.0), (2, 0, 30, 9.0), (9, 0, 0, 1.0)]
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    found = multiply_by_transposed(frame(cells, "matrix_id long, i long, j long, value double"),
                                   frame([(m, *x.shape) for m, x in matrices.items()], "matrix_id long, n_rows long, n_cols long"),
                                   frame([(1, 2), (2, 3), (3, 3)], "matrix_id long, other_id long"), block_rows).collect()
    expected = {(m, o, i, j): v for m, o in ((1, 2), (2, 3), (3, 3)) for (i, j), v in np.ndenumerate(matrices[m] @ matrices[o].T)}
    assert len(found) == len(expected) and all(r.value == pytest.approx(expected[r.matrix_id, r.other_id, r.i, r.j]) for r in found)


def test_both_sides_of_a_product_share_the_distinct_cells(spark, monkeypatch):
    cells = spark.createDataFrame([(1, 0, 0, 2.0), (1, 0, 0, 2.0), (1, 1, 0, 3.0), (1, 5, 0, 1.0)], "matrix_id long, i long, j long, value double")
    shapes, pairs = spark.createDataFrame([(1, 2, 1)], "matrix_id long, n_rows long, n_cols long"), spark.createDataFrame([(1, 1)], "matrix_id long, other_id long")
    plans, join = [], linalg.grid_join
    monkeypatch.setattr(linalg, "grid_join", lambda *sides, **more: plans.extend(s._jdf.queryExecution().executedPlan().toString() for s in sides[:2]) or join(*sides, **more))
    found = multiply_by_transposed(cells, shapes, pairs).collect()
    assert sorted((r.i, r.j, r.value) for r in found) == [(0, 0, 4.0), (0, 1, 6.0), (1, 0, 6.0), (1, 1, 9.0)]
    assert len(plans) == 2 and not any("HashAggregate" in plan or "SortAggregate" in plan for plan in plans)


def plain_interval(rows, resamples=20, outside=1):
    def count(key, r):
        u = (int(hashlib.md5(f"42:{key}:resample:{r}".encode()).hexdigest()[:13], 16) + 0.5) / 2 ** 52
        return next(k for k in range(50) if u < sum(math.exp(-1) / math.factorial(j) for j in range(k + 1)))

    def auc(weights):
        sides = [[(s, w) for (_, s, y), w in zip(rows, weights) if y == label and w] for label in (1, 0)]
        total = sum(w for _, w in sides[0]) * sum(w for _, w in sides[1])
        return sum(w * v * (0.5 if s == t else s > t) for s, w in sides[0] for t, v in sides[1]) / total if total else None

    drawn = [auc([count(key, r) for key, *_ in rows]) for r in range(1, resamples + 1)]
    low, high = (None, None) if None in drawn else (sorted(drawn)[outside], sorted(drawn)[-1 - outside])
    return len(rows), auc([1] * len(rows)), low, high


@pytest.mark.parametrize("parts", [1, 6])
def test_intervals_equal_plain_resampling(spark, parts):
    groups = {"a": [(i, (i * 7 % 11) / 10, int(i * 5 % 7 < 3)) for i in range(90)], "b": [(i, i / 10, i % 2) for i in range(3)], "c": [(1, 0.5, 1)]}
    rows = spark.createDataFrame([(g, *r) for g, found in groups.items() for r in found], "part string, id long, p double, y int").repartition(parts)
    found = {r.part: tuple(r)[1:] for r in auc_intervals(rows, "part", "id", "p", "y", resamples=20, outside=1).collect()}
    assert found == {g: pytest.approx(plain_interval(r)) for g, r in groups.items()}


def test_intervals_of_scores_that_span_batches(spark):
    rows = [(i, (i * 7 % 5) / 10, int(i * 5 % 7 < 3)) for i in range(90)]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "7")
    try:
        scored = spark.createDataFrame([("a", *r) for r in rows], "part string, id long, p double, y int")
        found = auc_intervals(scored, "part", "id", "p", "y", resamples=20, outside=1).collect()
    finally:
        spark.conf.set(setting, before)
    assert [tuple(r)[1:] for r in found] == [pytest.approx(plain_interval(rows))]


def test_draws_equal_single_digests_in_less_time():
    """Keys of all lengths, also such that their messages fill several blocks of MD5."""
    keys = [i ** 3 for i in range(2000)] + [None, "", "\u00e9"] + ["k" * n for n in range(30, 130)]
    limits = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])

    def singly():
        digests = [hashlib.md5(f"42:{key}:resample:{r}".encode()).digest() for r in range(1, 121) for key in keys]
        uniform = np.array([((int.from_bytes(d[:8], "big") >> 12) + 0.5) / 2 ** 52 for d in digests])
        return np.searchsorted(limits, uniform, side="right").reshape(120, len(keys))

    def timed(draw):
        start = time.perf_counter()
        return draw(), time.perf_counter() - start

    together, own = zip(*(timed(lambda: resample_counts(keys, 120, 42)) for _ in range(3)))
    expected, other = zip(*(timed(singly) for _ in range(3)))
    assert (together[0][0] == 1).all() and (together[0][1:] == expected[0]).all()
    assert min(own) < 0.5 * min(other)
