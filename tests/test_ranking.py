"""Distributed running totals and ROC AUC against brute force on built rows."""

import random

import pytest
from pyspark.sql import functions as F

from tablewise.operators.ranking import roc_auc, roc_auc_binned, running_totals


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    total = sum((1.0 if p > n else 0.5 if p == n else 0.0) for p in pos for n in neg)
    return total / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def scored(spark):
    rnd = random.Random(7)
    rows = []
    for g in ["a", "b", None, "hot"]:
        n = 400 if g == "hot" else 60
        for i in range(n):
            s = round(rnd.gauss(0, 1), 1)  # coarse scores: many ties
            y = 1 if rnd.random() < (0.3 + 0.2 * (s > 0)) else 0
            rows.append((g, s, y))
    rows += [("one_class", 0.5, 1), ("one_class", 0.7, 1)]
    rows += [("nulls", None, 1), ("nulls", 0.1, 0), ("nulls", 0.2, 1), ("nulls", 0.3, 2)]
    return rows


def test_exact_auc_per_group_matches_brute_force(spark, scored):
    df = spark.createDataFrame(scored, "g string, s double, y int").repartition(5)
    got = {r["g"]: r for r in roc_auc(df, "s", "y", ["g"]).collect()}
    for g in {r[0] for r in scored}:
        rows = [(s, y) for gg, s, y in scored if gg == g and s is not None and y in (0, 1)]
        want = brute_auc(rows)
        if want is None:
            assert got[g]["auc"] is None
        else:
            assert got[g]["auc"] == pytest.approx(want, abs=1e-12)
        assert got[g]["positives"] == sum(1 for _, y in rows if y == 1)


def test_negated_score_gives_one_minus_auc(spark, scored):
    df = spark.createDataFrame(scored, "g string, s double, y int")
    a = {r["g"]: r["auc"] for r in roc_auc(df, "s", "y", ["g"]).collect()}
    b = {r["g"]: r["auc"] for r in roc_auc(df, -F.col("s"), "y", ["g"]).collect()}
    for g, v in a.items():
        if v is not None:
            assert b[g] == pytest.approx(1 - v, abs=1e-12)


def test_global_auc_without_groups(spark, scored):
    df = spark.createDataFrame(scored, "g string, s double, y int")
    got = roc_auc(df, "s", "y").collect()
    assert len(got) == 1
    rows = [(s, y) for _, s, y in scored if s is not None and y in (0, 1)]
    assert got[0]["auc"] == pytest.approx(brute_auc(rows), abs=1e-12)


def test_binned_auc_close_to_exact(spark):
    rnd = random.Random(3)
    rows = [(None if i % 3 else "x", rnd.random(), int(rnd.random() < 0.4)) for i in range(6000)]
    df = spark.createDataFrame(rows, "g string, s double, y int")
    exact = {r["g"]: r["auc"] for r in roc_auc(df, "s", "y", ["g"]).collect()}
    binned = {r["g"]: r["auc"] for r in roc_auc_binned(df, "s", "y", ["g"], 1000).collect()}
    for g in exact:
        assert abs(exact[g] - binned[g]) <= 0.01
        assert 0.0 <= binned[g] <= 1.0


def test_running_totals_survive_repartitioning(spark):
    rows = [(g, float(i), i % 7) for g in ["p", "q", None] for i in range(300)]
    for parts in (1, 3, 11):
        df = spark.createDataFrame(rows, "g string, s double, v long").repartition(parts)
        out = running_totals(df, ["g"], "s", ["v"]).collect()
        for r in out:
            want = sum(v for g, s, v in rows if g == r["g"] and s < r["s"])
            assert r["v_before"] == want


def test_one_class_against_the_rest(spark):
    rows = [(0.1, 0), (0.2, 2), (0.3, 1), (0.4, 2), (0.9, 1)]
    df = spark.createDataFrame(rows, "s double, y int")
    got = roc_auc(df, "s", "y", positive=1, negative=None).first()
    assert (got["positives"], got["negatives"]) == (2, 3)
    assert got["auc"] == pytest.approx(brute_auc([(s, 1 if y == 1 else 0) for s, y in rows]))


def test_running_totals_across_arrow_batches(spark):
    # Tiny Arrow batches force group slices to continue from one batch into the next.
    rows = [(g, float(i), (i * 7) % 5) for g in ["p", None, "q"] for i in range(57)]
    single = [(float(i) / 3, (i * 11) % 4) for i in range(90)]
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        grouped = running_totals(spark.createDataFrame(rows, "g string, s double, v long").repartition(2),
                                 ["g"], "s", ["v"]).collect()
        ungrouped = running_totals(spark.createDataFrame(single, "s double, v long").repartition(3),
                                   [], "s", ["v"]).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    assert len(grouped) == len(rows) and len(ungrouped) == len(single)
    for r in grouped:
        assert r["v_before"] == sum(v for g, s, v in rows if g == r["g"] and s < r["s"])
    for r in ungrouped:
        assert r["v_before"] == sum(v for s, v in single if s < r["s"])


def test_large_whole_number_groups_stay_apart(spark):
    # Neighbours above 2^53 are the same number as doubles; a null key makes some batches hold nulls.
    groups = [2**60 + 1, 2**60 + 2, None]
    rows = [(g, float(i), i) for g in groups for i in range(20)]
    out = running_totals(spark.createDataFrame(rows, "g long, s double, v long").repartition(3), ["g"], "s", ["v"]).collect()
    assert len(out) == len(rows)
    for r in out:
        assert r["v_before"] == sum(range(int(r["s"])))
        assert r["s_before"] == (r["s"] - 1 if r["s"] else None)


def test_auc_leaves_no_cached_tables(spark):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    df = spark.createDataFrame([("a", i / 9, i % 2) for i in range(50)], "g string, s double, y int")
    roc_auc_binned(df, "s", "y", ["g"]).collect()
    roc_auc(df, "s", "y", ["g"]).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
