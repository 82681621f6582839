"""Keyed randomness, splits, grouped logistic fits and the bid outcome model."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewise.functions.keyed import keyed_uniform
from tablewise.operators.grouped_logistic import fit_grouped_logistic
from tablewise.plans import bid_model
from tablewise.sources.bids import read_bids


def python_uniform(text: str) -> float:
    return (int(hashlib.md5(text.encode()).hexdigest()[:13], 16) + 0.5) / 2**52


def test_keyed_uniform_matches_definition_and_ignores_partitioning(spark):
    ids = [1, 2, 3, 9_000_000_000_000_000_000, -5]
    for parts in (1, 4):
        df = spark.createDataFrame([(i,) for i in ids], "k long").repartition(parts)
        got = {r["k"]: r["u"] for r in df.select("k", keyed_uniform(F.col("k"), 42, "split").alias("u")).collect()}
        for i in ids:
            assert got[i] == python_uniform(f"42:{i}:split")


def test_split_is_disjoint_complete_and_about_80_20(spark, sf001):
    split = bid_model.bid_train_test_split(spark, sf001)
    ids = read_bids(spark, sf001).select("BidId").distinct().count()
    assert split.count() == ids == split.select("BidId").distinct().count()
    share = split.filter(F.col("split") == "train").count() / ids
    assert 0.77 < share < 0.83


def newton_reference(x: np.ndarray, y: np.ndarray, lam: float) -> np.ndarray:
    """Penalised logistic fit on standardised features by plain Newton steps (intercept free)."""
    mu, sd = x.mean(axis=0), x.std(axis=0, ddof=1)
    z = np.hstack([(x - mu) / sd, np.ones((len(x), 1))])
    w = np.zeros(z.shape[1])
    pen = np.diag([lam] * x.shape[1] + [0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-z @ w))
        g = z.T @ (p - y) / len(y) + pen @ w
        h = (z.T * (p * (1 - p))) @ z / len(y) + pen
        step = np.linalg.solve(h, g)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    coef = w[:-1] / sd
    return np.concatenate([[w[-1] - np.sum(w[:-1] * mu / sd)], coef])


def test_grouped_logistic_matches_newton_reference(spark):
    rng = np.random.default_rng(5)
    rows, expected = [], {}
    for g, d, n in [("a", 2, 300), ("b", 3, 150), ("hot", 2, 2000)]:
        x = rng.normal(size=(n, d)) * np.arange(1, d + 1)
        y = (rng.random(n) < 1 / (1 + np.exp(-(x @ np.linspace(1, -1, d) + 0.3)))).astype(float)
        expected[g] = newton_reference(x, y, 0.01)
        rows += [(g, [float(v) for v in xi], float(yi)) for xi, yi in zip(x, y)]
    rows += [("one_class", [1.0, 2.0], 1.0), ("one_class", [2.0, 1.0], 1.0)]
    df = spark.createDataFrame(rows, "g string, features array<double>, y double").repartition(6)
    got = fit_grouped_logistic(df, ["g"], "features", "y", reg_param=0.01).collect()
    by = {}
    for r in got:
        by.setdefault(r["g"], {})[r["term"]] = r["weight"]
    assert "one_class" not in by
    for g, w in expected.items():
        terms = ["intercept"] + [f"x{k}" for k in range(1, len(w))]
        assert [by[g][t] for t in terms] == pytest.approx(list(w), abs=1e-7)


def test_grouped_logistic_with_many_features_and_rows(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(12_000, 50))  # more rows than one Arrow batch
    y = (rng.random(len(x)) < 1 / (1 + np.exp(-x @ np.linspace(-1, 1, 50)))).astype(float)
    df = spark.createDataFrame([("a", row, label) for row, label in zip(x.tolist(), y.tolist())], "g string, features array<double>, y double")
    got = {r["term"]: r["weight"] for r in fit_grouped_logistic(df, ["g"], "features", "y").collect()}
    assert [got[t] for t in ["intercept", *(f"x{k}" for k in range(1, 51))]] == pytest.approx(list(newton_reference(x, y, 0.01)), abs=1e-7)


def test_grouped_logistic_reports_a_fit_that_has_not_converged(spark):
    df = spark.createDataFrame([("a", [float(i)], float(i % 3 == 0)) for i in range(30)], "g string, features array<double>, y double")
    with pytest.raises(RuntimeError, match="1 groups have not converged after 1 steps"):
        fit_grouped_logistic(df, ["g"], "features", "y", max_iter=1)


def test_grouped_logistic_with_separated_classes(spark):
    x = np.array([[v] for v in [*np.linspace(-9, -8, 40), *np.linspace(8, 9, 40), 500.0]])
    y = (x[:, 0] > 0).astype(float)
    df = spark.createDataFrame([("a", [float(v[0])], float(t)) for v, t in zip(x, y)], "g string, features array<double>, y double")
    got = {r["term"]: r["weight"] for r in fit_grouped_logistic(df, ["g"], "features", "y", reg_param=1e-4).collect()}
    # At the optimum the penalised loss has no slope.
    p = 1 / (1 + np.exp(-(got["intercept"] + got["x1"] * x[:, 0])))
    sd = x.std(ddof=1)
    assert np.mean(p - y) == pytest.approx(0, abs=1e-7)
    assert np.mean((p - y) * (x[:, 0] - x.mean()) / sd) + 1e-4 * got["x1"] * sd == pytest.approx(0, abs=1e-7)


def test_bid_outcome_model_reports_both_splits(spark, sf001):
    run = bid_model.train_bid_outcome_model(read_bids(spark, sf001))
    metrics = {r["split"]: r for r in run.metrics().collect()}
    kept = run.rows.count()
    assert metrics["train"]["rows"] + metrics["test"]["rows"] == kept
    assert 0.6 < metrics["test"]["auc"] <= 1.0
    assert metrics["train"]["auc"] >= metrics["test"]["auc"] - 0.05
    weights = {r["term"]: r["weight"] for r in run.weights().collect()}
    assert "intercept" in weights and "Age" in weights and "BidFloor" in weights
    assert len(weights) == run.encoding.width + 1
    classes = {r["outcome"]: r["label"] for r in run.classes().collect()}
    assert sorted(classes.values()) == [0.0, 1.0]


def test_scores_are_probabilities_with_threshold(spark, sf001):
    scored = bid_model.score_test_rows(spark, sf001)
    bad = scored.filter(
        (F.col("probability") < 0) | (F.col("probability") > 1)
        | (F.col("prediction") != F.when(F.col("probability") > 0.5, 1).otherwise(0))
    ).count()
    assert bad == 0
    assert scored.count() == scored.select("BidId").distinct().count()


def test_holdout_vocabulary_ignores_unseen_test_values(spark, sf001):
    entries = bid_model.prepare_test_features(spark, sf001)
    run = bid_model.train_bid_outcome_model(read_bids(spark, sf001), vocabulary_from="train")
    width = run.encoding.width
    assert entries.filter((F.col("position") < 0) | (F.col("position") >= width)).count() == 0
    assert not math.isnan(entries.agg(F.sum("value")).first()[0])


def test_top_n_distinct_with_many_copies(spark):
    from tablewise.operators.sampling import top_n_distinct

    # Key 1 is sent 500 times and sorts near the front; key 3 is sent 6 times.
    rows = [(1, 0.025)] * 500 + [(k, k / 100.0) for k in range(2, 40)] + [(3, 0.03)] * 5
    df = spark.createDataFrame(rows, "k long, u double").repartition(4)
    got = [r["k"] for r in top_n_distinct(df, 5, ["u", "k"], "k").collect()]
    assert got == [2, 1, 3, 4, 5]
    assert top_n_distinct(df, 100, ["u", "k"], "k").count() == 39
    assert top_n_distinct(df.limit(0), 5, ["u", "k"], "k").count() == 0


def test_calibration_bins_cover_the_test_split(spark, sf001):
    cal = bid_model.bid_model_calibration(spark, sf001).collect()
    test_rows = {r["split"]: r["rows"] for r in bid_model.bid_outcome_model(spark, sf001).collect()}["test"]
    assert sum(r["bids"] for r in cal) == test_rows
    for r in cal:
        assert 1 <= r["bin"] <= 10
        assert (r["bin"] - 1) / 10 <= r["mean_probability"] <= r["bin"] / 10
