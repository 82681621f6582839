"""Models compared by value with a NumPy solver and a rank-based AUC."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewise.plans import bid_model, feed, model_choice
from tablewise.sources.bids import MODEL_CATEGORICALS, MODEL_NUMERICS, read_bids
from tests.test_models import python_uniform


def rank_auc(score: np.ndarray, positive: np.ndarray) -> float:
    values, place, count = np.unique(score, return_inverse=True, return_counts=True)
    ranks = (np.cumsum(count) - (count - 1) / 2)[place]
    n = positive.sum()
    return (ranks[positive].sum() - n * (n + 1) / 2) / (n * (len(score) - n))


def fitted(x: np.ndarray, y: np.ndarray, classes: int, penalty: float) -> np.ndarray:
    """Weights (one column a class, intercept last) on the original scale by Newton steps on the softmax loss."""
    sd = x.std(axis=0, ddof=1)
    z = np.hstack([np.where(sd > 0, x / np.where(sd > 0, sd, 1), 0), np.ones((len(x), 1))])
    d = z.shape[1]
    free = classes - 1 if classes == 2 else classes
    target = np.eye(classes)[y][:, -free:]
    w = np.zeros((d, free))
    ridge = np.diag(np.tile([penalty] * (d - 1) + [0.0], free))
    for _ in range(30):
        eta = z @ w if free == classes else np.hstack([np.zeros((len(z), 1)), z @ w])
        p = np.exp(eta - eta.max(axis=1, keepdims=True))
        p = (p / p.sum(axis=1, keepdims=True))[:, -free:]
        g = (z.T @ (p - target) / len(z)).T.ravel() + ridge @ w.T.ravel()
        h = np.block([[(z.T * (p[:, a] * ((a == b) - p[:, b]))) @ z / len(z) for b in range(free)] for a in range(free)])
        step = np.linalg.lstsq(h + ridge, g, rcond=None)[0]
        w -= step.reshape(free, d).T
        if np.abs(step).max() < 1e-10:
            break
    w[:-1] = np.where(sd[:, None] > 0, w[:-1] / np.where(sd > 0, sd, 1)[:, None], 0)
    return w


def design(rows, categoricals):
    """Indicators of every value but the least frequent (ties: the greatest text), then the numbers."""
    names, columns = [], []
    for c in categoricals:
        values, counts = np.unique([str(r[c]) for r in rows], return_counts=True)
        ordered = sorted(zip(-counts, values))
        for _, v in ordered[:-1]:
            names.append(f"{c}={v}")
            columns.append([float(str(r[c]) == v) for r in rows])
    return names + MODEL_NUMERICS, np.array(columns + [[float(r[c]) for r in rows] for c in MODEL_NUMERICS]).T


@pytest.fixture(scope="module")
def bids(spark, sf001):
    return read_bids(spark, sf001).dropDuplicates(["BidId"]).dropna(subset=MODEL_CATEGORICALS + MODEL_NUMERICS).collect()


def test_bid_model_weights_and_auc(spark, sf001, bids):
    rows = [r for r in bids if r["Outcome"] is not None]
    names, x = design(rows, MODEL_CATEGORICALS)
    y = np.array([r["Outcome"] for r in rows])
    train = np.array([python_uniform(f"42:{r['BidId']}:split") < 0.8 for r in rows])
    w = fitted(x[train], y[train], 2, 0.01)[:, 0]
    got = {r["term"]: r["weight"] for r in bid_model.fit_logistic_weights(spark, sf001).collect()}
    assert set(got) == {"intercept", *names}
    for name, want in zip([*names, "intercept"], w):
        assert got[name] == pytest.approx(want, rel=0.01, abs=0.001)
    score = x @ w[:-1] + w[-1]
    metrics = {r["split"]: r for r in bid_model.bid_outcome_model(spark, sf001).collect()}
    for split, side in (("train", train), ("test", ~train)):
        assert metrics[split]["rows"] == side.sum()
        assert metrics[split]["auc"] == pytest.approx(rank_auc(score[side], y[side] == 1), abs=1e-4)

    scored = feed.new_feed_scoring(spark, sf001).collect()
    new = {r["BidId"]: r for r in feed.bid_feed_load(spark, sf001).dropna(subset=MODEL_CATEGORICALS + MODEL_NUMERICS).collect()}
    known = {c: {str(r[c]) for r in rows} for c in MODEL_CATEGORICALS}
    weight = dict(zip(names, w))
    assert len(scored) == len(new) > 0
    for r in scored:
        bid = new[r["BidId"]]
        unseen = next(((c, str(bid[c])) for c in MODEL_CATEGORICALS if str(bid[c]) not in known[c]), (None, None))
        assert (r["unseen_column"], r["unseen_value"]) == unseen
        if unseen[0]:
            assert r["probability"] is None
        else:
            margin = w[-1] + sum(weight.get(f"{c}={bid[c]}", 0) for c in MODEL_CATEGORICALS) + sum(weight[c] * bid[c] for c in MODEL_NUMERICS)
            assert r["probability"] == pytest.approx(1 / (1 + np.exp(-margin)), abs=1e-3)


def test_tuning_judges_each_penalty_on_the_folds_left_out(spark, sf001, bids):
    rows = [r for r in bids if r["Outcome"] is not None]
    _, x = design(rows, MODEL_CATEGORICALS)
    y = np.array([r["Outcome"] for r in rows])
    train = np.array([python_uniform(f"42:{r['BidId']}:split") < 0.8 for r in rows])
    fold = np.array([int(3 * python_uniform(f"42:{r['BidId']}:fold")) for r in rows])
    got = {r["penalty"]: r for r in model_choice.bid_model_tuning(spark, sf001).collect()}
    assert sorted(got) == [0.001, 0.01, 0.1]
    for penalty in (0.01, 0.1):
        aucs, losses = [], []
        for f in range(3):
            w = fitted(x[train & (fold != f)], y[train & (fold != f)], 2, penalty)[:, 0]
            out = train & (fold == f)
            margin = x[out] @ w[:-1] + w[-1]
            aucs.append(rank_auc(margin, y[out] == 1))
            losses.append(np.mean(np.logaddexp(0, margin) - y[out] * margin))
        assert got[penalty]["auc"] == pytest.approx(np.mean(aucs), abs=5e-4)
        assert got[penalty]["log_loss"] == pytest.approx(np.mean(losses), abs=5e-4)


def test_backtest_learns_from_earlier_weeks_only(spark, sf001, bids):
    rows = [r for r in bids if r["Outcome"] is not None]
    y = np.array([r["Outcome"] for r in rows])
    days = [r["Timestamp"].date() for r in rows]
    week = np.array([d - dt.timedelta(days=d.weekday()) for d in days])
    got = {r["week"]: r for r in model_choice.bid_model_backtest(spark, sf001).collect()}
    assert sorted(got) == sorted(set(week))[1:]
    for w, r in got.items():
        before = week < w
        seen = {c: {q[c] for q, b in zip(rows, before) if b} for c in MODEL_CATEGORICALS}
        known = np.array([all(q[c] in seen[c] for c in MODEL_CATEGORICALS) for q in rows])
        test = (week == w) & known
        assert (r["train_bids"], r["unseen_bids"], r["test_bids"]) == (before.sum(), ((week == w) & ~known).sum(), test.sum())
        # The reference level is that of the earlier bids, as in the model.
        names, early = design([q for q, b in zip(rows, before) if b], MODEL_CATEGORICALS)
        weights = fitted(early, y[before], 2, 0.01)[:, 0]
        place = {name: weight for name, weight in zip(names, weights)}
        margin = np.array([
            weights[-1] + sum(place.get(f"{c}={q[c]}", 0) for c in MODEL_CATEGORICALS) + sum(place[c] * q[c] for c in MODEL_NUMERICS)
            for q, t in zip(rows, test) if t
        ])
        assert r["auc"] == pytest.approx(rank_auc(margin, y[test] == 1), abs=1e-3)
        assert r["mean_probability"] == pytest.approx(np.mean(1 / (1 + np.exp(-margin))), abs=1e-3)
        assert r["positive_rate"] == pytest.approx(y[test].mean())


def test_a_fold_without_both_classes_gives_no_figures(spark):
    rows = [([float(i)], float(i % 2 and i % 3 > 0), i % 3) for i in range(12)]
    train = spark.createDataFrame(rows, "x array<double>, label double, fold int")
    got = model_choice.cross_validated(train, [0.1], 3).collect()
    assert [tuple(r) for r in got] == [(0.1, None, None)]


def test_class_model_on_few_classes(spark, tmp_path):
    rng = np.random.default_rng(2)
    kinds = rng.integers(0, 3, 600)
    rows = [(i, int(k) + 5, "ab"[int(rng.random() < 0.3 + 0.2 * k)], float(rng.normal(k))) for i, k in enumerate(kinds)]
    rows += [(10_000, None, "a", 1.0), (0, *rows[0][1:])]  # a bid without a class, and one sent twice
    df = spark.createDataFrame(rows, "BidId long, kind long, c string, v double")
    got = {r["kind"]: r for r in model_choice.class_model(df, "kind", ["c"], ["v"], str(tmp_path)).collect()}
    x = np.array([[float(r[2] == max("ab", key=[q[2] for q in rows[:600]].count)), r[3]] for r in rows[:600]])
    train = np.array([python_uniform(f"42:{i}:split") < 0.8 for i in range(600)])
    w = fitted(x[train], kinds[train], 3, 0.01)
    eta = x @ w[:-1] + w[-1]
    p = np.exp(eta) / np.exp(eta).sum(axis=1, keepdims=True)
    order = sorted(range(3), key=lambda k: (-np.sum(kinds == k), str(k + 5)))
    for k in range(3):
        r = got[k + 5]
        assert (r["label"], r["test_bids"]) == (order.index(k), np.sum(~train & (kinds == k)))
        assert r["auc"] == pytest.approx(rank_auc(p[~train, k], kinds[~train] == k), abs=2e-3)
    weights = spark.read.parquet(str(tmp_path / "weights"))
    assert weights.count() == 9 and weights.select(F.count_distinct("class")).first()[0] == 3
