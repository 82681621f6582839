"""Many small logistic regressions at once: one model per group, fitted jointly.

pyspark.ml fits one model per call; fitting one per file in a driver loop
would run a job per group and step.  Here each Newton step of all groups is one
pass: every task adds up its rows' loss, gradient and Hessian with NumPy, one small
array a group, and Spark adds up the arrays, so a hot group is spread over
many tasks.  A step that raises a group's loss is halved until it lowers it.

The first pass gives the steps a good start: each Arrow batch solves its own share of a
group, and the shares' weights are averaged by their rows.  A group that lies in one
batch starts at its optimum, a large one close to it, so few steps are left.

Objective per group, on features standardised by their sample standard
deviation (as pyspark.ml does):  mean log loss + reg_param / 2 * |w|^2,
intercept unpenalised.  Reported weights are on the original feature scale.
Groups whose labels hold one class only give no model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.shipping import ship_with_tasks
from tablewise.workspace import materialised

ship_with_tasks(__name__)

#: Groups whose sums a task holds before it hands them on.
HELD_GROUPS = 1000


def _sums(z: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Log loss, gradient and Hessian of some rows as one array."""
    eta = z @ w
    p = np.exp(-np.logaddexp(0, -eta))
    return np.concatenate([[np.sum(np.logaddexp(0, eta) - y * eta)], (p - y) @ z, ((z.T * (p * (1 - p))) @ z).ravel()])


def _next_weights(w: np.ndarray, step: np.ndarray, last_loss: float, n: int, sums: np.ndarray, reg_param: float):
    """Weights (intercept last), step and loss after one more look at a group's sums."""
    size = len(w)
    penalty = np.full(size, reg_param)
    penalty[-1] = 0.0
    loss = sums[0] / n + 0.5 * np.sum(penalty * w * w)
    if loss > last_loss + 1e-12 * (1.0 + abs(last_loss)):
        return w + step / 2, step / 2, last_loss
    hessian = sums[1 + size:].reshape(size, size) / n + np.diag(penalty)
    step = np.linalg.lstsq(hessian, sums[1:1 + size] / n + penalty * w, rcond=None)[0]
    return w - step, step, loss


def _share_solver(reg_param: float, max_iter: int, tol: float):
    """Rows and weights times rows of a share solved by itself; nothing if it lacks a class."""

    def solve(z: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
        n = len(y)
        if not 0 < y.sum() < n:
            return np.zeros(1 + len(w))
        step, loss = np.zeros(len(w)), np.inf
        for _ in range(max_iter):
            w, step, loss = _next_weights(w, step, loss, n, _sums(z, y, w), reg_param)
            if np.abs(step).max() < tol:
                break
        return np.concatenate([[n], n * w])

    return solve


def _summed_by_group(points: DataFrame, model: DataFrame, of_rows: Callable) -> DataFrame:
    """``_id, sums``: the arrays ``of_rows(z, y, w)`` of all rows of each group, added up."""

    def handed_on(held: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(held), pa.int64()), pa.array(list(held.values()), pa.list_(pa.float64()))], ["_id", "part"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            ids, y = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("_id", "_y"))
            z, w = (batch.column(c).flatten().to_numpy().reshape(len(ids), -1) for c in ("_z", "w"))
            order = np.argsort(ids, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(ids[order])) + 1):
                key = int(ids[rows[0]])
                held[key] = held.get(key, 0.0) + of_rows(z[rows], y[rows], w[rows[0]])
                if len(held) >= HELD_GROUPS:
                    yield handed_on(held)
                    held = {}
        yield handed_on(held)

    parts = points.join(model.select("_id", "w"), "_id").mapInArrow(run, "_id long, part array<double>")
    sums = parts.select("_id", F.posexplode("part")).groupBy("_id", "pos").agg(F.sum("col").alias("sum"))
    ordered = F.array_sort(F.collect_list(F.struct("pos", "sum")))
    return sums.groupBy("_id").agg(ordered.getField("sum").alias("sums"))


def _newton_steps(reg_param: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in batches:
            found = [
                _next_weights(np.array(g.w), np.array(g.step), g.loss, g.n, np.array(g.sums), reg_param)
                for g in groups.itertuples(index=False)
            ]
            yield pd.DataFrame({
                "_id": groups["_id"], "n": groups["n"],
                "w": [f[0] for f in found], "step": [f[1] for f in found], "loss": [f[2] for f in found],
            })

    return run


def fit_grouped_logistic(
    points: DataFrame,
    group_cols: Sequence[str],
    features_col: str = "features",
    label_col: str = "label",
    reg_param: float = 0.01,
    max_iter: int = 100,
    tol: float = 1e-5,
) -> DataFrame:
    """``group..., term, weight`` with terms 'intercept', 'x1'..'xD' per group.

    ``label_col`` must hold 1 for the positive class and 0 for the negative.
    Group keys must be non-null; all rows of a group have the same dimension.
    Raises if a group's weights still move by ``tol`` or more after ``max_iter`` steps;
    what is left after a smaller step is of the order of its square.
    """
    group_cols = list(group_cols)
    pts = materialised(points.select(
        *group_cols, F.col(features_col).alias("_x"), F.col(label_col).cast("double").alias("_y")
    ), "labelled-points")
    dims = pts.agg(F.max(F.size("_x"))).first()[0] or 0
    x = [F.coalesce(F.get(F.col("_x"), k), F.lit(0.0)) for k in range(dims)]
    numbers = lambda columns: F.array(*columns).cast("array<double>")
    groups = materialised(pts.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_y").alias("_pos"), F.max(F.size("_x")).alias("d"),
        numbers([F.avg(xk) for xk in x]).alias("mean"), numbers([F.coalesce(F.stddev_samp(xk), F.lit(0.0)) for xk in x]).alias("sd"),
    ).filter((F.col("_pos") > 0) & (F.col("_pos") < F.col("n"))).withColumn("_id", F.monotonically_increasing_id()), "point-groups")

    # Standardised features, then the intercept's constant 1.
    z = F.transform("mean", lambda mean, k: F.when(
        F.get("sd", k) > 0, (F.coalesce(F.get("_x", k), F.lit(0.0)) - mean) / F.get("sd", k)
    ).otherwise(0.0))
    scaled = materialised(pts.join(groups, group_cols).select("_id", "_y", F.concat(z, numbers([F.lit(1.0)])).alias("_z")), "scaled-points")

    zeros = numbers([F.lit(0.0)] * dims)
    odds = F.log(F.col("_pos") / (F.col("n") - F.col("_pos")))
    guess = groups.select("_id", "n", F.concat(zeros, F.array(odds)).alias("w"))
    shares = _summed_by_group(scaled, guess, _share_solver(reg_param, max_iter, tol))
    average = F.transform(F.slice("sums", 2, dims + 1), lambda total: total / F.get("sums", 0))
    model = materialised(guess.join(shares, "_id").select(
        "_id", "n", F.when(F.get("sums", 0) > 0, average).otherwise(F.col("w")).alias("w"),
        numbers([F.lit(0.0)] * (dims + 1)).alias("step"), F.lit(float("inf")).alias("loss"),
    ), "grouped-logistic")
    for _ in range(max_iter):
        summed = model.join(_summed_by_group(scaled, model, _sums), "_id")
        model = materialised(summed.mapInPandas(_newton_steps(reg_param), model.schema), "grouped-logistic")
        moving = model.filter(F.array_max(F.transform("step", F.abs)) >= tol).count()
        if moving == 0:
            break
    else:
        raise RuntimeError(f"{moving} groups have not converged after {max_iter} steps")

    fitted = model.select("_id", "w").join(groups, "_id")
    weights = F.transform("sd", lambda sd, k: F.when(sd > 0, F.get("w", k) / sd).otherwise(0.0))
    shift = F.aggregate(F.zip_with("weights", "mean", lambda w, mean: w * mean), F.lit(0.0), lambda a, b: a + b)
    terms = F.concat(F.array(F.element_at("w", -1) - shift), F.slice("weights", F.lit(1), F.col("d")))
    return fitted.withColumn("weights", weights).select(*group_cols, F.posexplode(terms).alias("k", "weight")).select(
        *group_cols, F.when(F.col("k") == 0, "intercept").otherwise(F.concat(F.lit("x"), "k")).alias("term"), "weight"
    )
