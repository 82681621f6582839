"""Bid outcome model: how well do bid attributes predict the Outcome?

Flow (all Spark):  bids -> distinct model rows -> keyed 80/20 split ->
vocabularies (one aggregation) -> sparse one-hot + numeric features ->
L2 logistic regression on train -> probabilities -> exact ROC AUC per split.

The split is keyed on BidId (md5 of ``42:<BidId>:split``), so a bid's side
never depends on partitioning.  The label is Outcome itself, so the model
always gives P(Outcome = 1) whatever the class balance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.keyed import keyed_uniform
from tablewise.operators.bootstrap import auc_intervals
from tablewise.operators.classify import fit_logistic, positive_probability, weights_table
from tablewise.operators.features import CategoricalEncoding
from tablewise.operators.ranking import roc_auc
from tablewise.sources.bids import (
    LABEL, MODEL_CATEGORICALS, MODEL_NUMERICS, distinct_bids, model_rows, read_bids,
)
from tablewise.workspace import materialised, scratch_path

SEED = 42
TRAIN_FRACTION = 0.8
# L-BFGS capped at 10 steps stops about 1% short of the optimum on the bid table;
# the default solves to convergence (about 30 steps).
MAX_ITER = 100
REG_PARAM = 0.01


def split_column(seed: int = SEED, train_fraction: float = TRAIN_FRACTION, key: str = "BidId"):
    """'train' when the keyed uniform of the bid is below ``train_fraction``, else 'test'."""
    u = keyed_uniform(F.col(key), seed, "split")
    return F.when(u < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def label_classes(rows: DataFrame, label_col: str = LABEL) -> DataFrame:
    """``outcome, label, rows``: classes indexed most frequent first, ties by decimal text."""
    counts = (
        rows.filter(F.col(label_col).isNotNull())
        .groupBy(F.col(label_col).alias("outcome"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # One row per class: a tiny window.
    order = Window.orderBy(F.col("rows").desc(), F.col("outcome").cast("string").asc())
    return counts.select(
        F.col("outcome").cast("int").alias("outcome"),
        (F.row_number().over(order) - 1).cast("double").alias("label"),
        F.col("rows").cast("bigint").alias("rows"),
    )


@dataclass
class BidOutcomeRun:
    """A fitted bid outcome model with its inputs and reports."""

    rows: DataFrame
    encoding: CategoricalEncoding
    model: LogisticRegressionModel

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` (P(Outcome = 1)) and ``prediction`` to model-ready rows."""
        featurized = self.encoding.transform(df, "features")
        scored = self.model.transform(featurized)
        p = positive_probability("probability")
        return scored.drop("features", "rawPrediction", "prediction").withColumn(
            "probability", p
        ).withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0))

    def weights(self) -> DataFrame:
        return weights_table(self.rows.sparkSession, self.model, self.encoding.feature_names())

    def classes(self) -> DataFrame:
        return label_classes(self.rows)

    def metrics(self) -> DataFrame:
        """``split, rows, auc`` for train and test."""
        scored = self.score(self.rows)
        auc = roc_auc(scored, "probability", LABEL, ["split"])
        sizes = self.rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
        return sizes.join(auc, "split", "left").select(
            "split", F.col("rows").cast("bigint").alias("rows"), F.col("auc").cast("double")
        )

    def release(self) -> None:
        """Drop the cached model rows (results computed later re-read the source)."""
        self.rows.unpersist()

    def report(self, folder: str) -> DataFrame:
        """Write classes, named weights, model and vocabularies below ``folder``; return metrics.

        The metrics (one row per split) are computed while the rows are cached,
        brought back as a small local table, and the cache is released.
        """
        spark = self.rows.sparkSession
        self.save(folder)
        self.classes().write.mode("overwrite").parquet(f"{folder}/classes")
        self.weights().write.mode("overwrite").parquet(f"{folder}/weights")
        found = {r["split"]: (r["split"], r["rows"], r["auc"]) for r in self.metrics().collect()}
        self.release()
        # Always one row per split, an empty split reporting 0 rows and no AUC.
        rows = [found.get(name, (name, 0, None)) for name in ("train", "test")]
        return spark.createDataFrame(rows, "split string, rows bigint, auc double")

    def save(self, path: str) -> None:
        """Write the model and its vocabularies below ``path`` for later scoring."""
        spark = self.rows.sparkSession
        self.model.write().overwrite().save(f"{path}/model")
        vocab = [
            (c, i, v) for c in self.encoding.categoricals for i, v in enumerate(self.encoding.labels[c])
        ]
        spark.createDataFrame(vocab, "column string, index int, value string").write.mode(
            "overwrite"
        ).parquet(f"{path}/vocabulary")


def prepare_model_rows(
    bids: DataFrame, seed: int = SEED, train_fraction: float = TRAIN_FRACTION, extra: list[str] | None = None
) -> DataFrame:
    """Distinct bids with every model column present, a 0/1 ``label`` and a ``split``.

    ``extra`` columns ride along unchanged (for per-segment reports).
    """
    rows = model_rows(bids, extra).withColumn("split", split_column(seed, train_fraction)).withColumn(
        "label", F.col(LABEL).cast("double")
    )
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


def train_bid_outcome_model(
    bids: DataFrame,
    vocabulary_from: str = "all",
    seed: int = SEED,
    train_fraction: float = TRAIN_FRACTION,
    max_iter: int = MAX_ITER,
    reg_param: float = REG_PARAM,
    extra: list[str] | None = None,
) -> BidOutcomeRun:
    """Fit the bid outcome model.

    ``vocabulary_from='all'`` fits vocabularies on every kept bid (train and
    test); ``'train'`` fits them on the train split only, so test categories
    never leak and unseen ones encode as zeros.
    """
    rows = prepare_model_rows(bids, seed, train_fraction, extra)
    vocab_rows = rows if vocabulary_from == "all" else rows.filter(F.col("split") == "train")
    encoding = CategoricalEncoding.fit(vocab_rows, MODEL_CATEGORICALS, MODEL_NUMERICS)
    train = encoding.transform(rows.filter(F.col("split") == "train"), "features")
    model = fit_logistic(train, "features", "label", max_iter=max_iter, reg_param=reg_param)
    return BidOutcomeRun(rows, encoding, model)


# ---------------------------------------------------------------- named jobs


def bid_outcome_model(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train on the keyed train split and report ``split, rows, auc`` (vocabularies from all rows).

    Also writes the Outcome classes with counts, the named weights and the
    fitted model with its vocabularies below ``output_dir`` (a new folder
    under the shared checkpoint folder by default), for later scoring.
    """
    run = train_bid_outcome_model(read_bids(spark, data_dir))
    return run.report(output_dir or scratch_path(spark, "bid_outcome_model"))


def bid_outcome_model_holdout(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """As ``bid_outcome_model`` but vocabularies come from the train split only."""
    run = train_bid_outcome_model(read_bids(spark, data_dir), vocabulary_from="train")
    return run.report(output_dir or scratch_path(spark, "bid_outcome_model_holdout"))


def bid_model_auc_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split ROC AUC of the bid outcome model per PublisherId: where the model ranks well.

    ``PublisherId, positives, negatives, auc`` (auc null when a publisher's test
    bids hold one class).  The grouped AUC spreads a dominant publisher over
    many tasks.
    """
    run = train_bid_outcome_model(read_bids(spark, data_dir), extra=["PublisherId"])
    test = run.score(run.rows.filter(F.col("split") == "test"))
    result = roc_auc(test, "probability", LABEL, ["PublisherId"])
    run.release()
    return result


def bid_model_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """``split, rows, auc, low, high``: the outcome model's AUC with a 95 percent interval from 200 resamples of the bids."""
    run = train_bid_outcome_model(read_bids(spark, data_dir))
    found = {r.split: tuple(r) for r in auc_intervals(run.score(run.rows), "split", "BidId", "probability", LABEL).collect()}
    run.release()
    rows = [found.get(name, (name, 0, None, None, None)) for name in ("train", "test")]
    return spark.createDataFrame(rows, "split string, rows bigint, auc double, low double, high double")


def bid_model_calibration(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Calibration of the bid outcome model on the test split.

    Test bids in ``bins`` equal-width probability bins: ``bin`` (1..bins),
    ``bids``, ``mean_probability`` and ``observed_rate`` (share with Outcome 1).
    A well-calibrated model has the two means close in every populated bin.
    One grouped aggregation with partial sums; no bin is ever collected.
    """
    run = train_bid_outcome_model(read_bids(spark, data_dir))
    test = run.score(run.rows.filter(F.col("split") == "test"))
    b = F.least(F.floor(F.col("probability") * bins).cast("int") + 1, F.lit(bins))
    result = test.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("bids"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col(LABEL).cast("double")).alias("observed_rate"),
    ).collect()
    run.release()
    return spark.createDataFrame(result, "bin int, bids bigint, mean_probability double, observed_rate double")


def bid_label_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome classes with their model label index and distinct-bid counts."""
    return label_classes(distinct_bids(read_bids(spark, data_dir), ["BidId", LABEL]))


def bid_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct BidId with its keyed 'train' / 'test' side."""
    ids = read_bids(spark, data_dir).select("BidId").distinct()
    return ids.select("BidId", split_column().alias("split"))


def fit_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named weights ``term, weight`` of the bid outcome model (original feature scale)."""
    run = train_bid_outcome_model(read_bids(spark, data_dir))
    run.release()
    return run.weights()


def fit_logistic_weights_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named weights of the model whose vocabularies come from the train split only."""
    run = train_bid_outcome_model(read_bids(spark, data_dir), vocabulary_from="train")
    run.release()
    return run.weights()


def score_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split bids with P(Outcome = 1), predicted class and label."""
    run = train_bid_outcome_model(read_bids(spark, data_dir))
    run.release()
    test = run.rows.filter(F.col("split") == "test")
    return run.score(test).select(
        "BidId", "probability", F.col("prediction").cast("int"), F.col(LABEL).cast("int").alias("label")
    )


def assemble_feature_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero entries ``BidId, position, value`` of every kept bid's feature vector."""
    rows = materialised(model_rows(read_bids(spark, data_dir), labelled=False), "model-rows")
    encoding = CategoricalEncoding.fit(rows, MODEL_CATEGORICALS, MODEL_NUMERICS)
    return encoding.entries(rows, "BidId")


def prepare_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split feature entries with vocabularies fitted on the train split only."""
    rows = materialised(model_rows(read_bids(spark, data_dir)).withColumn("split", split_column()).withColumn(
        "label", F.col(LABEL).cast("double")
    ), "model-rows")
    encoding = CategoricalEncoding.fit(rows.filter(F.col("split") == "train"), MODEL_CATEGORICALS, MODEL_NUMERICS)
    test = rows.filter(F.col("split") == "test")
    return encoding.entries(test, "BidId", ["label"]).select("BidId", "position", "value", "label")


# ------------------------------------------------------------- reference SQL
# Independent statements of exact results, in DuckDB SQL over tables of the
# same names; the tests compare the jobs above with them.

# Keyed uniform of a BidId for a salt: (first 13 hex digits of md5 + 0.5) / 2^52.
_KEYED_U = (
    "((CAST(('0x' || substr(md5('42:' || CAST(BidId AS VARCHAR) || ':{salt}'), 1, 13)) AS BIGINT)"
    " + 0.5) / 4503599627370496.0)"
)

BID_LABEL_CLASSES_SQL = """
WITH b AS (SELECT DISTINCT BidId, Outcome FROM bids),
c AS (SELECT Outcome AS outcome, count(*) AS n FROM b WHERE Outcome IS NOT NULL GROUP BY Outcome)
SELECT CAST(outcome AS INTEGER) AS outcome,
       CAST(row_number() OVER (ORDER BY n DESC, CAST(outcome AS VARCHAR)) - 1 AS DOUBLE) AS label,
       CAST(n AS BIGINT) AS rows
FROM c
"""

BID_TRAIN_TEST_SPLIT_SQL = f"""
SELECT BidId, CASE WHEN {_KEYED_U.format(salt='split')} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT BidId FROM bids)
"""
