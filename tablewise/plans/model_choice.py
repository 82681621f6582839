"""Choosing the bid outcome model's penalty, testing it week by week, and a model for a label with several classes."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.keyed import keyed_uniform
from tablewise.operators.classify import class_weights_table, fit_logistic
from tablewise.operators.features import CategoricalEncoding
from tablewise.operators.ranking import roc_auc
from tablewise.plans.bid_model import MAX_ITER, REG_PARAM, SEED, BidOutcomeRun, prepare_model_rows, split_column
from tablewise.sources.bids import LABEL, MODEL_CATEGORICALS, MODEL_NUMERICS, distinct_bids, model_rows, read_bids
from tablewise.workspace import materialised, scratch_path

#: Fits that run at the same time; each is a series of short jobs.
PARALLEL_FITS = 3

BACKTEST_COLUMNS = (
    "week date, train_bids bigint, unseen_bids bigint, test_bids bigint, auc double, mean_probability double, positive_rate double"
)


def cross_validated(train: DataFrame, penalties: list[float], folds: int) -> DataFrame:
    """``penalty, auc, log_loss``: means over the folds, each judged by the model fitted to the others.

    ``train`` has BidId, features, label (0.0 or 1.0) and fold.  Both means are null if a fold lacks a class.
    """
    spark = train.sparkSession
    classes = train.groupBy("fold").agg(F.count_distinct("label").alias("n")).filter("n = 2").count()
    if classes < folds:
        return spark.createDataFrame([(p, None, None) for p in penalties], "penalty double, auc double, log_loss double")

    def judged(choice: tuple[float, int]) -> DataFrame:
        penalty, fold = choice
        model = fit_logistic(train.filter(F.col("fold") != fold), max_iter=MAX_ITER, reg_param=penalty)
        margin = vector_to_array("rawPrediction")[1]
        return model.transform(train.filter(F.col("fold") == fold)).select(
            F.lit(penalty).alias("penalty"), "fold", "label", vector_to_array("probability")[1].alias("probability"),
            (F.log1p(F.exp(-F.abs(margin))) + F.greatest(margin, F.lit(0.0)) - F.col("label") * margin).alias("loss"),
        )

    choices = [(p, f) for p in penalties for f in range(folds)]
    with ThreadPool(PARALLEL_FITS) as pool:
        scored = materialised(reduce(DataFrame.unionByName, pool.map(inheritable_thread_target(spark)(judged), choices)), "fold-scores")
    auc = roc_auc(scored, "probability", "label", ["penalty", "fold"])
    losses = scored.groupBy("penalty", "fold").agg(F.avg("loss").alias("loss"))
    return auc.join(losses, ["penalty", "fold"]).groupBy("penalty").agg(
        F.avg("auc").alias("auc"), F.avg("loss").alias("log_loss")
    )


def bid_model_tuning(
    spark: SparkSession, data_dir: str, penalties: tuple[float, ...] = (0.001, 0.01, 0.1), folds: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Mean AUC and log loss of each penalty of the bid outcome model by keyed cross-validation on the train split.

    The model is then refitted to all train bids with the penalty of highest AUC
    and written below ``output_dir`` (a new folder under the shared folder by
    default) with its weights, classes and, in ``metrics``, its AUC on both splits.
    """
    folder = output_dir or scratch_path(spark, "bid_model_tuning")
    rows = prepare_model_rows(read_bids(spark, data_dir))
    encoding = CategoricalEncoding.fit(rows, MODEL_CATEGORICALS, MODEL_NUMERICS)
    fold = F.floor(keyed_uniform(F.col("BidId"), SEED, "fold") * folds).cast("int")
    train = encoding.transform(rows.filter(F.col("split") == "train")).select("features", "label", fold.alias("fold"))
    train.persist(StorageLevel.MEMORY_AND_DISK)
    found = cross_validated(train, list(penalties), folds).collect()
    judged = [r for r in found if r["auc"] is not None]
    if judged:
        best = max(judged, key=lambda r: (r["auc"], r["penalty"]))["penalty"]
        model = fit_logistic(train, max_iter=MAX_ITER, reg_param=best)
        metrics = BidOutcomeRun(rows, encoding, model).report(folder)
        metrics.withColumn("penalty", F.lit(best)).write.parquet(f"{folder}/metrics")
    train.unpersist()
    rows.unpersist()
    return spark.createDataFrame(found, "penalty double, auc double, log_loss double")


def bid_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the outcome model would have done in use: each week's bids judged by a model of all earlier weeks.

    ``week, train_bids, unseen_bids, test_bids, auc, mean_probability,
    positive_rate``, one row per week (its Monday) that has bids with all model
    columns and an Outcome, except the first.  Bids with a category value that no
    earlier bid has are counted as unseen and not scored.  auc and mean_probability
    are null if the earlier bids lack a class, auc also if the scored ones do, and
    positive_rate is null without scored bids.  Later weeks never change a week's row.
    """
    monday = F.date_sub(F.to_date("Timestamp"), F.weekday("Timestamp"))
    rows = materialised(
        model_rows(read_bids(spark, data_dir), ["Timestamp"]).select(
            "BidId", *MODEL_CATEGORICALS, *MODEL_NUMERICS, F.col(LABEL).cast("double").alias("label"), monday.alias("week")
        ), "backtest-rows",
    )
    weeks = rows.groupBy("week").agg(F.count(F.lit(1)).alias("bids"), F.sum("label").alias("positives")).orderBy("week").collect()

    def judged(k: int) -> DataFrame:
        week, before = weeks[k]["week"], weeks[:k]
        train_bids = sum(w["bids"] for w in before)
        earlier = rows.filter(F.col("week") < week)
        encoding = CategoricalEncoding.fit(earlier, MODEL_CATEGORICALS, MODEL_NUMERICS)
        tested = rows.filter(F.col("week") == week).withColumn("unseen", ~encoding.known_values())
        probability = F.lit(None).cast("double")
        if 0 < sum(w["positives"] for w in before) < train_bids:
            train = encoding.transform(earlier).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
            model = fit_logistic(train, max_iter=MAX_ITER, reg_param=REG_PARAM)
            train.unpersist()
            tested = model.transform(encoding.transform(tested))
            probability = F.when(~F.col("unseen"), vector_to_array("probability")[1])
        return tested.select("week", F.lit(train_bids).cast("long").alias("train_bids"), "unseen", "label", probability.alias("p"))

    if len(weeks) < 2:
        return spark.createDataFrame([], BACKTEST_COLUMNS)
    with ThreadPool(PARALLEL_FITS) as pool:
        scored = pool.map(inheritable_thread_target(spark)(judged), range(1, len(weeks)))
    scored = materialised(reduce(DataFrame.unionByName, scored), "backtest-scores")
    known = ~F.col("unseen")
    sizes = scored.groupBy("week", "train_bids").agg(
        F.count_if("unseen").alias("unseen_bids"), F.count_if(known).alias("test_bids"),
        F.avg("p").alias("mean_probability"), F.avg(F.when(known, F.col("label"))).alias("positive_rate"),
    )
    auc = roc_auc(scored, "p", "label", ["week"]).select("week", "auc")
    return sizes.join(auc, "week", "left").select(
        "week", "train_bids", "unseen_bids", "test_bids", "auc", "mean_probability", "positive_rate"
    )


def class_model(
    bids: DataFrame, label: str, categoricals: list[str], numerics: list[str], output_dir: str, reg_param: float = REG_PARAM
) -> DataFrame:
    """Fit a multinomial model of ``label`` on the train split and judge each class against the rest on the test split.

    ``<label>, label, test_bids, auc``: ``label`` ranks the classes by bids, most
    frequent first, ties by text.  ``auc`` is null if the test bids have only one
    side, or the train bids lack the class.  All classes' intercepts and named
    weights are written to ``output_dir/weights``.
    """
    spark = bids.sparkSession
    needed = [label, *categoricals, *numerics]
    rows = materialised(
        distinct_bids(bids.select("BidId", *needed).dropna(subset=needed)).withColumn("split", split_column()), "class-model-rows"
    )
    sizes = rows.groupBy(label).agg(
        F.count(F.lit(1)).alias("bids"), F.count_if(F.col("split") == "train").alias("train_bids"),
        F.count_if(F.col("split") == "test").alias("test_bids"),
    ).collect()
    sizes.sort(key=lambda r: (-r["bids"], str(r[label])))
    kind = rows.schema[label].dataType.simpleString()
    ranked = spark.createDataFrame(
        [(r[label], float(i), r["test_bids"]) for i, r in enumerate(sizes)], f"`{label}` {kind}, label double, test_bids bigint"
    )
    # The model numbers the classes that it can learn.
    learnt = [r[label] for r in sizes if r["train_bids"]]
    if len(learnt) < 2:
        return ranked.withColumn("auc", F.lit(None).cast("double"))
    numbers = spark.createDataFrame([(c, float(i)) for i, c in enumerate(learnt)], f"`{label}` {kind}, _class double")
    encoding = CategoricalEncoding.fit(rows, categoricals, numerics)
    train = encoding.transform(rows.filter(F.col("split") == "train").join(numbers, label)).select("features", "_class")
    train.persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_logistic(train, "features", "_class", max_iter=MAX_ITER, reg_param=reg_param, family="multinomial")
    train.unpersist()
    class_weights_table(spark, model, learnt, encoding.feature_names()).write.parquet(f"{output_dir}/weights")

    scored = model.transform(encoding.transform(rows.filter(F.col("split") == "test")))
    each = scored.select(F.col(label).alias("_own"), F.posexplode(vector_to_array("probability")).alias("_class", "probability"))
    against = each.join(numbers, "_class").select(
        label, "probability", (F.col("_own") == F.col(label)).cast("int").alias("is_class")
    )
    auc = roc_auc(against, "probability", "is_class", [label]).select(label, "auc")
    return ranked.join(auc, label, "left")


def creative_type_model(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """How well a bid's other attributes tell its CreativeType: test bids and AUC of each type."""
    others = [c for c in MODEL_CATEGORICALS if c != "CreativeType"]
    folder = output_dir or scratch_path(spark, "creative_type_model")
    return class_model(read_bids(spark, data_dir), "CreativeType", others, MODEL_NUMERICS, folder)
