"""The bid outcome model, learnt from bids as they arrive.

Category values are hashed into a fixed number of slots, so no vocabulary is needed.
Each slot has a weight and a precision, which says how much has been learnt about it.
A task takes up its bids batch by batch: new weights fit the batch and stay near the
old ones where the precision is high.  What the tasks of a micro-batch have learnt is
added up per slot, and the model is saved in a folder named by the batch id.  A replayed
batch starts from the model before it and sees its bids in the same order, so a restart
ends with the same weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewise.operators.ranking import roc_auc
from tablewise.shipping import ship_with_tasks
from tablewise.sources.bids import LABEL, MODEL_CATEGORICALS, MODEL_NUMERICS
from tablewise.workspace import is_directory

ship_with_tasks(__name__)

#: Slots for category values; the numeric attributes and the intercept have their own.
SLOTS = 1 << 12
#: Precision of a weight of zero before anything is learnt.
PRIOR = 2.0
STEPS = 60

MODEL_SCHEMA = "weights array<double>, precision array<double>, center array<double>, spread array<double>, train_bids bigint"


@dataclass
class OnlineModel:
    weights: np.ndarray
    precision: np.ndarray
    center: np.ndarray
    spread: np.ndarray
    train_bids: int = 0

    @staticmethod
    def new() -> OnlineModel:
        size = SLOTS + len(MODEL_NUMERICS) + 1
        return OnlineModel(np.zeros(size), np.full(size, PRIOR), np.empty(0), np.empty(0))

    def features(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Places and values of each row's non-zero features."""
        rows = batch.num_rows
        slots = batch.column("slots").flatten().to_numpy().reshape(rows, -1)
        numbers = (batch.column("numbers").flatten().to_numpy().reshape(rows, -1) - self.center) / self.spread
        own = np.broadcast_to(np.arange(SLOTS, len(self.weights)), (rows, len(self.weights) - SLOTS))
        return np.hstack([slots, own]), np.hstack([np.ones(slots.shape), numbers, np.ones((rows, 1))])

    def probability(self, places: np.ndarray, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.weights[places] * values).sum(axis=1)))

    def learn(self, batch: pa.RecordBatch) -> None:
        """Take up a batch of labelled rows."""
        places, values = self.features(batch)
        labels, size, before = batch.column("label").to_numpy(), len(self.weights), self.weights
        add_up = lambda x: np.bincount(places.ravel(), x.ravel(), size)
        for _ in range(STEPS):
            p = self.probability(places, values)
            information = add_up(values ** 2 * (p * (1 - p))[:, None])
            slope = add_up(values * (p - labels)[:, None]) + self.precision * (self.weights - before)
            # All features of a row move at once, so each takes its share of a full step.
            self.weights = self.weights - slope / (places.shape[1] * information + self.precision)
        self.precision = self.precision + information


def model_features(bids: DataFrame) -> DataFrame:
    """BidId, slots, numbers and label of model rows."""
    slot = lambda c: F.pmod(F.xxhash64(F.lit(c), F.col(c).cast("string")), F.lit(SLOTS)).cast("int")
    return bids.select("BidId", F.array(*map(slot, MODEL_CATEGORICALS)).alias("slots"),
                       F.array(*(F.col(c).cast("double") for c in MODEL_NUMERICS)).alias("numbers"),
                       F.col(LABEL).cast("double").alias("label"))


def updated(model: OnlineModel, rows: DataFrame) -> OnlineModel:
    """The model after ``rows`` (of :func:`model_features`), whose order and partitions decide rounding only."""
    if not len(model.center):
        seen = rows.agg(*(f(F.col("numbers")[i]) for f in (F.count, F.avg, F.stddev_pop) for i in range(len(MODEL_NUMERICS)))).first()
        if not seen[0]:
            return model
        n = len(MODEL_NUMERICS)
        # Rounded, since sums in another order differ in their last digits.
        model.center, spread = (np.array([float(f"{x:.6g}") for x in seen[at: at + n]]) for at in (n, 2 * n))
        model.spread = np.where(spread > 0, spread, 1.0)

    def learn(batches):
        from pyspark import TaskContext

        own, count = OnlineModel(model.weights, model.precision, model.center, model.spread), 0
        for batch in batches:
            if batch.num_rows:
                own.learn(batch)
                count += batch.num_rows
        places = np.flatnonzero(own.precision != model.precision)
        if count:
            learnt = own.precision * own.weights - model.precision * model.weights
            task = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays([
                pa.array(np.append(places, -1)), pa.array(np.full(len(places) + 1, task)),
                pa.array(np.append(learnt[places], count)), pa.array(np.append((own.precision - model.precision)[places], 0.0)),
            ], ["place", "task", "learnt", "precision"])

    found = rows.sortWithinPartitions("BidId").mapInArrow(learn, "place long, task long, learnt double, precision double")
    # Added in the order of tasks, so that the sums are the same on every run.
    in_order = F.array_sort(F.collect_list(F.struct("task", "learnt", "precision")))
    total = lambda field: F.aggregate(in_order.getField(field), F.lit(0.0), lambda a, b: a + b).alias(field)
    sums = found.groupBy("place").agg(total("learnt"), total("precision")).toArrow()  # one row per slot at most
    place, learnt, precision = (sums[c].to_numpy() for c in ("place", "learnt", "precision"))
    slot = place >= 0
    scaled, new_precision = model.precision * model.weights, model.precision.copy()
    scaled[place[slot]] += learnt[slot]
    new_precision[place[slot]] += precision[slot]
    return OnlineModel(scaled / new_precision, new_precision, model.center, model.spread, model.train_bids + int(learnt[~slot].sum()))


def load_model(spark: SparkSession, output_dir: str, before: int | None = None) -> OnlineModel:
    """The latest saved model, or the latest one ``before`` a batch."""
    folder = f"{output_dir}/models"
    if not is_directory(spark, folder):
        return OnlineModel.new()
    saved = spark.read.schema(f"{MODEL_SCHEMA}, batch_id bigint").parquet(folder)
    rows = saved.filter(F.col("batch_id") < before) if before is not None else saved
    last = rows.orderBy(F.desc("batch_id")).limit(1).collect()
    return OnlineModel(*(np.array(x) for x in last[0][:4]), last[0].train_bids) if last else OnlineModel.new()


def start_online_training(
    rows_stream: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Learn from the 'train' rows of a stream of model rows with a ``split``; keep the others for testing."""
    spark = rows_stream.sparkSession
    distinct = rows_stream.dropDuplicates(["BidId"])

    def learn_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            test = batch.filter(F.col("split") != "train")
            model_features(test).write.mode("overwrite").parquet(f"{output_dir}/test/batch_id={batch_id}")
            model = updated(load_model(spark, output_dir, batch_id), model_features(batch.filter(F.col("split") == "train")))
        finally:
            batch.unpersist()
        row = (*(x.tolist() for x in (model.weights, model.precision, model.center, model.spread)), model.train_bids)
        spark.createDataFrame([row], MODEL_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{output_dir}/models/batch_id={batch_id}")

    writer = distinct.writeStream.foreachBatch(learn_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def score(model: OnlineModel, rows: DataFrame) -> DataFrame:
    """BidId, label and probability of rows of :func:`model_features`."""

    def probabilities(batches):
        for batch in batches:
            if batch.num_rows:
                p = model.probability(*model.features(batch))
                yield pa.RecordBatch.from_arrays([batch.column("BidId"), batch.column("label"), pa.array(p)], ["BidId", "label", "probability"])

    return rows.mapInArrow(probabilities, "BidId long, label double, probability double")


def online_model_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """``train_bids, test_bids, auc`` of the latest model on all test bids seen so far."""
    model, tests, auc = load_model(spark, output_dir), 0, None
    if is_directory(spark, f"{output_dir}/test"):
        rows = spark.read.parquet(f"{output_dir}/test")
        tests = rows.count()
        if tests and len(model.center):
            auc = roc_auc(score(model, rows).withColumn("split", F.lit("test")), "probability", "label", ["split"]).first().auc
    return spark.createDataFrame([(model.train_bids, tests, auc)], "train_bids bigint, test_bids bigint, auc double")
