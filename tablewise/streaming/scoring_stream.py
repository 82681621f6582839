"""Score bids with the fitted outcome model as they arrive on a stream.

The model and its vocabularies are fitted once on the batch table (or
loaded when a previous run saved them), then applied row by row to the
stream.  Bids are de-duplicated by BidId in the state store without a
watermark, so a resent or late bid is scored exactly once and never dropped
for lateness.  Scores are written per micro-batch with ``foreachBatch`` into
a folder named by batch id (overwritten on replay), so a restart from the
checkpoint loses or repeats no bid.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewise.operators.features import CategoricalEncoding
from tablewise.plans.bid_model import BidOutcomeRun
from tablewise.sources.bids import LABEL, MODEL_CATEGORICALS, MODEL_NUMERICS
from tablewise.workspace import is_directory


def load_run(spark: SparkSession, path: str) -> tuple[CategoricalEncoding, LogisticRegressionModel]:
    """Vocabularies and model saved by ``BidOutcomeRun.save``."""
    model = LogisticRegressionModel.load(f"{path}/model")
    vocab = spark.read.parquet(f"{path}/vocabulary")
    labels: dict[str, list[str]] = {c: [] for c in MODEL_CATEGORICALS}
    for row in vocab.orderBy("column", "index").collect():
        labels[row["column"]].append(row["value"])
    return CategoricalEncoding(list(MODEL_CATEGORICALS), labels, list(MODEL_NUMERICS)), model


def start_scoring(
    bids_stream: DataFrame,
    encoding: CategoricalEncoding,
    model: LogisticRegressionModel,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the scoring query; scores go to ``output_dir/scores``."""
    present = F.lit(True)
    for c in MODEL_CATEGORICALS + MODEL_NUMERICS:
        present = present & F.col(c).isNotNull()
    eligible = bids_stream.filter(present & encoding.known_values())
    cols = ["BidId", "Timestamp", *MODEL_CATEGORICALS, *MODEL_NUMERICS, LABEL]
    deduped = eligible.select(*cols).dropDuplicates(["BidId"])
    run = BidOutcomeRun(rows=None, encoding=encoding, model=model)
    scored = run.score(deduped).select("BidId", "Timestamp", "probability")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/scores/batch_id={batch_id}")

    writer = scored.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def scored_bids(spark: SparkSession, output_dir: str) -> DataFrame:
    """Scores written by the scoring query so far; an empty table before its first batch."""
    folder = f"{output_dir}/scores"
    if not is_directory(spark, folder):
        return spark.createDataFrame([], "BidId bigint, Timestamp timestamp_ntz, probability double")
    return spark.read.parquet(folder).drop("batch_id")
