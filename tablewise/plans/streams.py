"""Stream jobs run to completion over a data folder, returning the tables they wrote.

Checkpoints and outputs live below the session's shared checkpoint folder, under
a name derived from the input table.  Running a job again resumes from its
checkpoint and reads only files that have landed since.  If a file that was read
before has been replaced or removed, the job starts over in a new folder, so its
result is always that of the present table.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.plans.bid_model import split_column, train_bid_outcome_model
from tablewise.sources.bids import LABEL, MODEL_CATEGORICALS, MODEL_NUMERICS, read_bids
from tablewise.streaming import device_sessions, feed_stream, online_model, outcome_report, scoring_stream
from tablewise.workspace import path_exists, stable_path, table_path


def _input_files(spark: SparkSession, table: str) -> DataFrame:
    """``path, length, modificationTime`` of the table's files; their contents are not read."""
    return spark.read.format("binaryFile").load(table).select("path", "length", "modificationTime")


def _base(spark: SparkSession, job: str, table: str) -> str:
    name = table if "://" in table else os.path.abspath(table)
    return stable_path(spark, "streams", job, hashlib.sha1(name.encode()).hexdigest()[:12])


def _growing_home(spark: SparkSession, job: str, table: str) -> str:
    """The last run's folder if all files it knew are unchanged, else a new one; new files are noted down."""
    base, now = _base(spark, job, table), _input_files(spark, table)
    home = None
    if path_exists(spark, f"{base}/inputs/_SUCCESS"):
        known = spark.read.parquet(f"{base}/inputs")
        latest = known.agg(F.max_by("home", "noted")).first()[0]
        before = known.filter(F.col("home") == latest)
        if before.join(now, now.columns, "left_anti").isEmpty():
            home = latest
    home = home or uuid.uuid4().hex[:12]
    noted = now.select(F.lit(home).alias("home"), F.current_timestamp().alias("noted"), *now.columns)
    noted.coalesce(1).write.mode("append").parquet(f"{base}/inputs")
    return f"{base}/{home}"


def _exact_home(spark: SparkSession, job: str, table: str) -> str:
    """One folder for each state of the table's files."""
    files = _input_files(spark, table).agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    ).first()
    return f"{_base(spark, job, table)}/{hashlib.sha1(repr(tuple(files)).encode()).hexdigest()[:12]}"


def bid_feed_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines ingested as a stream; the typed bids it loaded (BidId, Timestamp, Zipcode, Outcome)."""
    table = table_path(data_dir, "bid_feed_lines")
    home = _growing_home(spark, "bid_feed", table)
    lines = feed_stream.read_table_stream(spark, table, spark.read.parquet(table).schema)
    query = feed_stream.start_feed_ingest(lines, f"{home}/out", f"{home}/checkpoint")
    query.awaitTermination()
    return feed_stream.loaded_bids(spark, f"{home}/out").select("BidId", "Timestamp", "Zipcode", "Outcome")


def bid_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bids scored on a stream by the fitted outcome model: BidId, Timestamp, probability.

    A table with new or changed files gets a new model, and all its bids are scored by it.
    """
    table = table_path(data_dir, "bids")
    home = _exact_home(spark, "bid_scoring", table)
    model_dir = f"{home}/model"
    # The vocabulary is written last.
    if path_exists(spark, f"{model_dir}/vocabulary/_SUCCESS"):
        encoding, model = scoring_stream.load_run(spark, model_dir)
    else:
        run = train_bid_outcome_model(read_bids(spark, data_dir))
        run.save(model_dir)
        run.release()
        encoding, model = run.encoding, run.model
    stream = feed_stream.read_table_stream(spark, table, read_bids(spark, data_dir).schema)
    query = scoring_stream.start_scoring(stream, encoding, model, f"{home}/out", f"{home}/checkpoint")
    query.awaitTermination()
    return scoring_stream.scored_bids(spark, f"{home}/out")


def hourly_outcome_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bids, positives and positive rate per hour and traffic type, counted on a stream."""
    table = table_path(data_dir, "bids")
    home = _growing_home(spark, "hourly_outcomes", table)
    stream = feed_stream.read_table_stream(spark, table, read_bids(spark, data_dir).schema)
    query = outcome_report.start_hourly_report(stream, f"{home}/out", f"{home}/checkpoint")
    query.awaitTermination()
    return outcome_report.hourly_report(spark, f"{home}/out")


def device_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each device, which end after 30 minutes without a bid, followed on a stream."""
    table = table_path(data_dir, "bids")
    home = _growing_home(spark, "device_sessions", table)
    stream = feed_stream.read_table_stream(spark, table, read_bids(spark, data_dir).schema)
    query = device_sessions.start_device_sessions(stream, f"{home}/out", f"{home}/checkpoint")
    query.awaitTermination()
    return device_sessions.device_sessions(spark, f"{home}/out")


def bid_model_stream_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome model learnt on a stream of bids: train_bids, test_bids and the final model's test AUC."""
    table = table_path(data_dir, "bids")
    home = _growing_home(spark, "online_model", table)
    stream = feed_stream.read_table_stream(spark, table, read_bids(spark, data_dir).schema)
    needed = [*MODEL_CATEGORICALS, *MODEL_NUMERICS, LABEL]
    rows = stream.select("BidId", *needed).dropna().withColumn("split", split_column())
    query = online_model.start_online_training(rows, f"{home}/out", f"{home}/checkpoint")
    query.awaitTermination()
    return online_model.online_model_report(spark, f"{home}/out")


# ------------------------------------------------------------- reference SQL

HOURLY_OUTCOME_SQL = """
WITH b AS (SELECT DISTINCT BidId, Timestamp, TrafficType, Outcome FROM bids)
SELECT date_trunc('hour', Timestamp) AS hour, TrafficType, count(*) AS bids,
       count(*) FILTER (WHERE Outcome = 1) AS positives,
       count(*) FILTER (WHERE Outcome = 1) / nullif(count(Outcome), 0) AS rate
FROM b GROUP BY ALL
"""

DEVICE_SESSIONS_SQL = """
WITH b AS (SELECT DISTINCT BidId, DeviceId, Timestamp, Outcome FROM bids WHERE DeviceId IS NOT NULL),
s AS (SELECT *, coalesce(Timestamp >= lag(Timestamp) OVER (PARTITION BY DeviceId ORDER BY Timestamp) + INTERVAL 30 MINUTE, true) AS starts FROM b),
n AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY DeviceId ORDER BY Timestamp, starts DESC ROWS UNBOUNDED PRECEDING) AS session FROM s)
SELECT DeviceId, min(Timestamp) AS session_start, max(Timestamp) AS session_end, count(*) AS bids,
       count(*) FILTER (WHERE Outcome = 1) AS positives
FROM n GROUP BY DeviceId, session
"""
