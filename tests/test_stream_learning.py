"""Sessions and the outcome model on streams: any cut into batches, late and resent bids, and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from tablewise.plans.bid_model import bid_outcome_model, split_column
from tablewise.sources.bids import LABEL, MODEL_CATEGORICALS, MODEL_NUMERICS, read_bids
from tablewise.streaming import device_sessions, online_model


def land(bids, landing, parts):
    """Write the bids in parts, in no order of time; each part repeats some bids of the one before."""
    place = F.pmod(F.xxhash64("BidId"), F.lit(10 * parts))
    for n in range(parts):
        part = bids.filter(place.between(10 * n - 2, 10 * n + 9))
        part.coalesce(1).write.parquet(os.path.join(landing, f"part{n}"))
        yield n


def stream(spark, landing, schema):
    return (spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(landing))


def test_sessions_equal_a_batch_computation(spark, sf001, tmp_path):
    bids, landing, out, checkpoint = read_bids(spark, sf001), *(str(tmp_path / x) for x in ("landing", "out", "checkpoint"))
    assert device_sessions.device_sessions(spark, out).isEmpty()
    for n in land(bids, landing, 4):
        if n % 2:  # two batches in each run
            device_sessions.start_device_sessions(stream(spark, landing, bids.schema), out, checkpoint).awaitTermination()
    found = device_sessions.device_sessions(spark, out).collect()
    times = {}
    for r in bids.filter("DeviceId IS NOT NULL").select("BidId", "DeviceId", "Timestamp", "Outcome").distinct().collect():
        times.setdefault(r.DeviceId, []).append((r.Timestamp, r.Outcome == 1))
    expected = []
    for device, own in times.items():
        sessions = []
        for at, positive in sorted(own):
            if not sessions or (at - sessions[-1][2]).total_seconds() >= 1800:
                sessions.append([device, at, at, 0, 0])
            sessions[-1][2:] = [at, sessions[-1][3] + 1, sessions[-1][4] + positive]
        expected += map(tuple, sessions)
    assert sorted(map(tuple, found)) == sorted(expected)


def test_idle_time_of_exactly_thirty_minutes_ends_a_session(spark):
    spans = spark.createDataFrame([("a", "2026-03-02 23:50:00", 1), ("a", "2026-03-03 00:19:59.999999", 0), ("a", "2026-03-03 00:49:59.999999", None),
                                   (None, "2026-03-02 00:00:00", 1)], "DeviceId string, at string, Outcome int")
    bids = spans.withColumn("Timestamp", F.col("at").cast("timestamp_ntz"))
    found = device_sessions.merged_sessions(device_sessions.spans_of_bids(bids)).collect()
    assert sorted((r.bids, r.positives) for r in found) == [(1, 0), (2, 1)]


def test_batches_leave_joining_days_to_the_reader(spark, tmp_path):
    """Made-up bids: a session over midnight, bids without a time or device, and a bid sent twice."""
    rows = [(1, "a", "2026-03-02 23:30:00", 1), (2, "a", "2026-03-02 23:50:00", 0), (3, "a", "2026-03-03 00:10:00", 1), (3, "a", "2026-03-03 00:10:00", 1),
            (4, "a", "2026-03-03 00:40:00", None), (5, "b", None, 1), (6, "b", None, 0), (7, None, "2026-03-02 23:50:00", 1)]
    bids = spark.createDataFrame(rows, "BidId long, DeviceId string, at string, Outcome int").withColumn("Timestamp", F.col("at").cast("timestamp_ntz"))
    landing, out, checkpoint = (str(tmp_path / x) for x in ("landing", "out", "checkpoint"))
    bids.coalesce(1).write.parquet(landing)
    device_sessions.start_device_sessions(stream(spark, landing, bids.schema), out, checkpoint).awaitTermination()
    counts = lambda df: sorted((r.DeviceId, str(r.session_start), r.bids, r.positives) for r in df.collect())
    others = [("a", "2026-03-03 00:40:00", 1, 0), ("b", "None", 1, 0), ("b", "None", 1, 1)]
    assert counts(spark.read.parquet(f"{out}/sessions")) == [("a", "2026-03-02 23:30:00", 2, 1), ("a", "2026-03-03 00:10:00", 1, 1), *others]
    assert counts(device_sessions.device_sessions(spark, out)) == [("a", "2026-03-02 23:30:00", 3, 2), *others]
    shuffles = [device_sessions.merged_sessions(device_sessions.spans_of_bids(bids), across_days=days)._jdf.queryExecution().executedPlan().toString().count("Exchange ")
                for days in (False, True)]
    assert shuffles == [1, 2]


def test_online_model_learns_each_bid_once_and_survives_a_restart(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.1")
    bids, landing = read_bids(spark, folder), str(tmp_path / "landing")

    def learn(name):
        rows = (stream(spark, landing, bids.schema).select("BidId", *MODEL_CATEGORICALS, *MODEL_NUMERICS, LABEL).dropna()
                .withColumn("split", split_column()))
        online_model.start_online_training(rows, str(tmp_path / name), str(tmp_path / f"{name}-checkpoint")).awaitTermination()
        return online_model.load_model(spark, str(tmp_path / name))

    for n in land(bids, landing, 3):
        if n != 1:
            stopped = learn("stopped")
    whole = learn("whole")
    assert (whole.weights == stopped.weights).all() and (whole.precision == stopped.precision).all()
    report = online_model.online_model_report(spark, str(tmp_path / "whole")).first()
    batch = {r.split: r for r in bid_outcome_model(spark, folder).collect()}
    assert (report.train_bids, report.test_bids) == (batch["train"].rows, batch["test"].rows)
    assert report.auc == pytest.approx(batch["test"].auc, abs=0.01)


def test_online_model_without_bids(spark, tmp_path):
    assert tuple(online_model.online_model_report(spark, str(tmp_path)).first()) == (0, 0, None)
