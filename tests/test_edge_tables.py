"""Bid jobs on an empty table, a single bid and a single-valued category."""

import os

import pytest
from pyspark.sql import functions as F

from tablewise.operators.features import CategoricalEncoding
from tablewise.plans import bid_tables


@pytest.fixture(scope="module")
def tiny_dirs(spark, sf001, tmp_path_factory):
    bids = spark.read.parquet(os.path.join(sf001, "bids.parquet"))
    empty = str(tmp_path_factory.mktemp("empty"))
    one = str(tmp_path_factory.mktemp("one"))
    bids.limit(0).write.parquet(os.path.join(empty, "bids.parquet"))
    first = bids.filter(F.col("Outcome").isNotNull() & F.col("BidFloor").isNotNull()).orderBy("BidId").limit(1)
    first.union(first).write.parquet(os.path.join(one, "bids.parquet"))  # one bid, sent twice
    return empty, one


JOBS = [
    bid_tables.string_index, bid_tables.outcome_rate_by_category, bid_tables.roc_auc_by_country,
    bid_tables.roc_auc_binned_by_country, bid_tables.head_rows, bid_tables.sample_rows,
    bid_tables.partition_rows, bid_tables.bid_floor_histogram, bid_tables.bid_describe,
    bid_tables.bid_floor_moments, bid_tables.bid_group_average, bid_tables.shape, bid_tables.encode_categoricals,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_empty_and_single_bid(spark, tiny_dirs, job):
    empty, one = tiny_dirs
    job(spark, empty).collect()
    rows = job(spark, one).collect()
    if job is bid_tables.head_rows or job is bid_tables.sample_rows or job is bid_tables.partition_rows:
        assert len(rows) == 1
    if job is bid_tables.roc_auc_by_country:
        assert rows[0]["auc"] is None
    if job is bid_tables.bid_floor_histogram:
        assert [r["count"] for r in rows if r["bin"] == 1] == [1] and sum(r["count"] for r in rows) == 1
    if job is bid_tables.shape:
        assert rows[0]["rows"] == 2


def test_single_valued_category_has_empty_block(spark):
    df = spark.createDataFrame([(1, "x", "a", 2.0), (2, "x", "b", 3.0), (3, "x", "a", 0.0)],
                               "id long, c string, d string, v double")
    enc = CategoricalEncoding.fit(df, ["c", "d"], ["v"])
    assert enc.block_width("c") == 0 and enc.width == 2
    feats = {r["id"]: r["features"].toArray().tolist() for r in enc.transform(df).collect()}
    assert feats == {1: [1.0, 2.0], 2: [0.0, 3.0], 3: [1.0, 0.0]}
    entries = sorted((r["id"], r["position"], r["value"]) for r in enc.entries(df, "id").collect())
    assert entries == [(1, 0, 1.0), (1, 1, 2.0), (2, 1, 3.0), (3, 0, 1.0)]
