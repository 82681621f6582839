"""Singular vectors against NumPy, and look-ups that read little of the stored bids."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewise.operators.factors import write_singular_vectors
from tablewise.plans import bid_reports, bid_store
from tablewise.sources.bids import BID_SCHEMA, read_bids


def matrix_of(rows, columns, cells):
    matrix = np.zeros((len(rows), len(columns)))
    for row, column, value in cells:
        matrix[rows.index(row), columns.index(column)] = value
    return matrix


@pytest.mark.parametrize("shape,rank", [((40, 60), 40), ((30, 4), 4), ((25, 30), 2), ((1, 1), 1)])
def test_singular_vectors_equal_numpy(spark, tmp_path, shape, rank):
    rng = np.random.default_rng(6)
    matrix = rng.integers(0, 4, (shape[0], rank)) @ rng.integers(0, 3, (rank, shape[1])) + (0.0 if rank > 1 else 2.0)
    cells = spark.createDataFrame([(int(i), int(j) - 3, float(matrix[i, j])) for i, j in zip(*np.nonzero(matrix))], "row long, column long, value double")
    found = write_singular_vectors(cells, 5, str(tmp_path / "f"))
    exact = np.append(np.linalg.svd(matrix, compute_uv=False), np.zeros(5))[:5]
    assert [v for v, _ in found] == pytest.approx(exact, rel=0.01, abs=1e-6 * exact[0])
    assert [s for _, s in found] == pytest.approx(exact ** 2 / (matrix ** 2).sum(), rel=0.02, abs=1e-6)
    u, v = (np.array([r.v for r in spark.read.parquet(str(tmp_path / "f" / side)).orderBy(key).collect()]) for side, key in (("rows", "row"), ("columns", "column")))
    used = matrix[np.ix_(matrix.any(axis=1), matrix.any(axis=0))]
    assert u.T @ u == pytest.approx(np.eye(u.shape[1]), abs=1e-3) and v.T @ v == pytest.approx(np.eye(v.shape[1]), abs=1e-3)
    assert np.diag(u.T @ used @ v) == pytest.approx(exact[: u.shape[1]], rel=0.01)


def test_factors_of_the_bids(spark, sf001):
    cells = [tuple(r) for r in read_bids(spark, sf001).filter("CampaignId IS NOT NULL").select("BidId", "PublisherId", "CampaignId").distinct()
             .groupBy("PublisherId", "CampaignId").count().collect()]
    exact = np.linalg.svd(matrix_of(sorted({c[0] for c in cells}), sorted({c[1] for c in cells}), cells), compute_uv=False)[:5]
    assert [r.singular_value for r in bid_reports.publisher_campaign_factors(spark, sf001).collect()] == pytest.approx(exact, rel=0.01)


def test_look_ups_read_few_files(spark, sf001, tmp_path):
    path, bids = str(tmp_path / "store"), read_bids(spark, sf001)
    bid_store.write_bid_store(bids, path)
    stored = spark.read.parquet(path)
    assert sorted(map(repr, stored.select(*bids.columns).collect())) == sorted(map(repr, bids.distinct().collect()))
    files = stored.select(F.input_file_name().alias("f")).distinct().count()
    device = bids.filter("DeviceId IS NOT NULL").first().DeviceId
    for found in (bid_store.bids_of_device(spark, path, device), bid_store.bids_of_hour(spark, path, datetime(2026, 3, 9, 14))):
        scan = next(line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "PartitionFilters" in line)
        assert "device_group" in scan.split("PartitionFilters")[1] or "day" in scan.split("PartitionFilters")[1]
    group = stored.filter(F.col("device_group") == 3).select(F.input_file_name().alias("f")).distinct().count()
    day = stored.filter("day = '2026-03-09'").select(F.input_file_name().alias("f")).distinct().count()
    assert 0 < group < files / 10 and 0 < day < files / 10


def test_bids_are_stored_through_one_shuffle(spark, tmp_path):
    """Made-up bids: one device has most of them, some lack a device or a time, and some were sent twice."""
    times = [datetime(2026, 3, 1 + i % 3, i % 24) if i % 11 else None for i in range(60)]
    rows = [{"BidId": i, "PublisherId": 1, "DeviceId": None if i % 7 == 0 else "hot" if i % 5 else f"d{i}", "Timestamp": t} for i, t in enumerate(times)]
    for name, sent in (("some", rows + rows[::4] + rows[:3]), ("none", [])):
        bids = spark.createDataFrame([tuple(r.get(c) for c in BID_SCHEMA.names) for r in sent], BID_SCHEMA)
        plan = bid_store.placed_bids(bids)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("partitioning(") == plan.count("rangepartitioning(") == plan.count("Sort [") == 1 and "HashAggregate" not in plan
        bid_store.write_bid_store(bids, str(tmp_path / name))
    stored = spark.read.parquet(str(tmp_path / "some"))
    assert sorted((r.BidId, r.DeviceId, r.Timestamp) for r in stored.collect()) == [(r["BidId"], r["DeviceId"], r["Timestamp"]) for r in rows]
    assert spark.read.schema(BID_SCHEMA).parquet(str(tmp_path / "none")).isEmpty()
