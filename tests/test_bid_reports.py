"""Interval join, price bands and attribute association against plain computations."""

import pytest
from pyspark.sql import functions as F

from tablewise.operators.association import cramers_v
from tablewise.operators.interval_join import join_on_intervals
from tablewise.plans import bid_reports
from tablewise.sources.bids import BID_SCHEMA, read_bids


@pytest.mark.parametrize("block_rows", [7, 20_000])
def test_points_meet_the_intervals_that_hold_them(spark, block_rows):
    # Key "hot" has most rows in few buckets; intervals are shorter and longer than a bucket, empty or reversed.
    points = [(("hot" if i % 3 else f"k{i % 5}"), i, (i * 37) % 90 - 40) for i in range(200)] + [(None, 900, 1), ("hot", 901, None)]
    intervals = [(("hot" if i % 4 else f"k{i % 5}"), i, (i * 53) % 80 - 40, (i * 53) % 80 - 40 + (i % 13) * 5 - 5) for i in range(120)]
    intervals += [(None, 900, 0, 5), ("hot", 901, None, 5)]
    found = join_on_intervals(spark.createDataFrame(points, "key string, point long, at long"),
                              spark.createDataFrame(intervals, "key string, interval long, start long, end long"),
                              ["key"], "at", "start", "end", width=10, block_rows=block_rows)
    assert found.columns == ["key", "point", "at", "interval", "start", "end"]
    expected = [(p[1], i[1]) for p in points for i in intervals
                if None not in (p[0], p[2], i[2]) and p[0] == i[0] and i[2] <= p[2] < i[3]]
    assert sorted((r.point, r.interval) for r in found.collect()) == sorted(expected)


def test_close_bids_need_no_nested_loop(spark, sf001):
    plan = bid_reports.close_device_bids(spark, sf001)._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("days", [(None, None), ("2026-03-05", "2026-03-09")])
def test_bands_from_summaries_are_equally_filled(spark, data_root, tmp_path, days):
    bids = read_bids(spark, f"{data_root}/sf0.1")
    bid_reports.write_floor_summaries(bids, str(tmp_path / "summaries"))
    found = bid_reports.floor_bands(spark.read.parquet(str(tmp_path / "summaries")), 20, *days).collect()
    floors = {}
    within = bids.filter(F.col("Timestamp").cast("date").between(days[0] or "2000-01-01", days[1] or "2100-01-01"))
    for r in within.filter("BidFloor IS NOT NULL").select("BidId", "TrafficType", "BidFloor").distinct().collect():
        floors.setdefault(r.TrafficType, []).append(r.BidFloor)
    assert len(found) == 20 * len(floors)
    for r in found:
        own = floors[r.TrafficType]
        assert r.bids == len(own) and r.high in own and r.low <= r.high
        assert sum(x < r.high for x in own) <= (r.band / 20 + 0.01) * len(own)
        assert sum(x <= r.high for x in own) >= (r.band / 20 - 0.01) * len(own)
        if r.band in (1, 20):
            assert (r.low if r.band == 1 else r.high) == (min(own) if r.band == 1 else max(own))


def test_association_of_equal_and_independent_columns(spark):
    rows = [(i % 2, str(i % 2), i // 2 % 2, "one", None) for i in range(40)]
    found = cramers_v(spark.createDataFrame(rows, "a int, b string, c int, d string, e string"), ["a", "b", "c", "d", "e"])
    v = {(r.attribute_a, r.attribute_b): (r.rows, r.cramers_v) for r in found.collect()}
    assert v["a", "b"] == (40, 1.0) and v["a", "c"] == (40, 0.0) and v["a", "d"] == (40, None) and v["a", "e"] == (0, None) and len(v) == 10


def test_reports_of_no_bids(spark, tmp_path):
    spark.createDataFrame([], BID_SCHEMA).write.parquet(str(tmp_path / "bids.parquet"))
    assert [tuple(r) for r in bid_reports.bid_report_by_level(spark, str(tmp_path)).collect()] == [("total", None, None, 0, None, None, 0)]
    assert bid_reports.close_device_bids(spark, str(tmp_path)).isEmpty() and bid_reports.bid_floor_bands(spark, str(tmp_path)).isEmpty()
