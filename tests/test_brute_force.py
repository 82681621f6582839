"""Jobs without reference SQL, checked against plain-Python computations on the real tables."""

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from tablewise.plans import collections, points, vectors


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lists_maps_and_records(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    lists = {r["list_id"]: r for r in table(d, "int_lists")}
    zips = {r["list_id"]: r["pairs"] for r in collections.array_zip(spark, d).collect()}
    maps = {r["list_id"]: r for r in collections.map_lookup(spark, d).collect()}
    recs = {r["list_id"]: r for r in collections.struct_fields(spark, d).collect()}
    for lid, r in lists.items():
        xs, tags, codes = r["xs"], r["tags"], r["codes"]
        if xs is None or tags is None:
            assert zips[lid] is None
        else:
            assert [(p["left"], p["right"]) for p in zips[lid]] == list(zip(xs, tags))
        m = None if codes is None else dict(codes)
        if m is None:
            assert (maps[lid]["at_1"], maps[lid]["at_10"], maps[lid]["updated"]) == (None, None, None)
        else:
            assert maps[lid]["at_1"] == m.get(1)
            assert maps[lid]["at_10"] == (m[10] if 10 in m else "Not found")
            assert maps[lid]["updated"] == {**m, 2: "two"}
        n = None if xs is None else len(xs)
        first = tags[0] if tags else None
        assert (recs[lid]["rec"]["id"], recs[lid]["rec"]["n"], recs[lid]["rec"]["first_tag"]) == (lid, n, first)
        assert (recs[lid]["n"], recs[lid]["first_tag"]) == (n, first)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vector_add_in_single_precision(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {r["pair_id"]: r["total"] for r in vectors.vector_add(spark, d).collect()}
    rejects = {r["pair_id"]: r["reason"] for r in vectors.vector_add_rejects(spark, d).collect()}
    for r in table(d, "vector_pairs"):
        a, b = r["a"], r["b"]
        if a is None or b is None or len(a) != len(b):
            assert r["pair_id"] not in got and r["pair_id"] in rejects
            continue
        want = [None if x is None or y is None else float(np.float32(x) + np.float32(y)) for x, y in zip(a, b)]
        have = got[r["pair_id"]]
        assert len(have) == len(want)
        for h, w in zip(have, want):
            assert (h is None and w is None) or (math.isnan(h) and math.isnan(w)) or h == w


def test_points_text_reads_back_exactly(spark, sf001):
    lines = points.points_text_sink(spark, sf001)
    pts = {(r["file_name"], r["line_no"]): r for r in points.split_features_label(spark, sf001).collect()}
    for r in lines.collect():
        *feats, label = r["line"].split(" ")
        p = pts[(r["file_name"], r["line_no"])]
        assert [float(x) for x in feats] == p["features"] and int(label) == p["label"]


def test_ramp_lines_are_shortest_round_trip_text(spark, sf001):
    for r in points.ramp_points_file(spark, sf001).collect():
        x = r["id"] * 0.7
        assert r["line"] == f"{x!r} {x!r} {0 if r['id'] < 50 else 1}"


def test_column_profile_counts(spark, sf001):
    from tablewise.plans import bid_tables

    rows = {}
    for r in table(sf001, "bids"):
        rows[r["BidId"]] = r  # copies are identical; one per bid
    prof = {r["column"]: r for r in bid_tables.bid_column_profile(spark, sf001).collect()}
    assert len(prof) == 29
    for col, p in prof.items():
        values = [r[col] for r in rows.values()]
        present = [v for v in values if v is not None]
        assert (p["non_null"], p["nulls"]) == (len(present), len(values) - len(present))
        exact = len(set(present))
        assert abs(p["approx_distinct"] - exact) <= max(3, 0.05 * exact)
