"""Text parsing of CSV feed lines, JSON student lines and numeric text on built rows."""

import os

import pytest
from pyspark.sql import functions as F

from tablewise.functions.text import csv_fields
from tablewise.sources import feed, numbers
from tablewise.sources.bids import BID_COLUMNS

GOOD = ("123,app,7,8,news,1,0.5,2026-03-02 00:41:48.380,30,M,ios,13.2,\"Model, \"\"X\"\"\",Mk,c1,phone,"
        "ab12,192.0.2.1,USA,1.5,-2.5,01234,1,5,6,3,banner,1.25,1")


def lines_df(spark, lines, name="f.csv"):
    return spark.createDataFrame([(name, i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no long, line string")


def test_csv_fields_quotes_and_empties(spark):
    df = spark.createDataFrame([('a,"b,c",,"d""e"',), (",x,",), ('"",z',)], "line string")
    got = [r[0] for r in df.select(csv_fields(F.col("line"))).collect()]
    assert got[0] == ["a", "b,c", None, 'd"e']
    assert got[1] == [None, "x", None]
    # A quoted empty field is present but empty text; only an unquoted empty field is missing.
    assert got[2] == ["", "z"]


def test_feed_load_types_skips_and_quarantines(spark):
    header = ",".join(BID_COLUMNS)
    short = ",".join(GOOD.split(",")[:10])
    bad_floor = GOOD.replace(",0.5,", ",NA,")
    bad_age = GOOD.replace(",30,M,", ",unknown,M,").replace("123,", "124,", 1)
    extra = GOOD.replace("123,", "125,", 1) + ",x"
    df = lines_df(spark, [header, GOOD, "", "   ", GOOD, short, bad_floor, bad_age, extra, "junk ###"])
    load = feed.load_feed(df)
    bids = load.bids.collect()
    assert len(bids) == 1  # the resent copy counts once
    b = bids[0]
    assert b["BidId"] == 123 and b["Zipcode"] == "01234" and b["Model"] == 'Model, "X"'
    assert b["Timestamp"].microsecond == 380000
    reasons = {r["line_no"]: r["reason"] for r in load.quarantined.collect()}
    assert set(reasons) == {6, 7, 8, 9, 10}
    assert reasons[7] == "bad BidFloor" and reasons[8] == "bad Age"
    counts = {r["status"]: r["lines"] for r in load.counts().collect()}
    assert counts == {"skipped": 3, "valid": 2, "quarantined": 5}


def test_numeric_lines_and_round_trip(spark):
    lines = ["# header comment", "1.5 -2e-3 1", "", "  3\t4  0 ", "nan 1 1", "1 2", "1 2 3 4", ".5 5. -1"]
    df = lines_df(spark, lines, "points_d2_x.txt")
    scan = numbers.scan(df)
    rows = {r["line_no"]: r["values"] for r in scan.rows.collect()}
    assert rows == {2: [1.5, -0.002, 1.0], 4: [3.0, 4.0, 0.0], 8: [0.5, 5.0, -1.0]}
    assert {r["line_no"] for r in scan.quarantined.collect()} == {5, 6, 7}
    pts = numbers.points(df)
    text = pts.select("file_name", "line_no", numbers.points_text(pts).alias("line"))
    back = numbers.scan(text.select(F.lit("points_d2_y.txt").alias("file_name"), "line_no", "line")).rows
    assert {r["line_no"]: r["values"] for r in back.collect()} == rows


@pytest.mark.parametrize("name,width", [("points_d3_a.txt", 4), ("dir/values_1.txt", 1), ("other.txt", None)])
def test_expected_width_from_file_name(spark, name, width):
    got = spark.range(1).select(numbers.expected_width(F.lit(name))).first()[0]
    assert got == width


def test_double_text_is_shortest_plain_decimal(spark):
    import random

    from tablewise.functions.text import double_text

    rnd = random.Random(2)
    vals = [0.7, 2.0999999999999996, -3.5, 123.0, 1e7, -1e7, 12345678901.2, 9.999999999999998e15]
    vals += [rnd.uniform(1e7, 1e16) for _ in range(300)] + [i * 0.7 for i in range(14_285_700, 14_285_800)]
    got = spark.createDataFrame([(v,) for v in vals], "x double").select("x", double_text(F.col("x")).alias("t"))
    for r in got.collect():
        assert r["t"] == repr(r["x"]) and float(r["t"]) == r["x"]


def test_overflowing_decimals_are_not_finite(spark):
    from tablewise.functions.text import is_decimal_text

    df = spark.createDataFrame([("1e400",), ("-1e309",), ("1e308",), (" 2.5 ",), ("NaN",), ("inf",)], "s string")
    assert [r[0] for r in df.select(is_decimal_text(F.col("s"))).collect()] == [False, False, True, True, False, False]


def test_read_lines_numbers_lines_across_many_splits(spark, tmp_path):
    from tablewise.sources.raw_lines import read_lines

    expected = {}
    for k in range(3):
        # Made-up feed lines for the test, including blank lines.
        lines = [f"{k},{i},x" if i % 17 else "" for i in range(1, 251)]
        ending = "\r\n" if k == 2 else "\n"
        (tmp_path / f"part_{k}.csv").write_text(ending.join(lines) + ending)
        expected.update({(f"part_{k}.csv", i + 1): s for i, s in enumerate(lines)})
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")  # many splits per file
    try:
        got = {(r["file_name"], r["line_no"]): r["line"] for r in read_lines(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == expected


def test_file_loaders_match_table_loaders(spark, sf001, tmp_path):
    import pyarrow.parquet as pq

    from tablewise.plans import feed as feed_jobs

    rows = pq.read_table(os.path.join(sf001, "bid_feed_lines.parquet")).to_pylist()
    by_file = {}
    for r in sorted(rows, key=lambda r: (r["file_name"], r["line_no"])):
        by_file.setdefault(r["file_name"], []).append(r["line"])
    for name, lines in by_file.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    from_files = feed_jobs.load_feed_files(spark, str(tmp_path)).collect()
    from_table = feed_jobs.bid_feed_load(spark, sf001).collect()
    assert sorted(map(tuple, from_files)) == sorted(map(tuple, from_table))


def test_read_lines_keeps_its_numbers_when_the_split_size_changes(spark, tmp_path):
    from tablewise.sources.raw_lines import read_lines

    lines = [f"line {i}" for i in range(1, 3001)]
    (tmp_path / "a.txt").write_text("\n".join(lines) + "\n")
    setting = "spark.sql.files.maxPartitionBytes"
    previous = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "4096")
        numbered = read_lines(spark, str(tmp_path))
        spark.conf.set(setting, "1500")
        got = sorted((r["line_no"], r["line"]) for r in numbered.collect())
    finally:
        spark.conf.set(setting, previous)
    assert got == list(enumerate(lines, 1))
