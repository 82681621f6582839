"""Streaming ingestion and scoring survive a stop and restart without losing or repeating rows."""

import os

from pyspark.sql import functions as F

from tablewise.sources import feed
from tablewise.sources.bids import BID_COLUMNS, read_bids
from tablewise.streaming import feed_stream, scoring_stream
from tablewise.plans.bid_model import train_bid_outcome_model

LINE = ("{id},app,7,8,news,1,0.5,2026-03-02 00:41:48.380,30,M,ios,13.2,m,Mk,c1,phone,"
        "ab12,192.0.2.1,USA,1.5,-2.5,01234,1,5,6,3,banner,1.25,{y}")


def write_part(spark, landing, name, rows):
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    df.coalesce(1).write.parquet(os.path.join(landing, name))


def landing_stream(spark, landing, schema):
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)


def test_feed_stream_restart_loads_each_bid_once(spark, tmp_path):
    base = str(tmp_path)
    landing = os.path.join(base, "landing")
    header = ",".join(BID_COLUMNS)
    first = [("a.csv", 1, header), ("a.csv", 2, LINE.format(id=1, y=0)), ("a.csv", 3, "junk"),
             ("a.csv", 4, LINE.format(id=2, y=1))]
    second = [("b.csv", 1, LINE.format(id=2, y=1)), ("b.csv", 2, LINE.format(id=3, y=0)), ("b.csv", 3, "")]
    schema = "file_name string, line_no long, line string"
    write_part(spark, landing, "part1", first)
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    feed_stream.start_feed_ingest(landing_stream(spark, landing, schema), out, ckpt).awaitTermination()
    assert sorted(r["BidId"] for r in feed_stream.loaded_bids(spark, out).collect()) == [1, 2]
    write_part(spark, landing, "part2", second)
    feed_stream.start_feed_ingest(landing_stream(spark, landing, schema), out, ckpt).awaitTermination()
    loaded = feed_stream.loaded_bids(spark, out)
    assert sorted(r["BidId"] for r in loaded.collect()) == [1, 2, 3]
    batch = feed.load_feed(spark.createDataFrame(first + second, schema)).bids
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, batch.select(*loaded.columns).collect()))
    assert [r["line_no"] for r in feed_stream.quarantined_lines(spark, out).collect()] == [3]


def test_scoring_stream_scores_each_bid_once(spark, sf001, tmp_path):
    bids = read_bids(spark, sf001)
    run = train_bid_outcome_model(bids)
    base = str(tmp_path)
    landing = os.path.join(base, "landing")
    ids = [r[0] for r in bids.select("BidId").distinct().orderBy("BidId").limit(40).collect()]
    part1 = bids.filter(F.col("BidId").isin(ids[:25]))
    part2 = bids.filter(F.col("BidId").isin(ids[20:]))  # overlaps: resent bids
    part1.coalesce(1).write.parquet(os.path.join(landing, "p1"))
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    stream = landing_stream(spark, landing, bids.schema)
    scoring_stream.start_scoring(stream, run.encoding, run.model, out, ckpt).awaitTermination()
    part2.coalesce(1).write.parquet(os.path.join(landing, "p2"))
    stream = landing_stream(spark, landing, bids.schema)
    scoring_stream.start_scoring(stream, run.encoding, run.model, out, ckpt).awaitTermination()
    scored = scoring_stream.scored_bids(spark, out)
    assert scored.count() == scored.select("BidId").distinct().count()
    eligible = bids.filter(F.col("BidId").isin(ids)).filter(run.encoding.known_values())
    for c in ["TrafficType", "AppSiteCategory", "Position", "Gender", "DeviceType", "Country",
              "CreativeType", "CreativeCategory", "Age", "BidFloor"]:
        eligible = eligible.filter(F.col(c).isNotNull())
    assert scored.count() == eligible.select("BidId").distinct().count()
    batch = {r["BidId"]: r["probability"] for r in run.score(eligible.dropDuplicates(["BidId"])).collect()}
    for r in scored.collect():
        assert abs(r["probability"] - batch[r["BidId"]]) < 1e-12


def test_shared_paths_are_the_configured_folder(spark):
    from tablewise.workspace import shared_dir, stable_path

    configured = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert shared_dir(spark) == configured
    assert stable_path(spark, "streams", "x") == stable_path(spark, "streams", "x") == f"{configured}/streams/x"


def test_feed_stream_job_reads_a_folder_table_and_resumes(spark, sf001, tmp_path):
    from tablewise.plans import feed as feed_jobs
    from tablewise.plans import streams

    data_dir = str(tmp_path / "data")
    lines = spark.read.parquet(os.path.join(sf001, "bid_feed_lines.parquet"))
    lines.repartition(3).write.parquet(os.path.join(data_dir, "bid_feed_lines.parquet"))  # a folder of parts
    first = streams.bid_feed_stream_load(spark, data_dir).collect()
    again = streams.bid_feed_stream_load(spark, data_dir).collect()
    batch = feed_jobs.bid_feed_load(spark, data_dir).select("BidId", "Timestamp", "Zipcode", "Outcome").collect()
    assert len(first) > 0
    assert sorted(map(tuple, first)) == sorted(map(tuple, again)) == sorted(map(tuple, batch))


def test_outputs_before_the_first_batch_are_empty_tables(spark, tmp_path):
    out = str(tmp_path / "never_written")
    assert feed_stream.loaded_bids(spark, out).count() == 0
    assert feed_stream.quarantined_lines(spark, out).columns == ["file_name", "line_no", "reason", "line"]
    assert scoring_stream.scored_bids(spark, out).columns == ["BidId", "Timestamp", "probability"]


def test_stream_jobs_start_over_when_a_file_was_replaced_and_resume_when_one_landed(spark, sf001, tmp_path):
    from tablewise.plans import streams

    bids = read_bids(spark, sf001).select("*").limit(400)
    table = str(tmp_path / "bids.parquet")
    bids.coalesce(1).write.parquet(table)

    def counted() -> int:
        return sum(r["bids"] for r in streams.hourly_outcome_stream(spark, str(tmp_path)).collect())

    first = counted()
    assert first == bids.select("BidId").distinct().count()
    landed = read_bids(spark, sf001).limit(900)  # holds the first bids again: resent ones count once
    landed.coalesce(1).write.mode("append").parquet(table)
    states = spark.sparkContext._jvm.java.io.File(spark.conf.get("spark.checkpoint.dir") + "/streams/hourly_outcomes")
    assert counted() == landed.unionByName(bids).select("BidId").distinct().count()
    homes = lambda: sum(len([f for f in d.listFiles() if f.getName() != "inputs"]) for d in states.listFiles())
    before = homes()
    bids.limit(50).coalesce(1).write.mode("overwrite").parquet(table)
    assert counted() == read_bids(spark, str(tmp_path)).select("BidId").distinct().count() <= 50
    assert homes() == before + 1
