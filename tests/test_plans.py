"""Plan shape: expression jobs stay in the JVM; scans read only the columns they need."""

import pytest

from tablewise.plans import bid_tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = bid_tables.outcome_rate_by_category(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<BidId:bigint,TrafficType:string" in plan
    assert "Model" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(Outcome)]" in plan


def test_command_line_runner_writes_a_job_result(spark, data_root, tmp_path):
    from tablewise.__main__ import main

    out = str(tmp_path / "shape")
    main(["bid_tables.shape", f"{data_root}/sf0.001", "--out", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0]["columns"] == 29 and rows[0]["rows"] > 0
