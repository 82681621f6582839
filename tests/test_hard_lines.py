"""Feed and student lines that are hard to parse; all lines are made up for the test."""

import json

from pyspark.sql import functions as F

from tablewise.functions.text import csv_fields
from tablewise.sources.bids import model_rows, read_bids


def test_quoted_fields_keep_their_exact_text(spark):
    fields = ["x" * 200_000, '"' * 20_000, "a\rb", "a\u0085b", "a\u2028b", "a,b", ""]
    line = ",".join('"' + f.replace('"', '""') + '"' for f in fields)
    found = spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line"))).first()[0]
    assert found == fields


def test_features_need_no_outcome(spark, sf001):
    bids = read_bids(spark, sf001)
    assert model_rows(bids, labelled=False).count() > model_rows(bids).count()
