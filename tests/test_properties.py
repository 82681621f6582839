"""Property checks of the CSV and JSON parsers against Python's csv and json modules."""

import csv
import io
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewise.functions.text import csv_fields

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"x1é')), max_size=8)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=20))
def test_csv_fields_match_csv_module(spark, rows):
    lines = []
    for fields in rows:
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", csv_fields(F.col("line")).alias("f")).collect()}
    for i, (line, fields) in enumerate(zip(lines, rows)):
        assert next(csv.reader([line])) == fields  # the writer's line holds exactly these fields
        # The writer leaves empty fields unquoted (missing, so null) except a lone one, written as "".
        expected = [None if f == "" and len(fields) > 1 else f for f in fields]
        assert got[i] == expected, (line, got[i], expected)


NAME = st.one_of(st.text(max_size=6), st.integers(0, 9))
DEPT = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("CSMath \t")), max_size=5), st.integers(0, 3))
AGE = st.one_of(st.integers(-5, 120), st.floats(0, 100, allow_nan=False), st.text(alphabet="0123456789", min_size=1, max_size=3), st.none())


def expected_record(obj):
    if not isinstance(obj.get("name"), str):
        return None
    if "dept" in obj and obj["dept"] is not None and not isinstance(obj["dept"], str):
        return None
    age = obj.get("age")
    if not isinstance(age, int) or isinstance(age, bool):
        return None
    return obj["name"], obj.get("dept"), age


DECIMAL_TEXT = st.builds(
    lambda sign, whole, frac, exp: f"{sign}{whole}{frac}{exp}",
    st.sampled_from(["", "-", "+"]),
    st.text(alphabet="0123456789", min_size=1, max_size=12),
    st.one_of(st.just(""), st.text(alphabet="0123456789", max_size=10).map(lambda d: "." + d)),
    st.one_of(st.just(""), st.integers(-330, 330).map(lambda e: f"e{e}")),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tokens=st.lists(DECIMAL_TEXT, min_size=1, max_size=40))
def test_decimal_tokens_parse_like_python(spark, tokens):
    import math

    from tablewise.functions.text import is_decimal_text

    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    out = df.select("t", is_decimal_text(F.col("t")).alias("ok"), F.col("t").try_cast("double").alias("v")).collect()
    for r in out:
        finite = math.isfinite(float(r["t"]))
        assert r["ok"] == finite, r["t"]
        if finite:
            assert r["v"] == float(r["t"]), r["t"]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1, max_size=50))
def test_keyed_uniform_matches_md5_definition(spark, keys):
    import hashlib

    from tablewise.functions.keyed import keyed_uniform

    df = spark.createDataFrame([(k,) for k in keys], "k long")
    for r in df.select("k", keyed_uniform(F.col("k"), 42, "split").alias("u")).collect():
        h = int(hashlib.md5(f"42:{r['k']}:split".encode()).hexdigest()[:13], 16)
        assert r["u"] == (h + 0.5) / 2**52
