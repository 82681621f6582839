"""Jobs over the raw bid feed lines: split, name, type, and model from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.drift import attribute_drift
from tablewise.plans.bid_model import train_bid_outcome_model
from tablewise.sources.bids import MODEL_CATEGORICALS, MODEL_NUMERICS, distinct_bids, read_bids
from tablewise.sources.feed import classify_lines, load_feed, named_fields, split_lines
from tablewise.sources.raw_lines import read_lines
from tablewise.workspace import scratch_path, table_path


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "bid_feed_lines"))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty feed line split into its quote-aware text fields."""
    return split_lines(read_feed_lines(spark, data_dir))


def rename_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-sized (29-field) lines with fields named by bid column; shows four of them."""
    named = named_fields(read_feed_lines(spark, data_dir))
    return named.select("file_name", "line_no", "BidId", "Timestamp", "Zipcode", "Outcome")


def bid_feed_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the feed into the typed 29-column bid table (one row per BidId).

    Writes the bid table, the quarantine and the line counts below
    ``output_dir`` (a new folder under the shared checkpoint folder by default)
    and returns the written bid table.
    """
    folder = output_dir or scratch_path(spark, "bid_feed_load")
    return load_feed(read_feed_lines(spark, data_dir)).write(folder).bids


def bid_feed_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: lines, valid (loadable) lines, skipped (blank or header) and quarantined lines."""
    classified = classify_lines(read_feed_lines(spark, data_dir))
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.sum(F.when(F.col("status") == s, 1).otherwise(0)).cast("bigint").alias(s)
          for s in ("valid", "skipped", "quarantined")],
    )


def bid_feed_quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined feed lines counted by reason (what is wrong with the feed, and how often)."""
    bad = load_feed(read_feed_lines(spark, data_dir)).quarantined
    return bad.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def bid_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that failed validation, with the first reason."""
    return load_feed(read_feed_lines(spark, data_dir)).quarantined


def load_feed_files(spark: SparkSession, path: str, output_dir: str | None = None) -> DataFrame:
    """Load raw headerless bid CSV files (a file, folder or glob) into the typed bid table.

    Same validation and outputs as ``bid_feed_load`` (bids, quarantine, line
    counts below ``output_dir``), reading the files themselves.
    """
    folder = output_dir or scratch_path(spark, "bid_feed_files")
    return load_feed(read_lines(spark, path)).write(folder).bids


def bid_outcome_model_from_feed(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The bid outcome model trained end to end from raw feed lines.

    The feed load (typed bids, quarantine with file, line and reason, line
    counts) and the model reports (classes, weights, model) are written below
    ``output_dir``; returns ``split, rows, auc``.
    """
    folder = output_dir or scratch_path(spark, "bid_outcome_model_from_feed")
    bids = load_feed(read_feed_lines(spark, data_dir)).write(f"{folder}/feed").bids
    return train_bid_outcome_model(bids).report(f"{folder}/model")


def new_feed_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bids of the raw feed scored by the model of the bids table: BidId, probability, unseen_column, unseen_value.

    A bid with a category value that the model never saw is set aside: it has no
    probability, and its first such column and value are named.  Feed bids that
    lack one of the model's attributes give no row.
    """
    run = train_bid_outcome_model(read_bids(spark, data_dir))
    run.release()
    new = load_feed(read_feed_lines(spark, data_dir)).bids.dropna(subset=MODEL_CATEGORICALS + MODEL_NUMERICS)
    unseen = run.encoding.first_unseen()
    return run.score(new.withColumn("_unseen", unseen)).select(
        "BidId",
        F.when(F.col("_unseen").isNull(), F.col("probability")).alias("probability"),
        F.col("_unseen.column").alias("unseen_column"),
        F.col("_unseen.value").alias("unseen_value"),
    )


def new_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model attribute of the raw feed's bids has moved from the stored bids (see ``attribute_drift``).

    Read it before scoring a feed: a model is only as good as its training bids are like the new ones.
    """
    attributes = MODEL_CATEGORICALS + MODEL_NUMERICS
    new = load_feed(read_feed_lines(spark, data_dir)).bids
    return attribute_drift(distinct_bids(read_bids(spark, data_dir), attributes), new, MODEL_CATEGORICALS, MODEL_NUMERICS)


# ------------------------------------------------------------- reference SQL
# Independent statements of exact results, in DuckDB SQL over tables of the
# same names; the tests compare the jobs above with them.

_FIELDS_SQL = r"""
list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
  lambda f: CASE WHEN f = '' THEN NULL
                 WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                   THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                 ELSE f END)
"""

CSV_SCAN_SQL = f"""
SELECT file_name, line_no, CAST(len(fields) AS INTEGER) AS n_fields, fields
FROM (SELECT file_name, line_no, {_FIELDS_SQL} AS fields FROM bid_feed_lines WHERE line <> '')
"""

RENAME_POSITIONAL_SQL = f"""
SELECT file_name, line_no, f[1] AS BidId, f[8] AS Timestamp, f[22] AS Zipcode, f[29] AS Outcome
FROM (SELECT file_name, line_no, {_FIELDS_SQL} AS f FROM bid_feed_lines) WHERE len(f) = 29
"""


def _feed_sql_parts() -> tuple[list[str], list[str]]:
    """Per-field validity checks and typed projections, built from the declared column types."""
    from tablewise.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN, TIMESTAMP_PATTERN
    from tablewise.sources.bids import BID_COLUMNS, BID_TYPES

    def rx(pattern: str) -> str:
        return pattern.replace("^", "").replace("$", "")

    checks, typed = [], []
    for i, c in enumerate(BID_COLUMNS, start=1):
        f = f"f[{i}]"
        kind = BID_TYPES[c].simpleString()
        if kind in ("bigint", "int"):
            sql_type = "BIGINT" if kind == "bigint" else "INTEGER"
            ok = (f"(regexp_full_match({f}, '{rx(INTEGER_PATTERN)}') "
                  f"AND TRY_CAST(trim({f}) AS {sql_type}) IS NOT NULL)")
            checks.append(ok if c == "BidId" else f"({f} IS NULL OR {ok})")
            typed.append(f"TRY_CAST(trim({f}) AS {sql_type}) AS {c}")
        elif kind == "double":
            checks.append(f"({f} IS NULL OR (regexp_full_match({f}, '{rx(DECIMAL_PATTERN)}') "
                          f"AND TRY_CAST(trim({f}) AS DOUBLE) IS NOT NULL))")
            typed.append(f"TRY_CAST(trim({f}) AS DOUBLE) AS {c}")
        elif kind == "timestamp_ntz":
            checks.append(f"({f} IS NULL OR (regexp_full_match({f}, '{rx(TIMESTAMP_PATTERN)}') "
                          f"AND TRY_CAST({f} AS TIMESTAMP) IS NOT NULL))")
            typed.append(f"TRY_CAST({f} AS TIMESTAMP) AS {c}")
        else:
            typed.append(f"{f} AS {c}")
    return checks, typed


def _feed_load_sql() -> str:
    """Typed bids of valid feed lines, one row per BidId."""
    from tablewise.sources.feed import HEADER_LINE

    checks, typed = _feed_sql_parts()
    return f"""
WITH f AS (SELECT line, {_FIELDS_SQL} AS f FROM bid_feed_lines),
valid AS (SELECT {", ".join(typed)} FROM f
          WHERE trim(line) <> '' AND line <> '{HEADER_LINE}' AND len(f) = 29
            AND {" AND ".join(checks)})
SELECT DISTINCT * FROM valid
"""


def _feed_line_counts_sql() -> str:
    from tablewise.sources.feed import HEADER_LINE

    checks, _ = _feed_sql_parts()
    return f"""
WITH f AS (SELECT file_name, line, {_FIELDS_SQL} AS f FROM bid_feed_lines),
s AS (SELECT file_name,
             CASE WHEN trim(line) = '' OR line = '{HEADER_LINE}' THEN 'skipped'
                  WHEN len(f) = 29 AND {" AND ".join(checks)} THEN 'valid'
                  ELSE 'quarantined' END AS status
      FROM f)
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(CASE WHEN status = 'valid' THEN 1 ELSE 0 END) AS BIGINT) AS valid,
       CAST(sum(CASE WHEN status = 'skipped' THEN 1 ELSE 0 END) AS BIGINT) AS skipped,
       CAST(sum(CASE WHEN status = 'quarantined' THEN 1 ELSE 0 END) AS BIGINT) AS quarantined
FROM s GROUP BY file_name
"""


BID_FEED_LOAD_SQL = _feed_load_sql()

BID_FEED_LINE_COUNTS_SQL = _feed_line_counts_sql()

BID_FEED_STREAM_LOAD_SQL = f"SELECT BidId, Timestamp, Zipcode, Outcome FROM ({BID_FEED_LOAD_SQL})"


def _feed_drift_sql() -> str:
    """Null rates, distances and new values of each attribute, one SELECT an attribute."""
    def attribute(c: str) -> str:
        if c in MODEL_CATEGORICALS:
            distance = "least(sum(abs(o / nullif(old_n, 0) - n / nullif(new_n, 0))) / 2, 1.0)"
            new_values = "CAST(coalesce(sum(CASE WHEN o = 0 THEN 1 ELSE 0 END), 0) AS BIGINT)"
        else:
            distance = "max(abs(o_upto / nullif(old_n, 0) - n_upto / nullif(new_n, 0)))"
            new_values = "CAST(NULL AS BIGINT)"
        return f"""
SELECT '{c}' AS attribute, (SELECT avg(CAST({c} IS NULL AS INTEGER)) FROM old_bids) AS old_null_rate,
       (SELECT avg(CAST({c} IS NULL AS INTEGER)) FROM new_bids) AS new_null_rate,
       {distance} AS distance, {new_values} AS new_values
FROM (SELECT o, n, sum(o) OVER (ORDER BY v) AS o_upto, sum(n) OVER (ORDER BY v) AS n_upto,
             sum(o) OVER () AS old_n, sum(n) OVER () AS new_n
      FROM (SELECT v, sum(old) AS o, sum(1 - old) AS n
            FROM (SELECT {c} AS v, 1 AS old FROM old_bids UNION ALL SELECT {c}, 0 FROM new_bids)
            WHERE v IS NOT NULL GROUP BY v))"""

    attributes = MODEL_CATEGORICALS + MODEL_NUMERICS
    return f"""
WITH old_bids AS (SELECT DISTINCT BidId, {", ".join(attributes)} FROM bids), new_bids AS ({BID_FEED_LOAD_SQL})
{" UNION ALL ".join(attribute(c) for c in attributes)}
"""


NEW_FEED_DRIFT_SQL = _feed_drift_sql()
