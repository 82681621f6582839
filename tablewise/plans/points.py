"""Labelled-point and scalar-sample jobs over numeric text files, and generated point sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.keyed import keyed_hash_uniform
from tablewise.operators.classify import fit_logistic, positive_probability
from tablewise.operators.grouped_logistic import fit_grouped_logistic
from tablewise.operators.profile import histogram as histogram_op
from tablewise.operators.ranking import roc_auc
from tablewise.operators.sampling import top_n_per_group
from tablewise.sources import generators, numbers
from tablewise.sources.raw_lines import read_lines
from tablewise.sources.bids import read_bids
from tablewise.workspace import materialised, scratch_path, table_path

# Decision-line weights (intercept, x, y) of the two-feature example model.
BOUNDARY_WEIGHTS = (-23.520847587836172, 17.397301833575906, 21.913091272856963)


def read_number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "number_lines"))


def numeric_text_scan(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid lines of every numeric file as arrays of doubles.

    Invalid lines are written to ``quarantine_dir`` (a new folder under the
    shared checkpoint folder by default) with file, line number and reason.
    """
    folder = quarantine_dir or scratch_path(spark, "numeric_text_quarantine")
    return numbers.scan(read_number_lines(spark, data_dir), folder).rows


def scan_number_files(spark: SparkSession, path: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid lines of whitespace-separated numeric files (a file, folder or glob) as arrays of doubles."""
    folder = quarantine_dir or scratch_path(spark, "number_files_quarantine")
    return numbers.scan(read_lines(spark, path), folder).rows


def numeric_text_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the wrong width or with a non-finite token, with the reason."""
    return numbers.scan(read_number_lines(spark, data_dir)).quarantined


def split_features_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points: leading values as features, last value as the integer label."""
    return numbers.points(read_number_lines(spark, data_dir))


def split_by_class(spark: SparkSession, data_dir: str, pos: int = 1, neg: int = -1) -> DataFrame:
    """Points whose label is ``pos`` (class 'pos') or ``neg`` (class 'neg'); others dropped."""
    pts = numbers.points(read_number_lines(spark, data_dir))
    cls = F.when(F.col("label") == pos, F.lit("pos")).when(F.col("label") == neg, F.lit("neg"))
    return pts.select("file_name", "line_no", cls.alias("class"), "features").filter(F.col("class").isNotNull())


def points_text_sink(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Points as text lines 'f1 ... fD label', written as a headerless text folder.

    The folder defaults to a new one below the shared checkpoint folder.
    """
    pts = numbers.points(read_number_lines(spark, data_dir))
    out = pts.select("file_name", "line_no", numbers.points_text(pts).alias("line"))
    numbers.write_text(out, "line", output_path or scratch_path(spark, "points_text"), ["file_name", "line_no"])
    return out


def _value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_number_lines(spark, data_dir).filter(F.col("file_name").rlike(numbers.VALUES_FILE))
    c = numbers.classify(lines)
    v = F.when(F.col("status") == "valid", F.get(F.col("values"), 0))
    return c.groupBy("file_name").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_pop(v).alias("variance"),
        F.stddev_pop(v).alias("stddev"),
    )


def mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of values and their mean per scalar sample file."""
    return _value_stats(spark, data_dir).select("file_name", "n", "mean")


def variance_pop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population variance (divide by n) per scalar sample file."""
    return _value_stats(spark, data_dir).select("file_name", "n", "variance")


def stddev_pop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population standard deviation per scalar sample file."""
    return _value_stats(spark, data_dir).select("file_name", "n", "stddev")


def histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Each scalar sample file's values in ``bins`` equal-width bins over its own range."""
    vals = numbers.scalar_values(read_number_lines(spark, data_dir))
    return histogram_op(vals, "value", ["file_name"], bins)


def padded_extent(spark: SparkSession, data_dir: str, pad: float = 2.0) -> DataFrame:
    """Per points file and feature k: min - pad and max + pad."""
    pts = numbers.points(read_number_lines(spark, data_dir))
    long = pts.select("file_name", F.posexplode("features").alias("k", "x"))
    return long.groupBy("file_name", (F.col("k") + 1).cast("int").alias("feature")).agg(
        (F.min("x") - pad).alias("low"), (F.max("x") + pad).alias("high")
    )


def decision_line(extent: DataFrame, weights=BOUNDARY_WEIGHTS) -> DataFrame:
    """End points of the line t0 + t1 x + t2 y = 0 at x = low and x = high (y null if t2 = 0)."""
    t0, t1, t2 = weights
    ends = F.array(
        F.struct(F.lit("low").alias("end"), F.col("low").alias("x")),
        F.struct(F.lit("high").alias("end"), F.col("high").alias("x")),
    )
    y = F.try_divide(-(F.lit(t1) * F.col("x") + F.lit(t0)), F.lit(t2))
    return extent.select("file_name", F.inline(ends)).select("file_name", "end", "x", y.alias("y"))


def decision_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision-line end points over each 2-D points file's padded first-feature range."""
    lines = read_number_lines(spark, data_dir).filter(F.col("file_name").rlike(r"(^|/)points_d2_[^/]*$"))
    pts = numbers.points(lines)
    extent = pts.groupBy("file_name").agg(
        (F.min(F.get(F.col("features"), 0)) - 2.0).alias("low"),
        (F.max(F.get(F.col("features"), 0)) + 2.0).alias("high"),
    )
    return decision_line(extent)


def _point_uniform(seed: int = 42):
    key = F.concat(F.lit(f"{seed}:"), F.col("file_name"), F.lit("/"), F.col("line_no").cast("string"),
                   F.lit(":sample"))
    return keyed_hash_uniform(key)


def sample_points(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """``n`` reproducibly random points per points file (all values of each)."""
    rows = numbers.scan(read_number_lines(spark, data_dir).filter(F.col("file_name").rlike(numbers.POINTS_FILE))).rows
    keyed = rows.withColumn("_u", _point_uniform(seed))
    picked = top_n_per_group(keyed, n, ["file_name"], [F.col("_u").asc(), F.col("line_no").asc()])
    return picked.select("file_name", "line_no", "values")


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and feature weights of one penalised logistic model per points file."""
    pts = numbers.points(read_number_lines(spark, data_dir))
    labelled = pts.filter(F.col("label").isin(1, 0, -1)).withColumn(
        "y", F.when(F.col("label") == 1, 1.0).otherwise(0.0)
    )
    return fit_grouped_logistic(labelled, ["file_name"], "features", "y", reg_param=0.01)


def point_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration session as one per-file report.

    Loads points, splits features and labels, splits classes (+1 / -1),
    previews five random points, histograms the first feature and draws the
    decision line over the padded range.  Columns: file_name, points,
    positives, negatives, preview (five line numbers), low, high, y_low,
    y_high, busiest_bin, busiest_count.
    """
    pts = materialised(numbers.points(read_number_lines(spark, data_dir)), "points")
    counts = pts.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("positives"),
        F.sum(F.when(F.col("label") == -1, 1).otherwise(0)).alias("negatives"),
        (F.min(F.get(F.col("features"), 0)) - 2.0).alias("low"),
        (F.max(F.get(F.col("features"), 0)) + 2.0).alias("high"),
    )
    line = decision_line(counts.select("file_name", "low", "high"))
    ends = line.groupBy("file_name").agg(
        F.max(F.when(F.col("end") == "low", F.col("y"))).alias("y_low"),
        F.max(F.when(F.col("end") == "high", F.col("y"))).alias("y_high"),
    )
    preview = top_n_per_group(
        pts.withColumn("_u", _point_uniform()), 5, ["file_name"], [F.col("_u").asc(), F.col("line_no").asc()]
    ).groupBy("file_name").agg(F.sort_array(F.collect_list("line_no")).alias("preview"))
    first = pts.select("file_name", F.get(F.col("features"), 0).alias("x0"))
    hist = histogram_op(first, "x0", ["file_name"], 20)
    busiest = top_n_per_group(hist, 1, ["file_name"], [F.col("count").desc(), F.col("bin").asc()]).select(
        "file_name", F.col("bin").alias("busiest_bin"), F.col("count").alias("busiest_count")
    )
    return (counts.join(preview, "file_name", "left").join(ends, "file_name", "left")
            .join(busiest, "file_name", "left"))


# ------------------------------------------------------------ generated points


def _line_count(spark: SparkSession, data_dir: str) -> int:
    return read_number_lines(spark, data_dir).count()


def generate_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ramp points, one per line of number_lines: coordinates id * 0.7, label 0 below id 50."""
    return generators.ramp_points(spark, _line_count(spark, data_dir), 2, 0.7, 50)


def generate_gaussian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-class Gaussian points, one per line of number_lines (label = id parity)."""
    return generators.gaussian_points(spark, _line_count(spark, data_dir), 2, 0.7, 42)


def ramp_points_file(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Ramp points as text lines, written as a headerless text folder in id order."""
    pts = generators.ramp_points(spark, _line_count(spark, data_dir), 2, 0.7, 50)
    out = pts.select("id", numbers.points_text(pts).alias("line"))
    target = output_path or scratch_path(spark, "ramp_points")
    out.repartitionByRange("id").sortWithinPartitions("id").select(F.col("line").alias("value")).write.mode(
        "overwrite").text(target)
    return out


def gaussian_model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the penalised logistic model on Gaussian points (one per bid row); report n, positives, AUC."""
    from pyspark.ml.functions import array_to_vector

    n = read_bids(spark, data_dir).count()
    pts = generators.gaussian_points(spark, n, 2, 0.7, 42).select(
        "id", array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label")
    ).persist()
    model = fit_logistic(pts, "features", "label", max_iter=100, reg_param=0.01)
    scored = model.transform(pts).select("label", positive_probability("probability").alias("p"))
    auc = roc_auc(scored, "p", "label", [], positive=1.0, negative=0.0)
    pts.unpersist()  # the AUC reads its own checkpointed running totals from here on
    return auc.select(
        (F.col("positives") + F.col("negatives")).cast("bigint").alias("n"),
        F.col("positives").cast("bigint"), "auc",
    )


# ------------------------------------------------------------- reference SQL
# Independent statements of exact results, in DuckDB SQL over tables of the
# same names; the tests compare the jobs above with them.

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Valid lines of every numeric file: expected width from the file name, all tokens finite decimals.
_VALID_LINES_SQL = rf"""
SELECT file_name, line_no, list_transform(toks, lambda x: CAST(x AS DOUBLE)) AS vals,
       regexp_matches(file_name, '(^|/)points_d[0-9]+_[^/]*$') AS is_points
FROM (SELECT file_name, line_no, regexp_extract_all(line, '\S+') AS toks,
             CASE WHEN regexp_matches(file_name, '(^|/)points_d[0-9]+_[^/]*$')
                    THEN CAST(regexp_extract(file_name, '(^|/)points_d([0-9]+)_[^/]*$', 2) AS INTEGER) + 1
                  WHEN regexp_matches(file_name, '(^|/)values_[^/]*$') THEN 1 END AS w
      FROM number_lines)
WHERE len(toks) > 0 AND NOT starts_with(toks[1], '#') AND w IS NOT NULL AND len(toks) = w
  AND len(list_filter(toks, lambda x: NOT regexp_full_match(x, '{_DECIMAL}')
                                 OR isinf(TRY_CAST(x AS DOUBLE)))) = 0
"""

NUMERIC_TEXT_SCAN_SQL = f'SELECT file_name, line_no, vals AS "values" FROM ({_VALID_LINES_SQL})'

SPLIT_FEATURES_LABEL_SQL = f"""
SELECT file_name, line_no, list_slice(vals, 1, len(vals) - 1) AS features,
       CAST(vals[len(vals)] AS INTEGER) AS label
FROM ({_VALID_LINES_SQL}) WHERE is_points
"""

SPLIT_BY_CLASS_SQL = f"""
SELECT file_name, line_no, CASE WHEN label = 1 THEN 'pos' ELSE 'neg' END AS class, features
FROM ({SPLIT_FEATURES_LABEL_SQL}) WHERE label IN (1, -1)
"""

_VALUE_STATS_SQL = f"""
SELECT f.file_name, CAST(count(v.x) AS BIGINT) AS n, avg(v.x) AS mean, var_pop(v.x) AS variance,
       stddev_pop(v.x) AS stddev
FROM (SELECT DISTINCT file_name FROM number_lines WHERE regexp_matches(file_name, '(^|/)values_[^/]*$')) f
LEFT JOIN (SELECT file_name, vals[1] AS x FROM ({_VALID_LINES_SQL}) WHERE NOT is_points) v
  ON f.file_name = v.file_name
GROUP BY f.file_name
"""

MEAN_SQL = f"SELECT file_name, n, mean FROM ({_VALUE_STATS_SQL})"
VARIANCE_POP_SQL = f"SELECT file_name, n, variance FROM ({_VALUE_STATS_SQL})"
STDDEV_POP_SQL = f"SELECT file_name, n, stddev FROM ({_VALUE_STATS_SQL})"

HISTOGRAM_SQL = f"""
WITH v AS (SELECT file_name, vals[1] AS x FROM ({_VALID_LINES_SQL}) WHERE NOT is_points),
e AS (SELECT file_name, min(x) AS lo, max(x) AS hi FROM v GROUP BY file_name),
binned AS (SELECT v.file_name,
                  CASE WHEN e.hi = e.lo THEN 1
                       ELSE least(greatest(CAST(floor((v.x - e.lo) / (e.hi - e.lo) * 20.0) AS INTEGER) + 1, 1), 20)
                  END AS bin
           FROM v JOIN e ON v.file_name = e.file_name),
counts AS (SELECT file_name, bin, count(*) AS n FROM binned GROUP BY 1, 2),
bins AS (SELECT e.file_name, CAST(b AS INTEGER) AS bin, e.lo + (b - 1) * ((e.hi - e.lo) / 20.0) AS low,
                CASE WHEN b = 20 THEN e.hi ELSE e.lo + b * ((e.hi - e.lo) / 20.0) END AS high
         FROM e, range(1, 21) t(b))
SELECT bins.file_name, bins.bin, low, high, CAST(coalesce(counts.n, 0) AS BIGINT) AS "count"
FROM bins LEFT JOIN counts ON bins.file_name = counts.file_name AND bins.bin = counts.bin
"""

PADDED_EXTENT_SQL = f"""
SELECT file_name, CAST(k AS INTEGER) AS feature, min(x) - 2 AS low, max(x) + 2 AS high
FROM (SELECT file_name, unnest(features) AS x, unnest(range(1, len(features) + 1)) AS k
      FROM ({SPLIT_FEATURES_LABEL_SQL}))
GROUP BY file_name, k
"""

DECISION_BOUNDARY_SQL = f"""
WITH e AS (SELECT file_name, min(features[1]) - 2 AS low, max(features[1]) + 2 AS high
           FROM ({SPLIT_FEATURES_LABEL_SQL}) WHERE regexp_matches(file_name, '(^|/)points_d2_[^/]*$')
           GROUP BY file_name),
ends AS (SELECT file_name, 'low' AS "end", low AS x FROM e UNION ALL SELECT file_name, 'high', high FROM e)
SELECT file_name, "end", x,
       -(CAST({BOUNDARY_WEIGHTS[1]!r} AS DOUBLE) * x + CAST({BOUNDARY_WEIGHTS[0]!r} AS DOUBLE))
         / CAST({BOUNDARY_WEIGHTS[2]!r} AS DOUBLE) AS y
FROM ends
"""

SAMPLE_POINTS_SQL = f"""
SELECT file_name, line_no, vals AS "values"
FROM (SELECT file_name, line_no, vals,
             row_number() OVER (PARTITION BY file_name ORDER BY
               (CAST(('0x' || substr(md5('42:' || file_name || '/' || CAST(line_no AS VARCHAR) || ':sample'), 1, 13))
                     AS BIGINT) + 0.5) / 4503599627370496.0, line_no) AS r
      FROM ({_VALID_LINES_SQL}) WHERE is_points)
WHERE r <= 5
"""

GENERATE_RAMP_SQL = """
SELECT CAST(id AS BIGINT) AS id,
       [CAST(id AS DOUBLE) * CAST(0.7 AS DOUBLE), CAST(id AS DOUBLE) * CAST(0.7 AS DOUBLE)] AS features,
       CASE WHEN id < 50 THEN 0 ELSE 1 END AS label
FROM (SELECT unnest(range(1, (SELECT count(*) FROM number_lines) + 1)) AS id)
"""

_KEYED_POINT_U = (
    "((CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR) || ':{salt}'), 1, 13)) AS BIGINT) + 0.5)"
    " / 4503599627370496.0)"
)

GENERATE_GAUSSIAN_SQL = f"""
SELECT CAST(id AS BIGINT) AS id,
       [sqrt(-2 * ln({_KEYED_POINT_U.format(salt='g1a')})) * cos(2 * pi() * {_KEYED_POINT_U.format(salt='g1b')})
          + (id % 2) * CAST(0.7 AS DOUBLE),
        sqrt(-2 * ln({_KEYED_POINT_U.format(salt='g2a')})) * cos(2 * pi() * {_KEYED_POINT_U.format(salt='g2b')})
          + (id % 2) * CAST(0.7 AS DOUBLE)] AS features,
       CAST(id % 2 AS INTEGER) AS label
FROM (SELECT unnest(range(1, (SELECT count(*) FROM number_lines) + 1)) AS id)
"""
