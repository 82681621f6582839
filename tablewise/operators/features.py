"""Categorical vocabularies, one-hot blocks and assembled feature vectors.

Vocabularies are counted with one distributed aggregation over all encoded
columns at once (not one pass per column), ordered most frequent first with
ties by ascending text.  The same vocabulary drives two outputs:

* a pyspark.ml transformer chain (indexer -> one-hot -> assembler) producing
  sparse ``features`` vectors for model fitting and scoring;
* relational "entry" tables ``(id, position, value)`` that show the vectors'
  non-zero entries as plain rows.

Each column's block has width k - 1: its least frequent value (ties: the
greatest text) is the all-zero reference level, as is any value unseen when
the vocabulary was fitted.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoder, OneHotEncoderModel, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.workspace import materialised


def long_values(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Unpivot ``columns`` into ``(keep..., column, value)`` rows; values as exact text.

    Plans as one ``Expand`` inside whole-stage code generation.
    """
    keep = list(keep or [])
    # A kept column may also be unpivoted: carry it under a temporary name.
    kept = {k: (f"__keep_{k}" if k in columns else k) for k in keep}
    as_text = df.select(*[F.col(k).alias(kept[k]) for k in keep],
                        *[F.col(c).cast("string").alias(c) for c in columns])
    out = as_text.unpivot(list(kept.values()), columns, "column", "value")
    return out.select(*[F.col(kept[k]).alias(k) for k in keep], "column", "value")


def vocabulary(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column, value, index, count`` for every non-null value of each column.

    ``df`` must already hold one row per entity (e.g. distinct bids), so row
    counts are entity counts.  Index 0 is the most frequent value; equal counts
    are ordered by ascending text.  The window per column holds that column's
    distinct values only, never the data rows.
    """
    counts = (
        long_values(df, columns)
        .filter(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    order = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.select(
        "column", "value", (F.row_number().over(order) - 1).cast("int").alias("index"), "count"
    )


@dataclass
class CategoricalEncoding:
    """Fitted vocabularies of categorical columns plus the numeric columns that follow them."""

    categoricals: list[str]
    labels: dict[str, list[str]]
    numerics: list[str] = field(default_factory=list)

    @classmethod
    def fit(cls, df: DataFrame, categoricals: list[str], numerics: list[str]) -> CategoricalEncoding:
        """Count vocabularies on ``df`` (one job); only the ordered value lists reach the driver."""
        vocab = vocabulary(df, categoricals).select("column", "value", "index")
        labels: dict[str, list[str]] = {c: [] for c in categoricals}
        for row in vocab.orderBy("column", "index").collect():
            labels[row["column"]].append(row["value"])
        return cls(list(categoricals), labels, list(numerics))

    def block_width(self, column: str) -> int:
        return max(len(self.labels[column]) - 1, 0)

    def offsets(self) -> dict[str, int]:
        out, pos = {}, 0
        for c in self.categoricals:
            out[c] = pos
            pos += self.block_width(c)
        return out

    @property
    def width(self) -> int:
        return sum(self.block_width(c) for c in self.categoricals) + len(self.numerics)

    def feature_names(self) -> list[str]:
        names = []
        for c in self.categoricals:
            names += [f"{c}={v}" for v in self.labels[c][: self.block_width(c)]]
        return names + list(self.numerics)

    def positions(self, spark: SparkSession) -> DataFrame:
        """``column, value, position`` for every value that sets an indicator, and for each numeric (value '')."""
        offsets = self.offsets()
        rows = [
            (c, v, offsets[c] + i)
            for c in self.categoricals
            for i, v in enumerate(self.labels[c][: self.block_width(c)])
        ]
        rows += [(c, "", self.width - len(self.numerics) + i) for i, c in enumerate(self.numerics)]
        schema = "column string, value string, position int"
        return spark.createDataFrame(rows, schema)

    def _used(self) -> list[str]:
        return [c for c in self.categoricals if self.block_width(c) > 0]

    def _index(self, df: DataFrame) -> DataFrame:
        used = self._used()
        if not used:
            return df
        indexer = StringIndexerModel.from_arrays_of_labels(
            [self.labels[c] for c in used], inputCols=used, outputCols=[f"{c}__index" for c in used],
            handleInvalid="keep",
        )
        out = indexer.transform(df)
        for c in used:
            ic, k = f"{c}__index", len(self.labels[c])
            meta = {"ml_attr": {"type": "nominal", "num_vals": k, "name": ic}}
            # Unseen values (index k) fall onto the dropped reference level k - 1.
            out = out.withColumn(ic, F.least(F.col(ic), F.lit(float(k - 1))).alias(ic, metadata=meta))
        return out

    def _encoder(self, spark: SparkSession) -> OneHotEncoderModel | None:
        """One-hot model fitted from column metadata alone (an empty batch frame, no data pass)."""
        used = self._used()
        if not used:
            return None
        if getattr(self, "_encoder_model", None) is None:
            empty = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in used))
            self._encoder_model = OneHotEncoder(
                inputCols=[f"{c}__index" for c in used], outputCols=[f"{c}__onehot" for c in used],
                dropLast=True,
            ).fit(self._index(empty))
        return self._encoder_model

    def transform(self, df: DataFrame, output_col: str = "features", unseen: str = "zeros") -> DataFrame:
        """Append a sparse ``output_col`` vector.

        Unseen category values encode as zeros, or with ``unseen='error'`` fail the job
        with a message that names the column and the value.  Row-wise only, so it
        applies to streaming DataFrames as well.
        """
        if unseen == "error" and self.categoricals:
            first, kind = self.categoricals[0], df.schema[self.categoricals[0]].dataType
            found = self.first_unseen()
            message = F.concat(F.lit("unseen value in column "), found.getField("column"), F.lit(": "), found.getField("value"))
            df = df.withColumn(first, F.when(found.isNull(), F.col(first)).otherwise(F.raise_error(message).cast(kind)))
        used = self._used()
        index_cols = [f"{c}__index" for c in used]
        hot_cols = [f"{c}__onehot" for c in used]
        out = self._index(df)
        encoder = self._encoder(df.sparkSession)
        if encoder is not None:
            out = encoder.transform(out)
        assembler = VectorAssembler(inputCols=hot_cols + self.numerics, outputCol=output_col)
        out = assembler.transform(out)
        return out.drop(*index_cols, *hot_cols)

    def known_values(self) -> Column:
        """True when every categorical value of a row is in its vocabulary."""
        cond = F.lit(True)
        for c in self.categoricals:
            cond = cond & F.col(c).cast("string").isin(self.labels[c])
        return cond

    def first_unseen(self) -> Column:
        """The first categorical ``(column, value)`` of a row that is not in its vocabulary; null if all are."""
        unseen = [
            F.when(~F.col(c).cast("string").isin(self.labels[c]),
                   F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")))
            for c in self.categoricals
        ]
        return F.coalesce(*unseen)

    def entries(self, df: DataFrame, id_col: str, carry: list[str] | None = None) -> DataFrame:
        """Non-zero feature entries as rows ``(id, carry..., position, value)``.

        One pass over ``df`` spells out every attribute; a join with the position
        table, which Spark broadcasts if it is small, places those that count.
        """
        carry = list(carry or [])
        attributes = [
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"), F.lit(1.0).alias("entry"))
            for c in self.categoricals
        ] + [
            F.struct(F.lit(c).alias("column"), F.lit("").alias("value"), F.col(c).cast("double").alias("entry"))
            for c in self.numerics
        ]
        rows = df.select(id_col, *carry, F.inline(F.array(*attributes))).filter(F.col("entry") != 0.0)
        return rows.join(self.positions(df.sparkSession), ["column", "value"]).select(
            id_col, *carry, "position", F.col("entry").alias("value")
        )


def one_hot_table(df: DataFrame, columns: list[str], id_col: str) -> DataFrame:
    """``id, column, value, index, hot, width`` for each entity and non-null value.

    Index comes from the vocabulary over all rows of ``df``; ``hot`` is null for
    the reference level (index k - 1); ``width`` is k - 1.  Each column joins its
    own vocabulary: Spark broadcasts the small ones, and splits the rows of a
    common value where it has to shuffle.
    """
    df = materialised(df.select(id_col, *[F.col(c).cast("string").alias(f"_{c}") for c in columns]), "encoded-rows")
    vocab = materialised(vocabulary(df.select(*[F.col(f"_{c}").alias(c) for c in columns]), columns), "vocabulary")
    sizes = {r["column"]: r["k"] for r in vocab.groupBy("column").agg(F.count(F.lit(1)).alias("k")).collect()}
    out = df
    for c in columns:
        k = sizes.get(c, 0)
        entry = F.struct(
            "column", "value", "index", F.when(F.col("index") < k - 1, F.col("index")).alias("hot"),
            F.lit(k - 1).alias("width"),
        )
        places = vocab.filter(F.col("column") == c).select(F.col("value").alias(f"_{c}"), entry.alias(f"_{c}_entry"))
        out = out.join(places, f"_{c}", "left")
    entries = F.filter(F.array(*[F.col(f"_{c}_entry") for c in columns]), lambda e: e.isNotNull())
    return out.select(id_col, F.inline(entries))
