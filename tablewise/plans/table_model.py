"""The outcome model for any table and any label with two values, its columns named by parameters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.classify import fit_logistic, positive_probability
from tablewise.operators.features import CategoricalEncoding
from tablewise.operators.ranking import roc_auc
from tablewise.plans.bid_model import MAX_ITER, REG_PARAM, split_column
from tablewise.sources.bids import MODEL_CATEGORICALS, MODEL_NUMERICS, read_bids
from tablewise.workspace import materialised, scratch_path


@dataclass
class TableModel:
    """A fitted model; ``classes`` are the label's values as text, the second one being P's."""

    classes: list[str]
    encoding: CategoricalEncoding
    model: LogisticRegressionModel

    def score(self, rows: DataFrame, unseen: str = "error") -> DataFrame:
        """Add ``probability``; a category value that the model never saw is an error, or encodes as ``zeros``."""
        scored = self.model.transform(self.encoding.transform(rows, "_features", unseen))
        return scored.withColumn("_p", positive_probability("probability")).drop("_features", "rawPrediction", "prediction", "probability").withColumnRenamed("_p", "probability")

    def save(self, path: str, spark: SparkSession) -> None:
        self.model.write().save(f"{path}/model")
        columns = [(c, self.encoding.labels[c]) for c in self.encoding.categoricals] + [(c, None) for c in self.encoding.numerics]
        spark.createDataFrame([(self.classes, columns)], "classes array<string>, columns array<struct<name: string, values: array<string>>>").write.parquet(f"{path}/columns")

    @classmethod
    def load(cls, path: str, spark: SparkSession) -> TableModel:
        saved = spark.read.parquet(f"{path}/columns").first()
        labels = {c.name: c["values"] for c in saved.columns if c["values"] is not None}
        encoding = CategoricalEncoding(list(labels), labels, [c.name for c in saved.columns if c["values"] is None])
        return cls(list(saved.classes), encoding, LogisticRegressionModel.load(f"{path}/model"))


def label_values(rows: DataFrame, label: str) -> list[str]:
    """The at most two values of a label as text, the more frequent first (ties: the smaller text)."""
    counts = rows.groupBy(F.col(label).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    found = [r.value for r in counts.orderBy(F.desc("rows"), "value").limit(3).collect()]
    if len(found) > 2:
        raise ValueError(f"column {label} has more than two values: {', '.join(found)}, ...")
    return found


def train_table_model(
    table: DataFrame, key: str, label: str, categoricals: list[str], numerics: list[str], output_dir: str | None = None
) -> DataFrame:
    """Fit P(rarer value of ``label``) on a keyed train split and report both splits.

    ``split, positive_value, rows, positives, auc``.  Rows that repeat a key are
    copies and count once; those with a null in any named column are left out.  The
    model is written below ``output_dir`` for :meth:`TableModel.load`.  auc is null if
    a split lacks a class; without train rows there is no model.
    """
    spark = table.sparkSession
    rows = materialised(table.select(key, label, *categoricals, *numerics).dropna().distinct()
                        .withColumn("split", split_column(key=key)), "table-model-rows")
    classes = label_values(rows, label)
    positive = classes[1] if len(classes) == 2 else None
    is_positive = F.coalesce((F.col(label).cast("string") == F.lit(positive)).cast("double"), F.lit(0.0))
    sizes = {r.split: r for r in rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.sum(is_positive).cast("bigint").alias("positives")).collect()}
    auc = {}
    if "train" in sizes:
        encoding = CategoricalEncoding.fit(rows, categoricals, numerics)
        train = encoding.transform(rows.filter("split = 'train'"), "_features").select("_features", is_positive.alias("_label")).persist()
        fitted = TableModel(classes, encoding, fit_logistic(train, "_features", "_label", max_iter=MAX_ITER, reg_param=REG_PARAM))
        train.unpersist()
        if output_dir:
            fitted.save(output_dir, spark)
        auc = {r.split: r.auc for r in roc_auc(fitted.score(rows), "probability", is_positive, ["split"]).collect()}
    report = [(s, positive, *(sizes[s][1:] if s in sizes else (0, 0)), auc.get(s)) for s in ("train", "test")]
    return spark.createDataFrame(report, "split string, positive_value string, rows bigint, positives bigint, auc double")


def traffic_type_model(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """How well a bid's other attributes tell its TrafficType."""
    categoricals = [c for c in MODEL_CATEGORICALS if c != "TrafficType"] + ["Outcome"]
    return train_table_model(read_bids(spark, data_dir), "BidId", "TrafficType", categoricals, MODEL_NUMERICS,
                             output_dir or scratch_path(spark, "traffic-type-model"))
