"""The model of any table and two-valued label; the small tables are made up for the test."""

import pytest

from tablewise.plans import table_model
from tablewise.plans.bid_model import bid_outcome_model
from tablewise.sources.bids import LABEL, MODEL_CATEGORICALS, MODEL_NUMERICS, read_bids

ROWS = "id long, label string, color string, size double"


def test_outcome_as_the_label_gives_the_outcome_model(spark, sf001):
    found = table_model.train_table_model(read_bids(spark, sf001), "BidId", LABEL, MODEL_CATEGORICALS, MODEL_NUMERICS)
    expected = {r.split: r for r in bid_outcome_model(spark, sf001).collect()}
    for r in found.collect():
        assert r.positive_value == "1" and r.rows == expected[r.split].rows and r.auc == pytest.approx(expected[r.split].auc, abs=1e-4)


def test_saved_model_refuses_unseen_values(spark, tmp_path):
    rows = [(i, "yes" if i % 3 == 0 else "no", "red" if i % 2 else "blue", float(i % 7)) for i in range(300)] + [(999, None, "red", 1.0)]
    report = table_model.train_table_model(spark.createDataFrame(rows + rows[:9], ROWS), "id", "label", ["color"], ["size"], str(tmp_path / "m"))
    assert {r.positive_value for r in report.collect()} == {"yes"} and sum(r.rows for r in report.collect()) == 300
    assert sum(r.positives for r in report.collect()) == 100
    model = table_model.TableModel.load(str(tmp_path / "m"), spark)
    known, new = (spark.createDataFrame([(1, None, color, 2.0)], ROWS) for color in ("red", "green"))
    assert 0 < model.score(known).first().probability < 1
    with pytest.raises(Exception, match="unseen value in column color: green"):
        model.score(new).collect()
    assert 0 < model.score(new, unseen="zeros").first().probability < 1


def test_labels_with_other_numbers_of_values(spark):
    frame = lambda labels: spark.createDataFrame([(i, x, "a", 1.0) for i, x in enumerate(labels)], ROWS)
    train = lambda df: [tuple(r) for r in table_model.train_table_model(df, "id", "label", ["color"], ["size"]).collect()]
    with pytest.raises(ValueError, match="column label has more than two values"):
        train(frame("abc" * 5))
    assert train(frame("")) == [("train", None, 0, 0, None), ("test", None, 0, 0, None)]
    found = train(frame("a" * 50))
    assert sum(r[2] for r in found) == 50 and all((r[1], r[3], r[4]) == (None, 0, None) for r in found)
    assert table_model.label_values(frame("baba"), "label") == ["a", "b"]
