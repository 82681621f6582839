"""Bin limit of the binned AUC, and dense vectors with wide gaps."""

from tablewise.operators import linalg, ranking


def test_no_group_has_more_bins_than_asked_for(spark):
    rows = spark.createDataFrame([("g", float(i), i % 2) for i in range(19)], "g string, s double, y int")
    # 10 bins of two scores each: both scores of a bin tie, so the alternating labels give one half
    # (the last, single score is negative and the highest).
    found = ranking.roc_auc_binned(rows, "s", "y", ["g"], num_bins=10).first()["auc"]
    assert abs(found - (9 * (4 + 0.5)) / (9 * 10)) < 1e-12


def test_dense_vector_with_a_wide_gap(spark):
    cells = spark.createDataFrame([(1, 2, 5.0), (1, 60_000, 7.0), (2, 0, 1.0)], "vector_id long, i long, value double")
    found = {r.vector_id: r.dense for r in linalg.densify(cells).collect()}
    assert found[2] == [1.0] and len(found[1]) == 60_001
    assert found[1][2] == 5.0 and found[1][-1] == 7.0 and sum(found[1]) == 12.0
