import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import classify
from tessera.plans import classify as plans
from tests.oracle import assert_matches


def frame(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in f], float(y)) for i, (f, y) in enumerate(rows)], "n INT, features ARRAY<DOUBLE>, label DOUBLE")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_drift_matches_reference_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert assert_matches(plans.feature_drift(spark, data), data, plans.FEATURE_DRIFT_SQL, rel=1e-7) == 12


def test_drift_of_equal_distant_and_missing_rows(spark):
    train = frame(spark, [((1, 1), 0), ((2, 2), 0)])
    score = frame(spark, [((1, 5), 0), ((2, 6), 0), ((1, 7), 0), ((2, 8), 0)])
    assert [tuple(r) for r in classify.feature_drift(train, score, 2).orderBy("feature_index").collect()] == [
        (1, 2, 4, 1.5, 1.5, 0.0), (2, 2, 4, 1.5, 6.5, 1.0)]
    assert [tuple(r) for r in classify.feature_drift(train, score.limit(0), 2).orderBy("feature_index").collect()] == [
        (1, 2, 0, 1.5, None, None), (2, 2, 0, 1.5, None, None)]
    assert {r.n_train for r in classify.feature_drift(train.limit(0), score.limit(0), 2).collect()} == {0}


def test_shuffling_moves_one_feature_and_loses_no_value(spark):
    rows = frame(spark, [((i, 100 + i), i % 2) for i in range(50)])
    got = classify.shuffled_feature(rows, ("n",), repeats=2, block_rows=10).collect()
    assert len(got) == 50 * 2 * 2
    for feature in (1, 2):
        columns = np.array([r.features for r in got if r.feature_index == feature])
        moved, kept = columns[:, feature - 1], columns[:, 2 - feature]
        offset = 100 * (feature == 2)
        assert sorted(moved - offset) == sorted(list(range(50)) * 2)
        assert np.mean(moved - offset == kept - (100 - offset)) < 0.2


def test_importance_names_the_feature_that_decides(spark):
    rng = np.random.default_rng(5)
    x = rng.random((600, 3))
    x[:, 2] = 1.0
    rows = frame(spark, [(f, f[1] > 0.5) for f in x.tolist()])
    found = {r.feature_index: r for r in classify.feature_importance(classify.train_forest(rows), rows, ("n",), 3).collect()}
    assert found[1].accuracy > 0.95
    assert found[2].importance == pytest.approx(0.5, abs=0.1)
    assert abs(found[1].importance) < 0.1 and found[3].importance == 0


def test_jobs_share_the_saved_forest(spark, tiny, scratch):
    first = plans.saved_forest(spark, tiny)
    assert plans.saved_forest(spark, tiny) == first
    lines = spark.read.parquet(os.path.join(tiny, "train_rows.parquet"))
    for name, rows in (("train_rows", lines.where(F.col("line_no") > 5)), ("validation_rows", lines)):
        rows.write.parquet(f"{scratch}/{name}.parquet")
    assert plans.saved_forest(spark, scratch) != first
