import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import classify
from tessera.plans import classify as plans
from tessera.sources.features import parse_feature_lines
from tests.oracle import assert_matches

# Two-feature rows made up for the test: w = mean(s·x) = (1.5, 0.5) after
# one step.
TRAIN = [([2.0, 0.0], 1.0), ([1.0, 1.0], 1.0), ([-1.0, 0.0], 0.0), ([-2.0, -1.0], 0.0)]
VALID = [([1.0, 0.0], 1.0), ([0.0, 0.0], 1.0), ([2.0, 2.0], 1.0), ([-1.0, 1.0], 0.0)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "features ARRAY<DOUBLE>, label DOUBLE")


def test_one_step_svm_on_fixture(spark):
    model = classify.svm_one_step(frame(spark, TRAIN), 2)
    assert model.weights == pytest.approx([1.5, 0.5])
    scored = model.transform(frame(spark, VALID)).collect()
    assert [r.margin for r in scored] == pytest.approx([1.5, 0.0, 4.0, -1.0])
    assert [r.prediction for r in scored] == [1, 0, 1, 0]


def test_metrics_on_fixture(spark):
    scored = classify.LinearModel([1.5, 0.5]).transform(frame(spark, VALID))
    assert classify.accuracy(scored) == 0.75
    assert classify.area_under_roc(scored, "prediction") == pytest.approx(5 / 6)
    assert classify.area_under_roc(scored, "margin") == pytest.approx(1.0)


def mann_whitney(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_auroc_matches_pairwise_count(spark, sf001):
    margins = plans.svm_validation_margins(spark, sf001).collect()
    got = plans.svm_margin_auroc(spark, sf001).first()
    labels = [r.label for r in margins]
    assert got.auroc_margin == pytest.approx(mann_whitney([r.margin for r in margins], labels))
    assert got.auroc_prediction == pytest.approx(mann_whitney([r.prediction for r in margins], labels))


def test_auroc_is_null_without_both_classes(spark):
    scored = frame(spark, [([1.0], 1.0), ([2.0], 1.0)]).withColumn("s", F.lit(1.0))
    assert classify.area_under_roc(scored, "s") is None


def test_parse_reasons(spark):
    # Feature lines made up for the test, one per rejection reason.
    good = ",".join(["1.5"] * 12)
    rows = [(good + ",1",), ("",), ("1,2,3",), (good.replace("1.5", "NA", 1) + ",0",), (good + ",2",), ("+1e3," + ",".join(["-2"] * 11) + ",0",)]
    df = parse_feature_lines(spark.createDataFrame(rows, "line STRING"), labeled=True)
    assert [r.reason for r in df.collect()] == [None, "blank", "field_count", "bad_number", "bad_label", None]
    unlabeled = parse_feature_lines(spark.createDataFrame([(good + ",?",)], "line STRING"), labeled=False).first()
    assert unlabeled.reason is None and unlabeled.label is None and unlabeled.features == [1.5] * 12


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_weights_match_reference_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_matches(plans.svm_weights(spark, data), data, plans.SVM_WEIGHTS_SQL)


def training_arrays(spark, data):
    rows = plans.accepted(spark, data, "train_rows").collect()
    return np.array([r.features for r in rows]), np.array([r.label for r in rows]) * 2 - 1


def test_multi_step_matches_numpy(spark, sf001):
    x, s = training_arrays(spark, sf001)
    w = np.zeros(12)
    for t in range(1, 11):
        eta = 1 / np.sqrt(t)
        inside = s * (x @ w) < 1
        g = ((s * inside)[:, None] * x).mean(axis=0)
        w = (1 - eta * 0.1) * w + eta * g
    got = [r.weight for r in plans.svm_multi_step(spark, sf001).orderBy("feature_index").collect()]
    assert got == pytest.approx(w.tolist(), rel=1e-9, abs=1e-12)


def test_converged_svm_is_optimal(spark, sf001):
    x, s = training_arrays(spark, sf001)

    def f(w):
        return np.maximum(0, 1 - s * (x @ w)).mean() + 0.05 * w @ w

    rows = plans.svm_fit_converged(spark, sf001).orderBy("feature_index").collect()
    w = np.array([r.weight for r in rows])
    assert rows[0].objective == pytest.approx(f(w), rel=1e-12)
    # No direction improves the objective by more than the tolerance.
    rng = np.random.default_rng(7)
    for _ in range(200):
        d = rng.normal(size=12) * 10.0 ** rng.uniform(-6, -1)
        assert f(w + d) >= f(w) * (1 - 1e-6)
    # It beats a long run of subgradient descent.
    v = np.zeros(12)
    for t in range(1, 3001):
        g = -((s * (s * (x @ v) < 1))[:, None] * x).mean(axis=0) + 0.1 * v
        v -= g / (0.1 * t)
    assert f(w) <= f(v) * (1 + 1e-6)


def test_forest_votes_and_round_trip(spark, sf001):
    rows = {r.algorithm: r for r in plans.model_round_trip(spark, sf001).collect()}
    assert rows["RF"].n_disagree == 0 and rows["SVM"].n_disagree == 0
    assert rows["RF"].n_rows == plans.accepted(spark, sf001, "validation_rows").count()


def test_hard_vote_is_majority_of_trees(spark, sf001):
    model = plans.train_forest(spark, sf001)
    valid = plans.accepted(spark, sf001, "validation_rows")
    voted = classify.forest_votes(model, valid).collect()
    for r in voted[:50]:
        assert r.prediction == int(r.votes * 2 > len(model.trees))


def test_forest_quality_floor(spark):
    import os

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    metrics = plans.forest_train_validate(spark, data).first()
    assert metrics.accuracy >= 0.78
    soft = plans.forest_soft_vote_validate(spark, data).first()
    assert soft.accuracy >= 0.78


def test_scoring_stream_matches_batch_scoring(spark, scratch, tiny):
    from tessera.streaming.scoring import start_forest_scoring_stream

    classify.save_forest(plans.train_forest(spark, tiny), f"{scratch}/model")
    start_forest_scoring_stream(spark, tiny, f"{scratch}/model", scratch).awaitTermination()
    start_forest_scoring_stream(spark, tiny, f"{scratch}/model", scratch).awaitTermination()
    streamed = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/predictions").collect())
    batch = sorted(tuple(r) for r in plans.run_forest_batch_score(spark, f"{scratch}/model", tiny).collect())
    assert streamed == batch


def test_batch_scores_written_in_line_order(spark, scratch, tiny):
    import glob

    out = plans.run_svm_train_validate(spark, tiny, tiny, scratch).first()
    metric_lines = [line.strip() for line in open(glob.glob(f"{scratch}/metrics/part-*")[0])]
    assert metric_lines[0].startswith("SVM Accuracy = ") and metric_lines[1].startswith("SVM Area under ROC = ")
    assert float(metric_lines[0].split(" = ")[1]) == pytest.approx(out.accuracy)
    scored = plans.run_svm_batch_score(spark, f"{scratch}/model", tiny, f"{scratch}/pred")
    want = [str(r.prediction) for r in scored.orderBy("file_name", "line_no").collect()]
    got = [line.strip() for p in sorted(glob.glob(f"{scratch}/pred/part-*")) for line in open(p)]
    assert got == want


def test_the_better_classifier_scores_every_accepted_line(spark, tiny, scratch):
    scores = plans.run_best_classifier(spark, tiny, scratch).collect()
    lines = plans.accepted(spark, tiny, "score_rows").count()
    assert len(scores) == lines and {r.prediction for r in scores} <= {0, 1}
    accuracy = {}
    for name in ("rf", "svm"):
        text = "".join(r.value for r in spark.read.text(f"{scratch}/{name}/metrics").collect() if "Accuracy" in r.value)
        accuracy[name.upper()] = float(text.split("=")[1])
    assert {r.algorithm for r in scores} == {"RF" if accuracy["RF"] >= accuracy["SVM"] else "SVM"}
    assert spark.read.text(f"{scratch}/predictions").count() == lines


def test_tuning_saves_the_forest_it_chose(spark, tiny, scratch):
    rows = plans.run_forest_tuning(spark, tiny, scratch, trees=(2, 3), depths=(1, 2), folds=2).collect()
    assert [(r.n_trees, r.max_depth) for r in rows] == [(2, 1), (2, 2), (3, 1), (3, 2)]
    best = [r for r in rows if r.chosen]
    assert len(best) == 1 and best[0].cv_accuracy == max(r.cv_accuracy for r in rows)
    assert len(classify.load_forest(f"{scratch}/model").trees) == best[0].n_trees


def test_tuning_trains_each_fold_once_per_forest_size(spark, tiny, scratch, monkeypatch):
    trained, train = [], classify.train_forest
    monkeypatch.setattr(classify, "train_forest", lambda rows, seed, trees, depth: trained.append((trees, depth)) or train(rows, seed, trees, depth))
    plans.run_forest_tuning(spark, tiny, scratch, trees=(2, 3), depths=(1, 2), folds=2)
    assert sorted(trained[:-1]) == [(2, 2)] * 2 + [(3, 2)] * 2  # the last one is the chosen forest


@pytest.mark.parametrize("depth", [0, 1, 5])
def test_top_of_a_deep_forest_is_the_shallow_forest(spark, sf001, depth):
    rows = plans.accepted(spark, sf001, "train_rows")
    valid = plans.accepted(spark, sf001, "validation_rows")
    top = classify.shallow_forest_votes(classify.train_forest(rows, trees=7, depth=10), valid, depth)
    alone = classify.forest_votes(classify.train_forest(rows, trees=7, depth=depth), valid)
    assert sorted(map(tuple, top.collect())) == sorted(map(tuple, alone.collect()))


@pytest.mark.parametrize("rows", [
    [(1.0, [1.0, 0.0])],
    [(1.0, [3.0, 1.0]), (0.0, [-3.0, 1.0])] * 4,  # separable
    [(1.0, [1.0, 2.0]), (0.0, [1.0, 2.0])],  # the same features in both classes
    [(float(i % 3 == 0), [float(i % 7), 1e-3 * i]) for i in range(60)],
])
def test_svm_is_proven_optimal_on_small_tables(spark, rows):
    model, objective = classify.svm_fit(spark.createDataFrame(rows, "label double, features array<double>"), 2)
    x, s = np.array([r[1] for r in rows]), np.array([2 * r[0] - 1 for r in rows])

    def f(w):
        return np.maximum(0, 1 - s * (x @ w)).mean() + 0.05 * w @ w

    w = np.array(model.weights)
    assert objective == pytest.approx(f(w), rel=1e-12)
    rng = np.random.default_rng(1)
    assert all(f(w + rng.normal(size=2) * 10.0 ** rng.uniform(-7, 0)) >= objective * (1 - 1e-6) for _ in range(2000))


def test_svm_is_proven_optimal_on_the_smallest_folder(spark, tiny):
    assert plans.svm_fit_converged(spark, tiny).count() == 12  # an unproven fit raises an error
