"""Classification jobs over the feature line tables.

``train_rows`` and ``validation_rows`` hold labeled CSV lines, ``score_rows``
unlabeled ones. Lines that cannot become a 12-feature row are quarantined
with a reason; everything else is typed once and used by the SVM and forest
jobs. Models are saved under a ``model`` folder and loaded back for scoring.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import classify
from tessera.session import read_stored, shared_root, work_dir
from tessera.sinks.text import write_metrics, write_predictions
from tessera.sources.features import WIDTH, parse_feature_lines
from tessera.sources.tables import read_table

SOURCES = ("train_rows", "validation_rows", "score_rows")
N_FEATURES = WIDTH - 1
SEED = 42


def parsed_lines(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Lines of one table with ``source``, ``reason``, ``features`` and ``label``."""
    lines = read_table(spark, data_dir, source)
    return parse_feature_lines(lines, labeled=source != "score_rows").withColumn("source", F.lit(source))


def accepted(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Accepted lines of one table: ``(file_name, line_no, features, label)``."""
    return parsed_lines(spark, data_dir, source).where(F.col("reason").isNull()).select(
        "file_name", "line_no", "features", "label"
    )


def feature_parse_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines of all three tables with their reason."""
    parts = [
        parsed_lines(spark, data_dir, s).where(F.col("reason").isNotNull()).select(
            "source", "file_name", "line_no", "reason"
        )
        for s in SOURCES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def rejected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected line counts per table and file."""
    return feature_parse_validation(spark, data_dir).groupBy("source", "file_name").agg(
        F.count(F.lit(1)).alias("n_rejected")
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feature rows of all three tables, keyed by ``(source, file_name, line_no)``."""
    parts = [
        parsed_lines(spark, data_dir, s).where(F.col("reason").isNull()).select(
            "source", "file_name", "line_no", "features", "label"
        )
        for s in SOURCES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def run_feature_table(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the typed table (Parquet) and the rejected lines next to it."""
    feature_table(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/features")
    feature_parse_validation(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/rejected")


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    # Iterative solvers read the training rows once per step.
    return accepted(spark, data_dir, "train_rows").select("features", "label").persist(
        StorageLevel.MEMORY_AND_DISK
    )


# ---------------------------------------------------------------- SVM

def train_svm(spark: SparkSession, data_dir: str) -> classify.LinearModel:
    train = _training(spark, data_dir)
    try:
        return classify.svm_one_step(train, N_FEATURES)
    finally:
        train.unpersist()


def svm_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the one-step SVM, one row per feature."""
    return train_svm(spark, data_dir).weights_table(spark)


SVM_WEIGHTS_SQL = """
WITH f AS (
  SELECT string_split(line, ',') AS p FROM train_rows
),
ok AS (
  SELECT p FROM f
  WHERE len(p) = 13 AND p[13] IN ('0', '1')
    AND len(list_filter(p[1:12], lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'))) = 0
)
SELECT CAST(i AS INTEGER) AS feature_index,
       avg((CAST(p[13] AS DOUBLE) * 2 - 1) * CAST(p[i] AS DOUBLE)) AS weight
FROM ok, range(1, 13) t(i)
GROUP BY i
"""


def svm_validation_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin and predicted class of the one-step SVM for every validation line."""
    model = train_svm(spark, data_dir)
    scored = model.transform(accepted(spark, data_dir, "validation_rows"))
    return scored.select("file_name", "line_no", "margin", "prediction", F.col("label").cast("int").alias("label"))


def _metrics(spark, scored, name, score="prediction") -> DataFrame:
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        metrics = classify.validation_metrics(spark, scored, name, score)
        return spark.createDataFrame(metrics.collect(), metrics.schema)
    finally:
        scored.unpersist()


def svm_train_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the one-step SVM, validate it, and save metrics and model."""
    return run_svm_train_validate(spark, data_dir, data_dir, work_dir(spark, "svm_train_validate"))


def run_svm_train_validate(spark: SparkSession, train_dir: str, validation_dir: str, out_dir: str) -> DataFrame:
    """Fit on ``train_dir``, evaluate on ``validation_dir``; write
    ``<out_dir>/metrics`` (two lines) and ``<out_dir>/model``."""
    model = train_svm(spark, train_dir)
    model.save(spark, f"{out_dir}/model")
    scored = model.transform(accepted(spark, validation_dir, "validation_rows"))
    metrics = _metrics(spark, scored, "SVM")
    write_metrics(metrics, f"{out_dir}/metrics", "SVM")
    return metrics


def svm_margin_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the one-step SVM by hard prediction and by margin."""
    scored = svm_validation_margins(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        row = (classify.area_under_roc(scored, "prediction"), classify.area_under_roc(scored, "margin"))
    finally:
        scored.unpersist()
    return spark.createDataFrame([row], "auroc_prediction DOUBLE, auroc_margin DOUBLE")


def svm_multi_step(spark: SparkSession, data_dir: str, steps: int = 10) -> DataFrame:
    """SVM weights after ``steps`` full-batch subgradient steps (η = 1/√t, λ = 0.1)."""
    train = _training(spark, data_dir)
    try:
        model = classify.svm_gradient_descent(train, N_FEATURES, steps=steps, reg=0.1)
    finally:
        train.unpersist()
    return model.weights_table(spark)


def svm_fit_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """SVM weights minimising the regularised hinge loss, with the objective."""
    train = _training(spark, data_dir)
    try:
        model, objective = classify.svm_fit(train, N_FEATURES, reg=0.1)
    finally:
        train.unpersist()
    return model.weights_table(spark).withColumn("objective", F.lit(objective))


def svm_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the one-step SVM, load it back and score the unlabeled lines."""
    out = work_dir(spark, "svm_batch_score")
    train_svm(spark, data_dir).save(spark, f"{out}/model")
    return run_svm_batch_score(spark, f"{out}/model", data_dir)


def run_svm_batch_score(spark: SparkSession, model_dir: str, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score ``score_rows`` with the SVM saved in ``model_dir``; with ``out_dir``,
    write one class per line in ``(file_name, line_no)`` order."""
    model = classify.LinearModel.load(spark, model_dir)
    scored = model.transform(accepted(spark, data_dir, "score_rows")).select(
        "file_name", "line_no", "margin", "prediction"
    )
    if out_dir:
        write_predictions(scored, out_dir, ["file_name", "line_no"])
    return scored


# ---------------------------------------------------------------- forest

def train_forest(spark: SparkSession, data_dir: str):
    train = _training(spark, data_dir)
    try:
        return classify.train_forest(train, seed=SEED)
    finally:
        train.unpersist()


SAVED_FORESTS = "digest STRING, folder STRING"


def _saved_forests(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/tessera/saved_forests"


def _training_digest(spark: SparkSession, data_dir: str) -> str:
    """Names the training rows of a data folder, whatever their order."""
    row = F.xxhash64("features", "label")
    rows = accepted(spark, data_dir, "train_rows")
    sums = rows.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(20,0)")), F.sum(F.xxhash64(row, F.lit(1)).cast("decimal(20,0)"))).first()
    return "_".join(map(str, (SEED, *sums)))


def _save_forest(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    out = work_dir(spark, "forest_train_validate")
    metrics = run_forest_train_validate(spark, data_dir, data_dir, out)
    known = spark.createDataFrame([(_training_digest(spark, data_dir), f"{out}/model")], SAVED_FORESTS)
    known.coalesce(1).write.mode("append").parquet(_saved_forests(spark))
    return f"{out}/model", metrics


def saved_forest(spark: SparkSession, data_dir: str) -> str:
    """Folder of the forest that was trained on these rows and saved; trains and validates one if there is none."""
    known = read_stored(spark, _saved_forests(spark), SAVED_FORESTS)
    found = known.where(F.col("digest") == _training_digest(spark, data_dir)).first()
    if found:
        return found["folder"]
    return _save_forest(spark, data_dir)[0]


def forest_train_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest, validate it by majority vote, and save metrics and model."""
    return _save_forest(spark, data_dir)[1]


def run_forest_train_validate(spark: SparkSession, train_dir: str, validation_dir: str, out_dir: str) -> DataFrame:
    """Fit on ``train_dir``, evaluate on ``validation_dir``; write
    ``<out_dir>/metrics`` (two lines) and ``<out_dir>/model``."""
    model = train_forest(spark, train_dir)
    classify.save_forest(model, f"{out_dir}/model")
    scored = classify.forest_votes(model, accepted(spark, validation_dir, "validation_rows"))
    metrics = _metrics(spark, scored, "RF")
    write_metrics(metrics, f"{out_dir}/metrics", "RF")
    return metrics


def forest_soft_vote_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the forest with probability votes; AUROC of the mean leaf share."""
    model = train_forest(spark, data_dir)
    scored = classify.forest_soft_scores(model, accepted(spark, data_dir, "validation_rows"))
    return _metrics(spark, scored, "RF_SOFT", score="score")


def forest_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabeled lines with the saved forest."""
    return run_forest_batch_score(spark, saved_forest(spark, data_dir), data_dir)


def run_forest_batch_score(spark: SparkSession, model_dir: str, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score ``score_rows`` with the forest saved in ``model_dir``; with
    ``out_dir``, write one class per line in ``(file_name, line_no)`` order."""
    model = classify.load_forest(model_dir)
    scored = classify.forest_votes(model, accepted(spark, data_dir, "score_rows")).select(
        "file_name", "line_no", "prediction"
    )
    if out_dir:
        write_predictions(scored, out_dir, ["file_name", "line_no"])
    return scored


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both models, load them back and count differing validation predictions."""
    out = work_dir(spark, "model_round_trip")
    validation = accepted(spark, data_dir, "validation_rows")

    forest = train_forest(spark, data_dir)
    classify.save_forest(forest, f"{out}/forest")
    reloaded = classify.load_forest(f"{out}/forest")
    rf = classify.forest_votes(forest, validation).withColumnRenamed("prediction", "p_trained").drop("votes")
    rf = classify.forest_votes(reloaded, rf).withColumnRenamed("prediction", "p_loaded")

    svm = train_svm(spark, data_dir)
    svm.save(spark, f"{out}/svm")
    svm_loaded = classify.LinearModel.load(spark, f"{out}/svm")
    sv = validation.select(
        (svm.margin() > svm.threshold).cast("int").alias("p_trained"),
        (svm_loaded.margin() > svm_loaded.threshold).cast("int").alias("p_loaded"),
    )

    def summary(df: DataFrame, name: str) -> DataFrame:
        return df.agg(
            F.lit(name).alias("algorithm"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(~F.col("p_trained").eqNullSafe(F.col("p_loaded")), F.lit(1))).alias("n_disagree"),
        )

    return summary(rf, "RF").unionByName(summary(sv, "SVM")).select(
        "algorithm", F.col("n_rows").cast("bigint"), F.col("n_disagree").cast("bigint")
    )


# ---------------------------------------------------------------- model choice

def best_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model choice job under the shared folder and return its scores."""
    return run_best_classifier(spark, data_dir, work_dir(spark, "best_classifier_scores"))


def run_best_classifier(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Train forest and SVM on the same rows and score with the one that validates better.

    Writes metrics and models of both under ``<out_dir>/rf`` and
    ``<out_dir>/svm``, and one class per unlabeled line in
    ``<out_dir>/predictions``. Scores come from the model loaded back from
    its folder; equal accuracies choose the forest.
    """
    forest = run_forest_train_validate(spark, data_dir, data_dir, f"{out_dir}/rf").first()
    svm = run_svm_train_validate(spark, data_dir, data_dir, f"{out_dir}/svm").first()
    if (svm["accuracy"] or 0.0) > (forest["accuracy"] or 0.0):
        name, scored = "SVM", run_svm_batch_score(spark, f"{out_dir}/svm/model", data_dir, f"{out_dir}/predictions")
    else:
        name, scored = "RF", run_forest_batch_score(spark, f"{out_dir}/rf/model", data_dir, f"{out_dir}/predictions")
    return scored.select("file_name", "line_no", F.lit(name).alias("algorithm"), "prediction")


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forest tuning job under the shared folder and return its four settings."""
    return run_forest_tuning(spark, data_dir, work_dir(spark, "forest_tuning"))


def run_forest_tuning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    trees: tuple[int, ...] = (10, 40),
    depths: tuple[int, ...] = (5, 10),
    folds: int = 5,
    parallel: int = 3,
) -> DataFrame:
    """Choose trees and depth by cross-validation, then train on all rows and save to ``<out_dir>/model``.

    Rows are dealt to folds by a hash of their features, so copies of a row
    stay together and every setting sees the same folds. The best share of
    right held-out predictions wins, ties to fewer trees, then less depth.
    A fold's forests of one size are trained once, to the greatest depth; the
    shallower ones are its top levels. ``parallel`` trainings run at a time,
    each with its own copy of the rows in memory.
    """
    rows = accepted(spark, data_dir, "train_rows").withColumn(
        "fold", F.pmod(F.xxhash64("features"), F.lit(folds))
    ).select("features", "label", "fold").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = rows.count()
        deepest = max(depths)

        def held_out(task: tuple[int, int]) -> list[int]:
            fold, n_trees = task
            model = classify.train_forest(rows.where(F.col("fold") != fold), SEED, n_trees, deepest)
            tested = rows.where(F.col("fold") == fold)
            scored = [
                classify.forest_votes(model, tested) if depth == deepest else classify.shallow_forest_votes(model, tested, depth)
                for depth in depths
            ]
            return [s.where(F.col("prediction") == F.col("label")).count() for s in scored]

        # A single training leaves executors idle between its many short steps.
        tasks = [(fold, n_trees) for fold in range(folds) for n_trees in trees]
        with ThreadPoolExecutor(parallel) as pool:
            right = dict(zip(tasks, pool.map(inheritable_thread_target(spark)(held_out), tasks)))
        results = [
            (n_trees, depth, sum(right[fold, n_trees][i] for fold in range(folds)) / n)
            for n_trees in trees for i, depth in enumerate(depths)
        ]
        best = min(results, key=lambda r: (-r[2], r[0], r[1]))
        classify.save_forest(classify.train_forest(rows, SEED, best[0], best[1]), f"{out_dir}/model")
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [(*r, r == best) for r in results], "n_trees INT, max_depth INT, cv_accuracy DOUBLE, chosen BOOLEAN"
    )


# ---------------------------------------------------------------- watching a model

def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features the saved forest relies on."""
    return run_feature_importance(spark, saved_forest(spark, data_dir), data_dir)


def run_feature_importance(spark: SparkSession, model_dir: str, data_dir: str) -> DataFrame:
    """Validation accuracy that the forest in ``model_dir`` loses when one feature's values are shuffled."""
    rows = accepted(spark, data_dir, "validation_rows")
    return classify.feature_importance(classify.load_forest(model_dir), rows, ("file_name", "line_no"), N_FEATURES)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the rows to be scored have drifted from the training rows, feature by feature."""
    return classify.feature_drift(accepted(spark, data_dir, "train_rows"), accepted(spark, data_dir, "score_rows"), N_FEATURES)


_FEATURE = "regexp_full_match(x, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')"

FEATURE_DRIFT_SQL = f"""
WITH t AS (SELECT string_split(line, ',') AS p FROM train_rows),
s AS (SELECT string_split(line, ',') AS p FROM score_rows),
v AS (
  SELECT i, CAST(p[i] AS DOUBLE) AS v, 1 AS t, 0 AS s FROM t, range(1, 13) r(i)
  WHERE len(p) = 13 AND p[13] IN ('0', '1') AND len(list_filter(p[1:12], lambda x: NOT {_FEATURE})) = 0
  UNION ALL
  SELECT i, CAST(p[i] AS DOUBLE), 0, 1 FROM s, range(1, 13) r(i)
  WHERE len(p) = 13 AND len(list_filter(p[1:12], lambda x: NOT {_FEATURE})) = 0
),
c AS (
  SELECT i, v * t AS vt, v * s AS vs, sum(t) OVER w AS ct, sum(s) OVER w AS cs, sum(t) OVER g AS nt, sum(s) OVER g AS ns
  FROM v WINDOW w AS (PARTITION BY i ORDER BY v), g AS (PARTITION BY i)
)
SELECT CAST(i AS INTEGER) AS feature_index, CAST(any_value(nt) AS BIGINT) AS n_train, CAST(any_value(ns) AS BIGINT) AS n_score,
       sum(vt) / any_value(nt) AS mean_train, sum(vs) / any_value(ns) AS mean_score, max(abs(ct / nt - cs / ns)) AS distance
FROM c GROUP BY i
"""
