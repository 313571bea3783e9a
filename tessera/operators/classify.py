"""Binary classification: linear SVMs, random forests and their metrics.

Training data is a DataFrame with ``features`` (ARRAY<DOUBLE> of a fixed
width) and ``label`` (0.0 or 1.0). Every solver step is one distributed
aggregate whose result has the size of the feature vector (or its square),
so only vectors of the model's own width ever reach the driver.
"""

from __future__ import annotations

import sys

import json
import math
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

# Solver statistics run this module's functions on executors; shipping them
# by value means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _x(i: int) -> Column:
    return F.col("features")[i]


def _sign() -> Column:
    return F.col("label") * 2.0 - 1.0


def dot(weights, features: str = "features") -> Column:
    """``w·x`` as a plain JVM expression over the array column."""
    terms = [F.col(features)[i] * F.lit(float(w)) for i, w in enumerate(weights)]
    return reduce(add, terms) if terms else F.lit(0.0)


# ---------------------------------------------------------------- linear SVM

class LinearModel:
    """A linear classifier ``prediction = 1 if w·x > threshold else 0`` (no intercept)."""

    def __init__(self, weights, threshold: float = 0.0, algorithm: str = "SVM") -> None:
        self.weights = [float(w) for w in weights]
        self.threshold = float(threshold)
        self.algorithm = algorithm

    def margin(self, features: str = "features") -> Column:
        return dot(self.weights, features)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``margin`` and the strict-threshold ``prediction`` (INT)."""
        scored = df.withColumn("margin", self.margin())
        return scored.withColumn("prediction", (F.col("margin") > F.lit(self.threshold)).cast("int"))

    def weights_table(self, spark: SparkSession) -> DataFrame:
        rows = [(i + 1, w) for i, w in enumerate(self.weights)]
        return spark.createDataFrame(rows, "feature_index INT, weight DOUBLE")

    def save(self, spark: SparkSession, path: str) -> None:
        meta = json.dumps({"algorithm": self.algorithm, "threshold": self.threshold, "width": len(self.weights)})
        spark.createDataFrame([(meta,)], "value STRING").coalesce(1).write.mode("overwrite").text(
            f"{path}/metadata"
        )
        self.weights_table(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
        rows = spark.read.parquet(f"{path}/weights").orderBy("feature_index").collect()
        return cls([r["weight"] for r in rows], meta["threshold"], meta["algorithm"])


def svm_one_step(train: DataFrame, width: int) -> LinearModel:
    """One full-batch hinge-loss step from zero with step 1: ``w = mean(s·x)``.

    At ``w = 0`` every row is inside the margin and the L2 term vanishes,
    so the step is the mean of ``s·x`` with ``s = 2y - 1``.
    """
    return svm_gradient_descent(train, width, steps=1)


def _with_params(df: DataFrame, names: list[str], values) -> DataFrame:
    """Attach solver parameters as columns of a broadcast one-row table.

    Parameters change every step; as columns (not literals) they leave the
    generated code unchanged, so each step reuses the compiled aggregate.
    """
    spark = df.sparkSession
    schema = ", ".join(f"{n} DOUBLE" for n in names)
    params = spark.createDataFrame([tuple(float(v) for v in values)], schema)
    return df.crossJoin(F.broadcast(params))


def _param_dot(prefix: str, width: int) -> Column:
    return reduce(add, [_x(i) * F.col(f"{prefix}{i}") for i in range(width)])


def svm_gradient_descent(
    train: DataFrame, width: int, steps: int = 10, reg: float = 0.1, step_size: float = 1.0
) -> LinearModel:
    """Full-batch subgradient descent with step ``step_size/√t`` and L2 ``reg``.

    ``g = mean(s·x · [s·(w·x) < 1])`` and ``w ← (1 - η·reg)·w + η·g``;
    each step is one aggregate over the (cached) training rows.
    """
    names = [f"_w{i}" for i in range(width)]
    inside = _sign() * _param_dot("_w", width) < 1.0
    grads = [F.avg(F.when(inside, _sign() * _x(i)).otherwise(F.lit(0.0))) for i in range(width)]
    w = [0.0] * width
    for t in range(1, steps + 1):
        eta = step_size / math.sqrt(t)
        g = _with_params(train, names, w).agg(*grads).first()
        w = [(1.0 - eta * reg) * wi + eta * (gi or 0.0) for wi, gi in zip(w, g)]
    return LinearModel(w)


def partition_sums(rows: DataFrame, statistic, size: int) -> np.ndarray:
    """Sum a fixed-size numpy statistic of ``(X, s)`` over all rows.

    Each task folds its Arrow batches into one vector of ``size`` values and
    Spark adds the vectors place by place, so the driver receives ``size``
    numbers, whatever the number of rows or partitions. ``statistic(X, s)``
    returns that vector for one batch.
    """
    def fold(batches):
        total = np.zeros(size)
        for pdf in batches:
            if len(pdf):
                total += statistic(np.stack(pdf["features"].to_numpy()), pdf["s"].to_numpy())
        yield pd.DataFrame({"v": [total.tolist()]})

    parts = rows.mapInPandas(fold, "v ARRAY<DOUBLE>").select(F.posexplode("v"))
    total = np.zeros(size)
    for place, value in parts.groupBy("pos").agg(F.sum("col")).collect():
        total[place] = value
    return total


#: Largest relative distance from the proven lower bound that a fitted model may have.
PROVEN_GAP = 1e-6


def _multipliers(X: np.ndarray, s: np.ndarray, centres: list[tuple[np.ndarray, float]]) -> np.ndarray:
    """The dual weight of each row, between 0 and 1, that the smooth problems solved so far have led to."""
    alpha = np.zeros(len(s))
    for w, delta in centres:
        alpha = np.clip(alpha + (1.0 - s * (X @ w)) / delta, 0.0, 1.0)
    return alpha


def svm_fit(
    train: DataFrame,
    width: int,
    reg: float = 0.1,
    rel_tol: float = PROVEN_GAP,
    max_newton: int = 200,
    max_rounds: int = 40,
) -> tuple[LinearModel, float]:
    """Minimise the regularised hinge loss; return the model and its objective.

    The method of multipliers: each round minimises the loss smoothed by a
    width δ around the dual weights of the round before, which a row gets
    from its features and the earlier solutions, so nothing is stored per row.
    δ falls to 10⁻⁴; from there on the dual weights converge.
    Newton's method solves a round. A Newton step is one pass in which every task sums
    its rows' loss, gradient and Hessian (sizes of the feature width, never
    of the row count); the step length is the best of a ladder of lengths
    scored together in a second pass.

    After each round the dual weights give a lower bound of the minimum. The rounds
    end once the objective is proven to lie within ``rel_tol`` of it; RuntimeError is
    raised if ``max_rounds`` do not reach that.
    """
    rows = train.select(_sign().alias("s"), "features").persist()
    n = rows.count()
    if n == 0:
        rows.unpersist()
        return LinearModel([0.0] * width), 0.0
    ladder = np.array([2.0 ** k for k in range(2, -25, -1)])
    # Step lengths whose Newton statistics are computed ahead, in the same
    # pass as the ladder, so an accepted step needs no extra pass.
    ahead = [2, 3, 4]  # indexes of 1, 1/2 and 1/4 in the ladder
    iu = np.triu_indices(width)
    n_stats = 1 + width + len(iu[0])

    def smooth(z, before, delta):
        """Dual weights and smoothed losses of rows with the margins ``z``."""
        alpha = np.clip(before + (1.0 - z) / delta, 0.0, 1.0)
        return alpha, alpha * (1.0 - z) - delta / 2.0 * (alpha - before) ** 2

    def stats_at(X, s, v, before, delta):
        alpha, loss = smooth(s * (X @ v), before, delta)
        xb = X[(alpha > 0.0) & (alpha < 1.0)]
        return np.concatenate(([loss.sum()], -(alpha * s) @ X, (xb.T @ xb)[iu]))

    def newton_stats(w, centres, delta):
        return partition_sums(rows, lambda X, s: stats_at(X, s, w, _multipliers(X, s, centres), delta), n_stats) / n

    def ladder_pass(w, direction, centres, delta):
        def stat(X, s):
            before, z, zd = _multipliers(X, s, centres), s * (X @ w), s * (X @ direction)
            losses = [smooth(z + t * zd, before, delta)[1].sum() for t in ladder]
            extra = [stats_at(X, s, w + ladder[k] * direction, before, delta) for k in ahead]
            return np.concatenate([losses, *extra])
        out = partition_sums(rows, stat, len(ladder) + len(ahead) * n_stats) / n
        return out[: len(ladder)], out[len(ladder):].reshape(len(ahead), n_stats)

    def bounds(w, centres):
        """The objective at ``w``, and the dual value of the rows' weights, which no objective value is below."""
        def stat(X, s):
            alpha = _multipliers(X, s, centres)
            return np.concatenate(([np.maximum(0.0, 1.0 - s * (X @ w)).sum(), alpha.sum()], (alpha * s) @ X))
        loss, weights, *pull = partition_sums(rows, stat, 2 + width) / n
        return float(loss + 0.5 * reg * (w @ w)), float(weights - 0.5 * np.dot(pull, pull) / reg)

    def solve(w, centres, delta):
        row = newton_stats(w, centres, delta)
        for _ in range(max_newton):
            f0 = row[0] + 0.5 * reg * float(w @ w)
            grad = row[1 : 1 + width] + reg * w
            # What the gradient leaves open between objective and bound.
            if grad @ grad / (2.0 * reg) <= 0.05 * rel_tol * abs(f0):
                break
            upper = np.zeros((width, width))
            upper[iu] = row[1 + width :]
            hess = (upper + upper.T - np.diag(np.diag(upper))) / delta + reg * np.eye(width)
            direction = -np.linalg.solve(hess, grad)
            losses, ahead_stats = ladder_pass(w, direction, centres, delta)
            values = [loss + 0.5 * reg * float((w + t * direction) @ (w + t * direction)) for t, loss in zip(ladder, losses)]
            best = int(np.argmin(values))
            if values[best] >= f0:
                break
            w = w + ladder[best] * direction
            row = ahead_stats[ahead.index(best)] if best in ahead else newton_stats(w, centres, delta)
        return w

    w, delta, centres, least, found = np.zeros(width), 1.0, [], -math.inf, (math.inf, None)
    try:
        for _ in range(max_rounds):
            w = solve(w, centres, delta)
            centres = [*centres, (w, delta)]
            objective, below = bounds(w, centres)
            least, found = max(least, below), min(found, (objective, w), key=lambda f: f[0])  # every round bounds the same minimum
            if found[0] - least <= rel_tol * found[0]:
                return LinearModel(found[1].tolist()), found[0]
            if delta > 1e-4:
                centres, delta = [], delta / 100.0
    finally:
        rows.unpersist()
    raise RuntimeError(f"the solver stopped at {found[0]}, which may be above the minimum by {found[0] - least}")


# ---------------------------------------------------------------- random forest

def with_vectors(df: DataFrame, column: str = "vector") -> DataFrame:
    """Add the features as an ML vector column (JVM-side conversion)."""
    return df.withColumn(column, array_to_vector("features"))


def train_forest(
    train: DataFrame,
    seed: int = 42,
    trees: int = 10,
    depth: int = 10,
    bins: int = 64,
) -> RandomForestClassificationModel:
    """Binary forest: Gini impurity, √features per split, continuous features.

    Each row's node in every tree is kept between levels, so no level walks the trees from their roots again.
    """
    forest = RandomForestClassifier(
        featuresCol="vector", labelCol="label", numTrees=trees, maxDepth=depth, maxBins=bins,
        impurity="gini", featureSubsetStrategy="sqrt", seed=seed, cacheNodeIds=True, checkpointInterval=-1,
    )
    return forest.fit(with_vectors(train))


def forest_votes(model: RandomForestClassificationModel, df: DataFrame) -> DataFrame:
    """Add ``votes`` (trees voting 1) and the hard-vote ``prediction``, ties to 0.

    Each tree is evaluated by its own JVM model; the vote is a sum column.
    """
    scored = with_vectors(df)
    names = []
    for i, tree in enumerate(model.trees):
        name = f"_tree{i}"
        tree = tree.copy()
        tree.setFeaturesCol("vector").setPredictionCol(name).setRawPredictionCol("").setProbabilityCol("")
        scored = tree.transform(scored)
        names.append(name)
    votes = reduce(add, [F.col(n) for n in names])
    out = scored.withColumn("votes", votes).withColumn(
        "prediction", (F.col("votes") * 2 > F.lit(len(names))).cast("int")
    )
    return out.drop("vector", *names)


def shallow_forest_votes(model: RandomForestClassificationModel, df: DataFrame, depth: int) -> DataFrame:
    """``forest_votes`` of the forest that the same training gives with at most ``depth`` levels.

    Trees grow level by level, so that forest is the top of the deeper ``model`` and needs no training of its own.
    """
    # Per tree, the children of node i are 2i and 2i + 1; a branch that ends early is continued with its own class.
    last = 2 ** depth
    feature = np.zeros((len(model.trees), last), dtype=int)
    threshold = np.zeros((len(model.trees), last))
    classes = np.zeros((len(model.trees), last), dtype=int)

    def fill(tree: int, node, at: int) -> None:
        if at >= last:
            classes[tree, at - last] = node.prediction()
        elif node.getClass().getSimpleName() == "LeafNode":
            levels = depth + 1 - at.bit_length()
            classes[tree, (at << levels) - last:((at + 1) << levels) - last] = node.prediction()
        else:
            feature[tree, at], threshold[tree, at] = node.split().featureIndex(), node.split().threshold()
            fill(tree, node.leftChild(), 2 * at)
            fill(tree, node.rightChild(), 2 * at + 1)

    for i, tree in enumerate(model.trees):
        fill(i, tree._java_obj.rootNode(), 1)

    @F.pandas_udf("double")
    def votes(features: pd.Series) -> pd.Series:
        x = np.stack(features)
        rows, total = np.arange(len(x)), np.zeros(len(x))
        for f, t, c in zip(feature, threshold, classes):
            at = np.ones(len(x), dtype=int)
            for _ in range(depth):
                at = 2 * at + ~(x[rows, f[at]] <= t[at])
            total += c[at - last]
        return pd.Series(total)

    return df.withColumn("votes", votes("features")).withColumn(
        "prediction", (F.col("votes") * 2 > F.lit(len(model.trees))).cast("int")
    )


def forest_soft_scores(model: RandomForestClassificationModel, df: DataFrame) -> DataFrame:
    """Add ``score`` (mean over trees of the leaf share of class 1) and ``prediction``.

    ``prediction`` is 1 when the score exceeds one half.
    """
    m = model.copy()
    m.setFeaturesCol("vector").setPredictionCol("_p").setRawPredictionCol("_raw").setProbabilityCol("_prob")
    scored = m.transform(with_vectors(df))
    score = vector_to_array("_prob")[1]
    return scored.withColumn("score", score).withColumn(
        "prediction", (F.col("score") > 0.5).cast("int")
    ).drop("vector", "_p", "_raw", "_prob")


def save_forest(model: RandomForestClassificationModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_forest(path: str) -> RandomForestClassificationModel:
    return RandomForestClassificationModel.load(path)


def shuffled_feature(df: DataFrame, keys: tuple[str, ...], repeats: int = 5, block_rows: int = 10_000) -> DataFrame:
    """Every row once for each feature and repeat, with that feature's value taken from another row at random.

    ``df`` has ``features`` and ``label``; the result adds ``feature_index`` (from 1). For each repeat the rows are
    dealt to new random blocks of about ``block_rows``, and within a block every row takes the value of the next one in
    a random order, so no permutation ever needs all rows in one place.
    """
    blocks = max(1, round(df.count() / block_rows))
    drawn = df.withColumn("_repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats)))).select(
        "features", "label", "_repeat", F.xxhash64("_repeat", *keys).alias("_draw"))
    block = Window.partitionBy("_repeat", F.pmod(F.xxhash64("_draw"), F.lit(blocks))).orderBy("_draw")
    other = F.coalesce(F.lead("features").over(block), F.first("features").over(block))
    paired = drawn.withColumn("_other", other).withColumn(
        "feature_index", F.explode(F.sequence(F.lit(1), F.size("features"))))
    mixed = F.transform("features", lambda x, i: F.when(i == F.col("feature_index") - 1, F.get("_other", i)).otherwise(x))
    return paired.select("feature_index", "label", mixed.alias("features"))


def feature_importance(model: RandomForestClassificationModel, df: DataFrame, keys: tuple[str, ...], width: int) -> DataFrame:
    """Accuracy that the forest loses when one feature's values are shuffled: ``(feature_index, accuracy, importance)``.

    Both are NULL without rows. The importance of a feature that no tree uses is exactly 0.
    """
    right = F.avg((F.col("prediction") == F.col("label")).cast("double"))
    whole = forest_votes(model, df).agg(right.alias("accuracy"))
    shuffled = forest_votes(model, shuffled_feature(df, keys)).groupBy("feature_index").agg(right.alias("_shuffled"))
    features = df.sparkSession.range(1, width + 1).select(F.col("id").cast("int").alias("feature_index"))
    return features.join(shuffled, "feature_index", "left").crossJoin(F.broadcast(whole)).select(
        "feature_index", "accuracy", (F.col("accuracy") - F.col("_shuffled")).alias("importance"))


# ---------------------------------------------------------------- drift

def feature_drift(train: DataFrame, score: DataFrame, width: int) -> DataFrame:
    """How differently each feature is distributed in two tables, by the largest gap between their shares up to a value.

    Returns ``(feature_index, n_train, n_score, mean_train, mean_score, distance)`` for all ``width`` features. Equal
    values are counted first. The running totals are then taken within ranges of values, each in its own task, and
    moved up by the totals of the ranges below, so a feature with ever new values needs no single task either.
    """
    spark = train.sparkSession
    ensure_checkpoint_dir(spark)

    def values(df: DataFrame, train: int) -> DataFrame:
        return df.select(F.posexplode("features").alias("i", "value"), F.lit(train).alias("t"), F.lit(1 - train).alias("s"))

    counts = values(train, 1).unionByName(values(score, 0)).groupBy("i", "value").agg(F.sum("t").alias("t"), F.sum("s").alias("s"))
    # Ranges are drawn from a sample, so they are stored before they are used twice.
    ranges = counts.repartitionByRange("i", "value").withColumn("range", F.spark_partition_id()).checkpoint()
    below = Window.partitionBy("i").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("i")
    totals = ranges.groupBy("i", "range").agg(
        F.sum("t").alias("t"), F.sum("s").alias("s"),
        F.sum(F.col("t") * F.col("value")).alias("sum_t"), F.sum(F.col("s") * F.col("value")).alias("sum_s"))
    offsets = totals.select(
        "i", "range", *(F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"below_{c}") for c in ("t", "s")),
        *(F.sum(c).over(every).alias(f"all_{c}") for c in ("t", "s", "sum_t", "sum_s")))
    upto = Window.partitionBy("i", "range").orderBy("value")
    running = ranges.select("i", "range", *(F.sum(c).over(upto).alias(c) for c in ("t", "s"))).join(F.broadcast(offsets), ["i", "range"])

    def share(c: str) -> Column:
        return F.try_divide(F.col(f"below_{c}") + F.col(c), F.col(f"all_{c}"))

    found = running.groupBy("i").agg(
        F.max(F.abs(share("t") - share("s"))).alias("distance"), *(F.first(f"all_{c}").alias(c) for c in ("t", "s", "sum_t", "sum_s")))
    features = spark.range(width).select(F.col("id").cast("int").alias("i"))
    return features.join(found, "i", "left").select(
        (F.col("i") + 1).alias("feature_index"),
        F.coalesce("t", F.lit(0)).alias("n_train"), F.coalesce("s", F.lit(0)).alias("n_score"),
        F.try_divide("sum_t", "t").alias("mean_train"), F.try_divide("sum_s", "s").alias("mean_score"), "distance")


# ---------------------------------------------------------------- metrics

def accuracy(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> float:
    row = scored.agg(F.avg((F.col(prediction) == F.col(label)).cast("double"))).first()
    return row[0]


def area_under_roc(scored: DataFrame, score: str, label: str = "label") -> float | None:
    """Exact area under the ROC curve: P(positive scores above negative), ties half.

    Spark's evaluator is used without down-sampling the curve, so every
    distinct score is a threshold. NULL when a class is absent.
    """
    counts = scored.agg(
        F.count(F.when(F.col(label) == 1, F.lit(1))).alias("p"),
        F.count(F.when(F.col(label) == 0, F.lit(1))).alias("n"),
    ).first()
    if not counts["p"] or not counts["n"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=0
    )
    prepared = scored.select(
        F.col(score).cast("double").alias("_score"), F.col(label).cast("double").alias("_label")
    )
    return evaluator.evaluate(prepared)


def validation_metrics(spark: SparkSession, scored: DataFrame, algorithm: str, score: str = "prediction") -> DataFrame:
    """One row ``(algorithm, accuracy, area_under_roc)`` for a scored validation set."""
    return spark.createDataFrame(
        [(algorithm, accuracy(scored), area_under_roc(scored, score))],
        "algorithm STRING, accuracy DOUBLE, area_under_roc DOUBLE",
    )
