"""Risk models: class-weighted logistic regression (MLlib) and random forest.

Both are ``PipelineModel``s, so the fitted scaling travels with the
classifier and one ``save``/``load`` restores the whole scorer.

Logistic regression minimises ``C * sum_i w_i logloss_i + |beta|^2 / 2`` on
z-scored features (population std; constant features map to 0) with an
unpenalised intercept.  MLlib minimises the weighted *mean* loss plus
``regParam * |beta|^2 / 2``, so the same optimum is reached with
``regParam = 1 / (C * sum_i w_i)`` and MLlib's own standardisation off.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adherex import SEED
from adherex.operators.forest import grow_forest
from adherex.operators.prep import balanced_class_weights, scaling_sql, scaling_stats, with_class_weights

LR_C = 0.5
LR_MAX_ITER = 1000
LR_TOLERANCE = 1e-10
RF_TREES = 200
RF_DEPTH = 6
RF_LEAF = 10
RF_FEATURES_PER_SPLIT = "3"


def fit_logistic_regression(
    train: DataFrame, features: list[str], label: str, c: float = LR_C, max_iter: int = LR_MAX_ITER
) -> PipelineModel:
    """Scale, assemble and fit the weighted L2 logistic regression."""
    # The optimum does not depend on the layout, so the rows are dealt to all cores there are.
    cores = train.sparkSession.sparkContext.defaultParallelism
    weighted = with_class_weights(train, label).repartition(cores).persist()
    try:
        stats = [
            (r["feature"], r["mean"], r["std"])
            for r in scaling_stats(weighted, features).orderBy("position").collect()
        ]
        weight_sum = weighted.agg(F.sum("weight")).first()[0]
        scaler = SQLTransformer(statement=scaling_sql(stats))
        assembler = VectorAssembler(inputCols=[f"z_{f}" for f in features], outputCol="z_features")
        lr = LogisticRegression(
            featuresCol="z_features",
            labelCol=label,
            weightCol="weight",
            regParam=1.0 / (c * weight_sum),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=max_iter,
            tol=LR_TOLERANCE,
        )
        fitted = Pipeline(stages=[scaler, assembler, lr]).fit(weighted)
    finally:
        weighted.unpersist()
    return fitted


def fit_random_forest(
    train: DataFrame,
    features: list[str],
    label: str,
    trees: int = RF_TREES,
    depth: int = RF_DEPTH,
    leaf: int = RF_LEAF,
    per_split: str = RF_FEATURES_PER_SPLIT,
    seed: int = SEED,
    keys: tuple[str, ...] = ("patient_id",),
) -> PipelineModel:
    """Fit the class-weighted random forest on unscaled features.

    ``keys`` identify a row.
    """
    classes = balanced_class_weights(train, label).collect()
    forest = grow_forest(
        train.select(*keys, *features, label),
        features,
        label,
        class_weights={r[label]: r["weight"] for r in classes},
        n=sum(r["n_train"] for r in classes),
        trees=trees,
        depth=depth,
        leaf=leaf,
        per_split=int(per_split),
        seed=seed,
    )
    return PipelineModel([forest])


ROWS_PER_PARTITION = 50_000
FEWEST_PARTITIONS = 64


def training_input(df: DataFrame, keys: tuple[str, ...] = ("patient_id",)) -> DataFrame:
    """Rows for fitting a forest in a layout that depends on their number and ``keys`` alone."""
    partitions = max(FEWEST_PARTITIONS, -(-df.count() // ROWS_PER_PARTITION))
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys)


def _session() -> SparkSession:
    return SparkSession.getActiveSession()


def logistic_coefficients(model: PipelineModel, features: list[str]) -> DataFrame:
    """One row per feature (in order) and the intercept: term, position, coefficient."""
    lr = model.stages[-1]
    rows = [(f, i + 1, float(v)) for i, (f, v) in enumerate(zip(features, lr.coefficients))]
    rows.append(("intercept", len(features) + 1, float(lr.intercept)))
    return _session().createDataFrame(rows, "term string, position int, coefficient double")


def coefficient_ranking(coefficients: DataFrame) -> DataFrame:
    """Features by ascending |coefficient| (ties by name), flagged when they raise risk."""
    ranked = coefficients.filter(F.col("term") != "intercept").select(
        F.col("term").alias("feature"),
        "coefficient",
        F.abs("coefficient").alias("abs_coefficient"),
        (F.col("coefficient") > 0).alias("is_positive"),
    )
    # One row per model feature: a single ordered window is small.
    order = Window.orderBy("abs_coefficient", "feature")
    return ranked.withColumn("rank", F.row_number().over(order).cast("int"))


def forest_importances(model: PipelineModel, features: list[str]) -> DataFrame:
    """Impurity importances ranked ascending (ties by name)."""
    forest = model.stages[-1]
    split, gain = (np.array(forest.getOrDefault(p)) for p in (forest.splitFeature, forest.gain))
    by_tree = np.stack([np.where(split == i, gain, 0).sum(1) for i in range(len(features))], 1)
    # Trees count alike; one without any split says nothing.
    total = by_tree.sum(1, keepdims=True)
    shares = np.divide(by_tree, total, out=np.zeros_like(by_tree), where=total > 0).sum(0)
    rows = [(f, float(v)) for f, v in zip(features, shares / max(shares.sum(), 1e-300))]
    df = _session().createDataFrame(rows, "feature string, importance double")
    return df.withColumn(
        "rank", F.row_number().over(Window.orderBy("importance", "feature")).cast("int")
    )


def forest_trees(model: PipelineModel) -> DataFrame:
    """One row per tree: index, node count, depth and tree weight."""
    forest = model.stages[-1]
    rows = []
    for i, features in enumerate(forest.getOrDefault(forest.splitFeature)):
        split = [node for node, f in enumerate(features) if f >= 0]
        rows.append((i, 2 * len(split) + 1, max(((node + 1).bit_length() for node in split), default=0), 1.0))
    return _session().createDataFrame(rows, "tree int, num_nodes int, depth int, tree_weight double")


def score(
    model: PipelineModel,
    rows: DataFrame,
    name: str,
    label: str,
    key: str = "patient_id",
    threshold: float = 0.5,
) -> DataFrame:
    """model, key, label, class-1 probability and predicted class (score > threshold)."""
    scored = model.transform(rows)
    p1 = vector_to_array("probability")[1]
    return scored.select(
        F.lit(name).alias("model"),
        key,
        F.col(label).cast("int").alias("label"),
        p1.alias("score"),
        (p1 > threshold).cast("int").alias("predicted"),
    )
