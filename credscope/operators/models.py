"""Credential classifiers, and the saved model bundle.

Three candidates are offered: MLlib's L2 logistic regression, a random forest
(``credscope.operators.forest``) and gradient-boosted trees (``credscope.operators.boosting``). Inputs are the unscaled feature arrays of
``credscope.operators.encoding``; category codes are used as plain numbers.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credscope.operators.boosting import BoostedTrees, fit_boosted_trees
from credscope.operators.encoding import FEATURE_ORDER
from credscope.operators.forest import Forest, fit_forest
from credscope.sources.tables import read_if_written

CANDIDATES = ("logistic_regression", "random_forest", "boosted_trees")
MIN_LEAF_ROWS = 16
#: Training rows for each task. Logistic regression runs a job for every iteration, so
#: tasks with few rows cost more to start than they save, and so do more tasks than run at once.
ROWS_PER_TASK = 20_000
#: What the memory of a task holds with ease; beyond that, more tasks than cores are made.
MOST_ROWS_PER_TASK = 1_000_000
TREE_MODELS = ("random_forest", "boosted_trees")
#: Changes when bundles saved before can't be loaded any more.
BUNDLE_FORMAT = 2
_MODEL_CLASSES = {
    "logistic_regression": LogisticRegressionModel,
    "random_forest": Forest,
    "boosted_trees": BoostedTrees,
}


def _vectors(df: DataFrame, features: str = "features") -> DataFrame:
    label = F.col("label").cast("double") if "label" in df.columns else F.lit(None).cast("double")
    return df.withColumn("_vec", array_to_vector(F.col(features))).withColumn("_label", label)


def logistic_regression(n_train: int) -> LogisticRegression:
    """L2 with C = 1, i.e. regParam = 1 / n on Spark's mean loss, no standardisation, up to 1,000 iterations."""
    return LogisticRegression(maxIter=1000, regParam=1.0 / max(n_train, 1), elasticNetParam=0.0, standardization=False, tol=1e-6,
                              featuresCol="_vec", labelCol="_label", predictionCol="_pred", probabilityCol="_prob", rawPredictionCol="_raw")


def fitting_tasks(rows: int, cores: int) -> int:
    """Into how many tasks to divide the training rows."""
    return max(1, min(math.ceil(rows / ROWS_PER_TASK), cores), math.ceil(rows / MOST_ROWS_PER_TASK))


def fit(name: str, train: DataFrame, features: str = "features", boost_rounds: int = 100,
        trees: int = 100, depth: int = 6, rate: float = 0.3, leaf_rows: int = MIN_LEAF_ROWS):
    """Fits candidate ``name`` on rows of (features array, label).

    ``depth``, ``rate`` and ``leaf_rows`` are those of boosted trees. Second-order boosting requires a
    child's hessian sum, p(1 - p) per row, to reach 1; once rows are well fitted that takes some
    10 to 20 rows, so these first-order trees get a minimum of 16 rows per leaf in its place.
    ``credscope.operators.tuning`` raises it where validation asks for more.
    """
    if name == "random_forest":
        return fit_forest(train, features, trees=trees)
    if name == "boosted_trees":
        return fit_boosted_trees(train, features, rounds=boost_rounds, depth=depth, rate=rate, leaf_rows=leaf_rows)
    if name != "logistic_regression":
        raise ValueError(f"unknown model {name!r}")
    data = _vectors(train, features).select("_vec", "_label")
    n = data.count()
    data = data.coalesce(fitting_tasks(n, train.sparkSession.sparkContext.defaultParallelism))
    return logistic_regression(n).fit(data)


def predict(model, df: DataFrame, features: str = "features") -> DataFrame:
    """Adds ``probability`` of class 1 and ``prediction`` (probability > 0.5)."""
    if isinstance(model, Forest | BoostedTrees):
        scored = model.transform(df, features)
    else:
        scored = model.transform(_vectors(df, features)).withColumn("probability", vector_to_array(F.col("_prob"))[1]).drop(
            "_vec", "_label", "_raw", "_pred", "_prob")
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def importances(model, names: Sequence[str] = FEATURE_ORDER) -> list[tuple[str, float]]:
    """Normalised impurity importances of a tree model; empty for logistic regression."""
    if not hasattr(model, "featureImportances"):
        return []
    values = model.featureImportances.toArray().tolist()
    return list(zip(names, values))


def save_bundle(path: str, codes: DataFrame, model, model_name: str,
                feature_order: Sequence[str] = FEATURE_ORDER) -> None:
    """Writes category codes, the fitted model and the feature order under ``path``, a new folder."""
    spark = codes.sparkSession
    codes.write.parquet(f"{path}/codes")
    model.save(f"{path}/model")
    meta = json.dumps({"model": model_name, "features": list(feature_order)})
    spark.createDataFrame([(meta,)], "meta string").write.json(f"{path}/meta")


def register_bundle(spark: SparkSession, root: str, path: str) -> None:
    """Notes under ``root`` that the bundle at ``path`` is whole and ready for use."""
    spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("saved_at")).write.mode(
        "append").parquet(f"{root}/bundles")


def latest_bundle(spark: SparkSession, root: str) -> str | None:
    """Path of the bundle that was registered last under ``root``, or None."""
    bundles = read_if_written(spark, f"{root}/bundles")
    return bundles.agg(F.max_by("path", "saved_at")).first()[0] if bundles else None


def load_bundle(spark: SparkSession, path: str):
    """Reads back (codes, model, model_name, feature_order) written by ``save_bundle``."""
    meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
    model = _MODEL_CLASSES[meta["model"]].load(f"{path}/model")
    codes = spark.read.parquet(f"{path}/codes")
    return codes, model, meta["model"], tuple(meta["features"])
