"""Category codes and the numeric feature vector the models read.

Codes are 0-based positions of each category value in code-point order,
fitted per feature on the learner table. A value never seen when fitting
gets code 0, like the first value. The code table has one row per distinct
category value. Store it before encoding (``credscope.session.stored``): Spark
then knows its size in bytes and broadcasts it only if it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credscope.operators.rollup import CATEGORY_COLUMNS

NUMERIC_FEATURES = ("total_courses", "time_on_platform")
FEATURE_ORDER = (*NUMERIC_FEATURES, *CATEGORY_COLUMNS)


def fit_category_codes(learners: DataFrame,
                       features: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(feature, value, code) for every distinct value of each categorical feature."""
    stacked = learners.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features])))
    distinct = stacked.where(F.col("value").isNotNull()).distinct()
    order = Window.partitionBy("feature").orderBy(F.col("value").asc())
    return distinct.select("feature", "value",
                           (F.row_number().over(order) - 1).cast("int").alias("code"))


def encode_categories(learners: DataFrame, codes: DataFrame,
                      features: Sequence[str] = CATEGORY_COLUMNS,
                      suffix: str = "_code") -> DataFrame:
    """Adds ``<feature><suffix>`` codes; unseen text gets 0. The text columns stay."""
    out = learners
    for f in features:
        table = codes.where(F.col("feature") == f).select(
            F.col("value").alias(f"_v_{f}"), F.col("code").alias(f"_c_{f}"))
        out = (out.join(table, out[f].eqNullSafe(table[f"_v_{f}"]), "left")
               .withColumn(f"{f}{suffix}", F.coalesce(F.col(f"_c_{f}"), F.lit(0)).cast("int"))
               .drop(f"_v_{f}", f"_c_{f}"))
    return out


def feature_vectors(learners: DataFrame, codes: DataFrame) -> DataFrame:
    """learner_id, features (7 doubles in the fixed order) and label."""
    coded = encode_categories(learners, codes)
    vec = F.array(*[F.col(c).cast("double") for c in NUMERIC_FEATURES],
                  *[F.col(f"{c}_code").cast("double") for c in CATEGORY_COLUMNS])
    return coded.select("learner_id", vec.alias("features"),
                        F.col("earned_credential").cast("int").alias("label"))


def encode_long(learners: DataFrame, codes: DataFrame,
                features: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """One row per learner and feature: value, code (0 when unseen) and whether it was seen."""
    stacked = learners.select("learner_id", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features])))
    joined = stacked.join(codes.select("feature", "value", "code"), ["feature", "value"], "left")
    return joined.select("learner_id", "feature", "value",
                         F.coalesce(F.col("code"), F.lit(0)).cast("int").alias("code"),
                         F.col("code").isNotNull().alias("seen"))
