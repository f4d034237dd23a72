"""Model jobs: encode, split, oversample, fit, compare, cross-validate, diagnose, save.

The learner table, codes, vectors and training part are checkpointed once
per job, because MLlib reads its input many times and would otherwise
recompute the whole cleaning lineage on every pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import cached_property, partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credscope.operators.encoding import (
    FEATURE_ORDER, encode_long, feature_vectors as build_vectors, fit_category_codes,
)
from credscope.operators.evaluation import binary_metrics, classification_report, compare_models
from credscope.operators.models import (
    BUNDLE_FORMAT, CANDIDATES, TREE_MODELS, fit, importances, latest_bundle, load_bundle, predict, register_bundle, save_bundle,
)
from credscope.operators.sampling import (
    approx_neighbours, minority_label, nearest_neighbours, smote, stratified_folds as folds_of,
    stratified_split,
)
from credscope.operators.tuning import choose_leaf_rows
from credscope.plans.preparation import prepare_learner_table
from credscope.session import materialize, scratch_dir, side_by_side, stored
from credscope.sources.tables import read_table

INTEGER_FEATURES = tuple(f for f in FEATURE_ORDER if f != "time_on_platform")
DIAGNOSED_FEATURE = "delivery_type"
RELIANCE_LIMIT = 0.15
SUBSET_EXAMPLE = ("total_courses", "age")


class TrainingRun:
    """One training run: the learner table, its split and the fitted candidates.

    Each part is computed when it is first asked for and belongs to this object alone, so
    jobs share work only if they are given the same run. ``learners`` is the learner table,
    if an earlier step has written it; else it is prepared from ``data_dir``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, boost_rounds: int = 100, learners: DataFrame | None = None):
        self.boost_rounds = boost_rounds
        self.learners = materialize(prepare_learner_table(spark, data_dir)) if learners is None else learners
        self._fitted: dict[str, tuple] = {}

    @cached_property
    def codes(self) -> DataFrame:
        return stored(fit_category_codes(self.learners))

    @cached_property
    def vectors(self) -> DataFrame:
        return materialize(build_vectors(self.learners, self.codes))

    @cached_property
    def parts(self) -> tuple[DataFrame, DataFrame]:
        """The oversampled training rows and the hold-out rows."""
        return split_and_oversample(self.vectors)

    @cached_property
    def leaf_rows(self) -> int:
        """The boosted trees' least rows in a leaf, by validation among the training learners."""
        train = self.parts[0].where(~F.col("synthetic")).drop("synthetic")
        return choose_leaf_rows(train, boost_rounds=self.boost_rounds)

    def settings(self, name: str) -> dict[str, int]:
        """What ``fit`` needs to know to fit the candidate ``name`` as this run does."""
        chosen = {"leaf_rows": self.leaf_rows} if name == "boosted_trees" else {}
        return {"boost_rounds": self.boost_rounds, **chosen}

    def fitted(self, *names: str) -> list[tuple]:
        """(model, hold-out predictions) of each named candidate, fitted side by side if new."""
        over, test = self.parts

        def candidate(name: str, settings: dict[str, int]) -> tuple:
            model, pred = holdout_predictions(name, over, test, **settings)
            return model, materialize(pred.withColumn("model", F.lit(name)))

        new = [name for name in names if name not in self._fitted]
        self._fitted |= zip(new, side_by_side([partial(candidate, name, self.settings(name)) for name in new]))
        return [self._fitted[name] for name in names]

    @cached_property
    def predictions(self) -> DataFrame:
        """Hold-out predictions of all candidates."""
        return reduce(DataFrame.unionByName, [pred for _, pred in self.fitted(*CANDIDATES)])

    @cached_property
    def comparison(self) -> DataFrame:
        return materialize(compare_models(self.predictions, "model"))

    @cached_property
    def best(self) -> str:
        """The candidate with the highest hold-out F1; a tie goes to the earlier one."""
        # Three rows, one per candidate, decide which model is kept.
        f1 = {r["model"]: r["f1"] for r in self.comparison.select("model", "f1").collect()}
        return max(CANDIDATES, key=lambda m: (f1[m], -CANDIDATES.index(m)))

    @property
    def model(self):
        return self.fitted(self.best)[0][0]

    def save(self, path: str) -> None:
        """Writes the codes, the best model and the feature order as a bundle."""
        save_bundle(path, self.codes, self.model, self.best)


def _subset(vectors: DataFrame, names) -> DataFrame:
    idx = [FEATURE_ORDER.index(n) for n in names]
    return vectors.withColumn("features", F.array(*[F.col("features")[i] for i in idx]))


def _integer_dims(names) -> tuple[int, ...]:
    return tuple(i for i, n in enumerate(names) if n in INTEGER_FEATURES)


def split_and_oversample(vectors: DataFrame, names=FEATURE_ORDER) -> tuple[DataFrame, DataFrame]:
    """(oversampled training rows, hold-out rows) for the features ``names``."""
    split = materialize(stratified_split(vectors))
    train = split.where(~F.col("is_test")).drop("is_test")
    test = split.where(F.col("is_test")).drop("is_test")
    return materialize(smote(train, integer_dims=_integer_dims(names))), test


def holdout_predictions(name: str, over: DataFrame, test: DataFrame, **settings):
    model = fit(name, over, **settings)
    pred = predict(model, test).select("learner_id", F.col("label").cast("int").alias("label"),
                                       "probability", F.col("prediction").cast("int"))
    return model, pred


# ---- encoding and vectors -------------------------------------------------

def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of each cleaned category value, by code-point order per feature."""
    return fit_category_codes(prepare_learner_table(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven numeric model inputs of each learner, with the label."""
    learners = prepare_learner_table(spark, data_dir)
    return build_vectors(learners, stored(fit_category_codes(learners)))


# ---- splits, neighbours and oversampling -----------------------------------

def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 stratified hold-out split with exact sizes."""
    vectors = TrainingRun(spark, data_dir).vectors
    return stratified_split(vectors).select("learner_id", "label", "is_test")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five stratified cross-validation folds."""
    vectors = TrainingRun(spark, data_dir).vectors
    return folds_of(vectors, k).select("learner_id", "label", "fold")


def _minority_rows(vectors: DataFrame) -> DataFrame:
    label = minority_label(vectors)
    return vectors.where(F.col("label") == label).select("learner_id", "features")


def minority_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Exact five nearest minority-class neighbours of each minority learner."""
    return nearest_neighbours(_minority_rows(TrainingRun(spark, data_dir).vectors), k)


def approx_minority_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Approximate five nearest minority-class neighbours, from the nearest blocks of vectors."""
    return approx_neighbours(_minority_rows(TrainingRun(spark, data_dir).vectors), k)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training learners plus synthetic minority rows until the classes are equal."""
    over, _ = TrainingRun(spark, data_dir).parts
    return over.select("learner_id", "features", "label", "synthetic")


def class_balance_after_oversampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per label before and after oversampling."""
    over, _ = TrainingRun(spark, data_dir).parts
    return over.groupBy(F.col("label").cast("int").alias("earned_credential")).agg(
        F.count_if(~F.col("synthetic")).alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"))


# ---- candidate fits ---------------------------------------------------------

def _fit_candidate(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return TrainingRun(spark, data_dir).fitted(name)[0][1].drop("model")


def fit_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions of the L2 logistic regression candidate."""
    return _fit_candidate(spark, data_dir, "logistic_regression")


def fit_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions of the random forest candidate."""
    return _fit_candidate(spark, data_dir, "random_forest")


def fit_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions of the gradient-boosted trees candidate."""
    return _fit_candidate(spark, data_dir, "boosted_trees")


def model_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the boosted trees on the hold-out."""
    predictions = fit_boosted_model(spark, data_dir).withColumn("model", F.lit("boosted_trees"))
    return classification_report(predictions).drop("model")


def cross_validate(vectors: DataFrame, name: str, k: int = 5, resample: str = "inside",
                   **settings) -> DataFrame:
    """Refits ``name`` on k stratified folds and scores each held-out fold.

    ``resample="inside"`` oversamples each training part only. ``"before"``
    oversamples all rows first and then folds them, so validation folds hold
    synthetic rows; its scores are optimistic and only kept for comparison.
    """
    dims = _integer_dims(FEATURE_ORDER)
    if resample == "before":
        over_all = smote(vectors, integer_dims=dims).withColumn(
            "learner_id", F.coalesce(F.col("learner_id"),
                                     F.sha2(F.to_json(F.col("features")), 256)))
        vectors = materialize(over_all.drop("synthetic"))
    folded = materialize(folds_of(vectors, k))

    def score_fold(f: int) -> DataFrame:
        train = folded.where(F.col("fold") != f).drop("fold")
        test = folded.where(F.col("fold") == f).drop("fold")
        over = (materialize(smote(train, integer_dims=dims)) if resample == "inside"
                else train.withColumn("synthetic", F.lit(False)))
        model = fit(name, over, **settings)
        pred = predict(model, test).withColumn("model", F.lit(name))
        return materialize(binary_metrics(pred, "model").select(
            F.lit(f).alias("fold"), "f1",
            test.select(F.count(F.lit(1))).scalar().alias("test_rows")))

    rows = reduce(DataFrame.unionByName, side_by_side([partial(score_fold, f) for f in range(k)]))
    stats = rows.agg(F.avg("f1").alias("f1_mean"), F.stddev_pop("f1").alias("f1_std"))
    return rows.select(F.col("fold").cast("int"), F.col("test_rows").cast("long"), "f1",
                       stats.select("f1_mean").scalar().alias("f1_mean"),
                       stats.select("f1_std").scalar().alias("f1_std"))


def cross_validate_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of the selected model on five stratified folds, with mean and population std."""
    run = TrainingRun(spark, data_dir)
    return cross_validate(run.vectors, run.best, **run.settings(run.best))


def run_training(run: TrainingRun, out_dir: str | None = None) -> DataFrame:
    """Compares the candidates, cross-validates the best and saves the bundle.

    With ``out_dir``, the comparison table (unrounded) is written to
    ``out_dir/comparison`` and the bundle to ``out_dir/bundle``, both new folders.
    """
    cv = cross_validate(run.vectors, run.best, **run.settings(run.best))
    stats = cv.agg(F.first("f1_mean").alias("m"), F.first("f1_std").alias("s"))
    table = materialize(run.comparison.select(
        "model", "accuracy", "precision", "recall", "f1", "roc_auc",
        (F.col("model") == F.lit(run.best)).alias("is_best"),
        stats.select("m").scalar().alias("cv_f1_mean"),
        stats.select("s").scalar().alias("cv_f1_std")))
    if out_dir:
        table.write.option("header", True).csv(f"{out_dir}/comparison")
        run.save(f"{out_dir}/bundle")
    return table


def train_credential_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out comparison of the three candidates with the best one's CV F1."""
    root = training_root(spark, data_dir)
    out_dir = f"{root}/{uuid4().hex}"
    table = run_training(TrainingRun(spark, data_dir), out_dir)
    register_bundle(spark, root, f"{out_dir}/bundle")
    return table


# ---- the saved bundle -------------------------------------------------------

def training_root(spark: SparkSession, data_dir: str) -> str:
    """Where models trained on the present files of ``data_dir`` are saved, for any session.

    New or changed files give another folder, so no model outlives the data it was trained on.
    """
    version = [BUNDLE_FORMAT]
    for name in ("transcript_rows", "credential_awards"):
        files = read_table(spark, data_dir, name).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        version.append(files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0])
    return scratch_dir(spark, f"training-{hashlib.sha1(repr(version).encode()).hexdigest()[:12]}")


def trained_bundle(spark: SparkSession, data_dir: str) -> str:
    """Path of the saved best-model bundle for ``data_dir``, training it only when absent."""
    root = training_root(spark, data_dir)
    path = latest_bundle(spark, root)
    if path is None:
        path = f"{root}/{uuid4().hex}/bundle"
        TrainingRun(spark, data_dir).save(path)
        register_bundle(spark, root, path)
    return path


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each feature in the selected tree model, smallest first."""
    path = trained_bundle(spark, data_dir)
    _, model, name, order = load_bundle(spark, path)
    pairs = importances(model, order) if name in TREE_MODELS else []
    # At most seven (feature, importance) pairs, read off the fitted model.
    df = spark.createDataFrame(pairs, "feature string, importance double")
    ranked = sorted(pairs, key=lambda p: (p[1], p[0]))
    positions = spark.createDataFrame([(f, i + 1) for i, (f, _) in enumerate(ranked)],
                                      "feature string, position int")
    return df.join(positions, "feature").select("position", "feature", "importance")


def score_with_reloaded_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities from the reloaded bundle next to those of the live model."""
    live = TrainingRun(spark, data_dir)
    path = f"{training_root(spark, data_dir)}/{uuid4().hex}/bundle"
    live.save(path)
    codes, model, _, _ = load_bundle(spark, path)
    vectors = build_vectors(live.learners, codes)
    reloaded = predict(model, vectors).select("learner_id", "probability")
    in_memory = predict(live.model, live.vectors).select(
        "learner_id", F.col("probability").alias("live_probability"))
    return reloaded.join(in_memory, "learner_id")


# ---- feature diagnostics ----------------------------------------------------

def evaluate_subset(vectors: DataFrame, names, model: str = "boosted_trees", **settings) -> DataFrame:
    """Split, oversample in the subset's space, fit ``model``; F1 and ROC AUC."""
    sub = _subset(vectors, names)
    over, test = split_and_oversample(sub, names)
    _, pred = holdout_predictions(model, over, test, **settings)
    pred = pred.withColumn("model", F.lit(",".join(names)))
    return compare_models(pred, "model").select(F.col("model").alias("features"), "f1", "roc_auc")


def evaluate_feature_subset(spark: SparkSession, data_dir: str,
                            names=SUBSET_EXAMPLE) -> DataFrame:
    """Boosted-tree F1 and ROC AUC using only the features ``names``."""
    run = TrainingRun(spark, data_dir)
    return evaluate_subset(run.vectors, list(names), **run.settings("boosted_trees"))


def diagnose_feature_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 and ROC AUC of all features, all but delivery type, and each feature alone."""
    return feature_reliance(TrainingRun(spark, data_dir))


def feature_reliance(run: TrainingRun) -> DataFrame:
    """How F1 and ROC AUC of the boosted trees change with the features they may use."""
    vectors = run.vectors
    settings = run.settings("boosted_trees")  # computed before the jobs below ask for it from several threads
    sets = {f"without_{DIAGNOSED_FEATURE}": [f for f in FEATURE_ORDER if f != DIAGNOSED_FEATURE]}
    sets |= {f: [f] for f in FEATURE_ORDER}

    def all_features() -> DataFrame:
        # The boosted candidate itself, which a training run has fitted already.
        return compare_models(run.fitted("boosted_trees")[0][1], "model")

    def scores(feature_set: str, evaluate: Callable[[], DataFrame]) -> DataFrame:
        return materialize(evaluate().select(F.lit(feature_set).alias("feature_set"), "f1", "roc_auc"))

    jobs = [partial(scores, "all", all_features)]
    jobs += [partial(scores, label, partial(evaluate_subset, vectors, names, **settings))
             for label, names in sets.items()]
    parts = reduce(DataFrame.unionByName, side_by_side(jobs))
    base = parts.where(F.col("feature_set") == "all").select("f1").scalar()
    drop = base - F.col("f1")
    return parts.select(
        "feature_set", "f1", "roc_auc", drop.alias("f1_drop"),
        ((F.col("feature_set") == f"without_{DIAGNOSED_FEATURE}") & (drop > RELIANCE_LIMIT))
        .alias("heavy_reliance"))


# ---- scoring with the saved bundle -----------------------------------------

def _upload_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from credscope.plans.scoring import upload_learner_table
    return upload_learner_table(spark, data_dir)


def encode_upload_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training category codes applied to uploaded learners; unseen text gets 0."""
    codes = stored(fit_category_codes(prepare_learner_table(spark, data_dir)))
    return encode_long(_upload_table(spark, data_dir), codes)


def unseen_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded category texts that training never saw, with learner counts."""
    coded = encode_upload_categories(spark, data_dir)
    return coded.where(~F.col("seen")).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("learners"))


def score_learners(learners: DataFrame, codes: DataFrame, model) -> DataFrame:
    """Adds the probability of earning a credential from a bundle's codes and model."""
    with_label = learners if "earned_credential" in learners.columns else learners.withColumn(
        "earned_credential", F.lit(None).cast("int"))
    vectors = build_vectors(with_label, codes).drop("label")
    return learners.join(predict(model, vectors).select("learner_id", "probability"), "learner_id")


def predict_upload_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and prediction of the saved best model for each uploaded learner."""
    uploaded = _upload_table(spark, data_dir)
    codes, model, _, _ = load_bundle(spark, trained_bundle(spark, data_dir))
    return score_learners(uploaded, codes, model).select("learner_id", "probability",
                         (F.col("probability") > 0.5).cast("int").alias("prediction"))


def rank_scored(scored: DataFrame, layout) -> DataFrame:
    from credscope.operators.reporting import add_priority, rank_for_outreach, report_layout
    return report_layout(rank_for_outreach(add_priority(scored, F.col("probability"))), layout)


def score_cleaned_learners(cleaned: DataFrame, codes: DataFrame, model,
                           training_median: float | None = None) -> DataFrame:
    """The learners of cleaned export lines with their probability of earning a credential.

    Days missing after the roll-up are filled with this batch's own median
    (0 when no learner has days), or with ``training_median`` when given, so
    that a learner's score does not depend on who else is in the batch.
    """
    from credscope.operators.cleaning import cleaned_learner_lines
    from credscope.operators.imputation import exact_median, impute
    from credscope.operators.rollup import clean_categories, learner_rollup

    rolled = materialize(clean_categories(learner_rollup(cleaned_learner_lines(cleaned))))
    median = (F.lit(float(training_median)) if training_median is not None
              else exact_median(rolled, "max_days"))
    learners = impute(rolled, "max_days", "time_on_platform", median)
    return score_learners(learners, codes, model)


def score_cleaned_lines(cleaned: DataFrame, codes: DataFrame, model, training_median: float | None = None) -> DataFrame:
    """Cleaned export lines to the ranked outreach list, batch layout."""
    from credscope.operators.reporting import BATCH_LAYOUT
    return rank_scored(score_cleaned_learners(cleaned, codes, model, training_median), BATCH_LAYOUT)


def score_cleaned_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned transcripts scored by the saved best model and ranked, batch layout."""
    from credscope.plans.cleaning import clean_lines
    codes, model, _, _ = load_bundle(spark, trained_bundle(spark, data_dir))
    return score_cleaned_lines(clean_lines(read_table(spark, data_dir, "transcript_rows")), codes, model)


def score_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded files scored by the saved best model and ranked, upload layout."""
    from credscope.operators.reporting import UPLOAD_LAYOUT
    uploaded = _upload_table(spark, data_dir)  # first, as it rejects files that lack columns
    codes, model, _, _ = load_bundle(spark, trained_bundle(spark, data_dir))
    return rank_scored(score_learners(uploaded, codes, model), UPLOAD_LAYOUT)


def write_report(ranked: DataFrame, out_dir: str, run_date=None) -> DataFrame:
    """Writes the three report parts of a ranked batch under ``run_date``; returns the summary."""
    import datetime as dt

    from credscope.functions.scoring import BAND_HIGH
    from credscope.operators.reporting import filter_bands, priority_summary
    from credscope.sources.sinks import write_report_parts

    run_date = run_date or dt.date(2026, 7, 1)
    ranked = materialize(ranked)
    summary = materialize(priority_summary(ranked, run_date, "batch"))
    write_report_parts(out_dir, run_date, ranked, filter_bands(ranked, [BAND_HIGH]), summary)
    return summary


def write_outreach_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the dated three-part outreach report and returns its summary rows."""
    return write_report(score_cleaned_batch(spark, data_dir), scratch_dir(spark, f"report/{uuid4().hex}"))


# ---- the trained candidates on the hold-out ---------------------------------

def model_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of every trained candidate on the shared hold-out."""
    from credscope.operators.evaluation import roc_curve
    return roc_curve(TrainingRun(spark, data_dir).predictions, "model")


def best_model_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells of the selected model on the hold-out.

    ``share_of_actual`` is each cell's share of its actual class: on the
    earner row, the share of earners caught (predicted 1) and missed.
    """
    from pyspark.sql import Window

    from credscope.operators.evaluation import confusion_matrix
    run = TrainingRun(spark, data_dir)
    cells = confusion_matrix(run.predictions.where(F.col("model") == run.best), "model")
    per_class = Window.partitionBy("model", "actual")
    return cells.withColumn("share_of_actual", F.try_divide(
        F.col("learners").cast("double"), F.sum("learners").over(per_class)))
