"""The three class-weighted fraud classifiers.

Models are fitted with MLlib, except for tree models on large datasets, which use a NumPy
implementation of the same algorithms on binned rows.
"""

import logging
import math
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.metrics import DEFAULT_THRESHOLD
from cardlens.models.binning import bin_edges, binned_blocks
from cardlens.models.boosting import fit_boosted_trees
from cardlens.models.ensemble import Ensemble
from cardlens.models.features import FEATURES
from cardlens.models.forest import FEATURES_PER_SPLIT, grow_forest
from cardlens.models.scaling import Scaler
from cardlens.models.splitting import SEED
from cardlens.models.trees import TREE_BINS
from cardlens.models.weights import ClassCounts
from cardlens.session import pin, create_small_df
from cardlens.sources.folders import Folder

log = logging.getLogger(__name__)

COEFFICIENTS = "logistic_coefficients"
CONVERGENCE = "logistic_convergence"
IMPORTANCES = "feature_importance"

# Every partition sends its own histograms in every pass, so small ones cost more than they save.
_MIN_ROWS_PER_PARTITION = 20_000
_MAX_ROWS_PER_PARTITION = 2_000_000

# A forest stores a bootstrap count and a node id per (row, tree) pair, about 15 bytes that a task
# reads in every pass. This limit corresponds to roughly 450 MB.
_MAX_ROW_TREES_PER_PARTITION = 30_000_000

# MLlib's trees keep several objects per row and iterate over them in every pass. Above this many
# rows, that is slower than processing blocks of binned rows with NumPy.
_MAX_MLLIB_TREE_ROWS = 500_000

_MODEL_TYPES = {
    "logistic": LogisticRegressionModel,
    "forest": RandomForestClassificationModel,
    "boosted": GBTClassificationModel,
}


@dataclass(frozen=True)
class TrainingSet:
    """Weighted training rows, partitioned and sorted for iterative fitting.

    Bootstrap samples are drawn by position, and a row's position depends only on the data and the
    partition count. A model is therefore unaffected by input partitioning or executor loss, and
    is reproducible on any cluster for a given partition count.
    """

    rows: DataFrame
    sizes: ClassCounts

    @classmethod
    def of(cls, valid_df: DataFrame, partitions: int | None = None) -> Self:
        """Build a training set, by default with one partition per core, subject to size limits."""
        columns = [*FEATURES, "is_fraud"]
        class_counts = ClassCounts.of(valid_df)
        num_cores = valid_df.sparkSession.sparkContext.defaultParallelism
        partitioned_df = (
            valid_df.select(*columns)
            .repartition(
                partitions or _choose_partition_count(class_counts.total, num_cores),
                *columns,
            )
            .sortWithinPartitions(*columns)
        )
        return cls(class_counts.attach(pin(partitioned_df)), class_counts)

    def for_trees(self, trees: int) -> Self:
        """Return the training set in partitions small enough to grow ``trees`` trees at once.

        If partitions are too large, rows are redistributed round-robin over a multiple of the
        current partition count, which spreads duplicate rows evenly too.
        """
        partitions = self.rows.rdd.getNumPartitions()
        split_factor = math.ceil(
            self.sizes.total * trees / (partitions * _MAX_ROW_TREES_PER_PARTITION)
        )
        if split_factor <= 1:
            return self
        repartitioned_df = self.rows.repartition(partitions * split_factor)
        return type(self)(
            repartitioned_df.sortWithinPartitions(*FEATURES, "is_fraud"), self.sizes
        )

    def for_mllib(self, weight_col: str, scaler: Scaler | None = None) -> DataFrame:
        return self.rows.select(
            _feature_vector(scaler).alias("features"),
            F.col("is_fraud").cast("double").alias("label"),
            F.col(weight_col).alias("weight"),
        )


def _choose_partition_count(rows: int, num_cores: int) -> int:
    parallelism = min(num_cores, rows / _MIN_ROWS_PER_PARTITION)
    return math.ceil(max(1, parallelism, rows / _MAX_ROWS_PER_PARTITION))


def _feature_values(scaler: Scaler | None) -> list[Column]:
    """Return the model's input columns. Nulls become 0 only so that the model accepts the row."""
    values = (
        scaler.z_scores()
        if scaler
        else [F.col(name).cast("double") for name in FEATURES]
    )
    return [F.coalesce(value, F.lit(0.0)) for value in values]


def _feature_vector(scaler: Scaler | None) -> Column:
    return array_to_vector(F.array(*_feature_values(scaler)))


@dataclass(frozen=True)
class Classifier:
    """A fitted model and its optional feature scaler.

    ``model`` is ``None`` if the training data was missing a class; all rows are then left unscored.
    """

    name: str
    model: ProbabilisticClassificationModel | Ensemble | None
    scaler: Scaler | None = None

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``scored``, ``fraud_probability`` and ``prediction``.

        Rows with a null feature are kept but not scored, and get a null probability and prediction.
        """
        rows = features
        is_scored = F.lit(False)
        probability = F.lit(None).cast("double")
        if self.model is not None:
            rows, estimate = self._estimate(rows)
            is_scored = sum(map(F.col, FEATURES)).isNotNull()
            probability = F.when(is_scored, estimate)
        return rows.select(
            *features.columns,
            is_scored.alias("scored"),
            probability.alias("fraud_probability"),
        ).withColumn("prediction", F.col("fraud_probability") > DEFAULT_THRESHOLD)

    def _estimate(self, rows: DataFrame) -> tuple[DataFrame, Column]:
        if isinstance(self.model, Ensemble):
            values = _feature_values(self.scaler)
            return rows, self.model.fraud_probability(rows.sparkSession, values)
        rows = self.model.transform(
            rows.withColumn("features", _feature_vector(self.scaler))
        )
        return rows, vector_to_array(F.col("probability"))[1]

    def save(self, folder: Folder) -> None:
        """Save the model under its name in ``folder``."""
        (folder / self.name).make()
        if isinstance(self.model, Ensemble):
            self.model.save(folder / self.name / "ensemble")
        elif self.model is not None:
            self.model.save((folder / self.name / "model").path)
        if self.scaler is not None:
            self.scaler.save(folder / self.name)

    @classmethod
    def load(cls, folder: Folder, name: str) -> Self:
        if not (folder / name).exists():
            raise FileNotFoundError(f"{folder.path} holds no model named {name}")
        model = scaler = None
        if (folder / name / "model").exists():
            model = _MODEL_TYPES[name].load((folder / name / "model").path)
        elif (folder / name / "ensemble").exists():
            model = Ensemble.load(folder / name / "ensemble")
        if (folder / name / "scaler").exists():
            scaler = Scaler.load(folder / name)
        return cls(name, model, scaler)


def fit_logistic(training: TrainingSet, max_iterations: int = 1000) -> Classifier:
    """Fit a class-balanced logistic regression on z-scores.

    It minimises the weighted sum of log losses plus half the sum of squared coefficients. MLlib
    minimises the weighted mean instead, so ``regParam`` is the reciprocal of the total weight.
    """
    if not training.sizes.has_both:
        return Classifier("logistic", None)
    scaler = Scaler.fit(training.rows)
    model = LogisticRegression(
        weightCol="weight",
        regParam=1 / training.sizes.total,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-10,
    ).fit(training.for_mllib("balanced_weight", scaler))
    iterations = model.summary.totalIterations
    if iterations < max_iterations:
        log.info("logistic regression converged after %d iterations", iterations)
    else:
        log.warning(
            "logistic regression stopped at its limit of %d iterations", iterations
        )
    return Classifier("logistic", model, scaler)


def fit_forest(
    training: TrainingSet, trees: int = 100, max_depth: int = 12
) -> Classifier:
    """Fit a class-balanced random forest on the unscaled features.

    The depth limit bounds the model size regardless of data volume. In MLlib, node ids are cached
    between passes, which is about twice as fast as traversing every tree again.
    """
    if not training.sizes.has_both:
        return Classifier("forest", None)
    if training.sizes.total > _MAX_MLLIB_TREE_ROWS and max_depth > 0:
        weights = np.array(training.sizes.balanced_weights())
        edges = bin_edges(training.rows, weights)
        with binned_blocks(training.rows, training.sizes.total, edges) as blocks:
            fitted_trees = grow_forest(blocks, weights, trees, max_depth)
        return Classifier("forest", Ensemble(edges, fitted_trees))
    estimator = RandomForestClassifier(
        weightCol="weight",
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=TREE_BINS,
        impurity="gini",
        featureSubsetStrategy=str(FEATURES_PER_SPLIT),
        bootstrap=True,
        cacheNodeIds=True,
        seed=SEED,
    )
    return Classifier(
        "forest", estimator.fit(training.for_trees(trees).for_mllib("balanced_weight"))
    )


def fit_boosted(
    training: TrainingSet,
    trees: int = 100,
    max_depth: int = 6,
    learning_rate: float = 0.3,
) -> Classifier:
    """Fit gradient-boosted trees with log loss on the unscaled features, upweighting fraud rows."""
    if not training.sizes.has_both:
        return Classifier("boosted", None)
    if training.sizes.total > _MAX_MLLIB_TREE_ROWS and max_depth > 0:
        weights = np.array(training.sizes.boosting_weights())
        edges = bin_edges(training.rows, weights)
        learning_rates = [1.0] + [learning_rate] * (trees - 1)
        with binned_blocks(training.rows, training.sizes.total, edges) as blocks:
            fitted_trees = fit_boosted_trees(blocks, weights, learning_rates, max_depth)
        return Classifier("boosted", Ensemble(edges, fitted_trees, learning_rates))
    estimator = GBTClassifier(
        weightCol="weight",
        maxIter=trees,
        maxDepth=max_depth,
        maxBins=TREE_BINS,
        stepSize=learning_rate,
        lossType="logistic",
        seed=SEED,
    )
    return Classifier("boosted", estimator.fit(training.for_mllib("boosting_weight")))


def build_explanation_tables(
    spark: SparkSession, fitted: Classifier
) -> dict[str, DataFrame]:
    """Return the explanation tables for a newly fitted model, keyed by table name."""
    if fitted.name == "forest":
        return {IMPORTANCES: feature_importances(spark, fitted)}
    if fitted.name == "logistic":
        return {
            COEFFICIENTS: coefficients(spark, fitted),
            CONVERGENCE: convergence_report(spark, fitted),
        }
    return {}


def feature_importances(spark: SparkSession, forest: Classifier) -> DataFrame:
    """Rank features by their share of a tree model's total impurity reduction."""
    if isinstance(forest.model, Ensemble):
        importances = forest.model.importances().tolist()
    else:
        importances = (
            forest.model.featureImportances.toArray().tolist() if forest.model else []
        )
    ranked = sorted(zip(FEATURES, importances), key=lambda entry: (-entry[1], entry[0]))
    rows = [(*entry, position) for position, entry in enumerate(ranked, start=1)]
    return create_small_df(
        spark, rows, "feature string, importance double, position bigint"
    )


def coefficients(spark: SparkSession, logistic: Classifier) -> DataFrame:
    """Return the intercept and each feature's effect on fraud log odds per standard deviation."""
    rows = []
    if logistic.model:
        effects = zip(FEATURES, logistic.model.coefficients.toArray().tolist())
        rows = [("intercept", logistic.model.intercept), *effects]
    return create_small_df(spark, rows, "term string, coefficient double")


def convergence_report(spark: SparkSession, logistic: Classifier) -> DataFrame:
    """Report a new logistic fit's iteration count and whether it converged before the limit."""
    rows = []
    if logistic.model:
        iterations = logistic.model.summary.totalIterations
        rows = [(iterations, iterations < logistic.model.getMaxIter())]
    return create_small_df(spark, rows, "iterations bigint, converged boolean")
