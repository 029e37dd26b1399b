"""Logistic regression on categorical features, shared by the classifiers."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewell.scratch import checkpointed

log = logging.getLogger(__name__)

_HASHED_FEATURES = 2**12
_REGULARISATION = 0.01

# Training runs until convergence. A warning is logged if it reaches this limit first.
_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class EvaluationMetrics:
    """Class counts and ROC AUC on held-out examples.

    ``auc`` is the probability that a positive outscores a negative (ties count half), or None if a class is missing.
    """

    positives: int
    negatives: int
    auc: float | None


@dataclass(frozen=True)
class ScoringResult:
    """Scored rows and their evaluation metrics against the held-out labels."""

    rows: DataFrame
    quality: EvaluationMetrics


@dataclass(frozen=True)
class Scorer:
    """A fitted classifier. If the training data lacks a class, ``model`` is None and all rows get the base rate."""

    model: PipelineModel | None
    base_rate: float

    @classmethod
    def fit(cls, examples: DataFrame, feature_cols: Sequence[str]) -> "Scorer":
        """Train a model to predict the boolean ``label`` from string feature columns.

        Identical examples are aggregated into one weighted row. This gives the same model as training on every
        row, but the cost of an iteration no longer grows with the input size.
        """
        weighted, positives, negatives = _count_by_label(examples, feature_cols)
        base_rate = (positives + 1) / (positives + negatives + 2)
        if not positives or not negatives:
            return cls(None, base_rate)
        hasher = FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=_HASHED_FEATURES,
        )
        regression = LogisticRegression(
            weightCol="weight",
            regParam=_REGULARISATION,
            maxIter=_MAX_ITERATIONS,
            tol=1e-4,
        )
        model = Pipeline(stages=[hasher, regression]).fit(weighted)
        if model.stages[-1].summary.totalIterations >= _MAX_ITERATIONS:
            log.warning(
                "The regression has not converged after %d steps", _MAX_ITERATIONS
            )
        return cls(model, base_rate)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the estimated probability that the label is true."""
        if self.model is None:
            return df.withColumn("score", F.lit(self.base_rate))
        return self.model.transform(df).select(
            *df.columns, vector_to_array("probability")[1].alias("score")
        )


def evaluate_scores(scored: DataFrame) -> EvaluationMetrics:
    """Compute exact metrics for ``score`` against the boolean ``label``, ignoring unlabelled rows."""
    weighted, positives, negatives = _count_by_label(scored, ["score"])
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="weight", numBins=0
    )
    return EvaluationMetrics(
        positives,
        negatives,
        evaluator.evaluate(weighted) if positives and negatives else None,
    )


def to_category(value: Column) -> Column:
    """Cast a value to a string category, mapping null to ``"missing"``."""
    return F.coalesce(value.cast("string"), F.lit("missing"))


def signed_log2_bucket(number: Column) -> Column:
    """Bucket a number on a log2 scale, preserving its sign."""
    return (F.signum(number) * F.ceil(F.log2(F.abs(number) + 1))).cast("int")


def _count_by_label(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, int, int]:
    """Return counts of labelled rows grouped by ``columns`` and label, plus the positive and negative totals."""
    label = F.col("label").cast("double").alias("label")
    counts = (
        df.filter(label.isNotNull())
        .groupBy(*columns, label)
        .agg(F.count("*").alias("weight"))
    )
    # Sort so that the floating-point sums, and therefore the model, are deterministic.
    weighted = checkpointed(counts.sortWithinPartitions(*columns, "label"))
    totals = dict(weighted.groupBy("label").sum("weight").collect())
    return weighted, totals.get(1.0, 0), totals.get(0.0, 0)
