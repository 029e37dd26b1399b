"""Tests that LDA training matches Spark ML and never recomputes an epoch."""

import logging
import random
from itertools import islice

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from changewell.models import lda
from changewell.models.topics import learn_topics
from changewell.scratch import checkpointed
from tests.builders import make_change, changes


@pytest.mark.parametrize(("count", "seed"), [(1, 1), (200, -7)])
def test_model_and_topic_distributions_match_spark_ml_for_same_seed(spark, count, seed):
    rng = random.Random(4)
    num_topics = 3
    num_features = 40
    num_epochs = 6
    feature_indices = [
        sorted(rng.sample(range(num_features), rng.randint(1, 9))) for _ in range(count)
    ]
    rows = [
        (indices, Vectors.sparse(num_features, dict.fromkeys(indices, 1.0)))
        for indices in feature_indices
    ]
    documents = checkpointed(
        spark.createDataFrame(rows, ["features", "vector"]).repartition(3)
    )
    optimizer_params = {
        "subsamplingRate": 1.0,
        "learningOffset": lda.LEARNING_OFFSET,
        "learningDecay": lda.LEARNING_DECAY,
    }
    expected = LDA(
        featuresCol="vector",
        k=num_topics,
        maxIter=num_epochs,
        seed=seed,
        **optimizer_params,
    ).fit(documents)

    *_, model = islice(
        lda.fit_epochs(documents, num_topics, num_features, seed), num_epochs
    )
    # Spark ML's digamma has a 2e-10 discontinuity at integers, so rounding alone can shift a fit by that much.
    assert model.weights == pytest.approx(expected.topicsMatrix().toArray().T, rel=1e-9)
    assert model.prior == pytest.approx(
        expected.estimatedDocConcentration().toArray(), rel=1e-9
    )
    transformed_rows = expected.transform(
        lda.with_topic_distribution(documents, model)
    ).collect()
    expected_distributions = np.array(
        [row.topicDistribution.toArray() for row in transformed_rows]
    )
    assert np.array([row.parts for row in transformed_rows]) == pytest.approx(
        expected_distributions, rel=1e-9
    )


def test_training_converges_without_recomputing_epochs(spark, monkeypatch, caplog):
    epoch_counts = []
    original_fit = LDA.fit
    original_expected_counts = lda._expected_counts
    monkeypatch.setattr(
        LDA,
        "fit",
        lambda self, df: epoch_counts.append(self.getMaxIter())
        or original_fit(self, df),
    )
    monkeypatch.setattr(
        lda,
        "_expected_counts",
        lambda *args: epoch_counts.append(1) or original_expected_counts(*args),
    )
    # The edit comments are synthetic.
    rows = [
        make_change(
            str(n), user_name=f"user{n}", comment=["heron finch", "adze lathe"][n % 2]
        )
        for n in range(60)
    ]
    with caplog.at_level(logging.INFO, "changewell.models.topics"):
        learn_topics(changes(spark, *rows), topics=2, features=64)
    assert f"settled after {sum(epoch_counts)} passes" in caplog.text
