"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010), one Spark job per epoch.

Spark ML's ``LDA`` supports neither early stopping nor resuming, and runs inference one short document at a time. This
version trains incrementally and vectorizes inference over each Arrow batch. The same seed gives the same model in both.

A document's ``features`` must be a non-empty array of distinct feature indices.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewell.functions.vectors import vector_sum
from changewell.models.dirichlet import expected_log, newton_step
from changewell.workers import prepare_workers

# The learning rate for update n is (LEARNING_OFFSET + n) ** -LEARNING_DECAY.
LEARNING_OFFSET, LEARNING_DECAY = 0.1, 0.51

# A document's weights have converged when their mean absolute change in one iteration is at most this value.
_CONVERGENCE_TOLERANCE = 1e-3

# Spark ML uses this seed for inference, regardless of the training seed.
_INFERENCE_SEED = 1_421_925_485


@dataclass(frozen=True)
class TopicModel:
    """Dirichlet parameters: the topic-by-feature ``weights`` matrix and the document-topic ``prior``."""

    weights: np.ndarray
    prior: np.ndarray

    def likelihoods(self) -> np.ndarray:
        return np.exp(expected_log(self.weights.T)).T


def fit_epochs(
    documents: DataFrame, topics: int, features: int, seed: int
) -> Iterator[TopicModel]:
    """Yield the model after each epoch, indefinitely. Each epoch trains on a full-size sample with replacement."""
    spark = documents.sparkSession
    prepare_workers(spark)
    num_partitions = documents.rdd.getNumPartitions()
    model = _init_random_model(spark, topics, features, seed)
    num_updates = 0
    seed_rng = spark._jvm.java.util.Random(seed)
    # Skip the first value, which was used to initialize the model.
    seed_rng.nextLong()
    while True:
        sampled = documents.select("features").sample(True, 1.0, seed_rng.nextLong())
        if not sampled.isEmpty():
            initial_weights = _random_initial_weights(
                spark, seed_rng.nextLong(), num_partitions, topics
            )
            feature_counts, log_proportion_sums, num_documents = _expected_counts(
                sampled, model, initial_weights
            )
            num_updates += 1
            learning_rate = (LEARNING_OFFSET + num_updates) ** -LEARNING_DECAY
            weights = (1 - learning_rate) * model.weights + learning_rate * (
                feature_counts + 1 / topics
            )
            prior = model.prior + learning_rate * newton_step(
                model.prior, log_proportion_sums / num_documents
            )
            model = TopicModel(weights, prior if (prior > 0).all() else model.prior)
        yield model


def with_topic_distribution(documents: DataFrame, model: TopicModel) -> DataFrame:
    """Add a ``parts`` column with each document's topic distribution."""
    spark = documents.sparkSession
    prepare_workers(spark)
    prior = model.prior
    likelihoods = spark.sparkContext.broadcast(model.likelihoods())
    [initial_weights] = _random_initial_weights(spark, _INFERENCE_SEED, 1, len(prior))

    @F.arrow_udf("array<double>")
    def infer_topic_distribution(features: pa.Array) -> pa.Array:
        indices, lengths = _flatten_list_array(features)
        weights = _infer_document_weights(
            likelihoods.value.take(indices, axis=1), lengths, prior, initial_weights
        )
        return _to_list_array(weights / weights.sum(axis=0))

    return documents.withColumn("parts", infer_topic_distribution("features"))


def _expected_counts(
    documents: DataFrame, model: TopicModel, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return per-topic sufficient statistics: expected feature counts, summed log proportions and document count."""
    prior, (num_topics, num_features) = model.prior, model.weights.shape
    broadcast_params = documents.sparkSession.sparkContext.broadcast(
        (model.likelihoods(), starts)
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        likelihoods, initial_weights = broadcast_params.value
        # The last two columns hold the document-level statistics: summed log proportions and document count.
        sums = np.zeros((num_topics, num_features + 2))
        for batch in batches:
            indices, lengths = _flatten_list_array(batch["features"])
            term_likelihoods = likelihoods.take(indices, axis=1)
            weights = _infer_document_weights(
                term_likelihoods,
                lengths,
                prior,
                initial_weights[TaskContext.get().partitionId()],
            )
            for topic, responsibilities in enumerate(
                _term_responsibilities(term_likelihoods, lengths, weights)
            ):
                sums[topic, :-2] += np.bincount(indices, responsibilities, num_features)
            sums[:, -2] += expected_log(weights).sum(axis=1)
            sums[:, -1] += len(lengths)
        nonzero_indices = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            {"place": nonzero_indices, "sums": _to_list_array(sums[:, nonzero_indices])}
        )

    by_index = documents.mapInArrow(
        aggregate_partition, "place bigint, sums array<double>"
    ).groupBy("place")
    # Safe to collect: at most one row per feature.
    stats = by_index.agg(vector_sum(F.col("sums"), num_topics).alias("sums")).toArrow()
    broadcast_params.destroy()
    totals = np.zeros((num_topics, num_features + 2))
    totals[:, stats["place"].to_numpy()] = (
        _flatten_list_array(stats["sums"].combine_chunks())[0].reshape(-1, num_topics).T
    )
    return totals[:, :-2], totals[:, -2], totals[:, -1]


def _infer_document_weights(
    term_likelihoods: np.ndarray,
    lengths: np.ndarray,
    prior: np.ndarray,
    start: np.ndarray,
) -> np.ndarray:
    """Infer topic-by-document weights from the term likelihoods, iterating until each document converges."""
    weights = np.repeat(start[:, None], len(lengths), axis=1)
    converged_weights = np.empty_like(weights)
    pending = np.arange(len(lengths))
    while len(pending):
        responsibilities = _term_responsibilities(term_likelihoods, lengths, weights)
        prev_weights = weights
        weights = prior[:, None] + np.add.reduceat(
            responsibilities, np.cumsum(lengths) - lengths, axis=1
        )
        is_active = np.abs(weights - prev_weights).mean(axis=0) > _CONVERGENCE_TOLERANCE
        if not is_active.all():
            converged_weights[:, pending[~is_active]] = weights[:, ~is_active]
            term_likelihoods = term_likelihoods.compress(
                np.repeat(is_active, lengths), axis=1
            )
            weights = weights.compress(is_active, axis=1)
            lengths = lengths[is_active]
            pending = pending[is_active]
    return converged_weights


def _term_responsibilities(
    term_likelihoods: np.ndarray, lengths: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the topic assignment probabilities for each term in each document."""
    responsibilities = np.repeat(np.exp(expected_log(weights)), lengths, axis=1)
    responsibilities *= term_likelihoods
    responsibilities *= 1 / (responsibilities.sum(axis=0) + 1e-100)
    return responsibilities


def _init_random_model(
    spark: SparkSession, topics: int, features: int, seed: int
) -> TopicModel:
    """Return Spark ML's randomly initialized model, which needs only the feature count from the input data."""
    empty_document = spark.range(1, numPartitions=1).select(F.array().alias("terms"))
    vectorized = HashingTF(
        numFeatures=features, inputCol="terms", outputCol="features"
    ).transform(empty_document)
    weights = (
        LDA(k=topics, maxIter=0, seed=seed).fit(vectorized).topicsMatrix().toArray().T
    )
    return TopicModel(weights, np.full(topics, 1 / topics))


def _random_initial_weights(
    spark: SparkSession, seed: int, count: int, topics: int
) -> np.ndarray:
    """Draw ``count`` rows of initial weights near 1 with Spark ML's RNG, using consecutive seeds from ``seed``."""
    distributions = spark._jvm.breeze.stats.distributions
    generator = spark._jvm.org.apache.commons.math3.random.MersenneTwister()
    gamma = distributions.Gamma(100.0, 0.01, distributions.RandBasis(generator))
    # Pass the seed as two ints. Py4J would send a small Python int as a 32-bit seed, giving a different sequence.
    seed_halves = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    initial_weights = []
    for row in range(count):
        seed_halves[0], seed_halves[1] = np.frombuffer(
            ((seed + row) % 2**64).to_bytes(8), ">i4"
        ).tolist()
        generator.setSeed(seed_halves)
        initial_weights.append([gamma.draw() for _ in range(topics)])
    return np.array(initial_weights)


def _flatten_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()


def _to_list_array(columns: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, columns.size + 1, len(columns), dtype=np.int32), columns.T.ravel()
    )
