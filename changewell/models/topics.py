"""Topic modelling of human edit comments with latent Dirichlet allocation."""

import logging
from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewell.functions.aggregates import share_of_group_total, sum_columns
from changewell.functions.changes import event_date, is_human
from changewell.functions.text import prose, terms
from changewell.functions.vectors import vector_sum
from changewell.layouts import TableLayout
from changewell.models.lda import TopicModel, fit_epochs, with_topic_distribution
from changewell.operators.ranking import top_per_group
from changewell.operators.skew import salted_join
from changewell.scratch import checkpointed
from changewell.sources.store import empty_df

log = logging.getLogger(__name__)

WIKI_TOPICS = TableLayout(
    "wiki_topics",
    {
        "wiki": "string",
        "topic_no": "int",
        "top_terms": "string",
        "term_uses": "double",
        "share": "double",
    },
    key=("wiki", "topic_no"),
)

_DOCUMENTS_PER_PARTITION = 100_000
_MIN_PARTITIONS = 4

# Initial and maximum epoch counts. The count doubles until convergence; hitting the maximum first logs a warning.
_FIRST_PASSES, _MOST_PASSES = 4, 256


def learn_topics(
    changes: DataFrame,
    topics: int = 10,
    leading_terms: int = 10,
    features: int = 2**16,
    tolerance: float = 0.02,
    seed: int = 1,
) -> DataFrame:
    """Return one row per wiki and topic, with the topic's top terms and its share of the wiki's term occurrences.

    A single comment is too short to capture term co-occurrence, so comments are grouped into one document per
    editor, wiki and day. Links and addresses are excluded because they identify pages and people. Feature hashing
    covers the full vocabulary, and each epoch samples from all documents. A topic's top terms are those with the
    highest topic-weighted document frequency.

    Args:
        features: Number of hash buckets for terms. Bounds the size of the model and of each document.
        tolerance: Training stops when the fraction of term weight reassigned between topics per epoch is below this.
    """
    document_key = F.struct("wiki", "user_name", event_date()).alias("document")
    term_counts = checkpointed(
        changes.filter(is_human())
        .select(document_key, F.explode(terms(prose(F.col("comment")))).alias("term"))
        .groupBy("document", "term")
        .agg(F.count("*").alias("term_uses"))
    )
    if term_counts.isEmpty():
        return empty_df(changes.sparkSession, WIKI_TOPICS)

    documents = _hashed_documents(term_counts, features)
    model = _fit_until_converged(
        fit_epochs(documents, topics, features, seed), tolerance
    )
    doc_topics = checkpointed(
        with_topic_distribution(documents, model).select(
            "document", "term_uses", "parts"
        )
    )
    return (
        doc_topics.select(
            "document.wiki",
            "term_uses",
            F.posexplode("parts").alias("topic_no", "part"),
        )
        .groupBy("wiki", "topic_no")
        .agg(F.sum(F.col("term_uses") * F.col("part")).alias("term_uses"))
        .withColumn("share", share_of_group_total("term_uses", "wiki"))
        # Small enough to broadcast: one row per topic.
        .join(
            F.broadcast(
                checkpointed(
                    _get_top_terms(term_counts, doc_topics, topics, leading_terms)
                )
            ),
            "topic_no",
        )
        .select(*WIKI_TOPICS.columns)
    )


def _hashed_documents(term_counts: DataFrame, features: int) -> DataFrame:
    """Hash each document's terms into ``features``. Partitioning and order are deterministic for reproducibility."""
    feature_index = F.pmod(F.hash(F.xxhash64("term")), F.lit(features))
    documents = checkpointed(
        term_counts.groupBy("document").agg(
            F.sort_array(F.collect_set(feature_index)).alias("features"),
            *sum_columns("term_uses"),
        )
    )
    num_partitions = _MIN_PARTITIONS + documents.count() // _DOCUMENTS_PER_PARTITION
    return checkpointed(
        documents.repartition(num_partitions, "document").sortWithinPartitions(
            "document"
        )
    )


def _fit_until_converged(models: Iterator[TopicModel], tolerance: float) -> TopicModel:
    """Train until convergence or the epoch limit, comparing topic weights each time the epoch count doubles."""
    epochs = _FIRST_PASSES
    prev_weights = next(islice(models, epochs - 1, None)).weights
    while True:
        model = next(islice(models, epochs - 1, None))
        weights = model.weights
        change_per_epoch = (
            np.abs(weights - prev_weights).sum() / (2 * weights.sum()) / epochs
        )
        epochs, prev_weights = 2 * epochs, weights
        if change_per_epoch < tolerance:
            log.info("The topics have settled after %d passes", epochs)
            return model
        if epochs >= _MOST_PASSES:
            log.warning("The topics have not settled after %d passes", epochs)
            return model


def _get_top_terms(
    term_counts: DataFrame, doc_topics: DataFrame, topics: int, leading_terms: int
) -> DataFrame:
    """Return each topic's ``top_terms``, weighting each document by its proportion of that topic."""
    weights = (
        salted_join(term_counts, doc_topics.select("document", "parts"), ["document"])
        .groupBy("term")
        .agg(vector_sum(F.col("parts"), topics).alias("weights"))
        .select("term", F.posexplode("weights").alias("topic_no", "weight"))
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    top_terms = top_per_group(
        weights,
        ["topic_no"],
        [F.round("weight", 6).desc(), "term"],
        leading_terms,
        "rank",
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
    return top_terms.groupBy("topic_no").agg(
        F.array_join(sorted_terms, ", ").alias("top_terms")
    )
