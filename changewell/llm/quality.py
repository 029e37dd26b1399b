"""Document quality scoring based on heuristic rules and similarity to trusted text.

The model follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023): unigrams and
bigrams are hashed into a fixed number of features, and separate multinomials are fitted to the trusted text and the
raw corpus. Everything here runs as built-in Spark expressions.
"""

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewell.llm.frames import (
    bind_once,
    alias_passthrough_columns,
    text_or_empty,
    restore_columns_with_results,
    split_words,
)

# Matches alphanumeric runs and runs of punctuation or symbols. Symbols attached to words suggest low-quality text.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"

_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class LikenessModel:
    """The log probability ratio of each hashed feature in trusted text versus the raw corpus."""

    log_ratios: tuple[float, ...] = field(repr=False)

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        raw: DataFrame,
        features: int = 2**15,
        prior: float = 2.0,
    ) -> "LikenessModel":
        """Fit the model on the ``text`` column of both DataFrames, collecting only ``features`` counts from each.

        Each feature's trusted count is divided by its expected count under the raw distribution, with ``prior``
        added to both. This smoothing avoids penalising features that are missing only because the trusted set is
        small. An empty trusted set makes every log ratio 0.
        """
        trusted_counts = _count_features(trusted, features)
        raw_counts = _count_features(raw, features)
        trusted_total = sum(trusted_counts)
        raw_total = sum(raw_counts)
        raw_probs = [(count + 1) / (raw_total + features) for count in raw_counts]
        ratios = [
            (count + prior) / (trusted_total * prob + prior)
            for count, prob in zip(trusted_counts, raw_probs)
        ]
        scale = sum(ratio * prob for ratio, prob in zip(ratios, raw_probs))
        return cls(tuple(round(math.log(ratio / scale), 4) for ratio in ratios))

    def score(self, text: Column) -> Column:
        """Return the mean log ratio of the text's features, or 0 if it has none."""
        # Spark constant-folds this into one literal. A list would be sent as one expression per element.
        ratios = F.split(F.lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )

        def mean_log_ratio(tokens: Column) -> Column:
            def score_token(token: Column, position: Column) -> Column:
                unigram, bigram = _hash_features(
                    token, F.get(tokens, position + 1), len(self.log_ratios)
                )
                return ratios[unigram] + ratios[bigram]

            total = F.aggregate(
                F.transform(tokens, score_token),
                F.lit(0.0),
                lambda acc, ratio: acc + ratio,
            )
            return total / F.greatest(2.0 * F.size(tokens), F.lit(1.0))

        return bind_once(_tokenize(text), mean_log_ratio)


def score_quality(
    docs: DataFrame,
    model: LikenessModel,
    min_log_ratio: float = -0.25,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add text statistics, the model score and quality filter flags to each document, without a shuffle.

    The added columns are:

    - ``n_words`` and ``word_chars``: the number of words and their total length in characters;
    - ``n_symbols``: the number of characters from ``#*$%&|<>``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by a trigram that occurs more than once in the text;
    - ``base_failed``: true if there are fewer than ``min_words`` words, or over ``max_repeat_percent`` of them repeat;
    - ``kept``: true if the rules pass and the model score, ``log_ratio``, is at least ``min_log_ratio``.

    Null or empty text has zero counts and fails. Long texts are not truncated. Rows are scored independently, so
    identical texts get identical results regardless of id. Empty input gives empty output.
    """
    words, n_words = F.col("words"), F.col("n_words")
    lines = F.filter(F.split(text_or_empty(), "\n"), lambda line: line.rlike(r"\S"))
    # Separate projections keep the split and sort in codegen, which higher-order functions do not support.
    with_metrics = (
        alias_passthrough_columns(docs)
        .withColumn("words", split_words(text_or_empty()))
        .withColumn("n_words", F.size(words).cast("bigint"))
        .withColumn("word_chars", F.length(F.concat_ws("", words)).cast("bigint"))
        .withColumn("triples", _sorted_trigrams(words))
        .withColumn(
            "n_repeat_words", _count_words_in_repeats(F.col("triples")).cast("bigint")
        )
        .withColumn("log_ratio", model.score(text_or_empty()))
    )
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return restore_columns_with_results(
        with_metrics,
        docs,
        n_words=n_words,
        word_chars=F.col("word_chars"),
        n_symbols=F.regexp_count(text_or_empty(), F.lit(_SYMBOL_PATTERN)).cast(
            "bigint"
        ),
        n_dup_lines=bind_once(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ).cast("bigint"),
        n_repeat_words=F.col("n_repeat_words"),
        base_failed=base_failed,
        kept=~base_failed & (F.col("log_ratio") >= min_log_ratio),
        log_ratio=F.col("log_ratio"),
    )


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_ids: int = 100_000
) -> DataFrame:
    """Return documents that are labelled good (``quality`` 1) and never labelled bad or ``toxic``.

    Args:
        max_ids: Maximum number of trusted ids, sampled by hash. The default is ample for a multinomial over hashed
            features, and small enough to broadcast the ids and avoid shuffling the corpus.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    trusted_ids = doc_labels.filter(
        (F.col("quality") == 1) & (F.zeroifnull("toxic") == 0)
    ).select("doc_id")
    return docs.join(
        F.broadcast(trusted_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_ids)),
        "doc_id",
        "left_semi",
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def _hash_features(
    token: Column, next_token: Column, features: int
) -> tuple[Column, Column]:
    """Return a token's unigram and bigram feature indices. The last token is paired with an end-of-text marker."""
    bigram_hash = F.hash(token, F.coalesce(next_token, F.lit(" ")))
    return F.pmod(F.hash(token), F.lit(features)), F.pmod(bigram_hash, F.lit(features))


def _count_features(docs: DataFrame, features: int) -> list[int]:
    next_token = F.get("tokens", F.col("position") + 1)
    counts = dict(
        docs.select(_tokenize(text_or_empty()).alias("tokens"))
        # posexplode_outer stops Spark from inferring a non-empty filter, which would tokenize each text twice.
        .select("tokens", F.posexplode_outer("tokens").alias("position", "token"))
        .filter(F.col("token").isNotNull())
        .select(
            F.explode(
                F.array(*_hash_features(F.col("token"), next_token, features))
            ).alias("feature")
        )
        .groupBy("feature")
        .count()
        .collect()
    )
    return [counts.get(feature, 0) for feature in range(features)]


def _sorted_trigrams(words: Column) -> Column:
    """Return the word trigrams with their positions, sorted so that duplicates are adjacent."""
    count = F.greatest(F.size(words) - 2, F.lit(0))
    shifted = [
        F.slice(words, start, count).alias(name)
        for start, name in enumerate(("one", "two", "three"), 1)
    ]
    positions = F.slice(F.sequence(F.lit(0), count), 1, count).alias("position")
    trigrams = F.sort_array(F.arrays_zip(*shifted, positions))
    return trigrams.cast(
        "array<struct<one: string, two: string, three: string, position: int>>"
    )


def _count_words_in_repeats(trigrams: Column) -> Column:
    def find_repeated_positions(bound_trigrams: Column) -> Column:
        def matches(trigram: Column, idx: Column) -> Column:
            other = F.get(bound_trigrams, idx)
            return (
                (trigram.three == other.three)
                & (trigram.two == other.two)
                & (trigram.one == other.one)
            )

        repeats = F.filter(
            bound_trigrams,
            lambda trigram, idx: matches(trigram, idx - 1) | matches(trigram, idx + 1),
        )
        return F.flatten(
            F.transform(
                repeats,
                lambda trigram: F.array(*(trigram.position + n for n in range(3))),
            )
        )

    return F.size(F.array_distinct(bind_once(trigrams, find_repeated_positions)))
