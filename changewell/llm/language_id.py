"""Identify the languages of a document and their proportions.

A document is modelled as a mixture: each word is drawn from one language, and its likelihood under that language is
that of its byte n-grams. Expectation-maximisation estimates the proportions, and a language is selected only if it
raises the likelihood by more than a penalty. Based on Lui, Lau and Baldwin, "Automatic Detection and Language
Identification of Multilingual Documents" (2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewell.llm.arrays import (
    Words,
    to_bytes_and_offsets,
    lengths_to_offsets,
    is_run_start,
    window_hashes,
)
from changewell.llm.frames import (
    alias_passthrough_columns,
    text_or_empty,
    restore_columns_with_results,
)
from changewell.llm.mixtures import select_mixtures
from changewell.workers import prepare_workers

UNDETERMINED = "und"

_NGRAM_SIZES = (1, 2, 3, 4, 5)

# Interpolation weight of the all-language background distribution, so unseen n-grams never have zero probability.
_SMOOTHING = 0.01

# Cap on the log-likelihood penalty that a single word, such as a name or loanword, can apply to a language.
_MAX_EVIDENCE = 10.0

# Texts are scored in chunks, sized so that their byte count times the number of languages is about this value.
_MAX_CELLS_PER_CHUNK = 2**23

_LANGUAGE_SHARE_TYPE = pa.struct([("lang", pa.string()), ("share", pa.float64())])
_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """A hashed n-gram model with one row of ``log_probabilities`` per language. ``languages`` is sorted by name."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray = field(repr=False)

    @classmethod
    def fit(
        cls, labelled_docs: DataFrame, features: int = 2**17, max_languages: int = 256
    ) -> "LanguageModel":
        """Fit on the n-grams of every ``text`` with a non-null ``lang``, skipping labels whose texts have no letters.

        The model uses four bytes per feature per language. More than ``max_languages`` labels raise an error, which
        bounds the amount of data collected and broadcast.
        """
        prepare_workers(labelled_docs.sparkSession)
        training_df = labelled_docs.select(
            F.col("lang").cast("string"), text_or_empty().alias("text")
        ).dropna(subset="lang")
        if training_df.select("lang").distinct().count() > max_languages:
            raise ValueError(
                f"There are more than {max_languages} language labels; raise max_languages if intended"
            )
        totals = (
            training_df.mapInArrow(
                partial(_count_ngrams, features),
                "lang string, feature bigint, n bigint",
            )
            .groupBy("lang", "feature")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        languages = sorted(pc.unique(totals["lang"]).to_pylist())
        counts = np.zeros((len(languages), features))
        lang_idx = pc.index_in(totals["lang"], pa.array(languages, pa.string()))
        counts[lang_idx.to_numpy(), totals["feature"].to_numpy()] = totals[
            "n"
        ].to_numpy()
        probs = counts / counts.sum(axis=1, keepdims=True)
        background = (probs.sum(axis=0) + 1 / features) / (len(languages) + 1)
        return cls(
            tuple(languages),
            np.log((1 - _SMOOTHING) * probs + _SMOOTHING * background).astype(
                np.float32
            ),
        )

    def predict(self, texts: pa.Array, min_gain_per_word: float) -> pa.StructArray:
        log_likelihoods, counts = self._word_evidence(Words.of(texts))
        shares = np.zeros((len(texts), len(self.languages)))
        confidence = np.zeros(len(texts))
        if counts.any():
            has_words = counts > 0
            penalties = (
                np.log1p(counts[has_words]) + min_gain_per_word * counts[has_words]
            )
            shares[has_words], confidence[has_words] = select_mixtures(
                log_likelihoods, counts[has_words], penalties
            )

        text_idx, lang_idx = np.nonzero(shares)
        order = np.lexsort((-shares[text_idx, lang_idx], text_idx))
        text_idx = text_idx[order]
        lang_idx = lang_idx[order]
        top_lang = np.full(len(texts), len(self.languages))
        top_lang[text_idx[is_run_start(text_idx)]] = lang_idx[is_run_start(text_idx)]
        names = pa.array([*self.languages, UNDETERMINED])
        detected = pa.StructArray.from_arrays(
            [names.take(lang_idx), shares[text_idx, lang_idx]],
            type=_LANGUAGE_SHARE_TYPE,
        )
        offsets = pa.array(
            lengths_to_offsets(np.count_nonzero(shares, axis=1)), pa.int32()
        )
        columns = [
            names.take(top_lang),
            shares.max(1, initial=0) * confidence,
            pa.ListArray.from_arrays(offsets, detected),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "languages"])

    def _word_evidence(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's log-likelihood per language, relative to its best language, and the word count per text.

        Words without letters are excluded.
        """
        vocab_size = len(words.vocabulary)
        log_likelihoods = np.zeros((len(self.languages), vocab_size), np.float32)
        has_letters = np.zeros(vocab_size, bool)
        for word_idx, feature_idx in _extract_ngrams(
            words.vocabulary, self.log_probabilities.shape[1]
        ):
            for total, log_probabilities in zip(
                log_likelihoods, self.log_probabilities
            ):
                total += np.bincount(
                    word_idx, log_probabilities[feature_idx], vocab_size
                )
            has_letters[word_idx] = bool(self.languages)
        # Every n-gram size covers the same letters, so average over the sizes to count them only once.
        log_ratios = (
            log_likelihoods - log_likelihoods.max(axis=0, initial=-np.inf)
        ) / len(_NGRAM_SIZES)
        is_scored = has_letters[words.codes]
        counts = np.diff(
            lengths_to_offsets(is_scored)[lengths_to_offsets(words.counts)]
        )
        return (
            np.maximum(log_ratios, -_MAX_EVIDENCE).take(words.codes[is_scored], axis=1),
            counts,
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_gain_per_word: float = 0.05
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages``, predicted from the full text alone, without a shuffle.

    ``languages`` lists each detected ``lang`` with its ``share`` of the words, sorted by descending share and then
    by name. ``lang_pred`` is the first entry. ``score`` is its share times its probability relative to the languages
    that were not selected, so it is low for texts that are multilingual or too short to classify.

    Null texts and texts without letters get ``und``, 0 and an empty list, as does every text if the model has no
    languages. Rows are processed independently, so null ids, duplicate rows and empty DataFrames pass through.

    Args:
        min_gain_per_word: Each additional language must raise the log-likelihood by this much per word, on top of
            the logarithm of the word count.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    chunk_bytes = _MAX_CELLS_PER_CHUNK // max(len(model.languages), 1)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        bounds = [
            0,
            *np.flatnonzero(
                is_run_start(to_bytes_and_offsets(texts)[1][:-1] // chunk_bytes)
            )[1:],
            len(texts),
        ]
        chunks = (texts[start:end] for start, end in zip(bounds, bounds[1:]))
        return pa.concat_arrays(
            [
                broadcast_model.value.predict(chunk, min_gain_per_word)
                for chunk in chunks
            ]
        )

    predictions = alias_passthrough_columns(docs).withColumn(
        "prediction", predict(text_or_empty())
    )
    results = {
        name: F.col("prediction")[name] for name in ("lang_pred", "score", "languages")
    }
    return restore_columns_with_results(predictions, docs, **results)


def _extract_ngrams(
    vocabulary: pa.Array, features: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the word and feature indices of every n-gram in the words' space-padded letters."""
    letters = pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM]+", " ")
    padded = pc.binary_join_element_wise("", pc.ascii_trim_whitespace(letters), "", " ")
    data, offsets = to_bytes_and_offsets(
        pc.if_else(pc.match_substring_regex(vocabulary, r"\pL"), padded, "")
    )
    for ngram_size in _NGRAM_SIZES:
        hashes, counts = window_hashes(data, np.diff(offsets), ngram_size)
        yield np.repeat(np.arange(len(counts)), counts), (
            ((hashes >> 32) * features) >> 32
        ).view(np.int64)


def _count_ngrams(
    features: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            words = Words.of(batch["text"].filter(pc.equal(batch["lang"], language)))
            word_freqs = np.bincount(words.codes)
            total = totals.setdefault(language, np.zeros(features))
            for word_idx, feature_idx in _extract_ngrams(words.vocabulary, features):
                total += np.bincount(feature_idx, word_freqs[word_idx], features)
    for language, total in totals.items():
        seen = np.flatnonzero(total)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(seen)),
                "feature": seen,
                "n": total[seen].astype(int),
            }
        )
