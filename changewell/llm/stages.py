"""Pipeline stages: functions of (spark, docs, data_dir) that apply an operator to filter or rewrite documents.

Every stage except packing preserves the input columns and keeps ``n_chars`` in sync with the text.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewell.llm.frames import (
    alias_passthrough_columns,
    materialise,
    restore_columns_with_results,
)
from changewell.llm.language_id import UNDETERMINED, LanguageModel, identify_languages
from changewell.llm.line_dedup import drop_common_lines
from changewell.llm.near_dedup import drop_near_duplicates
from changewell.llm.queries import training_pieces
from changewell.llm.substring_dedup import remove_repeated_spans

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Minimum score to keep a document: its dominant language's share times the confidence in that language.
MIN_LANGUAGE_SCORE = 0.5


def run_stages(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    stages: Iterable[tuple[str, Stage]],
) -> DataFrame:
    """Run the stages in order, materialising each result as Parquet in the shared directory for the next to read."""
    for _, stage in stages:
        docs = materialise(stage(spark, docs, data_dir))
    return docs


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter to documents written mainly in one of the languages learned from the labelled documents.

    Texts that are null, contain no letters, or are too mixed or short to classify are dropped. A null ``lang`` only
    excludes a document from training, but if no document is labelled, all are dropped. Duplicate rows are kept or
    dropped together.
    """
    predictions = identify_languages(
        alias_passthrough_columns(docs), LanguageModel.fit(docs)
    )
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return restore_columns_with_results(predictions.filter(is_identified), docs)


def strip_common_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents, then drop any document with no words.

    Duplicate rows count as one document and are not deduplicated.
    """
    return _apply_cleaned_text(drop_common_lines(alias_passthrough_columns(docs)), docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep a single row, the one with the smallest id, from each cluster of exact and near duplicates.

    Null and empty texts are duplicates of each other. A null id is kept only if its cluster has no non-null id.
    """
    return drop_near_duplicates(docs)


def strip_repeated_spans(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove spans of twenty or more words that occurred earlier, then drop any document with no words.

    Null ids sort last, and only one of a set of duplicate rows counts as the first occurrence.
    """
    return _apply_cleaned_text(
        remove_repeated_spans(alias_passthrough_columns(docs)), docs
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack every row into 1024-token sequences and return the segments with their ids.

    A null text is encoded as just the end-of-document token.
    """
    return training_pieces(docs)


def _apply_cleaned_text(cleaned_df: DataFrame, docs: DataFrame) -> DataFrame:
    updated_df = restore_columns_with_results(
        cleaned_df.withColumn("text", F.col("kept_text")).filter(
            F.col("text").rlike(r"\S")
        ),
        docs,
    )
    if "n_chars" not in docs.columns:
        return updated_df
    return updated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
