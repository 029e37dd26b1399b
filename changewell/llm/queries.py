"""Queries that run each operator on a full table in a data directory, using production settings.

Large outputs, such as text and token ids, are reported as checksums so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewell.llm import tables
from changewell.llm.byte_bpe import ByteBpe, decode_ids, encode_texts
from changewell.llm.frames import split_words
from changewell.llm.language_id import LanguageModel, identify_languages
from changewell.llm.licenses import scan_licenses
from changewell.llm.line_dedup import drop_common_lines
from changewell.llm.near_dedup import cluster_near_duplicates
from changewell.llm.neighbours import VectorIndex
from changewell.llm.packing import pack_documents
from changewell.llm.quality import (
    LikenessModel,
    score_quality,
    select_trusted_documents,
)
from changewell.llm.substring_dedup import remove_repeated_spans
from changewell.llm.token_store import (
    pack_token_ids,
    read_token_store,
    write_token_store,
)
from changewell.llm.tokenizing import DocumentEncoder, vocabulary_path
from changewell.scratch import scratch_folder


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to an ORC store and read back each document's offset, token count and checksum."""
    store_path = scratch_folder(spark, "tokens")
    encoder = DocumentEncoder.from_file(
        vocabulary_path("word_bpe_49k.json"), end_id=2, by_word=True
    )
    write_token_store(tables.read_documents(spark, data_dir), store_path, encoder)
    checksum = F.crc32(pack_token_ids(F.col("token_ids"))).alias("ids_crc32")
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def common_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents, and return line counts and a checksum per document."""
    cleaned = drop_common_lines(_read_texts(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def repeated_spans_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word spans that occurred earlier, and return word counts and a checksum per document."""
    checksum = F.sha2(F.concat_ws(" ", split_words(F.col("kept_text"))), 256).alias(
        "kept_sha256"
    )
    return remove_repeated_spans(_read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", checksum
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, holding out a quarter of the documents from training."""
    held_out = _is_held_out()
    model = LanguageModel.fit(tables.read_documents(spark, data_dir).filter(~held_out))
    predictions = identify_languages(_read_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, calibrated to 0.95 recall."""
    vectors = tables.read_embeddings(spark, data_dir)
    queries = vectors.filter(F.col("vec_id") % 100 == 0)
    index = VectorIndex.build(vectors)
    return index.search(
        queries, k=10, leaf_visits=index.calibrate(queries, k=10).leaf_visits
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rule-based and model-based filters."""
    docs = _read_texts(spark, data_dir)
    model = LikenessModel.fit(
        select_trusted_documents(docs, tables.read_labels(spark, data_dir)), docs
    )
    return score_quality(docs, model).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by the cluster's smallest id."""
    return cluster_near_duplicates(tables.read_documents(spark, data_dir))


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared licences and matched licence sentences for each document."""
    return scan_licenses(_read_texts(spark, data_dir)).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences that each match the corpus's source mix, and return the pieces."""
    return training_pieces(tables.read_documents(spark, data_dir)).drop("token_ids")


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents using byte-level BPE with end token id 0, and add a checksum to each piece."""
    encoder = DocumentEncoder.from_file(
        vocabulary_path("byte_bpe_50k.json"), end_id=0, by_word=True
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pack_documents(docs, encoder).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "token_ids",
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with checksums of the token ids and the decoded bytes."""
    vocabulary = ByteBpe.from_file(vocabulary_path("byte_bpe_50k.tiktoken"))
    decoded = decode_ids(
        encode_texts(_read_texts(spark, data_dir), vocabulary), vocabulary
    )
    checksums = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return decoded.select("doc_id", "n_tokens", *checksums)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_documents(spark, data_dir).select("doc_id", "text")


def _is_held_out() -> Column:
    """Return a predicate that selects a quarter of all ids by hash. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
