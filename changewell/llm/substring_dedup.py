"""Exact substring deduplication using a compacted De Bruijn graph.

Each k-word window is an *edge* from its first k - 1 words to its last k - 1, and a text is a walk along these
edges. An edge is identified by its source position: the global position of its first occurrence. The steps are:

1. Find the repeated edges and each text's *walks*: runs of repeated edges that are also consecutive in the source.
2. Compact the repeated edges into *unitigs*: paths that no walk enters or leaves partway.
3. Join the walks to the unitigs, splitting them into *visits* that each cover a whole unitig.
4. Compare the words at each visit with those at its unitig's source position, and keep the visits that match.

Edges are matched by short fingerprints. The rare visits that fail verification are resolved edge by edge from their
words, so the result is identical to comparing all k-word windows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewell.llm.arrays import is_run_start
from changewell.llm.frames import (
    digest,
    alias_passthrough_columns,
    sort_by_doc_id,
    materialise,
    text_or_empty,
    restore_columns_with_results,
    remove_at_positions,
    split_words,
)
from changewell.llm.repeated_grams import (
    NumberedTexts,
    RepeatedNgrams,
    map_repeated_ngrams,
)
from changewell.operators.skew import salted_join

# Walks are joined to unitigs on segments of this many source positions, to avoid scanning a long source in full.
_SEGMENT_LENGTH = 256


def remove_repeated_spans(
    docs: DataFrame, window_words: int = 20, fingerprint_bytes: int = 5
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text`` (the text with repeated spans removed).

    A word is removed if it falls in a window of ``window_words`` words that also occurs earlier: under a smaller
    ``doc_id``, or earlier in the same text. Words are compared without normalisation, and windows are evaluated on
    the original input. Spans are zero-based, half-open word ranges [``start``, ``end``). Remaining words keep their
    trailing whitespace, and a text with no repeats is returned unchanged.

    Null texts are treated as empty, and long texts are never truncated. Null ids sort last, and ties on id are
    broken by a hash of the text, so one of a set of duplicate rows is the original and the rest are repeats.
    Empty input produces empty output.

    Args:
        fingerprint_bytes: Smaller values shrink the main shuffle but leave more collisions to resolve. Does not
            affect the result.
    """
    corpus = NumberedTexts.of(sort_by_doc_id(alias_passthrough_columns(docs)))
    schema = "place bigint, source bigint, edges bigint"
    walks = materialise(
        map_repeated_ngrams(
            corpus,
            window_words,
            _build_walks,
            schema,
            fingerprint_bytes=fingerprint_bytes,
        )
    )
    unitigs = materialise(compact(walks, corpus))
    spans = _merge_spans(
        _verify_visits(
            _map_walks_to_unitigs(walks, unitigs), unitigs, corpus, window_words
        ),
        corpus,
        window_words,
    )

    removed_spans = F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType))
    removed_positions = F.flatten(
        F.transform("spans", lambda span: F.sequence(span.start, span.end - 1))
    )
    words_with_whitespace = F.regexp_extract_all(text_or_empty(), F.lit(r"\S+\s*"), 0)
    deduplicated_text = F.concat_ws(
        "", remove_at_positions(words_with_whitespace, removed_positions)
    )
    return restore_columns_with_results(
        corpus.rows.join(spans, "row", "left"),
        docs,
        n_words=F.size(split_words(text_or_empty())).cast("bigint"),
        n_removed=F.aggregate(
            removed_spans,
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span.end - span.start,
        ),
        removed_spans=removed_spans,
        kept_text=F.when(F.col("spans").isNull(), text_or_empty()).otherwise(
            deduplicated_text
        ),
    )


def compact(walks: DataFrame, corpus: NumberedTexts) -> DataFrame:
    """Compact repeated edges into non-branching paths, each with its first edge (``unitig``) and length (``edges``).

    The graph branches wherever a walk starts or ends. Branch points are aggregated before sorting, so a source has
    at most one row per word, no matter how many texts duplicate it.
    """
    walk_start = F.struct(F.col("source").alias("unitig"), F.lit(1).alias("change"))
    walk_end = F.struct(
        (F.col("source") + F.col("edges")).alias("unitig"), F.lit(-1).alias("change")
    )
    branch_points = (
        walks.select(F.inline(F.array(walk_start, walk_end)))
        .groupBy("unitig")
        .agg(F.sum("change").alias("change"))
    )
    source_window = Window.partitionBy(corpus.row_of("unitig")).orderBy("unitig")
    edge_count = F.lead("unitig").over(source_window) - F.col("unitig")
    active_walks = F.sum("change").over(source_window)
    paths = branch_points.select(
        "unitig", edge_count.alias("edges"), active_walks.alias("walkers")
    )
    return paths.filter(F.col("walkers") > 0).drop("walkers")


def _build_walks(repeats: RepeatedNgrams) -> pa.Table:
    is_duplicate = repeats.earliest < repeats.places
    positions = repeats.places[is_duplicate]
    sources = repeats.earliest[is_duplicate]
    starts = np.flatnonzero(
        is_run_start(positions - np.arange(len(positions)))
        | is_run_start(positions - sources)
    )
    return pa.table(
        {
            "place": positions[starts],
            "source": sources[starts],
            "edges": np.diff(starts, append=len(positions)),
        }
    )


def _map_walks_to_unitigs(walks: DataFrame, unitigs: DataFrame) -> DataFrame:
    """Split each walk into one row per ``unitig`` it visits, with the visit's start position as ``place``."""
    unitigs_by_segment = unitigs.groupBy(
        F.expr(f"unitig div {_SEGMENT_LENGTH}").alias("stretch")
    ).agg(F.collect_list(F.struct("unitig", "edges")).alias("unitigs"))
    segment_ids = F.expr(
        f"sequence(source div {_SEGMENT_LENGTH}, (source + edges - 1) div {_SEGMENT_LENGTH})"
    )
    first_edge = F.col("source")
    last_edge = F.col("source") + F.col("edges") - 1
    return (
        salted_join(
            walks.withColumn("stretch", F.explode(segment_ids)),
            unitigs_by_segment,
            ["stretch"],
        )
        .select(
            "place",
            "source",
            F.inline(
                F.filter(
                    "unitigs", lambda path: path.unitig.between(first_edge, last_edge)
                )
            ),
        )
        .select(
            "unitig",
            "edges",
            (F.col("place") - first_edge + F.col("unitig")).alias("place"),
        )
    )


def _verify_visits(
    visits: DataFrame, unitigs: DataFrame, corpus: NumberedTexts, window_words: int
) -> DataFrame:
    """Filter out fingerprint collisions and return the ``place`` and ``edges`` of confirmed duplicate paths."""
    source_paths = unitigs.withColumn("place", F.col("unitig"))
    digests_df = materialise(
        _add_word_digest(visits.unionByName(source_paths), corpus, window_words)
    )
    is_source = F.col("place") == F.col("unitig")
    expected_df = digests_df.filter(is_source).select(
        "unitig", F.col("words").alias("expected")
    )
    joined_df = salted_join(digests_df.filter(~is_source), expected_df, ["unitig"])
    checked_df = materialise(
        joined_df.select(
            "unitig",
            "edges",
            "place",
            (F.col("words") == F.col("expected")).alias("agrees"),
        )
    )
    matched_df = checked_df.filter("agrees").select("place", "edges")
    mismatched_df = checked_df.filter(~F.col("agrees"))
    if mismatched_df.isEmpty():
        return matched_df
    return matched_df.unionByName(
        _resolve_mismatched_visits(mismatched_df, corpus, window_words)
    )


def _resolve_mismatched_visits(
    mismatched_df: DataFrame, corpus: NumberedTexts, window_words: int
) -> DataFrame:
    """Return the repeated edges within visits that do not match their unitig.

    Equal edges have equal fingerprints, so the first occurrence of such an edge is either in the unitig's source
    or in another mismatched visit.
    """
    edges_df = (
        mismatched_df.select(
            "edges", F.explode(F.array("place", "unitig")).alias("first")
        )
        .select(
            F.explode(F.sequence("first", F.col("first") + F.col("edges") - 1)).alias(
                "place"
            )
        )
        .distinct()
        .withColumn("edges", F.lit(1).cast("bigint"))
    )
    digests_df = materialise(_add_word_digest(edges_df, corpus, window_words))
    first_occurrences = digests_df.groupBy("words").agg(
        F.min("place").alias("earliest")
    )
    return (
        salted_join(digests_df, first_occurrences, ["words"])
        .filter(F.col("place") > F.col("earliest"))
        .select("place", "edges")
    )


def _add_word_digest(
    paths: DataFrame, corpus: NumberedTexts, window_words: int
) -> DataFrame:
    """Add a ``words`` column with a digest of the words each path covers. A text has at most two paths per word."""
    paths_by_doc = paths.groupBy(corpus.row_of("place").alias("row")).agg(
        F.collect_list(F.struct("*")).alias("paths")
    )
    word_count = (F.col("edges") + window_words - 1).cast("int")
    path_text = F.concat_ws(
        " ", F.slice("all_words", corpus.position_of("place") + 1, word_count)
    )
    return (
        paths_by_doc.join(corpus.rows, "row")
        .select("paths", split_words(text_or_empty()).alias("all_words"))
        .select("all_words", F.inline("paths"))
        .select(*paths.columns, digest(path_text).alias("words"))
    )


def _merge_spans(
    paths: DataFrame, corpus: NumberedTexts, window_words: int
) -> DataFrame:
    """Return the sorted word ``spans`` covered by each ``row``'s paths, merging overlapping and adjacent spans."""
    start = corpus.position_of("place")
    end = (start + F.col("edges") + window_words - 1).cast("int")
    doc_window = Window.partitionBy("row").orderBy("start")
    is_new_span = F.col("start") > F.lag("end", default=-1).over(doc_window)
    return (
        paths.select(
            corpus.row_of("place").alias("row"), start.alias("start"), end.alias("end")
        )
        .withColumn("after_gap", is_new_span)
        .withColumn("span", F.count_if("after_gap").over(doc_window))
        .groupBy("row", "span")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "bounds"
            )
        )
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("bounds")).alias("spans"))
    )
