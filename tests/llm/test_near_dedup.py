"""Tests for near-duplicate clustering, using exact all-pairs weighted Jaccard similarity as the reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from changewell.llm import bucket_links
from changewell.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    inverse_document_frequency,
    cluster_near_duplicates,
)
from changewell.llm.queries import near_duplicates
from changewell.llm.weighted_minhash import (
    WeightedSets,
    consistent_weighted_samples,
    serialize_weighted_set,
    weighted_jaccard,
)
from tests.compare import to_sorted_tuples
from tests.llm.corpora import (
    CLASHING_NAMES,
    make_documents_df,
    make_numbered_documents_df,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
    words_in,
)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Replace random words. With only two replacements, copies often share an edit and link transitively."""
    words = text.split()
    for position in rng.sample(range(0, len(words), 7), num_edits):
        words[position] = rng.choice(["x", "y"])
    return " ".join(words)


def cluster_by_brute_force(texts: dict[int, str]) -> list[tuple[int, int]]:
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    words_by_doc = {
        doc_id: words_in(text.lower()) for text, doc_id in min_id_by_text.items()
    }
    shingle_counts = {
        doc_id: Counter(zip(*(words[n:] for n in range(5))))
        for doc_id, words in words_by_doc.items()
    }
    doc_freq = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = dict(
        zip(
            doc_freq,
            inverse_document_frequency(
                np.array(list(doc_freq.values())), len(shingle_counts)
            ).tolist(),
        )
    )
    total_weights = {
        doc_id: sum(n * idf[shingle] for shingle, n in counts.items())
        for doc_id, counts in shingle_counts.items()
    }
    shared_shingles = {
        doc_id: {shingle for shingle in counts if doc_freq[shingle] > 1}
        for doc_id, counts in shingle_counts.items()
    }

    cluster_by_doc = {doc_id: doc_id for doc_id in shingle_counts}
    for a, b in combinations(shingle_counts, 2):
        intersection = sum(
            min(shingle_counts[a][shingle], shingle_counts[b][shingle]) * idf[shingle]
            for shingle in shared_shingles[a] & shared_shingles[b]
        )
        if intersection and intersection >= 0.8 * (
            total_weights[a] + total_weights[b] - intersection
        ):
            min_id, max_id = sorted([cluster_by_doc[a], cluster_by_doc[b]])
            cluster_by_doc = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in cluster_by_doc.items()
            }
    return [
        (doc_id, cluster_by_doc[min_id_by_text[text]])
        for doc_id, text in sorted(texts.items())
    ]


@pytest.mark.parametrize(("size", "scale"), [(40, 1.0), (40, 1.6), (1500, 0.8)])
def test_minhash_collision_rate_approximates_weighted_jaccard(size, scale):
    rng = np.random.default_rng(size)
    collision_rates = []
    similarities = []
    for _ in range(30):
        shingles = np.sort(rng.integers(2**64, size=size, dtype=np.uint64))
        weights = rng.uniform(1, 9, size)
        right_mask = rng.random(size) < 0.8
        left = (shingles, weights)
        right = (shingles[right_mask], weights[right_mask] * scale)
        collision_rates.append(
            np.mean(
                consistent_weighted_samples(*left, 125)
                == consistent_weighted_samples(*right, 125)
            )
        )
        intersection = np.minimum(weights, weights * scale * right_mask).sum()
        similarities.append(
            intersection / np.maximum(weights, weights * scale * right_mask).sum()
        )
        serialized = serialize_weighted_set(*left), serialize_weighted_set(*right)
        assert weighted_jaccard(*serialized) == pytest.approx(similarities[-1])
        assert WeightedSets(serialized).similarities(
            1, np.array([0, 1])
        ) == pytest.approx([similarities[-1], 1])
    assert np.mean(collision_rates) == pytest.approx(np.mean(similarities), abs=0.025)


def test_clusters_match_brute_force_with_oversized_buckets(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(bucket_links, "BLOCK_TEXTS", 40)
    rng = random.Random(1)
    original = generate_text(120, 0)
    texts = [
        apply_random_edits(original, rng.randint(2, 5), rng) for _ in range(250)
    ] + [generate_text(50, n) for n in range(1, 30)]
    texts += [texts[7]] * 150
    expected = cluster_by_brute_force(dict(enumerate(texts)))
    assert 40 < len({cluster_id for _, cluster_id in expected}) < 250
    assert (
        to_sorted_tuples(
            cluster_near_duplicates(make_numbered_documents_df(spark, texts))
        )
        == expected
    )


def test_boilerplate_has_lower_weight_than_unique_content(spark, small_batches):
    boilerplate = generate_text(200, 0)
    texts = [f"{boilerplate} {generate_text(20, n)}" for n in range(1, 41)]
    texts.append(texts[0].upper().replace(" ", "\n ") + " more")
    assert to_sorted_tuples(
        cluster_near_duplicates(make_numbered_documents_df(spark, texts))
    ) == [(n, n % 40) for n in range(41)]


def test_clusters_edge_case_rows_and_keeps_one_per_cluster(spark):
    long_text = generate_text(100_000, 1)
    other_text = generate_text(300, 2)
    retained_rows = [
        (None, "no id"),
        (1, None),
        (3, "too short"),
        (5, "Too short"),
        (6, f"{long_text} end"),
        (8, other_text),
        (8, "z"),
    ]
    duplicate_rows = [
        (2, ""),
        (4, "too short"),
        (7, long_text),
        (None, f"start {other_text}"),
        (8, other_text),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, duplicate_rows + retained_rows)
    )
    expected_clusters = [
        (None, None),
        (None, 8),
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 3),
        (5, 5),
        (6, 6),
        (7, 6),
        *[(8, 8)] * 3,
    ]
    assert to_sorted_tuples(cluster_near_duplicates(docs_df)) == expected_clusters
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df) == [
        (*row, *CLASHING_NAMES) for row in retained_rows
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=80)


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}
    assert to_sorted_tuples(
        near_duplicates(spark, sample_dir)
    ) == cluster_by_brute_force(texts)
