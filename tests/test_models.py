"""Tests for model quality on held-out data, data leakage and degenerate inputs."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice, product

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from changewell.functions.changes import is_human
from changewell.layouts import EDIT_REVIEWS
from changewell.models.bots import score_bots
from changewell.models.forecast import forecast_day
from changewell.models.rhythms import cluster_activity_profiles, refine_centroids
from changewell.models.scoring import EvaluationMetrics, evaluate_scores
from changewell.models.topics import learn_topics
from changewell.models.unusual_hours import score_hours
from changewell.models.vandalism import score_vandalism
from changewell.plans import learning
from changewell.plans.learning import DEFAULT_SPLIT
from changewell.sources import data_folder
from tests.builders import (
    START,
    timestamp_at,
    make_change,
    changes,
    make_event,
    make_df,
    table,
)
from tests.compare import assert_same_rows, to_sorted_tuples

HOUR, DAY = 3600, 86400


@pytest.fixture
def stored(spark, sample_dir):
    return data_folder.changes(spark, sample_dir)


@pytest.fixture
def reviews(spark, sample_dir):
    return data_folder.table(spark, sample_dir, EDIT_REVIEWS)


def is_in_test_split():
    return F.col("timestamp_event") >= DEFAULT_SPLIT


def test_auc_equals_fraction_of_correctly_ranked_pairs(spark):
    rng = random.Random(1)
    labeled_scores = [
        (rng.randrange(6) / 5, rng.choice([True, False, None])) for _ in range(200)
    ]
    positives, negatives = (
        [score for score, label in labeled_scores if label is target_label]
        for target_label in (True, False)
    )
    expected = np.mean([(p > n) + (p == n) / 2 for p in positives for n in negatives])
    metrics = evaluate_scores(
        make_df(spark, labeled_scores, score="double", label="boolean")
    )
    assert metrics == EvaluationMetrics(
        len(positives), len(negatives), pytest.approx(expected)
    )


def test_vandalism_scores_rank_held_out_edits(spark, large_sample_dir):
    changes_df = data_folder.changes(spark, large_sample_dir)
    scored = score_vandalism(
        changes_df,
        data_folder.table(spark, large_sample_dir, EDIT_REVIEWS),
        DEFAULT_SPLIT,
    )
    assert scored.quality.positives > 100 and scored.quality.auc > 0.85
    edits = changes_df.filter(is_in_test_split() & is_human()).filter(
        "change_type = 'edit'"
    )
    assert scored.rows.filter("score BETWEEN 0 AND 1").count() == edits.count()


def test_vandalism_scores_ignore_future_labels_and_events(stored, reviews):
    is_before_cutoff = F.col("timestamp_event") < DEFAULT_SPLIT + timedelta(days=1)
    flipped_reviews = reviews.withColumn(
        "is_vandalism", F.col("is_vandalism") != is_in_test_split()
    )
    assert_same_rows(
        score_vandalism(
            stored.filter(is_before_cutoff), flipped_reviews, DEFAULT_SPLIT
        ).rows,
        score_vandalism(stored, reviews, DEFAULT_SPLIT).rows.filter(is_before_cutoff),
    )


def test_bot_scores_rank_held_out_changes_without_bot_flags_or_user_names(stored):
    scored = score_bots(stored, DEFAULT_SPLIT)
    assert scored.quality.auc > 0.93
    assert (
        scored.rows.filter("score BETWEEN 0 AND 1").count()
        == stored.filter(is_in_test_split()).count()
    )
    masked_df = stored.withColumns(
        {
            "bot": F.when(~is_in_test_split(), F.col("bot")),
            "user_name": F.hex("user_name"),
            "raw_json": F.regexp_replace(
                "raw_json", '"bot":true|"user":"[^"]*"', '"bot":false'
            ),
        }
    )
    assert_same_rows(
        score_bots(masked_df, DEFAULT_SPLIT).rows.drop("bot"), scored.rows.drop("bot")
    )


def test_user_name_in_comment_does_not_affect_bot_score(spark):
    train_rows = [
        make_change(str(n), -n, bot=n % 2 == 0, comment=["by me (x)", "by me"][n % 2])
        for n in range(1, 21)
    ]
    test_rows = [
        make_change(name, user_name=name, comment=f"by {name}")
        for name in ("Ada", "Ada (x)")
    ]
    [(plain_score,), (parenthesized_score,)] = to_sorted_tuples(
        score_bots(changes(spark, *train_rows, *test_rows), START).rows.select("score")
    )
    assert plain_score == parenthesized_score


@pytest.mark.parametrize(
    ("past", "score"), [([], 1 / 2), ([make_change("past", -1)], 1 / 3)]
)
def test_scores_fall_back_to_base_rate_with_insufficient_training_data(
    spark, past, score
):
    changes_df = changes(
        spark, *past, make_change("bare", title=None, user_name=None, bot=None)
    )
    reviews_df = table(
        spark, EDIT_REVIEWS, [row | {"is_vandalism": False} for row in past]
    )
    for scored in (
        score_bots(changes_df, START),
        score_vandalism(changes_df, reviews_df, START),
    ):
        assert to_sorted_tuples(scored.rows.select("source_event_id", "score")) == [
            ("bare", score)
        ]
        assert scored.quality == EvaluationMetrics(0, 0, None)


def test_forecast_beats_hourly_mean_baseline(spark, large_sample_dir):
    changes_df = data_folder.changes(spark, large_sample_dir)
    day = date(2024, 3, 10)
    events = to_sorted_tuples(
        changes_df.filter(is_human()).select("wiki", "timestamp_event")
    )
    historical_counts = Counter(
        (wiki, event_time.hour)
        for wiki, event_time in events
        if 1 <= (day - event_time.date()).days <= 13
    )
    actual_counts = Counter(
        (wiki, event_time.hour)
        for wiki, event_time in events
        if event_time.date() == day
    )

    rows = to_sorted_tuples(forecast_day(changes_df, day))
    wiki_hours = [
        (wiki, hour)
        for wiki in sorted({wiki for wiki, _ in historical_counts})
        for hour in range(24)
    ]
    assert [(wiki, start.hour, count) for wiki, start, count, _ in rows] == [
        (*key, actual_counts[key]) for key in wiki_hours
    ]
    assert min(forecast for *_, forecast in rows) >= 0
    squared_error = sum((forecast - count) ** 2 for *_, count, forecast in rows)
    assert squared_error < sum(
        (historical_counts[key] / 13 - actual_counts[key]) ** 2 for key in wiki_hours
    )


def test_forecast_preserves_daily_peak_and_ignores_days_outside_training_window(spark):
    peak_rows = [
        make_change(f"{day} {n}", -day * DAY + 5 * HOUR)
        for day in range(1, 14)
        for n in range(2)
    ]
    out_of_window_rows = [
        make_change("too old", -14 * DAY),
        make_change("today", 0),
        make_change("new wiki", 0, wiki="new"),
    ]
    rows = to_sorted_tuples(
        forecast_day(changes(spark, *peak_rows, *out_of_window_rows), START.date())
    )
    assert rows == [
        ("w", timestamp_at(hour * HOUR), int(hour == 0), 2.0 * (hour == 5))
        for hour in range(24)
    ]


def test_each_wiki_is_assigned_to_nearest_centroid(stored):
    counts = defaultdict(lambda: np.zeros(24))
    for wiki, event_time in to_sorted_tuples(
        stored.filter(is_human()).select("wiki", "timestamp_event")
    ):
        counts[wiki][event_time.hour] += 1
    rows = to_sorted_tuples(cluster_activity_profiles(stored))
    assert [row[:2] for row in rows] == sorted(
        (wiki, n.sum()) for wiki, n in counts.items() if n.sum() >= 10
    )

    profiles = np.array([counts[wiki] / total for wiki, total, _, _ in rows])
    clusters = np.array([cluster for _, _, cluster, _ in rows])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(clusters)
    assert [distance for *_, distance in rows] == pytest.approx(
        list(distances.min(axis=1)), abs=1e-9
    )


@pytest.mark.parametrize("profiles", [1, 2, 4])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, profiles):
    rows = [
        make_change(str(n), wiki % profiles * HOUR, wiki=f"w{wiki}")
        for wiki in range(9)
        for n in range(10 + wiki)
    ]
    result = to_sorted_tuples(cluster_activity_profiles(changes(spark, *rows)))
    clusters = [cluster for _, _, cluster, _ in result]
    assert (
        sorted(clusters[:profiles]) == list(range(profiles))
        and clusters[profiles:] == clusters[:-profiles]
    )
    assert [distance for *_, distance in result] == pytest.approx([0] * 9)


def test_empty_cluster_is_reinitialized_from_farthest_profile(spark):
    points = make_df(spark, [(0.0,), (1.0,), (10.0,)], x="double").select(
        F.array("x").alias("profile")
    )
    centroids = refine_centroids(
        points.withColumn("features", array_to_vector("profile")),
        [np.zeros(1), np.full(1, 99.0)],
        2,
    )
    assert np.concatenate(centroids) == pytest.approx([0.5, 10.0])


def test_topics_recover_disjoint_vocabularies_and_exclude_user_identifiers(spark):
    rng = random.Random(2)
    vocabularies = {
        "birds": ["heron", "finch", "raven", "stork", "egret"],
        "tools": ["adze", "lathe", "rasp", "awl", "vise"],
    }
    rows = [
        make_change(
            str(n),
            wiki=wiki,
            user_name=f"user{n}",
            comment=" ".join(rng.sample(terms, 4)) + " [[User:Ada]] ab::cde",
        )
        for wiki, terms in vocabularies.items()
        for n in range(150)
    ]
    rows += [
        make_change("bot", bot=True, comment="beep " * 999),
        make_change("silent", wiki="quiet", comment=None),
    ]
    result = to_sorted_tuples(
        learn_topics(changes(spark, *rows), topics=2, leading_terms=5)
    )
    top_terms_by_wiki = {
        wiki: sorted(top_terms.split(", "))
        for wiki, _, top_terms, _, share in result
        if share > 0.8
    }
    assert top_terms_by_wiki == {
        wiki: sorted(terms) for wiki, terms in vocabularies.items()
    }
    assert sum(term_count for *_, term_count, _ in result) == pytest.approx(2 * 150 * 4)
    assert sum(share for *_, share in result) == pytest.approx(2)


def test_small_wiki_gets_own_topic_despite_large_vocabulary(spark):
    # Each of the 70,000 terms has a higher document frequency than any term in the small wiki.
    vocabulary = [
        "".join(letters)
        for letters in islice(product("bcdfghjklmnpqrstvw", repeat=4), 70_000)
    ]
    large_wiki_rows = [
        make_change(str(n), user_name=f"user{n}", comment=" ".join(vocabulary))
        for n in range(7)
    ]
    small_wiki_rows = [
        make_change(
            str(n), wiki="small", user_name=f"user{n}", comment="adze lathe lathe awl"
        )
        for n in range(6)
    ]
    topics_df = learn_topics(
        changes(spark, *large_wiki_rows, *small_wiki_rows), topics=2, leading_terms=3
    )
    result = to_sorted_tuples(topics_df.filter("wiki = 'small'"))
    assert sum(term_count for *_, term_count, _ in result) == pytest.approx(24)
    assert max(result, key=lambda row: row[-1])[2] == "adze, awl, lathe"


def test_anomalous_hours_are_flagged_with_main_reason(spark):
    rng = random.Random(3)
    injected_anomalies = {
        30: "volume",
        80: "bot_share",
        130: "type_mix",
        180: "edit_size",
        230: "silence",
    }
    rows = []
    for hour in range(14 * 24):
        anomaly = injected_anomalies.get(hour)
        for n in range({"volume": 150, "silence": 0}.get(anomaly, rng.randint(25, 35))):
            size = rng.randint(10, 200) * (500 if anomaly == "edit_size" else 1)
            change_type = (
                "log" if anomaly == "type_mix" or rng.random() < 0.1 else "edit"
            )
            bot = anomaly == "bot_share" or rng.random() < 0.3
            raw_json = make_event(old_len=0, new_len=size)
            rows.append(
                make_change(
                    str(n),
                    hour * HOUR,
                    change_type=change_type,
                    bot=bot,
                    raw_json=raw_json,
                )
            )
    scored_hours = score_hours(changes(spark, *rows))
    expected = [
        (timestamp_at(hour * HOUR), anomaly.replace("silence", "volume"))
        for hour, anomaly in injected_anomalies.items()
    ]
    assert (
        to_sorted_tuples(
            scored_hours.filter("is_unusual").select("hour_start", "main_reason")
        )
        == expected
    )
    assert scored_hours.count() == 14 * 24


@pytest.mark.parametrize(
    "plan",
    [
        learning.vandalism_classifier,
        learning.bot_classifier,
        learning.activity_forecast,
        learning.wiki_rhythm_clusters,
        learning.comment_topics,
        learning.unusual_wiki_hours,
    ],
)
def test_models_return_finite_values_on_edge_case_tables(spark, awkward_dir, plan):
    result = plan(spark, awkward_dir)
    numeric_rows = to_sorted_tuples(
        result.select(
            [name for name, data_type in result.dtypes if data_type == "double"]
        )
    )
    assert numeric_rows and np.isfinite(np.array(numeric_rows, dtype=float)).all()
