"""Tests for sketch-based estimates against exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from changewell.analytics import delivery, editors, pages, wikis
from changewell.layouts import TOPIC_MESSAGES
from changewell.plans.people import approx_distinct_editors
from tests import awkward
from tests.builders import (
    timestamp_at,
    make_change,
    changes,
    make_event,
    make_message,
    table,
)
from tests.compare import to_sorted_tuples


def assert_quantiles(estimates, quantiles, values, rank_error):
    values, count = sorted(values), len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert estimate in values
        assert bisect_left(values, estimate) <= (quantile + rank_error) * count + 1
        assert bisect_right(values, estimate) >= (quantile - rank_error) * count - 1


def compute_exact_editor_counts(rows):
    editors_by_group = defaultdict(set)
    for row in filter(lambda row: row["user_name"], rows):
        for wiki in (row["wiki"], None):
            for day in (row["timestamp_event"].date(), None):
                editors_by_group[wiki, day].add(row["user_name"])
    return {group: len(user_names) for group, user_names in editors_by_group.items()}


def test_distinct_editor_count_is_exact_at_low_cardinality(spark, awkward_dir):
    estimates = {
        (wiki, day): count
        for wiki, day, count in to_sorted_tuples(
            approx_distinct_editors(spark, awkward_dir)
        )
    }
    assert estimates == compute_exact_editor_counts(awkward.tables()["changes_raw"])


def test_high_cardinality_estimates_deduplicate_editors_across_wikis_and_days(spark):
    rng = random.Random(1)
    rows = [
        make_change(
            str(n),
            rng.randrange(3 * 86400),
            wiki=rng.choice("aaab"),
            user_name=f"user{rng.randrange(30_000)}",
        )
        for n in range(60_000)
    ]
    estimates_df = editors.estimate_distinct_editors(
        editors.build_editor_sketches(changes(spark, *rows).repartition(8))
    )
    estimates = {
        (wiki, day): count for wiki, day, count in to_sorted_tuples(estimates_df)
    }
    assert estimates == pytest.approx(compute_exact_editor_counts(rows), rel=0.03)


def test_edit_size_quantiles_are_within_rank_error(spark):
    rng = random.Random(2)
    sizes = {False: [int(rng.gauss(0, 3000)) for _ in range(40_000)], True: [-7, 3, 3]}
    rows = [
        make_change(
            str(n),
            bot=is_bot or None,
            raw_json=make_event(old_len=50_000, new_len=50_000 + size),
        )
        for is_bot, group in sizes.items()
        for n, size in enumerate(group)
    ]
    invalid_payloads = [
        None,
        "{",
        make_event(old_len=-1, new_len=5),
        make_event(old_len="1", new_len=5),
        make_event(old_len=0, new_len=2**31),
    ]
    rows += [make_change("odd", raw_json=raw_json) for raw_json in invalid_payloads]
    rows += [
        make_change("new", change_type="new", raw_json=make_event(old_len=0, new_len=5))
    ]
    result = to_sorted_tuples(
        wikis.get_edit_size_quantiles(changes(spark, *rows).repartition(64))
    )
    assert [row[:3] for row in result] == [("w", False, 40_000), ("w", True, 3)]
    for _, is_bot, _, *estimates in result:
        assert_quantiles(estimates, [0.05, 0.5, 0.95, 0.99], sizes[is_bot], 0.005)


def test_arrival_delay_quantiles_are_within_rank_error(spark):
    rng = random.Random(3)
    delays = [int(rng.expovariate(1 / 2000)) for _ in range(20_000)] + [
        3600,
        3601,
        -(10**9),
        10**9,
    ]
    rows = [
        make_message(n, make_event(seconds=-delay), timestamp_at(0.999))
        for n, delay in enumerate(delays)
    ] + [make_message(-1, "junk")]
    [(_, count, over_hour_count, *estimates)] = to_sorted_tuples(
        delivery.arrival_delays(table(spark, TOPIC_MESSAGES, rows).repartition(64))
    )
    assert (count, over_hour_count) == (
        len(delays),
        sum(delay > 3600 for delay in delays),
    )
    assert_quantiles(estimates, [0.5, 0.9, 0.99], delays, 0.001)


def test_finds_hot_pages_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter({("w", f"Cold {n}"): 1 for n in range(59_000)})
    counts.update(
        {
            ("w", "Hot"): 40_000,
            ('a","b', "é\n"): 201,
            ("", ""): 200,
            ("w", "Tepid"): 99,
            ("W", "Hot"): 500,
        }
    )
    rows = [
        make_change("id", wiki=wiki, title=title) for wiki, title in counts.elements()
    ] + [make_change("id", title=None)]
    hot_pages = to_sorted_tuples(
        pages.find_hot_pages(changes(spark, *rows).repartition(8))
    )
    assert {row[1:3] for row in hot_pages} == {
        page for page, count in counts.items() if count >= 200
    }
    for _, wiki, title, events, day_events in hot_pages:
        assert day_events == 100_000
        assert abs(events - counts[wiki, title]) <= 100
