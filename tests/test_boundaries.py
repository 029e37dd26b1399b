"""Boundary tests for analytics thresholds, with hand-computed expected values."""

import pytest

from changewell.analytics import (
    activity,
    automation,
    delivery,
    editors,
    moderation,
    pages,
)
from tests.builders import START, timestamp_at, make_change, changes, make_event
from tests.compare import to_sorted_tuples

HOUR, DAY = 3600, 86400


def make_change_burst(count: int, seconds: float, **columns) -> list[dict]:
    return [make_change(f"{seconds} {n}", seconds, **columns) for n in range(count)]


def test_event_gap_must_exceed_ten_minutes(spark):
    rows = [make_change(str(seconds), seconds) for seconds in (0, 600, 1201, 1801.5)]
    assert to_sorted_tuples(delivery.find_event_gaps(changes(spark, *rows))) == [
        (timestamp_at(600), timestamp_at(1201), 601),
        (timestamp_at(1201), timestamp_at(1801.5), 600),
    ]


def test_finds_missing_offsets_within_and_between_blocks(spark):
    offsets = [0, 1, 1, 3, 4095, 4096, 4098, 2**63 - 1]
    rows = [
        make_change(
            str(n), raw_json=make_event(meta={"partition": 0, "offset": offset})
        )
        for n, offset in enumerate(offsets)
    ]
    gaps_df = delivery.find_missing_offset_ranges(changes(spark, *rows)).select(
        "first_missing", "last_missing"
    )
    assert to_sorted_tuples(gaps_df) == [
        (2, 2),
        (4, 4094),
        (4097, 4097),
        (4099, 2**63 - 2),
    ]


@pytest.mark.parametrize(
    ("delay", "lifetime"),
    [(-1, None), (0, 0.0), (7 * DAY, 604800.0), (7 * DAY + 1, None)],
)
def test_deletion_window_is_zero_to_seven_days_inclusive(spark, delay, lifetime):
    deletion = make_change(
        "d",
        delay,
        change_type="log",
        raw_json=make_event(log_type="delete", log_action="delete"),
    )
    survival_df = pages.get_page_survival(
        changes(spark, *make_change_burst(2, 0, change_type="new"), deletion)
    )
    assert to_sorted_tuples(survival_df) == [
        ("w", START.date(), 2, 0 if lifetime is None else 2, lifetime)
    ]


@pytest.mark.parametrize(("events", "is_spike"), [(12, False), (13, True)])
def test_spike_must_exceed_three_standard_deviations(spark, events, is_spike):
    # Six events every other hour give a mean of 3 and a standard deviation of 3.
    baseline = [
        row for hour in range(0, 24, 2) for row in make_change_burst(6, hour * HOUR)
    ]
    outside_window = make_change_burst(9, -HOUR)
    spikes_df = activity.detect_spikes(
        changes(spark, *outside_window, *baseline, *make_change_burst(events, DAY))
    )
    assert (
        to_sorted_tuples(spikes_df)
        == [("w", timestamp_at(DAY), events, 3.0, 3.0)] * is_spike
    )


def test_sixty_minute_rolling_mean_spans_midnight(spark):
    per_minute_df = activity.get_changes_per_minute(
        changes(spark, *make_change_burst(6, -1), make_change("next day", 12 * HOUR))
    )
    means = {start: mean for start, _, _, mean in to_sorted_tuples(per_minute_df)}
    assert len(means) == 2 * 1440
    assert [means[timestamp_at(minute * 60)] for minute in (-2, -1, 58, 59)] == [
        0,
        0.1,
        0.1,
        0,
    ]


def test_peak_rate_excludes_change_exactly_sixty_seconds_earlier(spark):
    rows = [
        make_change(str(seconds), seconds, bot=True)
        for seconds in (0, 60, 119, 500, 559)
    ]
    assert to_sorted_tuples(automation.get_peak_bot_rates(changes(spark, *rows))) == [
        ("Ada", 5, 1, 2, timestamp_at(119))
    ]


def test_suspected_bot_requires_ten_changes_in_one_clock_minute(spark):
    rows = [
        *make_change_burst(10, 0),
        *make_change_burst(9, 119, user_name="Bo"),
        *make_change_burst(1, 120, user_name="Bo"),
    ]
    assert to_sorted_tuples(
        automation.get_suspected_bot_share(changes(spark, *rows))
    ) == [("w", 20, 10, 1, 0.5)]


def test_trend_lookback_is_exactly_seven_days(spark):
    trending_df = pages.get_trending_pages(
        changes(
            spark,
            *make_change_burst(2, -8 * DAY),
            *make_change_burst(1, -7 * DAY),
            *make_change_burst(4, 0),
        )
    )
    assert to_sorted_tuples(trending_df) == [(START.date(), "w", "Page", 1, 4, 1, 3.5)]


def test_blanking_requires_minimum_page_size_and_over_ninety_percent_removed(spark):
    lengths = {"blanked": (500, 49), "a tenth left": (500, 50), "small page": (499, 0)}
    rows = [
        make_change(name, raw_json=make_event(old_len=old, new_len=new))
        for name, (old, new) in lengths.items()
    ]
    assert to_sorted_tuples(
        moderation.flagged_edits(changes(spark, *rows)).select("source_event_id")
    ) == [("blanked",)]


@pytest.mark.parametrize(("editor_count", "top_share"), [(10, 1 / 10), (11, 2 / 11)])
def test_equal_edit_counts_have_zero_gini_and_top_decile_rounds_up(
    spark, editor_count, top_share
):
    rows = [
        row
        for editor in range(editor_count)
        for row in make_change_burst(3, editor, user_name=f"user{editor}")
    ]
    assert to_sorted_tuples(
        editors.get_editor_concentration(changes(spark, *rows))
    ) == [("w", editor_count, len(rows), 0.0, top_share)]
