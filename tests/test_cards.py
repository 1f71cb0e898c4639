"""Tests for card rankings and timelines against hand-computed results."""

from datetime import timedelta
from decimal import Decimal

from cardlens.operators import cards, timelines
from tests.builders import (
    NOON,
    assert_same_rows,
    collect_column,
    payments,
    collect_rows,
)


def offset_from_noon(**delta_kwargs):
    return NOON + timedelta(**delta_kwargs)


def test_tied_cards_share_rank_without_exceeding_limit(spark):
    df = payments(spark, *({"cc_num": cc_num} for cc_num in [None, 7] * 3 + [9, 8] * 2))
    ranked = collect_rows(
        cards.rank_cards_by_activity(df, count=3), "cc_num", "rank_by_activity"
    )
    assert_same_rows(ranked, [(7, 1), (None, 1), (8, 3)])


def test_most_active_card_ignores_null_card_numbers(spark):
    null_card_rows = [{"cc_num": None}] * 2
    assert (
        cards.get_most_active_card_number(
            payments(spark, *null_card_rows, {"cc_num": 5})
        )
        == 5
    )
    assert cards.get_most_active_card_number(payments(spark, *null_card_rows)) is None
    assert timelines.get_earliest_payments(
        payments(spark, *null_card_rows), None
    ).isEmpty()


def test_card_profile_handles_null_amount_category_and_merchant(spark):
    profile_df = cards.build_card_profiles(
        payments(spark, {"amt": None, "category": None, "merchant": None})
    )
    assert collect_rows(profile_df, "total_amount", "merchants", "top_category") == [
        (0, 0, None)
    ]


def test_timestamp_ties_are_broken_by_row_index(spark):
    df = payments(
        spark, {"idx": 2, "amt": 2}, {"at": None, "amt": 3}, {"idx": 1, "amt": 1}
    )
    history_df = timelines.get_earliest_payments(df, df.first().cc_num)
    assert collect_rows(history_df, "position", "amt", "prev_amt") == [
        (1, 1, None),
        (2, 2, 1),
        (3, 3, 2),
    ]


def test_spike_must_exceed_five_times_previous_amount_including_zero(spark, any_size):
    df = payments(
        spark, *({"amt": amt} for amt in (10, 50, "250.01", 0, "0.01", None, 900))
    )
    assert collect_column(timelines.find_largest_spikes(df), "amt") == [
        Decimal("250.01"),
        Decimal("0.01"),
    ]
    assert_same_rows(
        collect_rows(timelines.spike_fraud_rate(df), "is_spike", "total"),
        [(True, 2), (False, 5)],
    )


def test_velocity_window_includes_timestamp_ties_and_excludes_24h_boundary(
    spark, any_size
):
    df = payments(
        spark,
        {"at": NOON, "amt": 1},
        {"at": offset_from_noon(microseconds=1), "amt": 2},
        {"at": offset_from_noon(hours=24), "amt": 4},
        {"at": offset_from_noon(hours=24), "amt": None},
        {"at": offset_from_noon(days=9), "amt": None},
    )
    assert_same_rows(
        collect_rows(
            timelines.compute_velocity(df), "idx", "payments_24h", "amount_24h"
        ),
        [(0, 1, 1), (1, 2, 3), (2, 3, 6), (3, 3, 6), (4, 1, 0)],
    )


def test_impossible_travel_requires_both_distance_and_speed_thresholds(spark, any_size):
    df = payments(
        spark,
        {"at": NOON, "merch_lat": 0},
        {"at": NOON, "merch_lat": "0.5"},
        {"at": NOON, "merch_lat": 2},
        {"at": offset_from_noon(minutes=1), "merch_lat": None},
        {"at": offset_from_noon(hours=1), "merch_lat": 9},
        {"at": offset_from_noon(hours=2), "merch_lat": 17},
    )
    assert_same_rows(
        collect_rows(timelines.detect_impossible_travel(df), "idx", "gap_seconds"),
        [(2, 0), (5, 3600)],
    )


def test_fraud_sessions_split_only_on_gaps_over_48_hours(spark):
    times = [
        NOON,
        offset_from_noon(hours=48),
        offset_from_noon(hours=96),
        offset_from_noon(hours=144, microseconds=1),
    ]
    fraud_rows = [{"at": time, "is_fraud": True} for time in times]
    sessions_df = timelines.sessionize_frauds(
        payments(spark, *fraud_rows, {"at": offset_from_noon(hours=120)})
    )
    assert_same_rows(
        collect_rows(
            sessions_df, "started_at", "ended_at", "fraud_count", "fraud_amount"
        ),
        [(times[0], times[2], 3, 30), (times[3], times[3], 1, 10)],
    )
