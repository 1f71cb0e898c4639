"""Check that approximate monitors match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardlens.functions import clock
from cardlens.operators import curves, sketches
from cardlens.queries import monitors
from cardlens.sources.tables import PAYMENTS, SCORE_LOG
from tests.builders import NOON, assert_same_rows, collect_column, collect_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_payments(spark):
    """Return one group of payments whose distinct amounts and cards exceed every sketch's capacity."""
    return spark.range(0, 150_000, 1, 6).select(
        clock.wall_clock(NOON).alias("trans_date_trans_time"),
        (F.col("id") + 9_900_000_000_000_000).alias("cc_num"),
        F.lit("fuel").alias("category"),
        F.exp(F.randn(1) * 2 + 3).cast("decimal(10,2)").alias("amt"),
        F.lit(False).alias("is_fraud"),
    )


def assert_ranks_are_close(estimates, payments_df):
    amounts_by_group = defaultdict(list)
    for *group_key, amount in collect_rows(
        payments_df.dropna(subset="amt"), "category", "is_fraud", "amt"
    ):
        amounts_by_group[tuple(group_key)].append(amount)
    estimates = estimates.collect()
    assert len(estimates) == 6 * len(amounts_by_group)
    for estimate in estimates:
        amounts = sorted(amounts_by_group[estimate.category, estimate.is_fraud])
        rank = estimate.percentile / 100 * len(amounts)
        tolerance = 0.001 * len(amounts) + 1
        assert estimate.n == len(amounts) and estimate.amount in amounts
        assert bisect_left(amounts, estimate.amount) <= rank + tolerance
        assert bisect_right(amounts, estimate.amount) >= rank - tolerance


def test_amount_quantiles(spark, data_dir):
    estimates_df = monitors.approx_amount_quantiles(spark, data_dir)
    assert_ranks_are_close(estimates_df, PAYMENTS.read(spark, data_dir))


def test_amount_quantiles_for_large_group(many_payments):
    assert_ranks_are_close(sketches.amount_quantiles(many_payments), many_payments)


def test_distinct_card_counts_are_exact_at_low_cardinality(spark, data_dir):
    fraud_card = F.when(F.col("is_fraud"), F.col("cc_num"))
    expected_df = (
        PAYMENTS.read(spark, data_dir)
        .groupBy(clock.month_start(), "category")
        .agg(F.count("*"), F.count_distinct("cc_num"), F.count_distinct(fraud_card))
    )
    assert_same_rows(monitors.approx_distinct_cards(spark, data_dir), expected_df)


def test_high_cardinality_card_counts_are_within_tolerance_and_ignore_duplicates(
    many_payments,
):
    baseline = sketches.estimate_monthly_distinct_cards(
        many_payments.coalesce(1)
    ).first()
    duplicated = sketches.estimate_monthly_distinct_cards(
        many_payments.union(many_payments.repartition(5))
    ).first()
    assert baseline.cards == pytest.approx(150_000, rel=0.05)
    assert (duplicated.cards, duplicated.fraud_cards, duplicated.total) == (
        baseline.cards,
        0,
        300_000,
    )


def test_heavy_hitter_cards(spark, data_dir):
    counts = Counter(
        collect_column(PAYMENTS.read(spark, data_dir).dropna(subset="cc_num"), "cc_num")
    )
    heavy_hitters = [
        (card, count)
        for card, count in counts.items()
        if 1000 * count >= counts.total()
    ]
    assert_same_rows(monitors.approx_busiest_cards(spark, data_dir), heavy_hitters)


def test_finds_heavy_hitter_at_exact_threshold_among_rare_cards(many_payments):
    card = F.col("cc_num")
    payments_df = many_payments.withColumn(
        "cc_num", F.when(card % 1000 == 0, 7).otherwise(card)
    )
    assert collect_rows(sketches.find_heavy_hitter_cards(payments_df)) == [(7, 150)]


def assert_areas_are_close(estimates_df, scores_df):
    monthly_df = scores_df.dropna(subset="scored_at").select(
        "*", clock.month_start("scored_at")
    )
    exact_auc = {
        row[:4]: row[4]
        for row in collect_rows(curves.roc_auc(monthly_df, ["model", "month"]))
    }
    assert {row[:4]: row[4] for row in collect_rows(estimates_df)} == pytest.approx(
        exact_auc, abs=0.002
    )


def test_monthly_roc_auc(spark, data_dir):
    estimates_df = monitors.approx_roc_auc(spark, data_dir)
    assert_areas_are_close(estimates_df, SCORE_LOG.read(spark, data_dir))


def test_monthly_roc_auc_with_near_zero_scores(spark):
    is_fraud = F.col("id") % 10 == 0
    near_zero_score = F.exp(F.randn(2) + is_fraud.cast("int") - 40)
    scores_df = spark.range(0, 100_000, 1, 6).select(
        F.lit("m").alias("model"),
        clock.wall_clock(NOON).alias("scored_at"),
        is_fraud.alias("label"),
        F.when(F.col("id") % 3 == 0, 0.0)
        .otherwise(near_zero_score)
        .alias("fraud_probability"),
    )
    assert_areas_are_close(sketches.monthly_roc_auc(scores_df), scores_df)
