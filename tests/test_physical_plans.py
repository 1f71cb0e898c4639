"""Test the physical plan properties that determine whether a query scales to large tables."""

import re

import pytest

from cardlens.operators import validation
from cardlens.plans.feed_merge import get_latest_deliveries
from cardlens.queries import (
    amounts,
    assistant,
    cards,
    evaluation,
    features,
    jobs,
    rates,
)
from cardlens.sources.folders import Folder
from cardlens.sources.tables import CSV_LINES, FEED


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (rates.fraud_rate_by_category, {"category", "is_fraud"}),
        (rates.transactions_by_hour, {"trans_date_trans_time"}),
        (cards.top_cards, {"cc_num"}),
        (
            cards.spending_spikes,
            {"idx", "trans_date_trans_time", "cc_num", "amt", "is_fraud"},
        ),
        (features.stratified_split, {"idx", "trans_num", "is_fraud"}),
    ],
)
def test_scans_prune_unused_columns(spark, sample_dir, plan_of, query, columns):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(query(spark, sample_dir))
    )
    assert set(re.findall(r"(\w+):", ",".join(read_schemas))) == columns


def test_salted_join_preserves_column_pruning(spark, sample_dir, plan_of, as_if_large):
    plan = plan_of(features.feature_table(spark, sample_dir))
    assert "Broadcast" not in plan and "street" not in plan


def test_card_history_pushes_down_filter_and_avoids_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(cards.card_amount_lag(spark, sample_dir))
    assert "EqualTo(cc_num" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        amounts.amount_outliers,
        assistant.sql_repair_outcomes,
        cards.card_activity_rank,
        cards.card_velocity,
        cards.spike_fraud_rate,
        evaluation.threshold_curve,
        features.standard_scale,
        rates.daily_fraud_trend,
    ],
)
def test_plan_avoids_single_partition_cross_join_and_python_udf(
    spark, sample_dir, plan_of, as_if_large, query
):
    plan = plan_of(query(spark, sample_dir))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|EvalPython|InPandas", plan
    )


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    deliveries_df = get_latest_deliveries(FEED.read(spark, sample_dir))
    for df in (deliveries_df, rates.merchant_risk_ranking(spark, sample_dir)):
        assert re.search(r"WindowGroupLimit .*Partial", plan_of(df, "simple"))


def test_each_csv_line_is_parsed_once(spark, sample_dir, plan_of):
    plan = plan_of(validation.validate(CSV_LINES.read(spark, sample_dir)))
    assert plan.count("from_csv(") == 1 and "Exchange" not in plan


def test_filters_to_scored_payments_before_deduplication(spark, sample_dir, plan_of):
    plan = plan_of(evaluation.model_errors_by_category(spark, sample_dir), "simple")
    assert plan.index("partial_min_by") < plan.index("LeftSemi")


@pytest.mark.parametrize(
    ("job", "scans"), [(jobs.dashboard_refresh, 2), (jobs.sql_profile_report, 5)]
)
def test_reports_share_payments_table_scans(spark, sample_dir, monkeypatch, job, scans):
    materialized_dfs = []
    df_class = type(spark.range(0))
    write = Folder.write
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        Folder, "write", lambda *args: materialized_dfs.append(args[2]) or write(*args)
    )
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: materialized_dfs.append(df) or checkpoint(df)
    )
    job(spark, sample_dir)
    assert (
        sum("card_transactions" in str(df.inputFiles()) for df in materialized_dfs)
        == scans
    )
