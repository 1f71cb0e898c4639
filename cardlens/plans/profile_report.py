"""Run the exploratory fraud analysis as a single job."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from cardlens import schema
from cardlens.operators import amounts, cards, places, rates, timelines
from cardlens.plans.reports import (
    OVERVIEW,
    REPORT_KEYS,
    unpivot_report,
    validate_report_totals,
    union_all,
)
from cardlens.session import pin
from cardlens.sources.folders import VersionedOutput


def publish_profile(
    payments: DataFrame, run_date: date, output: VersionedOutput
) -> dict[str, DataFrame]:
    """Validate the schema, publish the ten profile reports as a new version and return them."""
    payments = schema.validate_schema(payments, schema.PAYMENTS)
    rate_aggregates = rates.RateAggregates.of(payments, run_date)
    measures = [
        *amounts.amount_aggregates(),
        places.mean_degrees(),
        places.mean_miles(),
    ]
    stats_by_label = pin(payments.groupBy("is_fraud").agg(*measures))
    reports = {
        OVERVIEW: rate_aggregates.overview(),
        "fraud_rate_by_category": rate_aggregates.riskiest_first("category"),
        "fraud_rate_by_age_group": rate_aggregates.riskiest_first("age_group"),
        "fraud_rate_by_hour": rate_aggregates.riskiest_first("hour_of_day"),
        "location_diff_by_label": stats_by_label.select(
            "is_fraud", "avg_location_diff"
        ),
        "distance_by_label": stats_by_label.select("is_fraud", "avg_distance_miles"),
        "amount_stats_by_label": stats_by_label.drop(
            "avg_location_diff", "avg_distance_miles"
        ),
        "card_activity_rank": cards.rank_cards_by_activity(payments),
        "card_amount_lag": timelines.get_earliest_payments(
            payments, cards.get_most_active_card_number(payments)
        ),
        "spending_spikes": timelines.find_largest_spikes(payments),
    }
    with output.publish() as staging:
        validate_report_totals(staging.write_all(reports))
    return output.latest().read_like(reports)


def unpivot_profile_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the summary reports into one long-format table, excluding payment-level reports."""
    return union_all(
        unpivot_report(report, REPORT_KEYS[name], "decimal(24,4)", report=name)
        for name, report in reports.items()
        if name in REPORT_KEYS
    )
