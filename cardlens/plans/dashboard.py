"""Build the tables for the dashboard's three pages."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from cardlens.models.classifiers import IMPORTANCES
from cardlens.operators import amounts, rates, verdicts
from cardlens.plans.reports import (
    OVERVIEW,
    REPORT_KEYS,
    unpivot_report,
    validate_report_totals,
    union_all,
)
from cardlens.sources.folders import VersionedOutput

PAGES = {
    "overview": (OVERVIEW, "fraud_rate_by_hour", "fraud_rate_by_category"),
    "deep_dive": (
        "amount_stats_by_label",
        "fraud_rate_by_gender",
        "fraud_rate_by_age_group",
    ),
    "models": ("model_scorecard",),
}


def refresh_dashboard(
    payments: DataFrame,
    scores: DataFrame,
    run_date: date,
    output: VersionedOutput,
    training_output: VersionedOutput | None = None,
) -> dict[str, DataFrame]:
    """Publish and return one table per panel, replacing the previous refresh.

    Includes feature importances if a training run has published them in ``training_output``.
    """
    rate_aggregates = rates.RateAggregates.of(payments, run_date)
    panels = {
        OVERVIEW: rate_aggregates.overview(),
        "fraud_rate_by_hour": rate_aggregates.riskiest_first("hour_of_day"),
        "fraud_rate_by_category": rate_aggregates.riskiest_first("category"),
        "amount_stats_by_label": amounts.amount_stats(payments),
        "fraud_rate_by_gender": rate_aggregates.fraud_rate("gender"),
        "fraud_rate_by_age_group": rate_aggregates.riskiest_first("age_group"),
        "model_scorecard": verdicts.build_scorecard(scores),
    }
    if (
        training_output is not None
        and training_output.numbers()
        and (training_output.latest() / IMPORTANCES).exists()
    ):
        panels[IMPORTANCES] = training_output.latest().read(IMPORTANCES)
    with output.publish() as staging:
        validate_report_totals(staging.write_all(panels))
    return output.latest().read_like(panels)


def unpivot_panels(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the metrics on all dashboard pages into one long-format table."""
    return union_all(
        unpivot_report(
            panels[panel], REPORT_KEYS[panel], "double", page=page, panel=panel
        )
        for page, panel_names in PAGES.items()
        for panel in panel_names
    )
