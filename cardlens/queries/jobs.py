"""Queries that run the reporting jobs or the full workflow and return the published results."""

from pyspark.sql import DataFrame, SparkSession

from cardlens.errors import require_count
from cardlens.operators.findings import evaluate_fraud_factors
from cardlens.plans import charts, dashboard, profile_report
from cardlens.plans.end_to_end import Workflow
from cardlens.plans.reports import REPORT_KEYS
from cardlens.queries import amounts, cards, evaluation, places, rates
from cardlens.queries.common import RUN_DATE, unpivot_sql, create_output
from cardlens.queries.loading import landed_exports
from cardlens.session import make_unique_path
from cardlens.sources.tables import PAYMENTS, SCORE_LOG

_RATE_MEASURES = "total, fraud_count, fraud_rate_pct"

# Maps each report name to its SQL and measure columns.
_REPORTS = {
    "overview_kpis": (rates.OVERVIEW_KPIS_SQL, _RATE_MEASURES),
    "fraud_rate_by_category": (rates.FRAUD_RATE_BY_CATEGORY_SQL, _RATE_MEASURES),
    "fraud_rate_by_age_group": (rates.FRAUD_RATE_BY_AGE_GROUP_SQL, _RATE_MEASURES),
    "fraud_rate_by_hour": (rates.FRAUD_RATE_BY_HOUR_SQL, _RATE_MEASURES),
    "fraud_rate_by_gender": (rates.FRAUD_RATE_BY_GENDER_SQL, _RATE_MEASURES),
    "location_diff_by_label": (places.LOCATION_DIFF_BY_LABEL_SQL, "avg_location_diff"),
    "distance_by_label": (places.DISTANCE_BY_LABEL_SQL, "avg_distance_miles"),
    "amount_stats_by_label": (
        amounts.AMOUNT_STATS_BY_LABEL_SQL,
        "avg_amount, min_amount, max_amount",
    ),
    "card_activity_rank": (
        cards.CARD_ACTIVITY_RANK_SQL,
        "total_transactions, fraud_count, rank_by_activity",
    ),
    "model_scorecard": (
        evaluation.MODEL_SCORECARD_SQL,
        "precision, recall, f1, roc_auc, position",
    ),
}


def _unpivot_report_sql(name: str, value_type: str) -> str:
    report_sql, measures = _REPORTS[name]
    return unpivot_sql(report_sql, REPORT_KEYS[name], measures, value_type)


def sql_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten exploratory reports and return their measures in long format."""
    payments = PAYMENTS.read_as_stored(spark, data_dir)
    output = create_output(spark, "profile")
    reports = profile_report.publish_profile(payments, RUN_DATE, output)
    return profile_report.unpivot_profile_reports(reports)


SQL_PROFILE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, * FROM ({_unpivot_report_sql(name, 'DECIMAL(24, 4)')})"
    for name in _REPORTS
    if name not in ("fraud_rate_by_gender", "model_scorecard")
)


def fraud_hypothesis_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect size and statistical significance of six candidate fraud factors."""
    return evaluate_fraud_factors(PAYMENTS.read(spark, data_dir), RUN_DATE)


def chart_data_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three chart datasets and return their measures in long format."""
    published = charts.publish_charts(
        PAYMENTS.read(spark, data_dir), create_output(spark, "charts")
    )
    return charts.unpivot_charts(published)


_BOX_MEASURES = "n, q1, median, q3, whisker_low, whisker_high, n_outliers"

CHART_DATA_EXPORT_SQL = f"""
SELECT 'hour' AS chart, *
FROM ({unpivot_sql(rates.EDA_HOURLY_RATE_SQL, "hour_of_day", "fraud_pct", "DOUBLE")})
UNION ALL SELECT 'category', *
FROM ({unpivot_sql(rates.EDA_CATEGORY_RATE_SQL, "category", "fraud_pct", "DOUBLE")})
UNION ALL SELECT 'amount', *
FROM ({unpivot_sql(amounts.AMOUNT_BOX_STATS_SQL, "is_fraud", _BOX_MEASURES, "DOUBLE")})
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard panels and return each page's measures in long format."""
    payments = PAYMENTS.read(spark, data_dir)
    scores = SCORE_LOG.read(spark, data_dir)
    panels = dashboard.refresh_dashboard(
        payments, scores, RUN_DATE, create_output(spark, "dashboard")
    )
    return dashboard.unpivot_panels(panels)


DASHBOARD_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{page}' AS page, '{panel}' AS panel, * FROM ({_unpivot_report_sql(panel, 'DOUBLE')})"
    for page, panels in dashboard.PAGES.items()
    for panel in panels
)


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow on the CSV exports, restarting after the load, and return its summary."""
    output_path = make_unique_path(spark, "workflow")
    with landed_exports(spark, data_dir) as (landing, export_count):
        Workflow(spark, landing.path, RUN_DATE, output_path).load.run()
        restarted = Workflow(spark, landing.path, RUN_DATE, output_path)
        restarted.run()
    require_count("the settled exports", restarted.load.settled().count(), export_count)
    return restarted.summary()
