"""Shared reporting helpers for validating totals and unpivoting reports to long format."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cardlens.errors import require_count

OVERVIEW = "overview_kpis"

# The key column that uniquely identifies a row in each report.
REPORT_KEYS = {
    OVERVIEW: None,
    "fraud_rate_by_category": "category",
    "fraud_rate_by_age_group": "age_group",
    "fraud_rate_by_hour": "hour_of_day",
    "fraud_rate_by_gender": "gender",
    "location_diff_by_label": "is_fraud",
    "distance_by_label": "is_fraud",
    "amount_stats_by_label": "is_fraud",
    "card_activity_rank": "cc_num",
    "model_scorecard": "model",
}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union a small number of DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_report(
    report: DataFrame, key_col: str | None, value_type: str, /, **labels: str
) -> DataFrame:
    """Unpivot numeric columns into rows of ``labels``, ``group_key``, ``measure`` and ``value``."""
    measure_structs = [
        F.struct(
            F.lit(field.name).alias("measure"),
            F.col(field.name).cast(value_type).alias("value"),
        )
        for field in report.schema
        if isinstance(field.dataType, NumericType) and field.name != key_col
    ]
    return report.select(
        *(F.lit(value).alias(name) for name, value in labels.items()),
        (F.col(key_col) if key_col else F.lit(None)).cast("string").alias("group_key"),
        F.inline(F.array(*measure_structs)),
    )


def validate_report_totals(reports: Mapping[str, DataFrame]) -> None:
    """Raise if any fraud-rate report's group totals do not sum to the overview's payment count."""
    rate_report_names = [
        name for name, report in reports.items() if "fraud_rate_pct" in report.columns
    ]
    group_totals = union_all(
        reports[name].select(F.lit(name).alias("report"), "total")
        for name in rate_report_names
    )
    report_totals = dict(group_totals.groupBy("report").sum("total").collect())
    for name in rate_report_names:
        require_count(name, report_totals.get(name, 0), report_totals[OVERVIEW])
