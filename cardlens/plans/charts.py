"""Datasets for the three charts, independent of any plotting library."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cardlens.operators import rates
from cardlens.operators.amounts import BoxPlot
from cardlens.plans.reports import unpivot_report, union_all
from cardlens.sources.folders import VersionedOutput

# The x-axis column of each chart.
_CHART_KEYS = {"hour": "hour_of_day", "category": "category", "amount": "is_fraud"}


def publish_charts(
    payments: DataFrame, output: VersionedOutput
) -> dict[str, DataFrame]:
    """Publish and return the fraud rates by hour and by category and the amount box plot data."""
    chart_df = rates.select_chart_columns(payments)
    box_plot = BoxPlot(payments)
    charts = {
        "hour": rates.hourly_chart_data(chart_df),
        "category": rates.category_chart_data(chart_df),
        "amount": box_plot.stats(),
        "amount_outliers": box_plot.outliers(),
    }
    with output.publish() as staging:
        staging.write_all(charts)
    return output.latest().read_like(charts)


def unpivot_charts(charts: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all bar chart values and box plot statistics into one long-format table."""
    return union_all(
        unpivot_report(charts[name], key_col, "double", chart=name)
        for name, key_col in _CHART_KEYS.items()
    )
