"""Statistical significance tests for the fraud rate differences shown in the reports."""

import math
from collections.abc import Mapping
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.operators import amounts, places, rates, timelines
from cardlens.session import pin, create_small_df

_TEST_RESULT_SCHEMA = (
    "hypothesis string, n_groups bigint, total bigint, fraud_count bigint, "
    "chi_square double, cramers_v double, p_value decimal(5,4)"
)


def evaluate_fraud_factors(payments: DataFrame, run_date: date) -> DataFrame:
    """Test six candidate fraud risk factors with :func:`run_independence_tests`."""
    aggregates = rates.RateAggregates.of(payments, run_date)
    return run_independence_tests(
        {
            "category": aggregates.fraud_rate("category"),
            "age": aggregates.fraud_rate("age_group"),
            "distance": places.fraud_rate_by_distance_decile(payments),
            "hour": aggregates.fraud_rate("hour_of_day"),
            "spike": timelines.spike_fraud_rate(payments),
            "amount": amounts.fraud_rate_by_band(payments),
        }
    )


def run_independence_tests(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Run Pearson's chi-square test on each report's per-group ``total`` and ``fraud_count``.

    ``cramers_v`` is the effect size, from 0 to 1, and ``p_value`` is the probability of an effect
    at least that large under independence. Both are null unless there are at least two groups and
    both classes. Only a few aggregates per report are collected to the driver, regardless of the
    number of groups.
    """
    total = F.col("total")
    fraud_count = F.col("fraud_count")
    report_dfs = (
        reports[name].select(F.lit(name).alias("name"), total, fraud_count)
        for name in reports
    )
    groups_df = pin(reduce(DataFrame.unionByName, report_dfs))
    report_totals = (
        groups_df.groupBy("name")
        .agg(F.count("*"), F.sum(total), F.sum(fraud_count))
        .collect()
    )
    counts_by_report = dict.fromkeys(reports, (0, 0, 0)) | {
        name: counts for name, *counts in report_totals
    }

    base_rates = (
        F.lit(n_fraud / max(n_rows, 1))
        for _, n_rows, n_fraud in counts_by_report.values()
    )
    rate = F.map_from_arrays(F.lit(list(counts_by_report)), F.array(*base_rates))[
        F.col("name")
    ]
    chi_square_term = F.try_divide(
        (fraud_count - total * rate) ** 2, total * rate * (1 - rate)
    )
    statistics = dict(groups_df.groupBy("name").agg(F.sum(chi_square_term)).collect())

    def build_result_row(name: str, n_groups: int, n_rows: int, n_fraud: int) -> tuple:
        if n_groups < 2 or n_fraud in (0, n_rows):
            return name, n_groups, n_rows, n_fraud, None, None, None
        statistic = statistics[name]
        raw_p_value = Decimal(chi_square_p_value(statistic, n_groups - 1))
        p_value = raw_p_value.quantize(Decimal("0.0001"), ROUND_HALF_UP)
        return (
            name,
            n_groups,
            n_rows,
            n_fraud,
            statistic,
            math.sqrt(statistic / n_rows),
            p_value,
        )

    results = [
        build_result_row(name, *counts) for name, counts in counts_by_report.items()
    ]
    return create_small_df(groups_df.sparkSession, results, _TEST_RESULT_SCHEMA)


def chi_square_p_value(statistic: float, degrees_of_freedom: int) -> float:
    """Return the probability that a chi-square variable is at least ``statistic``.

    The CDF is a series of Poisson-like terms. Terms more than ten standard deviations from the
    largest are negligible, so the series is truncated.
    """
    if statistic <= 0:
        return 1.0
    x, shape = statistic / 2, degrees_of_freedom / 2
    truncation_margin = 10 * math.sqrt(x) + 50
    if shape < x - truncation_margin:
        return 0.0
    powers = (shape + k for k in range(math.ceil(x + truncation_margin - shape)))
    cdf = sum(
        math.exp(power * math.log(x) - x - math.lgamma(power + 1)) for power in powers
    )
    return max(0.0, 1 - cdf)
