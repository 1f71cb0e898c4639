"""Test column expressions on edge cases that a naive Spark implementation gets wrong."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from cardlens.functions import clock, geo, holder, measures
from cardlens.session import create_small_df, using_settings
from tests.builders import collect_column, payments


def evaluate(spark, expression, *row_overrides):
    return collect_column(
        payments(spark, *row_overrides).select(expression.alias("value")), "value"
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_quotient_rounds_half_up_without_double_rounding(spark, ansi):
    rng = random.Random(1)
    cases = [
        (Decimal(rng.randint(-999, 999)) / 100, rng.randint(1, 8)) for _ in range(300)
    ]
    cases.append((Decimal("49999999999.99"), 10**13))
    df = create_small_df(
        spark, [*cases, (Decimal(1), 0)], "dividend decimal(20,2), count bigint"
    )
    quotient = measures.rounded_quotient(F.col("dividend"), F.col("count"), 2)
    with using_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = collect_column(df.select(quotient.alias("value")), "value")
    expected = [
        (total / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for total, count in cases
    ]
    assert actual == [*expected, None]


def test_percentage_rounds_half_up(spark):
    assert evaluate(spark, measures.percentage(F.lit(201), F.lit(20_000)), {}) == [
        Decimal("1.01")
    ]


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    dst_gap_row = {"at": datetime(2023, 3, 12, 2, 30, 15)}
    seconds_since_midnight = clock.seconds_between(
        clock.wall_clock(datetime(2023, 3, 12)), F.col("trans_date_trans_time")
    )
    assert evaluate(spark, clock.hour_of_day(), dst_gap_row) == [2]
    assert evaluate(spark, clock.hour_start(), dst_gap_row) == [
        datetime(2023, 3, 12, 2)
    ]
    assert evaluate(spark, clock.week_start(), dst_gap_row) == [date(2023, 3, 6)]
    assert evaluate(
        spark, seconds_since_midnight, {"at": datetime(2023, 3, 12, 4, 0, 0, 9)}
    ) == [4 * 3600]


def test_period_numbers_are_consecutive_across_unix_epoch(spark):
    rows = [{"at": datetime(1969, 12, 29) + timedelta(days=days)} for days in range(6)]
    periods = evaluate(spark, clock.period_number(timedelta(days=1)), *rows)
    assert periods == list(range(periods[0], periods[0] + 6))


def test_distance_edge_cases(spark):
    origin = {"lat": 0, "long": 0, "merch_lat": 0}
    one_degree = {**origin, "merch_long": 1}
    antipode = {**origin, "merch_long": 180}
    across_antimeridian = {**origin, "long": "179.5", "merch_long": "-179.5"}
    cases = one_degree, across_antimeridian, antipode, {"merch_lat": None}
    assert evaluate(spark, geo.miles_from_home(), *cases) == pytest.approx(
        [69.097585, 69.097585, 3959 * math.pi, None]
    )
    assert evaluate(spark, geo.degrees_from_home(), *cases) == [1, 359, 180, None]


def test_distance_is_exactly_zero_for_identical_coordinates(spark):
    latitudes = [Decimal(step) / 4 for step in range(-360, 361)]
    rows = [
        {"lat": lat, "merch_lat": lat, "long": 7, "merch_long": 7} for lat in latitudes
    ]
    assert set(evaluate(spark, geo.miles_from_home(), *rows)) == {0.0}


def test_distance_matches_spherical_law_of_cosines(spark):
    home_lat, merch_lat, delta_long = map(math.radians, (40, 40.5, 0.5))
    cosine = math.sin(home_lat) * math.sin(merch_lat) + math.cos(home_lat) * math.cos(
        merch_lat
    ) * math.cos(delta_long)
    assert evaluate(spark, geo.miles_from_home(), {}) == pytest.approx(
        [3959 * math.acos(cosine)]
    )


@pytest.mark.parametrize(
    ("born", "run_date", "band"),
    [
        (date(2000, 1, 1), date(2024, 12, 31), "Under 25"),
        (date(2000, 1, 1), date(2025, 1, 1), "25-39"),
        (date(2000, 2, 29), date(2025, 2, 28), "Under 25"),
        (date(2000, 2, 29), date(2040, 2, 29), "40-59"),
        (date(2000, 1, 1), date(2060, 1, 1), "60+"),
        (date(2030, 1, 1), date(2025, 1, 1), "Under 25"),
        (None, date(2025, 1, 1), "60+"),
    ],
)
def test_age_group_changes_on_birthday(spark, born, run_date, band):
    assert evaluate(spark, holder.age_group(run_date), {"dob": born}) == [band]


def test_age_in_years_counts_whole_365_day_years(spark):
    birth_dates = [date(2000, 1, 1), date(2000, 1, 2), date(2024, 12, 26), None]
    ages = evaluate(
        spark,
        holder.age_in_years(date(2024, 12, 25)),
        *({"dob": dob} for dob in birth_dates),
    )
    assert ages == [25, 24, -1, None]


def test_gender_code_requires_exact_match(spark):
    rows = ({"gender": gender} for gender in ("M", "F", "f", "", None))
    assert evaluate(spark, holder.gender_code(), *rows) == [0, 1, None, None, None]
