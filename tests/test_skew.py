"""Check that sliced windows and salted joins match standard Spark results and reduce partition skew."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardlens.operators import skew
from cardlens.operators.ordered import OrderedGroups, with_position
from cardlens.session import create_small_df, using_settings
from tests.builders import assert_same_rows, collect_column, collect_rows

ORDER = ["rank", "value"]


def build_reference_window():
    return Window.partitionBy("key").orderBy(*map(F.asc_nulls_last, ORDER))


def build_preceding_rows_window():
    return build_reference_window().rowsBetween(Window.unboundedPreceding, -1)


@pytest.fixture
def rows(spark):
    """Return data with a hot key, a hot null key and rare keys, plus nulls, ties and many duplicates."""
    rng = random.Random(3)
    keys = ["hot"] * 9 + [None] * 9 + list("abcdefghijkl")
    numbers = [None, *range(-3, 25)]
    random_rows = [
        (rng.choice(keys), rng.choice(numbers), rng.choice(numbers)) for _ in range(300)
    ]
    all_rows = random_rows + [("hot", 5, 7)] * 150
    rng.shuffle(all_rows)
    return create_small_df(spark, all_rows, "key string, rank bigint, value bigint")


@pytest.fixture(params=["all_large", "mostly_small"])
def groups(request, rows, any_size):
    if request.param == "all_large":
        return OrderedGroups.all_large(rows, ["key"], ORDER)
    return OrderedGroups.mostly_small(rows, "key", ORDER)


def test_previous_values(rows, groups):
    expected_df = rows.select("*", F.lag("value").over(build_reference_window()))
    assert_same_rows(groups.with_previous("value"), expected_df)


def test_running_sums(rows, groups):
    sums = (
        F.sum("value").over(window)
        for window in (build_preceding_rows_window(), Window.partitionBy("key"))
    )
    expected_df = rows.select("*", *(F.coalesce(total, F.lit(0)) for total in sums))
    assert_same_rows(groups.with_running_sums("value"), expected_df)


def test_running_maximum(rows, groups):
    expected_df = rows.select("*", F.max("value").over(build_preceding_rows_window()))
    assert_same_rows(groups.with_running_max("value"), expected_df)


@pytest.mark.parametrize("slices", [None, 7])
def test_positions_are_consecutive_across_slices(rows, slices):
    numbered_df = with_position(rows.dropna(), [F.desc("rank")], slices)
    ranks = sorted(collect_column(rows.dropna(), "rank"), reverse=True)
    assert sorted(collect_rows(numbered_df, "position", "rank")) == list(
        enumerate(ranks, start=1)
    )


def test_empty_input_returns_empty_output(rows):
    empty_df = rows.filter(F.col("key") == "absent")
    assert with_position(empty_df, [F.col("rank")]).isEmpty()
    assert (
        OrderedGroups.all_large(empty_df, [], ORDER)
        .with_running_sums("value")
        .isEmpty()
    )


def test_hot_keys_include_null_and_exclude_rare_keys(rows, as_if_large):
    assert set(skew.find_hot_keys(rows, "key")) == {"hot", None}


def test_sampling_finds_hot_keys_in_large_table(spark):
    bucket = F.col("id") % 100
    key = F.when(bucket < 20, -1).when(bucket < 30, None).otherwise(F.col("id"))
    df = spark.range(2_000_000).select(key.alias("rows"))
    assert set(skew.find_hot_keys(df, "rows")) == {-1, None}
    assert skew.find_hot_keys(df.filter("rows = -1"), "rows") == [-1]
    assert (
        skew.find_hot_keys(df.limit(1_000), "rows")
        == skew.find_hot_keys(df.limit(0), "rows")
        == []
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, rows, any_size, how):
    lookup_df = create_small_df(
        spark, [("hot", 1), ("a", 2), (None, 3), ("z", 4)], "key string, n int"
    )
    assert_same_rows(
        skew.skew_aware_join(rows, lookup_df, "key", how),
        rows.join(lookup_df, "key", how),
    )


def test_broadcast_eligibility_uses_byte_size_not_row_count(spark):
    wide_row_df = create_small_df(spark, [("x" * 5000,)], "key string")
    for threshold, fits in [
        ("4k", False),
        ("8KB", True),
        ("-1", False),
        ("10485760b", True),
    ]:
        with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert skew.fits_broadcast(wide_row_df) is fits


class TestAThirdOfAllRowsAreCopies:
    ROWS = 240_000

    @pytest.fixture
    def skewed(self, spark):
        is_duplicate = F.col("id") % 3 == 0
        value = F.when(is_duplicate, -1).otherwise(F.col("id"))
        return spark.range(0, self.ROWS, 1, 16).select(
            value.alias("key"), value.alias("value")
        )

    def largest_share(self, result_df, required_column):
        partition_ids_df = result_df.select(
            F.spark_partition_id().alias("task"), required_column
        )
        partition_stats_df = partition_ids_df.groupBy("task").agg(
            F.count("*").alias("rows"), F.max(required_column)
        )
        return max(row.rows for row in partition_stats_df.collect()) / self.ROWS

    def test_window_distributes_duplicates_across_partitions(self, skewed):
        lagged_df = OrderedGroups.mostly_small(skewed, "key", ["value"]).with_previous(
            "value"
        )
        assert self.largest_share(lagged_df, "prev_value") < 0.2

    def test_shuffle_join_distributes_duplicates_across_partitions(
        self, spark, skewed, as_if_large
    ):
        lookup_df = spark.range(-1, 1000).select(
            F.col("id").alias("key"), F.col("id").alias("found")
        )
        assert (
            self.largest_share(skew.skew_aware_join(skewed, lookup_df, "key"), "found")
            < 0.25
        )
