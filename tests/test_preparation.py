"""Test feature encoding, the train/test split, scaling and class weights."""

from collections import Counter
from statistics import fmean, pstdev

import pytest

from cardlens.models.features import (
    FEATURES,
    FeatureEncoder,
    univariate_auc,
    filter_complete_rows,
)
from cardlens.models.scaling import Scaler
from cardlens.models.weights import ClassCounts
from cardlens.queries import features as queries
from cardlens.sources.tables import PAYMENTS
from tests.builders import (
    RUN_DATE,
    assert_same_rows,
    collect_column,
    payments,
    collect_rows,
)


def encode_features(df):
    return FeatureEncoder.fit(df, RUN_DATE).encode(df)


def labelled(spark, legitimate_count, fraud_count, **overrides):
    labels = [False] * legitimate_count + [True] * fraud_count + [None]
    df = payments(spark, *({"is_fraud": label, **overrides} for label in labels))
    return df.select("idx", "trans_num", "is_fraud")


def test_categories_are_encoded_in_code_point_order(spark, any_size):
    df = payments(spark, *({"category": name} for name in ("b", "a", "b", None, "B")))
    assert collect_column(encode_features(df).orderBy("idx"), "category_encoded") == [
        2,
        1,
        2,
        -1,
        0,
    ]


def test_reloaded_encoder_preserves_category_codes_and_run_date(spark, output):
    with output.publish() as staging_dir:
        FeatureEncoder.fit(payments(spark, {"category": "a"}, {}), RUN_DATE).save(
            staging_dir
        )
    new_payments_df = payments(spark, {}, {"category": "new"})
    encoded_df = (
        FeatureEncoder.load(output.latest()).encode(new_payments_df).orderBy("idx")
    )
    assert collect_rows(encoded_df, "category_encoded", "age") == [(1, 43), (-1, 43)]


def test_univariate_auc_lists_all_features_for_empty_input(spark):
    auc_df = univariate_auc(
        filter_complete_rows(encode_features(payments(spark, {"amt": None})))
    )
    assert_same_rows(auc_df, [(name, None, None, None) for name in FEATURES])


def test_split_distributes_test_rows_evenly_over_time(spark, sample_dir):
    chronological_df = queries.stratified_split(spark, sample_dir).orderBy("idx")
    splits = collect_column(chronological_df, "split")
    for start in range(0, 10_000, 2_000):
        assert splits[start : start + 2_000].count("test") == pytest.approx(400, abs=70)


def test_scaler_uses_population_stddev_and_handles_constant_features(spark, output):
    features_df = encode_features(payments(spark, {"amt": 1}, {"amt": 2}, {"amt": 3}))
    with output.publish() as staging_dir:
        Scaler.fit(features_df).save(staging_dir)
    scaled_df = features_df.orderBy("idx").select(
        *Scaler.load(output.latest()).z_scores()
    )
    assert collect_column(scaled_df, "z_amt") == pytest.approx([-1.224745, 0, 1.224745])
    assert collect_column(scaled_df, "z_distance_miles") == [0, 0, 0]


def test_scaler_fitted_on_empty_input_returns_nulls(spark):
    features_df = encode_features(payments(spark, {}))
    assert collect_rows(
        features_df.select(*Scaler.fit(features_df.limit(0)).z_scores())
    ) == [(None,) * 7]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_scaled_training_features_have_zero_mean_and_unit_variance(
    spark, request, folder
):
    scaled_df = queries.standard_scale(spark, request.getfixturevalue(folder))
    train_rows = collect_rows(
        scaled_df.filter("split = 'train'"), *(f"z_{name}" for name in FEATURES)
    )
    for values in zip(*train_rows):
        assert (fmean(values), pstdev(values)) == pytest.approx((0, 1), abs=1e-9)


def test_weights_compensate_for_class_imbalance(spark):
    df = labelled(spark, 8, 2).dropna()
    weights = collect_rows(
        ClassCounts.of(df).attach(df), "balanced_weight", "boosting_weight"
    )
    assert Counter(weights) == {(0.625, 1.0): 8, (2.5, 4.0): 2}
