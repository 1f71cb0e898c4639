"""Measures feature drift between a model's reference data and new payments, without labels."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.models.features import FEATURES, FeatureEncoder
from cardlens.operators.ordered import OrderedGroups
from cardlens.session import create_small_df

_SIDES = ("stored", "feed")


def feature_drift(
    reference_df: DataFrame, current_df: DataFrame, run_date: date
) -> DataFrame:
    """Return each feature's non-null and null counts and exact Kolmogorov-Smirnov distance.

    Counts are prefixed ``stored_`` for ``reference_df`` and ``feed_`` for ``current_df``. Both
    datasets use the reference category codes, and ``distance_miles`` is rounded to two decimals.
    ``ks_distance`` is null if either dataset has no non-null values for the feature.
    """
    encoder = FeatureEncoder.fit(reference_df, run_date)
    reference_features, current_features = (
        encoder.encode(df, keep=[]).withColumn("side", F.lit(side))
        for side, df in zip(_SIDES, (reference_df, current_df), strict=True)
    )
    values = (
        reference_features.unionByName(current_features)
        .withColumn("distance_miles", F.round("distance_miles", 2))
        .unpivot("side", list(FEATURES), "feature", "value")
    )
    count_exprs = {
        f"{side}_{kind}": F.count_if(
            (F.col("side") == side) & (F.isnull("value") == is_null)
        )
        for side in _SIDES
        for kind, is_null in (("values", False), ("nulls", True))
    }
    grouped = values.groupBy("feature", "value")
    counts = grouped.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    cdf_diff = F.abs(_empirical_cdf("stored_values") - _empirical_cdf("feed_values"))
    drift_metrics = (
        OrderedGroups.all_large(counts, ["feature"], ["value"])
        .with_running_sums("stored_values", "feed_values")
        .groupBy("feature")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.max(cdf_diff).alias("ks_distance"),
        )
    )
    features = create_small_df(
        reference_df.sparkSession, zip(FEATURES), "feature string"
    )
    return features.join(drift_metrics, "feature", "left").fillna(0, list(count_exprs))


def _empirical_cdf(count_col: str) -> Column:
    return F.try_divide(
        F.col(f"{count_col}_before") + F.col(count_col), F.col(f"{count_col}_total")
    )
