"""Feature engineering for the seven classifier inputs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions import clock, geo, holder, measures
from cardlens.operators.curves import area_under_roc
from cardlens.operators.ordered import with_position
from cardlens.operators.skew import skew_aware_join
from cardlens.schema import PAID_AT
from cardlens.session import create_small_df
from cardlens.sources.folders import Folder

# Feature names, in the order of the models' input vector.
FEATURES = (
    "hour_of_day",
    "age",
    "distance_miles",
    "category_encoded",
    "gender_encoded",
    "amt",
    "city_pop",
)

# Payment columns that the features are derived from.
FEATURE_INPUTS = (
    PAID_AT,
    "dob",
    "lat",
    "long",
    "merch_lat",
    "merch_long",
    "category",
    "gender",
    "amt",
    "city_pop",
)

UNKNOWN_CATEGORY = -1


def category_codes(payments: DataFrame) -> DataFrame:
    """Return each category's payment count and ordinal code, assigned in code point order.

    Spark's ``StringIndexer`` is not used because it collects all values on the driver and marks its
    output as nominal, which changes how trees split on it.
    """
    counts_df = payments.groupBy("category").agg(measures.total())
    code = F.when(F.col("category").isNull(), UNKNOWN_CATEGORY).otherwise(
        F.col("position") - 1
    )
    indexed_df = with_position(counts_df, [F.asc_nulls_last("category")])
    return indexed_df.select("category", code.alias("category_encoded"), "total")


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes payments as features using a fixed category lookup table and run date."""

    codes: DataFrame
    run_date: date

    @classmethod
    def fit(cls, payments: DataFrame, run_date: date) -> Self:
        return cls(category_codes(payments), run_date)

    def encode(
        self, payments: DataFrame, keep: Sequence[str] = ("idx", "trans_num")
    ) -> DataFrame:
        """Return the ``keep`` columns, features and label for each payment.

        A null or unseen category is encoded as :data:`UNKNOWN_CATEGORY`. Any other feature is null
        if one of its inputs is null.
        """
        feature_exprs = {
            "hour_of_day": clock.hour_of_day(),
            "age": holder.age_in_years(self.run_date),
            "distance_miles": geo.miles_from_home(),
            "category_encoded": F.coalesce("category_encoded", F.lit(UNKNOWN_CATEGORY)),
            "gender_encoded": holder.gender_code(),
            "amt": F.col("amt").cast("double"),
            "city_pop": F.col("city_pop").cast("long"),
        }
        encoded_df = skew_aware_join(
            payments, self.codes.select("category", "category_encoded"), "category"
        )
        return encoded_df.select(
            *keep, *(feature_exprs[name].alias(name) for name in FEATURES), "is_fraud"
        )

    def save(self, folder: Folder) -> None:
        run_date_df = create_small_df(folder.spark, [(self.run_date,)], "run_date date")
        folder.write_all({"category_codes": self.codes, "run_date": run_date_df})

    @classmethod
    def load(cls, folder: Folder) -> Self:
        return cls(
            folder.read("category_codes"), folder.read("run_date").first().run_date
        )


def filter_complete_rows(features: DataFrame) -> DataFrame:
    """Drop rows with a missing label or feature, which cannot be used for training."""
    return features.dropna(subset=[*FEATURES, "is_fraud"])


def univariate_auc(df: DataFrame) -> DataFrame:
    """Compute each feature's class means and univariate ROC AUC. Expects complete rows.

    An AUC far from 0.5, in either direction, means the feature separates the classes on its own.
    """
    is_fraud = F.col("is_fraud")
    class_means = [
        F.struct(
            F.lit(name).alias("feature"),
            F.avg(F.when(is_fraud, F.col(name))).alias("mean_fraud"),
            F.avg(F.when(~is_fraud, F.col(name))).alias("mean_legitimate"),
        )
        for name in FEATURES
    ]
    means_df = df.agg(F.array(*class_means).alias("means")).select(F.inline("means"))
    unpivoted_df = df.withColumns(
        {"label": is_fraud, "distance_miles": F.round("distance_miles", 2)}
    ).unpivot("label", list(FEATURES), "feature", "value")
    auc_df = area_under_roc(unpivoted_df, ["feature"], "value")
    return means_df.join(
        auc_df.select("feature", F.col("roc_auc").alias("auc")), "feature", "left"
    )
