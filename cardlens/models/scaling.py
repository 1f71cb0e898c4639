"""Z-score standardization of features, using statistics that are fitted once and reused."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.models.features import FEATURES
from cardlens.session import create_small_df
from cardlens.sources.folders import Folder


class Moments(NamedTuple):
    """The mean and standard deviation used to scale a feature; both ``None`` for empty input."""

    mean: float | None
    deviation: float | None


@dataclass(frozen=True)
class Scaler:
    """Centres each feature and divides by its population standard deviation, or 1 if constant.

    Spark's ``StandardScaler`` uses the sample standard deviation instead.
    """

    moments: Mapping[str, Moments]

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        stats = df.agg(*(_moments(name).alias(name) for name in FEATURES)).first()
        return cls({name: Moments(*stats[name]) for name in FEATURES})

    def z_scores(self) -> list[Column]:
        """Return a standardized ``z_<feature>`` column for each feature."""

        def standardize(name: str) -> Column:
            mean, stddev = (F.lit(value).cast("double") for value in self.moments[name])
            return ((F.col(name) - mean) / stddev).alias(f"z_{name}")

        return [standardize(name) for name in FEATURES]

    def save(self, folder: Folder) -> None:
        rows = [(name, *self.moments[name]) for name in FEATURES]
        moments_df = create_small_df(
            folder.spark, rows, "feature string, mean double, deviation double"
        )
        folder.write("scaler", moments_df.coalesce(1))

    @classmethod
    def load(cls, folder: Folder) -> Self:
        rows = folder.read("scaler").collect()
        return cls({row.feature: Moments(row.mean, row.deviation) for row in rows})


def _moments(name: str) -> Column:
    values = F.col(name).cast("double")
    # Compare min and max because rounding can give a constant column a nonzero standard deviation.
    is_constant = F.min(values) == F.max(values)
    return F.struct(
        F.when(is_constant, F.min(values)).otherwise(F.avg(values)).alias("mean"),
        F.when(is_constant, 1.0).otherwise(F.stddev_pop(values)).alias("deviation"),
    )
