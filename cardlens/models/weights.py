"""Sample weights that compensate for class imbalance."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ClassCounts:
    """Number of training rows in each class."""

    legitimate: int
    fraud: int

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        return cls(
            *df.agg(F.count_if(~F.col("is_fraud")), F.count_if("is_fraud")).first()
        )

    @property
    def total(self) -> int:
        return self.legitimate + self.fraud

    @property
    def has_both(self) -> bool:
        return self.legitimate > 0 and self.fraud > 0

    def balanced_weight(self) -> Column:
        """Return a weight column that sums to half the total row count within each class."""
        class_size = F.when(F.col("is_fraud"), self.fraud).otherwise(self.legitimate)
        return F.try_divide(F.lit(self.total / 2), class_size)

    def boosting_weight(self) -> Column:
        """Return a weight column: the legitimate-to-fraud ratio for fraud rows, otherwise 1."""
        ratio = F.try_divide(F.lit(self.legitimate), F.lit(self.fraud))
        return F.when(F.col("is_fraud"), ratio).otherwise(1.0)

    def balanced_weights(self) -> tuple[float, float]:
        """Return the (legitimate, fraud) balanced weights. Both classes must be present."""
        return self.total / 2 / self.legitimate, self.total / 2 / self.fraud

    def boosting_weights(self) -> tuple[float, float]:
        """Return the (legitimate, fraud) boosting weights. Both classes must be present."""
        return 1.0, self.legitimate / self.fraud

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the ``balanced_weight`` and ``boosting_weight`` columns to ``df``."""
        return df.withColumns(
            {
                "balanced_weight": self.balanced_weight(),
                "boosting_weight": self.boosting_weight(),
            }
        )
