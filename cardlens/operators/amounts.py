"""Amount distributions of fraudulent and legitimate payments."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions import measures
from cardlens.operators.ordered import OrderedGroups
from cardlens.operators.rates import fraud_rate

# Amounts at or above this distort chart scales: box plots exclude them and bands group them as one.
CHART_AMOUNT_LIMIT = 2000
# Distance from the quartiles to the outlier fences, as a multiple of the interquartile range.
IQR_MULTIPLIER = Decimal("1.5")

_QUARTILES = {"q1": Decimal("0.25"), "median": Decimal("0.50"), "q3": Decimal("0.75")}


def amount_aggregates() -> list[Column]:
    """Return aggregate expressions for the mean, minimum and maximum amount."""
    return [
        measures.rounded_mean(F.col("amt"), 2)
        .cast("decimal(10,2)")
        .alias("avg_amount"),
        F.min("amt").alias("min_amount"),
        F.max("amt").alias("max_amount"),
    ]


def amount_stats(payments: DataFrame) -> DataFrame:
    """Compute :func:`amount_aggregates` per label, with null labels as their own group."""
    return payments.groupBy("is_fraud").agg(*amount_aggregates())


def fraud_rate_by_band(
    payments: DataFrame, band_width: int = 50, amount_limit: int = CHART_AMOUNT_LIMIT
) -> DataFrame:
    """Compute the fraud rate per ``band_width`` dollars; the ``amount_limit`` band is open-ended."""
    amount = F.col("amt")
    band = F.when(amount >= amount_limit, amount_limit).otherwise(
        F.floor(amount / band_width) * band_width
    )
    return fraud_rate(payments, band.cast("long").alias("band_start"))


class BoxPlot:
    """Exact box plot statistics per label, for labelled payments below ``amount_limit``.

    Quartiles are computed from cumulative counts of distinct amounts and kept as decimals, so
    rounding never turns an amount that lies exactly on a fence into an outlier.
    """

    def __init__(
        self,
        payments: DataFrame,
        amount_limit: int = CHART_AMOUNT_LIMIT,
        iqr_multiplier: Decimal = IQR_MULTIPLIER,
    ):
        self._plotted = payments.filter(
            F.col("is_fraud").isNotNull() & (F.col("amt") < amount_limit)
        )
        counts_df = self._plotted.groupBy("is_fraud", "amt").agg(
            F.count("*").alias("payments")
        )
        ordered_groups = OrderedGroups.all_large(counts_df, ["is_fraud"], ["amt"])
        margin = (F.col("q3") - F.col("q1")) * F.lit(iqr_multiplier)
        quartiles_df = (
            ordered_groups.with_running_sums("payments")
            .groupBy("is_fraud")
            .agg(
                *(
                    _quantile(probability).alias(name)
                    for name, probability in _QUARTILES.items()
                )
            )
            .withColumns(
                {"low_fence": F.col("q1") - margin, "high_fence": F.col("q3") + margin}
            )
        )
        self._counts = ordered_groups.rows
        self._boxes = F.broadcast(quartiles_df)  # Safe to broadcast: at most two rows.
        self._inside = F.col("amt").between(F.col("low_fence"), F.col("high_fence"))

    def stats(self) -> DataFrame:
        """Return the payment count, quartiles, whisker ends and outlier count per label."""
        inlier_amount = F.when(self._inside, F.col("amt"))
        stats_df = (
            self._counts.join(self._boxes, "is_fraud")
            .groupBy("is_fraud", *_QUARTILES)
            .agg(
                F.sum("payments").alias("n"),
                F.least(F.min(inlier_amount), F.col("q1")).alias("whisker_low"),
                F.greatest(F.max(inlier_amount), F.col("q3")).alias("whisker_high"),
                F.sum(F.when(self._inside, 0).otherwise(F.col("payments"))).alias(
                    "n_outliers"
                ),
            )
        )
        amount_cols = [*_QUARTILES, "whisker_low", "whisker_high"]
        return stats_df.select(
            "is_fraud",
            "n",
            *(F.col(name).cast("double") for name in amount_cols),
            "n_outliers"
        )

    def outliers(self) -> DataFrame:
        """Return the payments strictly outside their label's fences."""
        outliers_df = self._plotted.join(self._boxes, "is_fraud").filter(~self._inside)
        return outliers_df.select("trans_num", "is_fraud", "amt")


def _quantile(probability: Decimal) -> Column:
    """Aggregate cumulative counts to interpolate the amount at rank ``probability * (n - 1)``."""
    position = (F.col("payments_total") - 1) * F.lit(probability)

    def get_amount_at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("payments_before") <= rank, F.col("amt")))

    lower = get_amount_at_rank(F.floor(position))
    upper = get_amount_at_rank(F.ceil(position))
    fraction = F.max(position - F.floor(position)).cast("decimal(2,2)")
    return lower + (upper - lower) * fraction
