"""Streaming fraud rate aggregations.

Payments can arrive weeks late and must still be counted, so there is no watermark. State grows
only with the number of categories or hourly windows, not with the number of payments.
"""

from pyspark.sql import DataFrame

from cardlens import schema
from cardlens.functions import clock, measures
from cardlens.operators.rates import fraud_rate
from cardlens.sources.folders import Folder
from cardlens.streaming.job import StreamJob

_RATES_TABLE = "rates"


class _StreamingRates(StreamJob):
    input_schema = schema.PAYMENTS

    def settings(self) -> dict[str, str]:
        """Use one partition per core: the state is small and each batch commits every partition."""
        return {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }

    def read(self) -> DataFrame:
        return self.versions.latest().read(_RATES_TABLE)


class CategoryRates(_StreamingRates):
    """Publishes the fraud rate of every category after each batch."""

    output_mode = "complete"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return fraud_rate(stream_df, "category")

    def write_batch(self, batch_df: DataFrame, batch_id: int, staging: Folder) -> None:
        staging.write(_RATES_TABLE, batch_df.hint("rebalance"))


class HourlyWindows(_StreamingRates):
    """Upserts hourly payment, fraud and loss totals; late payments update earlier windows."""

    output_mode = "update"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.dropna(subset=schema.PAID_AT)
            .groupBy(clock.hour_start().alias("window_start"))
            .agg(*measures.fraud_rate_aggregates(), measures.fraud_amount())
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int, staging: Folder) -> None:
        hourly_df = updates_df = staging.write(
            "changed_hours", batch_df.hint("rebalance")
        )
        if batch_id > 0:
            previous_df = self.versions[batch_id - 1].read(
                _RATES_TABLE, updates_df.schema
            )
            hourly_df = previous_df.join(
                updates_df, "window_start", "anti"
            ).unionByName(updates_df)
        staging.write(_RATES_TABLE, hourly_df.hint("rebalance"))
