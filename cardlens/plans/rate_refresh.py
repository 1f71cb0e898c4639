"""Incrementally update monthly fraud rates per category without rescanning the payments table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from cardlens import schema
from cardlens.functions import clock, measures
from cardlens.plans.feed_merge import get_latest_deliveries
from cardlens.session import pin
from cardlens.sources.folders import VersionedOutput
from cardlens.sources.keyed_state import KeyedState

_SUMMARY_TABLE = "summary"
_CONTRIBUTION_SCHEMA = schema.struct_of(
    trans_num=StringType(),
    delivery_id=LongType(),
    month=DateType(),
    category=StringType(),
    total=LongType(),
    fraud_count=LongType(),
)


class MonthlyRates:
    """A materialized monthly summary that tracks each payment id's contribution.

    A correction retracts the id's previous contribution and adds the new one. Each contribution
    records its delivery id and is replaced only by a newer delivery, so batches may be replayed,
    overlap or arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.versions = VersionedOutput(spark, path)
        self._shares = KeyedState(
            self.versions,
            "shares",
            _CONTRIBUTION_SCHEMA,
            "trans_num",
            _get_latest_contributions,
        )

    def read(self) -> DataFrame:
        """Return the payment count, fraud count and fraud rate per month and category."""
        return self.versions.latest().read(_SUMMARY_TABLE)

    def start_from(self, payments: DataFrame) -> None:
        """Write the initial summary.

        Initial contributions have a null delivery id, so any delivery supersedes them.
        """
        contributions = payments.groupBy(
            "trans_num", clock.month_start(), "category"
        ).agg(measures.total(), measures.fraud_count())
        contributions = pin(
            contributions.withColumn("delivery_id", F.lit(None).cast("long"))
        )
        with self.versions.publish(0) as staging:
            staging.write(_SUMMARY_TABLE, _aggregate_contributions(contributions))
            self._shares.remember(contributions, 0, staging)

    def apply(self, deliveries: DataFrame) -> None:
        """Update the summary with a batch of feed deliveries."""
        incoming = pin(
            get_latest_deliveries(deliveries).select(
                "trans_num",
                "delivery_id",
                clock.month_start(),
                "category",
                F.lit(1).cast("long").alias("total"),
                F.col("is_fraud").eqNullSafe(True).cast("long").alias("fraud_count"),
            )
        )
        next_version = len(self.versions.numbers())
        deltas = pin(
            _compute_deltas(self._shares.recall(incoming, next_version), incoming)
        )
        signed_deltas = deltas.withColumns(
            {name: F.col(name) * F.col("sign") for name in ("total", "fraud_count")}
        )
        summary = _aggregate_contributions(
            self.read().unionByName(signed_deltas, allowMissingColumns=True)
        )
        with self.versions.publish(next_version) as staging:
            staging.write(_SUMMARY_TABLE, summary)
            self._shares.remember(
                deltas.filter(F.col("sign") > 0), next_version, staging
            )


def _get_latest_contributions(shares: DataFrame) -> DataFrame:
    recency_window = Window.partitionBy("trans_num").orderBy(
        F.desc_nulls_last("delivery_id")
    )
    return (
        shares.withColumn("age", F.rank().over(recency_window))
        .filter("age = 1")
        .drop("age")
    )


def _compute_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return new or updated contributions with sign 1 and those they replace with sign -1."""
    sign = F.col("sign")
    delivery_id = F.col("delivery_id")
    id_window = Window.partitionBy("trans_num")
    combined = existing.withColumn("sign", F.lit(-1)).unionByName(
        incoming.withColumn("sign", F.lit(1))
    )
    current_delivery_id = F.col("in_force")
    incoming_delivery_id = F.col("on_offer")
    return (
        combined.withColumns(
            {
                "in_force": F.max(F.when(sign < 0, delivery_id)).over(id_window),
                "on_offer": F.max(F.when(sign > 0, delivery_id)).over(id_window),
            }
        )
        .filter(
            current_delivery_id.isNull() | (incoming_delivery_id > current_delivery_id)
        )
        .filter((sign > 0) | delivery_id.eqNullSafe(current_delivery_id))
        .drop("in_force", "on_offer")
    )


def _aggregate_contributions(shares: DataFrame) -> DataFrame:
    rates = shares.groupBy("month", "category").agg(
        *measures.fraud_rate_rollup_aggregates()
    )
    return rates.filter(F.col("total") > 0)
