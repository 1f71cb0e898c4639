"""Streaming detection of spending spikes in the payment feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cardlens import schema
from cardlens.operators.ordered import OrderedGroups
from cardlens.operators.timelines import is_spike
from cardlens.schema import PAID_AT
from cardlens.session import pin
from cardlens.sources.folders import Folder
from cardlens.sources.keyed_state import KeyedState
from cardlens.streaming.job import StreamJob


def _select_feed_fields(*names: str) -> StructType:
    return StructType([schema.FEED[name] for name in names])


_ALERTS_TABLE = "alerts"
_DELIVERY_SCHEMA = _select_feed_fields(
    "delivery_id", "cc_num", "trans_num", PAID_AT, "amt"
)
_ALERT_SCHEMA = StructType(
    [*_DELIVERY_SCHEMA, StructField("prev_amt", schema.PAYMENT_TYPES["amt"])]
)

_PAYMENT_SCHEMA = _select_feed_fields(PAID_AT, "delivery_id", "amt")
_CARD_STATE_SCHEMA = _select_feed_fields("cc_num").add("payment", _PAYMENT_SCHEMA)


class SpikeAlerts(StreamJob):
    """Emits an alert when a payment's amount spikes relative to the card's previous payment.

    Deliveries must arrive in ``delivery_id`` order. A delivery whose event time is before that of
    an earlier delivery for the same card is ignored, so a card's previous payment is always the
    latest by event time and delivery id.

    That payment is stored per card in a state table because a stateful operator would shuffle all
    deliveries for a hot key to a single task.
    """

    input_schema = schema.FEED

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropna(subset=["cc_num", PAID_AT]).select(
            *_DELIVERY_SCHEMA.names, F.struct(*_PAYMENT_SCHEMA.names).alias("payment")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int, staging: Folder) -> None:
        state = KeyedState(
            self.versions,
            "latest_payments",
            _CARD_STATE_SCHEMA,
            "cc_num",
            _get_latest_payment_per_card,
        )
        latest_df = pin(_get_latest_payment_per_card(batch_df))
        state.remember(latest_df, batch_id, staging)
        staging.write(
            _ALERTS_TABLE,
            _detect_spikes(batch_df, pin(state.recall(latest_df, batch_id))),
        )

    def read(self) -> DataFrame:
        return self.versions.read_all(_ALERTS_TABLE, _ALERT_SCHEMA)


def _get_latest_payment_per_card(payments: DataFrame) -> DataFrame:
    return payments.groupBy("cc_num").agg(F.max("payment").alias("payment"))


def _detect_spikes(deliveries: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return spike alerts. State rows supply history but never alert, as their ``amt`` is null."""
    history_df = state_df.withColumn("delivery_id", F.col("payment.delivery_id"))
    timeline_df = deliveries.unionByName(history_df, allowMissingColumns=True)
    previous_payment = F.col("payment_before")
    return (
        OrderedGroups.mostly_small(timeline_df, "cc_num", ["delivery_id"])
        .with_running_max("payment")
        .withColumn("prev_amt", previous_payment["amt"])
        .filter((F.col(PAID_AT) >= previous_payment[PAID_AT]) & is_spike())
        .select(*_ALERT_SCHEMA.names)
    )
