"""Streaming fraud scoring for the payment feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType

from cardlens import schema
from cardlens.models.features import FEATURE_INPUTS
from cardlens.models.scorer import Scorer
from cardlens.plans.feed_merge import get_first_deliveries
from cardlens.session import pin
from cardlens.sources.folders import Folder
from cardlens.sources.keyed_state import KeyedState
from cardlens.streaming.job import StreamJob

_SCORES_TABLE = "scores"
_SCORE_SCHEMA = schema.struct_of(
    trans_num=StringType(),
    delivery_id=LongType(),
    is_fraud=BooleanType(),
    scored=BooleanType(),
    fraud_probability=DoubleType(),
    prediction=BooleanType(),
)
_SEEN_ID_SCHEMA = schema.struct_of(trans_num=StringType())


class FraudScoring(StreamJob):
    """Scores the first delivery of each payment id and drops duplicates, however late they arrive.

    The deduplication state holds only payment ids. ``dropDuplicates`` would do the same, but would
    keep an arbitrary delivery within a batch and shuffle all duplicates of an id to one task.
    """

    input_schema = schema.FEED

    def __init__(self, spark: SparkSession, inbox: str, output: str, scorer: Scorer):
        super().__init__(spark, inbox, output)
        self.scorer = scorer

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("trans_num", "delivery_id", *FEATURE_INPUTS, "is_fraud")

    def write_batch(self, batch_df: DataFrame, batch_id: int, staging: Folder) -> None:
        seen_ids = KeyedState(self.versions, "seen_ids", _SEEN_ID_SCHEMA, "trans_num")
        deduped_df = pin(get_first_deliveries(batch_df))
        new_df = deduped_df.join(
            seen_ids.recall(deduped_df, batch_id), "trans_num", "left_anti"
        )
        scores = staging.write(
            _SCORES_TABLE, self.scorer.score(new_df, keep=["trans_num", "delivery_id"])
        )
        seen_ids.remember(scores, batch_id, staging)

    def read(self) -> DataFrame:
        return self.versions.read_all(_SCORES_TABLE, _SCORE_SCHEMA)
