"""Batch scoring of payment deliveries with a saved model."""

from pyspark.sql import DataFrame

from cardlens.models.scorer import Scorer
from cardlens.sources.folders import VersionedOutput

SCORES_TABLE = "scores"


def score_deliveries(
    deliveries: DataFrame, scorer: Scorer, output: VersionedOutput
) -> DataFrame:
    """Score every delivery, including redeliveries, then publish and return the stored scores."""
    scores = scorer.score(deliveries, keep=["delivery_id", "trans_num"])
    with output.publish() as staging:
        staging.write(SCORES_TABLE, scores)
    return output.latest().read(SCORES_TABLE, scores.schema)
