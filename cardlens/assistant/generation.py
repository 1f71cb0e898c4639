"""Batch inference: send a DataFrame of prompts to a hosted model from the executors."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from cardlens import schema
from cardlens.assistant.answers import Responder
from cardlens.assistant.audit import with_safety_checks
from cardlens.assistant.client import ANSWERED, RetryingClient, ReplayClient
from cardlens.assistant.prompts import PromptBuilder
from cardlens.errors import require_count
from cardlens.operators.skew import skew_aware_join
from cardlens.sources.folders import VersionedOutput, scratch_folder

GENERATED_SQL_TABLE = "generated_sql"

_RESPONSES_TABLE = "replies"
_CALL_RESULT_SCHEMA = schema.struct_of(
    response=StringType(),
    call_status=StringType(),
    calls=LongType(),
    complaint=StringType(),
    request_hash=StringType(),
)


@dataclass(frozen=True)
class ModelResponder:
    """Sends prompts to the model with up to ``tasks * calls_per_task`` concurrent calls.

    ``tasks`` defaults to Spark's default parallelism. Calls are slow and costly, so responses are
    cached in ``store`` and an answered prompt is never resent. Results are persisted in batches to
    limit the work lost if the job is interrupted.

    A rejection or repeated unavailability fails only the affected prompt. If the quota stays
    exhausted or the API key is rejected, the partial results are persisted and the error is raised;
    a rerun sends only the unanswered prompts.
    """

    client: RetryingClient
    store: VersionedOutput
    tasks: int | None = None
    calls_per_task: int = 4
    prompts_per_task: int = 2_000

    def __call__(self, prompts: DataFrame) -> DataFrame:
        """Add ``response`` (null if none was received), ``call_status``, ``calls`` and ``complaint``."""
        hashed_df = prompts.withColumn(
            "request_hash", F.sha2(F.concat(*self.client.inputs), 256)
        )
        prior_versions = self.store.numbers()
        cached_df = self.store.read_all(_RESPONSES_TABLE, _CALL_RESULT_SCHEMA).where(
            F.col("call_status") == ANSWERED
        )
        distinct_df = hashed_df.select("request_hash", *self.client.inputs).distinct()
        self._ask(distinct_df.join(cached_df, "request_hash", "anti"))
        new_df = self.store.read_all(
            _RESPONSES_TABLE,
            _CALL_RESULT_SCHEMA,
            self.store.numbers()[len(prior_versions) :],
        )
        return skew_aware_join(
            hashed_df, cached_df.unionByName(new_df), "request_hash"
        ).drop("request_hash")

    def _ask(self, requests: DataFrame) -> None:
        """Send requests in batches, staging them sorted by hash so each batch reads only its range."""
        spark = self.store.spark
        num_tasks = self.tasks or spark.sparkContext.defaultParallelism
        normalized_hash = F.shiftrightunsigned(F.xxhash64("request_hash"), 11) / 2**53
        sorted_df = requests.withColumn("turn", normalized_hash).orderBy("turn")
        with scratch_folder(spark, "prompts") as scratch:
            queue_df = scratch.write("queue", sorted_df)
            request_count = queue_df.count()
            num_batches = math.ceil(request_count / (num_tasks * self.prompts_per_task))
            sent_count = 0
            for batch_index in range(num_batches):
                lower_bound, upper_bound = (
                    batch_index / num_batches,
                    (batch_index + 1) / num_batches,
                )
                batch_df = queue_df.where(
                    (F.col("turn") >= lower_bound) & (F.col("turn") < upper_bound)
                )
                sent_count += self._send(batch_df.repartition(num_tasks))
        require_count("the replies", sent_count, request_count)

    def _send(self, requests: DataFrame) -> int:
        client, threads = self.client, self.calls_per_task
        results_df = requests.mapInPandas(
            lambda batches: client.ask_all(batches, threads), _CALL_RESULT_SCHEMA
        )
        with self.store.publish() as staging:
            by_status = staging.write(_RESPONSES_TABLE, results_df).groupBy(
                "call_status"
            )
            status_summary = by_status.agg(F.count("*"), F.max("complaint")).collect()
        for status, _, error_message in status_summary:
            if status in client.stoppers:
                raise client.stoppers[status](
                    f"{error_message}; the replies so far are stored"
                )
        return sum(count for _, count, _ in status_summary)


def make_replay_responder(calls: DataFrame, store: VersionedOutput) -> Responder:
    """Build a responder that replays the recorded ``calls`` for each ``question_id`` in order."""
    client = ReplayClient()
    call_number = F.row_number().over(
        Window.partitionBy("question_id").orderBy("call_id")
    )
    sorted_calls = F.array_sort(F.collect_list(F.struct("turn", "outcome", "response")))
    recordings_df = (
        calls.distinct()
        .withColumn("turn", call_number)
        .where(F.col("turn") <= client.max_calls)
        .groupBy("question_id")
        .agg(F.to_json(sorted_calls).alias("recording"))
    )

    def respond(prompts: DataFrame) -> DataFrame:
        requests_df = prompts.join(recordings_df, "question_id", "left").fillna(
            {"recording": "[]"}
        )
        return ModelResponder(client, store)(requests_df).drop("recording")

    return respond


def generate_sql(
    questions: DataFrame,
    prompt_builder: PromptBuilder,
    responder: Responder,
    output: VersionedOutput,
) -> DataFrame:
    """Generate and publish cleaned, safety-checked SQL for each question without executing it."""
    prompts_df = prompt_builder.first_tries(questions).select(
        "question_id", "attempt", "prompt"
    )
    generated_df = with_safety_checks(responder(prompts_df)).drop("attempt", "prompt")
    with output.publish() as staging:
        staging.write(GENERATED_SQL_TABLE, generated_df)
    return output.latest().read(GENERATED_SQL_TABLE, generated_df.schema)
