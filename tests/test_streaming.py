"""Check that streaming results are independent of batch boundaries and crash points."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cardlens.models import classifiers
from cardlens.models.scorer import Scorer
from cardlens.plans.training import train_scorer
from cardlens.sources import keyed_state
from cardlens.sources.tables import CSV_LINES, FEED, PAYMENTS
from cardlens.streaming.ingest import CsvIngest
from cardlens.streaming.job import StreamJob
from cardlens.streaming.rates import CategoryRates, HourlyWindows
from cardlens.streaming.replay import split_into_batches, replay
from cardlens.streaming.scoring import FraudScoring
from cardlens.streaming.spikes import SpikeAlerts
from tests.builders import (
    NOON,
    RUN_DATE,
    assert_same_rows,
    feed,
    payments,
    collect_rows,
)


def get_stream_paths(root: Path) -> tuple[str, str]:
    return str(root / "inbox"), str(root / "output")


def append_to_inbox(job: StreamJob, df) -> None:
    df.write.mode("append").parquet(job.inbox)


def crash_after(job: StreamJob, method_name: str) -> None:
    """Run the job and inject a failure immediately after the named method returns."""
    original_method = getattr(job, method_name)

    def call_then_crash(*args):
        original_method(*args)
        raise RuntimeError("crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, method_name, call_then_crash)
        with pytest.raises(StreamingQueryException, match="crash"):
            job.catch_up()


def replay_with_crashes(df, arrival_column: str, job: StreamJob):
    """Replay the input in batches with two injected failures and return the job's output.

    One batch fails before publishing; another fails after publishing but before Spark commits it.
    """
    for batch_df, crash_point in zip(
        split_into_batches(df, arrival_column), ("write_batch", "_publish", None)
    ):
        append_to_inbox(job, batch_df)
        if crash_point:
            crash_after(job, crash_point)
        job.catch_up()
    return job.read()


def test_batches_contain_each_row_once_in_arrival_order(spark, awkward_dir):
    df = PAYMENTS.read(spark, awkward_dir).select("idx")
    batches = [
        collect_rows(batch_df) for batch_df in split_into_batches(df, "idx", batches=4)
    ]
    assert_same_rows(sum(batches, []), df)
    arrival_indices = [
        idx for batch in batches for idx in sorted(i for (i,) in batch if i is not None)
    ]
    assert arrival_indices == sorted(arrival_indices)


@pytest.mark.parametrize(
    ("job_type", "source", "arrival"),
    [
        (CategoryRates, PAYMENTS, "idx"),
        (HourlyWindows, PAYMENTS, "idx"),
        (CsvIngest, CSV_LINES, "line_no"),
        (SpikeAlerts, FEED, "delivery_id"),
    ],
)
def test_output_is_independent_of_crashes_and_batching(
    spark, awkward_dir, tmp_path, job_type, source, arrival
):
    source_df = source.read(spark, awkward_dir)
    single_batch_df = replay(
        source_df,
        arrival,
        job_type(spark, *get_stream_paths(tmp_path / "calm")),
        batches=1,
    )
    recovered_df = replay_with_crashes(
        source_df, arrival, job_type(spark, *get_stream_paths(tmp_path / "shaken"))
    )
    assert_same_rows(recovered_df, single_batch_df)


def test_every_streamed_record_is_stored_or_quarantined(spark, awkward_dir, tmp_path):
    lines_df = CSV_LINES.read(spark, awkward_dir)
    job = CsvIngest(spark, *get_stream_paths(tmp_path))
    key_columns = "file_name", "line_no"
    valid_keys = collect_rows(replay(lines_df, "line_no", job, batches=1), *key_columns)
    quarantined_keys = collect_rows(job.quarantine(), *key_columns)
    assert_same_rows(
        valid_keys + quarantined_keys,
        collect_rows(lines_df.filter("line_no > 1"), *key_columns),
    )


def test_stream_rejects_version_from_another_writer(spark, tmp_path):
    job = CategoryRates(spark, *get_stream_paths(tmp_path))
    with job.versions.publish() as staging:
        staging.write("other", spark.range(1))
    append_to_inbox(job, payments(spark, {}))
    with pytest.raises(StreamingQueryException, match="another writer"):
        job.catch_up()


def test_spike_alerts_retain_card_state_and_ignore_late_deliveries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_state, "ROWS_PER_BUCKET", 1)
    feed_df = feed(
        spark,
        {"cc_num": 1, "amt": 10},
        {"cc_num": 1, "amt": 900, "at": NOON - timedelta(seconds=1)},
        {"cc_num": 2, "amt": 10},
        {"cc_num": 1, "amt": 51},
    )
    alerts_df = replay(
        feed_df,
        "delivery_id",
        SpikeAlerts(spark, *get_stream_paths(tmp_path)),
        batches=4,
    )
    assert collect_rows(alerts_df, "delivery_id", "amt", "prev_amt") == [(3, 51, 10)]


def test_streaming_scores_match_batch_scores_for_first_deliveries(
    spark, awkward_dir, tmp_path, output
):
    fit_small_forest = partial(classifiers.fit_forest, trees=5, max_depth=4)
    payments_df = PAYMENTS.read(spark, awkward_dir)
    feed_df = FEED.read(spark, awkward_dir)
    scorer = Scorer.load(train_scorer(payments_df, RUN_DATE, output, fit_small_forest))
    job = FraudScoring(spark, *get_stream_paths(tmp_path / "stream"), scorer)
    first_ids_df = feed_df.groupBy("trans_num").agg(
        F.min("delivery_id").alias("delivery_id")
    )
    first_deliveries_df = feed_df.join(first_ids_df, ["trans_num", "delivery_id"])
    assert_same_rows(
        replay_with_crashes(feed_df, "delivery_id", job),
        scorer.score(first_deliveries_df, keep=["trans_num", "delivery_id"]),
    )
    state_files = tmp_path.rglob("seen_ids/*/*.parquet")
    assert {tuple(pq.read_schema(file).names) for file in state_files} == {
        ("trans_num",)
    }
