"""Tests for table storage, merges, exports and database reads."""

import random
from datetime import datetime
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardlens import schema
from cardlens.errors import SchemaMismatchError
from cardlens.functions import clock
from cardlens.operators import rates
from cardlens.plans import feed_merge
from cardlens.plans.export import export_report
from cardlens.plans.rate_refresh import MonthlyRates
from cardlens.session import create_small_df
from cardlens.sources.folders import Folder
from cardlens.sources.payments_table import PaymentsTable
from cardlens.sources.tables import FEED, PAYMENTS
from cardlens.streaming.replay import split_into_batches
from tests.builders import (
    assert_same_rows,
    collect_column,
    feed,
    payments,
    collect_rows,
)


@pytest.fixture
def table(spark, tmp_path):
    return PaymentsTable(spark, str(tmp_path / "table [100%]"))


def test_publish_rejects_existing_version(spark, output):
    with output.publish(0) as staging:
        staging.write("numbers", spark.range(1))
    with pytest.raises(FileExistsError), output.publish(0) as staging:
        staging.write("numbers", spark.range(5))
    assert output.latest().read("numbers").count() == 1


def test_append_preserves_duplicates_and_existing_files(spark, table):
    df = payments(spark, {})
    table.append(df)
    existing_files = set(table.read().inputFiles())
    table.append(df.select(*reversed(df.columns)))
    assert collect_rows(table.read()) == collect_rows(df) * 2
    assert existing_files < set(table.read().inputFiles())


def test_append_rejects_schema_mismatch(spark, table):
    df = payments(spark, {})
    wrong_type_df = df.withColumn("cc_num", F.col("cc_num").cast("double"))
    for batch_df in (df.drop("zip"), df.withColumn("extra", F.lit(1)), wrong_type_df):
        with pytest.raises(SchemaMismatchError):
            table.append(batch_df)
    assert table.read().isEmpty()


class TestMerge:
    @pytest.fixture
    def deliveries(self, spark, table):
        ids = ["fixed", "fixed", "kept", "kept", None]
        table.append(
            payments(spark, *({"trans_num": trans_num, "amt": 1} for trans_num in ids))
        )
        updates = [("fixed", 2), ("new", 3), ("fixed", None), (None, 4)]
        return feed(
            spark, *({"trans_num": trans_num, "amt": amt} for trans_num, amt in updates)
        )

    def test_upsert_keeps_latest_delivery_and_is_idempotent(
        self, spark, table, deliveries, any_size
    ):
        expected = [("fixed", None), ("new", 3), ("kept", 1), ("kept", 1), (None, 1)]
        version = feed_merge.upsert_feed(deliveries, table)
        assert_same_rows(collect_rows(table.read(), "trans_num", "amt"), expected)
        assert collect_rows(
            version.read(feed_merge.MERGE_COUNTS_TABLE), "added", "replaced"
        ) == [(1, 1)]
        assert collect_column(
            version.read(feed_merge.MISSING_ID_TABLE), "delivery_id"
        ) == [3]

        feed_merge.upsert_feed(deliveries, table)
        table.append(payments(spark, {"trans_num": "later", "amt": 5}))
        assert_same_rows(
            collect_rows(table.read(), "trans_num", "amt"), [*expected, ("later", 5)]
        )

    def test_sparse_updates_write_only_feed_rows(self, spark, table):
        table.append(payments(spark, *[{}] * 2_000).repartition(8))
        updates_df = feed(
            spark, *({"trans_num": f"t{n}", "amt": 0} for n in range(0, 2_000, 100))
        )
        files = Path(feed_merge.upsert_feed(updates_df, table).path).rglob("*.parquet")
        assert sum(pq.read_metadata(file).num_rows for file in files) == 20 + 1
        assert_same_rows(table.read().groupBy("amt").count(), [(0, 20), (10, 1_980)])

    def test_compaction_preserves_rows_and_time_travel(self, spark, table, deliveries):
        original_rows = collect_rows(table.read())
        feed_merge.upsert_feed(deliveries, table)
        table.append(payments(spark, {"trans_num": "fixed", "amt": 7}))
        merged_rows = collect_rows(table.read())
        table.compact()
        assert len(merged_rows) == 6 and all(
            "compacted" in file for file in table.read().inputFiles()
        )
        assert_same_rows(table.read(), merged_rows)
        assert_same_rows(table.read(as_of=0), original_rows)
        feed_merge.upsert_feed(feed(spark, {"trans_num": "fixed", "amt": 8}), table)
        assert collect_column(table.read().filter("trans_num = 'fixed'"), "amt") == [8]

    def test_upsert_and_read_scan_for_hot_ids_once(
        self, spark, table, deliveries, as_if_large, monkeypatch
    ):
        stored_files = set(table.read().inputFiles())
        df_class = type(spark.range(0))
        scans = []

        def track_scans(action):
            return lambda df: scans.append(set(df.inputFiles())) or action(df)

        for action_name in ("count", "collect"):
            monkeypatch.setattr(
                df_class, action_name, track_scans(getattr(df_class, action_name))
            )
        feed_merge.upsert_feed(deliveries, table)
        merged_df = table.read()
        # One scan detects hot IDs and the other counts the replaced payments.
        assert sum(stored_files <= files for files in scans) == 2
        expected = [("fixed", None), ("new", 3), ("kept", 1), ("kept", 1), (None, 1)]
        assert_same_rows(collect_rows(merged_df, "trans_num", "amt"), expected)

    def test_hot_ids_update_after_append_and_compaction(
        self, spark, table, as_if_large
    ):
        assert table.hot_ids() == []
        table.append(
            payments(spark, *[{"trans_num": "hot"}] * 50, {"trans_num": "rare"})
        )
        version = feed_merge.upsert_feed(feed(spark, {"trans_num": "hot"}), table)
        assert collect_rows(
            version.read(feed_merge.MERGE_COUNTS_TABLE), "added", "replaced"
        ) == [(0, 1)]
        table.append(payments(spark, *[{"trans_num": None}] * 50))
        assert set(table.hot_ids()) == {"hot", None} and table.hot_ids(as_of=1) == [
            "hot"
        ]
        version = feed_merge.upsert_feed(feed(spark), table)
        assert collect_rows(
            version.read(feed_merge.MERGE_COUNTS_TABLE), "added", "replaced"
        ) == [(0, 0)]
        counts_df = table.read().groupBy("trans_num").count()
        assert_same_rows(counts_df, [("hot", 1), ("rare", 1), (None, 50)])
        table.compact()
        assert table.hot_ids() == [None]

    def test_interrupted_upsert_leaves_table_unchanged(
        self, table, deliveries, monkeypatch
    ):
        original_rows = collect_rows(table.read())
        write_all = Folder.write_all

        def write_then_interrupt(folder, tables):
            write_all(folder, tables)
            raise KeyboardInterrupt

        monkeypatch.setattr(Folder, "write_all", write_then_interrupt)
        with pytest.raises(KeyboardInterrupt):
            feed_merge.upsert_feed(deliveries, table)
        assert_same_rows(table.read(), original_rows)


def test_monthly_rates_handle_out_of_order_and_duplicate_batches(
    spark, awkward_dir, table, tmp_path, any_size
):
    payments_df = PAYMENTS.read(spark, awkward_dir)
    feed_df = FEED.read(spark, awkward_dir)
    monthly_rates = MonthlyRates(spark, str(tmp_path / "rates"))
    monthly_rates.start_from(payments_df)
    first_df, second_df, third_df = split_into_batches(feed_df, "delivery_id")
    for batch_df in (second_df, second_df, third_df, first_df):
        monthly_rates.apply(batch_df)
    table.append(payments_df)
    feed_merge.upsert_feed(feed_df, table)
    assert_same_rows(
        monthly_rates.read(),
        rates.fraud_rate(table.read(), clock.month_start(), "category"),
    )


def test_monthly_rates_drop_month_emptied_by_update(spark, tmp_path):
    monthly_rates = MonthlyRates(spark, str(tmp_path / "rates"))
    monthly_rates.start_from(payments(spark, {"is_fraud": True}))
    monthly_rates.apply(feed(spark, {"at": None, "is_fraud": None}))
    assert collect_rows(monthly_rates.read()) == [(None, "fuel", 1, 0, 0)]


def test_export_preserves_strings_and_overwrites_previous_export(spark, output):
    special_strings = [
        "".join(chars) for chars in product('",\\ \r\n\0#\ufeff', repeat=3)
    ]
    strings = [None, "", '""', '"', " ", "NULL", "\\N", "😀", *special_strings]
    rows = zip(strings, random.Random(2).sample(strings, len(strings)))
    timestamp = datetime(2023, 3, 12, 2, 30, 0, 123456)
    report_df = create_small_df(spark, rows, "a string, b string").select(
        "*", clock.wall_clock(timestamp)
    )
    export_report(report_df.limit(1), output)
    for exported_df in export_report(report_df, output).values():
        assert_same_rows(exported_df, report_df)


@pytest.fixture(scope="module")
def stored(spark, awkward_dir):
    return PAYMENTS.read(spark, awkward_dir)
