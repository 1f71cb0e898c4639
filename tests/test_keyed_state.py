"""Test the correctness and cost of keyed state lookups in incremental jobs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cardlens import schema
from cardlens.session import create_small_df
from cardlens.sources import keyed_state
from cardlens.sources.folders import VersionedOutput
from cardlens.sources.keyed_state import KeyedState
from tests.builders import assert_same_rows

ENTRY_SCHEMA = schema.struct_of(key=LongType(), value=LongType())


def greatest(rows):
    return rows.groupBy("key").agg(F.max("value").alias("value"))


@pytest.fixture
def state(spark, tmp_path, as_if_large, monkeypatch):
    monkeypatch.setattr(keyed_state, "ROWS_PER_BUCKET", 50)
    versions = VersionedOutput(spark, str(tmp_path / "it's [100%]"))
    return KeyedState(versions, "state", ENTRY_SCHEMA, "key", greatest)


def add(state, version, rows):
    with state.versions.publish(version) as staging_dir:
        state.remember(
            create_small_df(staging_dir.spark, rows, ENTRY_SCHEMA), version, staging_dir
        )


def test_compaction_preserves_all_keys_and_drops_superseded_rows(spark, state):
    add(state, 0, [(key, 0) for key in range(200)])
    for version in range(1, 6):
        add(state, version, [(0, version), (version, version)])
    keys_df = create_small_df(
        spark, [(0, None), (3, None), (199, None), (999, None)], ENTRY_SCHEMA
    )
    expected = [(0, 0), (3, 0), (199, 0), (0, 4), (3, 3), (0, 5)]
    assert_same_rows(state.recall(keys_df, 6), expected)
    assert state.recall(keys_df, 0).isEmpty()
    assert not spark.catalog.listTables(pattern="cardlens_state_*")


def test_lookup_prunes_buckets_and_shuffles_only_the_batch(spark, state, tmp_path):
    add(state, 0, [(key, key) for key in range(1_000)])
    keys_df = create_small_df(spark, [(7, None)], ENTRY_SCHEMA)
    bucket_id = keys_df.select(F.pmod(F.hash("key"), 20)).first()[0]
    files = list(tmp_path.rglob("part-*.parquet"))
    assert len(files) == 20
    for file in files:
        if f"_{bucket_id:05d}." not in file.name:
            # Corrupt the other buckets so the test fails if they are read.
            file.write_bytes(b"not parquet")
    state_df = state.recall(keys_df, 1)
    plan = state_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Bucketed: true" in plan
        and len(re.findall("Exchange hashpartitioning", plan)) == 1
    )
    assert_same_rows(state_df, [(7, 7)])
