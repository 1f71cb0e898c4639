"""Test that forest training partitions stay bounded at any input size, using synthetic data."""

import pytest
from pyspark.sql import functions as F

from cardlens.models import classifiers
from cardlens.models.classifiers import TrainingSet
from cardlens.models.features import FeatureEncoder
from cardlens.queries import streams
from cardlens.sources import tables
from tests.awkward_tables import write_table
from tests.builders import NOON, DEFAULT_PAYMENT, RUN_DATE, collect_column, collect_rows

ROWS_PER_TASK = 100


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write 300 payments, 250 of them in May. All legitimate payments have identical features."""
    directory = tmp_path_factory.mktemp("layout")
    rows = [
        DEFAULT_PAYMENT
        | {"idx": i, "trans_num": f"t{i}"}
        | {"trans_date_trans_time": NOON if i < 250 else NOON.replace(month=8)}
        | ({"amt": 500 + i, "is_fraud": True} if i % 3 == 0 else {})
        for i in range(300)
    ]
    write_table(directory, tables.PAYMENTS, rows)
    deliveries = [
        {"delivery_id": row["idx"], "received_at": NOON, **row} for row in rows[:9]
    ]
    write_table(directory, tables.FEED, deliveries)
    return str(directory)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(
        classifiers, "_MAX_ROW_TREES_PER_PARTITION", 100 * ROWS_PER_TASK
    )


@pytest.mark.parametrize(
    ("query", "n_train"),
    [
        (streams.stream_fraud_scoring, 240),
    ],
)
def test_forest_fits_all_training_rows_in_bounded_partitions(
    spark, data_dir, monkeypatch, query, n_train
):
    partition_sizes = []
    original_fit = classifiers.RandomForestClassifier.fit

    def fit_spy(estimator, df):
        partition_sizes.extend(
            collect_column(df.groupBy(F.spark_partition_id()).count(), "count")
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(classifiers.RandomForestClassifier, "fit", fit_spy)
    assert not query(spark, data_dir).isEmpty()
    assert sum(partition_sizes) == n_train and max(partition_sizes) <= ROWS_PER_TASK


def test_training_partitions_are_independent_of_input_partitioning(spark, data_dir):
    payments_df = tables.PAYMENTS.read(spark, data_dir)
    features_df = FeatureEncoder.fit(payments_df, RUN_DATE).encode(payments_df)
    first_df, second_df = (
        TrainingSet.of(input_df, 2)
        .for_trees(100)
        .rows.withColumn("task", F.spark_partition_id())
        for input_df in (
            features_df,
            features_df.repartition(7).sortWithinPartitions(F.desc("amt")),
        )
    )
    assert collect_rows(first_df) == collect_rows(second_df)
    assert set(collect_column(first_df, "task")) == {0, 1, 2, 3}
