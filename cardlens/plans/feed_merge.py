"""Upsert a feed of new and corrected payments into the payments table."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens import schema
from cardlens.operators.skew import skew_aware_join
from cardlens.session import create_small_df
from cardlens.sources.folders import Folder
from cardlens.sources.payments_table import CORRECTIONS, PaymentsTable

log = logging.getLogger(__name__)

MISSING_ID_TABLE = "deliveries_without_id"
MERGE_COUNTS_TABLE = "merge_counts"


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest delivery for each non-null payment id."""
    return _deduplicate_by_id(feed, F.desc("delivery_id"))


def get_first_deliveries(feed: DataFrame) -> DataFrame:
    """Return the first delivery for each non-null payment id."""
    return _deduplicate_by_id(feed, F.asc("delivery_id"))


def _deduplicate_by_id(feed: DataFrame, order_by: Column) -> DataFrame:
    """Keep the first row for each non-null payment id, sorted by ``order_by``.

    Spark also applies the row number filter before the shuffle, so each task emits one row per id.
    """
    return (
        feed.filter(F.col("trans_num").isNotNull())
        .withColumn(
            "turn",
            F.row_number().over(Window.partitionBy("trans_num").orderBy(order_by)),
        )
        .filter(F.col("turn") == 1)
        .drop("turn")
    )


def upsert_feed(feed: DataFrame, table: PaymentsTable) -> Folder:
    """Upsert the latest delivery for each payment id, replacing all stored rows with that id.

    Uses merge-on-read: only the latest deliveries are written and only the table's ids are read.
    Replaced rows are filtered out at read time until the table is compacted. The result is a new
    version, so an interrupted merge leaves the previous one readable. Returns the new version,
    which also contains the deliveries with a null id and the merge counts.
    """
    feed = schema.validate_schema(feed, schema.FEED)
    existing_ids = table.read().select("trans_num")
    with table.versions.publish() as staging:
        upserts = staging.write(
            CORRECTIONS, get_latest_deliveries(feed).select(*schema.PAYMENTS.names)
        )
        incoming_ids = upserts.select("trans_num")
        matched_ids = skew_aware_join(
            existing_ids, incoming_ids, "trans_num", "left_semi", find_hot=table.hot_ids
        )
        n_updated = matched_ids.distinct().count()
        n_inserted = upserts.count() - n_updated
        staging.write_all(
            {
                MISSING_ID_TABLE: feed.filter(F.col("trans_num").isNull()),
                MERGE_COUNTS_TABLE: create_small_df(
                    table.spark, [(n_inserted, n_updated)], "added long, replaced long"
                ),
            }
        )
    log.info("merged the feed: %d payments added, %d replaced", n_inserted, n_updated)
    return table.versions.latest()
