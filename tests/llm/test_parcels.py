"""Test that packed shuffles deliver each record exactly once using a bounded number of rows."""

import numpy as np
import pyarrow as pa
import pytest

from cardlens.llm import parcels

RECORD_DTYPE = np.dtype([("sender", "i4"), ("to", "u8")])
BUCKETS = 100


@pytest.mark.parametrize(
    ("direct_buckets", "most_parcels"), [(BUCKETS, 10_000), (10, 1_000)]
)
def test_routes_every_record_to_target_bucket(
    spark, monkeypatch, direct_buckets, most_parcels
):
    monkeypatch.setattr(parcels, "MAX_DIRECT_BUCKETS", direct_buckets)

    def route_to_all_buckets(source_bucket, _):
        records = parcels.make_records(
            RECORD_DTYPE, to=np.arange(BUCKETS), sender=source_bucket
        )
        return parcels.route_records(records, records["to"], BUCKETS)

    def check_bucket(bucket, packed_records):
        records = np.sort(parcels.unpack_records(packed_records, RECORD_DTYPE)).tolist()
        return pa.table(
            {
                "complete": [
                    records
                    == [(source_bucket, bucket) for source_bucket in range(BUCKETS)]
                ]
            }
        )

    routed_df = parcels.apply_per_bucket(
        spark.range(BUCKETS).toDF("bucket"), route_to_all_buckets
    )
    shuffled_df = parcels.shuffle_to_buckets(routed_df, RECORD_DTYPE, BUCKETS)
    assert max(routed_df.count(), shuffled_df.count()) <= most_parcels
    assert (
        parcels.apply_per_bucket(
            shuffled_df, check_bucket, "complete boolean"
        ).collect()
        == [(True,)] * 100
    )
