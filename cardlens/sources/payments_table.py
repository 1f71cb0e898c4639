"""The stored payments table, supporting appends and merge-on-read upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens import schema
from cardlens.operators.skew import find_hot_keys, skew_aware_join
from cardlens.session import pin
from cardlens.sources.folders import VERSION, VersionedOutput

# A version holds appended rows, corrections that replace all earlier rows with the same id, or a
# compacted snapshot of the whole table.
APPENDED = "payments"
CORRECTIONS = "corrections"
COMPACTED = "compacted"


class PaymentsTable:
    """Typed payments in a versioned Parquet folder, with no primary key or deduplication."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = VersionedOutput(spark, path)
        self._hot_ids: dict[tuple[int, ...], list] = {}

    def append(self, payments: DataFrame) -> None:
        """Append rows without modifying existing ones; raise on a schema mismatch."""
        validated_df = schema.validate_schema(payments, schema.PAYMENTS)
        with self.versions.publish() as staging:
            staging.write(APPENDED, validated_df)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read all payments at version ``as_of`` (default: latest); empty if nothing is stored."""
        active_versions = self._current(as_of)
        df = self._read(f"{{{COMPACTED},{APPENDED},{CORRECTIONS}}}", active_versions)
        if set(active_versions).isdisjoint(self.versions.numbers(having=CORRECTIONS)):
            return df.drop(VERSION)
        corrections_by_id = self._read(CORRECTIONS, active_versions).groupBy(
            "trans_num"
        )
        latest_versions = pin(
            corrections_by_id.agg(F.max(VERSION).alias("corrected_in"))
        )
        df = skew_aware_join(
            df, latest_versions, "trans_num", find_hot=lambda: self.hot_ids(as_of)
        )
        is_current = F.col("corrected_in").isNull() | (
            F.col(VERSION) >= F.col("corrected_in")
        )
        return df.filter(is_current).select(*schema.PAYMENTS.names)

    def hot_ids(self, as_of: int | None = None) -> list:
        """Return the skewed ids, including null, that joins should distribute across all tasks.

        Published rows are immutable and a merge adds only one row per id, so the result is cached
        and recomputed only after an append or a compaction.
        """
        merge_versions = set(self.versions.numbers(having=CORRECTIONS))
        base_versions = tuple(
            v for v in self._current(as_of) if v not in merge_versions
        )
        if base_versions not in self._hot_ids:
            df = self._read(f"{{{COMPACTED},{APPENDED}}}", list(base_versions))
            self._hot_ids[base_versions] = find_hot_keys(df, "trans_num")
        return self._hot_ids[base_versions]

    def compact(self) -> None:
        """Rewrite the table with its corrections applied so that reads avoid a join."""
        next_version = max(self.versions.numbers(), default=-1) + 1
        with self.versions.publish(next_version) as staging:
            staging.write(COMPACTED, self.read(as_of=next_version - 1))

    def _current(self, as_of: int | None) -> list[int]:
        """Return the versions active at ``as_of``: the last compaction and those after it."""
        versions = [v for v in self.versions.numbers() if as_of is None or v <= as_of]
        start_version = max(
            set(versions) & set(self.versions.numbers(having=COMPACTED)), default=0
        )
        return [v for v in versions if v >= start_version]

    def _read(self, name: str, versions: list[int]) -> DataFrame:
        return self.versions.read_numbered(name, schema.PAYMENTS, versions)


def read_payments(spark: SparkSession, path: str) -> DataFrame:
    """Read payments from ``path``, which holds either a :class:`PaymentsTable` or plain Parquet."""
    table = PaymentsTable(spark, path)
    if table.versions.numbers():
        return table.read()
    return schema.validate_schema(spark.read.parquet(path), schema.PAYMENTS)
