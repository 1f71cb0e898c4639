"""Per-key state for an incremental job, stored in the job's published output versions."""

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlens.session import create_small_df
from cardlens.sources.folders import Folder, VersionedOutput

ROWS_PER_BUCKET = 1_000_000

# Spark's limit on the number of buckets per table.
_MAX_BUCKETS = 100_000
# Data source option that controls glob expansion in a table's location.
_WILDCARDS = "__globPaths__"


@dataclass(frozen=True)
class KeyedState:
    """A state store keyed by ``key``, where ``fold`` drops superseded rows during compaction.

    Large state parts are bucketed by key. A batch then reads only the buckets containing its keys,
    and the join shuffles the batch rather than the state.

    Parts are compacted on a binary-counter schedule: version 12 covers versions 9 to 12, version 8
    covers 1 to 8, and version 0 is never merged. After ``n`` batches there are about ``log n``
    parts to read, and each row has been rewritten at most that many times.
    """

    versions: VersionedOutput
    name: str
    schema: StructType
    key: str
    fold: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def recall(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Look up the state stored before ``version`` for the keys in ``batch_df``.

        The result may include superseded rows. ``batch_df`` should be stored or checkpointed, with
        about one row per key.
        """
        keys_df = batch_df.select(self.key)
        batch_size = batch_df.count()
        state_df = create_small_df(batch_df.sparkSession, [], self.schema)
        for part, max_rows in self._parts(version - 1):
            if _compute_bucket_count(max_rows) > _compute_bucket_count(batch_size):
                part_df = self._touched_buckets(
                    part, _compute_bucket_count(max_rows), keys_df
                )
            else:
                part_df = part.read("", self.schema)
            state_df = state_df.unionByName(
                part_df.join(keys_df, self.key, "left_semi")
            )
        return state_df

    def remember(self, batch_df: DataFrame, version: int, staging: Folder) -> None:
        """Write ``batch_df`` as state for ``version``, merging any parts due for compaction."""
        parts = self._parts(version - 1, after=version & (version - 1))
        part_dfs = [part.read("", self.schema) for part, _ in parts]
        df = reduce(
            DataFrame.unionByName, part_dfs, batch_df.select(*self.schema.names)
        )
        row_count = df.count()
        df = self.fold(df) if part_dfs else df
        num_buckets = _compute_bucket_count(row_count)
        target_path = (staging / self.name / f"up-to-{row_count}").qualified_path()
        if num_buckets == 1:
            df.write.parquet(target_path)
            return
        with _external_table(df.sparkSession) as table_name:
            writer = df.repartition(num_buckets, self.key).write.bucketBy(
                num_buckets, self.key
            )
            writer = writer.sortBy(self.key).option(_WILDCARDS, False)
            writer.saveAsTable(table_name, format="parquet", path=target_path)

    def _parts(self, last: int, after: int = -1) -> Iterator[tuple[Folder, int]]:
        """Yield the parts covering versions ``(after, last]``, each with its maximum row count."""
        while last > after:
            folder = self.versions[last] / self.name
            (part,) = folder.names()
            yield folder / part, int(part.removeprefix("up-to-"))
            last = last & (last - 1) if last else -1

    def _touched_buckets(
        self, part: Folder, num_buckets: int, keys_df: DataFrame
    ) -> DataFrame:
        spark = keys_df.sparkSession
        location = part.qualified_path().replace("\\", "\\\\").replace("'", "\\'")
        with _external_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet "
                f"OPTIONS ('{_WILDCARDS}' false) "
                f"CLUSTERED BY ({self.key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
            )
            part_df = spark.table(table_name)
        bucket_ids = (
            keys_df.select(F.pmod(F.hash(self.key), num_buckets)).distinct().collect()
        )
        # Spark suffixes each file name with its bucket id, and uses this filter to prune files.
        file_bucket_id = F.regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast(
            "int"
        )
        return part_df.filter(
            file_bucket_id.isin([bucket_id for (bucket_id,) in bucket_ids])
        )


def _compute_bucket_count(rows: int) -> int:
    return min(_MAX_BUCKETS, max(1, math.ceil(rows / ROWS_PER_BUCKET)))


@contextmanager
def _external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique catalog table name and drop the table on exit.

    Only catalog tables can be bucketed. The caller must create the table with an explicit location
    so that dropping it preserves its files.
    """
    name = f"cardlens_state_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
