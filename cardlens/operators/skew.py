"""Hot key detection, splitting and salted joins for skewed data."""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.session import get_parallelism

# Below this size, processing a group in one task is faster than splitting it.
MIN_HOT_ROWS = 20_000

# Expected sample size for the smallest hot key, enough to estimate its row count to about 10%.
_PROBES_PER_HOT_KEY = 100
_BYTES_PER_FIELD = 16
_SALT = "_salt"


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate a suitable task count for ``rows`` rows, capped at the session's parallelism."""
    return max(1, min(get_parallelism(spark), rows // MIN_HOT_ROWS))


def find_hot_keys(table: DataFrame, key: str) -> list:
    """Return the values of ``key``, including null, with over half a task's share of the rows.

    There are at most about two per task, regardless of table size. One random sample estimates
    both the per-key and total row counts; the estimate affects only partitioning, never query
    results.
    """
    max_hot_keys = 2 * get_parallelism(table.sparkSession)
    sample_fraction = min(1.0, _PROBES_PER_HOT_KEY / MIN_HOT_ROWS)
    top_counts = (
        table.select(F.col(key).alias("key"))
        .sample(sample_fraction, seed=0)
        .rollup("key")
        .agg(F.grouping("key").alias("is_total"), F.count("*").alias("rows"))
        .filter(F.col("rows") >= MIN_HOT_ROWS * sample_fraction)
        .orderBy(F.desc("is_total"), F.desc("rows"))
        .take(1 + max_hot_keys)
    )
    if not top_counts:
        return []
    total, *key_counts = top_counts
    return [row.key for row in key_counts if row.rows >= total.rows / max_hot_keys]


def split_by_hot_keys(table: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``table`` into non-hot and hot key rows; the latter is ``None`` if no key is hot."""
    hot_keys = find_hot_keys(table, key)
    if not hot_keys:
        return table, None
    is_hot = _null_safe_isin(key, hot_keys)
    return table.filter(~is_hot), table.filter(is_hot)


def _null_safe_isin(key: str, values: list) -> Column:
    column = F.col(key)
    is_match = column.isin([value for value in values if value is not None])
    return (
        column.isNull() | is_match if None in values else column.isNotNull() & is_match
    )


def skew_aware_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    find_hot: Callable[[], list] | None = None,
) -> DataFrame:
    """Join a possibly skewed ``fact_df`` to ``lookup_df``, which has one row per key.

    ``lookup_df`` is scanned for its size first, so it should be stored or pinned. If it is small,
    it is broadcast to avoid a shuffle. Otherwise both sides are shuffled, with hot keys salted
    across all tasks and their lookup rows replicated for each salt. Detecting hot keys scans
    ``fact_df``, unless the caller provides a cheaper ``find_hot`` callback.
    """
    if fits_broadcast(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), key, how)
    is_hot = _null_safe_isin(
        key, find_hot() if find_hot else find_hot_keys(fact_df, key)
    )
    num_salts = F.when(is_hot, get_parallelism(fact_df.sparkSession)).otherwise(1)
    # Unlike a random salt, the input partition ID is stable across task retries.
    salted_fact_df = fact_df.withColumn(_SALT, F.spark_partition_id() % num_salts)
    salted_lookup_df = lookup_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_fact_df.join(salted_lookup_df, [key, _SALT], how).drop(_SALT)


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a flat table's measured size is within the session's broadcast threshold."""
    row_bytes = F.lit(_BYTES_PER_FIELD * len(table.columns)).cast("long")
    for name, data_type in table.dtypes:
        if data_type in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    total_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= _broadcast_threshold(table.sparkSession)


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
