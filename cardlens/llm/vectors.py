"""Shared vector search utilities: input validation, sharded search and top-k ranking."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.frames import checkpoint_table
from cardlens.operators.skew import skew_aware_join

ROWS_PER_SHARD = 1 << 14
QUERIES_PER_TILE = 1 << 14


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, cast to doubles, for the valid rows.

    A row is valid if its id is not null and all its vector components are finite. Valid rows are
    deduplicated by id, keeping the greatest vector.
    """
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda component: F.abs(component) < float("inf"))
    return (
        vectors.filter(F.col("vec_id").isNotNull() & is_finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(embedding).alias("embedding"))
    )


def get_matrix_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension (at least 1)."""
    num_rows, dim = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return num_rows, max(dim or 0, 1)


def as_matrix(
    vectors: pa.Table | pa.RecordBatch, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and a matrix with one embedding per row, zero-padded to ``dim``."""
    components = pc.list_flatten(vectors["embedding"]).to_numpy()
    lengths = pc.list_value_length(vectors["embedding"]).to_numpy()
    matrix = np.zeros((len(lengths), dim), components.dtype)
    matrix[np.arange(dim) < lengths[:, None]] = components
    return vectors["vec_id"].to_numpy(), matrix


def search_shards(
    rows: DataFrame,
    queries: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``search_fn(rows, queries)`` to each ``shard``, in query blocks of bounded size."""
    queries = checkpoint_table(queries)
    num_blocks = F.ceil(F.count("*") / QUERIES_PER_TILE).alias("blocks")
    block_counts = checkpoint_table(queries.groupBy("shard").agg(num_blocks))
    block_id = F.pmod(F.xxhash64("vec_id"), "blocks")
    all_block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    salted_queries = skew_aware_join(queries, block_counts, "shard").withColumn(
        "block", block_id
    )
    replicated_rows = skew_aware_join(rows, block_counts, "shard", "inner").withColumn(
        "block", all_block_ids
    )
    tiles = replicated_rows.groupBy("shard", "block").cogroup(
        salted_queries.groupBy("shard", "block")
    )
    return tiles.applyInArrow(search_fn, schema)


def top_k_per_query(matches: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return each query's top ``k`` matches with their ``rank``; ties go to the lower ``vec_id``."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(order_by, "vec_id")
    )
    ranked = matches.select(
        "query_id", rank.alias("rank"), *matches.drop("query_id").columns
    )
    return ranked.filter(F.col("rank") <= k)
