"""Mixes sources to target weights by capped water-filling, using only built-in Spark expressions.

The budget is allocated to sources by weight. A source that would exceed the epoch limit is capped,
and its excess is redistributed by weight until every target can be met. Each document is included
once per full epoch of its source, and a seeded sample covers the remaining fractional epoch.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.frames import checkpoint_table, text_or_empty, word_count
from cardlens.operators.skew import skew_aware_join
from cardlens.session import get_parallelism

type Weights = Mapping[str | None, float] | Sequence[float]

_SAMPLING_KEY_BITS = 62
_SLICE_BITS_PER_TASK = 4


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (the repeat count) to ``documents``.

    ``weights`` is either a mapping from source to weight, defaulting to zero, or a list cycled over
    the sources in code-point order, nulls last. The budget is ``budget_share`` of the total size,
    measured in words unless ``size`` is given. Each source's sampled size differs from its target
    by at most half of one of its documents, and is deterministic for the same rows and ``seed``.

    Null is a separate source, null text has size 0, and a source of size 0 contributes nothing.
    Rows with the same ``doc_id``, including null, are all counted and repeated equally often. If the
    budget exceeds the sources' capacity, each contributes ``max_epochs``. Other columns pass through
    unless their names collide with an output column. Empty input returns an empty DataFrame.
    """
    size = word_count(text_or_empty()) if size is None else size
    source = F.col("source").cast("string")
    keyed_documents = documents.select(
        F.struct("*").alias("row"),
        _source_key(source).alias("key"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id"), 64 - _SAMPLING_KEY_BITS
        ).alias("lot"),
    )
    doc_metadata = checkpoint_table(keyed_documents.drop("row"))
    sources = checkpoint_table(
        doc_metadata.groupBy("key").agg(F.sum("size").alias("source_size"))
    )
    targets = _allocate_budget(
        checkpoint_table(_with_weights(sources, weights)), budget_share, max_epochs
    )
    sampling_plan = checkpoint_table(
        targets.join(_sampling_cutoffs(doc_metadata, targets), "key", "left")
    )
    extra_copy = F.coalesce(F.col("lot") < F.col("cutoff"), F.lit(False)).cast("int")
    added_columns = ("size", "source_size", "target", "copies")
    passthrough_columns = [
        name for name in documents.columns if name.lower() not in added_columns
    ]
    return (
        skew_aware_join(keyed_documents, sampling_plan, "key")
        .withColumn("copies", F.col("epochs") + extra_copy)
        .select(
            *(F.col("row")[name].alias(name) for name in passthrough_columns),
            *added_columns,
        )
    )


def repeat_documents(documents: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``epoch`` column."""
    epochs = F.sequence(F.lit(0), F.col("copies") - 1)
    return documents.filter(F.col("copies") > 0).withColumn("epoch", F.explode(epochs))


def _source_key(source: Column) -> Column:
    """Build a non-null join key that preserves the sort order of ``source``, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source), F.lit("1"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below zero")
    weight_array = F.array(*(F.lit(float(value)) for value in values))
    if isinstance(weights, Mapping):
        keys = F.array(*(_source_key(F.lit(name).cast("string")) for name in weights))
        weight = F.coalesce(
            F.map_from_arrays(keys, weight_array)[F.col("key")], F.lit(0.0)
        )
        return sources.withColumn("weight", weight)
    weight_idx = (F.col("position") % len(values)).cast("int")
    return (
        _with_position(sources)
        .withColumn("weight", weight_array[weight_idx])
        .drop("position")
    )


def _with_position(sources: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` in key order. Only partition counts go through a single task."""
    partitioned = checkpoint_table(
        sources.repartitionByRange("key").withColumn("range", F.spark_partition_id())
    )
    partition_offsets = (
        partitioned.groupBy("range")
        .count()
        .select("range", _exclusive_prefix_sum("count", [], "range").alias("start"))
    )
    local_idx = F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    return partitioned.join(F.broadcast(partition_offsets), "range").select(
        *sources.columns, (F.col("start") + local_idx).alias("position")
    )


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` as full ``epochs`` plus a ``remainder`` of under one epoch.

    ``budget_per_weight`` (the water-filling level) only increases, so a capped source stays capped.
    """
    weight = F.col("weight")
    size = F.col("source_size")
    budget_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * budget_per_weight > size * max_epochs)
        num_capped, total_size, capped_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(size),
            F.sum(F.when(is_capped, size * max_epochs)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped:
            break
        remaining_budget = budget_share * (total_size or 0) - (capped_budget or 0)
        budget_per_weight = (
            remaining_budget / uncapped_weight if uncapped_weight else math.inf
        )
        prev_num_capped = num_capped
    target = F.when(
        weight > 0, F.least(weight * budget_per_weight, size * max_epochs)
    ).otherwise(0.0)
    epochs = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0)).cast("int")
    return sources.withColumns(
        {"target": target, "epochs": epochs, "remainder": target - epochs * size}
    )


def _sampling_cutoffs(doc_metadata: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's sampling key (``lot``) below which document sizes sum closest to its remainder.

    A histogram of sampling keys locates the slice where the cumulative size reaches the remainder.
    Only that slice is sorted, so a source of any size needs just a small fraction of one task.
    """
    slice_bits = (
        get_parallelism(doc_metadata.sparkSession).bit_length() + _SLICE_BITS_PER_TASK
    )
    shift = _SAMPLING_KEY_BITS - slice_bits
    slice_id = F.shiftright("lot", shift)
    boundary_slices = checkpoint_table(
        doc_metadata.groupBy("key", slice_id.alias("slice"))
        .agg(F.sum("size").alias("size"))
        .join(targets.select("key", "remainder"), "key")
        .withColumn(
            "missing",
            F.col("remainder") - _exclusive_prefix_sum("size", ["key"], "slice"),
        )
        .filter((F.col("missing") >= 0) & (F.col("missing") < F.col("size")))
        .select("key", "slice", "missing")
    )
    exceeds_target = _exclusive_prefix_sum("size", ["key"], "lot") + F.col(
        "size"
    ) / 2 >= F.col("missing")
    next_slice_start = F.shiftleft(F.col("slice") + 1, shift)
    return (
        skew_aware_join(doc_metadata, boundary_slices, "key", "inner")
        .filter(slice_id == F.col("slice"))
        .groupBy("key", "slice", "missing", "lot")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "cutoff", F.when(exceeds_target, F.col("lot")).otherwise(next_slice_start)
        )
        .groupBy("key")
        .agg(F.min("cutoff").alias("cutoff"))
    )


def _exclusive_prefix_sum(
    value_column: str, partition_by: Sequence[str], order_by: str
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_column).over(window), F.lit(0))
