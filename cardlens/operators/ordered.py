"""Window calculations over groups that may be too large for one task.

A standard window sends each group to a single task. Here each group is range-partitioned into
consecutive slices, and the window runs within each slice. Cross-slice state (a sum, a maximum,
the last value) is computed from one summary row per slice and joined back.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardlens.functions.ordering import ascending, sort_key
from cardlens.operators.skew import split_by_hot_keys
from cardlens.session import pin, get_parallelism

_SLICE_COL = "_slice"
_CARRY_COL = "_carried"
_SUMMARY_COL = "_summary"


def _partition_by_range(
    df: DataFrame, order: Sequence[Column], num_slices: int | None
) -> DataFrame:
    """Range-partition by ``order`` and add a slice ID. Pin the result before reusing it.

    The input partition ID breaks ties, so even duplicate rows can span several slices.
    Without ``num_slices``, Spark sizes partitions by compressed bytes. That suits distinct rows,
    but would coalesce duplicates back together, since they compress to almost nothing.
    """
    partition_args = (
        [*order, _SLICE_COL] if num_slices is None else [num_slices, *order, _SLICE_COL]
    )
    return (
        df.withColumn(_SLICE_COL, F.spark_partition_id())
        .repartitionByRange(*partition_args)
        .withColumn(_SLICE_COL, F.spark_partition_id())
    )


def with_position(
    df: DataFrame, order: Sequence[Column], num_slices: int | None = None
) -> DataFrame:
    """Add ``position``, a 1-based row number by ``order``. Set ``num_slices`` if rows can repeat."""
    sorted_df = _partition_by_range(df, order, num_slices).sortWithinPartitions(*order)
    indexed_df = pin(sorted_df.withColumn("position", F.monotonically_increasing_id()))
    slice_stats = (
        indexed_df.groupBy(_SLICE_COL).agg(F.min("position"), F.count("*")).collect()
    )
    offsets = [0] * max(1, indexed_df.rdd.getNumPartitions())
    preceding_rows = 0
    for slice_id, first_id, row_count in sorted(slice_stats):
        offsets[slice_id] = preceding_rows + 1 - first_id
        preceding_rows += row_count
    offset = F.lit(np.array(offsets, dtype=np.int64))[F.col(_SLICE_COL)]
    return indexed_df.withColumn("position", F.col("position") + offset).drop(
        _SLICE_COL
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, ascending with nulls last.

    Null keys form a group. ``sliced`` holds the rows of all groups that may span slices.
    """

    rows: DataFrame
    sliced: DataFrame | None
    slices: int
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def all_large(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        num_slices: int | None = None,
    ) -> Self:
        """Range-partition a few unbounded groups. Set ``num_slices`` if rows can repeat."""
        sliced_df = pin(_partition_by_range(df, ascending(*keys, *order), num_slices))
        return cls(
            sliced_df, sliced_df, max(1, sliced_df.rdd.getNumPartitions()), keys, order
        )

    @classmethod
    def mostly_small(cls, df: DataFrame, key: str, order: Sequence[str]) -> Self:
        """Range-partition only hot keys. Suits skewed, high-cardinality keys such as cards."""
        non_hot_df, hot_df = split_by_hot_keys(df, key)
        if hot_df is None:
            return cls(
                non_hot_df.withColumn(_SLICE_COL, F.lit(0)), None, 1, [key], order
            )
        num_slices = get_parallelism(df.sparkSession)
        hashed_df = non_hot_df.withColumn(_SLICE_COL, F.pmod(F.hash(key), num_slices))
        sliced_df = pin(_partition_by_range(hot_df, ascending(key, *order), num_slices))
        return cls(
            hashed_df.unionByName(sliced_df), sliced_df, num_slices, [key], order
        )

    def with_running_sums(self, *columns: str) -> DataFrame:
        """Add ``<name>_before`` (sum of preceding rows) and ``<name>_total`` (group sum)."""
        carry_fields, new_columns = [], {}
        for name in columns:
            before_col = f"{name}_before"
            total_col = f"{name}_total"
            slice_sum = F.col(_SUMMARY_COL)[name]
            carry_fields += [
                _window_sum(slice_sum, _preceding_frame(self._across)).alias(
                    before_col
                ),
                (
                    _window_sum(slice_sum, _unbounded_frame(self._across))
                    - _coalesce_zero(slice_sum)
                ).alias(total_col),
            ]
            for output_col, frame in (
                (before_col, _preceding_frame),
                (total_col, _unbounded_frame),
            ):
                new_columns[output_col] = _window_sum(
                    name, frame(self._within)
                ) + _coalesce_zero(self._carried(output_col))
        summary = F.struct(*(F.sum(name).alias(name) for name in columns))
        df = self._carry(summary, F.struct(*carry_fields))
        return df.withColumns(new_columns).drop(_SLICE_COL, _CARRY_COL)

    def with_previous(self, *columns: str) -> DataFrame:
        """Add ``prev_<name>``, the previous row's value; null in a group's first row."""
        last_row = F.max_by(F.struct(*columns), sort_key(*map(F.col, self.order)))
        df = self._carry(last_row, F.lag(_SUMMARY_COL).over(self._across))
        is_first_in_slice = F.row_number().over(self._within) == 1
        new_columns = {
            f"prev_{name}": F.when(is_first_in_slice, self._carried(name)).otherwise(
                F.lag(name).over(self._within)
            )
            for name in columns
        }
        return df.withColumns(new_columns).drop(_SLICE_COL, _CARRY_COL)

    def with_running_max(self, name: str) -> DataFrame:
        """Add ``<name>_before``, the maximum over preceding rows; null if there is none."""
        preceding_slices_max = F.max(_SUMMARY_COL).over(_preceding_frame(self._across))
        df = self._carry(F.max(name), F.struct(preceding_slices_max.alias(name)))
        running_max = F.greatest(
            F.max(name).over(_preceding_frame(self._within)), self._carried(name)
        )
        return df.withColumn(f"{name}_before", running_max).drop(_SLICE_COL, _CARRY_COL)

    @property
    def _within(self) -> WindowSpec:
        """Window over the rows in one slice of a group."""
        return Window.partitionBy(*self.keys, _SLICE_COL).orderBy(
            *ascending(*self.order)
        )

    @property
    def _across(self) -> WindowSpec:
        """Window over a group's summary rows, one per slice."""
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COL)

    def _carry(self, summary: Column, carry_expr: Column) -> DataFrame:
        """Join the ``carry_expr`` struct, computed from each slice's ``summary``, onto the rows.

        A slice boundary splits at most one group, so the broadcast has at most two rows per slice.
        """
        if self.sliced is None:
            return self.rows
        join_key = F.struct(*self.keys, _SLICE_COL)
        carry_df = (
            self.sliced.groupBy(*self.keys, _SLICE_COL)
            .agg(summary.alias(_SUMMARY_COL))
            .select(
                join_key.alias("_piece"),
                carry_expr.alias(_CARRY_COL),
                F.count("*").over(_unbounded_frame(self._across)).alias("_pieces"),
            )
            .filter(F.col("_pieces") > 1)
        )
        repartitioned_df = self.rows.repartitionById(self.slices, _SLICE_COL)
        joined_df = repartitioned_df.join(
            F.broadcast(carry_df), join_key == F.col("_piece"), "left"
        )
        return joined_df.drop("_piece", "_pieces")

    def _carried(self, name: str) -> Column:
        return F.lit(None) if self.sliced is None else F.col(_CARRY_COL)[name]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _coalesce_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def _window_sum(column: Column | str, frame: WindowSpec) -> Column:
    return _coalesce_zero(F.sum(column).over(frame))
