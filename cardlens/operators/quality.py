"""Data quality checks for a loaded table: column profiling and duplicate ID detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.skew import skew_aware_join
from cardlens.session import pin


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: row, null and exact distinct counts; string empty count and max length.

    All columns share one shuffle of (column, value) pairs, which is much narrower than the
    full-width copy of each row per column that several ``count_distinct`` calls would shuffle.
    """
    column_stats = df.agg(
        F.array(*(_column_counts(*column) for column in df.dtypes)).alias("columns")
    ).select(F.posexplode("columns").alias("ordinal", "counts"))
    string_values = F.array(*(F.col(name).cast("string") for name in df.columns))
    distinct_counts = (
        df.select(F.posexplode(string_values).alias("ordinal", "value"))
        .groupBy("ordinal")
        .agg(F.count_distinct("value").alias("distinct_count"))
    )
    return column_stats.join(distinct_counts, "ordinal", "left").select(
        "counts.column_name",
        "counts.total",
        "counts.null_count",
        F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"),
        "counts.empty_count",
        "counts.max_length",
    )


def _column_counts(name: str, data_type: str) -> Column:
    column = F.col(name)
    empty_count = max_length = F.lit(None)
    if data_type == "string":
        empty_count = F.count_if(column == "")
        max_length = F.max(F.length(column))
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("total"),
        F.count_if(column.isNull()).alias("null_count"),
        empty_count.cast("long").alias("empty_count"),
        max_length.cast("long").alias("max_length"),
    )


def find_duplicate_ids(payments: DataFrame) -> DataFrame:
    """Find duplicate transaction IDs: one version means a duplicate load, more mean a conflict.

    Duplicates are detected on the ID column alone, and only their rows are compared in full.
    """
    duplicate_ids = (
        payments.filter(F.col("trans_num").isNotNull())
        .groupBy("trans_num")
        .count()
        .filter(F.col("count") > 1)
        .select("trans_num")
    )
    duplicate_rows = skew_aware_join(
        payments, pin(duplicate_ids), "trans_num", "left_semi"
    )
    has_both_labels = F.bool_or("is_fraud") & ~F.bool_and("is_fraud")
    return (
        duplicate_rows.groupBy(*payments.columns)
        .count()
        .groupBy("trans_num")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("versions"),
            F.coalesce(has_both_labels, F.lit(False)).alias("label_conflict"),
        )
    )
