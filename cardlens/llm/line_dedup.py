"""Deduplicates lines across documents to remove boilerplate such as menus, footers and licences.

Only line hashes are sorted. They are range-partitioned with a secondary sort by document and
position, a window finds the first document for each hash, and every document with dropped lines
gets a compressed keep bitmap. Everything runs as built-in Spark expressions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.frames import (
    WHITE_SPACE,
    let,
    checkpoint_table,
    temp_column_name,
    text_or_empty,
)
from cardlens.session import get_parallelism

MIN_CHARACTERS = 10

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BLOCK_BITS = 6
_BLOCK_LINES = 1 << _BLOCK_BITS
_KEEP_ALL = -1


def build_keep_bitmaps(
    documents: DataFrame, min_characters: int = MIN_CHARACTERS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_dropped`` and ``keep`` for each text with dropped lines.

    Texts are split on line feeds. The deduplication key is the trimmed, ASCII-lowercased line.
    Lines whose key has at least ``min_characters`` characters are kept only in the smallest
    ``doc_id`` containing that key, including any repeats within that document.

    ``keep`` maps block ``b`` to a 64-bit mask in which bit ``i`` is set if line ``64 b + i`` is kept.
    Blocks with no dropped lines are omitted.
    """
    # A line can appear in every document, so each hash is salted to avoid skew. Only the first
    # document for each salt value remains a candidate in the second, global pass.
    num_salts = get_parallelism(documents.sparkSession)
    salt = F.pmod(F.hash("doc_id"), num_salts)
    lines = checkpoint_table(_line_hashes(documents, min_characters)).withColumn(
        "dropped", F.lit(False)
    )
    lines = _mark_duplicate_lines(lines, salt)
    lines = _mark_duplicate_lines(
        lines, F.when(F.col("dropped"), salt).otherwise(num_salts)
    )
    drop_masks = (
        lines.filter("dropped")
        .groupBy("doc_id", "text_hash", "block")
        .agg(F.bit_or("lines").alias("lines"))
    )
    keep_entries = F.array_sort(
        F.collect_list(F.struct("block", F.bitwise_not("lines")))
    )
    return drop_masks.groupBy("doc_id", "text_hash").agg(
        F.sum(F.bit_count("lines")).alias("n_dropped"),
        F.map_from_entries(keep_entries).alias("keep"),
    )


def apply_keep_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter ``text`` to the lines kept by ``bitmaps`` and add ``n_lines`` and ``n_dropped``."""
    temp_name = temp_column_name(documents)
    bitmap = F.col(temp_name)
    join_condition = (F.col("doc_id") == bitmap.doc_id) & (
        _text_hash() == bitmap.text_hash
    )
    deduplicated_text = let(_lines(), lambda lines: _kept_text(lines, bitmap.keep))
    output_columns = {
        "text": F.when(bitmap.isNull(), F.col("text")).otherwise(deduplicated_text),
        "n_lines": F.size(_lines()).cast("long"),
        "n_dropped": F.coalesce(bitmap.n_dropped, F.lit(0)),
    }
    joined = documents.join(
        bitmaps.select(F.struct("*").alias(temp_name)), join_condition, "left"
    )
    return joined.withColumns(output_columns).drop(temp_name)


def drop_duplicate_lines(
    documents: DataFrame, min_characters: int = MIN_CHARACTERS
) -> DataFrame:
    """Remove lines that also appear under a smaller ``doc_id``, keeping every row of ``documents``.

    Null or empty text counts as one empty line and is unchanged; a text with all lines dropped
    becomes empty. Rows with the same ``doc_id`` count as one document, and rows with a null id are
    excluded from deduplication. Other columns pass through, but ``n_lines`` and ``n_dropped`` are
    overwritten. Empty input returns an empty DataFrame.
    """
    return apply_keep_bitmaps(documents, build_keep_bitmaps(documents, min_characters))


def _lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty())


def _line_hashes(documents: DataFrame, min_characters: int) -> DataFrame:
    """Return the 128-bit key hash and a bitmask of matching lines for each text, key and block."""
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    dedup_key = F.translate(trimmed, _UPPER_CASE, _UPPER_CASE.lower())
    line_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("position") % _BLOCK_LINES
    )
    return (
        documents.filter(F.col("doc_id").isNotNull())
        .select("doc_id", _text_hash().alias("text_hash"), _lines().alias("lines"))
        .select("doc_id", "text_hash", F.posexplode("lines").alias("position", "line"))
        .filter(F.length(trimmed) >= min_characters)
        .groupBy(
            F.unhex(F.substring(F.sha2(dedup_key, 256), 1, 32)).alias("line_hash"),
            "doc_id",
            "text_hash",
            F.shiftright("position", _BLOCK_BITS).alias("block"),
        )
        .agg(F.bit_or(line_bit).alias("lines"))
    )


def _mark_duplicate_lines(lines: DataFrame, salt: Column) -> DataFrame:
    """Mark lines as dropped if an earlier document has the same line hash and salt."""
    window = Window.partitionBy("line_hash", "lane").orderBy("doc_id", "block")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_duplicate = F.col("doc_id") > F.first("doc_id").over(running_window)
    return (
        lines.withColumn("lane", salt)
        .repartitionByRange("line_hash", "lane")
        .withColumn("dropped", F.col("dropped") | is_duplicate)
    )


def _kept_text(lines: Column, keep_bitmap: Column) -> Column:
    def filter_lines(masks: Column) -> Column:
        return F.filter(
            lines,
            lambda _, i: F.getbit(masks[F.shiftright(i, _BLOCK_BITS)], i % _BLOCK_LINES)
            == 1,
        )

    blocks = F.sequence(F.lit(0), F.shiftright(F.size(lines) - 1, _BLOCK_BITS))
    masks = F.transform(
        blocks, lambda block: F.coalesce(keep_bitmap[block], F.lit(_KEEP_ALL))
    )
    return F.array_join(let(masks, filter_lines), "\n")
