"""Read and write raw CSV exports in a landing folder.

An export is a single file, or a folder of part files that each start with a header, as written by
distributed systems. It is identified by its name in the landing folder and must not change after
landing. Names that start with ``_`` or ``.`` or end in ``._COPYING_`` mark incomplete uploads and
are ignored.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cardlens import schema
from cardlens.operators.skew import skew_aware_join
from cardlens.operators.validation import HEADER_LINE, drop_headers
from cardlens.session import pin, get_parallelism
from cardlens.sources.folders import Folder, literal_path

EXPORTS = schema.struct_of(entry=StringType(), file_name=StringType())

# An export name may be too long or otherwise invalid for the file system, so each export is written
# under a hash of its name. A hidden manifest table in the landing folder stores the original names.
_MANIFEST = "_manifest/names"
_MIN_LINES_PER_PART = 10_000
_MAX_LINES_PER_PART = 2_000_000


def list_exports(landing: Folder) -> DataFrame:
    """List each export's ``file_name`` and folder ``entry`` without reading its contents."""
    reader = landing.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(literal_path(landing.path))
    entries = files.select(_extract_landing_entry(landing).alias("entry")).distinct()
    if not (landing / _MANIFEST).exists():
        return entries.withColumn("file_name", F.col("entry"))
    named_entries = entries.join(
        landing.read(_MANIFEST, EXPORTS).distinct(), "entry", "left"
    )
    return named_entries.withColumn("file_name", F.coalesce("file_name", "entry"))


def read_lines(landing: Folder, entries: Sequence[str]) -> DataFrame:
    """Read all lines of the given exports, including empty lines.

    Large files are read in parallel blocks, and ``sequence`` increments by one per line within a
    block. It is nondeterministic until materialized, so store the result before calling
    :func:`add_line_numbers` to convert it to line numbers.
    """
    paths = [literal_path((landing / entry).path) for entry in entries]
    lines = landing.spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    text = F.col("value")
    without_carriage_return = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    )
    return lines.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("sequence"),
        without_carriage_return.otherwise(text).alias("csv_text"),
    )


def add_line_numbers(
    landing: Folder, stored_lines: DataFrame, exports: DataFrame
) -> DataFrame:
    """Add the ``file_name`` from ``exports`` and a per-file ``line_no`` to materialized lines."""
    block_key = F.concat_ws("@", "file_path", "block_start").alias("block")
    file_window = Window.partitionBy("file_path").orderBy("block_start")
    lines_before = F.sum("lines").over(file_window) - F.col("lines")
    block_offsets = (
        stored_lines.groupBy("file_path", "block_start")
        .agg(F.min("sequence").alias("opens_at"), F.count("*").alias("lines"))
        .join(exports, _extract_landing_entry(landing, "file_path") == F.col("entry"))
        .select(
            block_key,
            "file_name",
            (lines_before + 1 - F.col("opens_at")).alias("shift"),
        )
    )
    return (
        skew_aware_join(
            stored_lines.select("*", block_key), pin(block_offsets), "block"
        )
        .withColumn("line_no", F.col("sequence") + F.col("shift"))
        .drop("block", "block_start", "sequence", "shift")
    )


def _extract_landing_entry(
    landing: Folder, uri_col: str = "_metadata.file_path"
) -> Column:
    """Extract the top-level landing folder entry from the file URI in ``uri_col``."""
    depth = len([segment for segment in landing.qualified_path().split("/") if segment])
    return F.try_url_decode(
        F.replace(F.split(uri_col, "/+")[depth], F.lit("+"), F.lit("%2B"))
    )


def write_exports(lines: DataFrame, landing: Folder) -> int:
    """Write numbered lines as exports in a landing folder and return the number of exports.

    Large exports are split into part files, each with the header, to parallelize the write.
    """
    line_counts = pin(lines.groupBy("file_name").count())
    num_exports, total_lines = line_counts.agg(F.count("*"), F.sum("count")).first()
    lines_per_task = math.ceil((total_lines or 0) / get_parallelism(landing.spark))
    lines_per_part = min(max(lines_per_task, _MIN_LINES_PER_PART), _MAX_LINES_PER_PART)
    partitioned_lines = lines.withColumn(
        "part", F.floor(F.col("line_no") / lines_per_part)
    )
    headers = (
        partitioned_lines.select("file_name", "part")
        .distinct()
        .join(
            lines.filter(F.col("line_no") == HEADER_LINE).drop("line_no"),
            "file_name",
            "left",
        )
        .fillna({"csv_text": ",".join(schema.PAYMENTS.names)})
    )
    name_hash = F.sha2("file_name", 256)
    manifest = line_counts.select(
        F.concat(F.lit("export="), name_hash).alias("entry"), "file_name"
    )
    manifest.write.mode("append").parquet((landing / _MANIFEST).path)
    (
        headers.unionByName(drop_headers(partitioned_lines), allowMissingColumns=True)
        .withColumn("export", name_hash)
        .repartition("export", "part")
        .sortWithinPartitions("export", "part", F.asc_nulls_first("line_no"))
        .select("export", "part", "csv_text")
        .write.partitionBy("export", "part")
        .mode("append")
        .text(landing.path, lineSep="\r\n")
    )
    return num_exports
