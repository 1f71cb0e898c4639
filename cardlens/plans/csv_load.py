"""Load raw CSV exports into the payments table, with file-level or record-level validation."""

import logging
from collections.abc import Sequence
from itertools import batched, islice
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cardlens import schema
from cardlens.errors import require_count
from cardlens.operators import validation
from cardlens.session import ensure_parallelism, pin, create_small_df
from cardlens.sources import csv_exports
from cardlens.sources.folders import Folder, scratch_folder
from cardlens.sources.payments_table import APPENDED, PaymentsTable

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
SETTLED = "settled_files"
SETTLED_FILES = schema.struct_of(
    file_name=StringType(),
    status=StringType(),
    records=LongType(),
    bad_records=LongType(),
)
_QUARANTINED = StructType(
    [*validation.INVALID_RECORD_SCHEMA, StructField("file_path", StringType())]
)


class BulkLoader:
    """Load CSV exports from a landing folder into a table, each file atomically.

    A file with any invalid record is rejected and its invalid records are quarantined; a corrected
    file must arrive under a new name. Each batch's rows and its list of processed files are
    committed atomically, so an interrupted load is safe to rerun.
    """

    def __init__(
        self, landing: Folder, table: PaymentsTable, files_per_batch: int = 10_000
    ):
        if files_per_batch < 1:
            raise ValueError("a batch must take at least one file")
        self.landing = landing
        self.table = table
        self.files_per_batch = files_per_batch

    def run(self, max_batches: int | None = None) -> None:
        """Process pending files in batches, stopping after ``max_batches`` batches if set.

        The landing folder is listed once; files that arrive later are picked up by the next run.
        """
        pending_df = csv_exports.list_exports(self.landing).join(
            self.settled(), "file_name", "anti"
        )
        queue_df = pin(
            pending_df.select(*csv_exports.EXPORTS.names).sortWithinPartitions("entry")
        )
        for batch in islice(
            batched(queue_df.toLocalIterator(), self.files_per_batch), max_batches
        ):
            self._settle(batch)

    def settled(self) -> DataFrame:
        """Return processed files with status (``loaded`` or ``refused``) and record counts."""
        return self.table.versions.read_all(SETTLED, SETTLED_FILES)

    def refused(self) -> DataFrame:
        """Return the rejected files, from which no records were loaded."""
        return self.settled().filter(F.col("status") == "refused")

    def quarantine(self) -> DataFrame:
        """Return the invalid records from rejected files, with their source file paths."""
        return self.table.versions.read_all(QUARANTINE, _QUARANTINED)

    def audit(self) -> DataFrame:
        """Return :meth:`settled` joined with each file's stored row count and fraud count."""
        stored_counts_df = (
            self.table.versions.read_all(APPENDED, validation.VALID_RECORD_SCHEMA)
            .groupBy("file_name")
            .agg(
                F.count("*").alias("stored_rows"),
                F.count_if("is_fraud").alias("fraud_count"),
            )
        )
        return self.settled().join(stored_counts_df, "file_name", "left").fillna(0)

    def _settle(self, batch: Sequence[Row]) -> None:
        """Validate a batch of files and commit the results.

        The batch size is bounded, so per-file metadata is small enough to broadcast.
        """
        spark = self.landing.spark
        entries = [export.entry for export in batch]
        lines_df = validation.validate(csv_exports.read_lines(self.landing, entries))
        exports_df = F.broadcast(create_small_df(spark, batch, csv_exports.EXPORTS))
        with scratch_folder(
            spark, "validated"
        ) as scratch, self.table.versions.publish() as staging:
            lines_df = scratch.write("lines", lines_df)
            numbered_df = csv_exports.add_line_numbers(
                self.landing, lines_df, exports_df
            )
            results = _validate_files(
                numbered_df, [export.file_name for export in batch]
            )
            file_status_df = create_small_df(spark, results, SETTLED_FILES)
            loaded_files_df = F.broadcast(
                file_status_df.filter(F.col("status") == "loaded")
            )
            records_df = validation.drop_headers(numbered_df)
            written_tables = staging.write_all(
                {
                    SETTLED: file_status_df.coalesce(1),
                    APPENDED: validation.select_valid_records(
                        records_df.join(loaded_files_df, "file_name", "semi")
                    ),
                    QUARANTINE: validation.bad_records(records_df, "file_path"),
                }
            )
            row_count, fraud_count = (
                written_tables[APPENDED]
                .agg(F.count("*"), F.count_if("is_fraud"))
                .first()
            )
            _check_and_report(results, row_count, fraud_count)


class _FileValidationResult(NamedTuple):
    file_name: str
    status: str
    records: int
    bad_records: int


def _validate_files(
    lines_df: DataFrame, file_names: Sequence[str]
) -> list[_FileValidationResult]:
    """Return a validation result for each file in ``file_names``, including empty files."""
    records_by_file = validation.drop_headers(lines_df).groupBy("file_name")
    count_rows = records_by_file.agg(
        F.count("*"), F.count_if(validation.is_invalid())
    ).collect()
    counts_by_file = dict.fromkeys(file_names, (0, 0)) | {
        name: counts for name, *counts in count_rows
    }
    return [
        _FileValidationResult(
            name, "refused" if invalid_count else "loaded", total_count, invalid_count
        )
        for name, (total_count, invalid_count) in counts_by_file.items()
    ]


def _check_and_report(
    results: Sequence[_FileValidationResult], rows: int, fraud_count: int
) -> None:
    loaded_files = [file for file in results if file.status == "loaded"]
    require_count(
        "the loaded exports", rows, sum(file.records for file in loaded_files)
    )
    log.info(
        "%d exports gave %d rows, %d of them frauds",
        len(loaded_files),
        rows,
        fraud_count,
    )
    for file in results:
        if file.status == "refused":
            log.warning("refused %s: %d bad records", file.file_name, file.bad_records)


def load_with_quarantine(lines_df: DataFrame, staging: Folder) -> None:
    """Write valid records from numbered lines as typed payments and quarantine invalid ones.

    An invalid record does not cause its file to be rejected. Raises if the valid and quarantined
    row counts do not add up to the input record count.
    """
    records_df = validation.drop_headers(lines_df)
    with scratch_folder(staging.spark, "validated") as scratch:
        validated_df = scratch.write(
            "records", validation.validate(ensure_parallelism(records_df))
        )
        valid_df, invalid_df = staging.write_all(
            {
                APPENDED: validation.select_valid_records(validated_df),
                QUARANTINE: validation.bad_records(validated_df),
            }
        ).values()
    require_count(
        "good and bad records",
        valid_df.count() + invalid_df.count(),
        records_df.count(),
    )
