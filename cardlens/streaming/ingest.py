"""Streaming ingestion of CSV lines."""

from pyspark.sql import DataFrame

from cardlens import schema
from cardlens.operators import validation
from cardlens.plans.csv_load import QUARANTINE, load_with_quarantine
from cardlens.sources.folders import Folder
from cardlens.sources.payments_table import APPENDED
from cardlens.streaming.job import StreamJob


class CsvIngest(StreamJob):
    """Appends valid records to a payments table and quarantines invalid ones."""

    input_schema = schema.CSV_LINES

    def write_batch(self, batch_df: DataFrame, batch_id: int, staging: Folder) -> None:
        load_with_quarantine(batch_df, staging)

    def read(self) -> DataFrame:
        """Return the typed payments with their source file names and line numbers."""
        return self.versions.read_all(APPENDED, validation.VALID_RECORD_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the quarantined records with their rejection reasons."""
        return self.versions.read_all(QUARANTINE, validation.INVALID_RECORD_SCHEMA)
