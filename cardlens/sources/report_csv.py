"""Read and write CSV reports with options that make every value round-trip losslessly."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cardlens.functions.csv_fields import lossless_reader_options
from cardlens.sources.folders import Folder, literal_path

_CSV_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(report: DataFrame, folder: Folder) -> None:
    """Write CSV with a header. Nulls become empty fields and empty strings are quoted."""
    report.write.options(**_CSV_OPTIONS, **lossless_reader_options()).csv(
        folder.path, nullValue=""
    )


def read_csv(folder: Folder, schema: StructType) -> DataFrame:
    """Read a report written by :func:`write_csv`."""
    reader = folder.spark.read.schema(schema).options(
        **_CSV_OPTIONS, **lossless_reader_options()
    )
    return reader.csv(literal_path(folder.path), multiLine=True, mode="FAILFAST")
