"""Export reports for use in dashboard tools."""

from pyspark.sql import DataFrame

from cardlens.sources.folders import VersionedOutput
from cardlens.sources.report_csv import read_csv, write_csv


def export_report(report: DataFrame, output: VersionedOutput) -> dict[str, DataFrame]:
    """Publish a report as Parquet and CSV, replacing any previous export.

    The report is computed once. Returns a DataFrame read back from each format.
    """
    with output.publish() as staging:
        write_csv(staging.write("parquet", report), staging / "csv")
    published = output.latest()
    return {
        "parquet": published.read("parquet", report.schema),
        "csv": read_csv(published / "csv", report.schema),
    }
