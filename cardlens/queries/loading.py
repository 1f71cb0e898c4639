"""Queries that validate and load raw CSV exports."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cardlens.errors import require_count
from cardlens.plans import csv_load
from cardlens.plans.csv_load import BulkLoader
from cardlens.queries.common import FRAUDS_SQL, PAYMENT_COLUMNS_SQL, create_output
from cardlens.schema import PAYMENT_COLUMNS, PaymentColumn
from cardlens.session import make_unique_path
from cardlens.sources import csv_exports
from cardlens.sources.folders import Folder, scratch_folder
from cardlens.sources.payments_table import PaymentsTable
from cardlens.sources.tables import CSV_LINES


@contextmanager
def landed_exports(spark: SparkSession, data_dir: str) -> Iterator[tuple[Folder, int]]:
    """Write the CSV exports to a temporary landing folder and yield it with the file count."""
    with scratch_folder(spark, "landing") as landing:
        yield landing, csv_exports.write_exports(
            CSV_LINES.read(spark, data_dir), landing
        )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid CSV records as payments and return quarantined ones with rejection reasons."""
    output = create_output(spark, "records")
    with output.publish() as staging:
        csv_load.load_with_quarantine(CSV_LINES.read(spark, data_dir), staging)
    return output.latest().read(csv_load.QUARANTINE)


def _typed_field_sql(expr: str, column: PaymentColumn) -> str:
    if column.is_text:
        return f"CASE WHEN length({expr}) <= {column.max_length} THEN {expr} END"
    sql_type = column.data_type.simpleString().removesuffix("_ntz")
    pattern = {
        "boolean": "(?i:[01tfyn]|true|false|yes|no)",
        "date": r"\d{4}-\d\d-\d\d",
        "timestamp": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d",
        "int": r"[-+]?\d+",
        "bigint": r"[-+]?\d+",
    }.get(sql_type, r"[-+]?(\d+\.?\d*|\.\d+)")
    is_valid = (
        f"regexp_full_match({expr}, ' *{pattern} *') AND trim({expr}) NOT LIKE '0000-%'"
    )
    return f"CASE WHEN {is_valid} THEN try_cast(trim({expr}) AS {sql_type}) END"


_FIELD_SQL = '(?:"(?:[^"]|"")*"|[^",\\r\\n]*)'
_TYPED_FIELDS_SQL = ", ".join(
    f'{_typed_field_sql(f"texts[{position}]", column)} AS "{column.name}"'
    for position, column in enumerate(PAYMENT_COLUMNS, start=1)
)
_FIRST_MISFIT_SQL = " ".join(
    f"WHEN texts[{position}] IS NOT NULL AND \"{column.name}\" IS NULL THEN '{column.name}'"
    for position, column in enumerate(PAYMENT_COLUMNS, start=1)
)

VALIDATED_RECORDS_SQL = f"""
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(csv_text || ',', '({_FIELD_SQL},){{23}}') THEN [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '') END
        FOR field IN regexp_extract_all(csv_text || ',', '({_FIELD_SQL}),', 1)
    ] END AS texts
    FROM card_csv_lines WHERE line_no <> 1
), typed AS (
    SELECT *, {_TYPED_FIELDS_SQL} FROM split
)
SELECT *, CASE {_FIRST_MISFIT_SQL} END AS bad_column,
       CASE WHEN texts IS NULL THEN 'shape' WHEN bad_column IS NOT NULL THEN 'value' END AS reason
FROM typed
"""

CSV_QUARANTINE_SQL = f"""
SELECT file_name, line_no, reason, bad_column, csv_text
FROM ({VALIDATED_RECORDS_SQL}) WHERE reason IS NOT NULL
"""


def csv_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports with no invalid records into a new table and return its contents."""
    table = PaymentsTable(spark, make_unique_path(spark, "payments"))
    with landed_exports(spark, data_dir) as (landing, export_count):
        loader = BulkLoader(landing, table)
        loader.run()
    require_count("the settled exports", loader.settled().count(), export_count)
    return table.read()


CSV_BULK_LOAD_SQL = f"""
SELECT {PAYMENT_COLUMNS_SQL} FROM ({VALIDATED_RECORDS_SQL})
QUALIFY count(reason) OVER (PARTITION BY file_name) = 0
"""


def resumable_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load half the exports, resume, rerun with no new files, and return the per-file audit."""
    table = PaymentsTable(spark, make_unique_path(spark, "payments"))
    with landed_exports(spark, data_dir) as (landing, export_count):
        BulkLoader(landing, table, files_per_batch=max(1, export_count // 2)).run(
            max_batches=1
        )
        BulkLoader(landing, table).run()
        rerun_loader = BulkLoader(landing, table)
        rerun_loader.run()
    require_count("the settled exports", rerun_loader.settled().count(), export_count)
    return rerun_loader.audit()


RESUMABLE_CSV_LOAD_SQL = f"""
WITH files AS (
    SELECT file_name, count(line_no) AS records, count(reason) AS bad_records,
           {FRAUDS_SQL} AS frauds
    FROM (SELECT DISTINCT file_name FROM card_csv_lines)
    LEFT JOIN ({VALIDATED_RECORDS_SQL}) USING (file_name) GROUP BY 1
)
SELECT file_name, if(bad_records > 0, 'refused', 'loaded') AS status, records, bad_records,
       if(bad_records > 0, 0, records) AS stored_rows, if(bad_records > 0, 0, frauds) AS fraud_count
FROM files
"""
