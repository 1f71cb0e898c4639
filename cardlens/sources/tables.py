"""Input table definitions. Each table is stored in the data folder as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardlens import schema
from cardlens.session import create_small_df


@dataclass(frozen=True)
class InputTable:
    """An input table's name and declared schema."""

    name: str
    declared: StructType

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema to avoid a schema inference job."""
        return spark.read.schema(self.declared).parquet(self._path(data_dir))

    def read_as_stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its inferred schema, for jobs that validate or list its columns."""
        return spark.read.parquet(self._path(data_dir))

    def _path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"


PAYMENTS = InputTable("card_transactions", schema.PAYMENTS)
CSV_LINES = InputTable("card_csv_lines", schema.CSV_LINES)
FEED = InputTable("card_feed", schema.FEED)
SCORE_LOG = InputTable("score_log", schema.SCORE_LOG)
QUESTIONS = InputTable("analyst_questions", schema.QUESTIONS)
ATTEMPTS = InputTable("sql_attempts", schema.ATTEMPTS)
MODEL_CALLS = InputTable("model_calls", schema.MODEL_CALLS)
REQUESTS = InputTable("adhoc_requests", schema.REQUESTS)
PROMPT_EXAMPLES = InputTable("prompt_examples", schema.PROMPT_EXAMPLES)


def list_catalog_columns(spark: SparkSession, table_name: str) -> DataFrame:
    """Return the position, name and type of each column of a catalog table or view."""
    columns = enumerate(spark.catalog.listColumns(table_name), start=1)
    rows = [
        (position, column.name.lower(), column.dataType) for position, column in columns
    ]
    return create_small_df(
        spark, rows, "position bigint, column_name string, data_type string"
    )
