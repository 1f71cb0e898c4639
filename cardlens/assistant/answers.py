"""Batch question answering: validate and run generated SQL, with one repair attempt on failure."""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AnsiIntervalType,
    ArrayType,
    CalendarIntervalType,
    DataType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from cardlens import schema
from cardlens.assistant import audit
from cardlens.assistant.prompts import PromptBuilder
from cardlens.assistant.sandbox import StatementRejectedError, Sandbox
from cardlens.session import run_concurrently, create_small_df
from cardlens.sources.folders import Folder, VersionedOutput, scratch_folder

ANSWERS_DIR = "answers"
LOG_TABLE = "log"
OUTCOMES_TABLE = "outcomes"

# Adds a ``response`` column to a DataFrame of ``question_id``, ``attempt`` and ``prompt``.
type Responder = Callable[[DataFrame], DataFrame]

_RUN_RESULT_SCHEMA = schema.struct_of(
    question_id=LongType(), error=StringType(), result_rows=LongType()
)
_TEXT_ROW_SCHEMA = schema.struct_of(result_row=StringType(), question_id=LongType())
_STATEMENT_BATCH_SIZE = 1_000

# Java exceptions that indicate a storage failure, and their subclasses that only indicate bad data.
_STORAGE_ERRORS = {"java.io.IOException", "org.apache.hadoop.fs.FSError"}
_VALUE_ERRORS = {
    "com.fasterxml.jackson.core.JacksonException",
    "java.io.CharConversionException",
    "java.io.UnsupportedEncodingException",
    "java.nio.charset.CharacterCodingException",
}


def as_table(answer: DataFrame) -> DataFrame:
    """Make a result Parquet-compatible: rename duplicate fields and cast unsupported types recursively."""
    numbered_df = _with_numbered_columns(answer)
    columns = zip(numbered_df.columns, _to_storable_type(answer.schema), strict=True)
    return numbered_df.select(
        *(F.col(name).cast(field.dataType).alias(field.name) for name, field in columns)
    )


def _to_storable_type(data_type: DataType) -> DataType:
    match data_type:
        case NullType() | CalendarIntervalType() | AnsiIntervalType():
            return StringType()
        case StructType(names=[]):
            return StringType()
        case StructType(names=names):
            if len({name.lower() for name in names}) < len(names):
                names = [f"{name}_{index}" for index, name in enumerate(names, start=1)]
            field_types = (_to_storable_type(field.dataType) for field in data_type)
            return StructType(list(map(StructField, names, field_types)))
        case ArrayType():
            return ArrayType(_to_storable_type(data_type.elementType))
        case MapType():
            return MapType(
                _to_storable_type(data_type.keyType),
                _to_storable_type(data_type.valueType),
            )
    return data_type


def as_text(answer: DataFrame) -> DataFrame:
    """Format a result as a single ``result_row`` column of pipe-delimited values."""
    numbered_df = _with_numbered_columns(answer)
    string_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("NULL"))
        for name in numbered_df.columns
    )
    return numbered_df.select(F.concat_ws("|", *string_cols).alias("result_row"))


def _with_numbered_columns(answer: DataFrame) -> DataFrame:
    return answer.toDF(*(f"column_{index}" for index in range(len(answer.columns))))


@dataclass(frozen=True)
class _StatementRunner:
    """Runs each safe statement as a separate Spark job and writes its result to its own directory."""

    sandbox: Sandbox
    answers: Folder
    render: Callable[[DataFrame], DataFrame]

    def run(self, responses: DataFrame, scratch: Folder) -> DataFrame:
        """Return ``responses`` with safety checks and, for safe statements, an error or a row count."""
        checked_df = scratch.write("judged", audit.with_safety_checks(responses))
        statements_df = checked_df.filter("is_safe").select(
            "question_id", "cleaned_sql"
        )
        results_df = self._run_all(statements_df.toLocalIterator(), scratch)
        return checked_df.join(results_df, "question_id", "left")

    def _run_all(self, statements: Iterable[Row], scratch: Folder) -> DataFrame:
        spark = scratch.spark
        runs_output = VersionedOutput(scratch.spark, (scratch / "runs").path)
        for batch in batched(statements, _STATEMENT_BATCH_SIZE):
            results_df = create_small_df(
                spark, run_concurrently(spark, self._run_one, batch), _RUN_RESULT_SCHEMA
            )
            with runs_output.publish() as staging:
                staging.write("results", results_df.coalesce(1))
        return runs_output.read_all("results", _RUN_RESULT_SCHEMA)

    def _run_one(self, statement: Row) -> tuple[int, str | None, int | None]:
        question_id = statement.question_id
        partition_dir = _answer_partition_dir(statement.question_id)
        try:
            answer_df = self.render(self.sandbox.select(statement.cleaned_sql))
            with self.answers.publish(partition_dir) as staging:
                answer_df.write.mode("append").parquet(staging.path)
                row_count = staging.read("", answer_df.schema).count()
        except (StatementRejectedError, PySparkException, Py4JJavaError) as error:
            if _is_storage_failure(error):
                raise
            return question_id, _error_message(error), None
        return question_id, None, row_count


def _is_storage_failure(error: Exception) -> bool:
    """Return whether the error is a storage failure, which repairing the SQL cannot fix."""
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        class_names, java_class = set(), cause.getClass()
        while java_class is not None:
            class_names.add(java_class.getName())
            java_class = java_class.getSuperclass()
        if class_names & _STORAGE_ERRORS:
            return not class_names & _VALUE_ERRORS
        cause = cause.getCause()
    return False


def _answer_partition_dir(question_id: int) -> str:
    return f"question_id={question_id}"


def read_answer(version: Folder, question_id: int) -> DataFrame:
    """Read one question's result rows from a published version."""
    return (version / ANSWERS_DIR).read(_answer_partition_dir(question_id))


def _error_message(error: Exception) -> str:
    """Return the error message without the stack trace or query plan that Spark appends."""
    is_java_error = isinstance(error, Py4JJavaError)
    message = error.java_exception.toString() if is_java_error else str(error)
    return re.split(r";\n|\n\tat ", message, maxsplit=1)[0].strip()


def execute_responses(
    responses: DataFrame, payments: DataFrame, output: VersionedOutput
) -> DataFrame:
    """Validate and run one ``response`` per ``question_id``; return all results as text rows.

    The published version also includes a log with the reason for each rejection and failure.
    """
    spark = payments.sparkSession
    with scratch_folder(spark, "replies") as scratch, output.publish() as staging:
        staging.write(
            LOG_TABLE,
            _StatementRunner(Sandbox(payments), staging / ANSWERS_DIR, as_text).run(
                responses, scratch
            ),
        )
    published = output.latest()
    if not (published / ANSWERS_DIR).exists():
        return create_small_df(spark, [], _TEXT_ROW_SCHEMA)
    return published.read(ANSWERS_DIR, _TEXT_ROW_SCHEMA)


def answer_questions(
    questions: DataFrame,
    examples: DataFrame,
    payments: DataFrame,
    responder: Responder,
    output: VersionedOutput,
) -> DataFrame:
    """Answer each question and return its ``status``, ``final_sql`` and ``result_rows``.

    A safe statement that fails is sent back to ``responder`` once, with its error message. The
    published version contains each result and a log of all prompts, responses and errors.
    """
    questions = questions.select("question_id", "question")
    prompt_builder = PromptBuilder.of(payments.schema, examples)
    with (
        scratch_folder(payments.sparkSession, "replies") as scratch,
        output.publish() as staging,
    ):
        runner = _StatementRunner(Sandbox(payments), staging / ANSWERS_DIR, as_table)

        def run_attempt(prompts: DataFrame, dir_name: str) -> DataFrame:
            return runner.run(responder(prompts), scratch / dir_name).withColumn(
                "log_id", F.col("attempt")
            )

        first_attempts_df = run_attempt(
            prompt_builder.first_tries(questions), "first_tries"
        )
        repairs_df = run_attempt(
            prompt_builder.repairs(questions, first_attempts_df), "repairs"
        )
        log_df = staging.write(LOG_TABLE, first_attempts_df.unionByName(repairs_df))
        answered_df = log_df.filter(F.col("result_rows").isNotNull()).select(
            "question_id", "result_rows"
        )
        outcomes_df = audit.with_outcomes(questions.select("question_id"), log_df)
        written_df = staging.write(
            OUTCOMES_TABLE, outcomes_df.join(answered_df, "question_id", "left")
        )
    return output.latest().read(OUTCOMES_TABLE, written_df.schema)


def make_recorded_responder(recordings: DataFrame) -> Responder:
    """Build a responder that replays each question's ``first_response`` and ``repair_response``."""

    def respond(prompts: DataFrame) -> DataFrame:
        is_first_attempt = F.col("attempt") == audit.FIRST_ATTEMPT
        response = F.when(is_first_attempt, F.col("first_response")).otherwise(
            F.col("repair_response")
        )
        joined_df = prompts.join(recordings, "question_id", "left")
        return joined_df.select(*prompts.columns, response.alias("response"))

    return respond
