"""Prompts that ask a language model to turn analysts' questions into Spark SQL."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlens.assistant.audit import (
    FIRST_ATTEMPT,
    REPAIR_ATTEMPT,
    pivot_attempts_by_question,
)
from cardlens.assistant.sandbox import TABLE_NAME
from cardlens.schema import PAYMENT_COLUMNS

# Every first-attempt prompt includes all examples, so they must fit in the model's context window.
MAX_EXAMPLE_CHARACTERS = 1_000_000

_INSTRUCTIONS = (
    "You help fraud analysts query their card payments.\n"
    "Reply with one bare Spark SQL SELECT statement and nothing else: no prose, no code fences.\n"
)


@dataclass(frozen=True)
class PromptBuilder:
    """Builds prompts from a fixed table description and few-shot examples."""

    table_description: str
    worked_examples: str

    @classmethod
    def of(
        cls,
        payments_schema: StructType,
        examples: DataFrame,
        max_example_characters: int = MAX_EXAMPLE_CHARACTERS,
    ) -> Self:
        """Create a builder. Raises ``ValueError`` instead of dropping examples that exceed the limit."""
        return cls(
            _describe_schema(payments_schema),
            _join_examples(examples, max_example_characters),
        )

    def first_tries(self, questions: DataFrame) -> DataFrame:
        """Build a first-attempt prompt for each question."""
        null_string = F.lit(None).cast("string")
        requests_df = questions.withColumns(
            {"previous_sql": null_string, "previous_error": null_string}
        )
        return self._render(requests_df, FIRST_ATTEMPT)

    def repairs(self, questions: DataFrame, attempts: DataFrame) -> DataFrame:
        """Build a repair prompt for each question whose first attempt was safe but failed.

        An empty error message gives the model no feedback, so the first-attempt prompt is reused.
        """
        first_attempt = F.col("first_try")
        failed_df = (
            pivot_attempts_by_question(
                attempts.filter(F.col("attempt") == FIRST_ATTEMPT)
            )
            .filter(first_attempt["is_safe"] & first_attempt["error"].isNotNull())
            .select(
                "question_id",
                first_attempt["cleaned_sql"].alias("previous_sql"),
                first_attempt["error"].alias("previous_error"),
            )
        )
        return self._render(questions.join(failed_df, "question_id"), REPAIR_ATTEMPT)

    def _render(self, requests: DataFrame, attempt: int) -> DataFrame:
        is_repair = F.col("previous_error") != ""
        repair_section = F.concat(
            F.lit("This statement did not run:\n"),
            "previous_sql",
            F.lit("\n\nSpark complained:\n"),
            "previous_error",
            F.lit("\n\nMend it so that it answers what the analyst asked:\n"),
        )
        examples_section = f"Answers that analysts liked:\n\n{self.worked_examples}An analyst now asks:\n"
        prompt = F.concat(
            F.lit(f"{_INSTRUCTIONS}\n{self.table_description}\n\n"),
            F.when(is_repair, repair_section).otherwise(examples_section),
            F.coalesce("question", F.lit("")),
        )
        return requests.select(
            "question_id",
            F.lit(attempt).cast("long").alias("attempt"),
            F.when(is_repair, "repair").otherwise("first").alias("prompt_kind"),
            "previous_sql",
            "previous_error",
            prompt.alias("prompt"),
        )


def _describe_schema(payments_schema: StructType) -> str:
    descriptions = {column.name: f": {column.meaning}" for column in PAYMENT_COLUMNS}
    lines = [
        f"- {field.name} {field.dataType.simpleString().upper()}{descriptions.get(field.name, '')}"
        for field in payments_schema
    ]
    return "\n".join([f"The only table is {TABLE_NAME}, with these columns:", *lines])


def _join_examples(examples: DataFrame, max_characters: int) -> str:
    example_text: Column = F.format_string(
        "Asked: %s\nAnswered: %s\n\n", "question", "sql_text"
    )
    total_characters = examples.agg(F.sum(F.length(example_text))).first()[0] or 0
    if total_characters > max_characters:
        raise ValueError(
            f"{total_characters} characters of examples do not fit into a prompt"
        )
    return "".join(
        example
        for _, example in sorted(examples.select("example_id", example_text).collect())
    )
