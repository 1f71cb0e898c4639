"""Audits of the assistant's attempt log. This module never executes the logged SQL.

``attempts`` has one row per model call: ``log_id``, ``question_id``, ``attempt`` (1 for the first
attempt, 2 for the repair), the raw ``response`` and its execution ``error``, if any.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions import clock, sql_text

FIRST_ATTEMPT = 1
REPAIR_ATTEMPT = 2

STATUSES = ("ok", "corrected", "blocked", "unavailable", "uncorrectable", "failed")


def with_safety_checks(responses: DataFrame) -> DataFrame:
    """Add ``cleaned_sql`` and the safety check columns ``is_safe``, ``reason`` and ``keyword``."""
    upper_sql = F.col("upper_sql")
    reason = F.col("reason")
    keyword = F.when(
        reason == "forbidden_keyword", sql_text.first_forbidden_keyword(upper_sql)
    )
    return (
        responses.withColumn("cleaned_sql", sql_text.cleaned_sql(F.col("response")))
        .withColumn("upper_sql", sql_text.upper_case(F.col("cleaned_sql")))
        .withColumn("reason", sql_text.guard_reason(upper_sql))
        .withColumns({"is_safe": reason == "safe", "keyword": keyword})
        .drop("upper_sql")
    )


def get_cleaned_responses(attempts: DataFrame) -> DataFrame:
    """Return the cleaned SQL for each logged response, deduplicated."""
    return with_safety_checks(attempts).select("log_id", "cleaned_sql").distinct()


def safety_audit(attempts: DataFrame) -> DataFrame:
    """Return each logged response's safety result, deduplicating last to avoid shuffling SQL text."""
    return (
        with_safety_checks(attempts)
        .select("log_id", "is_safe", "reason", "keyword")
        .distinct()
    )


def count_false_positive_words(attempts: DataFrame) -> DataFrame:
    """Count, per word, responses and questions blocked only by false positives like ``LAST_UPDATE``."""
    matched_words = sql_text.words_with_keyword(
        sql_text.upper_case(F.col("cleaned_sql"))
    )
    matches_df = with_safety_checks(attempts).select(
        "log_id",
        "question_id",
        F.when(F.col("keyword").isNotNull(), matched_words).alias("words"),
    )
    is_false_positive = ~F.arrays_overlap(
        "words", F.lit(list(sql_text.FORBIDDEN_KEYWORDS))
    )
    return (
        matches_df.withColumn(
            "word", F.explode(F.when(is_false_positive, F.col("words")))
        )
        .groupBy("word", "question_id")
        .agg(F.count_distinct("log_id").alias("replies"))
        .groupBy("word")
        .agg(F.sum("replies").alias("replies"), F.count("*").alias("questions"))
    )


def pivot_attempts_by_question(attempts: DataFrame) -> DataFrame:
    """Return ``first_try`` and ``repair`` structs per question, each from its earliest log entry."""

    def get_earliest_entry(attempt: int) -> Column:
        log_id = F.when(F.col("attempt") == attempt, F.col("log_id"))
        return F.min_by(F.struct("cleaned_sql", "is_safe", "error"), log_id)

    return (
        with_safety_checks(
            attempts.filter(F.col("attempt").isin(FIRST_ATTEMPT, REPAIR_ATTEMPT))
        )
        .groupBy("question_id")
        .agg(
            get_earliest_entry(FIRST_ATTEMPT).alias("first_try"),
            get_earliest_entry(REPAIR_ATTEMPT).alias("repair"),
        )
    )


def with_outcomes(questions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add each question's ``status`` and ``final_sql`` under the single-repair policy.

    Only a safe first attempt that failed is eligible for repair. There is no third attempt.
    """
    first_attempt = F.col("first_try")
    repair = F.col("repair")
    status = F.col("status")
    outcome = (
        F.when(first_attempt["cleaned_sql"].isNull(), "unavailable")
        .when(~first_attempt["is_safe"], "blocked")
        .when(first_attempt["error"].isNull(), "ok")
        .when(repair.isNull() | ~repair["is_safe"], "uncorrectable")
        .when(repair["error"].isNull(), "corrected")
        .otherwise("failed")
    )
    successful_attempt = F.when(status == "ok", first_attempt).when(
        status == "corrected", repair
    )
    return (
        questions.join(pivot_attempts_by_question(attempts), "question_id", "left")
        .withColumn("status", outcome)
        .select(
            *questions.columns,
            status,
            successful_attempt["cleaned_sql"].alias("final_sql"),
        )
    )


def outcomes_by_day(questions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return daily question counts by status, with the answer rate and repair success rate."""
    answered_count = F.col("n_ok") + F.col("n_corrected")
    repair_count = F.col("n_corrected") + F.col("n_uncorrectable") + F.col("n_failed")
    return (
        with_outcomes(questions, attempts)
        .groupBy(clock.day_of("asked_at"))
        .agg(
            F.count("*").alias("questions"),
            *(
                F.count_if(F.col("status") == status).alias(f"n_{status}")
                for status in STATUSES
            ),
        )
        .withColumn("answer_rate", answered_count / F.col("questions"))
        .withColumn("repair_rate", F.try_divide(F.col("n_corrected"), repair_count))
    )
