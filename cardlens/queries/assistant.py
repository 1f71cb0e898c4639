"""Queries for prompting, auditing and running the SQL assistant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.assistant import answers, audit, generation
from cardlens.assistant.prompts import PromptBuilder
from cardlens.functions.sql_text import FORBIDDEN_KEYWORDS
from cardlens.queries.common import create_output
from cardlens.sources.tables import (
    ATTEMPTS,
    MODEL_CALLS,
    PAYMENTS,
    PROMPT_EXAMPLES,
    QUESTIONS,
    REQUESTS,
)


def sql_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip Markdown code fences and surrounding whitespace from each logged response."""
    return audit.get_cleaned_responses(ATTEMPTS.read(spark, data_dir))


_SPACE_SQL = r"[\pZ\t-\r\x1c-\x1f\x85]+"

_CLEANED_SQL = f"""
SELECT DISTINCT *,
       response.regexp_replace('^{_SPACE_SQL}|{_SPACE_SQL}$', '', 'g')
               .regexp_replace('(?m)^```sql|```$', '', 'g')
               .regexp_replace('^{_SPACE_SQL}|{_SPACE_SQL}$', '', 'g') AS cleaned_sql
FROM sql_attempts
"""

SQL_CLEANUP_SQL = f"SELECT log_id, cleaned_sql FROM ({_CLEANED_SQL})"


def sql_safety_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SQL safety check result and reason for each logged response."""
    return audit.safety_audit(ATTEMPTS.read(spark, data_dir))


_JUDGED_SQL = f"""
SELECT *, [word FOR word IN {list(FORBIDDEN_KEYWORDS)} IF contains(upper_sql, word)][1] AS found,
       CASE WHEN upper_sql IS NULL THEN 'no_response'
            WHEN upper_sql NOT LIKE 'SELECT%' THEN 'not_select'
            WHEN found IS NOT NULL THEN 'forbidden_keyword' ELSE 'safe' END AS reason
FROM (SELECT *, upper(cleaned_sql) AS upper_sql FROM ({_CLEANED_SQL}))
"""

SQL_SAFETY_AUDIT_SQL = f"""
SELECT log_id, reason = 'safe' AS is_safe, reason,
       CASE reason WHEN 'forbidden_keyword' THEN found END AS keyword
FROM ({_JUDGED_SQL})
"""


def guard_false_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count safety check false positives by the identifier that triggered them."""
    return audit.count_false_positive_words(ATTEMPTS.read(spark, data_dir))


GUARD_FALSE_ALARMS_SQL = f"""
WITH blocked AS (
    SELECT *, regexp_extract_all(upper_sql, '\\w+') AS words
    FROM ({_JUDGED_SQL}) WHERE reason = 'forbidden_keyword'
), innocent AS (
    SELECT log_id, question_id, unnest(words) AS word
    FROM blocked WHERE NOT list_has_any(words, {list(FORBIDDEN_KEYWORDS)})
)
SELECT word, count(DISTINCT log_id) AS replies, count(DISTINCT question_id) AS questions
FROM innocent WHERE regexp_matches(word, '{"|".join(FORBIDDEN_KEYWORDS)}') GROUP BY 1
"""


def sql_repair_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged question's final status and the SQL that answered it, if any."""
    questions = QUESTIONS.read(spark, data_dir).select("question_id")
    return audit.with_outcomes(questions, ATTEMPTS.read(spark, data_dir))


SQL_REPAIR_OUTCOMES_SQL = f"""
WITH tries AS (
    FROM ({_JUDGED_SQL}) QUALIFY log_id = min(log_id) OVER (PARTITION BY question_id, attempt)
)
SELECT asked.question_id,
       CASE WHEN try1.response IS NULL THEN 'unavailable'
            WHEN try1.reason <> 'safe' THEN 'blocked'
            WHEN try1.error IS NULL THEN 'ok'
            WHEN try2.reason IS DISTINCT FROM 'safe' THEN 'uncorrectable'
            WHEN try2.error IS NULL THEN 'corrected' ELSE 'failed' END AS status,
       CASE status WHEN 'ok' THEN try1.cleaned_sql WHEN 'corrected' THEN try2.cleaned_sql END
       AS final_sql
FROM analyst_questions AS asked
LEFT JOIN (FROM tries WHERE attempt = 1) AS try1 ON try1.question_id = asked.question_id
LEFT JOIN (FROM tries WHERE attempt = 2) AS try2 ON try2.question_id = asked.question_id
"""


def question_outcomes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily question counts by status, with answer and repair rates."""
    return audit.outcomes_by_day(
        QUESTIONS.read(spark, data_dir), ATTEMPTS.read(spark, data_dir)
    )


_STATUS_COUNTS_SQL = ", ".join(
    f"count(*) FILTER (status = '{status}') AS n_{status}" for status in audit.STATUSES
)

QUESTION_OUTCOMES_BY_DAY_SQL = f"""
SELECT *, (n_ok + n_corrected) / questions AS answer_rate,
       n_corrected / nullif(n_corrected + n_uncorrectable + n_failed, 0) AS repair_rate
FROM (
    SELECT asked_at::DATE AS day, count(*) AS questions, {_STATUS_COUNTS_SQL}
    FROM analyst_questions JOIN ({SQL_REPAIR_OUTCOMES_SQL}) USING (question_id) GROUP BY 1
)
"""


def sql_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an initial prompt per question, plus a repair prompt if the first attempt failed."""
    questions = QUESTIONS.read(spark, data_dir)
    attempts = ATTEMPTS.read(spark, data_dir)
    builder = PromptBuilder.of(
        PAYMENTS.read_as_stored(spark, data_dir).schema,
        PROMPT_EXAMPLES.read(spark, data_dir),
    )
    return builder.first_tries(questions).unionByName(
        builder.repairs(questions, attempts)
    )


def generate_sql_for_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate SQL for each question, with retries, by replaying recorded model calls."""
    return generation.generate_sql(
        QUESTIONS.read(spark, data_dir),
        PromptBuilder.of(PAYMENTS.declared, PROMPT_EXAMPLES.read(spark, data_dir)),
        generation.make_replay_responder(
            MODEL_CALLS.read(spark, data_dir), create_output(spark, "replies")
        ),
        create_output(spark, "generated-sql"),
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return REQUESTS.read(spark, data_dir).withColumnRenamed("request_id", "question_id")


def guarded_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all result rows of recorded first responses that pass the safety check and execute."""
    responses = _read_requests(spark, data_dir).selectExpr(
        "question_id", "first_response AS response"
    )
    payments = PAYMENTS.read(spark, data_dir)
    output = create_output(spark, "answers")
    result_rows = answers.execute_responses(responses, payments, output)
    return result_rows.select(F.col("question_id").alias("request_id"), "result_row")


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer recorded requests with at most one repair attempt each and return their outcomes."""
    requests = _read_requests(spark, data_dir)
    outcomes = answers.answer_questions(
        requests,
        PROMPT_EXAMPLES.read(spark, data_dir),
        PAYMENTS.read(spark, data_dir),
        answers.make_recorded_responder(requests),
        create_output(spark, "answers"),
    )
    return outcomes.withColumnRenamed("question_id", "request_id")
