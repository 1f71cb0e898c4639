"""Tests for the SQL assistant. All questions, responses and attack payloads are synthetic."""

import re
from itertools import filterfalse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cardlens import schema
from cardlens.assistant import answers, audit
from cardlens.assistant.prompts import PromptBuilder
from cardlens.assistant.sandbox import StatementRejectedError, Sandbox
from cardlens.queries import amounts, assistant, cards, rates
from cardlens.session import create_small_df
from cardlens.sources.tables import ATTEMPTS, PAYMENTS, QUESTIONS
from tests.builders import (
    assert_same_rows,
    collect_column,
    payments,
    collect_rows,
    table,
)


@pytest.fixture
def examples(spark):
    rows = [
        (2, "Second {question}?", "SELECT 2"),
        (1, "First %s question?", "SELECT 1"),
    ]
    return create_small_df(spark, rows, schema.PROMPT_EXAMPLES)


def test_safety_checks_clean_and_validate_responses(spark):
    cases = [
        ("\t\nselect amt;\xa0", "select amt;", "safe", None),
        ("```sql\nSELECT 1\n```", "SELECT 1", "safe", None),
        ("```\nSELECT 1\n```\x1f", "SELECT 1", "safe", None),
        ("SELECT nope FROM", "SELECT nope FROM", "safe", None),
        ("```SQL\nSELECT 1\n```", "```SQL\nSELECT 1", "not_select", None),
        ("```\r\nSELECT 1\r\n```", "```\r\nSELECT 1", "not_select", None),
        ("\ufeffSELECT 1", "\ufeffSELECT 1", "not_select", None),
        ("DROP TABLE t", "DROP TABLE t", "not_select", None),
        ("", "", "not_select", None),
        (None, None, "no_response", None),
        ("SELECT 'Halter'", "SELECT 'Halter'", "forbidden_keyword", "ALTER"),
        (
            "SELECT 1; drop t; delete t",
            "SELECT 1; drop t; delete t",
            "forbidden_keyword",
            "DELETE",
        ),
        ("ſelect 'é', 'ınſert'", "ſelect 'é', 'ınſert'", "forbidden_keyword", "INSERT"),
    ]
    responses_df = create_small_df(
        spark, [case[:1] for case in cases], "response string"
    )
    checked_df = audit.with_safety_checks(responses_df)
    assert (
        collect_rows(checked_df, "response", "cleaned_sql", "reason", "keyword")
        == cases
    )


def test_outcomes_follow_single_repair_policy(spark):
    safe = "SELECT 1"
    fixed = "SELECT 2"
    unsafe = "DROP TABLE t"
    cases = [
        ([], "unavailable", None),
        ([(1, None, None), (2, fixed, None)], "unavailable", None),
        ([(1, unsafe, None), (2, fixed, None)], "blocked", None),
        ([(1, safe, None), (1, safe, "logged again")], "ok", safe),
        ([(1, safe, "")], "uncorrectable", None),
        (
            [(1, safe, "oops"), (2, unsafe, None), (3, fixed, None)],
            "uncorrectable",
            None,
        ),
        ([(1, safe, "oops"), (2, fixed, None)], "corrected", fixed),
        ([(1, safe, "oops"), (2, fixed, "oops")], "failed", None),
    ]
    log_rows = [
        (10 * question_id + i, question_id, attempt, None, response, error)
        for question_id, (attempts, _, _) in enumerate(cases)
        for i, (attempt, response, error) in enumerate(attempts)
    ]
    questions_df = spark.range(len(cases)).toDF("question_id")
    assert_same_rows(
        audit.with_outcomes(
            questions_df, create_small_df(spark, log_rows, schema.ATTEMPTS)
        ),
        [(question_id, *case[1:]) for question_id, case in enumerate(cases)],
    )


def appear_in_order(text, *substrings):
    positions = [text.index(substring) for substring in substrings]
    return positions == sorted(positions)


def test_prompts_contain_sections_verbatim_and_in_order(spark, examples):
    builder = PromptBuilder.of(schema.PAYMENTS, examples)
    question_rows = [
        {"question_id": 1, "question": "50% of {all} $1?"},
        {"question_id": 2},
    ]
    failed_attempts = [
        {
            "log_id": n,
            "question_id": n,
            "attempt": 1,
            "response": " SELECT x ",
            "error": error,
        }
        for n, error in [(1, "no column x"), (2, "")]
    ]
    questions_df = table(spark, schema.QUESTIONS, question_rows)
    first, blank = builder.first_tries(questions_df).collect()
    attempts_df = table(spark, schema.ATTEMPTS, failed_attempts)
    repair, retry = sorted(builder.repairs(questions_df, attempts_df).collect())

    schema_parts = ["transactions", *(f"- {name} " for name in schema.PAYMENTS.names)]
    example_parts = ["First %s question?", "SELECT 1", "Second {question}?", "SELECT 2"]
    assert appear_in_order(first.prompt, *schema_parts, *example_parts)
    assert first.prompt == blank.prompt + "50% of {all} $1?"
    assert appear_in_order(
        repair.prompt, *schema_parts, "SELECT x", "no column x", "50% of {all} $1?"
    )
    assert repair.prompt_kind == "repair" and example_parts[0] not in repair.prompt
    assert (retry.attempt, retry.prompt_kind, retry.prompt) == (
        2,
        "first",
        blank.prompt,
    )


def test_only_safe_but_failed_statements_get_second_prompt(spark, sample_dir):
    prompts_df = assistant.sql_prompts(spark, sample_dir)
    questions_df = QUESTIONS.read(spark, sample_dir)
    attempts_df = ATTEMPTS.read(spark, sample_dir)
    outcomes = collect_rows(
        audit.with_outcomes(questions_df, attempts_df), "question_id", "status"
    )
    retry_statuses = {"corrected", "uncorrectable", "failed"}
    expected = [(question_id, 1) for question_id, _ in outcomes]
    expected += [
        (question_id, 2) for question_id, status in outcomes if status in retry_statuses
    ]
    assert_same_rows(collect_rows(prompts_df, "question_id", "attempt"), expected)


@pytest.fixture(scope="module")
def secret_path(spark, tmp_path_factory):
    """Create data that the caller can read by path, table or view, but sandboxed SQL must not."""
    path = str(tmp_path_factory.mktemp("secret") / "table")
    secret_df = spark.range(3)
    secret_df.write.saveAsTable("transactions", path=path)
    secret_df.createTempView("secret_view")
    secret_df.createGlobalTempView("transactions")
    spark.sql("CREATE VIEW stored_secret AS SELECT 42 AS id")
    yield path
    spark.sql("DROP VIEW stored_secret")
    spark.sql("DROP TABLE default.transactions")
    spark.catalog.dropTempView("secret_view")
    spark.catalog.dropGlobalTempView("transactions")


@pytest.fixture(scope="module")
def sandbox(spark, secret_path):
    return Sandbox(
        payments(spark, {"amt": 1}, {"amt": 2, "city": "reflect; parquet.`/x`"})
    )


class TestSandbox:
    @pytest.mark.parametrize(
        "statement",
        [
            "select count(*) from TRANSACTIONS;",
            "SELECT amt FROM transactions WHERE city = 'reflect; parquet.`/x`' -- java_method",
            "SELECT (SELECT max(amt) FROM transactions)",
            "SELECT count(*) FROM transactions a JOIN transactions b USING (idx)",
            "SELECT n FROM (WITH t AS (SELECT count(*) AS n FROM transactions) SELECT * FROM t)",
            "SELECT max(x) FROM explode(transform(array(0, 1), n -> n + 1)) AS t(x)",
            "SELECT x FROM VALUES (2) AS t(x)",
            "SELECT max(r) FROM (SELECT rank() OVER (ORDER BY amt) AS r FROM transactions)",
        ],
    )
    def test_allows_queries_on_payments(self, sandbox, statement):
        assert collect_rows(sandbox.select(statement)) == [(2,)]

    @pytest.mark.parametrize(
        "statement",
        [
            "CREATE TABLE made (x INT)",
            "SELECT 1; CREATE TABLE made (x INT)",
            "SELECT * FROM secret_view",
            "SELECT * FROM stored_secret",
            "SELECT * FROM default.transactions",
            "SELECT * FROM global_temp.transactions",
            "SELECT * FROM IDENTIFIER('default.' || 'transactions')",
            "SELECT * FROM parquet.`{path}`",
            "SELECT * FROM range(10)",
            "SELECT idx FROM transactions WHERE idx IN (SELECT id FROM default.transactions)",
            "SELECT (SELECT (SELECT max(id) FROM default.transactions))",
            "SELECT * FROM (WITH transactions AS (TABLE default.transactions) TABLE transactions)",
            "SELECT * FROM transactions, LATERAL (SELECT id FROM default.transactions)",
            "SELECT reflect('java.lang.System', 'getenv')",
            "SELECT `Java_Method`('java.lang.System', 'getenv')",
            "SELECT IDENTIFIER('ref' || 'lect')('java.lang.System', 'getenv')",
            "SELECT 1 WHERE EXISTS (SELECT try_reflect('java.lang.System', 'getenv'))",
            "SELECT transform(array(1), x -> nvl(reflect('java.lang.System', 'getenv'), ''))",
            "SELECT * FROM VALUES (reflect('java.lang.System', 'getenv'))",
            "SELECT TRANSFORM (idx) USING 'cat' AS x FROM transactions",
        ],
    )
    def test_rejects_disallowed_statements(
        self, spark, sandbox, secret_path, statement
    ):
        with pytest.raises((StatementRejectedError, PySparkException)):
            sandbox.select(statement.format(path=secret_path))
        assert not spark.catalog.tableExists("made")

    @pytest.mark.parametrize(
        "statement",
        [
            "SELECT from_xml('<r><a>1</a></r>', 'a INT', map('rowValidationXSDPath', '/x')).a",
            "SELECT * FROM VALUES (schema_of_xml('<r/>', map('rowValidationXSDPath', '/x')))",
            "SELECT IDENTIFIER('FROM_' || 'XML')('<r/>', 'a INT')",
            """SELECT xpath_string('<!DOCTYPE r SYSTEM "file:///x"><r/>', 'r')""",
            "SELECT input_file_name() FROM transactions",
            "SELECT current_user()",
            "SELECT session_user",
            "SELECT * FROM VALUES (current_user)",
            "SELECT version()",
        ],
    )
    def test_rejects_functions_that_expose_host_files_or_metadata(
        self, sandbox, statement
    ):
        with pytest.raises(StatementRejectedError, match="host"):
            sandbox.select(statement)

    def test_hides_source_file_paths(self, spark, sample_dir):
        file_backed_sandbox = Sandbox(PAYMENTS.read(spark, sample_dir))
        with pytest.raises(PySparkException, match="UNRESOLVED_COLUMN"):
            file_backed_sandbox.select("SELECT _metadata.file_path FROM transactions")

    def test_rejects_functions_in_risky_groups_unless_allowlisted(self, spark, sandbox):
        allowlist = r"(try_)?aes_.*|assert_true|bitmap_.*|(hll|kll|theta)_.*|approx_top_k_estimate|"
        allowlist += (
            r"monotonically_increasing_id|raise_error|spark_partition_id|typeof|uuid"
        )
        registry = spark._jsparkSession.sessionState().functionRegistry()
        names = registry.listFunction()
        functions = (
            registry.lookupFunction(names.apply(i)).get() for i in range(names.size())
        )
        risky_names = [
            f.getName() for f in functions if re.match("misc|xml|avro", f.getGroup())
        ]
        assert {"from_xml", "input_file_name", "reflect"} < set(risky_names)
        for name in filterfalse(re.compile(allowlist).fullmatch, risky_names):
            with pytest.raises(StatementRejectedError):
                sandbox.select(f"SELECT {name}()")

    def test_does_not_substitute_environment_variables(self, sandbox):
        assert collect_rows(sandbox.select("SELECT '${env:PATH}'")) == [
            ("${env:PATH}",)
        ]


def test_execute_responses_returns_full_results_and_isolates_failures(spark, output):
    payments_df = payments(
        spark, {"amt": 0}, {"amt": 2, "job": None}, {"amt": 2, "job": None}
    )
    statements = [
        "SELECT amt, amt, job, is_fraud, NULL FROM transactions",
        "SELECT 1 / amt FROM transactions",
        "SELECT 1 FROM transactions WHERE false",
        "DELETE FROM transactions",
    ]
    responses_df = create_small_df(
        spark, enumerate(statements), "question_id bigint, response string"
    )
    assert_same_rows(
        answers.execute_responses(responses_df, payments_df.repartition(3), output),
        [("0.00|0.00|Tester|false|NULL", 0)] + [("2.00|2.00|NULL|false|NULL", 0)] * 2,
    )
    log_rows = output.latest().read(answers.LOG_TABLE).orderBy("question_id").collect()
    assert [row.result_rows for row in log_rows] == [3, None, 0, None]
    assert "DIVIDE_BY_ZERO" in log_rows[1].error and log_rows[3].reason == "not_select"


def test_stores_complex_types_and_isolates_errors_per_request(spark, examples, output):
    expected_statuses = {
        "SELECT 1": "ok",
        "SELECT struct(amt, amt) FROM transactions": "ok",
        "SELECT array(map('k', struct(idx, IDX, NULL))), struct(), map() FROM transactions": "ok",
        "SELECT make_interval(1), INTERVAL '1' YEAR AS `a.b`": "ok",
        "SELECT parse_json(job) FROM transactions": "uncorrectable",
        "SELECT from_json('{', 'a INT', map('mode', 'FAILFAST'))": "uncorrectable",
        "SELECT raise_error('java.io.IOException')": "uncorrectable",
        "SELECT current_user()": "uncorrectable",
    }
    recordings_df = create_small_df(
        spark,
        [(i, "Why?", statement, None) for i, statement in enumerate(expected_statuses)],
        "question_id bigint, question string, first_response string, repair_response string",
    )
    outcomes_df = answers.answer_questions(
        recordings_df,
        examples,
        payments(spark, {}),
        answers.make_recorded_responder(recordings_df),
        output,
    )
    assert collect_column(outcomes_df.orderBy("question_id"), "status") == list(
        expected_statuses.values()
    )
    assert collect_rows(answers.read_answer(output.latest(), 1)) == [((10, 10),)]


def test_storage_failure_aborts_run_instead_of_counting_as_sql_error(
    spark, output, tmp_path
):
    payments(spark, {}).write.parquet(str(tmp_path / "stored"))
    payments_df = spark.read.parquet(str(tmp_path / "stored"))
    (tmp_path / "stored").rename(tmp_path / "unreachable")
    response_rows = [(1, "SELECT amt FROM transactions")]
    responses_df = create_small_df(
        spark, response_rows, "question_id bigint, response string"
    )
    with pytest.raises(Py4JJavaError, match="FileNotFoundException"):
        answers.execute_responses(responses_df, payments_df, output)
    assert not output.numbers()


def test_recorded_example_answers_match_reports(spark, sample_dir):
    answers_df = assistant.guarded_select(spark, sample_dir)
    assert set(collect_column(answers_df, "request_id")) == {1, 2, 3, 4, 5, 7}
    reports = (
        amounts.avg_amount_by_label,
        rates.top_categories_by_rate,
        cards.busiest_card,
    )
    for request_id, report in enumerate(reports, start=1):
        actual_df = answers_df.filter(F.col("request_id") == request_id).select(
            "result_row"
        )
        assert_same_rows(actual_df, answers.as_text(report(spark, sample_dir)))


def test_failed_statement_is_repaired_once_using_actual_error(spark, examples, output):
    valid_sql = "SELECT idx, idx, NULL FROM transactions;"
    invalid_sql = "SELECT nope FROM transactions"
    cases = [
        (f"```sql\n{valid_sql}\n```", invalid_sql, "ok", valid_sql, 2),
        (invalid_sql, valid_sql, "corrected", valid_sql, 2),
        (invalid_sql, invalid_sql, "failed", None, None),
        (invalid_sql, None, "uncorrectable", None, None),
        ("DROP TABLE transactions", valid_sql, "blocked", None, None),
        (None, valid_sql, "unavailable", None, None),
    ]
    recordings_df = create_small_df(
        spark,
        [(i, "Why?", *case[:2]) for i, case in enumerate(cases)],
        "question_id bigint, question string, first_response string, repair_response string",
    )
    outcomes_df = answers.answer_questions(
        recordings_df,
        examples,
        payments(spark, {}, {}),
        answers.make_recorded_responder(recordings_df),
        output,
    )
    assert_same_rows(outcomes_df, [(i, *case[2:]) for i, case in enumerate(cases)])
    assert (output.latest() / answers.ANSWERS_DIR).names() == [
        "question_id=0",
        "question_id=1",
    ]
    repairs = output.latest().read(answers.LOG_TABLE).filter("attempt = 2").collect()
    assert sorted(repair.question_id for repair in repairs) == [1, 2, 3]
    assert all(
        appear_in_order(repair.prompt, invalid_sql, "UNRESOLVED_COLUMN")
        for repair in repairs
    )
