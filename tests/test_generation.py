"""Test calls to a hosted LLM. All models, URLs, API keys and responses are fake."""

import io
import json
from threading import Barrier
from urllib.error import HTTPError, URLError

import pandas as pd
import pytest

from cardlens import schema
from cardlens.assistant import client
from cardlens.assistant.client import (
    AccessDeniedError,
    ChatEndpoint,
    ModelUnavailableError,
    RetryingClient,
    PromptRejectedError,
    QuotaExceededError,
)
from cardlens.assistant.generation import (
    ModelResponder,
    generate_sql,
    make_replay_responder,
)
from cardlens.assistant.prompts import PromptBuilder
from cardlens.session import create_small_df
from cardlens.sources.folders import VersionedOutput
from tests.builders import assert_same_rows, collect_rows


@pytest.fixture
def prompts(spark):
    return PromptBuilder.of(
        schema.PAYMENTS, create_small_df(spark, [], schema.PROMPT_EXAMPLES)
    )


@pytest.fixture
def kept(spark, tmp_path):
    return VersionedOutput(spark, str(tmp_path / "kept"))


def create_questions_df(spark, count):
    rows = [(i, str(i)) for i in range(count)]
    return create_small_df(spark, rows, "question_id bigint, question string")


def make_scripted_stub(*side_effects):
    """Return a stub that raises or returns the next item in ``side_effects`` on each call."""
    remaining = iter(side_effects)

    def stub(*_, **__):
        effect = next(remaining)
        if isinstance(effect, Exception):
            raise effect
        return effect

    return stub


@pytest.mark.parametrize(
    ("events", "outcome", "expected_waits"),
    [
        (
            [ModelUnavailableError(), ModelUnavailableError(), "SELECT 1"],
            ("SELECT 1", "answered", 3, None),
            [1, 2],
        ),
        ([ModelUnavailableError("down")] * 4, (None, "busy", 4, "down"), [1, 2, 4]),
        (
            [QuotaExceededError(retry_after=30), "SELECT 1"],
            ("SELECT 1", "answered", 2, None),
            [30],
        ),
        (
            [QuotaExceededError("tomorrow", retry_after=86_400)],
            (None, "quota", 1, "tomorrow"),
            [],
        ),
        ([PromptRejectedError("too long")], (None, "rejected", 1, "too long"), []),
    ],
)
def test_retries_only_transient_errors(monkeypatch, events, outcome, expected_waits):
    waits = []
    monkeypatch.setattr(client, "sleep", waits.append)
    assert RetryingClient(make_scripted_stub(*events)).ask("prompt") == outcome
    assert waits == expected_waits


def test_task_sends_requests_concurrently():
    barrier = Barrier(3, timeout=10)
    requests = pd.DataFrame({"request_hash": list("abc"), "prompt": list("abc")})
    (responses,) = RetryingClient(lambda _: str(barrier.wait())).ask_all(
        [requests], threads=3
    )
    assert sorted(responses["response"]) == ["0", "1", "2"]


def test_rate_limit_and_rejection_do_not_affect_other_questions(
    spark, prompts, kept, output
):
    rate_limited = ["7"]

    def fake_model(prompt):
        question = prompt.rpartition("\n")[2]
        if question in rate_limited:
            raise QuotaExceededError(rate_limited.pop())
        if question == "8":
            raise PromptRejectedError("too long")
        return f"SELECT {question}"

    responder = ModelResponder(
        RetryingClient(fake_model, first_wait_seconds=0), kept, 2, 3, 80
    )
    generated_df = generate_sql(
        create_questions_df(spark, 400), prompts, responder, output
    )
    assert_same_rows(
        collect_rows(generated_df, "question_id", "cleaned_sql", "calls", "complaint"),
        [(8, None, 1, "too long")]
        + [(n, f"SELECT {n}", 2 if n == 7 else 1, None) for n in range(400) if n != 8],
    )


@pytest.mark.parametrize("failure", [QuotaExceededError, AccessDeniedError])
def test_fatal_error_preserves_cached_responses_and_publishes_nothing(
    spark, prompts, kept, output, failure
):
    remaining_responses = ["SELECT 'before'"] * 30

    def failing_model(_):
        if not remaining_responses:
            raise failure("no more")
        return remaining_responses.pop()

    def generate(model):
        responder = ModelResponder(
            RetryingClient(model, first_wait_seconds=0), kept, 1, 1
        )
        return generate_sql(create_questions_df(spark, 100), prompts, responder, output)

    with pytest.raises(failure, match="no more"):
        generate(failing_model)
    assert not output.numbers()
    counts_df = generate(lambda _: "SELECT 'after'").groupBy("cleaned_sql").count()
    assert_same_rows(counts_df, [("SELECT 'before'", 30), ("SELECT 'after'", 70)])


def test_replay_deduplicates_and_orders_recorded_calls(spark, prompts, kept, output):
    cases = [
        (["reply", "reply"], "reply 0", "answered", 1),
        (["busy", "quota", None, "reply"], "reply 3", "answered", 4),
        (["timeout", "rejected", "reply"], None, "rejected", 2),
        (["busy"] * 4 + ["reply"], None, "busy", 4),
        (["quota"] * 500, None, "quota", 4),
        ([], None, "busy", 4),
    ]
    calls = [
        (10 * attempt + question_id, question_id, outcome, f"{outcome} {attempt}")
        for question_id, (outcomes, *_) in enumerate([*cases, (["reply"],)])
        for attempt, outcome in enumerate(outcomes)
    ]
    responder = make_replay_responder(
        create_small_df(spark, calls[::-1] * 2, schema.MODEL_CALLS), kept
    )
    generated_df = generate_sql(
        create_questions_df(spark, len(cases)), prompts, responder, output
    )
    assert_same_rows(
        collect_rows(generated_df, "question_id", "response", "call_status", "calls"),
        [(question_id, *case[1:]) for question_id, case in enumerate(cases)],
    )


def test_oversized_examples_raise_instead_of_being_truncated(spark):
    examples_df = create_small_df(
        spark, [(1, "Why?", "SELECT 1")], schema.PROMPT_EXAMPLES
    )
    with pytest.raises(ValueError, match="do not fit"):
        PromptBuilder.of(schema.PAYMENTS, examples_df, max_example_characters=10)


def test_unexpected_errors_propagate():
    with pytest.raises(PermissionError):
        RetryingClient(make_scripted_stub(PermissionError())).ask("prompt")


def test_endpoint_sends_prompt_and_api_key(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        return io.StringIO(
            json.dumps({"choices": [{"message": {"content": "SELECT 1"}}]})
        )

    monkeypatch.setattr(client, "urlopen", fake_urlopen)
    monkeypatch.setenv("MADE_UP_KEY", "not-a-key")
    assert (
        ChatEndpoint("https://model.invalid/chat", "m", "MADE_UP_KEY")("Why?")
        == "SELECT 1"
    )
    assert requests[0].get_header("Authorization") == "Bearer not-a-key"
    assert json.loads(requests[0].data)["messages"] == [
        {"role": "user", "content": "Why?"}
    ]


@pytest.mark.parametrize(
    ("status", "raised"),
    [
        (None, ModelUnavailableError),
        (503, ModelUnavailableError),
        (429, QuotaExceededError),
        *((status, PromptRejectedError) for status in (400, 413, 422)),
        *((status, AccessDeniedError) for status in (401, 403)),
    ],
)
def test_endpoint_distinguishes_transient_from_permanent_errors(
    monkeypatch, status, raised
):
    error = HTTPError("", status, "", {}, None) if status else URLError("no route")
    monkeypatch.setattr(client, "urlopen", make_scripted_stub(error))
    with pytest.raises(raised):
        ChatEndpoint("https://model.invalid/chat", "m")("Why?")


@pytest.mark.parametrize(
    ("header", "seconds"),
    [("12", 12), ("Thu, 01 Jan 1970 00:01:00 GMT", 50), ("soon", 0)],
)
def test_endpoint_parses_retry_after_header(monkeypatch, header, seconds):
    monkeypatch.setattr(client, "time", lambda: 10)
    rate_limit_error = HTTPError("", 429, "", {"Retry-After": header}, None)
    monkeypatch.setattr(client, "urlopen", make_scripted_stub(rate_limit_error))
    with pytest.raises(QuotaExceededError) as exc_info:
        ChatEndpoint("https://model.invalid/chat", "m")("Why?")
    assert exc_info.value.retry_after == seconds


def test_deduplicates_prompts_and_resends_only_unanswered_on_rerun(
    spark, prompts, kept, output
):
    question_texts = ["count", "count", "count", "wipe", None]
    questions_df = create_small_df(
        spark, enumerate(question_texts), "question_id bigint, question string"
    )
    call_count = spark.sparkContext.accumulator(0)

    def generate(responses):
        def fake_model(prompt):
            call_count.add(1)
            question = prompt.rpartition("\n")[2]
            if question not in responses:
                raise ModelUnavailableError
            return responses[question]

        responder = ModelResponder(
            RetryingClient(fake_model, max_calls=1), kept, 2, prompts_per_task=1
        )
        generated_df = generate_sql(questions_df, prompts, responder, output)
        return collect_rows(generated_df, "question_id", "cleaned_sql", "reason")

    answered_rows = [(i, "SELECT 1", "safe") for i in range(3)] + [
        (3, "DROP t", "not_select")
    ]
    first_run = generate({"count": "```sql\nSELECT 1\n```", "wipe": "DROP t"})
    assert_same_rows(first_run, [*answered_rows, (4, None, "no_response")])
    assert call_count.value == 3
    assert_same_rows(
        generate({"": "SELECT 2"}), [*answered_rows, (4, "SELECT 2", "safe")]
    )
    assert call_count.value == 4
    assert len(generate({})) == 5 and call_count.value == 4
