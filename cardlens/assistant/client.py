"""Client for a hosted language model. This code runs on the executors."""

import json
import os
import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from email.utils import mktime_tz, parsedate_tz
from http import HTTPStatus
from http.client import HTTPException
from threading import Event
from time import sleep, time
from typing import ClassVar, NamedTuple
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need cardlens installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a prompt and returns the response. Must be picklable and thread-safe.
Model = Callable[[str], str | None]

ANSWERED = "answered"


class ModelCallError(Exception):
    """A model call failed. ``retry_after`` is the delay requested by the service, in seconds."""

    status: ClassVar[str]
    may_pass: ClassVar[bool] = False

    def __init__(self, message: str = "", retry_after: float = 0):
        super().__init__(message)
        self.retry_after = retry_after


class ModelUnavailableError(ModelCallError):
    """The service is temporarily unavailable."""

    status, may_pass = "busy", True


class QuotaExceededError(ModelCallError):
    """The account has exceeded its current quota or rate limit."""

    status, may_pass = "quota", True


class PromptRejectedError(ModelCallError):
    """The service rejected this prompt, for example because it is too long."""

    status = "rejected"


class AccessDeniedError(ModelCallError):
    """The service rejected the API key, so no request can succeed."""

    status = "denied"


class CallResult(NamedTuple):
    """The result for one prompt: response or error message (``complaint``), status and call count."""

    response: str | None
    call_status: str
    calls: int
    complaint: str | None = None


@dataclass(frozen=True)
class ChatEndpoint:
    """A model served by an HTTP chat-completions endpoint.

    The API key is read on the executor from the environment variable named by ``key_variable``, so
    it never appears in query plans, serialized tasks or logs.
    """

    url: str
    model: str
    key_variable: str | None = None
    timeout_seconds: float = 60

    def __call__(self, prompt: str) -> str | None:
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        body = {"model": self.model, "messages": [{"role": "user", "content": prompt}]}
        request = Request(self.url, json.dumps(body).encode(), headers)
        try:
            with urlopen(request, timeout=self.timeout_seconds) as response:
                return json.load(response)["choices"][0]["message"]["content"]
        except HTTPError as error:
            raise _classify_error(error) from error
        except (OSError, HTTPException, json.JSONDecodeError, LookupError) as error:
            raise ModelUnavailableError(repr(error)) from error


def _classify_error(error: HTTPError) -> ModelCallError:
    if error.code in (HTTPStatus.UNAUTHORIZED, HTTPStatus.FORBIDDEN):
        return AccessDeniedError(str(error))
    if error.code == HTTPStatus.TOO_MANY_REQUESTS:
        return QuotaExceededError(str(error), _parse_retry_after(error))
    if (
        error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
        or error.code == HTTPStatus.REQUEST_TIMEOUT
    ):
        return ModelUnavailableError(str(error), _parse_retry_after(error))
    return PromptRejectedError(str(error))


def _parse_retry_after(error: HTTPError) -> float:
    """Parse the ``Retry-After`` header, either a number or an HTTP date, into a delay in seconds."""
    header = error.headers.get("Retry-After", "").strip()
    if retry_at := parsedate_tz(header):
        return mktime_tz(retry_at) - time()
    return int(header) if header.isdecimal() else 0


@dataclass(frozen=True)
class RetryingClient:
    """Calls a model, retrying with exponential backoff when it is unavailable or out of quota."""

    # The request columns, and the fatal errors that would also affect every subsequent prompt.
    inputs: ClassVar[tuple[str, ...]] = ("prompt",)
    stoppers: ClassVar[dict[str, type[ModelCallError]]] = {
        error_type.status: error_type
        for error_type in (QuotaExceededError, AccessDeniedError)
    }

    model: Model
    max_calls: int = 4
    first_wait_seconds: float = 1.0
    max_wait_seconds: float = 300.0

    def ask(self, prompt: str) -> CallResult:
        """Call the model until it responds, fails permanently, or hits the call or backoff limit."""
        call_count = 0
        while True:
            call_count += 1
            try:
                return CallResult(self.model(prompt), ANSWERED, call_count)
            except ModelCallError as error:
                delay = max(
                    self.first_wait_seconds * 2 ** (call_count - 1), error.retry_after
                )
                if (
                    not error.may_pass
                    or call_count >= self.max_calls
                    or delay > self.max_wait_seconds
                ):
                    return CallResult(None, error.status, call_count, str(error))
                sleep(delay)

    def ask_all(
        self, batches: Iterator[pd.DataFrame], threads: int
    ) -> Iterator[pd.DataFrame]:
        """Yield a partition's :class:`CallResult` rows, making up to ``threads`` concurrent calls.

        After a fatal error (see ``stoppers``), the remaining requests are skipped and produce no
        rows. The caller must then persist the partial results and fail.
        """
        stop_event = Event()

        def process_request(request: tuple) -> tuple | None:
            request_hash, *inputs = request
            if stop_event.is_set():
                return None
            result = self.ask(*inputs)
            if result.call_status in self.stoppers:
                stop_event.set()
            return *result, request_hash

        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                requests = batch[["request_hash", *self.inputs]].itertuples(index=False)
                results = filter(None, pool.map(process_request, requests))
                yield pd.DataFrame(
                    results, columns=[*CallResult._fields, "request_hash"]
                )


@dataclass(frozen=True)
class ReplayClient(RetryingClient):
    """Replays each request's ``recording``, a JSON list of calls, using the same retry logic.

    Each recording applies to a single prompt, so recorded errors never abort the job. Unknown
    outcomes and calls past the end of the recording are treated as the service being unavailable.
    """

    inputs = ("prompt", "recording")
    stoppers = {}

    model: Model | None = None
    first_wait_seconds: float = 0.0

    def ask(self, prompt: str, recording: str = "[]") -> CallResult:
        recorded_calls = iter(json.loads(recording))
        error_types = {
            error_type.status: error_type
            for error_type in (QuotaExceededError, PromptRejectedError)
        }

        def replay_next_call(_: str) -> str | None:
            call = next(recorded_calls, {})
            if call.get("outcome") == "reply":
                return call.get("response")
            raise error_types.get(call.get("outcome"), ModelUnavailableError)(
                call.get("response") or ""
            )

        return RetryingClient.ask(replace(self, model=replay_next_call), prompt)
