"""Asking the weather provider: transports, the access key, and retries. This code runs inside tasks."""

from __future__ import annotations

import itertools
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from typing import Any, Protocol

from skyledger.runtime import register_pickle_by_value

ACCESS_KEY_VARIABLE = "SKYLEDGER_ACCESS_KEY"

# The provider's settings: what is asked for by default, how long to wait, and how often to try each feed.
DEFAULT_QUERY = "Phnom Penh"
TIMEOUT_SECONDS = 30
RETRY_DELAY_SECONDS = 120
MAX_ATTEMPTS_BY_FEED = {"current": 3, "history": 2}

# How many failed requests a task holds for their retries before it waits for the oldest.
MAX_WAITING = 5000

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class Request:
    """One attempt at one request. ``row`` is the request's row, with any columns that a transport has added."""

    feed: str
    attempt: int
    row: Mapping[str, Any]

    def parameters(self) -> dict[str, str]:
        """The query parameters, apart from the access key."""
        query = (
            DEFAULT_QUERY
            if self.row["location_query"] is None
            else self.row["location_query"]
        )
        if self.feed == "history":
            return {
                "q": query,
                "dt": self.row["request_day"].isoformat(),
                "hour": "0-23",
            }
        return {"q": query, "aqi": "no"}


@dataclass(frozen=True)
class Response:
    """What came back. A transport may give its own number for the answer, and its own fetch time."""

    http_status: int | None = None
    body: str | None = None
    answer_id: int | None = None
    fetched_at: datetime | None = None


class Transport(Protocol):
    """A way of getting answers. It must be picklable, and raises ``OSError`` if nothing comes back in time."""

    def get(self, request: Request, access_key: str, timeout: float) -> Response:
        """Make one attempt."""


@dataclass(frozen=True)
class HttpTransport:
    """Asks ``base_url/current.json`` and ``base_url/history.json``."""

    base_url: str

    def get(self, request: Request, access_key: str, timeout: float) -> Response:
        """Make one HTTP request. An error status is an answer like any other."""
        query = urllib.parse.urlencode({"key": access_key, **request.parameters()})
        url = f"{self.base_url.rstrip('/')}/{request.feed}.json?{query}"
        try:
            response = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as refusal:
            response = refusal
        with response:
            return Response(response.status, response.read().decode(errors="replace"))


class RecordedTransport:
    """Replays the answers in the column ``recorded`` of each request, one per attempt."""

    def get(self, request: Request, access_key: str, timeout: float) -> Response:
        """The recorded answer for this attempt, or a timeout if there is none."""
        recorded = request.row["recorded"] or []
        if request.attempt > len(recorded):
            raise TimeoutError("no answer was recorded")
        return Response(**recorded[request.attempt - 1])


class RepeatingTransport:
    """Replays ``recorded`` across runs, going on after the attempts ``asked_before``. The last answer repeats."""

    def get(self, request: Request, access_key: str, timeout: float) -> Response:
        """The recorded answer that is due, or a timeout if there is none at all."""
        if not (recorded := request.row["recorded"]):
            raise TimeoutError("no answer was recorded")
        return Response(
            **recorded[
                min(request.row["asked_before"] + request.attempt, len(recorded)) - 1
            ]
        )


@dataclass(frozen=True)
class ProviderClient:
    """A transport with the key and the patience to use it. The key is scrubbed from all that comes back."""

    transport: Transport
    access_key: str = field(
        default_factory=lambda: os.environ.get(ACCESS_KEY_VARIABLE, ""), repr=False
    )
    timeout: float = TIMEOUT_SECONDS
    retry_delay: float = RETRY_DELAY_SECONDS

    def __post_init__(self) -> None:
        if not self.access_key:
            raise ValueError(
                f"the provider's access key is missing: set {ACCESS_KEY_VARIABLE}"
            )

    def attempts(
        self, feed: str, rows: Iterable[Mapping[str, Any]]
    ) -> Iterator[dict[str, Any]]:
        """Try each request until it succeeds or runs out of attempts, and yield its row with each outcome.

        A failed request waits for its retry while the others go ahead. Retries that are due come before new
        requests, and at most ``MAX_WAITING`` wait, so memory doesn't grow with the number of requests.
        """
        waiting: deque[tuple[float, Request]] = deque()

        def make(request: Request) -> dict[str, Any]:
            outcome = self._attempt(request)
            is_last = (
                outcome["succeeded"] or request.attempt == MAX_ATTEMPTS_BY_FEED[feed]
            )
            if not is_last:
                waiting.append(
                    (
                        time.monotonic() + self.retry_delay,
                        Request(feed, request.attempt + 1, request.row),
                    )
                )
            return {
                **request.row,
                **outcome,
                "attempt": request.attempt,
                "is_last": is_last,
            }

        def retry_oldest() -> dict[str, Any]:
            due, request = waiting.popleft()
            if (pause := due - time.monotonic()) > 0:
                time.sleep(pause)
            return make(request)

        for row in rows:
            yield make(Request(feed, 1, row))
            while waiting and (
                len(waiting) >= MAX_WAITING or waiting[0][0] <= time.monotonic()
            ):
                yield retry_oldest()
        while waiting:
            yield retry_oldest()

    def until_failure(
        self, feed: str, rows: Iterable[Mapping[str, Any]]
    ) -> Iterator[dict[str, Any]]:
        """Like ``attempts``, but try once, and leave out the rest of a location's consecutive rows after a failure."""
        for _, own_rows in itertools.groupby(rows, lambda row: row["location_id"]):
            for row in own_rows:
                outcome = self._attempt(Request(feed, 1, row))
                yield {**row, **outcome, "attempt": 1, "is_last": True}
                if not outcome["succeeded"]:
                    break

    def _attempt(self, request: Request) -> dict[str, Any]:
        try:
            answer, error = (
                self.transport.get(request, self.access_key, self.timeout),
                None,
            )
        except (OSError, HTTPException, ValueError) as failure:
            answer, error = Response(), f"{type(failure).__name__}: {failure}"
        return {
            "fetched_at": answer.fetched_at or datetime.now(timezone.utc),
            "http_status": answer.http_status,
            "body": self._without_key(answer.body),
            "error": self._without_key(error),
            "answer_id": answer.answer_id,
            "succeeded": answer.http_status is not None
            and answer.http_status < 400
            and _is_valid_json(answer.body),
        }

    def _without_key(self, text: str | None) -> str | None:
        for spelling in (self.access_key, urllib.parse.quote_plus(self.access_key)):
            text = text and text.replace(spelling, "***")
        return text


def _is_valid_json(body: str | None) -> bool:
    """Whether the body is exactly one JSON value. Python alone would also take NaN and Infinity."""
    non_standard: list[str] = []
    try:
        json.loads(body or "", parse_int=str, parse_constant=non_standard.append)
    except (ValueError, RecursionError):
        return False
    return not non_standard
