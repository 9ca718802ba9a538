"""HTTP requests to remote stores, sent from the executors through a caller-supplied client."""

import base64
import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

import pyarrow as pa

# Request Timeout and Too Many Requests are retried in addition to server errors.
_RETRYABLE_CLIENT_STATUSES = (408, 429)


@dataclass(frozen=True)
class Request:
    """An HTTP request to a store. `positions` identifies its events, for clients that track delivery."""

    method: str
    path: str
    params: dict[str, str] = field(default_factory=dict)
    headers: dict[str, str] = field(default_factory=dict)
    body: bytes | None = field(default=None, repr=False)
    positions: tuple[tuple[int, int], ...] = field(default=(), repr=False)


class Response(NamedTuple):
    """An HTTP response from a store."""

    status: int
    body: bytes = b""


class RequestRejectedError(Exception):
    """Raised when the store rejects a request with a non-retryable status."""

    def __init__(self, status: int, detail: str):
        super().__init__(status, detail)
        self.status = status
        self.detail = detail


class Client(Protocol):
    """A client for one store. Must be picklable because it is shipped to the executors."""

    def send(self, request: Request) -> Response:
        """Return the response regardless of status, or raise `OSError` if none is received."""


@dataclass(frozen=True)
class Credentials:
    """A username and password, excluded from the repr to keep them out of logs and error messages."""

    username: str = field(repr=False)
    password: str = field(repr=False)


@dataclass(frozen=True)
class HttpClient:
    """A client for the store at `url`, with optional basic authentication."""

    url: str
    credentials: Credentials | None = None
    timeout_seconds: float = 60

    def send(self, request: Request) -> Response:
        """Send the request once, without retries."""
        query = f"?{urllib.parse.urlencode(request.params)}" if request.params else ""
        url = self.url.rstrip("/") + urllib.parse.quote(request.path) + query
        http_request = urllib.request.Request(
            url, request.body, request.headers, method=request.method
        )
        if self.credentials is not None:
            user_pass = (
                f"{self.credentials.username}:{self.credentials.password}".encode()
            )
            http_request.add_unredirected_header(
                "Authorization", f"Basic {base64.b64encode(user_pass).decode()}"
            )
        try:
            with urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            ) as response:
                return Response(response.status, response.read())
        except urllib.error.HTTPError as error:
            return Response(error.code, error.read())
        except http.client.HTTPException as error:
            raise ConnectionError("The response was cut off or garbled") from error


def exchange(client: Client, request: Request) -> bytes:
    """Send a request and return the response body on success.

    Raises `OSError` for retryable failures and `RequestRejectedError` for non-retryable ones.
    """
    status, body = client.send(request)
    if is_retryable_status(status):
        raise ConnectionError(f"The store answered with status {status}")
    if status >= 300:
        raise RequestRejectedError(status, body.decode(errors="replace"))
    return body


def is_retryable_status(status: int) -> bool:
    """Return whether an HTTP status indicates a retryable failure."""
    return status >= 500 or status in _RETRYABLE_CLIENT_STATUSES


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield a task's rows as tuples, converting one Arrow batch at a time."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
