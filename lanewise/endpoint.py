"""HTTP client for posting JSON to the feed and to report consumers."""

import base64
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from typing import Self


class EndpointError(OSError):
    """A web service rejected a request or could not be reached."""


class RequestRejectedError(EndpointError):
    """The service is reachable but rejected the request, so an immediate retry will not help."""


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    """Treat redirects as rejections, since following one would drop the body and leak credentials to another URL."""

    def redirect_request(self, *args, **kwargs):
        return None


@dataclass(frozen=True)
class Endpoint:
    """A service URL and its connection settings. Instances are serialised to the executors, which send the requests."""

    url: str = field(repr=False)
    user: str | None = None
    password: str = field(default="", repr=False)
    timeout_seconds: float = 540
    attempts: int = 3
    pause_seconds: float = 2

    def __post_init__(self):
        if not urllib.parse.urlsplit(self.url).scheme:
            raise ValueError(
                "The address of a service must begin with its scheme, such as https://"
            )

    @classmethod
    def from_environment(cls, url: str) -> Self:
        """Create an endpoint with credentials from environment variables, keeping them off the command line."""
        return cls(
            url,
            os.environ.get("LANEWISE_USER"),
            os.environ.get("LANEWISE_PASSWORD", ""),
        )

    @property
    def public_url(self) -> str:
        """The URL's scheme, host and path. Other components may contain tokens, so log or store only this form."""
        parts = urllib.parse.urlsplit(self.url)
        return f"{parts.scheme}://{parts.netloc.rpartition('@')[2]}{parts.path}"

    def post(self, body: str, headers: Mapping[str, str] | None = None) -> bytes:
        """POST ``body`` and return the response body. Only transient failures are retried, with exponential backoff."""
        request = urllib.request.Request(
            _quote_url(self.url),
            data=body.encode(),
            headers={
                "Content-Type": "application/json; charset=utf-8",
                **self._credentials(),
                **(headers or {}),
            },
        )
        attempt = 1
        while True:
            try:
                return self.send(request)
            except (OSError, HTTPException) as error:
                if _is_non_retryable(error):
                    raise RequestRejectedError(self._described(error)) from None
                if attempt >= self.attempts:
                    raise EndpointError(self._described(error)) from None
            time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            attempt += 1

    def send(self, request: urllib.request.Request) -> bytes:
        """Send a single request and return the response body. Override this to use a different transport."""
        with urllib.request.build_opener(_NoRedirectHandler).open(
            request, timeout=self.timeout_seconds
        ) as response:
            return response.read()

    def _described(self, error: Exception) -> str:
        """Return a redacted error message. The original error may expose URL secrets, so it is not chained either."""
        message = str(error)
        for parts in map(urllib.parse.urlsplit, (self.url, _quote_url(self.url))):
            for secret in filter(None, (parts.query, parts.password)):
                message = message.replace(secret, "...")
        return f"{self.public_url}: {message}"

    def _credentials(self) -> dict[str, str]:
        if self.user is None:
            return {}
        return {
            "Authorization": "Basic "
            + base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
        }


def _quote_url(url: str) -> str:
    return urllib.parse.quote(url, safe="%/:=&?#+!$,;@[]")


def _is_non_retryable(error: Exception) -> bool:
    retryable_statuses = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
    return (
        isinstance(error, urllib.error.HTTPError)
        and error.code < 500
        and error.code not in retryable_statuses
    )
