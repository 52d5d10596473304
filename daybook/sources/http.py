"""A minimal HTTP GET client built on the standard library."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import HTTPRedirectHandler, Request, build_opener

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HttpResponse:
    """The recorded fields of a response. `status_code` is None if the connection failed."""

    status_code: int | None = None
    body: str | None = None
    link_header: str | None = None
    retry_after: str | None = None
    ratelimit_remaining: str | None = None
    ratelimit_reset: str | None = None


Transport = Callable[[str, Mapping[str, str], float], HttpResponse]


def http_get(
    url: str, headers: Mapping[str, str], timeout_seconds: float
) -> HttpResponse:
    """Send a GET request, returning an empty response on network errors instead of raising.

    An error therefore fails a single run rather than the whole task, which fetches many runs.
    """
    opener = build_opener(SameOriginRedirects)
    try:
        try:
            response = opener.open(
                Request(url, headers=dict(headers)), timeout=timeout_seconds
            )
        except HTTPError as error_response:
            response = error_response
        with response:
            return HttpResponse(
                status_code=response.status,
                body=response.read().decode("utf-8"),
                link_header=response.headers["Link"],
                retry_after=response.headers["Retry-After"],
                ratelimit_remaining=response.headers["X-RateLimit-Remaining"],
                ratelimit_reset=response.headers["X-RateLimit-Reset"],
            )
    except (OSError, HTTPException, ValueError) as error:
        log.warning("No usable response from %s: %s", url, error)
        return HttpResponse()


def is_same_origin(url: str, other_url: str) -> bool:
    """Return whether two URLs share a scheme, host and port, or False if either fails to parse."""
    try:
        return urlsplit(url)[:2] == urlsplit(other_url)[:2]
    except ValueError:
        return False


class SameOriginRedirects(HTTPRedirectHandler):
    """Follows only same-origin redirects (e.g. a renamed repository) to avoid leaking the token."""

    def redirect_request(self, req, fp, code, msg, headers, newurl):
        if not is_same_origin(req.full_url, newurl):
            return None
        return super().redirect_request(req, fp, code, msg, headers, newurl)
