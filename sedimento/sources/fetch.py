"""Downloading manifest sources on executors.

Sources are spread over tasks, and each task streams its bodies straight to
shared storage: nothing but a status row per source returns to Spark.  Each
call writes to a working file of its own, ``.<name>.<id>.part`` beside the
target, and moves it into place only once complete (a hard link that fails if
the target exists, then the working name is dropped).  So a partial file is
never mistaken for a landed one, a landed file is never replaced, and two
attempts at one source, after a lost executor or by speculation, cannot write
into each other's file.

Transient failures (timeouts, dropped connections, a name server that does not
answer, HTTP 408, 429 and 5xx) are retried with exponential backoff.  Permanent
ones (other HTTP 4xx, an unknown host name, an unsupported scheme) fail at
once, since retrying cannot fix them.
"""

from __future__ import annotations

import http.client
import os
import socket
import ssl
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sedimento.sources.files import land
from sedimento.session import checkpoint_root, ship_code
from sedimento.sources.landing import PART_SUFFIX

STATUS_SCHEMA = "name string, path string, bytes bigint, attempts int, status string, error string"
CHUNK = 1 << 20
RETRY_HTTP = {408, 429, 500, 502, 503, 504}


@dataclass(frozen=True)
class FetchPolicy:
    retries: int = 5
    backoff: float = 1.0
    max_backoff: float = 120.0
    connect_timeout: float = 60.0
    read_timeout: float = 3600.0

    def delay(self, attempt: int) -> float:
        return min(self.max_backoff, self.backoff * (2 ** (attempt - 1)))


def _transient(exc: BaseException) -> bool:
    """Whether another attempt may help: not with a missing file or a bad certificate, but with a body cut short."""
    if isinstance(exc, http.client.IncompleteRead):
        return True
    if isinstance(getattr(exc, "reason", exc), ssl.SSLCertVerificationError):
        return False
    if isinstance(exc, urllib.error.HTTPError):
        return exc.code in RETRY_HTTP
    if isinstance(exc, urllib.error.URLError):
        reason = exc.reason
        if isinstance(reason, socket.gaierror):
            return reason.errno == socket.EAI_AGAIN
        return isinstance(reason, (OSError, TimeoutError))
    return isinstance(exc, (TimeoutError, ConnectionError, socket.timeout))


def _never_resolves(url: str) -> bool:
    """Whether the host is under ``.invalid``, the domain reserved for names that do not exist."""
    return (urllib.parse.urlsplit(url).hostname or "").endswith(".invalid")


def _reading_within(connection: type, seconds: float) -> type:
    """A connection class that waits ``seconds`` for data once it is connected."""

    class Timed(connection):
        def connect(self) -> None:
            super().connect()
            self.sock.settimeout(seconds)

    return Timed


def _open_url(url: str, policy: FetchPolicy):
    class Http(urllib.request.HTTPHandler):
        def http_open(self, req):
            return self.do_open(_reading_within(http.client.HTTPConnection, policy.read_timeout), req)

    class Https(urllib.request.HTTPSHandler):
        def https_open(self, req):
            return self.do_open(_reading_within(http.client.HTTPSConnection, policy.read_timeout), req)

    return urllib.request.build_opener(Http, Https).open(url, timeout=policy.connect_timeout)


def download(url: str, target: str, policy: FetchPolicy, opener: Callable = _open_url) -> tuple[int, int]:
    """Stream ``url`` to ``target`` through a ``.part`` file of this call; return (bytes, attempts).

    An existing ``target`` is never replaced, and partial files left by other
    calls are not touched.
    """
    folder, name = os.path.split(target)
    os.makedirs(folder, exist_ok=True)
    part = os.path.join(folder, f".{name}.{uuid.uuid4().hex}{PART_SUFFIX}")
    if os.path.exists(target):
        raise FileExistsError(f"already landed: {target}")
    attempt = 0
    while True:
        attempt += 1
        try:
            with opener(url, policy) as resp, open(part, "wb") as out:
                expected = resp.headers.get("Content-Length") if hasattr(resp, "headers") else None
                size = 0
                while chunk := resp.read(CHUNK):
                    out.write(chunk)
                    size += len(chunk)
            if expected is not None and int(expected) != size:
                raise ConnectionError(f"body cut short: {size} of {expected} bytes")
            land(part, target)
            return size, attempt
        except Exception as exc:
            if attempt > policy.retries or not _transient(exc) or _never_resolves(url):
                if os.path.exists(part):
                    os.remove(part)
                raise
            time.sleep(policy.delay(attempt))


def _fetcher(bronze_dir: str, policy: FetchPolicy, opener: Callable):
    root = bronze_dir.rstrip("/")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for name, url in zip(pdf["name"], pdf["url"]):
                target = os.path.join(root, name)
                try:
                    size, attempts = download(url, target, policy, opener)
                    out.append((name, target, size, attempts, "landed", None))
                except FileExistsError:
                    out.append((name, target, None, 0, "exists", None))
                except Exception as exc:
                    out.append((name, target, None, None, "failed", f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["name", "path", "bytes", "attempts", "status", "error"])

    return fetch


def fetch_sources(
    pending: DataFrame,
    bronze_dir: str,
    policy: FetchPolicy = FetchPolicy(),
    parallelism: int | None = None,
    opener: Callable = _open_url,
) -> DataFrame:
    """Download each ``(name, url)`` of ``pending`` into ``bronze_dir`` on executors.

    Returns one status row per source: ``landed`` with its size and attempts,
    ``exists`` if another attempt landed it first, or ``failed`` with the
    error.  The downloads run now, once: the rows are kept in the shared
    checkpoint folder.  ``bronze_dir`` must be writable from executors through
    the file system.  Sources are hash-spread over ``parallelism`` tasks
    (default: the session's default parallelism).
    """
    ship_code()
    checkpoint_root(pending.sparkSession)
    n = parallelism or pending.sparkSession.sparkContext.defaultParallelism
    spread = pending.select("name", "url").repartition(n, F.xxhash64("name"))
    return spread.mapInPandas(_fetcher(bronze_dir, policy, opener), STATUS_SCHEMA).checkpoint()
