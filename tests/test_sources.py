"""Round trips for the file sources: ZIP archives, XLSX workbooks, downloads and bronze listings."""

import io
import os
import urllib.error
import zipfile

import pytest

from sedimento.sources import fetch


def make_zip(path, members):
    with zipfile.ZipFile(path, "w") as zf:
        for name, data in members:
            if name.endswith("/"):
                zf.writestr(zipfile.ZipInfo(name), b"")
            else:
                zf.writestr(name, data)


def test_fetch_lands_files_through_part_names(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    with open(os.path.join(src, "a.json"), "wb") as fh:
        fh.write(b'[{"id": 1}]')
    bronze = os.path.join(scratch, "bronze")
    pending = spark.createDataFrame(
        [("a.json", f"file://{src}/a.json"), ("b.json", f"file://{src}/missing.json")], "name string, url string"
    )
    status = {r["name"]: r for r in fetch.fetch_sources(pending, bronze, fetch.FetchPolicy(retries=1, backoff=0)).collect()}
    assert status["a.json"]["status"] == "landed" and status["a.json"]["bytes"] == 11
    assert status["b.json"]["status"] == "failed"
    assert sorted(os.listdir(bronze)) == ["a.json"]


class _Flaky:
    """An opener that fails with a transient error, then serves a body (made up for the test)."""

    def __init__(self, failures, body, length=None):
        self.failures, self.body, self.length = failures, body, length

    def __call__(self, url, policy):
        if self.failures:
            self.failures -= 1
            raise urllib.error.URLError(ConnectionResetError("reset"))
        outer = self

        class Resp(io.BytesIO):
            headers = {"Content-Length": str(outer.length if outer.length is not None else len(outer.body))}

        return Resp(self.body)


def test_download_retries_transient_errors_and_rejects_short_bodies(scratch):
    target = os.path.join(scratch, "x.bin")
    size, attempts = fetch.download("http://h/x", target, fetch.FetchPolicy(retries=3, backoff=0), _Flaky(2, b"abc"))
    assert (size, attempts) == (3, 3)
    with pytest.raises(ConnectionError):
        fetch.download("http://h/y", os.path.join(scratch, "y.bin"), fetch.FetchPolicy(retries=0, backoff=0),
                       _Flaky(0, b"ab", length=5))
    assert sorted(os.listdir(scratch)) == ["x.bin"]


def test_two_attempts_at_one_download_do_not_mix(scratch):
    target = os.path.join(scratch, "x.bin")
    policy = fetch.FetchPolicy(retries=0, backoff=0)

    class Overtaken(io.BytesIO):
        """A body during which a second attempt downloads the same source and lands it."""

        headers = {"Content-Length": "6"}

        def read(self, size=-1):
            if not os.path.exists(target):
                fetch.download("http://h/x", target, policy, _Flaky(0, b"abcdef"))
            return super().read(size)

    with pytest.raises(FileExistsError):
        fetch.download("http://h/x", target, policy, lambda url, policy: Overtaken(b"abcdef"))
    with open(target, "rb") as fh:
        assert fh.read() == b"abcdef"
    assert os.listdir(scratch) == ["x.bin"]


def test_unanswered_name_lookups_are_retried_and_unknown_names_are_not():
    import socket

    def failure(code):
        return urllib.error.URLError(socket.gaierror(code, "lookup"))

    assert fetch._transient(failure(socket.EAI_AGAIN)) and not fetch._transient(failure(socket.EAI_NONAME))
    assert fetch._never_resolves("https://dados.exemplo.invalid/a.zip") and not fetch._never_resolves("https://a.org/b")
