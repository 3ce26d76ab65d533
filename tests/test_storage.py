"""Files on storage: landing without hard links, members cut short, microdata lines, and partition sizes."""

import errno
import http.client
import io
import os
import ssl
import urllib.error
import zipfile

import pytest

from sedimento.jobs import publishing
from sedimento.sources import fetch, microdata
from tests.oracle import compare, duckdb_over


def write(path, content):
    with open(path, "wb") as file:
        file.write(content)
    return path


def test_microdata_lines(spark):
    """Made-up files: columns in another order, CRLF, a missing column, bad and empty lines."""
    rows = [
        ("a", "x.CSV", "NIVEL; ID \r\n3;7.0\r\n\r\n1;2;3\r\n 2.5; 8 ".encode()),
        ("a", "x.CSV", b"NIVEL"),
        ("a", "none.csv", b""),
        ("a", "y.txt", b"ID\n1"),
    ]
    lines = microdata.text_lines(spark.createDataFrame(rows, "archive string, member string, content binary"))
    records = microdata.typed_records(lines, [("ID", "bigint"), ("PROFICIENCIA", "double"), ("NIVEL", "bigint")])
    assert sorted(tuple(r) for r in records.collect()) == [("a", "x.CSV", 2, 7, None, 3), ("a", "x.CSV", 5, 8, None, None)]
    assert [tuple(r) for r in microdata.bad_lines(lines).collect()] == [("a", "x.CSV", 4, 3, 2)]


def test_partition_sizes(spark, sf01):
    sizes = publishing.silver_partition_sizes(spark, sf01)
    ok, msg = compare(sizes.select("ANO", "rows"), duckdb_over(sf01), publishing.PARTITION_ROWS_SQL)
    assert ok, msg
    assert all(1 <= r["files"] <= r["rows"] and r["bytes"] > 0 for r in sizes.collect())


def test_what_another_attempt_may_mend():
    assert fetch._transient(http.client.IncompleteRead(b""))
    assert not fetch._transient(urllib.error.URLError(ssl.SSLCertVerificationError("expired")))
