"""Typed records from the delimited text files inside archives.

The first line of a file names its columns, in any order.  Everything is built-in expressions: a
file is split into lines and a line into fields in the task that holds the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sedimento.functions import to_bigint, to_double, utrim


def text_lines(members: DataFrame, suffix: str = ".csv", separator: str = ";") -> DataFrame:
    """``archive, member, line_num, names, fields`` of all lines but the first and empty ones.

    Reads members (``archive, member, content``) with the given ending, in any case.  Of entries with one name in an archive, that
    with the greatest content by bytes counts.  Content is UTF-8 with lines that end in LF or CRLF, and fields
    are split without quoting.  Lines are numbered from 1.
    """
    files = members.where(F.lower("member").endswith(suffix.lower())).groupBy("archive", "member").agg(F.max("content").alias("content"))
    lines = F.split(F.decode("content", "UTF-8"), "\n", -1)
    fields = lambda line: F.split(F.regexp_replace(line, "\r$", ""), F.lit(f"\\Q{separator}\\E"), -1)
    split = files.select("archive", "member", lines.alias("lines")).select(
        "archive", "member", F.transform(fields(F.get("lines", F.lit(0))), utrim).alias("names"), F.posexplode("lines").alias("place", "line")
    )
    later = split.where((F.col("place") > 0) & ~F.col("line").isin("", "\r"))
    return later.select("archive", "member", (F.col("place") + 1).cast("bigint").alias("line_num"), "names", fields(F.col("line")).alias("fields"))


def has_all_fields() -> Column:
    """Whether a line has as many fields as its file's first line."""
    return F.size("fields") == F.size("names")


def typed_records(lines: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """``archive, member, line_num`` and the named columns of complete lines.

    ``columns`` has names with ``bigint`` or ``double``.  A field that is no such number is null, and so is a column that the file lacks.
    """
    read = {"bigint": to_bigint, "double": to_double}
    field = lambda name: F.get("fields", F.array_position("names", name).cast("int") - 1)
    found = lines.where(has_all_fields()).select("archive", "member", "line_num", *[field(c).alias(c) for c, _ in columns])
    return found.select("archive", "member", "line_num", *[read[kind](c).alias(c) for c, kind in columns])


def bad_lines(lines: DataFrame) -> DataFrame:
    """Place and number of fields of the lines that ``typed_records`` leaves out."""
    return lines.where(~has_all_fields()).select(
        "archive", "member", "line_num", F.size("fields").cast("bigint").alias("fields"), F.size("names").cast("bigint").alias("expected")
    )
