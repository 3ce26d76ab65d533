"""Type coercion, key normalisation and audit stamping of workbook rows.

Every workbook cell arrives as text.  These steps give the key and measure
columns their published types with strict parsing, leave other columns as
text, and stamp each row with its source file and run metadata.  They are
pure projections: no shuffle, one codegen stage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sedimento.functions import base_name, clean_code, utrim
from sedimento.functions.numeric import parse_bigint, parse_double
from sedimento.spec import TableSpec


def trim_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim the given columns in a projection of their own.

    Later projections that use a trimmed value several times read it from
    here instead of trimming again: the optimizer keeps a projection apart
    when merging it would repeat a non-trivial expression.
    """
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: utrim(c) for c in present}) if present else df


def coerce_integer(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert the given text columns to bigint; unparseable or fractional values become null."""
    present = [c for c in columns if c in df.columns]
    return trim_columns(df, present).withColumns({c: parse_bigint(c) for c in present})


def normalize_text_keys(
    df: DataFrame,
    code_columns: Iterable[str],
    text_columns: Iterable[str],
    null_text: str | None = None,
) -> DataFrame:
    """Trim text key columns; numeric codes also lose a float ending such as ``.0``.

    With ``null_text`` a null cell first becomes that text, reproducing a
    conversion that turns missing values into a word such as ``'nan'``.
    """
    codes = [c for c in code_columns if c in df.columns]
    texts = [c for c in text_columns if c in df.columns and c not in codes]

    def source(c: str):
        return F.coalesce(F.col(c), F.lit(null_text)) if null_text is not None else F.col(c)

    exprs = {c: clean_code(source(c)) for c in codes}
    exprs.update({c: utrim(source(c)) for c in texts})
    return df.withColumns(exprs)


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert whichever of the given columns exist to double; others are not created."""
    present = [c for c in columns if c in df.columns]
    return trim_columns(df, present).withColumns({c: parse_double(c) for c in present})


def ensure_columns(df: DataFrame, columns: Iterable[str], dtype: str = "string") -> DataFrame:
    """Add the named columns as typed nulls where the frame lacks them."""
    missing = [c for c in columns if c not in df.columns]
    return df.withColumns({c: F.lit(None).cast(dtype) for c in missing}) if missing else df


def clean_keys(df: DataFrame, spec: TableSpec, null_text: str | None = None) -> DataFrame:
    """Give the key columns their cleaned values: integers parsed, text keys trimmed."""
    key_ints = [c for c in spec.integer_columns if c in spec.keys]
    df = ensure_columns(df, spec.keys)
    df = coerce_integer(df, key_ints)
    text_keys = [c for c in spec.text_key_columns if c in spec.keys]
    return normalize_text_keys(df, spec.code_columns, text_keys, null_text=null_text)


def clean_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """All column coercions of a refined row: integers, text keys and measures.

    One projection trims every parsed column, the next parses them.
    """
    ints = [c for c in spec.integer_columns if c in df.columns]
    measures = [c for c in spec.measures if c in df.columns]
    df = normalize_text_keys(trim_columns(df, ints + measures), spec.code_columns, spec.text_key_columns)
    return df.withColumns({c: parse_bigint(c) for c in ints} | {c: parse_double(c) for c in measures})


def tag_source_file(df: DataFrame, path_column: str = "path", name_column: str = "file_name") -> DataFrame:
    """Add the base file name of each row's path (text after the last '/', unchanged)."""
    return df.withColumn(name_column, base_name(path_column))


def add_audit_columns(
    df: DataFrame, source: str, version: str, at: dt.datetime, at_column: str = "ingested_at"
) -> DataFrame:
    """Stamp one ingestion instant for the whole run plus the source and version labels."""
    return df.withColumns(
        {
            at_column: F.lit(at).cast("timestamp"),
            "source": F.lit(source),
            "version": F.lit(version),
        }
    )


def run_instant() -> dt.datetime:
    """The instant of a run, in UTC with microsecond precision, taken once per run."""
    return dt.datetime.now(dt.timezone.utc)
