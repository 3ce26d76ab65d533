"""Cleaning rules written as DuckDB SQL, for the statements that tests compare the jobs with.

The expressions restate the rules of ``sedimento.functions`` independently:
trimming of the 29 Unicode whitespace characters, strict number parsing,
and code normalisation.
"""

from __future__ import annotations

from sedimento.functions.numeric import NUMBER_PATTERN
from sedimento.functions.text import WHITESPACE

WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def trim(x: str) -> str:
    return f"trim({x}, {WS})"


def as_bigint(x: str) -> str:
    t = trim(x)
    d = f"TRY_CAST({t} AS DECIMAL(38,18))"
    return f"(CASE WHEN regexp_matches({t}, '{NUMBER_PATTERN}') AND {d} % 1 = 0 THEN TRY_CAST({d} AS BIGINT) END)"


def as_double(x: str) -> str:
    t = trim(x)
    return f"(CASE WHEN regexp_matches({t}, '{NUMBER_PATTERN}') THEN TRY_CAST({t} AS DOUBLE) END)"


def is_number(x: str) -> str:
    return f"regexp_matches({trim(x)}, '{NUMBER_PATTERN}')"


def code(x: str) -> str:
    return f"regexp_replace({trim(x)}, '^([0-9]+)\\.0+$', '\\1')"


MEASURES = ["PC_ALUNO_ALFABETIZADO"] + [f"META_FINAL_{y}" for y in range(2024, 2031)] + ["PC_AVALIADOS_LP"]

# Input rows with cleaned keys.
KEYED = (
    f"keyed AS (SELECT workbook, row_num, {as_bigint('ANO')} AS ANO, {code('CO_MUNICIPIO')} AS CO_MUNICIPIO, "
    f"{trim('NO_TP_REDE')} AS NO_TP_REDE FROM result_rows)"
)
# Input rows ranked within their key in input order; rank 1 is the published row.
RANKED = (
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY ANO, CO_MUNICIPIO, NO_TP_REDE "
    "ORDER BY workbook, row_num) AS rk FROM keyed)"
)
SILVER = "silver AS (SELECT * FROM ranked WHERE rk = 1)"
WITH_SILVER = f"WITH {KEYED}, {RANKED}, {SILVER} "

ARCHIVE = "(lower(regexp_extract(name, '\\.([^.]*)$', 1)) = 'zip' AND contains(name, '.'))"

_CELLS = ["ANO", "CO_UF", "SG_UF", "CO_MUNICIPIO", "NO_MUNICIPIO", "NO_TP_REDE", "QT_MATRICULAS", "NU_PROFICIENCIA_MEDIA",
          *MEASURES, "QT_ALUNOS_AVALIADOS", "TX_OBSERVACAO"]
# The published rows with cleaned keys and measures.  Rows at one place of a workbook rank by their cells, null first.
WITH_SILVER_ROWS = (
    f"WITH keyed AS (SELECT {as_bigint('ANO')} AS k1, {code('CO_MUNICIPIO')} AS k2, {trim('NO_TP_REDE')} AS k3, * FROM result_rows), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY k1, k2, k3 ORDER BY workbook, row_num, "
    + ", ".join(f"{c} NULLS FIRST" for c in _CELLS)
    + f") AS rk FROM keyed), silver AS (SELECT k1 AS ANO, k2 AS CO_MUNICIPIO, k3 AS NO_TP_REDE, workbook, row_num, {as_bigint('CO_UF')} AS CO_UF, "
    + ", ".join(f"{as_double(c)} AS {c}" for c in MEASURES)
    + ", QT_ALUNOS_AVALIADOS FROM ranked WHERE rk = 1) "
)
