"""Column roles and table names of a refined table.

A :class:`TableSpec` holds everything that differs between datasets, so that
operators stay generic.  :data:`LITERACY` is the preset for the municipal
literacy results table.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    keys: tuple[str, ...]
    integer_columns: tuple[str, ...]
    code_columns: tuple[str, ...]
    text_key_columns: tuple[str, ...]
    measures: tuple[str, ...]
    table_name: str
    dq_table: str
    source: str
    version: str
    partition_by: str
    order_columns: tuple[str, ...] = ("workbook", "row_num")
    file_column: str = "workbook"

    @property
    def namespaces(self) -> tuple[str, ...]:
        names = []
        for table in (self.table_name, self.dq_table):
            if "." in table:
                ns = table.split(".", 1)[0]
                if ns not in names:
                    names.append(ns)
        return tuple(names)


# Yearly targets are stored wide, one column per year from 2024 to 2030.
_TARGETS = tuple(f"META_FINAL_{year}" for year in range(2024, 2031))

LITERACY = TableSpec(
    keys=("ANO", "CO_MUNICIPIO", "NO_TP_REDE"),
    integer_columns=("ANO", "CO_UF"),
    code_columns=("CO_MUNICIPIO",),
    text_key_columns=("CO_MUNICIPIO", "NO_TP_REDE"),
    measures=("PC_ALUNO_ALFABETIZADO",) + _TARGETS + ("PC_AVALIADOS_LP",),
    table_name="silver.indicador_municipio",
    dq_table="monitoring.dq_results",
    source="bronze/resultados_municipios",
    version="1.0",
    partition_by="ANO",
)
