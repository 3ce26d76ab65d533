"""State and municipality dimensions from the landed IBGE-style lists.

States carry a nested ``regiao`` struct and municipalities a nested
``regiao_imediata`` struct; both are flattened into plain columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sedimento.operators.joins import broadcast_if_small

# A country has a few dozen states; the state side of a join is broadcast
# only when it is checked to stay within this many rows.
MAX_BROADCAST_STATES = 10_000


def states_flat(states: DataFrame) -> DataFrame:
    return states.select(
        "id",
        "sigla",
        "nome",
        F.col("regiao.id").alias("regiao_id"),
        F.col("regiao.sigla").alias("regiao_sigla"),
        F.col("regiao.nome").alias("regiao_nome"),
    )


def read_states_json(spark, path: str) -> DataFrame:
    """Read a landed states JSON array (one file may hold the whole array)."""
    schema = "id bigint, sigla string, nome string, regiao struct<id:bigint, sigla:string, nome:string>"
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def municipalities_flat(municipalities: DataFrame, states: DataFrame) -> DataFrame:
    """Municipalities with their immediate region flattened and their state's names attached."""
    flat_states = states_flat(states).select(
        F.col("id").alias("_uf"),
        F.col("sigla").alias("uf_sigla"),
        F.col("nome").alias("uf_nome"),
        "regiao_nome",
    )
    munis = municipalities.select(
        "id",
        "nome",
        "uf_id",
        F.col("regiao_imediata.id").alias("regiao_imediata_id"),
        F.col("regiao_imediata.nome").alias("regiao_imediata_nome"),
    )
    small = broadcast_if_small(flat_states, MAX_BROADCAST_STATES)
    joined = munis.join(small, munis["uf_id"] == small["_uf"], "left")
    return joined.select(
        "id", "nome", "uf_id", "regiao_imediata_id", "regiao_imediata_nome", "uf_sigla", "uf_nome", "regiao_nome"
    )
