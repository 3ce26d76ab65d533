"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  Its result is written as
Parquet in the shared work folder and read again, so that a stage can be judged,
and a lost executor repaired, on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sedimento.llm.common import stored
from sedimento.llm.mixing import mixed_rows
from sedimento.llm.near_duplicates import keep_one_of_each
from sedimento.llm.near_lines import keep_first_lines
from sedimento.llm.packing import pack_documents
from sedimento.llm.quality_rules import keep_good
from sedimento.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the adaptive quality rules."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has but for one character, as far as lines remain."""
    return keep_first_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weight of their source asks for, once at least."""
    return mixed_rows(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their place in training sequences, made with little memory as earlier stages still hold some."""
    return pack_documents(docs, frugal=True)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
