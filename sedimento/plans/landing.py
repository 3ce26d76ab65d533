"""Landing sources in the bronze folder: fetch what is missing, expand what is not expanded.

The plan is decided from the manifest and a listing of the bronze folder,
so a rerun after a stop resumes where the last run ended: sources that did not
land are fetched again, archives stopped between two members are finished, and
a completed landing does nothing.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedimento.functions import is_archive
from sedimento.session import local_path, ship_code
from sedimento.sources import archives, fetch, landing


@dataclass
class LandingResult:
    actions: DataFrame
    fetched: DataFrame
    expanded: DataFrame


# Partial downloads: ``.<name>.part``, or ``.<name>.<id>.part`` with the id of one attempt.
_PARTIAL = re.compile(rf"\.(.+?)(?:\.[0-9a-f]{{32}})?{re.escape(landing.PART_SUFFIX)}")


def hidden_state(manifest: DataFrame, bronze_dir: str) -> DataFrame:
    """``(name, leftover, expanded)``: whether ``bronze_dir`` holds a partial download of a source
    and the completion record of its expansion, tested on executors.

    Spark's folder listings skip names starting with '.', which both have.
    """
    ship_code()
    root = local_path(bronze_dir).rstrip("/")

    def check(batches):
        partial = None
        for pdf in batches:
            if partial is None:
                partial = {m[1] for f in os.listdir(root) if (m := _PARTIAL.fullmatch(f))}
            yield pd.DataFrame({
                "name": pdf["name"],
                "leftover": [n in partial for n in pdf["name"]],
                "expanded": [os.path.exists(os.path.join(root, archives.completion_record(n))) for n in pdf["name"]],
            })

    names = manifest.select("name").distinct()
    return names.mapInPandas(check, "name string, leftover boolean, expanded boolean")


def land_folder(
    spark: SparkSession,
    manifest: DataFrame,
    bronze_dir: str,
    policy: fetch.FetchPolicy = fetch.FetchPolicy(),
) -> LandingResult:
    """Land every manifest source in the real folder ``bronze_dir``; safe to rerun.

    1. List the folder and decide per source (fetch, extract or skip).
    2. Fetch the sources to fetch on executors.  Partial downloads of earlier
       runs are reported as ``leftover`` and stay as they are.
    3. List the folder again and expand every archive without a completion
       record, including archives fetched in step 2.
    """
    root = local_path(bronze_dir).rstrip("/")
    listing = landing.list_folder(spark, bronze_dir)
    planned = landing.resume_actions(manifest, listing).drop("leftover")
    unfinished = (F.col("action") == "skip") & is_archive("name") & ~F.col("expanded")
    actions = planned.join(hidden_state(manifest, bronze_dir), "name", "left").select(
        "name", F.when(unfinished, F.lit("extract")).otherwise(F.col("action")).alias("action"), "leftover"
    ).checkpoint()
    pending = manifest.select("name", "url").dropDuplicates(["name"]).join(
        actions.where(F.col("action") == "fetch").select("name"), "name", "left_semi"
    )
    fetched = fetch.fetch_sources(pending, root, policy)
    relisted = landing.list_folder(spark, bronze_dir)
    expanded = archives.expand_archive_files(landing.top_archives(relisted), root).checkpoint()
    return LandingResult(actions, fetched, expanded)


def land(
    manifest: DataFrame,
    listing: DataFrame,
    members: DataFrame,
    bronze_dir: str,
    policy: fetch.FetchPolicy = fetch.FetchPolicy(),
) -> LandingResult:
    """Fetch pending sources into ``bronze_dir`` and write the members of unexpanded archives.

    ``members`` holds the members of the landed archives
    (``sources.archives.read_zip_members`` gives them from the files).
    ``bronze_dir`` is the bronze folder itself; paths in ``listing`` and
    ``members`` start with ``bronze/``.
    """
    actions = landing.resume_actions(manifest, listing)
    pending = manifest.select("name", "url").dropDuplicates(["name"]).join(
        actions.where(F.col("action") == "fetch").select("name"), "name", "left_semi"
    )
    fetched = fetch.fetch_sources(pending, local_path(bronze_dir), policy)
    to_expand = (
        actions.where(F.col("action") == "extract")
        .select(F.concat(F.lit(landing.BRONZE), F.col("name")).alias("archive"))
    )
    todo = members.join(to_expand, "archive", "left_semi")
    # Member paths are relative to the parent of the bronze folder ("bronze/<stem>/...").
    parent = os.path.dirname(local_path(bronze_dir).rstrip("/"))
    expanded = archives.write_members(todo, parent).checkpoint()
    return LandingResult(actions, fetched, expanded)
