"""The corpus pipeline from documents to packed sequences, with copies planted among the documents."""

from itertools import combinations

from pyspark.sql import functions as F

import corpus_pipeline
from sedimento.llm.common import stored

COPIES = 1_000_000


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_stages_remove_copies_and_pack_all_that_is_kept(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    copied = docs.where("doc_id % 10 = 0").withColumn("doc_id", F.col("doc_id") + COPIES)
    # A near copy made up for the test: other first and last words, the rest in one line.
    near = docs.where("doc_id % 10 = 1").withColumn("doc_id", F.col("doc_id") + COPIES)
    near = near.withColumn("text", F.concat(F.lit("changed "), F.translate("text", "\n", " "), F.lit(" words")))
    rows = docs.unionByName(copied).unionByName(near)
    ids, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        rows = stored(stage(spark, rows, sf001), "test-" + name.replace(" ", "-"))
        ids[name] = {r.doc_id for r in rows.select("doc_id").distinct().collect()}
        assert name == "packing" or rows.columns == columns
        if name == "near duplicates":
            kept = [shingles(r.text) for r in rows.select("text").collect()]
    assert len({i for i in ids["quality rules"] if i >= COPIES}) > 20
    assert len(kept) < len(ids["line dedup"])
    assert not [1 for a, b in combinations(kept, 2) if 5 * len(a & b) >= 4 * len(a | b)]
    assert not {i for i in ids["line dedup"] if i >= COPIES and i % 10 == 0 and i - COPIES in ids["quality rules"]}
    assert ids["near duplicates"] == ids["source mixing"] == ids["packing"]
    pieces = rows.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"), F.min("length").alias("least"))
    assert pieces.where("n > 2048 or n != end or least < 2").count() == 0
