"""Toxicity scores on held-out documents, and on texts made up for the test."""

import os
import random

import numpy as np
import pyarrow as pa

from sedimento.llm.toxicity import learn, toxicity, toxicity_scores
from sedimento.sources.tables import read_table


def test_held_out_labels(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")  # smaller tables have too few toxic documents to learn from
    found = toxicity_scores(spark, tables).where("held_out").join(read_table(spark, tables, "labels"), "doc_id")
    toxic, clean = ([r["predicted"] for r in found.where(f"toxic = {k}").collect()] for k in (1, 0))
    assert np.mean(toxic) >= 0.85 and np.mean(clean) <= 0.01


def test_pairs_of_terms(spark):
    """Neither an insult (made up: "grolk") nor a group ("veltians") is toxic alone, both together are."""
    draw = random.Random(1)
    words = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(3000):
        insult, group = draw.random() < 0.5, draw.random() < 0.5
        text = draw.choices(words, k=draw.randint(1, 60)) + ["Grolk!"] * insult + ["veltians"] * group
        draw.shuffle(text)
        rows.append((i, " ".join(text), int(insult and group)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = learn(table.drop("toxic"), table.where("doc_id < 2000").select("doc_id", "toxic"))
    scores = model.scores(pa.array([r[1] for r in rows[2000:]]))
    assert np.mean((scores >= 0.3) == [r[2] == 1 for r in rows[2000:]]) > 0.98


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "b"), (None, "fine day", "c"), (3, "fine day", "d"), (3, "fine day", "d")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(1, 0), (3, None), (None, 1), (9, 1)], "doc_id bigint, toxic int")
    for some in (labels, labels.limit(0)):
        scores = [tuple(r) for r in toxicity(docs, learn(docs, some)).collect()]
        assert sorted(s[0] or 0 for s in scores) == [0, 1, 2, 3, 3]
        assert len({s[1] for s in scores}) == 1 and scores[0][1] < 0.3
    assert toxicity(docs.limit(0), learn(docs.limit(0), labels)).count() == 0
