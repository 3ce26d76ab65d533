"""Runs of repeated words against a search of every period, on words made up for the test."""

import hashlib
import random

import numpy as np

from sedimento.llm.periodic_runs import find_runs, periodic_runs, run_summary


def runs_by_hand(words: list) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs, by trying every period."""
    n, found = len(words), {}
    for period in range(1, n // 3 + 1):
        start = None
        for i in range(n - period + 1):
            same = i + period < n and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted((s, length, p) for (s, length), p in found.items())


def made_up(draw: random.Random) -> list[int]:
    """Words with a few periodic stretches, some nested, some in a row."""
    letters = draw.choice([2, 3, 50, 10_000])
    words: list[int] = []
    for _ in range(draw.randint(0, 5)):
        words += [draw.randrange(letters) for _ in range(draw.randint(0, 60))]
        piece = [draw.randrange(letters) for _ in range(draw.choice([1, 2, 5, 8, 9, 10, 13, 14, 20, 21, 22, 31, 32, 70]))]
        if draw.random() < 0.3:
            piece = piece * draw.randint(2, 6) + [draw.randrange(letters)]
        total = int(len(piece) * draw.choice([2, 2.9, 3, 3.1, 4, 7.5]))
        words += (piece * 8)[:total]
    return words


def test_all_runs_are_found():
    draw = random.Random(3)
    texts = [made_up(draw) for _ in range(400)]
    for some in (texts[i : i + 7] for i in range(0, len(texts), 7)):
        row = np.repeat(np.arange(len(some)), [len(t) for t in some])
        hashes = np.array([hash((w, "word")) & (2**64 - 1) for t in some for w in t], np.uint64)
        want, before = [], 0
        for t in some:
            want += [(s + before, s + before + length, p) for s, length, p in runs_by_hand(t)]
            before += len(t)
        assert [tuple(r) for r in find_runs(hashes, row).tolist()] == want


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_summary_and_odd_rows(spark):
    periodic = "\x0bé " + "a b\tc " * 9 + "a\n d" + " x" * 24
    rows = [(1, periodic, 0), (2, None, 0), (3, "", 0), (4, " \n", 0), (None, "one  two", 0), (1, periodic, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")
    found = periodic_runs(docs)
    assert found.where("doc_id = 1").first()["collapsed"] == "é a b c d x"
    got = sorted((tuple(r) for r in run_summary(found).collect()), key=lambda r: (r[0] is None, r[0]))
    full = (1, 2, 30, 24, 1, 24000, digest("1,28,3\n30,24,1\n"), digest("é a b c d x"))
    none = (0, None, None, None, None, digest(""))
    assert got == [full, full, *[(i, *none, digest("")) for i in (2, 3, 4)], (None, *none, digest("one two"))]
    assert periodic_runs(docs.limit(0)).count() == 0
