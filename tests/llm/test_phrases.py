"""Phrases against a plain count of every phrase, on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from sedimento.llm.phrases import _frequent_bits, _packed, _windows, collocations, frequent_phrases


def by_hand(rows, least, most):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: n for p, n in found.items() if len(p) > 1 and n >= least}
        within = Counter()
        for p, n in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    within[p[i : i + size]] = max(n, within[p[i : i + size]])
        ranked = []
        for p, a in frequent.items():
            if 100 * within[p] < 80 * a:
                cuts = [(2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up(draw):
    words = ["The", "the", "new", "York", "é", "É", "times", "a", "b", "#", "times|", "|"]
    text = ""
    for _ in range(draw.randint(0, 120)):
        text += draw.choice(["new York times", "a b a b", *words]) + draw.choice([" "] * 6 + ["\t", "\n", ". ", ",", "\x85", "  "])
    return text


def test_phrases(spark):
    draw = random.Random(5)
    rows = [(draw.choice(["en", "en", "de", None, "und", "x y"]), made_up(draw)) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("fr", " \n"), ("es", "one"), *rows[:20]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    for least, most in ((30, 2000), (5, 7)):
        got = sorted(tuple(r) for r in collocations(docs, least=least, most=most).collect())
        want = by_hand(rows, least, most)
        assert len(want) > 20 and got == want
    assert collocations(docs.limit(0)).count() == 0


def test_first_counts_travel_packed():
    draw = np.random.default_rng(3)
    often = draw.integers(0, 1 << 32, 500, np.uint64)
    parts = [np.concatenate([often, draw.integers(0, 1 << 32, 400_000, np.uint64)]) for _ in range(3)]
    packed = [_packed(keys) for keys in parts]
    assert sum(batch.column(c).nbytes for batch in packed for c in ("high", "low")) < 4 * sum(map(len, parts))
    rows = pa.Table.from_batches(packed)
    found = set()
    for page in set(rows.column("page").to_pylist()):
        bits = _frequent_bits(rows.filter(pa.compute.equal(rows.column("page"), page)), 3).column("bits")[0].as_py()
        found |= {page << 15 | int(b) for b in np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little"))}
    key, n = np.unique(np.concatenate(parts), return_counts=True)
    assert found == {int(k) >> 5 for k in key[n >= 3]}


def test_windows_end_before_a_rare_phrase_of_four_words(spark):
    texts = [f"{a} b c {d}" for a in "xy" for d in "vw"] * 2 + ["x b c v"] * 3
    frequent = None
    docs = spark.createDataFrame([("en", t) for t in texts], "lang string, text string")
    for size in range(1, 5):
        frequent = frequent_phrases(docs, 4, size, frequent)
    part = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    whole = [w for w in _windows(part, frequent).to_pylist() if w["phrase"].count(" ") == 3]
    assert whole == [{"lang": "en", "phrase": "x b c v", "n": 5}]
