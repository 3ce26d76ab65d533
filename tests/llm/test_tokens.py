"""Token ids against the tokenizer's own, and pieces put together again."""

import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from sedimento.llm import tokens
from sedimento.llm.packing import pack_documents


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_str(tokens.vocabulary())


def made_up(draw):
    parts = ["word", "Ünï", "  ", " ", "\n\n", "\t", "'s", "12", "<|endoftext|>", "!?", "　", "é\x85", "x" * 200, "日本"]
    return "".join(draw.choice(parts) for _ in range(draw.randint(0, 40)))


def test_ids_equal_those_of_the_whole_text(plain, monkeypatch):
    monkeypatch.setattr(tokens, "_MOST_KEPT", 20)
    draw, own = random.Random(2), tokens.Encoder(tokens.vocabulary())
    for text in [made_up(draw) for _ in range(2000)]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_frugal_encoders_keep_little_and_do_not_last(plain, monkeypatch):
    monkeypatch.setattr(tokens, "_FEW_KEPT", 20)
    draw, content = random.Random(3), tokens.vocabulary()
    own = tokens.encoder(content, frugal=True)
    assert own is not tokens.encoder(content, frugal=True) and tokens.encoder(content) is tokens.encoder(content)
    for text in [f"{made_up(draw)} {i}" for i in range(500)]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
        assert len(own._known) <= 20


def test_pieces_hold_all_ids_and_fill_sequences(spark, plain):
    draw = random.Random(4)
    rows = [(i, made_up(draw) if i % 9 else None) for i in range(200)] + [(7, "again"), (None, "no id")]
    length = 32
    placed: dict = {}
    found = pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), length=length).collect()
    for r in found:
        placed.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in placed.values():
        ends = [0, *np.cumsum([n for _, n in sorted(pieces)]).tolist()]
        assert [at for at, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= length
    want = []
    for doc_id, text in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % length or length
        cuts = [0, *range(first, len(ids) + 1, length)]
        want += [(doc_id, k, a, b - a, crc32(np.array(ids[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in found), key=key) == sorted(want, key=key)
