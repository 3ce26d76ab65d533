"""Token ids of texts by a byte-level BPE vocabulary, with repeated words encoded once."""

from __future__ import annotations

import os
import re
import sys
from types import ModuleType

import numpy as np
from tokenizers import Tokenizer

# The vocabulary's own split never joins what this pattern separates, so each
# unit has the ids that it has within the whole text.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_UNIT = re.compile(rf"[ \n]?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_MOST_KEPT = 400_000  # units in each of two generations, about 160 MB together
_FEW_KEPT = 50_000
_LONGEST_KEPT = 64  # characters of a unit that is kept


def vocabulary(path: str | None = None) -> str:
    """The content of a ``tokenizers`` file, by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Encodes texts to token ids as little-endian unsigned 32-bit integers.

    The names of special tokens in a text are those tokens, as in the tokenizer itself.
    Units that were seen lately are kept with their ids: when one generation is full, it becomes the old one, from
    which units move back as they are seen again.
    """

    def __init__(self, content: str, most_kept: int | None = None) -> None:
        self._most_kept = most_kept or _MOST_KEPT
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has one task on each core
        self._tokenizer = Tokenizer.from_str(content)
        self._special = {t.content: _bytes([i]) for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        self._at_special = re.compile("|".join(f"({re.escape(t)})" for t in self._special) or r"(?!)")
        self._known: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if not self._at_special.search(text):
            return self._encode(text)
        return b"".join([self._special.get(part) or self._encode(part) for part in self._at_special.split(text) if part])

    def _encode(self, text: str) -> bytes:
        units = _UNIT.findall(text)
        known = self._known
        try:
            return b"".join([known[u] for u in units])
        except KeyError:
            pass
        missing = {u for u in units if u not in known}
        found = {u: self._old[u] for u in missing if u in self._old}
        new = [u for u in missing if u not in found]
        for unit, encoded in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            found[unit] = _bytes(encoded.ids)
        out = b"".join([known.get(u) or found[u] for u in units])
        known.update((u, ids) for u, ids in found.items() if len(u) <= _LONGEST_KEPT)
        if len(known) > self._most_kept:
            self._known, self._old = {}, known
        return out


def _bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes() if len(ids) > 8 else b"".join([i.to_bytes(4, "little") for i in ids])


def encoder(content: str, frugal: bool = False) -> Encoder:
    """An encoder that lives as long as the Python process, so that later tasks find the units of earlier ones.

    A ``frugal`` one keeps few units and belongs to the caller alone.  Executors may have more Python processes than
    cores, left by steps that ran two at a time, and tasks reach all of them in turn.
    """
    if frugal:
        return Encoder(content, _FEW_KEPT)
    kept = sys.modules.setdefault("sedimento_encoders", ModuleType("sedimento_encoders")).__dict__
    if content not in kept:
        kept[content] = Encoder(content)
    return kept[content]
