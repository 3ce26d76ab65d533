"""Phrases whose words stand together more often than apart, by language.

Only the longest windows are counted: at every word the phrase that starts there, up to four words
within one piece of text, padded at its end.  Spark's ROLLUP over the four word columns then
sums them to the counts of all shorter phrases, so that no phrase is emitted for itself.

Most windows are rare, and a phrase can't be frequent if a part of it isn't.  So words, then pairs,
triples and phrases of four words are counted first, by 32 bits of hash, and windows end where a rare one would
begin.  The frequent ones are kept in a bitmap of a fixed size.  One that only shares its bit with a frequent one costs
a longer window, and never a wrong count.

These first counts have about a row for every word of the texts, which would fill the shuffle.  So the sorted hashes travel
packed, about two bytes each, by the page of the bitmap that they belong to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sedimento.llm.common import map_arrow, slices, stored
from sedimento.llm.words import Words, mixed, strings, windows, words_of
from sedimento.sources.tables import read_table

LONGEST = 4
LEAST = 30  # occurrences of a phrase
SHOWN = 2000  # phrases of a language
CONTAINED = 80  # percent of a phrase's occurrences within a longer one that make it a part of that
FILTER_BITS = 27  # the bitmap of frequent phrases has 2 ** 27 bits (16 MB), one for the first bits of each hash
_PAGE_BITS = 15  # of a bitmap that one row holds
_SPARE = 32 - FILTER_BITS  # bits of a hash that the bitmap leaves out
_HELD = 1 << 21  # phrases that a task counts before it hands them on
_BREAKS = b".,;:!?\n\v\f\r"
_WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]


def _pieced(part: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    """Lower-case words of the texts, and for each whether the next one is in the same piece."""
    words = words_of(part.column("text"), lower=True, separators=_BREAKS + b" \t")
    broken = np.zeros(256, bool)
    broken[list(_BREAKS)] = True
    piece = np.cumsum(broken[words.data])[words.start] if len(words.start) else words.start
    next_too = np.zeros(len(piece), bool)
    next_too[:-1] = (piece[1:] == piece[:-1]) & (words.row[1:] == words.row[:-1])
    return words, next_too


def _keys(words: Words, langs: pa.Array, size: int) -> np.ndarray:
    """32 bits of hash for the phrase of ``size`` words at each word, in its language."""
    coded = langs.dictionary_encode()
    lang = np.array([xxhash.xxh64_intdigest(x.encode()) for x in coded.dictionary.to_pylist()], np.uint64)
    key = windows(words.hash, size)
    return mixed(key ^ lang[coded.indices.to_numpy()][words.row[: len(key)]]) >> np.uint64(32)


def _open(words: Words, next_too: np.ndarray, langs: pa.Array, frequent: np.ndarray | None, size: int) -> list[np.ndarray]:
    """For 1 to ``size`` words, at which words a phrase of so many starts whose parts are all frequent."""
    found = [np.ones(len(next_too), bool)]
    for k in range(1, size):
        bit, whole = _keys(words, langs, k) >> np.uint64(_SPARE), np.zeros(len(next_too), bool)
        whole[: len(bit)] = (frequent[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
        whole &= found[-1]
        found[-1] = whole
        found.append(next_too & np.append(whole[1:], np.zeros(min(1, len(whole)), bool)) & whole)
    return found


def _packed(keys: np.ndarray) -> pa.RecordBatch:
    """How often each hash occurs, in one row for each page of the bitmap.

    Of the 20 bits of a hash within its page, the first four, sorted, and the counts shrink to almost nothing when compressed.
    """
    key, n = np.unique(keys, return_counts=True)
    page = (key >> np.uint64(_PAGE_BITS + _SPARE)).astype(np.int32)
    pages, first = np.unique(page, return_index=True)
    ends = np.append(first, len(key))

    def cells(values: np.ndarray) -> pa.Array:
        offsets = pa.py_buffer((ends * values.itemsize).astype(np.int64))
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(pages), [None, offsets, pa.py_buffer(values)]).cast(pa.binary())

    high = (key >> np.uint64(16) & np.uint64((1 << (_PAGE_BITS + _SPARE - 16)) - 1)).astype(np.uint8)
    columns = [pa.array(pages), cells(high), cells(key.astype(np.uint16)), cells(n.astype(np.uint32))]
    return pa.RecordBatch.from_arrays(columns, ["page", "high", "low", "n"])


def _frequent_bits(page: pa.Table, least: int) -> pa.Table:
    """The bits of one page of the bitmap, from all its packed hashes."""
    high, low, n = (np.frombuffer(b"".join(page.column(c).to_pylist()), t) for c, t in (("high", np.uint8), ("low", np.uint16), ("n", np.uint32)))
    key, place = np.unique(high.astype(np.int64) << 16 | low, return_inverse=True)
    bits = np.zeros(1 << _PAGE_BITS, bool)
    bits[key[np.bincount(place, n) >= least] >> _SPARE] = True
    return pa.table({"page": page.column("page")[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})


def frequent_phrases(docs: DataFrame, least: int, size: int, shorter: np.ndarray | None = None) -> np.ndarray:
    """A bitmap with the bits of all phrases of ``size`` words that ``docs`` (``lang, text``) has ``least`` times.

    ``shorter`` is the bitmap of shorter phrases; its bits are set as well.
    """
    sc = docs.sparkSession.sparkContext
    known = sc.broadcast(shorter) if shorter is not None else None

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [np.zeros(0, np.uint64)], 0
        for batch in batches:
            for part in slices(batch, "text"):
                words, next_too = _pieced(part)
                starts = _open(words, next_too, part.column("lang"), known.value if known else None, size)[-1]
                keys = _keys(words, part.column("lang"), size)
                held.append(keys[starts[: len(keys)]])
                waiting += len(held[-1])
                if waiting > _HELD:
                    yield _packed(np.concatenate(held))
                    held, waiting = [np.zeros(0, np.uint64)], 0
        yield _packed(np.concatenate(held))

    packed = map_arrow(docs, task, "page int, high binary, low binary, n binary")
    out = np.zeros((1 << (FILTER_BITS - _PAGE_BITS), 1 << (_PAGE_BITS - 3)), np.uint8)
    pages = packed.groupBy("page").applyInArrow(lambda page: _frequent_bits(page, least), "page int, bits binary")
    for row in pages.collect():  # 2 ** FILTER_BITS bits at most
        out[row["page"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel() if shorter is None else out.ravel() | shorter


def _windows(part: pa.RecordBatch, frequent: np.ndarray) -> pa.RecordBatch:
    """The distinct windows of some texts with their counts."""
    words, next_too = _pieced(part)
    _, first, word = np.unique(words.hash, return_index=True, return_inverse=True)
    lang = part.column("lang").dictionary_encode()
    columns = np.zeros((LONGEST + 1, len(word)), np.uint64)
    columns[0] = lang.indices.to_numpy()[words.row]
    for k, starts in enumerate(_open(words, next_too, part.column("lang"), frequent, LONGEST + 1)[:LONGEST]):
        at = np.flatnonzero(starts)
        columns[k + 1, at] = word[at + k] + 1
    key = mixed(mixed(columns[0] << np.uint64(40) | columns[1]) ^ columns[2])
    _, at, n = np.unique(mixed(key ^ (columns[3] << np.uint64(32) | columns[4])), return_index=True, return_counts=True)
    names = pa.concat_arrays([pa.array([None], pa.string()), strings(words.data, words.start[first], words.end[first])])
    columns = columns[:, at].astype(np.int64)
    head, *rest = (names.take(pa.array(c)) for c in columns[1:])
    phrase = pc.binary_join_element_wise(head.fill_null(""), *rest, " ", null_handling="skip")
    found = [lang.dictionary.take(pa.array(columns[0])), phrase, pa.array(n.astype(np.int64))]
    return pa.RecordBatch.from_arrays(found, ["lang", "phrase", "n"])


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang, size, phrase, n``: all words and phrases of up to four words that occur ``least`` times in a language.

    ``docs`` has ``lang`` (not null) and ``text``.  The row of size 0 has the number of all words.
    """
    frequent = None
    for size in range(1, LONGEST + 1):
        frequent = frequent_phrases(docs, least, size, frequent)
    bits = docs.sparkSession.sparkContext.broadcast(frequent)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _windows(part, bits.value)

    # Shuffled as one text, a window takes less room than in a column for each word.
    counted = map_arrow(docs, task, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    counted = counted.select("lang", F.split("phrase", " ").alias("words"), "n")
    counted = counted.select("lang", *[F.coalesce(F.get("words", F.lit(i)), F.lit("")).alias(w) for i, w in enumerate(_WORDS)], "n")
    summed = counted.rollup("lang", *_WORDS).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    size = LONGEST - F.expr("bit_count(left_out)")
    last = F.get(F.array(F.lit("-"), *_WORDS), F.col("size"))  # empty where the window was shorter
    sized = summed.where("lang is not null").withColumn("size", size).where((last != "") & ((F.col("size") == 0) | (F.col("n") >= least)))
    return sized.select("lang", "size", F.concat_ws(" ", *_WORDS).alias("phrase"), "n")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, most: int = SHOWN) -> DataFrame:
    """The ``most`` tightest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z), cut at ``. , ; : ! ?`` and line ends, and split at spaces and tabs.  A phrase has two to
    four words and occurs ``a >= least`` times.  Cut in two, its parts occur ``l`` and ``r`` times, which gives the
    score ``2,000,000 * a / (l + r)``, rounded down: a million if neither part occurs alone.  The cut with the lowest
    score counts, and of equal ones the first.  A phrase goes if a longer one holds ``CONTAINED`` percent of its
    occurrences or more.  Phrases rank by score, then by ``a``, then by their bytes.

    A null language counts as ``und``, null and empty texts have no words, repeated rows count each time, and an
    empty table gives an empty result.  Only the two named columns are read.
    """
    narrow = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counts = stored(phrase_counts(narrow, least), "phrase-counts")
    words = F.split("phrase", " ")
    found = counts.where("size >= 2").select("lang", "phrase", F.col("n").alias("a"), "size", words.alias("words"))

    inner = F.expr("""filter(flatten(transform(sequence(2, size - 1), k ->
        transform(sequence(1, size - k + 1), i -> array_join(slice(words, i, k), ' ')))), p -> p != phrase)""")
    longer = found.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    whole = found.join(longer, ["lang", "phrase"], "left").where(f"within is null or 100 * cast(within as decimal(20)) < {CONTAINED} * cast(a as decimal(20))")

    cuts = F.expr("transform(sequence(1, size - 1), k -> struct(k, array_join(slice(words, 1, k), ' ') as head, array_join(slice(words, k + 1, size), ' ') as tail))")
    cut = whole.select("lang", "phrase", "a", F.explode(cuts).alias("cut")).select("lang", "phrase", "a", "cut.*")
    part = lambda name, n: counts.where("size between 1 and 3").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cut = cut.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
    score = F.expr("cast(2000000 * cast(a as decimal(20)) div (cast(l as decimal(20)) + r) as bigint)")
    lowest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = F.broadcast(counts.where("size = 0").select("lang", "n"))  # one row per language
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tightest phrases of each language in the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
