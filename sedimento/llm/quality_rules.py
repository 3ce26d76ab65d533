"""Quality rules whose thresholds adapt to each language and source.

Per-document statistics feed mergeable quantile sketches (KLL), one for each
statistic, language and source.  A document is rejected when a statistic lies
above the upper fence of its group: ``upper quartile + reach * spread``, where
``spread`` is the distance between the quartiles, at least ``floor`` of that
statistic.  Sketches merge, so a group of any size costs one small row per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sedimento.llm.common import map_arrow, own_names, plain_names, slices, stored
from sedimento.llm.words import Words, windows, within_row, words_of
from sedimento.operators.joins import broadcast_if_small
from sedimento.sources.tables import read_table

SYMBOLS = "#*$%&|<>"

# Statistic -> the least distance between quartiles that a fence assumes, so
# that a group of nearly equal documents does not reject ordinary ones.
FLOORS = {
    "symbol_rate": 0.02,
    "shout_rate": 0.05,
    "repeat_rate": 0.15,
    "duplicate_line_rate": 0.15,
}

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_shouts", "n_same_next")


def _line_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per row: lines with a word, and those equal to an earlier line of the row."""
    n = len(words.offsets) - 1
    lines, repeats = np.zeros(n, np.int64), np.zeros(n, np.int64)
    occupied = np.flatnonzero(np.diff(words.first()))
    data = words.data.tobytes()
    for i in occupied:
        found = [x for x in data[words.offsets[i] : words.offsets[i + 1]].split(b"\n") if x.strip(b" \t\n\v\f\r")]
        lines[i], repeats[i] = len(found), len(found) - len(set(found))
    return lines, repeats


def _repeat_words(words: Words, size: int = 3) -> np.ndarray:
    """Per row: words in windows of ``size`` words that the row holds at least twice."""
    n = len(words.offsets) - 1
    inside = np.flatnonzero(within_row(words.row, size))
    if not len(inside):
        return np.zeros(n, np.int64)
    key = windows(words.hash, size)[inside]
    order = np.lexsort((key, words.row[inside]))
    key, row = key[order], words.row[inside][order]
    same = (key[1:] == key[:-1]) & (row[1:] == row[:-1])
    twice = np.zeros(len(key), bool)
    twice[1:] |= same
    twice[:-1] |= same
    covered = np.zeros(len(words.row), bool)
    for i in range(size):
        covered[inside[order[twice]] + i] = True
    return np.bincount(words.row[covered], minlength=n)


def count_batch(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of each text of a column."""
    words = words_of(texts)
    n, data = len(texts), words.data
    at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS.encode())] = True
    symbols = np.concatenate([[0], np.cumsum(symbol[data])])[words.offsets]
    lines, repeats = _line_counts(words)
    same = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
    return {
        "n_words": np.bincount(words.row, minlength=n),
        "word_chars": np.bincount(words.row, at[words.end] - at[words.start], minlength=n).astype(np.int64),
        "n_symbols": np.diff(symbols),
        "n_dup_lines": repeats,
        "n_repeat_words": _repeat_words(words),
        "n_lines": lines,
        "n_shouts": np.bincount(words.row, data[words.end - 1] == ord("!"), minlength=n).astype(np.int64),
        "n_same_next": np.bincount(words.row[:-1][same], minlength=n),
    }


def with_counts(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add the struct column ``_counts`` with the word, symbol, line and repetition counts of each text.

    Without ``keep_text`` it takes the text's place.
    """
    stays = [c for c in docs.columns if keep_text or c != text]
    kind = pa.struct([(c, pa.int64()) for c in _COUNTS])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                counts = count_batch(part.column(text))
                column = pa.StructArray.from_arrays([pa.array(counts[c], pa.int64()) for c in _COUNTS], fields=list(kind))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in stays), column], [*stays, "_counts"])

    return map_arrow(docs, task, _schema_with(docs if keep_text else docs.drop(text), "_counts struct<" + ", ".join(f"{c}: bigint" for c in _COUNTS) + ">"))


def _schema_with(df: DataFrame, extra: str) -> str:
    return ", ".join([*(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in df.schema.fields), extra])


def _rates() -> dict[str, Column]:
    c = lambda name: F.col(f"_counts.{name}")
    words = F.greatest(c("n_words"), F.lit(1))
    return {
        "symbol_rate": c("n_symbols") / words,
        "shout_rate": c("n_shouts") / words,
        "repeat_rate": c("n_repeat_words") / words,
        "duplicate_line_rate": c("n_dup_lines") / F.greatest(c("n_lines"), F.lit(1)),
    }


def thresholds(counted: DataFrame, lang: str = "lang", source: str = "source", reach: float = 3.0, least: int = 200) -> DataFrame:
    """One row per language and source with the upper fence of every rate.

    Quantiles come from KLL sketches.  A group of fewer than ``least``
    documents takes the sketch merged over all sources of its language.
    """
    rates = _rates()
    sketches = counted.groupBy(F.col(lang).alias("_lang"), F.col(source).alias("_source")).agg(
        F.count("*").alias("_n"), *[F.kll_sketch_agg_double(v.cast("double")).alias(k) for k, v in rates.items()]
    )
    merged = sketches.groupBy(F.col("_lang").alias("_of")).agg(*[F.kll_merge_agg_double(k).alias(f"_all_{k}") for k in rates])
    both = sketches.join(merged, F.col("_lang").eqNullSafe(F.col("_of")))

    def fence(name: str) -> Column:
        sketch = F.when(F.col("_n") >= least, F.col(name)).otherwise(F.col(f"_all_{name}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return (high + reach * F.greatest(high - low, F.lit(FLOORS[name]))).alias(f"_max_{name}")

    return both.select("_lang", "_source", *[fence(k) for k in rates])


def judge(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", reach: float = 3.0, keep_text: bool = True
) -> DataFrame:
    """Add ``_counts``, ``base_failed`` and ``kept`` to every row of ``docs``.

    ``base_failed``: fewer than 50 words, or more than half of the words in
    repeated 3-word windows.  ``kept`` is false for those and for rows with a
    rate above its fence.  A null text counts as empty, null languages and
    sources form groups of their own, and repeated rows are judged alike.  An
    empty table gives an empty result.  Other columns pass through unchanged,
    but for clashing names: ``_counts``, ``base_failed`` and ``kept`` are replaced, and ``_lang``, ``_source``
    and names with ``_max_`` in front are not allowed.  Without ``keep_text`` the text is left out.

    Every text is counted once: the rows are stored with their counts.
    """
    counted = stored(with_counts(docs.drop("_counts", "base_failed", "kept"), text, keep_text), "counted")
    limits = broadcast_if_small(stored(thresholds(counted, lang, source, reach), "thresholds"), 20_000)
    joined = counted.join(limits, F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source")), "left")
    counts = F.col("_counts")
    failed = (counts.n_words < 50) | (100 * counts.n_repeat_words > 50 * counts.n_words)
    outlier = reduce(Column.__or__, [F.coalesce(v > F.col(f"_max_{k}"), F.lit(False)) for k, v in _rates().items()])
    return joined.select(*[F.col(f"`{c}`") for c in counted.columns], failed.alias("base_failed"), (~failed & ~outlier).alias("kept"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, with the verdict of the adaptive rules."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge(docs, keep_text=False).select(
        "doc_id", *[f"_counts.{c}" for c in _COUNTS[:5]], "base_failed", "kept"
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns unchanged, whatever their names."""
    plain, names = plain_names(docs)
    return own_names(judge(plain, names["text"], names["lang"], names["source"]).where("kept"), names)
