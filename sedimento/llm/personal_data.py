"""Personal data in texts, by weak supervision.

Patterns with exact rules find e-mail addresses, IP addresses, card and phone
numbers.  Other groups of digits are loose candidates.  Several labelers vote on every span: the
shape of the text, gazetteers of telling words before it, and its surroundings.
Expectation-maximisation estimates from the votes alone how reliable each labeler
is, and how likely each pattern of votes marks personal data.  These likelihoods
train a naive Bayes classifier on the span's own features, which decides about the
loose candidates.

Everything runs as built-in expressions.  The driver sees one row for each
pattern of votes and each value of a feature, however many documents there are.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sedimento.llm.common import stored
from sedimento.llm.spans import count_of, listed
from sedimento.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "number")
LOOSE = KINDS.index("number")

# A run that failed once is not tried again from its later characters: a match starts
# where the last one ended, or after a character that could not belong to it.
PATTERNS = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    r"[0-9](?:[\x20-]?[0-9])++",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    r"(?<![0-9A-Za-z.+/-])\(?[0-9]{2,4}\)?(?:[\x20./-]{1,2}[0-9]{2,4}){1,5}(?![0-9A-Za-z])",
)

# Words that announce personal data, and words that announce other numbers.
PERSONAL = (
    "mail", "e-mail", "email", "phone", "tel", "telephone", "mobile", "cell", "fax", "call", "contact", "card", "visa",
    "ssn", "social security", "passport", "account", "iban", "born", "birth", "correo", "teléfono", "téléphone", "telefon", "konto",
)
OTHER = (
    "version", "license", "licence", "page", "pages", "section", "chapter", "figure", "fig", "table", "isbn", "issn",
    "no", "vol", "volume", "release", "copyright", "article", "since", "from", "until", "year",
)

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_BEFORE = 40  # characters before a span that labelers see


def _strings(text: str) -> dict[str, Column]:
    """For each kind the matches, the lengths of the gaps between them, and the ends of these gaps."""
    out = {}
    for i, pattern in enumerate(PATTERNS):
        found = F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))
        gaps = F.when(F.size(found) > 0, F.split(F.col(text), pattern, -1)).otherwise(F.array().cast("array<string>"))
        out[f"found{i}"] = found
        out[f"gap{i}"] = F.transform(gaps, lambda g: F.struct(F.char_length(g).alias("length"), F.right(g, F.lit(_BEFORE)).alias("before")))
    return out


def _total(values: Column, start: Column | int, size: Column | int) -> Column:
    return F.aggregate(F.slice(values, start, size), F.lit(0), lambda a, x: a + x)


def _placed(i: int) -> Column:
    """``struct<start, rank, end, match, before>`` of each match, from the lengths stored for a kind."""
    return F.transform(
        F.arrays_zip(f"found{i}", f"ends{i}", f"gap{i}"),
        lambda m: F.struct(
            (m["ends" + str(i)] - F.char_length(m["found" + str(i)])).alias("start"), F.lit(i).alias("rank"),
            m["ends" + str(i)].alias("end"), m["found" + str(i)].alias("match"), m["gap" + str(i)]["before"].alias("before"),
        ),
    )


def _sizes(i: int) -> Column:
    """The length of each match with the gap before it."""
    return F.transform(f"found{i}", lambda m, k: F.char_length(m) + F.get(f"gap{i}", k)["length"])


def _ends(i: int, block: int = 128) -> tuple[Column, Column]:
    """Lengths of each gap with its match summed by blocks, and from these the end of each match."""
    sizes = F.col(f"sizes{i}")
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(sizes) / block).cast("int")), lambda b: _total(sizes, b * block + 1, block))
    ends = F.transform(
        sizes,
        lambda _, k: _total(F.col(f"blocks{i}"), 1, F.floor(k / block).cast("int"))
        + _total(sizes, F.floor(k / block).cast("int") * block + 1, k % block + 1),
    )
    return blocks, ends


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    n = F.char_length(digits)

    def value(k: Column) -> Column:
        d = F.substring(digits, k, F.lit(1)).cast("int")
        return F.when((n - k) % 2 == 1, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda a, k: a + value(k)) % 10 == 0


def _passes(span: Column) -> Column:
    """The exact rule of each kind."""
    match, digits = span["match"], _digits(span["match"])
    n = F.char_length(digits)
    return (
        F.when(span["rank"] == 0, True)
        .when(span["rank"] == 1, match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
        .when(span["rank"] == 2, F.when(n.between(12, 19), passes_luhn(digits)).otherwise(False))
        .when(span["rank"] == 3, n.between(9, 15))
        .otherwise(n.between(7, 15))
    )


def _words(words: tuple[str, ...]) -> str:
    return r"(?i)(?<![\p{L}])(?:" + "|".join(words) + r")\b[^\p{L}]*(?:[\p{L}]+[^\p{L}]+)?$"


def votes(span: Column, others: Column) -> Column:
    """One character for each labeler: ``+`` personal, ``-`` not, ``0`` no opinion.  ``others``: exact spans in the text."""
    match, before = span["match"], span["before"]
    vote = lambda yes, no: F.when(yes, "+").when(no, "-").otherwise("0")
    date = r"^(?:(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}-(?:19|20)[0-9]{2})$"
    formal = r"^(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4})$"
    return F.concat(
        vote((span["rank"] != LOOSE) | match.rlike(formal), match.rlike(date)),
        vote(before.rlike(_words(PERSONAL)), F.lit(False)),
        vote(F.lit(False), before.rlike(_words(OTHER))),
        vote(others - F.when(span["rank"] != LOOSE, 1).otherwise(0) > 0, F.lit(False)),
        vote(before.rlike(r"[:=]\x20?$"), before.rlike(r"[$€£#§]\x20?$")),
    )


def _features(span: Column) -> Column:
    """What the classifier sees of a span: number of digits, separators and first group."""
    match = span["match"]
    return F.array(
        F.concat(F.lit("digits "), F.char_length(_digits(match)).cast("string")),
        F.concat(F.lit("between "), F.array_join(F.array_sort(F.array_distinct(F.split(F.regexp_replace(match, "[0-9A-Za-z]", ""), ""))), "")),
        F.concat(F.lit("first "), F.char_length(F.regexp_extract(match, r"^\W*([0-9]*)", 1)).cast("string")),
        F.concat(F.lit("groups "), F.size(F.split(match, "[^0-9]+")).cast("string")),
    )


def reliabilities(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """How likely each pattern of votes marks personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth.  The start trusts the majority.
    """
    likely = {p: (1 + p.count("+")) / (2 + p.count("+") + p.count("-")) for p in patterns}
    for _ in range(rounds):
        weight = defaultdict(float)  # (truth, labeler, vote) -> spans, smoothed
        share = [1.0, 1.0]
        for pattern, n in patterns.items():
            for truth, p in ((1, likely[pattern]), (0, 1 - likely[pattern])):
                share[truth] += n * p
                for labeler, vote in enumerate(pattern):
                    weight[truth, labeler, vote] += n * p
        new = {}
        for pattern in patterns:
            odds = math.log(share[1] / share[0])
            for labeler, vote in enumerate(pattern):
                # A labeler speaks for its own side: smoothing holds it there while votes are few.
                prior = {"+": (2.0, 0.2), "-": (0.2, 2.0), "0": (1.0, 1.0)}[vote]
                odds += math.log((weight[1, labeler, vote] + prior[0]) / (share[1] + 3)) - math.log((weight[0, labeler, vote] + prior[1]) / (share[0] + 3))
            new[pattern] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        settled = max((abs(new[p] - likely[p]) for p in patterns), default=0) < 1e-9
        likely = new
        if settled:
            break
    return likely


def _lookup(values: dict[str, float], key: Column, default: float) -> Column:
    if not values:
        return F.lit(default)
    table = F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
    return F.coalesce(F.try_element_at(table, key), F.lit(default))


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its ``doc_id`` and ``spans``.

    ``spans`` holds ``struct<start, rank, end>`` (code points, end exclusive;
    ``KINDS[rank]``).  Null and empty texts have none.  Repeated rows get equal
    results.  Only the two named columns are read.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kinds = range(len(KINDS))
    rows = stored(rows.select("doc_id", *[c.alias(n) for n, c in _strings("text").items()]), "personal-matches")

    rows = rows.withColumns({f"sizes{i}": _sizes(i) for i in kinds})
    rows = rows.withColumns({f"blocks{i}": _ends(i)[0] for i in kinds}).withColumns({f"ends{i}": _ends(i)[1] for i in kinds})
    rows = rows.withColumns({f"gap{i}": F.slice(f"gap{i}", 1, F.size(f"found{i}")) for i in kinds})
    rows = rows.select("doc_id", F.filter(F.concat(*[_placed(i) for i in kinds]), _passes).alias("all"))
    rows = rows.withColumn("exact", F.filter("all", lambda s: s["rank"] != LOOSE))
    free = lambda s: ~F.exists("exact", lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"]))
    spans = F.filter("all", lambda s: (s["rank"] != LOOSE) | free(s))
    judged = F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], votes(s, F.size("exact")).alias("votes"), _features(s).alias("features")))
    rows = stored(rows.select("doc_id", judged.alias("spans")), "personal-votes")

    each = rows.select(F.inline("spans"))
    likely = reliabilities(dict(map(tuple, each.groupBy("votes").count().collect())))
    true = _lookup(likely, F.col("votes"), 0.5)
    counts = each.select(F.explode("features").alias("feature"), true.alias("p")).groupBy("feature").agg(F.sum("p"), F.sum(1 - F.col("p"))).collect()
    groups = defaultdict(lambda: [1.0, 1.0])
    for feature, yes, no in counts:
        groups[feature.split(" ")[0]][0] += yes
        groups[feature.split(" ")[0]][1] += no
    weights = {f: math.log((yes + 1) / groups[f.split(" ")[0]][0]) - math.log((no + 1) / groups[f.split(" ")[0]][1]) for f, yes, no in counts}

    def accepted(span: Column) -> Column:
        """The classifier's odds, with the votes on this very span as the prior."""
        chance = _lookup(likely, span["votes"], 0.5)
        prior = F.log(F.greatest(chance, F.lit(1e-9)) / F.greatest(1 - chance, F.lit(1e-9)))
        return F.aggregate(span["features"], prior, lambda a, f: a + _lookup(weights, f, 0.0)) > 0

    kept = F.filter("spans", lambda s: F.when(s["rank"] != LOOSE, True).otherwise(accepted(s)))
    return rows.select(F.col("doc_id").alias(doc_id), F.transform(kept, lambda s: F.struct(s["start"], s["rank"], s["end"])).alias("spans"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data of every document."""
    found = personal_data(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["rank"] != LOOSE)
    return found.select(
        "doc_id", *[count_of("spans", i).alias(f"n_{k}") for i, k in enumerate(KINDS[:LOOSE])],
        F.sha2(listed(base, KINDS), 256).alias("base_sha256"), listed("spans", KINDS).alias("spans"),
    )
