"""Credentials in texts, by known shapes and by a battery of randomness tests.

Known shapes are assigned passwords and tokens, access key ids and long hex runs.
Beyond them, any long run of key characters is examined as a possible key. Its
encoding (hexadecimal, base 32 or base 64) is inferred from its characters, and three
tests compare it with random and ordinary strings of that encoding:

* chi-squared: how evenly the encoding's alphabet is used,
* runs: how often small letters, capitals and digits take turns,
* serial correlation: how often vowels and consonants follow each other, as in words.

Together with the length they give one p-value: how often an ordinary string of the
encoding looks as random. Within each range of lengths the Benjamini-Hochberg rule
bounds the share of ordinary strings among those reported.

Everything is built from Spark column expressions, row by row; only the
histogram of p-values is gathered.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known shapes, in order of precedence. An assigned value needs six characters.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)"""),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
ASSIGNED = 6
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
RANDOM = "random"

RUNS, SEPARATORS = "[A-Z]?[a-z]+|[A-Z]+|[0-9]+", "[^A-Za-z0-9]+"
_VOWEL, _CONSONANT = "[aeiouyAEIOUY]", "[b-df-hj-np-tv-xzB-DF-HJ-NP-TV-XZ]"
ALTERNATIONS = f"(?={_VOWEL}{_CONSONANT}|{_CONSONANT}{_VOWEL})"


@dataclass(frozen=True)
class Encoding:
    """How the tests tell random strings of an encoding from ordinary ones.

    The weights give -10 log10 of the share of ordinary strings that look as random.
    They were fitted to random strings and, for base 64, 50,000 identifiers and paths
    of source code; for base 32, these in capitals; for hexadecimal, text and numbers
    written in it.
    """
    symbols: str
    size: int
    constant: float
    chi_squared: float
    runs: float
    alternations: float
    length: float


# The first that fits is taken; strings of digits are numbers, not keys.
ENCODINGS = (
    Encoding("^([0-9a-f]+|[0-9A-F]+)$", 16, 35.9, -0.81, 0.77, 2.10, 0.06),
    Encoding("^[A-Z2-7]+$", 32, 29.6, -0.41, 18.5, -4.5, 1.66),
    Encoding("", 64, 52.9, -0.294, 3.18, -0.71, -0.69),
)

_SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"
_CANDIDATE = "array<struct<start:int,end:int,band:int,level:int>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _matches(text: Column, pattern: str, kind: str,
             row: Callable[[Column, Column, Column], Column],
             keep: Callable[[Column], Column] | None = None) -> Column:
    """``row(match, start, end)`` for each match, with positions in code points.

    The texts between matches and the matches themselves add up to the
    positions. Matches for which ``keep`` is false are left out.
    """
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.length(part["hit"])
        added = F.concat(state["found"], F.array(row(part["hit"], start, end)))
        wanted = part["hit"].isNotNull() & (keep(part["hit"]) if keep else F.lit(True))
        return F.struct(F.coalesce(end, start).alias("at"), F.when(wanted, added)
                        .otherwise(state["found"]).cast(kind).alias("found"))

    none = F.array().cast(kind)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda s: s["found"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _known(text: Column) -> Column:
    def spans(rank: int, kind: str) -> Column:
        return _matches(
            text, PATTERNS[kind], _SPAN,
            lambda hit, start, end: F.struct(start.alias("start"), F.lit(rank).alias("rank"),
                                             end.alias("end"), F.lit(kind).alias("kind")),
            (lambda hit: F.length(F.regexp_extract(hit, PATTERNS[kind], 2)) >= ASSIGNED)
            if kind == "assign" else None)
    return F.sort_array(F.concat(*(spans(rank, kind) for rank, kind in enumerate(PATTERNS))))


def _level(key: Column) -> Column:
    """Evidence that a string is random rather than ordinary, as -10 log10 of its p-value."""

    def tested(s: Column) -> Column:
        n = F.length(s)
        squares = F.aggregate(F.array_distinct(F.split(s, "")), F.lit(0.0), lambda t, c: t + F.pow(
            n - F.length(F.replace(s, c, F.lit(""))), F.lit(2.0)))
        return F.struct(s.alias("s"), n.alias("n"), (squares / n).alias("squares"),
                        (F.regexp_count(s, F.lit(RUNS)) - F.regexp_count(s, F.lit(SEPARATORS))).alias("runs"),
                        F.regexp_count(s, F.lit(ALTERNATIONS)).alias("alternations"))

    def combined(t: Column) -> Column:
        level = F.when(t["s"].rlike("^[0-9]*$"), F.lit(0.0))
        for e in ENCODINGS:
            chi_squared = e.size * t["squares"] - t["n"]
            level = level.when(t["s"].rlike(e.symbols), e.constant + e.chi_squared * chi_squared + e.runs * t["runs"]
                               + e.alternations * t["alternations"] + e.length * t["n"])
        return level

    total = _let(_let(F.regexp_replace(key, "=+$", ""), tested), combined)
    return F.greatest(F.lit(0), F.floor(total).cast("int"))


def _candidates(text: Column) -> Column:
    return _matches(text, CANDIDATE, _CANDIDATE, lambda hit, start, end: F.struct(
        start.alias("start"), end.alias("end"), F.floor(F.log2(F.length(hit).cast("double"))).cast("int").alias("band"),
        _level(hit).alias("level")))


def discovery_levels(counts: list[tuple[int, int, int]], false_discoveries: float) -> dict[int, int]:
    """Least level reported per band of lengths, from ``(band, level, strings)``.

    Benjamini-Hochberg: the smallest level at which the strings expected there
    by chance are at most the allowed share of those found. Bands without such
    a level are absent.
    """
    bands = defaultdict(list)
    for band, level, n in counts:
        bands[band].append((level, n))
    out = {}
    for band, levels in bands.items():
        total, found = sum(n for _, n in levels), 0
        for level, n in sorted(levels, reverse=True):
            found += n
            if total * 10 ** (-level / 10) <= false_discoveries * found:
                out[band] = level
    return out


def find_secrets(documents: DataFrame, false_discoveries: float = 0.001) -> DataFrame:
    """Add ``secrets``: the spans of likely credentials in every text.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``
    (``assign``, ``access``, ``hex`` or ``random``) and ``rank``, the kind's place
    in that list. Spans are ordered by start and rank. Known kinds may overlap
    each other; a ``random`` span never overlaps a known one. An existing column
    ``secrets`` is replaced, others pass through. Null and empty texts have no
    span, repeated rows are treated alike, an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # At most one row per band of lengths and level of evidence.
    counts = (documents.select(F.explode(_candidates(text)).alias("c")).groupBy("c.band", "c.level").count())
    levels = discovery_levels([tuple(r) for r in counts.collect()], false_discoveries)
    known = documents.drop("secrets").withColumn("secrets", _known(text))
    if not levels:
        return known
    least = F.create_map(*(F.lit(x) for pair in levels.items() for x in pair))

    def reported(c: Column) -> Column:
        return (c["level"] >= least[c["band"]]) & ~F.exists(
            "secrets", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))

    added = F.transform(F.filter(_candidates(text), reported), lambda c: F.struct(
        c["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"), c["end"].alias("end"),
        F.lit(RANDOM).alias("kind")))
    return known.withColumn("secrets", F.sort_array(F.concat("secrets", added.cast(_SPAN))))


def mask_secrets(documents: DataFrame, mask: str = "[SECRET]", false_discoveries: float = 0.001) -> DataFrame:
    """The documents with every likely credential replaced by ``mask``.

    Overlapping spans are replaced together. Texts without a credential, null
    texts and all other columns stay as they are.
    """

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        grown = F.concat(state["parts"], F.array(gap, F.lit(mask)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when((span["start"] >= state["at"]), grown).otherwise(state["parts"]).alias("parts"))

    masked = F.aggregate(
        "secrets", F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")), step,
        lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    found = find_secrets(documents, false_discoveries)
    return found.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))
                            ).select(documents.columns)
