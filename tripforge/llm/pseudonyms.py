"""Format-preserving pseudonyms for personal data in texts.

Numbers, dates and addresses that pass validation are replaced by others of the
same format, chosen by a keyed permutation (an alternating Feistel network over
two parts of the value, with SHA-256 as its round function). The same value gets
the same pseudonym in every document, different values get different ones, and
only the key leads back.

==========  ==================================================================
email       letters and digits before the ``@`` are permuted together
card        13 to 19 digits that pass the Luhn check, in groups or not; the
            pseudonym passes it too
account     other runs of 13 to 19 digits, and groups of 16 to 19
phone       8 to 15 digits in groups or after ``+``, or a run of 9 to 12; a
            country code after ``+`` is kept
ssn         three, two and four digits
ip          four numbers up to 255
date        valid dates from March 1900 to February 2100, in that range
==========  ==================================================================

Everything is built from Spark column expressions, row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
DATE = r"(?<![\d.-])(?:\d{4}-\d{2}-\d{2}|\d{2}[/.]\d{2}[/.]\d{4})(?![\d-]|\.\d)"
IP = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
SSN = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
NUMBER = r"(?<![\w])\d{13,19}(?![\w])"
CARD = r"(?<![\w+])\d{4}[ .-](?:\d{4}[ .-]\d{4}[ .-]\d{4}(?:[ .-]\d{3})?|\d{6}[ .-]\d{4,5})(?!\w)"
# A group of a phone number is not the beginning of an address or a date.
GROUP = r"[ .-](?!\d{1,3}(?:\.\d{1,3}){3}|\d{4}-\d{2}-\d{2}(?!\d)|\d{2}[/.]\d{2}[/.]\d{4})"
# Without a country code, a phone number has an area code in brackets, begins with zero,
# is grouped as in North America, or follows a word such as "phone".
CALLED = r"(?<=(?i:phone|tel|call|fax|mobile|cell|whatsapp)[.:]?\x20{0,2}(?:no\.?|number)?:?\x20{0,2})"
PHONE = (rf"(?<![\w])(?:(?:\+\d{{1,3}}[ .-]?)?\(\d{{2,4}}\)(?:{GROUP}\d{{2,4}}){{1,4}}|(?<!\d[ .,-])0\d{{1,4}}(?:{GROUP}\d{{2,4}}){{1,4}}"
         rf"|(?:1[ .-])?[2-9]\d{{2}}[ .-][2-9]\d{{2}}[ .-]\d{{4}}|{CALLED}\d{{2,4}}(?:{GROUP}\d{{2,4}}){{1,4}})(?![\w]|[.,]\d)")
INTERNATIONAL = rf"(?<![\w+])\+(?:\d{{8,15}}|\d{{1,3}}(?:{GROUP}\d{{2,8}}){{1,4}})(?!\w)"
PLAIN_PHONE = r"(?<![\w+])(?<!\d[.,])\d{9,12}(?!\w|[.,]\d)"
# No country code begins with another one, so it is known without a separator too.
COUNTRY = (r"^\+\d{1,3}(?=[ .(-])|"
           r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?=\d+$)")
ANY = "|".join([EMAIL, DATE, IP, SSN, NUMBER, CARD, INTERNATIONAL, PHONE, PLAIN_PHONE])

# From 1900-03-01 on every fourth year is a leap year, for 200 years:
# 73049 days, which are the pairs of a number below 319 and one below 229.
FIRST_DAY, DAYS = "1900-03-01", (319, 229)
# Letters and digits permuted together; two halves in base 36 stay below 2**57.
TOGETHER = 22


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _permute(a: Column, b: Column, size_a: Column, size_b: Column, key: str, tweak: Column) -> Column:
    """A keyed permutation of the pairs (a below size_a, b below size_b), all longs."""

    def noise(turn: Column, half: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), tweak, turn, half).cast("binary"), 256)
        return F.conv(F.left(digest, F.lit(15)), 16, 10).cast("long") % size

    def step(s: Column, turn: Column) -> Column:
        first = turn % 2 == 0
        return F.struct(
            F.when(first, (s["a"] + noise(turn, s["b"], size_a)) % size_a).otherwise(s["a"]).alias("a"),
            F.when(first, s["b"]).otherwise((s["b"] + noise(turn, s["a"], size_b)) % size_b).alias("b"))

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.array(*(F.lit(k) for k in range(ROUNDS))), start, step)


def _permute_symbols(text: Column, base: int, key: str, kind: Column) -> Column:
    """Another string of the same length over the digits of ``base`` (10 or 36)."""

    def chunk(part: Column) -> Column:
        n = F.length(part)
        half = F.floor(n / 2).cast("int")

        def number(digits: Column) -> Column:
            return F.coalesce(F.conv(digits, base, 10).cast("long"), F.lit(0).cast("long"))

        def size(length: Column) -> Column:
            powers = F.array(*(F.lit(base ** k).cast("long") for k in range(TOGETHER // 2 + 1)))
            return F.element_at(powers, length + 1)

        def digits(value: Column, length: Column) -> Column:
            return F.when(length > 0, F.lpad(F.lower(F.conv(value.cast("string"), 10, base)), length, "0")).otherwise("")

        moved = _permute(number(F.left(part, half)), number(F.right(part, n - half)), size(half), size(n - half),
                         key, F.concat_ws(":", kind, n))
        return _let(moved, lambda m: F.concat(digits(m["a"], half), digits(m["b"], n - half)))

    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)), F.lit(TOGETHER))
    return F.array_join(F.transform(starts, lambda i: chunk(F.substring(text, i, F.lit(TOGETHER)))), "")


def _refill(form: Column, symbols: str, text: Column) -> Column:
    """``form`` with its symbols replaced by the characters of ``text`` in turn."""
    return F.array_join(F.zip_with(F.split(form, symbols, -1), F.split(text, ""),
                                   lambda gap, c: F.concat(F.coalesce(gap, F.lit("")), F.coalesce(c, F.lit("")))), "")


def _check_digit(body: Column) -> Column:
    """The digit that makes ``body`` pass the Luhn check."""
    doubled = F.transform(F.split(F.reverse(body), ""), lambda c, i: _let(
        c.cast("int") * (2 - i % 2), lambda d: F.when(d > 9, d - 9).otherwise(d)))
    total = F.aggregate(doubled, F.lit(0), lambda t, d: t + F.coalesce(d, F.lit(0)))
    return ((10 - total % 10) % 10).cast("string")


def _renumbered(hit: Column, key: str) -> Column:
    """A card, account, phone or social security number with other digits in the same places."""

    def is_card(number: Column) -> Column:
        return _check_digit(F.left(number, F.length(number) - 1)) == F.right(number, F.lit(1))

    def kind(digits: Column) -> Column:
        n = F.length(digits)
        long = ~hit.startswith("+") & n.between(13, 19)
        # A card of 16 digits may be followed by its three-digit security code.
        coded = long & (n == 19) & hit.rlike(r"\D\d{3}$")
        return F.struct(digits.alias("digits"), (
            F.when(hit.rlike(r"^\d{3}-\d{2}-\d{4}$"), "ssn").when(long & is_card(digits), "card")
            .when(coded & is_card(F.left(digits, F.lit(16))), "coded")
            .when(long & (hit.rlike(r"^\d+$") | (n >= 16)), "account").when(n.between(7, 15), "phone")).alias("kind"))

    def changed(q: Column) -> Column:
        digits, coded, card = q["digits"], q["kind"] == "coded", q["kind"].isin("card", "coded")
        kept = F.when(q["kind"] == "phone", F.greatest(F.length(F.regexp_extract(hit, COUNTRY, 0)) - 1, F.lit(0))
                      ).otherwise(0)
        size = F.when(coded, 15).when(card, F.length(digits) - 1).otherwise(F.length(digits) - kept)
        moved = _permute_symbols(F.substring(digits, kept + 1, size), 10, key, F.when(card, "card").otherwise(q["kind"]))
        code = F.when(coded, _permute_symbols(F.right(digits, F.lit(3)), 10, key, F.lit("code"))).otherwise("")
        return F.when(q["kind"].isNull(), hit).otherwise(_refill(hit, "[0-9]", _let(moved, lambda m: F.concat(
            F.left(digits, kept), m, F.when(card, _check_digit(m)).otherwise(""), code))))

    return _let(_let(F.regexp_replace(hit, "[^0-9]", ""), kind), changed)


def _pseudonym(hit: Column, key: str) -> Column:
    name = F.substring_index(hit, "@", 1)
    email = F.concat(
        _refill(name, "[A-Za-z0-9]", _permute_symbols(
            F.lower(F.regexp_replace(name, "[^A-Za-z0-9]", "")), 36, key, F.lit("email"))),
        F.substring(hit, F.length(name) + 1, F.length(hit)))

    octets = F.transform(F.split(hit, r"\."), lambda o: o.cast("long"))
    ip = _let(octets, lambda o: F.when(F.forall(o, lambda x: x <= 255), _let(
        _permute(o[0] * 256 + o[1], o[2] * 256 + o[3], F.lit(65536), F.lit(65536), key, F.lit("ip")),
        lambda m: F.concat_ws(".", F.floor(m["a"] / 256), m["a"] % 256, F.floor(m["b"] / 256), m["b"] % 256)))
        .otherwise(hit))

    def date(pattern: str) -> Column:
        day = F.datediff(F.try_to_timestamp(hit, F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        moved = _let(day, lambda d: _let(
            _permute(F.floor(d / DAYS[1]), d % DAYS[1], F.lit(DAYS[0]), F.lit(DAYS[1]), key, F.lit("date")),
            lambda m: F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (m["a"] * DAYS[1] + m["b"]).cast("int")),
                                    pattern)))
        return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), moved).otherwise(hit)

    return (F.when(hit.contains("@"), email)
            .when(hit.rlike(r"^\d{4}-\d{2}-\d{2}$"), date("yyyy-MM-dd"))
            .when(hit.rlike(r"^\d{2}/\d{2}/\d{4}$"), date("dd/MM/yyyy"))
            .when(hit.rlike(r"^\d{2}\.\d{2}\.\d{4}$"), date("dd.MM.yyyy"))
            .when(hit.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), ip)
            .otherwise(_renumbered(hit, key)))


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text``; ``n_replaced`` counts the values replaced.

    ``key`` selects the permutation: keep it secret, and use the same one wherever
    values are to stay linked. Values that fail validation, such as impossible
    dates, stay as they are. ``dd/MM`` is the order of dates with slashes. Null
    texts stay null with no value replaced, empty ones stay empty, repeated rows
    are treated alike, and all other columns pass through; an existing column
    ``n_replaced`` is replaced.
    """
    text = F.col("text")
    parts = F.zip_with(
        F.split(text, ANY, -1), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)),
        lambda gap, hit: _let(F.when(hit.isNotNull(), _pseudonym(hit, key)), lambda new: F.struct(
            F.concat(gap, F.coalesce(new, F.lit(""))).alias("text"),
            F.coalesce((new != hit).cast("int"), F.lit(0)).alias("changed"))))
    found = F.when(text.rlike(ANY), parts)
    return (documents.drop("n_replaced").withColumn("_parts", found)
            .withColumn("text", F.when(F.col("_parts").isNotNull(), F.array_join("_parts.text", "")).otherwise(text))
            .withColumn("n_replaced", F.coalesce(F.aggregate(
                "_parts.changed", F.lit(0), lambda t, c: t + c), F.lit(0)))
            .drop("_parts"))
