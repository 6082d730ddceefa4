"""Secrets in texts: fixed patterns, and strings that look random.

Keys and tokens without a known form are found by what they are: random draws
from an alphabet.  Each long string of letters and digits gets the alphabet of
the encoding it seems to be in, and three tests of randomness there: chi-squared
uniformity of its characters, runs above and below the middle of the alphabet,
and correlation of neighbours.  Long strings of letters alone show how often
natural strings of the same length pass these tests by chance; from that, a
false-discovery control (Benjamini-Hochberg) sets the limit for each length.
Where there are few natural strings to compare with, a string that passes the
tests still counts as random if its characters are too unlikely in words and numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.columns import let, running, totals
from riskframe.llm.tables import read_table, store

#: Kind, pattern, group whose length counts, least length.  Shorter matches are dropped after matching.
PATTERNS = (
    ("assign", "((?i:password|passwd|secret|token|api_?key))[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]{16,}", 0, 16),
)
RANDOM = "[A-Za-z0-9+/_-]{20,}"
#: Encoding by the first pattern that fits: its alphabet, characters in order.
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
ENCODINGS = (
    ("^[0-9]+$", DIGITS),
    ("^[0-9a-f]+$", DIGITS + "abcdef"),
    ("^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("^[A-Z2-7]+$", UPPER + "234567"),
    ("^[a-z0-9]+$", LOWER + DIGITS),
    ("^[A-Za-z0-9+/]+$", UPPER + LOWER + DIGITS + "+/"),
    ("", UPPER + LOWER + DIGITS + "-_+/"),
)
#: Share of false discoveries that is accepted in each length band.
FALSE_SHARE = 0.01
#: Test results are compared in steps of this size, up to a largest one.
STEP, STEPS = 0.25, 400
#: A thousandth of random draws depart further (chi-squared with 3 degrees of freedom); such strings never count as random.
FURTHEST = 16.27
#: Letters in a thousand letters of text; the rare ones as in the language that has most of them.
LETTERS = dict(zip(LOWER, (82, 15, 28, 43, 127, 22, 20, 61, 70, 5, 8, 40, 24, 67, 75, 19, 5, 60, 63, 91, 28, 10, 24, 5, 20, 5)))
#: Shares of a natural string's main kind of characters (small letters, capitals or digits) and of each other kind, signs included.
MAIN, OTHER = 0.7, 0.1
#: At most this share of natural strings has characters that count as too unlikely.
UNLIKELY = 1e-4


def located(text: Column, pattern: str, group: int = 0) -> Column:
    """Matches in order: ``start`` and ``end`` in code points, and the ``value`` of a group."""

    def places(found: Column) -> Column:
        ends = totals(F.transform(found, lambda m: F.length(m["gap"]) + F.length(m["match"])))
        place = lambda m, end: F.struct((end - F.length(m["match"])).alias("start"), end.alias("end"), m["value"].alias("value"))
        return F.zip_with(found, ends, place)

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    zipped = let(
        matches,
        lambda m: F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(m)).alias("gap"), m.alias("match"), values.alias("value")),
    )
    typed = zipped.cast("array<struct<gap:string,match:string,value:string>>")
    found = F.when(text.rlike(pattern), typed).otherwise(F.array().cast("array<struct<gap:string,match:string,value:string>>"))
    return let(found, places)


def known_secrets(text: Column) -> Column:
    """Spans of the fixed patterns: ``start``, ``rank`` of the kind, ``end``, ``kind``."""

    def found(rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
        long_enough = F.filter(located(text, pattern, group), lambda m: F.length(m["value"]) >= least)
        return F.transform(long_enough, lambda m: span(m, rank, kind))

    return F.sort_array(F.concat(*(found(rank, *p) for rank, p in enumerate(PATTERNS))))


def span(place: Column, rank: int, kind: str) -> Column:
    """A place in a text with its kind, in the order that spans are sorted by."""
    return F.struct(place["start"].alias("start"), F.lit(rank).alias("rank"), place["end"].alias("end"), F.lit(kind).alias("kind"))


def alphabet_of(value: Column) -> Column:
    """Characters of the encoding that a string seems to be in."""
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, characters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(value.rlike(pattern), F.lit(characters)).otherwise(alphabet)
    return alphabet


def unnatural(value: Column) -> Column:
    """Whether a string's characters are too unlikely in words and numbers.

    The string's likelihood as a random draw is compared with that as a natural
    string.  Natural strings reach a ratio of r with a chance of 1 / r at most,
    whatever their length, so no other strings are needed to judge one.
    """
    signs = "-_+/"
    chances = [LETTERS[c] / sum(LETTERS.values()) for c in LOWER] + [1 / len(DIGITS)] * len(DIGITS) + [1 / len(signs)] * len(signs)
    logs = F.array(*(F.lit(math.log(c)) for c in chances))
    each = F.transform(F.split(F.lower(value), ""), lambda c: F.element_at(logs, F.instr(F.lit(LOWER + DIGITS + signs), c)))
    n = F.length(value)
    main = F.greatest(*(n - F.length(F.translate(value, kind, "")) for kind in (LOWER, UPPER, DIGITS)))
    natural = F.aggregate(each, main * math.log(MAIN) + (n - main) * math.log(OTHER), lambda a, b: a + b)
    return -n * F.log(F.length(alphabet_of(value)).cast("double")) - natural >= -math.log(UNLIKELY)


def departure(value: Column) -> Column:
    """How far a string is from a random draw: squared deviations of the three tests, in steps."""

    def tests(x: Column, k: Column) -> Column:
        n = F.size(x).cast("double")
        add = lambda a, b: a + b
        pairs = F.aggregate(
            F.transform(F.array_distinct(x), lambda c: F.pow(F.size(F.filter(x, lambda y: y == c)), 2)), F.lit(0.0), add
        )
        uneven = F.greatest(F.lit(0.0), (pairs * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n))
        later = F.slice(x, F.lit(2), F.size(x) - 1)
        side = lambda y: (2 * y >= k).cast("int")
        turns = F.aggregate(F.zip_with(F.slice(x, F.lit(1), F.size(x) - 1), later, lambda a, b: F.abs(side(a) - side(b)).cast("double")), F.lit(0.0), add)
        runs = (2 * turns - (n - 1)) / F.sqrt(n - 1)
        middle, spread = (k - 1) / 2, (k * k - 1) / 12
        products = F.zip_with(F.slice(x, F.lit(1), F.size(x) - 1), later, lambda a, b: (a - middle) * (b - middle) / spread)
        serial = F.aggregate(products, F.lit(0.0), add) / F.sqrt(n - 1)
        return F.least(F.lit(STEPS), F.floor((uneven * uneven + runs * runs + serial * serial) / STEP)).cast("int")

    return let(alphabet_of(value), lambda a: let(F.transform(F.split(value, ""), lambda c: F.instr(a, c) - 1), lambda x: tests(x, F.length(a).cast("double"))))


def random_limits(strings: DataFrame, share: float = FALSE_SHARE) -> DataFrame:
    """Per length ``band``, the largest departure at which strings count as random.

    ``strings`` has ``band``, ``step`` and ``natural``.  Natural strings give
    the chance of each departure; a band without enough of them has no limit,
    and its strings are judged by ``unnatural`` alone.
    """
    counted = strings.groupBy("band", "step").agg(
        F.sum(F.col("natural").cast("long")).alias("natural"), F.sum((~F.col("natural")).cast("long")).alias("mixed")
    )
    upto = Window.partitionBy("band").orderBy("step")
    whole = Window.partitionBy("band")
    chance = (1 + F.sum("natural").over(upto)) / (1 + F.sum("natural").over(whole))
    accepted = chance * F.sum("mixed").over(whole) <= share * F.sum("mixed").over(upto)
    return counted.select("band", "step", accepted.alias("accepted")).where("accepted").groupBy("band").agg(F.max("step").alias("limit"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document: spans of fixed patterns (``known``) and of random strings (``random``).

    ``docs`` has ``doc_id`` and ``text``; other columns are carried along, except
    that ones named ``known``, ``random`` or ``strings`` are replaced.  Null
    and empty texts have no spans, repeated rows get a row each.  Random strings
    mix letters and digits and don't touch a known span.  Texts are scanned
    once; the scan is stored, as its statistics set the limits.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def judged(m: Column) -> Column:
        natural = ~m["value"].rlike("[0-9]")
        band = F.floor(F.log2(F.length(m["value"]).cast("double")) * 2).cast("int")
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), band.alias("band"), departure(m["value"]).alias("step"), natural.alias("natural"), (~natural & unnatural(m["value"])).alias("unnatural"))

    mixed_or_natural = F.filter(located(text, RANDOM), lambda m: m["value"].rlike("[A-Za-z]"))
    scanned = store(docs.withColumns({"known": known_secrets(text), "strings": F.transform(mixed_or_natural, judged)}), "secrets")
    # One row per length band, and lengths double every second band.
    limits = {r["band"]: r["limit"] for r in random_limits(scanned.select(F.explode("strings").alias("s")).select("s.*")).collect()}

    def random(s: Column) -> Column:
        limit = F.lit(-1)
        for band, step in limits.items():
            limit = F.when(s["band"] == band, step).otherwise(limit)
        return ~s["natural"] & (s["step"] <= int(FURTHEST / STEP)) & (s["unnatural"] | (s["step"] <= limit))

    spans = F.transform(F.filter("strings", random), lambda s: span(s, len(PATTERNS), "random"))
    return scanned.withColumn("random", spans).withColumn("random", apart(F.col("random"), F.col("known"))).drop("strings")


def apart(spans: Column, others: Column) -> Column:
    """The ``spans`` that touch none of the ``others``, in order."""

    def untouched(both: Column) -> Column:
        other = lambda s: s["rank"] < len(PATTERNS)
        before = running(F.transform(both, lambda s: F.when(other(s), s["end"]).otherwise(0)), F.greatest)
        after = running(F.transform(F.reverse(both), lambda s: F.when(other(s), s["start"]).otherwise(2**31 - 1)), F.least)
        near = F.arrays_zip(both.alias("span"), before.alias("before"), F.reverse(after).alias("after"))
        free = F.filter(near, lambda n: ~other(n["span"]) & (n["before"] <= n["span"]["start"]) & (n["after"] >= n["span"]["end"]))
        return F.transform(free, lambda n: n["span"])

    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(let(F.sort_array(F.concat(spans, others)), untouched))


#: Long texts are taken apart in pieces of this many characters, as finding a place in a text takes longer the further in it lies.
PIECE = 4096


def redact(text: Column, spans: Column, by: str = "[secret]") -> Column:
    """``text`` with all spans replaced; overlapping spans are replaced as one."""

    def cut(pieces: Column, start: Column, end: Column) -> Column:
        first, last = F.floor(start / PIECE).cast("int"), F.floor((end - 1) / PIECE).cast("int")
        piece = lambda i: F.get(pieces, i)
        within = piece(first).substr(start - first * PIECE + 1, end - start)
        across = F.concat(
            piece(first).substr(start - first * PIECE + 1, F.lit(PIECE)),
            F.array_join(F.slice(pieces, first + 2, last - first - 1), ""),
            piece(last).substr(F.lit(1), end - last * PIECE),
        )
        return F.when(start >= end, "").when(first == last, within).otherwise(across)

    def replaced(found: Column) -> Column:
        # Where all spans up to each one end; the next one may start before that.
        ends = running(F.transform(found, lambda s: s["end"]), F.greatest)
        kept = lambda pieces, e: F.transform(
            found, lambda s, i: let(F.coalesce(F.get(e, i - 1), F.lit(0)), lambda at: F.when(s["start"] >= at, F.concat(cut(pieces, at, s["start"]), F.lit(by))).otherwise(""))
        )
        rest = lambda pieces, e: cut(pieces, F.element_at(e, -1), F.length(text))
        pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
        return let(pieces, lambda p: let(ends, lambda e: F.concat(F.array_join(kept(p, e), ""), rest(p, e))))

    return F.when(F.size(spans) > 0, let(F.sort_array(spans), replaced)).otherwise(text)


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all ``documents``: counts by kind, a digest of the known spans, and all spans."""
    found = find_secrets(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind, *_ in PATTERNS]
    return found.select(
        "doc_id", *counts, F.sha2(joined(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        joined(F.sort_array(F.concat("known", "random"))).alias("spans"), F.size("random").cast("long").alias("n_random"),
    )
