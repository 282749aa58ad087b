"""Secrets in texts: known forms, and strings too random to be writing.

Known forms are found by their patterns. For the rest, each long run of key characters is
tried as an encoding (hex, base 32, letters, base 36 or base 64) by a battery of randomness tests:

* chi-squared: are all characters of the alphabet equally frequent?
* runs: does the string change between the halves of the alphabet as often as chance would?
* serial correlation: are neighbouring characters independent?

A string must not fail the last two. The first gives its p-value: how likely writing, with
its uneven letters, would look as even at that length. Short strings hence need to be more
even than long ones. Within a text, the Benjamini-Hochberg rule with weights by length holds
the expected share of false finds below a set rate.

Everything is an expression on the row: nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns of the known forms, in the order of their kinds. Letters of the first part of an
# assignment may be in either case.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
ASSIGN_LEAST = 6
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
# Characters of each encoding in the order of their values; the first that holds a string is taken for it.
ALPHABETS = {
    r"^[0-9]+$": "0123456789",
    r"^[0-9a-f]+$": "0123456789abcdef",
    r"^[0-9A-F]+$": "0123456789ABCDEF",
    r"^[A-Z2-7]+=*$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    r"^[a-z]+$": "abcdefghijklmnopqrstuvwxyz",
    r"^[0-9a-z]+$": "0123456789abcdefghijklmnopqrstuvwxyz",
    r"^[0-9A-Za-z+/_=-]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
# Letters of English writing, in per cent.
LETTERS = dict(zip("abcdefghijklmnopqrstuvwxyz", (
    8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4, 6.7, 7.5, 1.9, 0.095, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.074,
), strict=True))
FALSE_DISCOVERY_RATE = 0.01
STILL_RANDOM = 3.3  # standard deviations that the runs and the correlation may be off

PLACED_TOGETHER = 64  # matches in a block

SPAN = "struct<start:int,kind:int,end:int,text:string>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression on a value that is computed once, not for each element of a list it is used on."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def spans(text: Column, pattern: str, kind: int) -> Column:
    """Matches of a pattern, leftmost and not overlapping, as (start, kind, end, text) in code
    points. A match begins where the text before it and all earlier matches and gaps end.

    Matches are placed in blocks, each from where the one before it ends, as an array is copied whenever it grows.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    nothing = F.array().cast(f"array<{SPAN}>")

    def length(pair: Column) -> Column:
        return F.length(pair.getField("gap")) + F.length(pair.getField("found"))

    def placed(block: Column) -> Column:
        """The spans of a struct (first, pairs), where ``first`` is the end of all earlier blocks."""

        def follow(done: Column, pair: Column) -> Column:
            last = F.get(done, F.size(done) - 1).getField("end")
            start = F.coalesce(last, block.getField("first")) + F.length(pair.getField("gap"))
            end = start + F.length(pair.getField("found"))
            return F.concat(done, F.array(F.struct(
                start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair.getField("found").alias("text"))))

        return F.aggregate(block.getField("pairs"), nothing, follow)

    def next_end(ends: Column, block: Column) -> Column:
        total = F.aggregate(block, F.lit(0), lambda s, pair: s + length(pair))
        return F.concat(ends, F.array(F.element_at(ends, -1) + total))

    pairs = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(found)).alias("gap"), found.alias("found"))
    size = F.lit(PLACED_TOGETHER)
    blocks = bound(pairs, lambda all_: F.transform(F.sequence(F.lit(1), F.size(all_), size), lambda k: F.slice(all_, k, size)))

    def all_placed(blocks: Column) -> Column:
        ends = F.slice(F.aggregate(blocks, F.array(F.lit(0)), next_end), F.lit(1), F.size(blocks))
        started = F.zip_with(blocks, ends, lambda b, e: F.struct(e.alias("first"), b.alias("pairs")))
        return F.flatten(F.transform(started, placed))

    return F.when(text.rlike(pattern), bound(blocks, all_placed)).otherwise(nothing)


def touches(span: Column, others: str) -> Column:
    """Whether a span overlaps one of others that are sorted and don't overlap each other. A binary search
    finds the last that starts before the span ends; all earlier ones end before that."""
    before = F.aggregate(F.lit([1 << k for k in reversed(range(27))]), F.lit(0), lambda at, step: at + F.when(
        F.get(others, at + step - 1).getField("start") < span.getField("end"), step).otherwise(0))
    overlaps = F.get(others, before - 1).getField("end") > span.getField("start")
    return (F.size(others) > 0) & F.coalesce(overlaps, F.lit(False))


def tail(z: Column) -> Column:
    """Chance of a standard normal value below ``z``, by a logistic curve."""
    return 1 / (1 + F.exp(-(1.5976 * z + 0.07056 * z * z * z)))


def unevenness(alphabet: str) -> float:
    """How uneven writing is in the letters of an alphabet: the sum of their squared shares.
    Digits alone are as even in plain numbers as in random ones."""
    shares = [LETTERS[c] for c in set(alphabet.lower()) if c in LETTERS]
    return sum(x * x for x in shares) / sum(shares) ** 2 if shares else 1 / len(alphabet)


def correlation(values: Column) -> Column:
    """Of neighbours in a list of deviations from the mean. Equal values count as fully correlated."""
    following = F.slice(values, F.lit(2), F.greatest(F.size(values) - 1, F.lit(1)))
    products = F.zip_with(F.slice(values, F.lit(1), F.size(following)), following, lambda a, b: a * b)
    spread = F.aggregate(values, F.lit(0.0), lambda s, v: s + v * v)
    return F.when(spread > 0, F.aggregate(products, F.lit(0.0), lambda s, v: s + v) / spread).otherwise(F.lit(1.0))


def randomness(span: Column) -> Column:
    """A span with ``p`` (that writing looks as even) and ``fails`` (its order isn't random)."""
    text = span.getField("text")

    def judged(alphabet: str) -> Column:
        size, half = len(alphabet), len(alphabet) // 2
        n = F.length(text).cast("double")
        squares = F.aggregate(
            F.array_distinct(F.split(text, "")), F.lit(0.0),
            lambda total, c: total + F.pow(n - F.length(F.replace(text, c)), F.lit(2.0)),
        )
        chi = squares * size / n - n
        surplus = n * (unevenness(alphabet) * size - 1)
        even = (chi - (size - 1 + surplus)) / F.sqrt(2 * (size - 1 + 2 * surplus))
        halves = F.translate(text, alphabet, "0" * half + "1" * (size - half))
        high = n - F.length(F.replace(halves, F.lit("1")))
        expected = 2 * high * (n - high) / n + 1
        changes = F.length(F.regexp_replace(halves, r"(.)\1+", "$1"))
        runs = (changes - expected) / F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))
        values = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(alphabet), c).cast("double"))
        mean = F.aggregate(values, F.lit(0.0), lambda s, v: s + v) / n
        serial = bound(mean, lambda m: bound(F.transform(values, lambda v: v - m), correlation)) * F.sqrt(n)
        return F.struct(
            span.getField("start").alias("start"), span.getField("end").alias("end"), text.alias("text"),
            tail(even).alias("p"), ((F.abs(runs) > STILL_RANDOM) | (F.abs(serial) > STILL_RANDOM)).alias("fails"),
        )

    result = None
    for pattern, alphabet in reversed(ALPHABETS.items()):
        result = judged(alphabet) if result is None else F.when(text.rlike(pattern), judged(alphabet)).otherwise(result)
    return result


def discoveries(tested: Column) -> Column:
    """Tested strings that remain under the false-discovery rate: in order of p-value over
    weight, all up to the last that lies below its step of the rate."""
    total = F.aggregate(tested, F.lit(0.0), lambda s, t: s + F.length(t.getField("text")))
    count = F.size(tested)
    weighted = bound(total, lambda all_: F.array_sort(F.transform(tested, lambda t: F.struct(
        (t.getField("p") * all_ / (count * F.length(t.getField("text")))).alias("q"), t.alias("t")))))
    steps = F.transform(weighted, lambda w, k: F.when(w.getField("q") <= (k + 1) * FALSE_DISCOVERY_RATE / count, k + 1).otherwise(0))
    last = F.coalesce(F.array_max(steps), F.lit(0))
    kept = F.filter(F.slice(weighted, F.lit(1), last), lambda w: ~w.getField("t").getField("fails"))
    return F.transform(kept, lambda w: F.struct(
        w.getField("t").getField("start").alias("start"), F.lit(3).alias("kind"),
        w.getField("t").getField("end").alias("end"), w.getField("t").getField("text").alias("text")))


def secret_spans(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Each row (as struct ``row``) with ``base`` and ``added``: arrays of (start, kind, end, text).

    ``base`` holds the known forms, ``added`` the random strings that touch none of them; each
    is in the order of start, then kind. Kinds are numbers of ``KINDS``. A null text counts as
    empty, which has no spans. A very long text is read whole, in a time that grows about as its number of matches.
    """
    text = F.coalesce(text_column, F.lit(""))
    assigned = F.filter(spans(F.col("text"), ASSIGN, 0),
                        lambda s: F.length(F.regexp_extract(s.getField("text"), ASSIGN, 1)) >= ASSIGN_LEAST)
    known = docs.select(F.struct("*").alias("row"), text.alias("text")).select(
        "row", "text",
        assigned.alias("assign"), spans(F.col("text"), ACCESS, 1).alias("access"), spans(F.col("text"), HEX, 2).alias("hex"),
        spans(F.col("text"), CANDIDATE, 3).alias("long"),
    )
    free = F.filter("long", lambda c: ~(touches(c, "assign") | touches(c, "access") | touches(c, "hex")))
    base = F.array_sort(F.concat("assign", "access", "hex"))
    tested = known.select("row", base.alias("base"), F.transform(free, randomness).alias("tested"))
    return tested.select("row", "base", F.when(F.size("tested") > 0, F.array_sort(discoveries(F.col("tested"))))
                         .otherwise(F.array().cast(f"array<{SPAN}>")).alias("added"))


def written(spans_: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans_, lambda s: F.concat_ws(
        ":", F.element_at(names, s.getField("kind") + 1), s.getField("start"), s.getField("end"))), ",")
