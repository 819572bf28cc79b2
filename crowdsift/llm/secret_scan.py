"""Secret scans: known forms of credentials, and random-looking strings found by their entropy.

Known forms are regular expressions. Beyond them, every long string of code characters is walked
with a sliding window. The window's character counts are updated by one character in and one out,
and with them its Shannon entropy; a string whose highest window is above the limit of its character
class is a secret, unless the allow-list explains it. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of known forms with their patterns, in the order in which they are reported. An ``assign``
#: match counts if its second group has 12 characters or more.
KNOWN = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
#: What a text must hold for an ``assign`` scan to be worth its time.
ASSIGN_HINT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
#: Candidate strings of the entropy scan, the window's width, and its limit in bits for each class.
WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
LIMITS = {"hexadecimal": 3.0, "mixed": 3.75}
#: What only looks random, by length: lists of the alphabet or digits in order, and ids that are public.
#: It is cut out of a string, and what remains on either side is judged by itself.
ALLOWED = {
    36: r"(?i)(?<![0-9a-z])[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}(?![0-9a-z])",
    10: r"(?i)abcdefghij|0123456789|qwertyuiop",
    7: r"(?i)example",
}
#: Strings without letters, and words: letters in one case, or with a capital before two small ones or more,
#: or short words as in "nameInPath".
PLAIN = r"^[0-9_=/-]+$|^[_=/-]*+(?:(?:[A-Z]?[a-z]{2,}+|(?:A[st]|By|I[dfnst]|No|O[fnr]|To|Up)(?![a-z])|[A-Z]+(?![a-z])|[A-Za-z](?![A-Za-z]))[_=/-]*+)++$"
_SPAN = "struct<kind:string,start:int,end:int>"


def _matches(text: Column, pattern: str) -> Column:
    """All leftmost matches of ``pattern`` as structs of found text, start and end (in characters).

    The pieces between the matches give their places: each match starts where the lengths of all
    pieces and matches before it end.
    """
    pieces, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<found:string,start:int,end:int>>").alias("all"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["piece"])
        end = start + F.length(pair["hit"])
        match = F.struct(pair["hit"].alias("found"), start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(state["all"], F.array(match)).alias("all"))

    pairs = F.zip_with(F.slice(pieces, 1, F.size(hits)), hits, lambda p, h: F.struct(p.alias("piece"), h.alias("hit")))
    return F.aggregate(pairs, zero, step, lambda state: state["all"])


def _spans(text: Column, hint: str, kind: str, matches: Column) -> Column:
    """``matches`` as spans of ``kind``, computed only for texts that match ``hint``."""
    spans = F.transform(matches, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"], m["end"]))
    return F.when(text.rlike(hint), spans.cast(f"array<{_SPAN}>")).otherwise(F.array().cast(f"array<{_SPAN}>"))


def known_spans(text: Column, kind: str) -> Column:
    """Spans of one known form."""
    matches = _matches(text, KNOWN[kind])
    if kind != "assign":
        return _spans(text, KNOWN[kind], kind, matches)
    value = lambda m: F.regexp_extract(m["found"], KNOWN["assign"], 2)
    return _spans(text, ASSIGN_HINT, kind, F.filter(matches, lambda m: F.length(value(m)) >= 12))


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits, of any ``window`` characters in a row of an ASCII string.

    With counts c of a full window's characters the entropy is log2(w) - sum(c * log2(c)) / w. The walk
    keeps the counts and that sum, and changes both for the one character that enters and the one
    that leaves. Shorter strings have entropy 0.
    """
    terms = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)))
    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c))
    zero = F.struct(
        F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("least")
    )

    def step(state: Column, place: Column) -> Column:
        entering = F.element_at(codes, place)
        leaving = F.when(place > window, F.element_at(codes, F.greatest(place - window, F.lit(1)))).otherwise(-1)
        count = lambda code: F.element_at(state["counts"], F.greatest(code, F.lit(0)) + 1)
        term = lambda c: F.element_at(terms, c + 1)
        changed = F.when(entering == leaving, 0.0).otherwise(
            term(count(entering) + 1)
            - term(count(entering))
            + F.when(leaving >= 0, term(F.greatest(count(leaving) - 1, F.lit(0))) - term(count(leaving))).otherwise(0.0)
        )
        counts = F.transform(
            state["counts"], lambda c, i: c + (i == entering).cast("int") - (i == leaving).cast("int")
        )
        total = state["sum"] + changed
        least = F.when(place >= window, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(counts.alias("counts"), total.alias("sum"), least.alias("least"))

    places = F.sequence(F.lit(1), F.greatest(F.length(string), F.lit(1)))
    return F.aggregate(
        places, zero, step, lambda s: F.greatest(F.lit(0.0), F.lit(math.log2(window)) - s["least"] / window)
    )


def entropy_spans(text: Column, base: Column) -> Column:
    """Random-looking strings outside the spans of ``base`` that the allow-list does not explain."""

    def rest(m: Column) -> Column:
        """The string with blanks in place of known forms and of what is allowed."""

        def blank(string: Column, b: Column) -> Column:
            start, end = F.greatest(b["start"], m["start"]), F.least(b["end"], m["end"])
            return F.overlay(string, F.repeat(F.lit(" "), end - start), start - m["start"] + 1, end - start)

        known = F.filter(base, lambda b: (b["start"] < m["end"]) & (b["end"] > m["start"]))
        string = F.aggregate(known, m["found"], blank)
        for length, pattern in ALLOWED.items():
            string = F.regexp_replace(string, pattern, " " * length)
        return string

    def secret(m: Column) -> Column:
        limit = F.when(m["found"].rlike("^[0-9a-fA-F]+$"), LIMITS["hexadecimal"]).otherwise(LIMITS["mixed"])
        return ~m["found"].rlike(PLAIN) & (highest_entropy(m["found"]) >= limit)

    def secrets(m: Column) -> Column:
        found = F.filter(_matches(rest(m), CANDIDATE), secret)
        return F.transform(found, lambda r: F.struct((m["start"] + r["start"]).alias("start"), (m["start"] + r["end"]).alias("end")))

    return _spans(text, CANDIDATE, "entropy", F.flatten(F.transform(_matches(text, CANDIDATE), secrets)))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined, by start and then by kind in the reported order."""
    ranks = {kind: rank for rank, kind in enumerate([*KNOWN, "entropy"])}
    rank = F.create_map(*(F.lit(x) for pair in ranks.items() for x in pair))
    ordered = F.array_sort(
        F.transform(spans, lambda s: F.struct(s["start"], F.element_at(rank, s["kind"]), s["kind"], s["end"]))
    )
    return F.concat_ws(",", F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Adds ``base`` (spans of known forms) and ``extra`` (spans found by entropy) to every document.

    Spans count characters from 0, the end exclusive. A null text is searched as an empty one, and
    repeated rows each get their own result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.withColumn("base", F.concat(*(known_spans(text, kind) for kind in KNOWN)))
    return found.withColumn("extra", entropy_spans(text, F.col("base")))
