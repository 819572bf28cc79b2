"""Finding and masking personal data, and the words that give it away.

Emails, network addresses, card and phone numbers are protected entities and are found by their form.
Masking them is not enough where a word occurs almost only in documents with an entity: a nickname
reveals the address of who bears it. So the corpus is asked how strongly each word of a document reveals
its entities: the information that the word gives about the entity, as a share of all there is to know,
1 + log2 P(entity | word) / -log2 P(entity). Words above the disclosure threshold are masked too,
wherever they stand in a document that holds the entity.

Most entities are in one or two documents, too few to tell. So the group that an entity belongs to (a
mail domain, a network, a card issuer, a block of phone numbers) counts as an entity as well. The kind
alone doesn't, as the mask names it anyway.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdsift.llm.common import stored
from crowdsift.operators.sizing import broadcast_if_bounded

#: Kinds in the order in which they are reported; ``term`` is a word that reveals an entity.
KINDS = ("email", "ip", "card", "phone", "term")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")
WORD = re.compile(r"[^\W\d_]+")

#: Different texts that must hold both a word and an entity before the word can reveal it. Copies, also
#: those that differ in marks, digits or capitals only, are one text.
MIN_TEXTS = 3
#: Words that are no names: one or two plain small letters, as in "to".
PARTICLE = "^[a-z]{1,2}$"
DISCLOSURE = 0.9


def _luhn(digits: list[str]) -> bool:
    """Whether the check digit at the end is right: every second digit from it is doubled."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def entity_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every entity, by kind and then by start; kinds may overlap."""
    found, last = [], 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            found.append(("email", start, match.end()))
            last = match.end()
    found += [("ip", *m.span()) for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for match in NUMBER.finditer(text):
        digits = DIGITS.findall(match[0]) if match.end() - match.start() >= 16 else ()
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *match.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGITS.findall(m[0])) <= 15]
    return found


def _keys(text: str, spans: list[tuple[str, int, int]]) -> list[str]:
    """What the entities of a text are counted by: each one's value, whatever the case or the marks in
    numbers, and its group."""
    keys = set()
    for kind, start, end in spans:
        value = text[start:end].lower()
        if kind == "email":
            group = value[value.index("@") :]
        elif kind == "ip":
            group = value[: value.rindex(".") + 1]
        else:
            value = "".join(DIGITS.findall(value))
            group = value[:6] + "*" if kind == "card" else value[:-4] + "*"
        keys |= {f"{kind}:{value}", f"{kind}:{group}"}
    return sorted(keys)


def _words(text: str) -> Iterator[tuple[str, int, int]]:
    """Every word in lower case with its place. Only letters make words, as in :func:`_distinct_words`."""
    for match in WORD.finditer(text):
        if match[0].isalpha():
            yield match[0].lower(), *match.span()
            continue
        end = match.start()
        for letters, run in groupby(match[0], str.isalpha):
            start, end = end, end + len(list(run))
            if letters:
                yield text[start:end].lower(), start, end


def _distinct_words(text: Column, particles: bool = True) -> Column:
    """The different words of a text in lower case, with or without particles."""
    words = F.array_distinct(F.split(text, r"[^\p{L}]+"))
    words = words if particles else F.filter(words, lambda word: ~word.rlike(PARTICLE))
    return F.array_remove(F.array_distinct(F.transform(words, F.lower)), "")


_SPANS = "array<struct<kind:string,start:int,end:int>>"


def _scanned(docs: DataFrame) -> DataFrame:
    """doc_id, a key of the row, its entities and their keys; only texts with entities are kept."""

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans = [entity_spans(text) for text in frame["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": frame["doc_id"],
                    "row": frame["row"],
                    "base": [[dict(zip(("kind", "start", "end"), span, strict=True)) for span in s] for s in spans],
                    "keys": [_keys(text, s) for text, s in zip(frame["text"], spans, strict=True)],
                    "text": [text if s else None for text, s in zip(frame["text"], spans, strict=True)],
                }
            )

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", _key(text).alias("row"), text.alias("text"))
    return stored(rows.mapInPandas(scan, f"doc_id long, row long, base {_SPANS}, keys array<string>, text string"), "entities")


def _key(text: Column) -> Column:
    return F.xxhash64("doc_id", text)


def revealing(pairs: DataFrame, scanned: DataFrame, docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """``entity`` and ``term`` for each word that reveals an entity beyond the threshold.

    ``pairs`` has one row for each word of a document with each of its entities (row, copy, entity, term),
    where copies of a text have the same ``copy``. How many documents have a word is counted over all of
    ``docs``.
    """
    # Copies are counted in two steps, as there may be very many of one text.
    together = pairs.groupBy("entity", "term", "copy").agg(F.count(F.lit(1)).alias("n")).groupBy("entity", "term")
    together = together.agg(F.sum("n").alias("together"), F.count(F.lit(1)).alias("texts"))
    together = stored(together.where(F.col("texts") >= MIN_TEXTS), "companions")
    spoken = docs.select(F.explode(_distinct_words(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("uses"))
    entities = scanned.select(F.explode("keys").alias("entity")).groupBy(F.xxhash64("entity").alias("entity"))
    total = float(max(2, docs.count()))
    given = F.log2(F.col("together") / F.col("uses"))
    # An entity that half of all documents have is hardly a secret: its information is at least 1 bit.
    information = F.greatest(F.log2(F.lit(total) / F.col("known")), F.lit(1.0))
    share = 1 + given / information
    found = together.join(spoken, "term").join(entities.agg(F.count(F.lit(1)).alias("known")), "entity")
    return stored(found.where(share >= disclosure).select("entity", "term"), "revealing")


def _places_in(text: str, base: list, terms: list) -> list[dict]:
    wanted, found = set(terms), []
    entities = sorted((s["start"], s["end"]) for s in base)
    at = covered = 0
    for word, start, end in _words(text):
        while at < len(entities) and entities[at][0] < end:
            covered = max(covered, entities[at][1])
            at += 1
        if start >= covered and word in wanted:
            found.append({"kind": "term", "start": start, "end": end})
    return found


def _places(text: Column, base: Column, terms: Column) -> Column:
    """Every place of the words ``terms`` in a text, but for those inside entities; null without words."""

    @F.pandas_udf(_SPANS)
    def places(texts: pd.Series, bases: pd.Series, terms: pd.Series) -> pd.Series:
        rows = zip(texts, bases, terms, strict=True)
        return pd.Series([None if t is None else _places_in(text, base, t) for text, base, t in rows], dtype=object)

    return places(text, base, terms)


def find_personal_data(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """``doc_id``, ``row`` (a key of id and text), ``base`` (entities) and ``extra`` (revealing words).

    Spans count characters from 0, the end exclusive. A null text counts as empty; equal rows have equal
    results, each its own.
    """
    scanned = _scanned(docs)
    words = _distinct_words(F.col("text"), particles=False)
    holders = scanned.where("text is not null and size(keys) > 0").select("row", "keys", words.alias("words"))
    pairs = holders.select("row", "words", F.xxhash64("words").alias("copy"), F.explode("keys").alias("entity"))
    pairs = pairs.select("row", "copy", F.xxhash64("entity").alias("entity"), F.explode("words").alias("term"))
    told = broadcast_if_bounded(revealing(pairs, scanned, docs, disclosure), F.length("term") + 8)
    terms = pairs.join(told, ["entity", "term"], "left_semi").groupBy("row").agg(F.collect_set("term").alias("terms"))
    found = scanned.join(terms, "row", "left")
    extra = F.coalesce(_places(F.col("text"), F.col("base"), F.col("terms")), F.array().cast(_SPANS))
    return found.select("doc_id", "row", "base", extra.alias("extra"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined, by kind in the reported order and then by start."""
    rank = F.create_map(*(F.lit(x) for rank, kind in enumerate(KINDS) for x in (kind, rank)))
    keyed = F.transform(spans, lambda s: F.struct(F.element_at(rank, s["kind"]), s["start"], s["end"], s["kind"]))
    return F.concat_ws(",", F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def masked(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """``docs`` with every entity and revealing word replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans become one mask that names the first. ``n_chars`` follows the text where that
    column exists; documents without personal data stay as they are.
    """

    @F.pandas_udf("string")
    def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def one(text: str | None, found: list | None) -> str | None:
            if text is None or found is None or not len(found):
                return text
            out, at = [], 0
            for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in found):
                if start >= at:
                    out += [text[at:start], f"[{kind.upper()}]"]
                at = max(at, end)
            return "".join([*out, text[at:]])

        return pd.Series([one(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)

    found = find_personal_data(docs, disclosure).select(F.col("row").alias("_row"), F.concat("base", "extra").alias("_spans"))
    found = stored(found.where(F.size("_spans") > 0).dropDuplicates(["_row"]), "personal-data")
    found = broadcast_if_bounded(found, F.size("_spans") * 48)
    key = _key(F.coalesce("text", F.lit("")))
    joined = docs.withColumn("_key", key).join(found, F.col("_key") == F.col("_row"), "left")
    text = joined.withColumn("_masked", mask(F.col("text"), F.col("_spans")))
    new = {"text": F.col("_masked")} | ({"n_chars": F.length("_masked").cast("long")} if "n_chars" in docs.columns else {})
    changed = F.col("_spans").isNotNull()
    return text.select(*(F.when(changed, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in docs.columns))
