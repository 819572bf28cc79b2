"""Removing passages that an earlier document already has, by sorted suffixes.

A passage is any string of 50 bytes. Sorting every suffix of a corpus would move far more data than
the corpus holds, so only those are sorted that start at anchors. In each passage the 16 bytes with
the lowest hash are its anchor; equal passages have equal anchors at equal places, and a text has an
anchor every 18 bytes or so. The steps:

1. Anchors are dealt out by hash, and those that occur in one document only are dropped.
2. The suffixes at the other anchors, with the bytes before them that belong to the same passages,
   are range-partitioned by their leading bytes between sampled splitters. A suffix that occurs often
   in one batch of documents is sent once, with the list of its places.
3. Each range sorts its suffixes by one 8-byte key after another, and finds the first document of
   every passage. Equal leading bytes are in one range, so no passage crosses a boundary.
4. The places where a passage has an earlier document are merged into spans for each document.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdsift.llm.common import stored
from crowdsift.llm.shingles import mixed, slices
from crowdsift.operators.sizing import broadcast_if_bounded

PASSAGE = 50
ANCHOR = 16
#: Anchors a passage can have, which is also how far before its anchor it can start, plus one.
PLACES = PASSAGE - ANCHOR + 1
#: A suffix row: bytes before the anchor, the passage from it on, first and last start, and padding.
ROW = PLACES - 1 + PASSAGE + 4
#: Long texts are worked on in blocks of this many bytes that share PASSAGE - 1 bytes.
BLOCK = 1 << 20
#: Bytes of text whose anchors meet in one task, and into how many ranges their suffixes are split.
TEXT_PER_RANGE = 16 << 20
SUFFIX_RANGES = 4
BASES = (0x9E3779B97F4A7C15 | 1, 0xC2B2AE3D27D4EB4F | 1)


def _runs(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a block: place, hash, and the first and last start of the passages they anchor."""
    n = len(block)
    if n < PASSAGE:
        return (np.zeros(0, np.int64),) * 4
    value = np.frombuffer(block, np.uint8).astype(np.uint64) + np.uint64(1)
    width, base = 1, BASES[0]
    while width < ANCHOR:
        value = value[:-width] * np.uint64(base) + value[width:]
        width, base = 2 * width, base * base % 2**64
    value = mixed(value)
    # The lowest hash in each run of PLACES; its low bits hold the place, so the first of equals wins.
    low = (value & ~np.uint64(0xFFFFFF)) | np.arange(len(value), dtype=np.uint64)
    width = 1
    while 2 * width <= PLACES:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[: len(low) - (PLACES - width)], low[PLACES - width :])
    first = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
    place = (low[first] & np.uint64(0xFFFFFF)).astype(np.int64)
    return place, value[place], first, np.append(first[1:], len(low)) - 1


def _anchors(text: str) -> Iterator[tuple[int, bytes, tuple[np.ndarray, ...]]]:
    """Each block of a text with its offset and its anchors."""
    data = (text or "").encode("utf-8", "replace")
    for offset in range(0, max(1, len(data) - PASSAGE + 1), BLOCK):
        block = data[offset : offset + BLOCK + PASSAGE - 1]
        yield offset, block, _runs(block)


def _portions(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``frames`` in portions of a few megabytes of text."""
    for frame in frames:
        for part in slices(frame["text"].tolist(), 4 << 20):
            yield frame.iloc[part]


def _deal(part: np.ndarray, columns: dict[str, np.ndarray], docs: dict[str, np.ndarray]) -> pd.DataFrame:
    """One packed row for each value of ``part``, with its share of ``columns`` and those of ``docs``
    that the column ``doc`` numbers."""
    order = np.argsort(part, kind="stable")
    groups, start = np.unique(part[order], return_index=True)
    packed = []
    for mine in np.split(order, start[1:]):
        used, number = np.unique(columns["doc"][mine], return_inverse=True)
        content = {k: v[mine] for k, v in columns.items()} | {k: v[used] for k, v in docs.items()}
        packed.append(pickle.dumps(content | {"doc": number.astype(np.uint32)}, protocol=5))
    return pd.DataFrame({"part": groups.astype(np.int32), "packed": packed})


def _gather(packed: pd.Series) -> dict[str, np.ndarray]:
    """The packed rows of one group together; ``doc`` numbers follow the joined ``ids`` and ``rows``."""
    parts = [pickle.loads(p) for p in packed]
    offset = np.cumsum([0] + [len(p["ids"]) for p in parts])
    for p, o in zip(parts, offset, strict=False):
        p["doc"] = p["doc"].astype(np.int64) + o
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}


def _by_part(frame: DataFrame, work: Callable[[dict[str, np.ndarray]], pd.DataFrame], schema: str) -> DataFrame:
    return frame.groupBy("part").applyInPandas(lambda rows: work(_gather(rows["packed"])), schema)


_PACKED = "part int, packed binary"


def _for_documents(found: dict[str, np.ndarray], groups: int, doc: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """Results by document, dealt over ``groups`` by the documents' row keys."""
    if not len(doc):
        return pd.DataFrame({"part": np.zeros(0, np.int32), "packed": []})
    part = (mixed(found["rows"].view(np.uint64)) % np.uint64(groups)).astype(np.int64)[doc]
    return _deal(part, {"doc": doc} | columns, {"ids": found["ids"], "rows": found["rows"]})


def _shared_anchors(texts: DataFrame, ranges: int) -> DataFrame:
    """``row`` and ``places`` (packed): the anchors of each document that other documents have too."""

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _portions(frames):
            doc, place, key = [], [], []
            for i, text in enumerate(frame["text"]):
                for offset, _, (at, value, _, _) in _anchors(text):
                    doc.append(np.full(len(at), i, np.uint32))
                    place.append((at + offset).astype(np.uint32))
                    key.append(value.astype(np.uint64))
            key = np.concatenate(key)
            if not len(key):
                continue
            docs = {"ids": frame["doc_id"].to_numpy(np.int64), "rows": frame["row"].to_numpy(np.int64)}
            # Anchors have low hashes by their nature, so these are hashed again to deal them evenly.
            part = mixed(key ^ np.uint64(BASES[1])) % np.uint64(ranges)
            yield _deal(part, {"doc": np.concatenate(doc), "place": np.concatenate(place), "key": key}, docs)

    def meet(found: dict[str, np.ndarray]) -> pd.DataFrame:
        order = np.argsort(found["key"], kind="stable")
        key, ids = found["key"][order], found["ids"][found["doc"][order]]
        start = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        several = np.minimum.reduceat(ids, start) < np.maximum.reduceat(ids, start)
        kept = order[np.repeat(several, np.diff(np.append(start, len(key))))]
        return _for_documents(found, ranges, found["doc"][kept], place=found["place"][kept])

    def collect(found: dict[str, np.ndarray]) -> pd.DataFrame:
        order = np.lexsort((found["place"], found["rows"][found["doc"]]))
        rows, place = found["rows"][found["doc"][order]], found["place"][order]
        start = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        parts = np.split(place, start[1:])
        return pd.DataFrame({"row": rows[start], "places": [p.astype("<u4").tobytes() for p in parts]})

    sent = texts.select("doc_id", "row", "text").mapInPandas(send, _PACKED)
    return _by_part(_by_part(sent, meet, _PACKED), collect, "row long, places binary")


def _suffix_rows(block: bytes, place: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The bytes around each anchor that its passages cover, aligned at the anchor, the rest zero."""
    padded = np.concatenate([np.zeros(PLACES - 1, np.uint8), np.frombuffer(block, np.uint8), np.zeros(PASSAGE, np.uint8)])
    column = np.arange(ROW - 4)
    rows = np.zeros((len(place), ROW), np.uint8)
    at = place[:, None] + column
    covered = (at >= (first + PLACES - 1)[:, None]) & (at < (last + PASSAGE + PLACES - 1)[:, None])
    rows[:, : ROW - 4] = np.where(covered, padded[np.minimum(at, len(padded) - 1)], 0)
    rows[:, ROW - 4], rows[:, ROW - 3] = place - last, place - first
    return rows


def _leading(rows: np.ndarray) -> np.ndarray:
    """The first 8 bytes of each suffix as a number that sorts as they do."""
    return np.ascontiguousarray(rows[:, PLACES - 1 : PLACES + 7]).view(">u8").ravel().astype(np.uint64)


def _splitters(texts: DataFrame, ranges: int, documents: int = 400) -> np.ndarray:
    """Borders between ``ranges`` ranges of suffixes, from the anchors of a sample of documents."""
    sample = texts.orderBy(F.xxhash64(F.lit(5), "row"), "row").limit(documents)
    seen = [np.zeros(0, np.uint64)]
    for (text,) in sample.select(F.substring("text", 1, 20_000)).collect():
        seen += [_leading(_suffix_rows(block, *(runs[i] for i in (0, 2, 3)))) for _, block, runs in _anchors(text)]
    keys = np.sort(np.concatenate(seen))
    return keys[np.arange(1, ranges) * len(keys) // ranges] if len(keys) else keys


def _passage_hashes(rows: np.ndarray, offset: int) -> tuple[np.ndarray, ...]:
    """Every passage of the suffix rows: its row, counted from ``offset``, its start before the anchor,
    and two hashes that only equal passages share."""
    before = np.arange(PLACES)
    row, place = np.nonzero((before >= rows[:, ROW - 4, None]) & (before <= rows[:, ROW - 3, None]))
    hashes = []
    for base in BASES:
        power = np.multiply.accumulate(np.append(np.uint64(1), np.full(ROW - 5, base, np.uint64)))
        back = np.multiply.accumulate(np.append(np.uint64(1), np.full(ROW - 5, pow(base, -1, 2**64), np.uint64)))
        sums = np.zeros((len(rows), ROW - 3), np.uint64)
        np.cumsum((rows[:, : ROW - 4].astype(np.uint64) + np.uint64(1)) * power, axis=1, out=sums[:, 1:])
        start = PLACES - 1 - place
        hashes.append((sums[row, start + PASSAGE] - sums[row, start]) * back[start])
    return (row + offset).astype(np.int32), place.astype(np.int8), *hashes


def _first_documents(rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each distinct suffix row and each start before its anchor, the smallest id that has the
    passage; ``first`` is the smallest id of each row. Starts that a row does not cover get the highest
    number."""
    out = np.full((len(rows), PLACES), np.iinfo(np.int64).max)
    parts = [_passage_hashes(rows[at : at + 4096], at) for at in range(0, len(rows), 4096)]
    row, place, a, b = map(np.concatenate, zip(*parts, strict=True))
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    start = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
    least = np.minimum.reduceat(first[row[order]], start)
    out[row[order], place[order]] = np.repeat(least, np.diff(np.append(start, len(a))))
    return out


def _spans(texts: DataFrame, ranges: int) -> DataFrame:
    """``row`` with the ``starts`` and ``ends``, in bytes, of what earlier documents have."""
    places = stored(_shared_anchors(texts, ranges), "shared-anchors")
    places = broadcast_if_bounded(places, F.length("places") / 2)
    splitters = _splitters(texts, SUFFIX_RANGES * ranges)

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _portions(frames):
            doc, place, rows = [], [], []
            for i, (text, wanted) in enumerate(zip(frame["text"], frame["places"], strict=True)):
                wanted = np.frombuffer(wanted, "<u4")
                for offset, block, (at, _, first, last) in _anchors(text):
                    # A place in two blocks has the passages of each block there.
                    kept = np.isin(at + offset, wanted)
                    doc.append(np.full(kept.sum(), i))
                    place.append(at[kept] + offset)
                    rows.append(_suffix_rows(block, at[kept], first[kept], last[kept]))
            rows = np.concatenate(rows)
            if not len(rows):
                continue
            distinct, suffix = np.unique(rows.view(f"V{ROW}").ravel(), return_inverse=True)
            distinct = distinct.view(np.uint8).reshape(-1, ROW)
            part = np.searchsorted(splitters, _leading(distinct), side="right")
            docs = {"ids": frame["doc_id"].to_numpy(np.int64), "rows": frame["row"].to_numpy(np.int64)}
            yield from _send_suffixes(part, distinct, suffix, np.concatenate(doc), np.concatenate(place), docs)

    def sort(found: dict[str, np.ndarray]) -> pd.DataFrame:
        doc, place = found["doc"], found["place"].astype(np.int64)
        rows = np.repeat(np.arange(len(found["uses"])), found["uses"])
        # One 8-byte key after another, the anchor's first: numbers that sort as the bytes do.
        suffixes = np.ascontiguousarray(np.roll(found["suffix"], 1 - PLACES, axis=1))
        keys = suffixes.view(">u8").astype(np.uint64)
        order = np.lexsort(keys.T[::-1])
        new = np.append(True, (keys[order[1:]] != keys[order[:-1]]).any(axis=1))
        number = np.empty(len(order), np.int64)
        number[order] = np.cumsum(new) - 1
        distinct, mine = found["suffix"][order[new]], number[rows]
        ids = found["ids"][doc]
        first = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(first, mine, ids)
        earliest = _first_documents(distinct, first)
        out_doc, start, end = [], [], []
        for at in range(0, len(doc), 1 << 15):
            part = slice(at, at + (1 << 15))
            # Starts in rising order: from the farthest before the anchor to the anchor itself.
            repeated = (earliest[mine[part]] < ids[part, None])[:, ::-1]
            edge = np.diff(np.pad(repeated.astype(np.int8), ((0, 0), (1, 1))), axis=1)
            which, begin = np.nonzero(edge == 1)
            out_doc.append(doc[part][which])
            start.append(place[part][which] + begin - (PLACES - 1))
            end.append(place[part][which] + np.nonzero(edge == -1)[1] - PLACES + PASSAGE)
        return _for_documents(found, ranges, np.concatenate(out_doc), start=np.concatenate(start), end=np.concatenate(end))

    def merge(found: dict[str, np.ndarray]) -> pd.DataFrame:
        rows, doc = np.unique(found["rows"][found["doc"]], return_inverse=True)
        start, end = (doc << 40) + found["start"], (doc << 40) + found["end"]
        order = np.argsort(start, kind="stable")
        start, end = start[order], np.maximum.accumulate(end[order])
        new = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
        spans = np.column_stack([start[new], end[np.append(new[1:], len(end)) - 1]])
        parts = np.split(spans & ((1 << 40) - 1), np.flatnonzero(np.diff(spans[:, 0] >> 40)) + 1)
        return pd.DataFrame({"row": rows, "starts": [p[:, 0] for p in parts], "ends": [p[:, 1] for p in parts]})

    sent = texts.join(places, "row").select("doc_id", "row", "text", "places").mapInPandas(send, _PACKED)
    return _by_part(_by_part(sent, sort, _PACKED), merge, "row long, starts array<long>, ends array<long>")


def _send_suffixes(
    part: np.ndarray, distinct: np.ndarray, suffix: np.ndarray, doc: np.ndarray, place: np.ndarray, docs: dict[str, np.ndarray]
) -> Iterator[pd.DataFrame]:
    """One packed row for each range: its distinct suffixes, and the places of each side by side."""
    order = np.argsort(suffix, kind="stable")
    uses = np.bincount(suffix, minlength=len(distinct))
    begin = np.cumsum(uses) - uses
    for target in np.unique(part):
        mine = np.flatnonzero(part == target)
        at = order[np.repeat(begin[mine], uses[mine]) + np.arange(uses[mine].sum()) - np.repeat(np.cumsum(uses[mine]) - uses[mine], uses[mine])]
        used, number = np.unique(doc[at], return_inverse=True)
        content = {"suffix": distinct[mine], "uses": uses[mine], "doc": number.astype(np.uint32), "place": place[at].astype(np.uint32)}
        content |= {k: v[used] for k, v in docs.items()}
        yield pd.DataFrame({"part": np.array([target], np.int32), "packed": [pickle.dumps(content, protocol=5)]})


def repeated(docs: DataFrame) -> DataFrame:
    """Adds to ``doc_id`` and ``text`` what earlier documents already have: ``spans``, an array of
    byte ranges (``start``, ``end``) of the text in UTF-8, and ``n_bytes``.

    A byte is in a span if some 50 bytes around it also stand in a document with a smaller id, as the
    texts were given. Documents with equal ids never count as earlier than each other. A null text
    counts as empty, and rows without an id are left out.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.where("doc_id is not null").select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("row"))
    size = F.octet_length("text").cast("long").alias("n_bytes")
    keys = stored(rows.select("doc_id", "row", size, F.unhex(F.md5("text")).alias("key")), "text-keys")
    total = keys.agg(F.sum("n_bytes")).first()[0] or 0
    ranges = max(1, -(-total // TEXT_PER_RANGE))

    # A whole copy of an earlier document is one span; only the first of equal texts is searched.
    first = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copies = keys.join(first, "key").where("doc_id > first").select("row").distinct()
    copies = broadcast_if_bounded(stored(copies, "whole-copies"), F.lit(8))
    spans = broadcast_if_bounded(
        stored(_spans(rows.join(copies, "row", "left_anti"), ranges), "repeated-spans"), F.size("starts") * 16
    )
    marked = copies.withColumn("copied", F.lit(True))
    found = rows.join(marked, "row", "left").join(spans, "row", "left").withColumn("n_bytes", size)
    span = lambda start, end: F.struct(start.alias("start"), end.alias("end"))
    whole = F.when(F.col("copied") & (F.col("n_bytes") >= PASSAGE), F.array(span(F.lit(0).cast("long"), F.col("n_bytes"))))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    spans = F.coalesce(whole, F.zip_with("starts", "ends", span), none)
    return found.select("doc_id", "text", "n_bytes", spans.alias("spans"))


def kept(text: Column, spans: Column) -> Column:
    """The bytes of a text outside its spans, joined."""
    data = F.encode(text, "UTF-8")
    state = F.struct(F.lit(0).cast("long").alias("at"), F.lit(b"").alias("kept"))

    def gap(state: Column, span: Column) -> Column:
        between = F.substring(data, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.struct(span["end"].alias("at"), F.concat(state["kept"], between).alias("kept"))

    end = lambda s: F.concat(s["kept"], F.substring(data, (s["at"] + 1).cast("int"), F.octet_length(text)))
    return F.when(F.size(spans) == 0, data).otherwise(F.aggregate(spans, state, gap, end))
