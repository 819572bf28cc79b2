"""Near-duplicate documents by DartMinHash signatures and exact comparison.

A document is a weighted set of five-word shingles. Darts are thrown at each shingle's region, whose
size is its weight: the darts depend on the shingle alone, so equal regions are hit by equal darts.
Each dart falls on one coordinate of the signature, which keeps the earliest. Two documents agree on
a coordinate with a chance equal to their weighted Jaccard similarity. The cost is that of a fixed
number of darts for each document, not of its shingles times the coordinates.

Coordinates are joined in bands. In each band's bucket one random document is compared with the rest,
text by text, and what is alike becomes one group, so a bucket full of copies costs a line, not a
square. Documents that share a bucket but are still in different groups are mostly somewhat alike,
below the threshold. Of these, the ones outside a bucket's largest group meet its most typical member,
whose shingles are the most frequent. What is left is settled exactly: with a text's shingles ordered from
rare to frequent, two texts can only be near duplicates if they share one so early that enough may follow.
A text with too much of its own has no such partner, however many texts are somewhat like it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdsift.llm.common import small_batches, stored
from crowdsift.llm.shingles import jaccard, mixed, shingle_sets, slices
from crowdsift.operators.components import components

BANDS = 32
BAND_SIZE = 5
#: Pairs that one copy of a much compared document's text serves.
PAIRS_PER_COPY = 256


def signatures(elements: np.ndarray, weights: np.ndarray, begin: np.ndarray, size: int) -> np.ndarray:
    """A signature of ``size`` coordinates for each set ``elements[begin[i]:begin[i + 1]]``.

    Each element's darts arrive at random times, as many per unit of time as its weight, in layers of
    height 1: a dart above the element's weight misses. Coordinates that no dart has reached by the
    time at which almost all are taken stay at the largest value.
    """
    sets = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    total = np.bincount(sets, weights, minlength=len(begin) - 1)
    until = size * (np.log(size) + 2) / np.maximum(total, 1e-9)
    layers = np.ceil(weights).astype(np.int64)
    where = np.repeat(np.arange(len(elements)), layers)
    layer = np.arange(len(where)) - np.repeat(np.cumsum(layers) - layers, layers)
    state = mixed(elements[where].astype(np.uint64) + mixed(layer.astype(np.uint64) + np.uint64(1)))
    height = np.minimum(weights[where] - layer, 1.0)
    owner, limit, time = sets[where], until[sets[where]], np.zeros(len(where))
    hits = []
    while len(owner):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53)
        alive = time <= limit
        owner, limit, time, state, height = (x[alive] for x in (owner, limit, time, state, height))
        throw = mixed(state ^ np.uint64(0xD1B54A32D192ED03))
        coordinate = ((throw >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        hit = (throw & np.uint64(0xFFFFFF)).astype(np.float64) * 2.0**-24 < height
        # The arrival time names the dart. As 32-bit floats above 0, times keep their order as integers.
        cell = owner.astype(np.uint64) * np.uint64(size) + coordinate
        key = (cell << np.uint64(32)) | time.astype(np.float32).view(np.uint32)
        hits.append(key[hit])
    darts = np.sort(np.concatenate(hits)) if hits else np.zeros(0, np.uint64)
    cell = darts >> np.uint64(32)
    earliest = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])) if len(darts) else np.zeros(0, np.int64)
    out = np.full((len(begin) - 1) * size, 2**32 - 1, np.uint64)
    out[cell[earliest].astype(np.int64)] = darts[earliest] & np.uint64(2**32 - 1)
    return out.reshape(-1, size)


def band_keys(texts: list[str], bands: int, band_size: int) -> list[np.ndarray]:
    """For each text, one hash for each band of its signature; none for texts without words."""
    elements, begin = shingle_sets(texts)
    coordinates = signatures(elements, np.ones(len(elements)), begin, bands * band_size).reshape(len(texts), bands, band_size)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(texts), bands))
    for i in range(band_size):
        key = mixed(key * np.uint64(3) + coordinates[:, :, i])
    none = np.zeros(0, np.int64)
    return [k if n else none for k, n in zip(key.view(np.int64), np.diff(begin), strict=True)]


def _banded(docs: DataFrame, bands: int, band_size: int) -> DataFrame:
    """``docs`` with the column ``text`` replaced by ``bands``, the hashes of its signature's bands."""
    kept = [c for c in docs.columns if c != "text"]

    def bands_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in slices(frame["text"].tolist(), each=8 * bands * band_size):
                rows = frame.iloc[part]
                yield rows[kept].assign(bands=band_keys(rows["text"].tolist(), bands, band_size))

    return docs.select(*kept, "text").mapInPandas(bands_of, docs.select(*kept).schema.add("bands", T.ArrayType(T.LongType())))


def _alike(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose texts have a similarity of at least ``least``.

    ``b`` may occur in very many pairs; its text is copied once for every PAIRS_PER_COPY of them and
    each copy meets a share of the pairs.
    """
    copies = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / PAIRS_PER_COPY).cast("int").alias("copies"))
    copied = texts.withColumnRenamed("id", "b").withColumnRenamed("text", "text_b").join(copies, "b")
    copied = copied.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies")
    shared = pairs.join(copies, "b").withColumn("copy", F.pmod(F.xxhash64("a"), F.col("copies")).cast("int"))
    met = shared.join(texts.withColumnRenamed("id", "a").withColumnRenamed("text", "text_a"), "a").join(copied, ["b", "copy"])

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in slices(frame["text_a"].tolist()):
                rows = frame.iloc[part]
                alike = jaccard(rows["text_a"].tolist(), rows["text_b"].tolist()) >= least
                yield rows.loc[alike, ["a", "b"]]

    return met.select("a", "b", "text_a", "text_b").mapInPandas(compare, "a long, b long")


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select("a", "b").union(pairs.select("b", "a"))


def _ranked(texts: DataFrame) -> DataFrame:
    """The shingles of each text that other ones have too: id, size (of the text's whole set), shingle, n
    (texts that have it) and place, counted from the text's rarest shingle on."""

    def listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in slices(frame["text"].tolist()):
                elements, begin = shingle_sets(frame["text"].iloc[part].tolist())
                size = np.diff(begin)
                ids = np.repeat(frame["id"].iloc[part].to_numpy(), size)
                yield pd.DataFrame({"id": ids, "size": np.repeat(size, size), "shingle": elements.astype(np.int64)})

    shingles = stored(texts.select("id", "text").mapInPandas(listed, "id long, size long, shingle long"), "shingles")
    shared = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    of_text = Window.partitionBy("id")
    alone = F.col("size") - F.count(F.lit(1)).over(of_text)
    place = alone + F.row_number().over(of_text.orderBy("n", "shingle"))
    return stored(shingles.join(shared, "shingle").withColumn("place", place), "ranked-shingles")


def _candidates(few: DataFrame, rest: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of texts from different components that can reach a similarity of ``least``, among
    ranked shingles of texts with their ``component``."""
    # The first shingle that two such texts share stands where enough others can still follow in both.
    early = F.col("place") <= F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1
    a, b = few.where(early).alias("x"), rest.where(early).alias("y")
    follow = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    enough = (F.col("x.size") + F.col("y.size")) * (least / (1 + least)) - 1e-9
    can = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & (1 + follow >= enough)
    return a.join(b, can).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def _open_buckets(cells: DataFrame, found: DataFrame, name: str) -> DataFrame:
    """The buckets (bucket, id) that hold texts of several components, with each text's component and
    the bucket's largest one."""
    placed = cells.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component")
    )
    counted = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("size"))
    largest = counted.groupBy("bucket").agg(
        F.max(F.struct("size", "component"))["component"].alias("largest"), F.count(F.lit(1)).alias("kinds")
    )
    return stored(placed.join(largest.where("kinds > 1"), "bucket").drop("kinds"), name)


def groups(docs: DataFrame, least: float = 0.8, bands: int = BANDS, band_size: int = BAND_SIZE) -> DataFrame:
    """The group of near duplicates that each document is in: ``doc_id``, ``copy_of`` and ``class_id``.

    ``copy_of`` is the smallest id with exactly the same text, ``class_id`` the smallest id among all
    documents that chains of texts with a similarity of ``least`` or more lead to. Documents that are
    like no other are their own class. A null text counts as an empty one, and texts without words are
    only like exact copies. Rows without an id are left out; equal rows appear once each. With the
    default bands a pair at a similarity of 0.8 is missed with a chance of 6 in a million.
    """
    # All that Python does here is done when this returns: what is left joins stored keys.
    with small_batches(docs.sparkSession):
        return _groups(docs, least, bands, band_size)


def _groups(docs: DataFrame, least: float, bands: int, band_size: int) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    keyed = docs.where("doc_id is not null").select("doc_id", text.alias("text"), F.unhex(F.md5(text)).alias("text_key"))
    signed = stored(_banded(keyed, bands, band_size), "signatures")
    distinct = signed.groupBy("text_key").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    nodes = stored(distinct.select("text_key", F.col("first.doc_id").alias("id"), F.col("first.bands").alias("bands")), "texts")

    # Only buckets with several texts matter; each elects the text with the lowest random number.
    cells = nodes.select("id", F.explode("bands").alias("bucket"))
    lot = F.struct(F.xxhash64("id", "bucket").alias("lot"), F.col("id").alias("pivot"))
    pivots = cells.groupBy("bucket").agg(F.min(lot)["pivot"].alias("pivot"), F.count(F.lit(1)).alias("size")).where("size > 1")
    cells = stored(cells.join(pivots.select("bucket", "pivot"), "bucket"), "buckets")
    tested = stored(cells.where("id != pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct(), "pairs")
    wanted = tested.select("a").union(tested.select("b")).distinct().withColumnRenamed("a", "id")
    # Ids may repeat with other texts, so a text is taken by its id and its key.
    wanted = wanted.join(nodes.select("id", "text_key"), "id")
    texts = stored(keyed.withColumnRenamed("doc_id", "id").join(wanted, ["id", "text_key"], "left_semi").select("id", "text").dropDuplicates(["id"]), "compared")
    links = stored(_alike(tested, texts, least), "links")
    found = components(links)

    # Most texts that the first one of a bucket did not catch are like the most typical one there.
    split = _open_buckets(cells, found, "half-open-buckets")
    unsettled = texts.join(split.select("id").distinct(), "id", "left_semi")
    ranked = _ranked(unsettled)
    typical = split.join(ranked.groupBy("id").agg((F.sum(F.ln("n")) / F.first("size")).alias("frequent")), "id")
    typical = typical.where("component = largest").groupBy("bucket").agg(F.max(F.struct("frequent", "id"))["id"].alias("b"))
    few = split.where("component != largest").select("bucket", F.col("id").alias("a"))
    tried = few.join(typical, "bucket").select("a", "b").distinct().join(_both_ways(tested), ["a", "b"], "left_anti")
    tried = stored(tried, "more-pairs")
    tested, links = tested.unionByName(tried), links.unionByName(stored(_alike(tried, texts, least), "more-links"))
    found = components(links)

    # Whoever is still outside the largest group of a bucket meets all that it can be like.
    split = _open_buckets(cells, found, "open-buckets")
    placed = ranked.join(split.select("id", "component").distinct(), "id")
    outside = placed.join(split.where("component != largest").select("id").distinct(), "id", "left_semi")
    open_pairs = _candidates(outside, placed, least).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    open_pairs = stored(open_pairs.join(_both_ways(tested), ["a", "b"], "left_anti"), "open-pairs")
    late = stored(_alike(open_pairs, texts, least), "late-links")
    if not late.isEmpty():
        found = components(links.unionByName(late))

    named = nodes.select("text_key", F.col("id").alias("copy_of"))
    classed = named.join(found, F.col("copy_of") == F.col("node"), "left").select(
        "text_key", "copy_of", F.coalesce("component", "copy_of").alias("class_id")
    )
    return signed.select("doc_id", "text_key").join(classed, "text_key").select("doc_id", "copy_of", "class_id")


def deduplicated(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id; of rows with equal ids
    one is kept. Rows without an id stay as they are."""
    kept = groups(docs, least).where("doc_id = class_id").select("doc_id").distinct()
    unnamed = docs.where("doc_id is null")
    best = Window.partitionBy("doc_id").orderBy(F.md5(F.coalesce("text", F.lit(""))))
    once = docs.join(kept, "doc_id", "left_semi").withColumn("_place", F.row_number().over(best)).where("_place = 1")
    return once.select(docs.columns).unionByName(unnamed)
