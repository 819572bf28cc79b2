"""Mixing sources to target weights.

Every source gets a share of all words by its weight, up to a number of passes over its documents.
Documents carry hash-random keys. A source's last, incomplete pass takes its documents in the order
of these keys until its budget is used up, and cuts the document in which that happens. The place
of the cut comes from distributed prefix sums: words are summed by key range, the ranges are added
up in order, and only the range that holds the cut is looked into key by key. So a source that holds
most rows is spread over many tasks, and texts are never moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdsift.llm.common import stored
from crowdsift.operators.sizing import broadcast_if_bounded

WEIGHTS = (5.0, 2.0, 1.0)
MAX_PASSES = 3
#: The keys' leading bits that name a key range: 2048 ranges in each source.
RANGE_BITS = 11
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Number of words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def random_key(seed: int) -> Column:
    """A document's random position; rows that are equal in id and text share one."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def measured(docs: DataFrame, seed: int) -> DataFrame:
    """One slim row per document: doc_id, source, size in words and random key."""
    return docs.select("doc_id", "source", words(F.col("text")).alias("size"), random_key(seed).alias("key"))


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, take the weights in turn. The sum of all sizes is shared
    by weight; a source gets at most ``max_passes`` times its own size and the excess goes to the
    others by weight. In the order of how soon sources are full, the level (words per unit of weight)
    that would serve the rest is highest exactly where the full sources end.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    limited = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn)).withColumn(
        "limit", F.col("source_size").cast("double") * max_passes
    )
    full_first = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    waiting = F.sum("weight").over(full_first.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("level").over(everything)
    return limited.withColumn("level", left / waiting).select(
        "source", "source_size", F.least("limit", F.col("weight") * level).alias("target")
    )


def plan(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """What the mix takes of each source, from the rows of :func:`measured`.

    One row per source: ``source_size``, ``target``, ``passes`` (times that the whole source is taken),
    ``cut_key`` (documents with smaller keys are taken once more) and ``cut_words`` (words taken of the
    document at the cut; equal rows that share its key share the rest). Without a cut both are null.
    """
    bucket = F.shiftright("key", 64 - RANGE_BITS).alias("bucket")
    ranges = sizes.groupBy("source", bucket).agg(F.sum("size").alias("words"))
    totals = targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_passes)
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    totals = totals.withColumn("passes", passes).withColumn("rest", budget - F.col("passes") * F.col("source_size"))

    def running(frame: DataFrame, order: str, *groups: str) -> DataFrame:
        """The row of each group in which the running sum of words reaches the rest."""
        through = F.sum("words").over(Window.partitionBy(*groups).orderBy(order))
        reached = (F.col("through") - F.col("words") < F.col("rest")) & (F.col("through") >= F.col("rest"))
        return frame.withColumn("through", through).where(reached)

    of = [F.col("r.source").eqNullSafe(F.col("t.source"))]
    cut_range = running(
        ranges.alias("r").join(totals.alias("t"), of).select("r.*", "t.rest"), "bucket", "source"
    ).select("source", "bucket", (F.col("rest") - F.col("through") + F.col("words")).alias("rest"))
    of = [F.col("s.source").eqNullSafe(F.col("c.source")), bucket == F.col("c.bucket")]
    inside = sizes.alias("s").join(cut_range.alias("c"), of)
    keys = inside.groupBy("s.source", "key").agg(
        F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"), F.first("c.rest").alias("rest")
    )
    cuts = running(keys, "key", "source").select(
        F.col("source").alias("cut_source"),
        F.col("key").alias("cut_key"),
        F.floor((F.col("rest") - F.col("through") + F.col("words")) / F.col("rows")).alias("cut_words"),
    )
    return totals.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source", "rest")


def _with_plan(docs: DataFrame, planned: DataFrame) -> DataFrame:
    """``docs`` beside their source's plan; a small plan is broadcast, so that rows stay in place."""
    planned = broadcast_if_bounded(planned, F.coalesce(F.length("source"), F.lit(0)))
    joined = docs.join(planned.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    return joined.drop("_source")


def _last_words() -> Column:
    """Words that the incomplete pass takes of a row with ``size``, ``key`` and a plan."""
    at_cut = F.when(F.col("key") == F.col("cut_key"), F.least("size", "cut_words"))
    return F.coalesce(F.when(F.col("key") < F.col("cut_key"), F.col("size")), at_cut, F.lit(0)).cast("long")


def mixed_words(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 0) -> DataFrame:
    """How many words the mix takes of each document, all passes together (``taken``).

    Returns doc_id, source, size, source_size, target and taken, one row for each row of ``docs``.
    Null texts and texts without words have size 0 and are never taken; repeated rows count each; an
    empty table gives an empty result.
    """
    sizes = stored(measured(docs, seed), "mix-sizes")
    taken = F.col("passes") * F.col("size") + _last_words()
    return _with_plan(sizes, plan(sizes, weights)).select(
        "doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs``.

    The document at a source's cut ends after its last word within the budget. ``n_chars`` follows
    the text where that column exists. Documents without words are left out.
    """
    sizes = stored(measured(docs, seed), "mix-sizes")
    named = docs.select(F.struct(*docs.columns).alias("doc"), "source", "doc_id", "text")
    sized = named.select("doc", "source", words(F.col("text")).alias("size"), random_key(seed).alias("key"))
    taken = _with_plan(sized, plan(sizes, weights)).withColumn("last", _last_words())
    whole = F.col("passes") + (F.col("last") == F.col("size")).cast("int")
    part = (F.col("last") > 0) & (F.col("last") < F.col("size"))
    copies = F.concat(F.array_repeat(F.lit(False), whole.cast("int")), F.when(part, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
    rows = taken.where(F.col("size") > 0).withColumn("cut", F.explode(copies))
    # Split where a word ends and white space follows: each piece is one word with the space before it.
    pieces = F.split(F.col("doc.text"), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(F.col("cut"), F.concat_ws("", F.slice(pieces, 1, F.col("last").cast("int")))).otherwise(F.col("doc.text"))
    new = {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in docs.columns else {})
    return rows.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))
