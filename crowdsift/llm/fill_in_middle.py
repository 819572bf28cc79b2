"""Fill-in-the-middle transformation: a model sees what comes before and after a gap, then its content.

A text is cut at two line ends drawn at random. The line ends of a text are held as a compressed
:class:`~crowdsift.llm.boundaries.BoundarySet`, which gives the offsets of both cuts. Only these offsets
leave Python; the JVM cuts and joins the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdsift.llm.boundaries import BoundarySet

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Order of the parts in the output: prefix, suffix, middle; or suffix, prefix, middle; or as it was.
PSM, SPM, PLAIN = "psm", "spm", "plain"


def line_ends(text: str) -> BoundarySet:
    """Offsets in code points where a line ends, its line feed included; the last line may lack one."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.flatnonzero(points == ord("\n")) + 1
    if len(points) and points[-1] != ord("\n"):
        ends = np.append(ends, len(points))
    return BoundarySet.of(ends)


def cuts(text: str, first: int, second: int) -> tuple[int, int, int]:
    """The number of lines in ``text`` and the offsets of two cuts, the smaller first. ``first`` and
    ``second`` are random numbers; their remainders by lines + 1 say after how many lines to cut."""
    ends = line_ends(text)
    lines = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
    return len(ends), *(ends.select(n - 1) if n else 0 for n in lines)


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first", "second")]))
def _cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame([cuts(*row) for row in zip(*batch, strict=True)], columns=["n", "first", "second"], dtype="int64")


def _draw(key: Column, seed: int, number: int) -> Column:
    """The ``number``-th random integer below 2**32 that belongs to a row's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def transformed(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Rearrange ``percent`` of the documents, ``suffix_first_percent`` of those with the suffix first.

    Returns ``doc_id``; ``n``, the number of lines; ``form``; ``prefix_chars`` and ``middle_chars``, null
    if the form is plain; and ``output``, the text to train on. Texts that are empty or hold one of the
    three marks stay plain. A null text counts as an empty one. The cuts depend on seed and id alone, so
    reruns agree, and rows with equal ids and texts give equal outputs.
    """
    text = F.coalesce("text", F.lit(""))
    draw = [_draw(F.col("doc_id"), seed, number) for number in range(4)]
    cut = docs.select("doc_id", text.alias("text"), _cuts(text, draw[0], draw[1]).alias("cut"))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    stays = (F.col("text") == "") | marked | (draw[2] % 100 >= percent)
    suffix_first = draw[3] % 100 < suffix_first_percent
    formed = cut.withColumn("form", F.when(stays, PLAIN).when(suffix_first, SPM).otherwise(PSM))

    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", second + 1, F.length("text")))
    moved = F.col("form") != PLAIN
    return formed.select(
        "doc_id",
        F.col("cut.n").alias("n"),
        "form",
        F.when(moved, F.col("cut.first")).alias("prefix_chars"),
        F.when(moved, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.when(F.col("form") == PSM, F.concat(prefix, suffix, middle))
        .when(F.col("form") == SPM, F.concat(suffix, prefix, middle))
        .otherwise(F.col("text"))
        .alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made of."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    # The first part is what stands before the first mark, so it is empty.
    return (
        F.when(form == PSM, F.concat(parts[1], parts[3], parts[2]))
        .when(form == SPM, F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
