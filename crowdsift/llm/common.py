"""Helpers shared by the corpus operators: stored intermediates and bounded training samples."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsift.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared checkpoint folder and read it back.

    This cuts the lineage: later steps re-read the files instead of recomputing ``df``, also
    after an executor is lost. Meant for slim intermediates (keys and numbers, not texts).
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand rows to Python in batches of at most ``rows`` inside the block, then restore the session's setting.

    Spark's default of 10,000 suits numbers. With whole texts, a batch takes its size several times over, in
    the JVM and in Python, for every task of an executor.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def fold(key: Column, folds: int) -> Column:
    """A row's fold from 0 to ``folds`` - 1: the CRC-32 of its key as text. Null keys are in no fold."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, keep: Column, rows_per_class: int
) -> list[tuple[str, int]]:
    """(text, label) of at most ``rows_per_class`` labelled documents of each class.

    The rows are drawn by a hash of their id from the label table alone, so the sample is the
    same on every run and only its texts, never the whole corpus, are moved.
    """
    known = labels.where(keep & F.col("doc_id").isNotNull())
    order = F.xxhash64(F.lit(17), "doc_id")
    drawn = None
    for value in (0, 1):
        part = known.where(F.col(label) == value).select("doc_id", F.col(label).cast("int").alias("label"))
        part = part.distinct().orderBy(order, "doc_id").limit(rows_per_class)
        drawn = part if drawn is None else drawn.unionByName(part)
    # At most 2 * rows_per_class rows of two numbers, so the broadcast has a fixed size bound.
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").where(F.col("text").isNotNull())
    found = rows.orderBy(order, "doc_id", "text").limit(2 * rows_per_class).collect()
    return [(row["text"], row["label"]) for row in found]
