"""The current version of every classification, merged from database rows and stream messages.

Candidates are classifications-table rows tagged with their ``source``. For each ``id`` the
candidate updated last wins; on equal ``updated_at`` a stream candidate beats a database one,
and among stream candidates the latest ``msg_time``, then the highest ``kafka_partition``, then
the highest ``kafka_offset`` wins. The choice is a ``max_by`` over an ordering struct, an
associative and commutative reduction: Spark pre-aggregates it on the map side (so a hot id
never gathers all its rows in one task), and upserting newer candidates later gives the same
table as merging everything at once.

:func:`upsert` applies new candidates to an id-keyed table stored as numbered versions under a
root folder: each upsert reads the newest version, merges, and writes the next version, so a
failed upsert never damages the version readers see.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdsift import schemas as S
from crowdsift.sources import files

DATABASE = "database"
STREAM = "stream"

# Tie-break fields kept next to each row so later upserts can compare candidates.
ORDER_FIELDS = ["_source_rank", "_msg_time", "_kafka_partition", "_kafka_offset"]

LATEST = T.StructType(list(S.CLASSIFICATIONS.fields) + [T.StructField("source", T.StringType())])
STORED = T.StructType(
    list(LATEST.fields)
    + [
        T.StructField("_source_rank", T.IntegerType()),
        T.StructField("_msg_time", T.TimestampNTZType()),
        T.StructField("_kafka_partition", T.IntegerType()),
        T.StructField("_kafka_offset", T.LongType()),
    ]
)


def database_candidates(classifications: DataFrame) -> DataFrame:
    """Classifications-table rows from the database as merge candidates."""
    return classifications.select(
        *S.CLASSIFICATION_COLUMNS,
        F.lit(DATABASE).alias("source"),
        F.lit(0).alias("_source_rank"),
        F.lit(None).cast("timestamp_ntz").alias("_msg_time"),
        F.lit(None).cast("int").alias("_kafka_partition"),
        F.lit(None).cast("bigint").alias("_kafka_offset"),
    )


def stream_candidates(decoded: DataFrame) -> DataFrame:
    """Decoded classification messages (classifications columns plus position) as candidates."""
    return decoded.select(
        *S.CLASSIFICATION_COLUMNS,
        F.lit(STREAM).alias("source"),
        F.lit(1).alias("_source_rank"),
        F.col("msg_time").alias("_msg_time"),
        F.col("kafka_partition").alias("_kafka_partition"),
        F.col("kafka_offset").alias("_kafka_offset"),
    )


def _order() -> Column:
    return F.struct(F.col("updated_at"), *[F.col(c) for c in ORDER_FIELDS])


def merge(candidates: DataFrame, *keys: str) -> DataFrame:
    """One stored row per id (or per values of ``keys``): the winning candidate, tie-break fields kept."""
    keys = keys or ("id",)
    payload = [c for c in STORED.fieldNames() if c not in keys]
    winner = F.max_by(F.struct(*[F.col(c) for c in payload]), _order()).alias("w")
    return candidates.groupBy(*keys).agg(winner).select(*keys, *[F.col("w")[c].alias(c) for c in payload])


def public(stored: DataFrame) -> DataFrame:
    """Stored rows without the tie-break fields."""
    return stored.select(*LATEST.fieldNames())


def latest_versions(*candidate_sets: DataFrame) -> DataFrame:
    """Merge any number of candidate sets at once."""
    union = candidate_sets[0]
    for c in candidate_sets[1:]:
        union = union.unionByName(c)
    return public(merge(union))


_VERSION = re.compile(r"version=(\d+)$")


def versions(spark: SparkSession, root: str) -> tuple[list[int], list[int]]:
    """(all version numbers present, versions whose write committed), both ascending."""
    if not files.exists(spark, root):
        return [], []
    present, committed = [], []
    for d in files.list_dirs(spark, root):
        m = _VERSION.search(d.rstrip("/"))
        if m:
            present.append(int(m.group(1)))
            if files.exists(spark, f"{d.rstrip('/')}/_SUCCESS"):
                committed.append(int(m.group(1)))
    return sorted(present), sorted(committed)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version (empty when the table has none yet).

    A version left behind by a failed write has no ``_SUCCESS`` marker and is never read.
    """
    _, committed = versions(spark, root)
    if not committed:
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(f"{root.rstrip('/')}/version={committed[-1]}")


def upsert(spark: SparkSession, root: str, candidates: DataFrame) -> int:
    """Merge ``candidates`` into the id-keyed table at ``root``; returns the new version number.

    The new version is numbered past every folder present, so a retry after a failed write
    never collides with (or builds on) the incomplete one.
    """
    present, _ = versions(spark, root)
    nxt = (present[-1] + 1) if present else 0
    merged = merge(read_current(spark, root).unionByName(candidates))
    merged.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/version={nxt}")
    return nxt
