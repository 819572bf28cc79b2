"""Size-checked broadcast of a dimension table.

A side is broadcast only after measuring it: one small aggregate over the dimension table
estimates its in-memory size, and only a side under the limit is marked for broadcast. A larger
side is returned unmarked, so the join falls back to a shuffle join (and AQE may still convert
it at run time from measured shuffle sizes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Rough per-row overhead of an UnsafeRow with a handful of fixed-width fields, in bytes.
_ROW_OVERHEAD = 64


def estimated_bytes(df: DataFrame, payload_bytes: Column) -> int:
    """Estimated size of ``df`` in memory: ``payload_bytes`` summed (twice, for decoding) plus
    a fixed overhead per row."""
    row = df.select(
        F.coalesce(F.sum(payload_bytes), F.lit(0)).alias("payload"), F.count(F.lit(1)).alias("n")
    ).first()
    return int(row["payload"]) * 2 + int(row["n"]) * _ROW_OVERHEAD


def broadcast_if_bounded(df: DataFrame, payload_bytes: Column, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its measured size is under ``limit`` bytes, else ``df`` unchanged."""
    if estimated_bytes(df, payload_bytes) <= limit:
        return F.broadcast(df)
    return df


#: Session setting: how many partitions database records are dealt over before they are parsed.
INPUT_PARTITIONS = "spark.crowdsift.inputPartitions"


def spread_if_set(df: DataFrame) -> DataFrame:
    """``df`` round-robin over as many partitions as the session setting INPUT_PARTITIONS names.

    Parsing is CPU-bound, so one large file that cannot be split keeps a single task busy. Unset, the
    default, rows stay where the scan put them and no shuffle is added.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df
