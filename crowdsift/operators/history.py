"""Every version of every classification, so that any past state of the data can be restored.

Candidates are those of :mod:`crowdsift.operators.latest`. A history is stored as one folder for each load.
Loads are only added, never rewritten, and may come in any order: which candidate is a version is decided
on reading, by the same preferences as for the current one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdsift.operators import latest as LV


def add(spark: SparkSession, root: str, candidates: DataFrame) -> None:
    """Store newly arrived candidates. A load that failed is never read and can be repeated."""
    present, _ = LV.versions(spark, root)
    path = f"{root.rstrip('/')}/version={present[-1] + 1 if present else 0}"
    LV.merge(candidates, "id", "updated_at").write.parquet(path)


def _stored(spark: SparkSession, root: str) -> DataFrame:
    _, loads = LV.versions(spark, root)
    if not loads:
        return spark.createDataFrame([], LV.STORED)
    return spark.read.schema(LV.STORED).parquet(*(f"{root.rstrip('/')}/version={load}" for load in loads))


def history(spark: SparkSession, root: str) -> DataFrame:
    """All versions: one row per id and updated_at, with ``valid_to``, the time of the next version (null for
    the last one). A version is current from updated_at until just before valid_to."""
    following = F.lead("updated_at").over(Window.partitionBy("id").orderBy("updated_at"))
    versions = LV.public(LV.merge(_stored(spark, root), "id", "updated_at"))
    return versions.withColumn("valid_to", following)


def as_of(spark: SparkSession, root: str, time: dt.datetime) -> DataFrame:
    """All classifications as they stood at ``time`` (UTC, without time zone).

    Picks the last version up to then in one reduction that is pre-aggregated, without ordering versions.
    """
    until = F.col("updated_at") <= F.lit(time.isoformat()).cast("timestamp_ntz")
    return LV.public(LV.merge(_stored(spark, root).where(until)))
