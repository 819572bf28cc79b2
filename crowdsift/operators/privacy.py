"""Taking the personal data of volunteers out of stored tables while keeping their answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdsift import schemas as S
from crowdsift.operators.sizing import broadcast_if_bounded
from crowdsift.sources import avro as A

#: What tells something about the person, in each table of the warehouse.
PERSONAL = {
    A.CLASSIFICATIONS: ("user_id", "user_group_id", "user_ip"),
    A.METADATA: ("user_agent", "utc_offset", "user_language"),
    A.QUARANTINE: ("user_id", "user_group_id", "user_ip", "metadata"),
}


def inactive_volunteers(records: DataFrame, days: int = 365) -> DataFrame:
    """``user_id`` of everyone whose last record is more than ``days`` days older than the newest of all."""
    newest = records.agg(F.max("created_at").cast("string")).first()[0]
    last = records.where("user_id is not null").groupBy("user_id").agg(F.max("created_at").alias("last"))
    since = F.lit(newest).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    return last.where(F.col("last") < since).select("user_id")


def _blanked(table: DataFrame, listed: DataFrame, keys: list[str], columns: tuple[str, ...]) -> DataFrame:
    """``table`` with null in ``columns`` where its ``keys`` are in ``listed``."""
    listed = broadcast_if_bounded(listed.select(*keys).distinct(), F.lit(8 * len(keys)))
    marked = table.join(listed.withColumn("_listed", F.lit(True)), keys, "left")
    kept = {c: F.when(F.col("_listed").isNull(), F.col(c)).alias(c) for c in columns}
    return marked.select(*(kept.get(c, F.col(c)) for c in table.columns))


def without_volunteers(tables: dict[str, DataFrame], users: DataFrame) -> dict[str, DataFrame]:
    """The warehouse's ``tables`` without the personal data of ``users`` (user_id). No row is dropped.

    Metadata rows don't name their volunteer, so they are found by their classifications.
    """
    users = users.where("user_id is not null")
    theirs = tables[A.CLASSIFICATIONS].join(users, "user_id", "left_semi")
    out = dict(tables)
    out[A.CLASSIFICATIONS] = _blanked(tables[A.CLASSIFICATIONS], users, ["user_id"], PERSONAL[A.CLASSIFICATIONS])
    out[A.METADATA] = _blanked(tables[A.METADATA], theirs, S.KEYS, PERSONAL[A.METADATA])
    if A.QUARANTINE in tables:
        out[A.QUARANTINE] = _blanked(tables[A.QUARANTINE], users, ["user_id"], PERSONAL[A.QUARANTINE])
    return out
