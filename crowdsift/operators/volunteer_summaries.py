"""How many different volunteers a project had in any period, from small stored summaries.

Each project and day has a HyperLogLog sketch of its volunteers: a few kilobytes however many records there
are. Sketches of several days, or of several loads of one day, merge into one without counting anyone twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Sketches have 2**PRECISION counters; estimates are typically off by less than 1 %.
PRECISION = 14

SUMMARIES = T.StructType([
    T.StructField("project_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("volunteers", T.BinaryType()),
])


def add(records: DataFrame, root: str) -> None:
    """Summarise newly arrived records and add the summaries to those at ``root``. Earlier records are not
    read again. Records without a volunteer don't count."""
    known = records.where(F.col("user_id").isNotNull())
    by_day = known.groupBy("project_id", F.col("created_at").cast("date").alias("day"))
    by_day.agg(F.hll_sketch_agg("user_id", PRECISION).alias("volunteers")).write.mode("append").parquet(root)


def daily(spark: SparkSession, root: str) -> DataFrame:
    """One summary per project and day, whatever the number of loads."""
    stored = spark.read.schema(SUMMARIES).parquet(root)
    return stored.groupBy("project_id", "day").agg(F.hll_union_agg("volunteers").alias("volunteers"))


def _estimate(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch).cast("double").alias("volunteers")


def between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Different volunteers of each project from ``first_day`` to ``last_day``, both included (ISO dates)."""
    days = summaries.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return days.groupBy("project_id").agg(_estimate(F.hll_union_agg("volunteers")))


def by_months(summaries: DataFrame) -> DataFrame:
    """Different volunteers of each project for every first and last month that have any."""
    month = F.trunc("day", "month").alias("last_month")
    months = summaries.groupBy("project_id", month).agg(F.hll_union_agg("volunteers").alias("sketch"))
    firsts = months.select("project_id", F.col("last_month").alias("first_month"))
    spans = firsts.join(months, "project_id").where("first_month <= last_month")
    # From each first month on, every further month is merged into what is there already.
    so_far = Window.partitionBy("project_id", "first_month").orderBy("last_month")
    return spans.select("project_id", "first_month", "last_month", _estimate(F.hll_union_agg("sketch").over(so_far)))
