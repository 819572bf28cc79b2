"""Subjects that enough volunteers have seen, kept current while classifications stream in.

The stream's state holds one small row for each volunteer and subject: when the volunteer first saw it.
It is spread evenly however popular a subject is, and lowering a minimum makes late and repeated records
harmless. Each micro-batch appends the sightings that it touched; the retired subjects are worked out
from these, which are far fewer and slimmer than the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crowdsift.operators import crowd
from crowdsift.streaming.jobs import EVERY_TWO_SECONDS, batch_folder, read_batches

LIMIT = 15

SIGHTINGS = T.StructType([
    T.StructField("workflow_id", T.LongType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("volunteer", T.StructType([T.StructField("user_id", T.LongType()), T.StructField("record", T.LongType())])),
    T.StructField("first_seen", T.TimestampNTZType()),
])


def track_sightings(
    records: DataFrame, out: str, checkpoint: str, trigger: dict = EVERY_TWO_SECONDS
) -> StreamingQuery:
    """Follow a stream of raw classification records and land who saw which subject first when.

    A micro-batch that is run again after a stop starts from the same state and replaces its own output.
    """
    sightings = crowd.by_subject(records, "created_at").groupBy("workflow_id", "subject_id", "volunteer")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(out, batch_id))

    return (
        sightings.agg(F.min("created_at").alias("first_seen"))
        .writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def retired_subjects(spark: SparkSession, out: str, limit: int = LIMIT) -> DataFrame:
    """Subjects that at least ``limit`` volunteers have classified so far, with the number of volunteers
    and the time at which the limit was reached.

    The count is pre-aggregated and the ranking keeps only ``limit`` rows of a subject in each task
    before any are moved, so a subject that everybody sees is no burden.
    """
    of = ["workflow_id", "subject_id"]
    landed = read_batches(spark, out, SIGHTINGS)
    first = landed.groupBy(*of, "volunteer").agg(F.min("first_seen").alias("first_seen"))
    counted = first.groupBy(*of).agg(F.count(F.lit(1)).alias("volunteers")).where(F.col("volunteers") >= limit)
    place = F.row_number().over(Window.partitionBy(*of).orderBy("first_seen"))
    reached = first.withColumn("place", place).where(F.col("place") == limit)
    return counted.join(reached.select(*of, F.col("first_seen").alias("retired_at")), of)
