"""Compaction of the stream-fed warehouse, so that it stays quick to read.

Every micro-batch adds a folder under each workflow that it touches. Compaction writes the warehouse anew,
with one folder for all finished micro-batches of a workflow, and leaves the old one to its owner.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdsift.sources import avro as A
from crowdsift.sources import files
from crowdsift.streaming import jobs as SJ
from crowdsift.streaming import parse as SP


def compact(
    spark: SparkSession, root: str, new_root: str, checkpoint: str, namespace: str = A.DEFAULT_NAMESPACE
) -> str:
    """Write the warehouse at ``root`` to ``new_root`` with its micro-batches merged.

    Stop the stream first, and start it again with the same ``checkpoint`` and ``new_root``. The newest
    micro-batch may have landed in part, so it keeps a folder of its own, which the stream replaces if it
    runs that batch again. All earlier ones are complete; the stream skips them from then on.

    ``new_root`` appears when everything is written. A compaction that was stopped leaves it absent and can
    be run again. An existing ``new_root`` is refused.
    """
    if files.exists(spark, new_root):
        raise FileExistsError(f"warehouse root {new_root} already exists")
    before = SJ.compacted_through(spark, root, checkpoint)
    # Every micro-batch has a folder of rejected messages, if only an empty one.
    rejected = A.table_path(root, A.QUARANTINE)
    folders = files.list_dirs(spark, rejected) if files.exists(spark, rejected) else []
    landed = [int(path.rpartition("=")[2]) for path in folders if f"/{SJ.BATCH_ID}=" in path]
    newest = max(landed, default=-1)
    through = max(before, newest - 1)
    batch = F.when(F.col(SJ.BATCH_ID) > through, F.col(SJ.BATCH_ID)).otherwise(F.lit(through)).cast("bigint")

    staging = files.staging_path(new_root)
    try:
        writes = {}
        for table in (A.CLASSIFICATIONS, A.METADATA, A.ANNOTATIONS):
            schema = T.StructType([*A.TABLE_SCHEMAS[table].fields, T.StructField(SP.MESSAGE_KEY, T.StringType()), *SJ.BATCH_PARTITION])
            if files.exists(spark, A.table_path(root, table)):
                rows = A.read_table(spark, A.table_path(root, table), schema).withColumn(SJ.BATCH_ID, batch)
                writes[A.table_path(staging, table)] = (
                    rows,
                    {
                        "record_name": A.RECORD_NAMES[table],
                        "namespace": namespace,
                        "partition_by": A.PARTITION_COLUMNS + [SJ.BATCH_ID],
                    },
                )
        A.write_tables(spark, writes)
        if landed:
            messages = spark.read.schema(T.StructType([*SJ.REJECTED.fields, *SJ.BATCH_PARTITION])).parquet(rejected)
            # One range of positions for each task, so that the number of files follows the amount of data.
            ordered = messages.withColumn(SJ.BATCH_ID, batch).repartitionByRange(SJ.BATCH_ID, "kafka_partition", "kafka_offset")
            ordered.write.partitionBy(SJ.BATCH_ID).parquet(A.table_path(staging, A.QUARANTINE))
        merged = spark.createDataFrame([(through, checkpoint.rstrip("/"))], SJ.COMPACTED)
        merged.coalesce(1).write.parquet(f"{staging}/{SJ.COMPACTION}")
        files.move_folder(spark, staging, new_root)
    finally:
        files.remove_own_folder(spark, staging)
    return new_root
