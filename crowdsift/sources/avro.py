"""The Avro warehouse: the classifications, metadata and annotations tables, each in its own
folder, partitioned by ``project_id`` then ``workflow_id`` and compressed with deflate level 5.

Writes are laid out by a range repartition on the partition columns plus ``id``: rows of one
workflow land in few files, and a workflow holding a large share of all rows is still split
evenly over many tasks (range boundaries come from a sample, not from the key's hash).
Reads pass the full schema, so partition columns come back with their declared types (and an
empty table still reads), and filters on ``project_id`` / ``workflow_id`` prune folders.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdsift import schemas as S

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
PARTITION_COLUMNS = ["project_id", "workflow_id"]
DEFAULT_NAMESPACE = "crowdsift.warehouse"
DEFLATE_LEVEL = 5

CLASSIFICATIONS = "classifications"
METADATA = "metadata"
ANNOTATIONS = "annotations"
QUARANTINE = "quarantine"

# Avro record name of each warehouse table.
RECORD_NAMES = {
    CLASSIFICATIONS: "Classification",
    METADATA: "ClassificationMetadata",
    ANNOTATIONS: "ClassificationAnnotation",
    QUARANTINE: "QuarantinedClassification",
}

TABLE_SCHEMAS: dict[str, T.StructType] = {
    CLASSIFICATIONS: S.CLASSIFICATIONS,
    METADATA: S.METADATA_TABLE,
    ANNOTATIONS: S.ANNOTATIONS_TABLE,
    QUARANTINE: S.QUARANTINE,
}


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


@contextmanager
def deflate_level(spark: SparkSession, level: int = DEFLATE_LEVEL):
    """Set the session's Avro deflate level for the writes inside the block, then restore it."""
    key = "spark.sql.avro.deflate.level"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(level))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def write_table(
    df: DataFrame,
    path: str,
    record_name: str,
    namespace: str = DEFAULT_NAMESPACE,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
    order_by: list[str] | None = None,
    dynamic_overwrite: bool = False,
) -> None:
    """Write one warehouse table as deflate-compressed Avro, partitioned by project and workflow.

    ``mode`` ``errorifexists`` refuses an existing folder. ``order_by`` are extra range-partition
    columns after the partition columns (``id`` by default). With ``dynamic_overwrite`` (and mode
    ``overwrite``) only the partitions present in ``df`` are replaced, which makes re-running the
    same micro-batch idempotent.
    """
    partition_by = partition_by or PARTITION_COLUMNS
    order_by = ["id"] if order_by is None else order_by
    laid_out = df.repartitionByRange(*[F.col(c) for c in partition_by + order_by])
    with deflate_level(df.sparkSession):
        writer = laid_out.write
        if dynamic_overwrite:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        (
            writer.format(AVRO)
            .mode(mode)
            .option("compression", "deflate")
            .option("recordName", record_name)
            .option("recordNamespace", namespace)
            .partitionBy(*partition_by)
            .save(path)
        )


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    project_id: int | None = None,
    workflow_id: int | None = None,
    extra_partitions: list[T.StructField] | None = None,
) -> DataFrame:
    """Read a warehouse table back, columns in ``schema`` order, optionally one project/workflow.

    The project and workflow filters apply to partition columns, so only matching folders are
    listed and read.
    """
    read_schema = T.StructType(list(schema.fields) + list(extra_partitions or []))
    df = spark.read.format(AVRO).schema(read_schema).load(path)
    if project_id is not None:
        df = df.where(F.col("project_id") == F.lit(project_id).cast("bigint"))
    if workflow_id is not None:
        df = df.where(F.col("workflow_id") == F.lit(workflow_id).cast("bigint"))
    return df.select(*schema.fieldNames())


def read_warehouse(
    spark: SparkSession,
    root: str,
    project_id: int | None = None,
    workflow_id: int | None = None,
    extra_partitions: list[T.StructField] | None = None,
) -> dict[str, DataFrame]:
    """The three tables of a warehouse root, filtered the same way.

    ``extra_partitions`` names partition levels below ``workflow_id`` (such as the micro-batch
    level of a stream-fed warehouse); they are read for pruning and left out of the result.
    """
    return {
        t: read_table(spark, table_path(root, t), TABLE_SCHEMAS[t], project_id, workflow_id, extra_partitions)
        for t in (CLASSIFICATIONS, METADATA, ANNOTATIONS)
    }


def write_tables(spark: SparkSession, writes: dict[str, tuple[DataFrame, dict]]) -> None:
    """Run several table writes as concurrent Spark jobs (one driver thread each).

    ``writes`` maps a path to ``(df, write_table keyword arguments)``. The writes are
    independent, so running them side by side keeps the cluster busy while each job's small
    stages (sampling for the range layout, commit) would otherwise leave cores idle. The first
    failure is raised after all writes have finished.
    """
    with deflate_level(spark), ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
        futures = [pool.submit(_write_one, df, path, kwargs) for path, (df, kwargs) in writes.items()]
        errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]


def _write_one(df: DataFrame, path: str, kwargs: dict) -> None:
    write_table(df, path, **kwargs)
