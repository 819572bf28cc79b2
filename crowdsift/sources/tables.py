"""Readers of the input tables stored as Parquet, one file or folder per table, with declared
schemas (no inference). Filters and column selections applied later reach the Parquet scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crowdsift import schemas as S

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "classification_records": S.RECORDS,
    "campaign_classifications": S.RECORDS,
    "classification_messages": S.MESSAGES,
    "workflows": S.WORKFLOWS,
    "workflow_contents": S.WORKFLOW_CONTENTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw classification rows, as the database hands them over."""
    return read_table(spark, tables_dir, "classification_records")


def campaign_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw classification rows of campaigns, in which many volunteers see each subject."""
    return read_table(spark, tables_dir, "campaign_classifications")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classification message log, read as a static table."""
    return read_table(spark, tables_dir, "classification_messages")


def workflows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "workflows")


def workflow_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "workflow_contents")
