"""Reading classifications and workflow label strings from the operational SQL database.

The classifications read runs in parallel ranges of ``id``: the bounds come from one small
``min``/``max`` query, and Spark issues ``num_partitions`` range queries. The project filter is
part of the database-side subquery, so only that project's rows leave the database. The JSON
columns are cast to text and the subject id array is comma-joined on the database side
(PostgreSQL syntax by default; pass other expressions for other databases).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsift import schemas as S
from crowdsift.operators.labels import parsed_strings

POSTGRES_DRIVER = "org.postgresql.Driver"

# Database-side expressions of the three columns that need conversion (PostgreSQL).
POSTGRES_EXPRESSIONS = {
    "subject_ids": "array_to_string(subject_ids, ',')",
    "metadata": "metadata::TEXT",
    "annotations": "annotations::TEXT",
}


def classifications_subquery(
    table: str = "classifications",
    project_id: int | None = None,
    expressions: dict[str, str] | None = None,
) -> str:
    expressions = POSTGRES_EXPRESSIONS if expressions is None else expressions
    cols = ", ".join(
        f"{expressions[c]} AS {c}" if c in expressions else c for c in S.RECORD_COLUMNS
    )
    where = "" if project_id is None else f" WHERE project_id = {int(project_id)}"
    return f"(SELECT {cols} FROM {table}{where}) AS cs"


def _bounds(spark: SparkSession, url: str, subquery: str, properties: dict[str, str]) -> tuple[int, int] | None:
    row = (
        spark.read.format("jdbc")
        .options(url=url, dbtable=f"(SELECT min(id) AS lo, max(id) AS hi FROM {subquery}) AS b", **properties)
        .load()
        .first()
    )
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_classifications(
    spark: SparkSession,
    url: str,
    project_id: int | None = None,
    table: str = "classifications",
    num_partitions: int = 64,
    fetch_size: int = 10_000,
    driver: str = POSTGRES_DRIVER,
    expressions: dict[str, str] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The fifteen raw columns, read in ``num_partitions`` parallel ranges of ``id``."""
    props = {"driver": driver, **(properties or {})}
    subquery = classifications_subquery(table, project_id, expressions)
    reader = spark.read.format("jdbc").options(
        url=url, dbtable=subquery, fetchsize=str(fetch_size), preferTimestampNTZ="true", **props
    )
    bounds = _bounds(spark, url, subquery, props)
    if bounds is not None:
        reader = reader.options(
            partitionColumn="id",
            lowerBound=str(bounds[0]),
            upperBound=str(bounds[1] + 1),
            numPartitions=str(num_partitions),
        )
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.RECORDS.fields])


def workflow_strings_subquery(
    workflows: str = "workflows", contents: str = "workflow_contents", strings_expression: str = "wc.strings::TEXT"
) -> str:
    """Each workflow's content rows in its primary language, joined on the database side."""
    return (
        f"(SELECT w.id AS wid, wc.id AS content_id, {strings_expression} AS strings "
        f"FROM {workflows} w JOIN {contents} wc "
        f"ON wc.workflow_id = w.id AND wc.language = w.primary_language) AS wq"
    )


def read_workflow_strings(
    spark: SparkSession,
    url: str,
    driver: str = POSTGRES_DRIVER,
    properties: dict[str, str] | None = None,
    subquery: str | None = None,
) -> DataFrame:
    """``wid``, ``content_id``, ``strings`` (a map) of every primary-language content row."""
    return parsed_strings(
        spark.read.format("jdbc")
        .options(url=url, dbtable=subquery or workflow_strings_subquery(), driver=driver, **(properties or {}))
        .load()
        .select(
            F.col("wid").cast("bigint"), F.col("content_id").cast("bigint"), F.col("strings").cast("string")
        )
    )
