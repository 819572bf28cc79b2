"""End-to-end batch jobs: database -> warehouse, database -> CSV, warehouse -> CSV.

Each job takes its inputs as DataFrames (read by :mod:`crowdsift.sources`) and its outputs as
paths, so the same job runs over JDBC, Parquet snapshots or test tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from crowdsift import schemas as S
from crowdsift.operators import export as E
from crowdsift.operators import normalize as N
from crowdsift.operators import privacy as PR
from crowdsift.operators import results as R
from crowdsift.sources import avro as A
from crowdsift.sources import csv as C
from crowdsift.sources import files


def normalize_classifications(
    records: DataFrame, project_id: int | None = None, on_error: str = N.FAIL
) -> N.Normalized:
    """Raw records -> classifications, metadata and annotations tables (plus rejected records)."""
    return N.normalize(records, project_id, on_error)


def normalize_to_parquet(
    records: DataFrame, root: str, project_id: int | None = None, on_error: str = N.FAIL
) -> dict[str, str]:
    """Deliver the three tables (and, with quarantine, the rejected records) as Parquet folders.

    One reading and one parse of the source serve every output (the parsed frame is persisted
    while the tables are written as concurrent jobs), so the tables' ids always agree. They are
    written beside ``root`` and renamed when all are complete, so a failed load leaves nothing behind
    and can be run again. An existing ``root`` is refused.
    """
    spark = records.sparkSession
    if files.exists(spark, root):
        raise FileExistsError(f"{root} already exists")
    nz = N.normalize(records, project_id, on_error, persist=True)
    outputs = {
        A.CLASSIFICATIONS: nz.classifications,
        A.METADATA: nz.metadata,
        A.ANNOTATIONS: nz.annotations,
    }
    if on_error == N.QUARANTINE:
        outputs[A.QUARANTINE] = nz.rejected
    staging = files.staging_path(root)
    try:
        with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
            futures = [pool.submit(df.write.parquet, A.table_path(staging, t)) for t, df in outputs.items()]
            errors = [f.exception() for f in futures if f.exception() is not None]
        if errors:
            raise errors[0]
        files.move_folder(spark, staging, root)
    finally:
        nz.parsed.unpersist()
        files.remove_own_folder(spark, staging)
    return {table: A.table_path(root, table) for table in outputs}


def warehouse_from_database(
    records: DataFrame,
    root: str,
    project_id: int | None = None,
    on_error: str = N.FAIL,
    namespace: str = A.DEFAULT_NAMESPACE,
) -> dict[str, str]:
    """Write the three tables (and, with quarantine, the rejected records) as an Avro warehouse.

    The parsed records are persisted for the duration of the job so that every record is parsed
    once for all four outputs. The tables are written beside ``root`` and renamed when all are
    complete, so a failed load leaves nothing behind and can be run again. An existing ``root`` is
    refused.
    """
    spark = records.sparkSession
    if files.exists(spark, root):
        raise FileExistsError(f"warehouse root {root} already exists")
    nz = N.normalize(records, project_id, on_error, persist=True)
    outputs = {
        A.CLASSIFICATIONS: nz.classifications,
        A.METADATA: nz.metadata,
        A.ANNOTATIONS: nz.annotations,
    }
    if on_error == N.QUARANTINE:
        outputs[A.QUARANTINE] = nz.rejected
    try:
        return _write_warehouse(spark, outputs, root, namespace)
    finally:
        nz.parsed.unpersist()


def _write_warehouse(spark: SparkSession, tables: dict[str, DataFrame], root: str, namespace: str) -> dict[str, str]:
    """Write tables beside ``root`` and rename them when all are complete."""
    staging = files.staging_path(root)
    try:
        A.write_tables(
            spark,
            {
                A.table_path(staging, table): (df, {"record_name": A.RECORD_NAMES[table], "namespace": namespace})
                for table, df in tables.items()
            },
        )
        files.move_folder(spark, staging, root)
    finally:
        files.remove_own_folder(spark, staging)
    return {table: A.table_path(root, table) for table in tables}


def forget_volunteers(
    spark: SparkSession, root: str, new_root: str, users: DataFrame, namespace: str = A.DEFAULT_NAMESPACE
) -> dict[str, str]:
    """Write the warehouse at ``root`` to ``new_root`` without the personal data of ``users`` (user_id).

    All answers stay. Going through the result again with the same users changes nothing. An existing
    ``new_root`` is refused; the old root is left as it is, for its owner to delete.
    """
    if files.exists(spark, new_root):
        raise FileExistsError(f"warehouse root {new_root} already exists")
    tables = A.read_warehouse(spark, root)
    quarantine = A.table_path(root, A.QUARANTINE)
    if files.exists(spark, quarantine):
        tables[A.QUARANTINE] = A.read_table(spark, quarantine, S.QUARANTINE)
    return _write_warehouse(spark, PR.without_volunteers(tables, users), new_root, namespace)


def export_rows(
    records: DataFrame, strings: DataFrame, project_id: int | None, on_error: str = N.QUARANTINE
) -> DataFrame:
    """Labelled export rows of one project (all when None) straight from raw records."""
    parsed = N.parse_records(N.project_filter(records, project_id))
    return E.export_from_parsed(N.accepted(parsed, on_error), strings)


def csv_from_database(
    records: DataFrame,
    strings: DataFrame,
    output_path: str,
    project_id: int,
    on_error: str = N.QUARANTINE,
) -> str:
    """One project's labelled export as a single CSV file with a header line."""
    return C.write_single_csv(export_rows(records, strings, project_id, on_error), output_path)


def warehouse_export_rows(spark: SparkSession, root: str, strings: DataFrame, project_id: int) -> DataFrame:
    """Labelled export rows of one project read from the warehouse (only its partitions)."""
    t = A.read_warehouse(spark, root, project_id)
    return E.export_from_tables(t[A.CLASSIFICATIONS], t[A.METADATA], t[A.ANNOTATIONS], strings)


def csv_from_warehouse(
    spark: SparkSession, root: str, strings: DataFrame, project_id: int, output_path: str
) -> str:
    """One project's labelled export from the Avro warehouse, as a single CSV file."""
    return C.write_single_csv(warehouse_export_rows(spark, root, strings, project_id), output_path)


def csv_project_parts(
    records: DataFrame,
    strings: DataFrame,
    folder: str,
    project_id: int,
    mode: str = "errorifexists",
    on_error: str = N.QUARANTINE,
) -> str:
    """One project's labelled export as a folder of CSV parts written in parallel."""
    return C.write_csv_parts(export_rows(records, strings, project_id, on_error), folder, mode)


def export_all_projects(
    records: DataFrame,
    strings: DataFrame,
    folder: str,
    on_error: str = N.QUARANTINE,
    rows_per_file: int | None = None,
) -> list[str]:
    """Every project's labelled export in one run, one CSV file per project.

    Records are parsed and validated once for all projects. ``rows_per_file`` lets a very large
    project be written as several files by several tasks (see
    :func:`crowdsift.sources.csv.write_csv_per_project`).
    """
    return C.write_csv_per_project(export_rows(records, strings, None, on_error), folder, rows_per_file=rows_per_file)


def publish_subject_results(records: DataFrame, strings: DataFrame, folder: str) -> list[str]:
    """What volunteers agreed on about every subject, one CSV file per workflow, named by its id.

    Records are parsed once for all kinds of answers; rejected ones don't count.
    """
    ok = N.accepted(N.parse_records(records), N.QUARANTINE)
    ok = ok.select("id", "workflow_id", "user_id", "created_at", "subject_ids", "rows").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return C.write_csv_per_project(R.subject_results(ok, strings), folder, "workflow_id")
    finally:
        ok.unpersist()
