"""SQL statements (DuckDB dialect) that state what some queries return, over the input tables
registered as views under their own names. Tests run them next to the Spark jobs and compare
the results; they are a second, independent statement of the rules, not part of any job.

Statements about parsed payloads are assembled from three parts: an *input* (database records,
classification messages or both, defining ``rec``), the shared payload rules, and the query's
own final SELECT, each kept beside the code it checks.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

RULES = "functions/payload_rules.sql"
# Inputs of the payload rules: the parts that open the WITH clause and define ``rec``.
RECORDS = ("functions/record_source.sql", "functions/records_as_input.sql")
MESSAGES = ("functions/record_source.sql", "streaming/message_source.sql", "streaming/messages_as_input.sql")
BOTH = ("functions/record_source.sql", "streaming/message_source.sql", "operators/latest_input.sql")

# Query name -> (input parts, final parts). No input means the statement stands alone.
STATEMENTS: dict[str, tuple[tuple[str, ...] | None, tuple[str, ...]]] = {
    "split_subject_ids": (None, ("functions/split_subject_ids.sql",)),
    "workflow_label_dictionary": (None, ("operators/workflow_label_dictionary.sql",)),
    "jdbc_classifications_scan": (None, ("sources/classification_records_scan.sql",)),
    "stream_message_source": (None, ("streaming/classification_topic_messages.sql",)),
    "single_choice_answers": (RECORDS, ("operators/single_choice_answers.sql",)),
    "multiple_choice_answers": (RECORDS, ("operators/multiple_choice_answers.sql",)),
    "drawing_points": (RECORDS, ("operators/drawing_points.sql",)),
    "viewport_dimensions": (RECORDS, ("operators/viewport_dimensions.sql",)),
    "subject_dimensions": (RECORDS, ("operators/subject_dimensions.sql",)),
    "answered_tasks": (RECORDS, ("operators/answered_tasks.sql",)),
    "classifications_table": (RECORDS, ("operators/classifications_table.sql",)),
    "normalize_classifications": (RECORDS, ("operators/classifications_table.sql",)),
    "warehouse_from_database": (RECORDS, ("operators/classifications_table.sql",)),
    "warehouse_scan": (RECORDS, ("operators/busiest_project_classifications.sql",)),
    "annotation_labels": (RECORDS, ("operators/annotation_labels.sql",)),
    "labelled_export": (RECORDS, ("operators/export_rows.sql", "operators/labelled_export.sql")),
    "csv_from_database": (RECORDS, ("operators/export_rows.sql", "operators/labelled_export.sql")),
    "csv_from_warehouse": (RECORDS, ("operators/export_rows.sql", "operators/labelled_export.sql")),
    "csv_project_parts": (RECORDS, ("operators/export_rows.sql", "operators/labelled_export.sql")),
    "export_all_projects": (RECORDS, ("operators/export_rows.sql", "operators/all_projects_export.sql")),
    "stream_to_warehouse": (MESSAGES, ("operators/classifications_table.sql",)),
    "stream_labelled_export": (MESSAGES, ("operators/export_rows.sql", "streaming/busiest_project_export.sql")),
    "csv_from_stream_warehouse": (MESSAGES, ("operators/export_rows.sql", "streaming/busiest_project_export.sql")),
    "classification_latest_versions": (BOTH, ("operators/classification_latest_versions.sql",)),
}


def _read(rel: str) -> str:
    return (_HERE / rel).read_text(encoding="utf-8")


def statements() -> dict[str, str]:
    out = {}
    for name, (source, parts) in STATEMENTS.items():
        pieces = ([_read(p) for p in source] + [_read(RULES)] if source else []) + [_read(p) for p in parts]
        out[name] = "\n".join(pieces)
    return out
