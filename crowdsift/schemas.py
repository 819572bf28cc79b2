"""Declared schemas of every table the jobs read or write. JSON is never schema-inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw classification row, as handed over by the database: payloads still JSON text.
RECORD_COLUMNS = [
    "id", "project_id", "user_id", "workflow_id", "updated_at", "created_at", "user_group_id",
    "completed", "gold_standard", "expert_classifier", "workflow_version", "subject_ids",
    "metadata", "annotations", "user_ip",
]

RECORDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("project_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("workflow_id", T.LongType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("user_group_id", T.LongType()),
    T.StructField("completed", T.BooleanType()),
    T.StructField("gold_standard", T.BooleanType()),
    T.StructField("expert_classifier", T.IntegerType()),
    T.StructField("workflow_version", T.StringType()),
    T.StructField("subject_ids", T.StringType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("annotations", T.StringType()),
    T.StructField("user_ip", T.StringType()),
])

MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("msg_time", T.TimestampNTZType()),
])

WORKFLOWS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("project_id", T.LongType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("primary_language", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("version", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

WORKFLOW_CONTENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("workflow_id", T.LongType()),
    T.StructField("language", T.StringType()),
    T.StructField("strings", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

# Parsed payloads.
INT_MAP = T.MapType(T.StringType(), T.IntegerType())
POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
SUFFIXED_POINT = T.StructType([
    T.StructField("suffix", T.StringType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])
ANSWERS = T.MapType(T.StringType(), T.ArrayType(T.StringType()))
FILTERS = T.MapType(T.StringType(), T.StringType())

METADATA_FIELDS = [
    "viewport", "started_at", "finished_at", "user_agent", "utc_offset", "user_language",
    "subject_dimensions",
]
METADATA_TEXT_FIELDS = ["started_at", "finished_at", "user_agent", "utc_offset", "user_language"]

METADATA = T.StructType([
    T.StructField("viewport", INT_MAP),
    T.StructField("started_at", T.StringType()),
    T.StructField("finished_at", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("utc_offset", T.StringType()),
    T.StructField("user_language", T.StringType()),
    T.StructField("subject_dimensions", T.ArrayType(INT_MAP)),
])

ANNOTATION_FIELDS = ["task", "value", "choice", "answers", "filters", "marking", "frame", "tool", "details"]

ANNOTATION = T.StructType([
    T.StructField("task", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("choice", T.StringType()),
    T.StructField("answers", ANSWERS),
    T.StructField("filters", FILTERS),
    T.StructField("marking", T.ArrayType(POINT)),
    T.StructField("frame", T.IntegerType()),
    T.StructField("tool", T.IntegerType()),
    T.StructField("details", T.ArrayType(T.IntegerType())),
])

# Output tables.
KEYS = ["id", "project_id", "workflow_id"]

CLASSIFICATION_COLUMNS = [
    "id", "project_id", "user_id", "workflow_id", "updated_at", "created_at", "user_group_id",
    "completed", "gold_standard", "expert_classifier", "workflow_version", "subject_ids",
    "user_ip", "answered_tasks",
]
PLAIN_CLASSIFICATION_COLUMNS = [c for c in CLASSIFICATION_COLUMNS if c not in ("subject_ids", "answered_tasks")]

CLASSIFICATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("project_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("workflow_id", T.LongType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("user_group_id", T.LongType()),
    T.StructField("completed", T.BooleanType()),
    T.StructField("gold_standard", T.BooleanType()),
    T.StructField("expert_classifier", T.IntegerType()),
    T.StructField("workflow_version", T.StringType()),
    T.StructField("subject_ids", T.ArrayType(T.LongType())),
    T.StructField("user_ip", T.StringType()),
    T.StructField("answered_tasks", T.ArrayType(T.StringType())),
])

METADATA_TABLE = T.StructType(
    [T.StructField(k, T.LongType()) for k in KEYS] + list(METADATA.fields)
)
ANNOTATIONS_TABLE = T.StructType(
    [T.StructField(k, T.LongType()) for k in KEYS] + list(ANNOTATION.fields)
)
QUARANTINE = T.StructType(list(RECORDS.fields) + [T.StructField("reason", T.StringType())])

# The flat labelled export, in its fixed column order.
EXPORT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("user_group_id", T.LongType()),
    T.StructField("completed", T.BooleanType()),
    T.StructField("gold_standard", T.BooleanType()),
    T.StructField("expert_classifier", T.IntegerType()),
    T.StructField("workflow_version", T.StringType()),
    T.StructField("subject_ids", T.StringType()),
    T.StructField("user_ip", T.StringType()),
    T.StructField("answered_tasks", T.StringType()),
    T.StructField("project_id", T.LongType()),
    T.StructField("workflow_id", T.LongType()),
    T.StructField("task", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("choice", T.StringType()),
    T.StructField("answers", T.StringType()),
    T.StructField("filters", T.StringType()),
    T.StructField("marking", T.StringType()),
    T.StructField("frame", T.IntegerType()),
    T.StructField("tool", T.IntegerType()),
    T.StructField("details", T.StringType()),
    T.StructField("started_at", T.StringType()),
    T.StructField("finished_at", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("utc_offset", T.StringType()),
    T.StructField("user_language", T.StringType()),
    T.StructField("task_label", T.StringType()),
    T.StructField("tool_label", T.StringType()),
    T.StructField("value_label", T.StringType()),
    T.StructField("viewport_height", T.IntegerType()),
    T.StructField("viewport_width", T.IntegerType()),
    T.StructField("client_height", T.IntegerType()),
    T.StructField("client_width", T.IntegerType()),
    T.StructField("natural_height", T.IntegerType()),
    T.StructField("natural_width", T.IntegerType()),
])
EXPORT_COLUMNS = EXPORT.fieldNames()
