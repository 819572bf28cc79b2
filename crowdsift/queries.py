"""Every job of the package as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as Parquet (``classification_records``,
``classification_messages``, ``workflows``, ``workflow_contents``). Each function reads what it
needs, runs one job over all of it and returns the job's result as a DataFrame. Jobs that write
files (warehouse, CSV, streams) write under a fresh folder in the session's shared checkpoint
folder (``spark.checkpoint.dir``) and return what they wrote, read back.

Jobs about one project run on the project with the most records (ties: the smallest id), which
:func:`busiest_project` picks with one small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsift import schemas as S
from crowdsift.functions import text as X
from crowdsift.operators import agreement as AG
from crowdsift.operators import answers as ANS
from crowdsift.operators import crowd as CR
from crowdsift.operators import drawings as DR
from crowdsift.operators import encode as ENC
from crowdsift.operators import history as H
from crowdsift.operators import latest as LV
from crowdsift.operators import normalize as N
from crowdsift.operators import payload_fields as PF
from crowdsift.operators import privacy as PR
from crowdsift.operators import reconcile as RC
from crowdsift.operators import reliability as REL
from crowdsift.operators import results as R
from crowdsift.operators import volunteer_summaries as VS
from crowdsift.plans import jobs as J
from crowdsift.session import scratch_path
from crowdsift.sources import avro as A
from crowdsift.sources import tables as TB
from crowdsift.streaming import retirement as SR

CLASSIFICATION_TOPIC = "classifications"
MESSAGES_FILE = "classification_messages.parquet"
CAMPAIGN_FILE = "campaign_classifications.parquet"


def busiest_project(records: DataFrame) -> int | None:
    """The project with the most records (smallest id on ties), or None for no records."""
    row = (
        records.groupBy("project_id")
        .count()
        .orderBy(F.desc("count"), F.asc("project_id"))
        .select("project_id")
        .first()
    )
    return None if row is None else int(row["project_id"])


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.parse_records(TB.records(spark, tables_dir))


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.accepted(_parsed(spark, tables_dir), N.QUARANTINE)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


# --- validation and normalisation -----------------------------------------------------------


def validate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted or not, and why, for every database classification."""
    return N.validation(_parsed(spark, tables_dir))


def quarantine_rejected_classifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records with their reason, written to their own table and read back."""
    out = scratch_path(spark, "quarantine")
    N.rejected(_parsed(spark, tables_dir)).write.parquet(out)
    return spark.read.schema(S.QUARANTINE).parquet(out)


def normalize_classifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All projects normalised in one job (rejected records quarantined): the three tables are
    delivered as Parquet folders; the classifications table is returned, read back."""
    root = scratch_path(spark, "normalized")
    paths = J.normalize_to_parquet(TB.records(spark, tables_dir), root, None, N.QUARANTINE)
    return spark.read.schema(S.CLASSIFICATIONS).parquet(paths[A.CLASSIFICATIONS])


def classifications_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per accepted classification: database columns without payloads, subject ids as a list, answered tasks."""
    return N.classifications_table(_accepted(spark, tables_dir))


def metadata_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per accepted classification with its browser metadata as typed columns."""
    return N.metadata_table(_accepted(spark, tables_dir))


def annotations_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per flattened answer of accepted classifications: single answer, multiple-choice pick, survey item or drawing mark."""
    return N.annotations_table(_accepted(spark, tables_dir))


def split_subject_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's comma-joined subject ids as a list of integers (null when a piece is not an integer)."""
    return TB.records(spark, tables_dir).select("id", X.split_subject_ids(F.col("subject_ids")).alias("subject_ids"))


def answered_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted classification, the task of each flattened annotation in order, repeats kept."""
    return _accepted(spark, tables_dir).select("id", N.answered_tasks(F.col("rows")).alias("answered_tasks"))


def payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field in the metadata and annotations JSON of all records, with types, counts and when it was seen."""
    return PF.payload_fields(TB.records(spark, tables_dir))


# --- answers -------------------------------------------------------------------------------


def single_choice_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every annotation whose value is one number, as an integer answer index."""
    return ANS.single_choice_answers(_accepted(spark, tables_dir))


def multiple_choice_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every number inside an annotation's value array, with its position in the array."""
    return ANS.multiple_choice_answers(_accepted(spark, tables_dir))


def survey_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every survey identification: chosen code, answers per question and filters."""
    return ANS.survey_answers(_accepted(spark, tables_dir))


def drawing_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every drawing mark with its tool, frame, detail answers and ordered points."""
    return ANS.drawing_marks(_accepted(spark, tables_dir))


def drawing_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point of every drawing mark, x and y paired by key suffix."""
    return ANS.drawing_points(_accepted(spark, tables_dir))


def records_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted classification's annotations written back as JSON that parses to the same rows."""
    return ENC.records_to_json(_accepted(spark, tables_dir))


def records_to_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted database classifications as stream messages, for replaying the database through the stream."""
    return ENC.records_to_messages(_accepted(spark, tables_dir))


# --- labels and export ---------------------------------------------------------------------


def _warehouse(spark: SparkSession, tables_dir: str) -> str:
    root = scratch_path(spark, "warehouse")
    J.warehouse_from_database(TB.records(spark, tables_dir), root, None, N.QUARANTINE)
    return root


def warehouse_from_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the warehouse of all projects; return its classifications table read back."""
    return A.read_warehouse(spark, _warehouse(spark, tables_dir))[A.CLASSIFICATIONS]


def warehouse_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest project's classifications, read from a warehouse of all projects."""
    root = _warehouse(spark, tables_dir)
    return A.read_warehouse(spark, root, busiest_project(TB.records(spark, tables_dir)))[A.CLASSIFICATIONS]


def forget_volunteers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse of all projects without the personal data of volunteers not seen for a year: its
    classifications table, read back."""
    inactive = PR.inactive_volunteers(TB.records(spark, tables_dir))
    new_root = scratch_path(spark, "warehouse-forgotten")
    J.forget_volunteers(spark, _warehouse(spark, tables_dir), new_root, inactive)
    return A.read_warehouse(spark, new_root)[A.CLASSIFICATIONS]


# --- the crowd ------------------------------------------------------------------------------


def project_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project, workflow and month: records accepted and rejected, annotations by kind, volunteers."""
    return CR.project_activity(_parsed(spark, tables_dir))


def volunteer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign volunteers' working sessions: classifications with pauses of at most 30 minutes."""
    return CR.volunteer_sessions(TB.campaign_records(spark, tables_dir))


def volunteers_at_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hour, how many campaign volunteers were at work at the same moment at most, and in all."""
    return CR.volunteers_at_once(volunteer_sessions(spark, tables_dir))


def volunteers_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different volunteers of each project in every span of whole months, estimated from daily summaries."""
    root = scratch_path(spark, "daily-volunteers")
    VS.add(TB.records(spark, tables_dir), root)
    return VS.by_months(VS.daily(spark, root))


def subject_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of campaign volunteers that chose each single-choice answer, per subject and task."""
    parsed = N.parse_records(TB.campaign_records(spark, tables_dir))
    return CR.subject_consensus(N.accepted(parsed, N.QUARANTINE))


def survey_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species that campaign volunteers agree on per subject and task, with the shares of their answers."""
    parsed = N.parse_records(TB.campaign_records(spark, tables_dir))
    return CR.survey_consensus(N.accepted(parsed, N.QUARANTINE))


def drawing_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features that at least 3 campaign volunteers marked on a subject, with their mean points."""
    parsed = N.parse_records(TB.campaign_records(spark, tables_dir))
    return DR.consensus(DR.marks(N.accepted(parsed, N.QUARANTINE)))


def volunteer_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How reliable each campaign volunteer is. The likely true answers are delivered as a second Parquet
    folder beside the returned one."""
    parsed = N.parse_records(TB.campaign_records(spark, tables_dir))
    estimate = REL.estimate(CR.counted_answers(N.accepted(parsed, N.QUARANTINE)))
    root = scratch_path(spark, "volunteer-reliability")
    estimate.answers.write.parquet(f"{root}/answers")
    estimate.volunteers.write.parquet(f"{root}/volunteers")
    return spark.read.schema(estimate.volunteers.schema).parquet(f"{root}/volunteers")


def task_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far campaign volunteers agree on each single-choice task beyond chance (Krippendorff's alpha)."""
    parsed = N.parse_records(TB.campaign_records(spark, tables_dir))
    return AG.task_agreement(CR.counted_answers(N.accepted(parsed, N.QUARANTINE)))


def known_answer_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each campaign volunteer gives the answer that experts know. Which answers get confused is
    delivered as a second Parquet folder beside the returned one."""
    parsed = N.parse_records(TB.campaign_records(spark, tables_dir))
    found = AG.known_answer_accuracy(N.accepted(parsed, N.QUARANTINE))
    root = scratch_path(spark, "known-answers")
    found.given.write.parquet(f"{root}/given")
    found.volunteers.write.parquet(f"{root}/volunteers")
    return spark.read.schema(found.volunteers.schema).parquet(f"{root}/volunteers")


# --- message stream ------------------------------------------------------------------------


def jdbc_classifications_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen raw columns of every record, read from the database snapshot in parallel splits."""
    return TB.records(spark, tables_dir)


def _busiest_messages(spark: SparkSession, tables_dir: str) -> int | None:
    """The project with the most messages (smallest id on ties); damaged messages don't count."""
    project = F.get_json_object("value", "$.project_id").try_cast("bigint")
    messages = TB.messages(spark, tables_dir).where(F.col("topic") == CLASSIFICATION_TOPIC)
    return busiest_project(messages.select(project.alias("project_id")).where("project_id is not null"))
