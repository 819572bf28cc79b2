"""What volunteers agreed on about every subject, in the wording of the workflow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdsift.operators import crowd as CR
from crowdsift.operators import labels as L

RESULTS = T.StructType([
    T.StructField("workflow_id", T.LongType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("task", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("answer", T.StringType()),
    T.StructField("task_label", T.StringType()),
    T.StructField("answer_label", T.StringType()),
    T.StructField("votes", T.LongType()),
    T.StructField("voters", T.LongType()),
    T.StructField("share", T.DoubleType()),
])


def subject_results(ok: DataFrame, strings: DataFrame) -> DataFrame:
    """Per subject and task, the single-choice answers with most votes (all of them on a tie) and the species
    agreed on. ``strings`` has at most one row per workflow; labels that it lacks are empty text."""
    most = F.max("votes").over(Window.partitionBy("workflow_id", "subject_id", "task"))
    single = CR.subject_consensus(ok).withColumn("most", most).where("votes = most")
    survey = CR.survey_consensus(ok)
    copied = ["workflow_id", "subject_id", "task"]
    agreed = single.select(
        *copied, F.lit("single_choice").alias("kind"), F.col("value").cast("string").alias("answer"), "votes", "voters", "share"
    ).unionByName(
        survey.select(*copied, F.lit("survey").alias("kind"), F.col("choice").alias("answer"), "votes", F.col("reports").alias("voters"), "share")
    )
    worded = agreed.join(L.strings_for_join(strings), F.col("workflow_id") == F.col("wid"), "left")
    words, task, answer = F.col("strings"), F.col("task"), F.col("answer")
    answer_label = F.when(F.col("kind") == "survey", L.choice_label(words, task, answer)).otherwise(L.value_label(words, task, answer))
    labelled = worded.withColumns({"task_label": L.task_label(words, task), "answer_label": answer_label})
    return labelled.select(*(F.col(f.name).cast(f.dataType) for f in RESULTS.fields))
