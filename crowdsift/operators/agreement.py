"""How far volunteers can be trusted: agreement beyond chance, and accuracy where experts know the answer."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdsift.operators import crowd

QUESTION = ["workflow_id", "subject_id", "task"]


def task_agreement(counted: DataFrame) -> DataFrame:
    """Krippendorff's alpha of each workflow's single-choice tasks, from counted answers.

    Subjects are the units; those with fewer than two answers to a task are left out. ``observed`` and
    ``expected`` are the shares of answer pairs that differ within subjects and overall; alpha is null if all
    answers are the same.
    """
    of_subject = Window.partitionBy(*QUESTION)
    votes = counted.groupBy(*QUESTION, "value").agg(F.count(F.lit(1)).cast("double").alias("votes"))
    votes = votes.withColumn("answers", F.sum("votes").over(of_subject)).where("answers > 1")
    first = (F.row_number().over(of_subject.orderBy("value")) == 1).cast("long")
    differ = F.col("votes") * (F.col("answers") - F.col("votes")) / (F.col("answers") - 1)
    by_value = votes.withColumn("first", first).groupBy("workflow_id", "task", "value").agg(
        F.sum("first").alias("subjects"), F.sum("votes").alias("votes"), F.sum(differ).alias("differ")
    )
    n = F.sum("votes")
    of_task = by_value.groupBy("workflow_id", "task").agg(
        F.sum("subjects").alias("subjects"),
        n.cast("long").alias("answers"),
        (F.sum("differ") / n).alias("observed"),
        ((n * n - F.sum(F.col("votes") ** 2)) / (n * (n - 1))).alias("expected"),
    )
    return of_task.withColumn("alpha", F.when(F.col("expected") > 0, 1 - F.col("observed") / F.col("expected")))


class KnownAnswers(NamedTuple):
    """``volunteers``: user_id, answers, correct and accuracy. ``given``: how often each value was given where
    experts know another or the same one (workflow_id, task, known, value, answers)."""

    volunteers: DataFrame
    given: DataFrame


def known_answer_accuracy(ok: DataFrame) -> KnownAnswers:
    """Measure volunteers' counted answers against those in records marked as gold standard.

    A question has a known answer if all single-choice answers to it in such records are the same.
    """
    is_known = F.coalesce("gold_standard", F.lit(False))
    expert = crowd.single_answers(ok.where(is_known)).groupBy(F.struct(*QUESTION).alias("question"))
    known = expert.agg(F.min("value").alias("known"), F.max("value").alias("other")).where("known = other").drop("other")
    counted = crowd.counted_answers(ok.where(~is_known)).withColumn("question", F.struct(*QUESTION))
    judged = counted.join(known, "question")
    by_user = judged.where("volunteer.user_id is not null").groupBy(F.col("volunteer.user_id").alias("user_id"))
    volunteers = by_user.agg(F.count(F.lit(1)).alias("answers"), F.count_if(F.col("value") == F.col("known")).alias("correct"))
    given = judged.groupBy("workflow_id", "task", "known", "value").agg(F.count(F.lit(1)).alias("answers"))
    return KnownAnswers(volunteers.withColumn("accuracy", F.col("correct") / F.col("answers")), given)
