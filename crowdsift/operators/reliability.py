"""How reliable volunteers are, and what is likely true, estimated from how they agree with each other.

Two estimates feed each other for a fixed number of rounds: a volunteer is as reliable as their answers
are likely, and an answer is as likely as those who gave it, and not another, are reliable. A round is two
joins and two sums over slim rows; only numbers per volunteer or per chosen value are stored between them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdsift.session import stored

ROUNDS = 10
QUESTION = ["workflow_id", "subject_id", "task"]


class Reliability(NamedTuple):
    """``volunteers``: user_id, answers and reliability. ``answers``: the probability of every value that
    anyone chose in a question (workflow_id, subject_id, task)."""

    volunteers: DataFrame
    answers: DataFrame


def estimate(counted: DataFrame, rounds: int = ROUNDS) -> Reliability:
    """Estimate from counted answers (workflow_id, subject_id, task, volunteer, value), one for each
    volunteer and question.

    At first a value is as likely as its share of a question's answers. Volunteers without a user_id take
    part but are not listed.
    """
    chosen = ["question", "value"]
    # Structs compare null tasks as equal, so questions can be joined by them.
    counted = stored(counted.select(F.struct(*QUESTION).alias("question"), "value", "volunteer"), "counted-answers")
    task = F.struct("question.workflow_id", "question.task")
    kinds = counted.groupBy(task.alias("of_task")).agg(F.count_distinct("value").alias("kinds"))

    votes = counted.groupBy(*chosen).agg(F.count(F.lit(1)).alias("votes"))
    votes = votes.withColumn("of_task", task).join(kinds, "of_task").drop("of_task")
    of_question = Window.partitionBy("question")
    values = stored(votes.withColumn("likely", F.col("votes") / F.sum("votes").over(of_question)), "answer-likelihood")
    for _ in range(rounds):
        given = counted.join(values.select(*chosen, "likely"), chosen)
        volunteers = stored(
            given.groupBy("volunteer").agg(
                F.count(F.lit(1)).alias("answers"),
                ((1 + F.sum("likely")) / (2 + F.count(F.lit(1)))).alias("reliability"),
            ),
            "volunteer-reliability",
        )
        # Volunteers who chose another value put the same factor into every weight but those of their own
        # value. Dividing it out leaves a product over those who chose the value, here as a sum of logs.
        odds = F.ln(F.col("reliability") / (1 - F.col("reliability")))
        backed = counted.join(volunteers.select("volunteer", odds.alias("odds")), "volunteer")
        backed = backed.groupBy(*chosen).agg(F.sum("odds").alias("odds"))
        weight = F.col("odds") + F.col("votes") * F.ln(F.greatest(F.col("kinds") - 1, F.lit(1)))
        weighed = values.select(*chosen, "votes", "kinds").join(backed, chosen).withColumn("weight", weight)
        raised = F.exp(F.col("weight") - F.max("weight").over(of_question))
        likely = weighed.withColumn("raised", raised).withColumn("likely", F.col("raised") / F.sum("raised").over(of_question))
        values = stored(likely.select(*chosen, "votes", "kinds", "likely"), "answer-likelihood")
    known = volunteers.where("volunteer.user_id is not null")
    return Reliability(
        known.select("volunteer.user_id", "answers", "reliability"),
        values.select("question.*", "value", F.col("likely").alias("probability")),
    )
