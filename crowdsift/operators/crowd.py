"""How the crowd works and what it agrees on: activity by month, working sessions, answer shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdsift.functions import payloads as P
from crowdsift.functions import text as X
from crowdsift.functions import times as TM

_MINUTE = 60_000_000
_HOUR = 60 * _MINUTE


def project_activity(parsed: DataFrame) -> DataFrame:
    """Per project, workflow and month of creation: accepted and rejected records, annotations of each
    kind in the accepted ones, and distinct volunteers among all."""
    good = F.col("reason").isNull()
    kinds = {"single_choice": P.SINGLE, "multiple_choice": P.MULTIPLE, "survey": P.SURVEY, "drawing": P.DRAWING}

    def annotations(kind: str) -> Column:
        return F.sum(F.when(good, F.size(F.filter("rows", lambda r: r["kind"] == kind))).otherwise(0))

    return parsed.groupBy(
        "project_id", "workflow_id", F.trunc(F.col("created_at").cast("date"), "month").alias("month")
    ).agg(
        F.count_if(good).alias("accepted"),
        F.count_if(~good).alias("rejected"),
        *(annotations(kind).alias(name) for name, kind in kinds.items()),
        F.count_distinct("user_id").alias("volunteers"),
    )


def _seconds(interval: Column) -> Column:
    """A day-time interval in seconds, fractions included."""
    parts = {"DAY": 86_400, "HOUR": 3_600, "MINUTE": 60, "SECOND": 1}
    return sum((F.date_part(F.lit(part), interval).cast("double") * n for part, n in parts.items()), F.lit(0.0))


def _joined_spans(spans: DataFrame, gap_minutes: float, *keys: str | Column) -> DataFrame:
    """Spans (user_id, start, end, n) of the same keys that follow each other by at most the gap, as one."""
    ordered = Window.partitionBy("user_id", *keys).orderBy("start", "end")
    pause = _seconds(F.col("start") - F.lag("end").over(ordered))
    breaks = F.coalesce((pause > gap_minutes * 60).cast("int"), F.lit(0))
    numbered = spans.withColumn("_breaks", breaks).withColumn("_session", F.sum("_breaks").over(ordered))
    return numbered.groupBy("user_id", *keys, "_session").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n")
    )


def volunteer_sessions(records: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Each volunteer's classifications in sessions: within one, each follows the one before by at most
    the gap. Records without a volunteer are left out.

    Sessions are first built day by day and then joined over midnight, so even a volunteer with a large
    share of all records never has them sorted in one task.
    """
    known = records.where(F.col("user_id").isNotNull())
    single = known.select(
        "user_id", F.col("created_at").alias("start"), F.col("created_at").alias("end"), F.lit(1).cast("long").alias("n")
    )
    by_day = _joined_spans(single.withColumn("day", F.col("start").cast("date")), gap_minutes, "day")
    return _joined_spans(by_day.select("user_id", "start", "end", "n"), gap_minutes).select(
        "user_id",
        F.col("start").alias("session_start"),
        F.col("end").alias("session_end"),
        _seconds(F.col("end") - F.col("start")).alias("duration_seconds"),
        F.col("n").alias("classifications"),
    )


def volunteers_at_once(sessions: DataFrame) -> DataFrame:
    """For every hour with anyone at work: the greatest number of volunteers present at one moment, the
    first such moment, and how many were there at all. Sessions hold both their start and their end.

    A sweep over arrivals and departures, hour by hour. Within an hour each minute is swept by itself, on
    top of the sum of the minutes before it, so a busy hour is split over tasks.
    """
    micros = [F.timestamp_diff("MICROSECOND", TM.epoch(), F.col(f"session_{side}")).alias(side) for side in ("start", "end")]
    down = lambda time, unit: time - F.pmod(time, F.lit(unit))
    hours = F.sequence(down(F.col("start"), _HOUR), down(F.col("end"), _HOUR), F.lit(_HOUR))
    present = sessions.select("user_id", *micros).withColumn("hour", F.explode(hours))
    came = present.select("hour", F.greatest("start", "hour").alias("at"), F.lit(1).alias("came"), F.lit(0).alias("went"))
    went = present.where(F.col("end") < F.col("hour") + _HOUR).select(
        "hour", F.col("end").alias("at"), F.lit(0).alias("came"), F.lit(1).alias("went")
    )
    moments = came.unionByName(went).groupBy("hour", down(F.col("at"), _MINUTE).alias("minute"), "at").agg(
        F.sum("came").alias("came"), F.sum("went").alias("went")
    )
    change = F.col("came") - F.col("went")
    earlier = Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy("hour", "minute").agg(F.sum(change).alias("change")).select(
        "hour", "minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before")
    )
    # Whoever leaves at a moment is still there at that moment.
    so_far = F.sum(change).over(Window.partitionBy("hour", "minute").orderBy("at")) + F.col("went")
    counted = moments.withColumn("so_far", so_far).join(minutes, ["hour", "minute"])
    best = counted.groupBy("hour").agg(F.min(F.struct((-F.col("before") - F.col("so_far")).alias("less"), "at")).alias("best"))
    people = present.groupBy("hour").agg(F.count_distinct("user_id").alias("volunteers"))
    as_time = lambda time: F.timestamp_add("MICROSECOND", time, TM.epoch())
    return best.join(people, "hour").select(
        as_time(F.col("hour")).alias("hour"), (-F.col("best.less")).alias("peak"), as_time(F.col("best.at")).alias("peak_at"), "volunteers"
    )


def by_subject(records: DataFrame, *columns: str | Column) -> DataFrame:
    """One row for each distinct subject of a record: workflow_id, subject_id, volunteer and ``columns``.

    A record without a volunteer counts as one of its own. Records without subjects give nothing.
    """
    return records.select(
        "workflow_id",
        F.explode(F.array_distinct(X.split_subject_ids(F.col("subject_ids")))).alias("subject_id"),
        F.struct("user_id", F.when(F.col("user_id").isNull(), F.col("id")).alias("record")).alias("volunteer"),
        *columns,
    ).where("subject_id is not null")


def _rows_by_subject(ok: DataFrame, kind: str) -> DataFrame:
    """The annotation rows of one kind for each distinct subject of a record, with who gave them."""
    return by_subject(ok, "created_at", "id", F.filter("rows", lambda r: r["kind"] == kind).alias("rows"))


def single_answers(ok: DataFrame) -> DataFrame:
    """Every single-choice answer for each distinct subject of its record: workflow_id, subject_id, task,
    volunteer, created_at, id, annotation_index and value."""
    rows = _rows_by_subject(ok, P.SINGLE).select("*", F.explode("rows").alias("row")).drop("rows")
    return rows.select("*", "row.task", "row.annotation_index", "row.value").drop("row")


def counted_answers(ok: DataFrame) -> DataFrame:
    """The single-choice answers that count: a volunteer's first one to each task about a subject
    (workflow_id, subject_id, task, volunteer, value)."""
    first = F.min(F.struct("created_at", "id", "annotation_index", "value"))["value"]
    return single_answers(ok).groupBy("workflow_id", "subject_id", "task", "volunteer").agg(first.alias("value"))


def subject_consensus(ok: DataFrame) -> DataFrame:
    """Per workflow, subject and task, the share of volunteers that chose each single-choice answer.

    Only a volunteer's first answer to a task about a subject counts. Records without a volunteer each
    count as one of their own.
    """
    of = ["workflow_id", "subject_id", "task"]
    votes = counted_answers(ok).groupBy(*of, "value").agg(F.count(F.lit(1)).alias("votes"))
    voters = F.sum("votes").over(Window.partitionBy(*of))
    return votes.withColumn("voters", voters).withColumn("share", F.col("votes") / F.col("voters"))


def survey_consensus(ok: DataFrame) -> DataFrame:
    """Per workflow, subject and task, the species that volunteers agree on and what they say about them.

    A volunteer's first record with an identification is their report, with one vote for each distinct
    choice in it. As many choices are kept as the median report names (rounded up), those with most
    votes first. ``answers`` holds, for each question, the share of a choice's votes that give an answer.
    """
    of = ["workflow_id", "subject_id", "task"]
    rows = _rows_by_subject(ok, P.SURVEY)
    by_task = rows.select("*", F.explode(F.array_distinct(F.transform("rows", lambda r: r["task"]))).alias("task"))
    said = F.transform(
        F.filter("rows", lambda r: r["task"].eqNullSafe(F.col("task"))), lambda r: F.struct(r["choice"], r["answers"])
    )
    first = F.min_by(said, F.struct("created_at", "id")).alias("said")
    reports = by_task.groupBy(*of, "volunteer").agg(first)

    named = F.size(F.array_distinct(F.transform("said", lambda s: s["choice"])))
    tasks = reports.groupBy(*of).agg(F.count(F.lit(1)).alias("reports"), F.ceil(F.median(named)).alias("kept"))

    # A vote is counted as a row without a question, next to the answers that came with it.
    votes = reports.select(*of, "volunteer", F.inline("said").alias("choice", "answers"))
    answered = votes.select(*of, "volunteer", "choice", F.explode("answers").alias("question", "given"))
    answered = answered.withColumn("answer", F.explode("given")).drop("given").where("answer is not null")
    nothing = F.lit(None).cast("string")
    parts = votes.drop("answers").withColumns({"question": nothing, "answer": nothing}).unionByName(answered).distinct()
    counted = parts.groupBy(*of, "choice", "question", "answer").agg(F.count(F.lit(1)).alias("n"))
    is_vote = F.col("question").isNull()
    choices = counted.groupBy(*of, "choice").agg(
        F.max(F.when(is_vote, F.col("n"))).alias("votes"),
        F.collect_list(F.when(~is_vote, F.struct("question", "answer", "n"))).alias("given"),
    )

    def shares(question: Column) -> Column:
        given = F.filter("given", lambda g: g["question"] == question)
        return F.map_from_entries(F.transform(given, lambda g: F.struct(g["answer"], g["n"] / F.col("votes"))))

    questions = F.array_distinct(F.transform("given", lambda g: g["question"]))
    place = F.row_number().over(Window.partitionBy(*of).orderBy(F.desc("votes"), "choice"))
    ranked = choices.withColumn("rank", place).alias("c")
    same = [F.col(f"c.{name}").eqNullSafe(F.col(f"t.{name}")) for name in of]
    return ranked.join(tasks.alias("t"), same).where("rank <= kept").select(
        *(f"c.{name}" for name in of),
        "choice",
        "rank",
        "votes",
        "reports",
        (F.col("votes") / F.col("reports")).alias("share"),
        F.map_from_arrays(questions, F.transform(questions, shares)).alias("answers"),
    )
