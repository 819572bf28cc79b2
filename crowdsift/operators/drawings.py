"""What volunteers agree on when they draw: marks that lie close together become one feature.

Marks are sorted into cells so small that all marks of a cell are close to each other. A cell with marks
of enough volunteers needs no comparison inside. Only marks of neighbouring cells are compared, in blocks
of bounded size that stop at the first answer, so a crowded subject makes no list of all its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdsift.functions import payloads as P
from crowdsift.operators import crowd
from crowdsift.operators.components import components
from crowdsift.session import stored

#: Marks are close if their points lie at most this many pixels apart at every position.
DISTANCE = 10.0
VOLUNTEERS = 3
#: Side of a cell as a share of the distance, and how many cells apart the coordinates of close marks may be.
CELL = 0.7
REACH = 2
#: Marks of a cell that are compared together.
BLOCK = 256

_ALIKE = ["workflow_id", "subject_id", "task", "tool", "frame", "size"]


def marks(ok: DataFrame) -> DataFrame:
    """Every drawing mark with points, for each distinct subject of its record: ``alike``, which holds all
    that two marks must share to be compared; ``volunteer``; and ``points``."""
    drawn = F.filter("rows", lambda r: (r["kind"] == P.DRAWING) & (F.size(r["points"]) > 0))
    rows = crowd.by_subject(ok, F.explode(drawn).alias("row"))
    rows = rows.select("*", "row.task", "row.tool", "row.frame", F.size("row.points").alias("size"))
    points = F.transform("row.points", lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y")))
    return rows.select(F.struct(*_ALIKE).alias("alike"), "volunteer", points.alias("points"))


def _close(a: Column, b: Column, distance: float) -> Column:
    apart = F.zip_with(a, b, lambda p, q: (p["x"] - q["x"]) ** 2 + (p["y"] - q["y"]) ** 2)
    return F.forall(apart, lambda square: square <= distance**2)


def _blocks(spots: DataFrame) -> DataFrame:
    """The spots of each cell in lists of about BLOCK at most: alike, cell, spots."""
    sizes = spots.groupBy("alike", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("points", "volunteer"), F.col("blocks")).alias("block")
    listed = F.collect_list(F.struct("points", "volunteer")).alias("spots")
    return spots.join(sizes, ["alike", "cell"]).groupBy("alike", "cell", block).agg(listed)


def _neighbours(spots: DataFrame, others: DataFrame) -> DataFrame:
    """Blocks of ``spots`` with blocks of ``others`` from cells around theirs: alike, cell, spots,
    other_cell, others."""
    # Coordinates of close marks are at most REACH cells apart. The first point finds them, the rest sifts.
    around = F.array(*(F.lit(float(i)) for i in range(-REACH, REACH + 1)))
    here = _blocks(spots).withColumn("x", F.explode(F.transform(around, lambda i: F.col("cell")[0] + i)))
    here = here.withColumn("y", F.explode(F.transform(around, lambda i: F.col("cell")[1] + i)))
    x, y = F.col("cell")[0].alias("x"), F.col("cell")[1].alias("y")
    there = _blocks(others).select("alike", x, y, F.col("cell").alias("other_cell"), F.col("spots").alias("others"))
    near = F.forall(F.zip_with("cell", "other_cell", lambda a, b: F.abs(a - b)), lambda apart: apart <= REACH)
    return here.join(there, ["alike", "x", "y"]).where("cell != other_cell").where(near)


def consensus(marks: DataFrame, distance: float = DISTANCE, volunteers: int = VOLUNTEERS) -> DataFrame:
    """The features that volunteers agree on, from ``marks`` (alike, volunteer, points).

    A mark is confirmed if it and the marks close to it come from at least ``volunteers`` different ones. A
    feature is made of all confirmed marks that chains of close ones connect. Returns for each feature what
    its marks share, how many there are, how many volunteers drew them, and the mean of each point.
    """
    of_cell, spot = ["alike", "cell"], ["alike", "cell", "points", "volunteer"]
    # Marks of one cell differ by at most CELL times the distance in x and in y, so all of them are close.
    steps = F.flatten(F.transform("points", lambda p: F.array(p["x"], p["y"])))
    cell = F.transform(steps, lambda c: F.rint(c / (CELL * distance)) + 0.0)
    spots = stored(marks.withColumn("cell", cell).groupBy(*spot).agg(F.count(F.lit(1)).alias("marks")), "marks")

    people = spots.select(*of_cell, "volunteer").distinct()
    crowds = people.groupBy(*of_cell).agg((F.count(F.lit(1)) >= volunteers).alias("agreed"))
    spots = spots.join(crowds, of_cell)
    lone = spots.where("not agreed").drop("agreed")
    # Who is close to each mark of the other cells: volunteers in its own cell, who are few, and around it.
    # A block that holds enough volunteers settles the matter, so no more than that are listed.
    own = lone.join(people.withColumnRenamed("volunteer", "who"), of_cell).select(*spot, "who")
    met = _neighbours(lone, spots).select(*of_cell, F.explode("spots").alias("spot"), "others")
    near = F.filter("others", lambda o: _close(F.col("spot.points"), o["points"], distance))
    who = F.slice(F.array_distinct(F.transform(near, lambda o: o["volunteer"])), 1, volunteers)
    around = met.select(*of_cell, "spot.points", "spot.volunteer", F.explode(who).alias("who"))
    enough = own.unionByName(around).groupBy(*spot).agg(F.count_distinct("who").alias("n")).where(F.col("n") >= volunteers)
    confirmed = spots.where("agreed").drop("agreed").unionByName(lone.join(enough.select(*spot), spot, "left_semi"))
    confirmed = stored(confirmed, "confirmed-marks")

    # Confirmed marks of one cell belong together. Two cells do if any of their confirmed marks are close.
    any_close = F.exists("spots", lambda s: F.exists("others", lambda o: _close(s["points"], o["points"], distance)))
    pairs = _neighbours(confirmed, confirmed).where("cell < other_cell").where(any_close)
    found = components(pairs.select(F.struct(*of_cell).alias("a"), F.struct("alike", F.col("other_cell").alias("cell")).alias("b")))
    placed = confirmed.withColumn("node", F.struct(*of_cell)).join(found, "node", "left")
    placed = placed.withColumn("feature", F.coalesce("component", "node"))

    by_point = placed.select("feature", "volunteer", "marks", F.posexplode("points").alias("place", "point"))
    mean = [(F.sum(F.col(f"point.{c}") * F.col("marks")) / F.sum("marks")).alias(c) for c in ("x", "y")]
    counts = F.sum("marks").alias("marks"), F.count_distinct("volunteer").alias("volunteers")
    points = F.array_sort(F.collect_list(F.struct("place", "x", "y")))
    features = by_point.groupBy("feature", "place").agg(*counts, *mean).groupBy("feature").agg(
        F.max("marks").alias("marks"),
        F.max("volunteers").alias("volunteers"),
        F.transform(points, lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y"))).alias("points"),
    )
    return features.select("feature.alike.*", "marks", "volunteers", "points").drop("size")
