"""Searching many query vectors in a sharded table of vectors.

Vectors are dealt over shards of bounded size by a hash of their id, so copies of one vector, however
many, spread over all of them. Each shard becomes one row with a packed index. Queries are packed in
blocks, and every block visits every shard; the best results of each shard are merged by query.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdsift.llm.common import stored

QUERY_BLOCK = 2048


def usable(table: DataFrame, nonzero: bool = False) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can be compared.

    Vectors that are null, empty or hold null or non-finite components take no part, nor do vectors of
    another length than most have, nor zero vectors if ``nonzero``.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col("embedding").cast("array<double>")
    rows = table.select("vec_id", vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite)
    )
    if nonzero:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common["n"] if common else 0))


def _packed(rows: DataFrame, group: str, pack: Callable[[np.ndarray, np.ndarray], dict]) -> DataFrame:
    """One row for each group: the arrays that ``pack`` makes of its ids, in order, and its matrix."""

    def one(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("vec_id", kind="stable")
        content = pack(frame["vec_id"].to_numpy(np.int64), np.stack(frame["vector"].to_list()))
        return pd.DataFrame({group: [key[0]], "packed": [pickle.dumps(content, protocol=5)]})

    return rows.groupBy(group).applyInPandas(one, f"{group} int, packed binary")


def _spread(count: int, size: int) -> tuple[int, Column]:
    """How many groups of about ``size`` rows there are, and the one that a row is in."""
    groups = max(1, -(-count // size))
    return groups, F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")


def search(
    rows: DataFrame,
    is_query: Column,
    index: type,
    build: Callable[[np.ndarray, np.ndarray], object],
    find: Callable[[object, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]],
    k: int,
    shard_rows: int,
    score_type: str,
) -> DataFrame:
    """The ``k`` best rows for each row that ``is_query`` marks: query_id, rank, vec_id, score.

    ``build`` makes an ``index`` of one shard; ``find(index, query_ids, queries, k)`` returns query ids, row ids and
    scores of up to k rows of the shard for each query, without the query's own row. Equal scores rank
    by row id. Queries without candidates, and empty tables, give no rows.
    """
    rows = stored(rows, "vectors")
    shards, shard = _spread(rows.count(), shard_rows)
    indexes = stored(_packed(rows.withColumn("shard", shard), "shard", lambda *shard: vars(build(*shard))), "vector-index")
    queries = rows.where(is_query)
    _, block = _spread(queries.count(), QUERY_BLOCK)
    blocks = _packed(queries.withColumn("block", block), "block", lambda ids, matrix: {"ids": ids, "matrix": matrix})
    visits = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    met = visits.withColumnRenamed("packed", "queries").join(indexes.hint("shuffle_merge"), "shard")

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for packed, wanted in zip(frame["packed"], frame["queries"], strict=True):
                query_ids, ids, scores = find(index(**pickle.loads(packed)), *pickle.loads(wanted).values(), k)
                yield pd.DataFrame({"query_id": query_ids, "vec_id": ids, "score": scores})

    found = met.select("packed", "queries").mapInPandas(visit, f"query_id long, vec_id long, score {score_type}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
