"""Latest-version merge against a brute-force reduction; label lookups and clean-up."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

import model as M
from crowdsift.functions import text as X


def _brute_force(rows):
    best = {}
    for r in rows:
        key = (r["updated_at"], r["_source_rank"], r["_msg_time"] is not None, r["_msg_time"] or 0,
               r["_kafka_partition"] if r["_kafka_partition"] is not None else -1,
               r["_kafka_offset"] if r["_kafka_offset"] is not None else -1)
        if r["id"] not in best or key > best[r["id"]][0]:
            best[r["id"]] = (key, r)
    return {k: v[1] for k, v in best.items()}


@pytest.mark.parametrize(
    "raw,clean",
    [
        ("a\n   |b", "a b"),
        ("  |a", "a"),
        ("a|b", "a|b"),
        ("||a", "|a"),
        ("a\n\n |b", "a  b"),
        ("a\n b", "a  b"),
        ("a\r\n |b", "a\r b"),
        (" Grey ", " Grey "),
        ("x\f\t|y", "x\fy"),
    ],
)
def test_clean_label(spark, raw, clean):
    got = spark.createDataFrame([(raw,)], "s string").select(X.clean_label(F.col("s")).alias("c")).first().c
    assert got == clean == M.clean_label(raw)
