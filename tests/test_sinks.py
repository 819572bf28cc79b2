"""Round trips through CSV and the Avro warehouse, and the layout of what is written."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest

from crowdsift import schemas as S
from crowdsift.sources import avro as A


def _freeze(v):
    if isinstance(v, (list, tuple)):
        return tuple(_freeze(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _freeze(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _freeze(tuple(v))
    return v


def _multiset(df):
    return Counter(_freeze(tuple(r)) for r in df.collect())


def test_empty_table_reads_with_schema(spark, tmp_folder):
    root = os.path.join(tmp_folder, "empty")
    empty = spark.createDataFrame([], S.CLASSIFICATIONS)
    A.write_table(empty, A.table_path(root, A.CLASSIFICATIONS), "Classification")
    back = A.read_table(spark, A.table_path(root, A.CLASSIFICATIONS), S.CLASSIFICATIONS)
    assert back.count() == 0 and back.schema == S.CLASSIFICATIONS
