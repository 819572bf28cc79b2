"""Whole input tables against the Python model: acceptance, rows, metadata, subject ids, export."""

from __future__ import annotations

import os

import pytest

import model as M
from crowdsift.operators import normalize as N
from crowdsift.sources import tables as TB

FOLDERS = ["sf0.01", "odd"]


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def test_quarantine_and_tables_partition_the_ids(spark, odd_dir):
    nz = N.normalize(TB.records(spark, odd_dir), on_error=N.QUARANTINE)
    accepted = {r.id for r in nz.classifications.select("id").collect()}
    rejected = {r.id for r in nz.rejected.select("id").collect()}
    everything = {r.id for r in TB.records(spark, odd_dir).select("id").collect()}
    assert accepted.isdisjoint(rejected)
    assert accepted | rejected == everything
    assert {r.id for r in nz.metadata.select("id").collect()} == accepted
    assert {r.id for r in nz.annotations.select("id").distinct().collect()} <= accepted
