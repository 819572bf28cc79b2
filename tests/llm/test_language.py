"""Language identification: known cases, odd texts, and accuracy on documents held out from learning."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from crowdsift.llm import language, queries

ROWS = "doc_id long, text string, lang string, language string, bucket int, n long"
TEXTS = [
    ("the cat and the dog are in the house", "en"),
    ("this is what they thought of the other one", "en"),
    ("der hund und die katze sind in dem haus", "de"),
    ("das ist was sie über die andere dachten", "de"),
]


def documents(spark, texts):
    """Rows with some columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, text, lang, "x", 1, 2) for i, (text, lang) in enumerate(texts)], ROWS)


def predicted(spark, docs, model):
    found = docs.select("doc_id", language.predict(spark, F.col("text"), model).alias("found"))
    return {r.doc_id: tuple(r.found) for r in found.collect()}


def test_probabilities_match_a_plain_model(spark):
    docs = documents(spark, TEXTS + [("die katze", None), (None, "en")])
    model = language.train(docs, F.lit(True))
    counts = {lang: Counter() for lang in ("de", "en")}
    for text, lang in TEXTS:
        counts[lang].update(np.concatenate([b for _, b in language.ngrams([f" {text} "])]).tolist())
    plain = {}
    for lang, found in counts.items():
        total = found.total() + language.SMOOTHING * 2**language.BUCKET_BITS
        seen = np.concatenate([b for _, b in language.ngrams([" die katze "])]).tolist()
        plain[lang] = math.log(0.5) + sum(math.log((found[b] + language.SMOOTHING) / total) for b in seen)
    name, probability = predicted(spark, docs, model)[4]
    assert name == "de"
    assert math.isclose(probability, 1 / (1 + math.exp(plain["en"] - plain["de"])), rel_tol=1e-4)


def test_texts_without_letters_and_tables_without_languages(spark):
    odd = documents(spark, [(None, "en"), ("", "en"), (" 12 ²³ _%\n", "en"), ("THE House!", None), ("the house", "en"), ("the house", "en")])
    model = language.train(documents(spark, TEXTS), F.lit(True))
    found = predicted(spark, odd.unionByName(odd), model)
    assert [found[i] for i in range(3)] == [("und", 0.0)] * 3
    assert {found[i][0] for i in range(3, 6)} == {"en"} and found[3] == found[4] == found[5]
    assert language.train(odd.limit(0), F.lit(True)) is None and language.train(odd.where("lang is null"), F.lit(True)) is None
    assert set(predicted(spark, odd, None).values()) == {("und", 0.0)}
    assert predicted(spark, odd.limit(0), model) == {}


def test_many_languages_are_counted_in_bounded_memory(spark, monkeypatch):
    docs = documents(spark, [(f"word{i % 7} text", f"l{i % 9}") for i in range(90)]).coalesce(1)
    whole = language.train(docs, F.lit(True))
    monkeypatch.setattr(language, "LANGUAGES_AT_ONCE", 2)
    parts = language.train(docs, F.lit(True))
    assert parts.languages == whole.languages and np.array_equal(parts.buckets, whole.buckets)


def test_long_texts_are_read_to_the_end(monkeypatch):
    text = " " + "abc défg " * 50
    whole = Counter(np.concatenate([b for _, b in language.ngrams(["x", text])]).tolist())
    monkeypatch.setattr(language, "PIECE", 7)
    assert Counter(np.concatenate([b for _, b in language.ngrams(["x", text])]).tolist()) == whole


def test_held_out_documents_are_recognised(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    found = queries.languages(spark, mid_dir).where("held_out").join(docs.where("lang is not null"), "doc_id")
    total = found.count()
    assert total > 100 and found.where("lang = lang_pred").count() >= 0.98 * total
