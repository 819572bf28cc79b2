"""Language identification by multinomial naive Bayes over hashed character n-grams.

Every document with a known language counts towards the model. Each partition adds up its own n-gram
counts by language, so what is shuffled is a few numbers for each bucket rather than texts. The model is
one matrix, languages by buckets, of log-probabilities. It is broadcast once, and a batch of texts is
scored by looking its n-grams up in it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsift.llm.shingles import slices

#: Lengths of the n-grams, spaces around words included.
ORDERS = (2, 3, 4)
BUCKET_BITS = 16
#: Counts that every bucket starts with, so that an n-gram never seen in a language doesn't rule it out.
SMOOTHING = 0.5
UNDETERMINED = "und"
#: Characters looked at together, and languages counted together in a partition: both bound memory.
PIECE = 1 << 19
LANGUAGES_AT_ONCE = 64

_NOT_LETTERS = regex.compile(r"\P{L}+")


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of n-gram buckets (languages by buckets) and of the languages themselves."""

    languages: tuple[str, ...]
    buckets: np.ndarray
    prior: np.ndarray


def _words(text: str | None) -> str:
    """A text's words in lower case with one space around each; one space if it has no letter."""
    return _NOT_LETTERS.sub(" ", f" {text or ''} ").lower()


def ngrams(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The n-grams of ``texts``, a bounded number at a time: the place of the text in the list and the
    bucket of the n-gram.

    Long texts are cut in pieces. A piece goes on far enough to hold every n-gram that starts in it.
    """
    tail = max(ORDERS) - 1
    cut = [(i, text[at : at + PIECE + tail]) for i, text in enumerate(texts) for at in range(0, len(text), PIECE)]
    for part in slices([piece for _, piece in cut], PIECE):
        owners, pieces = zip(*cut[part], strict=True)
        letters = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.array([len(piece) for piece in pieces])
        place = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        left = np.repeat(lengths, lengths) - place
        owner = np.repeat(np.array(owners), lengths)
        value = np.zeros(len(letters), np.uint32)
        for order in range(1, max(ORDERS) + 1):
            # Each step takes in the letter that many places on; n-grams that would leave the piece are left out.
            value = (value[: len(letters) - order + 1] ^ letters[order - 1 :]) * np.uint32(0x9E3779B1)
            value ^= value >> np.uint32(15)
            if order in ORDERS:
                inside = (left[: len(value)] >= order) & (place[: len(value)] < PIECE)
                bucket = (value * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS)
                yield owner[: len(value)][inside], bucket[inside]


def _counts(known: DataFrame) -> DataFrame:
    """How often each n-gram bucket occurs in each language (lang, bucket, n); bucket -1 counts documents."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, np.ndarray] = defaultdict(lambda: np.zeros((1 << BUCKET_BITS) + 1, np.int64))

        def flushed() -> Iterator[pd.DataFrame]:
            for language, counts in found.items():
                used = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": language, "bucket": used - 1, "n": counts[used]})
            found.clear()

        for frame in frames:
            for language, rows in frame.groupby("lang"):
                if language not in found and len(found) == LANGUAGES_AT_ONCE:
                    yield from flushed()
                counts = found[language]
                counts[0] += len(rows)
                for _, buckets in ngrams([_words(text) for text in rows["text"]]):
                    counts[1:] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
        yield from flushed()

    parts = known.select("lang", "text").mapInPandas(count, "lang string, bucket int, n long")
    return parts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, keep: Column) -> LanguageModel | None:
    """Learn from every document that passes ``keep`` and has a text and a language (``text``, ``lang``).

    The driver gets at most 65,537 numbers for each language, however many documents there are. None
    if there is nothing to learn from.
    """
    counts = _counts(docs.where(keep & F.col("text").isNotNull() & F.col("lang").isNotNull())).toPandas()
    if counts.empty:
        return None
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), (1 << BUCKET_BITS) + 1))
    table[np.searchsorted(languages, counts["lang"]), counts["bucket"] + 1] = counts["n"]
    smoothed = table[:, 1:] + SMOOTHING
    likely = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(tuple(languages), likely, np.log(table[:, 0] / table[:, 0].sum()))


def classify(texts: Sequence[str | None], model: LanguageModel | None) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its probability; :func:`predict` tells the details."""
    words = [_words(text) for text in texts]
    if model is None or not len(texts):
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    total = np.repeat(model.prior[:, None], len(words), axis=1)
    for owner, bucket in ngrams(words):
        for of_language, sums in zip(model.buckets, total, strict=True):
            sums += np.bincount(owner, of_language[bucket], minlength=len(words))
    best = total.argmax(axis=0)
    probability = 1 / np.exp(total - total.max(axis=0)).sum(axis=0)
    lettered = np.array([text != " " for text in words])
    names = [model.languages[i] if known else UNDETERMINED for i, known in zip(best, lettered, strict=True)]
    return names, np.where(lettered, probability, 0.0)


def predict(spark: SparkSession, text: Column, model: LanguageModel | None) -> Column:
    """A text's language as struct<language string, probability double>.

    Texts that are null or have no letter are "und" with probability 0, and so is every text without a
    model. Languages that are equally likely go by name.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("language string, probability double")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, probability = classify(batch.tolist(), shared.value)
            yield pd.DataFrame({"language": names, "probability": probability})

    return language(text)
