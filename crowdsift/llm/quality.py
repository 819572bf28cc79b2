"""Quality classifier by compression.

Two zstandard dictionaries are trained, one on texts labelled good and one on texts labelled bad.
A text that resembles the good ones compresses better with the good dictionary, so the difference
of the two compressed sizes, divided by the text's size, separates the classes. A logistic curve
fitted on labelled texts that trained neither dictionary turns it into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdsift.llm.common import labelled_sample

#: Texts are compressed in blocks of this many bytes, so that a long text is compared with the
#: dictionaries all the way through rather than with its own beginning.
BLOCK_BYTES = 1024
LEVEL = 3
#: Bytes of each compressed block that say nothing about its text.
FRAME_BYTES = 6


@dataclass(frozen=True)
class QualityModel:
    """Trained dictionaries, the logistic weights of the measures with the offset last, and the score of
    texts that have nothing to compress."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = ()
    empty: float = 0.5


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        dict_data=data, level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _measures(text: str, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> tuple[float, ...]:
    """What a text's compressed sizes say: how many bytes per byte the good dictionary saves over
    the bad one; the size that is left, which is tiny for endlessly repeated text; and how much
    chance a short text leaves in both."""
    data = text.encode("utf-8", "replace")
    size_good = size_bad = 0
    for start in range(0, len(data), BLOCK_BYTES):
        block = data[start : start + BLOCK_BYTES]
        size_good += len(good.compress(block)) - FRAME_BYTES
        size_bad += len(bad.compress(block)) - FRAME_BYTES
    n = max(1, len(data))
    return (size_bad - size_good) / n, size_good / n, 1 / math.sqrt(n)


def _dictionary(texts: list[str], size: int) -> bytes:
    """A dictionary of ``size`` bytes, or the joined texts themselves if they are too few to train on."""
    blocks = []
    for text in texts:
        data = text.encode("utf-8", "replace")
        blocks += [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    try:
        return zstandard.train_dictionary(size, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-size:] or b"\0" * 8


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-5, steps: int = 60) -> tuple[float, ...]:
    """Weights and offset of the penalised logistic fit of ``y`` on the columns of ``x``, by Newton's
    method; both classes weigh the same."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    design = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    weight = np.where(y == 1, 0.5 / (y == 1).mean(), 0.5 / (y == 0).mean())
    beta, ridge = np.zeros(design.shape[1]), penalty * len(y) + 0.02
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (weight * p * (1 - p))[:, None]).T @ design + ridge * np.eye(len(beta))
        beta += np.linalg.solve(hessian, design.T @ (weight * (y - p)) - ridge * beta)
    slopes = beta[:-1] / scale
    return (*map(float, slopes), float(beta[-1] - slopes @ mean))


def _empty_score(samples: list[tuple[str, int]]) -> float:
    """What the labels of empty texts say about them, both classes weighing the same; 0.5 if there are none."""
    labels = [label for _, label in samples]
    good, bad = ([text for text, label in samples if label == value].count("") / labels.count(value) for value in (1, 0))
    doubt = 1 / len(samples)
    return (good + doubt) / (good + bad + 2 * doubt)


def fit(samples: list[tuple[str, int]], dictionary_bytes: int = 112_640) -> QualityModel | None:
    """Train on (text, label) pairs, two thirds for the dictionaries and one third for the curve.
    None when a class has fewer than two texts to learn from."""
    train: dict[int, list[str]] = {0: [], 1: []}
    rest: list[tuple[str, int]] = []
    seen = {0: 0, 1: 0}
    for text, label in samples:
        if text:
            seen[label] += 1
            if seen[label] % 3 == 0:
                rest.append((text, label))
            else:
                train[label].append(text)
    if min(len(train[0]), len(train[1])) < 2:
        return None
    if len({label for _, label in rest}) < 2:
        rest = [(text, label) for label, texts in train.items() for text in texts]
    dictionaries = _dictionary(train[1], dictionary_bytes), _dictionary(train[0], dictionary_bytes)
    good, bad = map(_compressor, dictionaries)
    x = np.array([_measures(text, good, bad) for text, _ in rest])
    return QualityModel(*dictionaries, _logistic(x, np.array([label for _, label in rest])), _empty_score(samples))


def score(text: Column, model: QualityModel | None) -> Column:
    """Probability that a text is of good quality. Null and empty texts all get the score that labelled
    ones suggest. Without a model every text scores 0.5."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def compressed_quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        good, bad = _compressor(model.good), _compressor(model.bad)
        *slopes, offset = model.weights

        def probability(text: str | None) -> float:
            if not text:
                return model.empty
            z = sum(a * b for a, b in zip(slopes, _measures(text, good, bad), strict=True)) + offset
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))

        for texts in batches:
            yield pd.Series([probability(t) for t in texts], dtype="float64")

    return compressed_quality(text)


def train(docs: DataFrame, labels: DataFrame, keep: Column, rows_per_class: int = 1500) -> QualityModel | None:
    """Fit on at most ``rows_per_class`` documents of each class whose label row passes ``keep``. A null
    text counts as an empty one."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return fit(labelled_sample(docs, labels, "quality", keep, rows_per_class))
