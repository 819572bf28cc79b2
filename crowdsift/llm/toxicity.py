"""Toxicity scores from weak supervision.

Many simple voters look at a text: each fires when some word is or begins with its pattern (a
whole insult, or the stem of a family of words), and one votes for "clean" when no pattern fires. The
patterns come from a fixed seed lexicon and from labelled texts, where they must be far more common
in toxic ones. A generative label model then estimates from the votes alone how accurate each voter
is and which voters say the same thing, and a linear classifier is trained on the posterior labels
that it gives to the texts.
"""

from __future__ import annotations

import heapq
import math
import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdsift.llm.common import labelled_sample

#: Insults that vote from the start, whatever the labelled texts hold.
SEED_LEXICON = ("idiot", "moron", "stupid", "scum", "trash", "loser", "worthless", "pathetic", "disgusting")

WORD = re.compile(r"[^\W\d_]+")
MIN_STEM, MAX_STEM = 3, 8


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each voter's pattern in the linear classifier, and its offset."""

    voters: dict[str, float]
    offset: float


def _patterns(word: str) -> list[str]:
    """What voters may match in a word: the whole word, marked by ``$``, and each shorter beginning."""
    return [word + "$", *(word[:n] for n in range(MIN_STEM, min(len(word) - 1, MAX_STEM) + 1))]


def _found(text: str) -> set[str]:
    """All patterns in a text, as strings that all texts share, since thousands are held at once."""
    return {sys.intern(pattern) for word in set(WORD.findall(text.lower())) for pattern in _patterns(word)}


def mine_voters(found: list[set[str]], labels: np.ndarray, most: int = 200, least: float = 8.0) -> list[str]:
    """Patterns that mark toxic texts, chosen one by one by the evidence that they add.

    The evidence of a pattern is the log-ratio of its shares in toxic and clean texts, summed over
    the toxic texts that have it. A text counts half as much after each voter that it has, so a
    word that only comes along with chosen voters, as in copies of one text, adds little.
    """
    holders: dict[str, list[int]] = defaultdict(list)
    clean: Counter = Counter()
    for i, (patterns, label) in enumerate(zip(found, labels, strict=True)):
        if label:
            for pattern in patterns:
                holders[pattern].append(i)
        else:
            clean.update(patterns)
    n_toxic, n_clean = int(labels.sum()) + 1, int((1 - labels).sum()) + 1
    worth, weight = np.ones(len(found)), {}
    for pattern, texts in holders.items():
        ratio = (len(texts) / n_toxic) / ((clean[pattern] + 0.5) / n_clean)
        # Three texts are the least that tell a pattern from a word that one text happens to hold; the
        # more texts have it, the purer it must be.
        if len(texts) >= 3 and ratio > min(50, 5 * len(texts)):
            weight[pattern] = math.log(ratio)
    queue = [(-weight[p] * len(holders[p]), len(p), p) for p in weight]
    heapq.heapify(queue)
    chosen: list[str] = []
    while queue and len(chosen) < most:
        _, size, pattern = heapq.heappop(queue)
        gain = weight[pattern] * worth[holders[pattern]].sum()
        if gain < least:
            continue
        if queue and gain < -queue[0][0]:
            heapq.heappush(queue, (-gain, size, pattern))
            continue
        chosen.append(pattern)
        worth[holders[pattern]] /= 2
    return chosen + [f"{word}$" for word in SEED_LEXICON if not any(p in chosen for p in _patterns(word))]


def label_model(votes: np.ndarray, rows: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior probability of "toxic" for each row of ``votes``, by expectation maximisation.

    A vote is 1 (toxic), -1 (clean) or 0 (abstains). Each voter has an accuracy, the chance that
    it is right where it votes. Voters whose votes still move together once the class is known
    share their weight, each by the sum of its correlations. Each row counts as often as ``rows`` says.
    """
    accuracy, weight = np.full(votes.shape[1], 0.85), np.ones(votes.shape[1])
    cast = rows @ np.abs(votes)
    for step in range(rounds):
        z = votes @ (weight * np.log(accuracy / (1 - accuracy)))
        posterior = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        toxic, clean = rows * posterior, rows * (1 - posterior)
        right = (votes > 0).T @ toxic + (votes < 0).T @ clean
        # Two imagined votes, nearly all right, keep rare voters from certainty; voters never lie.
        accuracy = np.clip((right + 1.7) / (cast + 2), 0.55, 0.99)
        if step == rounds // 2:
            share = np.outer(posterior, votes.T @ toxic / max(toxic.sum(), 1e-9))
            share += np.outer(1 - posterior, votes.T @ clean / max(clean.sum(), 1e-9))
            rest = votes - share
            mean = rows @ rest / rows.sum()
            spread = np.sqrt(rows @ (rest - mean) ** 2 / rows.sum()) + 0.01
            together = np.abs(rest.T @ (rest * rows[:, None]) / rows.sum()) / np.outer(spread, spread)
            weight = 1 / np.where(together > 0.5, together, 0).sum(axis=1).clip(1)
    return posterior


def fit(samples: list[tuple[str, int]], weights: tuple[float, float] = (1.0, 1.0)) -> ToxicityModel:
    """Train on (text, label) pairs. The labels choose the voters and are one more voter themselves,
    as they may be wrong too. ``weights`` is how much a clean and a toxic sample count."""
    found = [_found(text) for text, _ in samples]
    labels = np.array([label for _, label in samples], dtype=float)
    voters = mine_voters(found, labels)
    if labels.sum() == 0:
        return ToxicityModel({pattern: 6.0 for pattern in voters}, -3.0)
    rows = np.where(labels > 0, weights[1], weights[0])
    votes = np.array([[pattern in patterns for pattern in voters] for patterns in found], dtype=float)
    silent = -(votes.sum(axis=1) == 0).astype(float)
    target = label_model(np.column_stack([votes, silent, 2 * labels - 1]), rows)
    # Logistic regression on the posterior labels by Newton's method; the offset is hardly penalised.
    design, beta = np.column_stack([votes, np.ones(len(votes))]), np.zeros(len(voters) + 1)
    penalty = np.append(np.full(len(voters), 0.01), 1e-6)
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (rows * (p * (1 - p) + 1e-4))[:, None]).T @ design + np.diag(penalty)
        beta += np.linalg.solve(hessian, design.T @ (rows * (target - p)) - penalty * beta)
    return ToxicityModel(dict(zip(voters, map(float, beta), strict=False)), float(beta[-1]))


class _Scorer:
    """Scores texts, remembering for each word which voters it wakes."""

    #: Words remembered at once; the memory starts anew beyond, so it stays bounded.
    MEMORY = 300_000

    def __init__(self, model: ToxicityModel):
        self.model, self.known = model, {}

    def _voters(self, word: str) -> tuple[str, ...]:
        if len(self.known) >= self.MEMORY:
            self.known.clear()
        self.known[word] = woken = tuple(p for p in _patterns(word) if p in self.model.voters)
        return woken

    def __call__(self, text: str | None) -> float:
        known, awake = self.known, set()
        for word in set(WORD.findall((text or "").lower())):
            awake.update(known[word] if word in known else self._voters(word))
        z = self.model.offset + sum(self.model.voters[pattern] for pattern in awake)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; null and empty texts wake no voter and score the offset."""

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = _Scorer(model)
        for texts in batches:
            yield pd.Series([scorer(t) for t in texts], dtype="float64")

    return toxicity(text)


def train(docs: DataFrame, labels: DataFrame, keep: Column, rows_per_class: int = 3000) -> ToxicityModel:
    """Fit on at most ``rows_per_class`` documents of each class whose label row passes ``keep``.

    The samples of a class weigh as much as its share of all those label rows, so that scores don't
    depend on how many there are.
    """
    known = labels.where(keep & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    counts = {int(r["toxic"]): r["n"] for r in known.groupBy("toxic").agg(F.count_distinct("doc_id").alias("n")).collect()}
    sizes = [counts.get(label, 0) for label in (0, 1)]
    drawn = [min(n, rows_per_class) for n in sizes]
    mean = sum(sizes) / max(sum(drawn), 1)
    weights = tuple(n / d / mean if d else 1.0 for n, d in zip(sizes, drawn, strict=True))
    return fit(labelled_sample(docs, labels, "toxic", keep, rows_per_class), weights)
