"""Quality classifier trained from heuristic labellers instead of hand labels.

Each labeller votes good, bad or nothing on a text. Expectation-maximisation over
the counts of all vote patterns in the corpus estimates how often each labeller
is right on good and on bad texts, and from that how likely each pattern is to
be good. These likelihoods train a logistic scorer on hashed byte pairs
and votes, which then scores every document. Toxic texts are found by a scorer of
their own.

Null and blank texts get the votes of an empty text and are scored like any
other. With no documents there is nothing to train and the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm import words as w
from shopstar.llm.batches import map_texts, written
from shopstar.llm.repetition import Limits, measure
from shopstar.llm.toxicity import Scorer, count_insults, train_scorer

#: A vote each on length, repeats, repeated lines, symbols, wordless tokens,
#: capitals, vocabulary and word size, in this order.
GOOD, BAD, NOTHING = "+", "-", "."


@dataclass(frozen=True)
class Training:
    #: Hashed byte pairs per text.
    buckets: int = 256
    #: The scorer is fitted on about this many texts, chosen by id hash, and never
    #: on more than twice as many.
    sample: int = 6000
    steps: int = 400
    #: Least probability of being good to be kept.
    threshold: float = 0.5
    #: Least probability of being toxic to be dropped.
    toxic: float = 0.5


def _votes(texts: pa.Array, words: w.Words) -> np.ndarray:
    """One column per labeller: 1 good, -1 bad, 0 nothing."""
    found = measure(texts, Limits())
    data, offsets = w.text_bytes(texts)
    n = np.maximum(found["n_words"], 1)
    in_text = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[offsets])
    letters = in_text((data | 32 >= 97) & (data | 32 <= 122))
    capitals = in_text((data >= 65) & (data <= 90)) / np.maximum(letters, 1)
    content = np.concatenate(([0], np.cumsum((w.ALPHANUMERIC != 0)[data], dtype=np.int64)))
    wordless = w.per_text(content[words.end] == content[words.start], words) / n
    distinct = np.array([len(np.unique(words.hash[a:b])) for a, b in zip(words.first[:-1], words.first[1:])]) / n
    size = found["word_chars"] / n
    judge = lambda good, bad: np.where(bad, -1, np.where(good, 1, 0))
    return np.stack(
        [
            judge(found["n_words"] >= 50, found["n_words"] < 3),
            judge(found["repeated_share"] < 0.1, found["repeated_share"] > 0.15),
            judge(found["n_dup_lines"] <= 5, found["n_dup_lines"] > 5),
            judge(found["n_symbols"] < 0.02 * n, found["n_symbols"] > 0.1 * n),
            judge(wordless < 0.05, wordless > 0.2),
            judge(capitals < 0.3, capitals > 0.6),
            judge(distinct > 0.3, (distinct < 0.1) & (found["n_words"] < 2000)),
            judge((size > 3) & (size < 12), (size < 2) | (size > 20)),
        ],
        axis=1,
    )


def _features(texts: pa.Array, training: Training, scorer: Scorer) -> list:
    words = w.split_words(texts, w.FOLDED)
    votes = _votes(texts, words)
    data, offsets = w.text_bytes(texts)
    pairs = (data[:-1].astype(np.uint32) << 8 | data[1:]) * np.uint32(2654435761) >> np.uint32(16) if len(data) > 1 else np.zeros(0, np.uint32)
    pairs %= training.buckets
    shares = [
        np.sqrt(np.bincount(pairs[a : max(a, b - 1)], minlength=training.buckets) / max(1, b - a)).astype("<f2").tobytes()
        for a, b in zip(offsets[:-1], offsets[1:])
    ]
    insults = count_insults(texts)
    return [["".join((NOTHING, GOOD, BAD)[v] for v in row) for row in votes], shares, insults, scorer.score(texts, insults)]


def estimate_labels(counts: dict[str, int], rounds: int = 200, false_alarms: float = 0.001) -> tuple[dict[str, float], np.ndarray]:
    """Probability of being good for each vote pattern, and each labeller's
    chance to vote (nothing, good, bad) on bad and on good texts.

    Starts from the guess that a text with any bad vote is bad. Labellers look
    for different faults, so most bad texts get one bad vote only; what tells
    them from good ones is that no labeller votes bad on more than a share of
    ``false_alarms`` of good texts."""
    patterns = list(counts)
    votes = np.array([[(NOTHING, GOOD, BAD).index(v) for v in p] for p in patterns])
    seen = np.array([counts[p] for p in patterns], float)
    chosen = np.eye(3)[votes]
    good = np.where((votes == 2).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        weight = np.stack((1 - good, good)) * seen
        rates = np.einsum("cp,plv->clv", weight, chosen) + 0.01
        rates /= rates.sum(axis=2, keepdims=True)
        rates[1, :, 2] = np.minimum(rates[1, :, 2], false_alarms)
        prior = (weight.sum(axis=1) + 1) / (seen.sum() + 2)
        chance = np.log(prior)[:, None] + np.einsum("plv,clv->cp", chosen, np.log(rates))
        good = 1 / (1 + np.exp(np.clip(chance[0] - chance[1], -500, 500)))
    return dict(zip(patterns, good)), rates


def _inputs(votes: list[str], shares: list[bytes]) -> np.ndarray:
    votes = np.array([[v == GOOD for v in p] + [v == BAD for v in p] for p in votes], np.float32).reshape(len(votes), -1)
    return np.hstack((np.frombuffer(b"".join(shares), "<f2").reshape(len(votes), -1).astype(np.float32), votes, np.ones((len(votes), 1), np.float32)))


def fit_scorer(inputs: np.ndarray, good: np.ndarray, steps: int) -> np.ndarray:
    """Weights of a logistic model for soft labels, both classes counting the same."""
    share = np.clip(good.mean(), 0.01, 0.99)
    balance = (good / share + (1 - good) / (1 - share)) / 2
    weights, speed = np.zeros(inputs.shape[1]), np.zeros(inputs.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        speed = 0.9 * speed - (inputs.T @ (balance * (chance - good)) / len(good) + 1e-4 * weights)
        weights += 0.5 * speed
    return weights


def score_quality(
    docs: DataFrame, training: Training = Training(), id_column: str = "doc_id", text_column: str = "text", labels: DataFrame | None = None
) -> DataFrame:
    """For every document ``quality``, its probability of being good text,
    ``n_insults``, ``toxicity``, its probability of being toxic, and ``kept``: good
    and not toxic. ``labels`` has ids and ``toxic`` for some documents."""
    scorer = train_scorer(docs, labels, id_column=id_column, text_column=text_column)
    features = "votes string, shares binary, n_insults long, toxicity double"
    table = written(map_texts(docs, lambda texts: _features(texts, training, scorer), features, id_column, text_column), "votes")
    counts = {r.votes: r["n"] for r in table.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()}  # at most 3 ** 8 patterns
    if not counts:
        return table.select(id_column, F.lit(0.0).alias("quality"), "n_insults", "toxicity", F.lit(False).alias("kept"))
    labels, _ = estimate_labels(counts)
    # a share of the ids by hash, so that tasks send the driver only what it uses
    share = int((1 << 30) * min(1.0, training.sample / sum(counts.values())))
    chosen = table.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 30)) < share) if share < 1 << 30 else table
    sample = chosen.select("votes", "shares").limit(2 * training.sample).collect() or table.select("votes", "shares").limit(1).collect()
    weights = fit_scorer(
        _inputs([r.votes for r in sample], [bytes(r.shares) for r in sample]), np.array([labels[r.votes] for r in sample]), training.steps
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                quality = 1 / (1 + np.exp(-_inputs(batch.column(1).to_pylist(), batch.column(2).to_pylist()) @ weights))
                kept = (quality >= training.threshold) & (batch.column(4).to_numpy() < training.toxic)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(quality, pa.float64()), batch.column(3), batch.column(4), pa.array(kept)],
                    [id_column, "quality", "n_insults", "toxicity", "kept"],
                )

    kind = table.schema[id_column].dataType.simpleString()
    result = f"{id_column} {kind}, quality double, n_insults long, toxicity double, kept boolean"
    return table.select(id_column, "votes", "shares", "n_insults", "toxicity").mapInArrow(run, result)
