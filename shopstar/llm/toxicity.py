"""Toxicity scorer on hashed character runs, for texts of any language.

It is trained on a bounded sample of labelled documents. The runs that tell toxic
from other texts best are kept, and a logistic model weighs how densely each
stands in a text. A list of English insults has one vote beside them. Without
labels of both kinds, texts with two insults or more serve as the toxic ones.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm import words as w
from shopstar.llm.batches import map_texts

INSULTS = (
    "bastard clown disgusting dumb idiot imbecile jerk loser moron pathetic scum scumbag stupid trash worthless"
).split()
#: Bytes in a run, and the number of hash values.
RUN, BUCKETS = 6, 1 << 16
#: A-Z as a-z, control characters as blanks.
PLAIN = np.array([32 if c < 33 else c | 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


@dataclass(frozen=True)
class ToxicityTraining:
    #: The scorer is fitted on about this many documents, chosen by id hash, and
    #: never on more than twice as many.
    sample: int = 6000
    #: Runs the scorer looks for.
    runs: int = 512
    steps: int = 400


@dataclass(frozen=True)
class Scorer:
    """Weights of the chosen runs, then of the insult vote, then the base."""

    runs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.array([0.0, -30.0]))

    def score(self, texts: pa.Array, insults: np.ndarray) -> np.ndarray:
        """Probability of being toxic for each text."""
        data, offsets = w.text_bytes(texts)
        place = np.full(BUCKETS, -1)
        place[self.runs] = np.arange(len(self.runs))
        found = place[_runs(data)]
        at = np.flatnonzero(found >= 0)
        text = np.searchsorted(offsets, at, "right") - 1
        inside = at + RUN <= offsets[text + 1]
        seen, count = np.unique(text[inside] * (len(self.runs) + 1) + found[at[inside]], return_counts=True)
        text, run = np.divmod(seen, len(self.runs) + 1)
        total = np.bincount(text, _density(count, np.diff(offsets)[text]) * self.weights[run], len(texts))
        return 1 / (1 + np.exp(-np.clip(total + _vote(insults) * self.weights[-2] + self.weights[-1], -30, 30)))


def _runs(data: np.ndarray) -> np.ndarray:
    """The hash of the run that begins at each byte."""
    data = PLAIN[data]
    runs = np.zeros(max(0, len(data) - RUN + 1), np.uint32)
    for k in range(RUN if len(runs) else 0):
        runs = runs * np.uint32(16777619) ^ data[k : k + len(runs)]
    return runs * np.uint32(2654435761) >> np.uint32(16)


def _density(count: np.ndarray, size: np.ndarray) -> np.ndarray:
    return np.minimum(3, 100 * count / (size + 100))


def _vote(insults: np.ndarray) -> np.ndarray:
    return np.minimum(insults, 2) / 2


def count_insults(texts: pa.Array) -> np.ndarray:
    insults = np.sort(w.split_words(pa.array([" ".join(INSULTS)], pa.large_string()), w.ALPHANUMERIC).hash)
    plain = w.split_words(texts, w.ALPHANUMERIC)
    return w.per_text(insults[np.minimum(np.searchsorted(insults, plain.hash), len(insults) - 1)] == plain.hash, plain)


def _counted(texts: pa.Array) -> list:
    """Size, insults, and the runs of each text with their counts."""
    data, offsets = w.text_bytes(texts)
    runs, found = _runs(data), []
    for a, b in zip(offsets[:-1], offsets[1:]):
        found.append(np.unique(runs[a : max(a, b - RUN + 1)], return_counts=True))
    return [np.diff(offsets), count_insults(texts), [r.astype("<u2").tobytes() for r, _ in found], [np.minimum(n, 65535).astype("<u2").tobytes() for _, n in found]]


def _share(rows: DataFrame, id_column: str, sample: int) -> DataFrame:
    share = int((1 << 30) * min(1.0, sample / max(1, rows.count())))
    return rows.where(F.pmod(F.xxhash64(id_column, F.lit("toxicity")), F.lit(1 << 30)) < share)


def _sample(docs: DataFrame, id_column: str, text_column: str, sample: int) -> list:
    counted = map_texts(docs, _counted, "size long, insults long, runs binary, counts binary", id_column, text_column)
    return counted.limit(2 * sample).collect()


def train_scorer(
    docs: DataFrame, labels: DataFrame | None = None, training: ToxicityTraining = ToxicityTraining(), id_column: str = "doc_id", text_column: str = "text"
) -> Scorer:
    """A scorer fitted to ``labels``, which has the documents' ids and ``toxic``,
    1 or 0. A document with several labels is toxic if one of them says so."""
    rows, toxic = [], np.zeros(0)
    if labels is not None:
        known = _share(labels.where("toxic is not null").groupBy(id_column).agg(F.max(F.col("toxic").cast("int")).alias("toxic")), id_column, training.sample)
        says = {r[0]: r[1] for r in known.limit(2 * training.sample).collect()}
        rows = _sample(docs.join(F.broadcast(known.select(id_column)), id_column, "left_semi"), id_column, text_column, training.sample)
        rows = [r for r in rows if r[0] in says]
        toxic = np.array([says[r[0]] for r in rows], float)
    if len(np.unique(toxic)) < 2:
        rows = _sample(_share(docs, id_column, training.sample), id_column, text_column, training.sample)
        toxic = np.array([r.insults >= 2 for r in rows], float)
    return fit(rows, toxic, training) if len(np.unique(toxic)) == 2 else Scorer()


def fit(rows: list, toxic: np.ndarray, training: ToxicityTraining) -> Scorer:
    runs = [np.frombuffer(r.runs, "<u2") for r in rows]
    held = np.zeros((2, BUCKETS))
    for label, found in zip(toxic.astype(int), runs):
        held[label, found] += 1
    n = np.array([(toxic == 0).sum(), (toxic == 1).sum()])
    share = held.sum(axis=0) / len(rows)
    # how far the shares of toxic and other texts that hold a run differ, in standard errors
    apart = (held[1] / n[1] - held[0] / n[0]) / np.sqrt(share * (1 - share) * (1 / n).sum() + 1e-9)
    chosen = np.argsort(-apart, kind="stable")[: training.runs]
    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))

    inputs = np.zeros((len(rows), len(chosen) + 2), np.float32)
    for k, (row, found) in enumerate(zip(rows, runs)):
        hit = place[found] >= 0
        inputs[k, place[found[hit]]] = _density(np.frombuffer(row.counts, "<u2")[hit], row.size)
    inputs[:, -2] = _vote(np.array([r.insults for r in rows]))
    inputs[:, -1] = 1
    balance = np.where(toxic == 1, len(rows) / n[1], len(rows) / n[0]) / 2
    weights, speed = np.zeros(inputs.shape[1]), np.zeros(inputs.shape[1])
    for _ in range(training.steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        speed = 0.9 * speed - (inputs.T @ (balance * (chance - toxic)) / len(rows) + 1e-4 * weights)
        weights += 0.3 * speed
    return Scorer(chosen, weights)
