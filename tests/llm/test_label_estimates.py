"""The label model on votes made up for the test from known chances."""

import random
from collections import Counter

import numpy as np
import pytest

from shopstar.llm.weak_quality import BAD, GOOD, NOTHING, estimate_labels

SHARE_GOOD = 0.8
#: Chance of each labeller to vote bad on a bad text, and good on a good one.
CATCHES = (0.7, 0.6, 0.5, 0.4, 0.65)
PRAISES = (0.9, 0.8, 0.6, 0.7, 0.5)


@pytest.fixture(scope="module")
def voted():
    pick = random.Random(8)
    rows = []
    for _ in range(40_000):
        good = pick.random() < SHARE_GOOD
        if good:
            votes = [GOOD if pick.random() < p else NOTHING for p in PRAISES]
        else:
            votes = [BAD if pick.random() < c else pick.choice((GOOD, NOTHING)) for c in CATCHES]
        rows.append(("".join(votes), good))
    return rows


def test_estimated_chances_are_the_known_ones(voted):
    _, rates = estimate_labels(Counter(votes for votes, _ in voted))
    assert rates[0, :, 2] == pytest.approx(np.array(CATCHES), abs=0.05)
    assert rates[1, :, 1] == pytest.approx(np.array(PRAISES), abs=0.05)
    assert (rates[1, :, 2] <= 0.001).all()


def test_posterior_labels_name_the_good_texts(voted):
    labels, _ = estimate_labels(Counter(votes for votes, _ in voted))
    right = sum((labels[votes] > 0.5) == good for votes, good in voted)
    assert right / len(voted) > 0.97
