"""Duplicate search against brute force. Texts are made up from few words."""

import random
import re

import pytest

from shopstar.llm import near_duplicates, substring_duplicates

PLAIN = r"[^\x20\x09-\x0D]+"


def corpus(seed: int, copies: int) -> list:
    """Texts, exact copies, edited copies, a large family of edited copies, and odd rows."""
    pick = random.Random(seed)
    word = lambda: pick.choice("abcdefghijklmnopqrstuvwxyz") + pick.choice("aeiou") + pick.choice("nrst")
    texts = [" ".join(word() for _ in range(pick.randrange(1, 120))) for _ in range(60)]
    for _ in range(60):
        words = pick.choice(texts).split()
        for _ in range(pick.randrange(4)):
            words[pick.randrange(len(words))] = word()
        texts.append(" ".join(words))
    family = [word() for _ in range(100)]
    for _ in range(copies):
        words = list(family)
        for _ in range(3):
            words[pick.randrange(100)] = word()
        texts.append("\n".join(words))
    texts += [None, "", " \t", "one", "One", "one two", "one two", texts[0].upper(), "x " * 200, "x " * 230]
    pick.shuffle(texts)
    return texts


def family_with_outliers(seed: int, members: int, outliers: int) -> list:
    """Members resemble each other; each outlier resembles only the member it was edited from."""
    pick = random.Random(seed)

    def edited(words, edits):
        words = list(words)
        for k in range(edits):
            words[pick.randrange(k * 120 // edits, (k + 1) * 120 // edits)] = f"n{pick.randrange(10**9)}"
        return words

    family = [edited([f"w{k}" for k in range(120)], 3) for _ in range(members)]
    return [" ".join(words) for words in family + [edited(pick.choice(family), 6) for _ in range(outliers)]]


@pytest.mark.parametrize("shingle, block, texts", [(2, 1 << 22, corpus(1, 60)), (5, 1 << 22, corpus(1, 60)), (2, 40_000, family_with_outliers(5, 900, 60))])
def test_near_duplicate_groups(documents, shingle, block, texts):
    sets = []
    for text in texts:
        words = re.findall(PLAIN, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set())
    group = list(range(len(texts)))

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    found = near_duplicates.near_duplicates(documents(texts), near_duplicates.Forest(shingle=shingle, block=block)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == [
        (k, len(sets[k]), root(k), root(k) == k) for k in range(len(texts))
    ]


def test_one_of_each_group_stays(documents, spark):
    long = " ".join(f"w{k}" for k in range(60))
    kept = near_duplicates.keep_one_of_each(documents([long, long + " end", "other text", None, "", long]))
    assert kept.columns == ["doc_id", "text", "n_words", "kept"]
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]
    odd = spark.createDataFrame([(None, long), (None, long), (3, long), (3, long)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates.near_duplicates(odd).collect()) == [(0, 0, True)] * 2 + [(3, 3, True)] * 2
    assert near_duplicates.near_duplicates(odd.limit(0)).collect() == []


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 102), (102, 101)], "a long, b long")
    found = {r.doc: r.component for r in near_duplicates.connected(links).collect()}
    assert found == {k: 0 for k in range(1, 41)} | {101: 100, 102: 100}


@pytest.mark.parametrize("index_words", [1 << 20, 300])
def test_repeated_passages(documents, index_words):
    texts = corpus(2, 20)
    passages = substring_duplicates.Passages(window=8, anchor=3, index_words=index_words)
    rows = {r.doc_id: r for r in substring_duplicates.remove_repeated_passages(documents(texts), passages).collect()}
    seen = set()
    for k, text in enumerate(texts):
        words, gone = re.findall(PLAIN, text or ""), set()
        for i in range(len(words) - 7):
            window = tuple(words[i : i + 8])
            if window in seen:
                gone.update(range(i, i + 8))
            seen.add(window)
        assert (rows[k].n_words, rows[k].n_removed) == (len(words), len(gone))
        assert rows[k].text == " ".join(x for i, x in enumerate(words) if i not in gone)
    assert len(rows) == len(texts)


def test_repeated_passages_of_rows_that_share_an_id(spark):
    long, short = " ".join(f"w{k}" for k in range(90)), " ".join(f"v{k}" for k in range(30))
    for shared in (None, 5):
        rows = [(shared, long), (shared, long), (shared, short), (shared, short), (9, f"{short} {long}")]
        found = substring_duplicates.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
        assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == sorted(
            [(shared or 0, n, gone) for n in (90, 30) for gone in (0, n)] + [(9, 120, 120)]
        )


def test_passage_index_finds_the_earliest_place():
    import numpy as np

    text = np.append(np.random.default_rng(3).integers(1, 4, 3000), 0)
    index = substring_duplicates.PassageIndex(text, 4, 5)
    starts = np.arange(len(text) - 6)
    first: dict = {}
    expected = [first.setdefault(tuple(text[s : s + 5]), s) for s in starts.tolist()]
    assert index.earliest(text, starts, 5).tolist() == expected


def test_no_documents(documents):
    assert substring_duplicates.remove_repeated_passages(documents(["x"]).limit(0)).collect() == []
