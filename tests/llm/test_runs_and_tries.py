"""Periodic runs, SentencePiece ids and the conversation trie, each against a
plain-Python version over random made-up texts."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from shopstar.llm import conversation_trie, periodic_runs, pieces, queries


def runs_by_trial(words: list[str], least_words: int = 6, least_periods: int = 4) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            start = at - period
            if end > at and end - start >= max(least_words, least_periods * period):
                found.setdefault((start, end), period)
            at = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def random_text(source: random.Random) -> str:
    words: list[str] = []
    while len(words) < source.randint(0, 80):
        if source.random() < 0.5:
            words += [source.choice("abc") for _ in range(source.randint(1, 9))] * source.randint(1, 6)
        else:
            words.append(source.choice(["a", "b", "ü", "<s>"]))
    return source.choice(["", " ", "\n"]) + source.choice([" ", "\n", "\t "]).join(words)


def test_periodic_runs_match_trial_of_every_period(spark):
    source = random.Random(5)
    texts = {k: random_text(source) for k in range(300)} | {300: None, 301: " \n ", 302: "a " * 50_000}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, runs string").repartition(3)
    for row in periodic_runs.find_runs(docs).collect():
        words = (texts[row.doc_id] or "").split()
        runs = [(0, 50_000, 1)] if row.doc_id == 302 else runs_by_trial(words)
        assert row.n_words == len(words)
        assert [tuple(r) for r in row.runs] == runs
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row.text == " ".join(word for k, word in enumerate(words) if k not in gone)


def test_run_digest_names_the_run_that_repeats_most(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 4 + "c " * 6 + "d " * 6), (2, None), (3, "a b a b a b a b a")], "doc_id long, text string")
    first, none, odd = queries.run_digest(docs).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 9, 6, 1, 6000)
    assert first.runs_sha256 == hashlib.sha256(b"1,8,2\n9,6,1\n15,6,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"x a b c d").hexdigest()
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
    assert none.runs_sha256 == none.collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert odd.exponent_milli == 4500


def test_run_periods_must_repeat_enough(spark):
    with pytest.raises(ValueError):
        periodic_runs.find_runs(spark.createDataFrame([], "doc_id long, text string"), least_periods=2)


@pytest.fixture(scope="module")
def model() -> bytes:
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_match_the_library(spark, model):
    source = random.Random(6)
    parts = [" ", "  ", " ", "a", "the", "ing", "▁", "\n", "\t", "é", "日本", "😀", "</s>", "<0x0A>", "\x00", "　", "12"]
    texts = ["".join(source.choice(parts) for _ in range(source.randint(0, 14))) for _ in range(1500)] + [None, "", " ", "x" * 1_200_000 + " y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as ids", "2 as decoded").repartition(3)
    processor = SentencePieceProcessor(model_proto=model)
    rows = pieces.decode_ids(pieces.encode_texts(docs, model), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = processor.encode(texts[row.doc_id] or "") + [processor.eos_id()]
        assert row.ids == ids
        assert row.decoded == processor.decode(ids)


def test_pieces_of_no_documents(spark, model):
    assert pieces.encode_texts(spark.createDataFrame([], "doc_id long, text string"), model, end=False).count() == 0


def trie_by_hand(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(number)
    rows = set()
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = sorted(c for c in inside if len(conversations[c]) == len(node))
        rows.add((
            min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n for m in members if m) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return rows


@pytest.fixture
def many_shards(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_trie_matches_a_trie_built_by_hand(spark, many_shards):
    source = random.Random(7)
    turns = [("user", "hello"), ("user", "héllo"), ("assistant", "hello"), ("", ""), ("u", "serhello")]
    made = {k: [source.choice(turns[: source.randint(1, 5)]) for _ in range(source.randint(0, 5))] for k in range(-3, 150)}
    made |= {k: [turns[0]] * 3 for k in range(200, 300)}  # a conversation that very many share
    rows = [(k, d or None, role or None, text or None, 9) for k, conversation in made.items() for d, (role, text) in enumerate(conversation)]
    table = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", 9)], "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(k, 1) for k in made], "conv_id long, key int")
    found = conversation_trie.conversation_trie(table, ids).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == trie_by_hand(made)


def test_trie_of_nothing(spark):
    assert conversation_trie.conversation_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
