"""Encoding, decoding and token files against the libraries. Texts are made up."""

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from shopstar.llm import bpe, token_files

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["a", " ", "  ", "\n", "é", " ", "　", "漢", "🙂", "'s", "'ll", "9", "ing", " ", "\x1c", "$", "<|endoftext|>", "́"]


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts() -> list:
    pick = random.Random(7)
    return [None, "", " ", "x" * 5000, "word " * 3000] + ["".join(pick.choice(PARTS) for _ in range(pick.randrange(40))) for _ in range(400)]


@pytest.fixture(scope="module")
def ranked() -> str:
    return bpe.tokenizer_from_ranks(bpe.read_ranks(file("byte_bpe_50k.tiktoken")))


def test_round_trip_gives_the_same_ids_as_by_ranks(documents, ranked):
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(file("byte_bpe_50k.tiktoken")), special_tokens={})
    rows = {r.doc_id: r for r in bpe.decode_ids(bpe.encode_texts(documents(texts()), ranked), ranked).collect()}
    for k, text in enumerate(texts()):
        assert np.frombuffer(rows[k].ids, "<u4").tolist() == encoding.encode_ordinary(text or "")
        assert bytes(rows[k].decoded) == (text or "").encode()


def test_token_starts_name_characters(documents, ranked):
    (row,) = bpe.encode_texts(documents(["aé 🙂b"]), ranked, offsets=True).collect()
    sizes = bpe.codec(ranked).sizes[np.frombuffer(row.ids, "<u4")]
    char_of_byte = [k for k, c in enumerate("aé 🙂b") for _ in c.encode()]
    assert row.token_starts == [char_of_byte[at] for at in np.cumsum(sizes) - sizes]


def test_split_characters_survive_decoding_in_parts(ranked):
    coder = bpe.codec(ranked)
    ids = np.array([coder.tokenizer.token_to_id(c) for c in map(bpe.byte_characters().get, "🙂".encode())])
    assert coder.decode(ids[:2]).tobytes() + coder.decode(ids[2:]).tobytes() == "🙂".encode()


def test_token_files(spark, documents, scratch):
    library = Tokenizer.from_file(file("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    folder = f"file://{scratch}/tokens"
    token_files.write_token_files(documents(texts()), folder, bpe.tokenizer_from_file(file("byte_bpe_50k.json")), end_id=2)
    rows = token_files.read_token_files(spark, folder).orderBy("doc_id").collect()
    start = 0
    assert [r.doc_id for r in rows] == list(range(len(texts())))
    for row, text in zip(rows, texts()):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [2]
        assert row.start == start
        start += len(ids)
    keys = spark.createDataFrame([(3,), (7,), (7,), (10**9,), (-5,), (None,)], "key long")
    asked = token_files.read_token_files(spark, folder, keys).collect()
    assert sorted((r.doc_id, r.start, bytes(r.ids)) for r in asked) == [(k, rows[k].start, bytes(rows[k].ids)) for k in (3, 7)]


def test_token_files_with_repeated_and_null_keys(spark, scratch):
    docs = spark.createDataFrame([(5, "a"), (None, "b"), (5, "a b"), (1, None)], "doc_id long, text string")
    tokenizer = bpe.tokenizer_from_file(file("byte_bpe_50k.json"))
    token_files.write_token_files(docs, f"{scratch}/t", tokenizer, end_id=2)
    assert sorted((r.doc_id or 0, len(r.ids) // 4) for r in token_files.read_token_files(spark, f"{scratch}/t").collect()) == [(0, 2), (1, 1), (5, 2), (5, 3)]
    both = token_files.read_token_files(spark, f"{scratch}/t", spark.createDataFrame([(5,)], "key long")).collect()
    assert sorted(len(r.ids) // 4 for r in both) == [2, 3]
    token_files.write_token_files(docs.limit(0), f"{scratch}/none", tokenizer, end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/none").collect() == []


def test_key_index_is_minimal_and_knows_strangers():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 50_000))
    index = token_files.KeyIndex.build(keys, np.arange(len(keys)))
    assert sorted(index._slots(keys)) == list(range(len(keys)))
    assert (index.find(keys) == np.arange(len(keys))).all()
    assert (index.find(keys + 1) < 0).mean() > 0.999
