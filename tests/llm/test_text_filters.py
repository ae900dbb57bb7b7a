"""Repetition rules, benchmark search and licence scan against plain-Python
statements of what they count. All texts are made up for the test."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from shopstar.llm import decontaminate, licenses, queries, repetition
from shopstar.llm.words import ALPHANUMERIC, split_words

ODD = [None, "", "   \n\t", "one", "é" * 3000, "x " * 3000, "a b\r\nc\x0bd\x0ce", "İstanbul ſ K", "  word"]


def random_texts(seed: int, n: int = 60) -> list[str]:
    """Texts over few words, so that runs and lines repeat."""
    pick = random.Random(seed)
    words = ["MIT", "license", "Apache", "cc", "BY", "gnu", "general", "public", "é|", "#", "a", "b-c", "12"]
    return ["".join(pick.choice(words) + pick.choice([" ", " ", "\n", "-", "  "]) for _ in range(pick.randrange(80))) for _ in range(n)]


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))


def test_repetition_measures(documents):
    texts = ODD + random_texts(1)
    rows = {r.doc_id: r for r in repetition.repetition_report(documents(texts)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = Counter(line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        r = rows[k]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.n_dup_lines == sum(lines.values()) - len(lines)
        assert r.n_repeat_words == len(repeated)
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_readable_documents_stay_whole(documents):
    clean = "The quick brown fox jumps over the lazy dog while twelve grey geese watch from a frozen pond nearby."
    texts = [clean, clean + "\n" + clean, "buy now " * 50, "$$$ a ### b *** c %%% d &&& e <<< f >>> g", None]
    kept = repetition.keep_readable(documents(texts))
    assert kept.columns == ["doc_id", "text", "n_words", "kept"]
    assert [tuple(r) for r in kept.collect()] == [(0, clean, 0, "x")]


@pytest.mark.parametrize("block_chars", [10**6, 40])
def test_benchmark_passages(spark, documents, block_chars):
    texts = ODD + random_texts(2)
    items = [(k, text) for k, text in enumerate(random_texts(3, 8))] + [(100, "B C"), (101, None), (102, "é"), (100, "b c"), (None, "12 12 a")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    owners: dict = {}
    for item, text in items:
        words = alphanumeric(text)
        n = min(10, len(words))
        for i in range(len(words) - n + 1) if n else ():
            owners.setdefault(tuple(words[i : i + n]), set()).add("null" if item is None else str(item))
    found = decontaminate.find_passages(documents(texts), benchmark, block_chars=block_chars)
    rows = {r.doc_id: r for r in found.withColumn("n_hit", decontaminate.covered_words()).collect()}
    clean = {r.doc_id for r in decontaminate.drop_contaminated(documents(texts), benchmark, block_chars=10**6).collect()}
    for k, text in enumerate(texts):
        words, hit, names = alphanumeric(text), set(), set()
        for run, of in owners.items():
            for i in range(len(words) - len(run) + 1):
                if tuple(words[i : i + len(run)]) == run:
                    hit.update(range(i, i + len(run)))
                    names |= of
        assert (rows[k].n_words, rows[k].n_hit, rows[k]["items"]) == (len(words), len(hit), sorted(names))
        assert (k in clean) == (not hit)


def test_cut_passages_leaves_the_rest(spark, documents):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    cut = decontaminate.cut_passages(documents([f"Été, {passage.upper()}! End.", None, "clean"]), benchmark)
    assert {r.doc_id: r.text for r in cut.collect()} == {0: "Été, ! End.", 1: None, 2: "clean"}


def test_empty_tables(spark, documents):
    empty = documents(["x"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert repetition.repetition_report(empty).collect() == []
    assert licenses.scan_licenses(empty).collect() == []
    assert decontaminate.find_passages(empty, benchmark).collect() == []
    assert [r.spans for r in decontaminate.find_passages(documents(["a b"]), benchmark).collect()] == [[]]


def test_license_phrases(documents):
    texts = ODD + random_texts(4, 200)
    rows = {r.doc_id: r for r in licenses.scan_licenses(documents(texts)).collect()}
    for k, text in enumerate(texts):
        words = alphanumeric(text)
        expected = sorted(
            (i, i + len(p.split()), label) for p, label in licenses.PHRASES.items()
            for i in range(len(words) - len(p.split()) + 1) if words[i : i + len(p.split())] == p.split()
        )
        assert [tuple(x) for x in rows[k].phrases] == expected
        assert rows[k].n_words == len(words)


def test_matching_statistics_are_the_longest_template_runs():
    lines = ["a b c a b d", "b c b c a", "c a a b"]
    automaton = licenses.LicenseAutomaton([(str(k), line) for k, line in enumerate(lines)], {"a b": "x"})
    from shopstar.llm import words as w

    number = {word: int(automaton.known.searchsorted(w.split_words(pa.array([word], pa.large_string()), w.ALPHANUMERIC).hash[0])) for word in "abcd"}
    pick = random.Random(5)
    text = [pick.choice("abcd") for _ in range(500)]
    inside = {tuple(line.split()[i:j]) for line in lines for i in range(7) for j in range(i + 1, 8)}
    for at, (_, length) in enumerate(automaton.statistics([number[x] for x in text]), 1):
        assert length == max(n for n in range(at + 1) if n == 0 or tuple(text[at - n : at]) in inside)


def test_template_runs_match_every_pair_of_places():
    pick = random.Random(9)
    for _ in range(300):
        lines = [[pick.choice("abc") for _ in range(pick.randint(1, 12))] for _ in range(4)]
        text = [pick.choice("abc") for _ in range(5)] + pick.choice(lines) + pick.choice(lines)
        automaton = licenses.LicenseAutomaton([(str(k), " ".join(line)) for k, line in enumerate(lines)], {})
        words = split_words(pa.array([" ".join(text)], pa.large_string()), ALPHANUMERIC)
        found = sorted(run for first, line in automaton.runs(words) for run in automaton.scan(first, line)[1])
        expected = []
        for k, line in enumerate(lines):
            for i in range(len(line)):
                for j in range(len(text)):
                    if line[i] == text[j] and (not i or not j or line[i - 1] != text[j - 1]):
                        n = next((n for n in range(len(text)) if line[i + n : i + n + 1] != text[j + n : j + n + 1] or i + n == len(line)), 0)
                        if n >= max(2, min(automaton.MIN_RUN, len(line))):
                            expected.append((k, i, j, n))
        assert [run for run in found if run[3] > 1] == sorted(expected)


def test_a_quoted_template_is_found_beside_others(documents):
    templates = [("short", "one two three four five six"), ("long", "zero two three four five six seven eight nine ten eleven twelve")]
    (row,) = licenses.scan_licenses(documents(["see one two three four five six seven eight"]), templates, {}).collect()
    assert [(s.label, s.start, s.end, s.cover) for s in row.spans] == [("short", 1, 7, 1.0)]


def test_quoted_license_is_one_span(documents):
    grant = dict(licenses.TEMPLATES[:1])["mit"]
    edited = grant.replace("including without limitation", "including, but not limited to,").replace("sublicense", "lease")
    (row,) = licenses.scan_licenses(documents(["Some words first. " + edited + " and more words"])).collect()
    assert [s.label for s in row.spans] == ["mit"]
    assert row.spans[0].start == 3 and row.spans[0].cover > 0.8


def test_license_query_columns(spark, tmp_path, documents):
    documents(["Released under the MIT License.", "nothing here"]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in queries.license_scan(spark, str(tmp_path)).collect()}
    assert (rows[0].n_base, rows[0].first_word, rows[0].labels, rows[0].score) == (1, 3, "mit", 1.0)
    assert (rows[1].n_base, rows[1].first_word, rows[1].labels, rows[1].score) == (0, None, "", 0.0)


def test_benchmark_size_does_not_change_the_rows(spark):
    items = [" ".join(f"{name}{k}" for k in range(12)) for name in "ab"]
    benchmark = spark.createDataFrame([("a", items[0]), ("b", items[1])], "item_id string, text string")
    docs = spark.createDataFrame([(None, items[0]), (None, "x " + items[1]), (1, items[0]), (1, "y")], "doc_id long, text string")
    rows = lambda **size: sorted((r.doc_id or 0, r.n_words, r["items"], sorted(r.spans)) for r in decontaminate.find_passages(docs, benchmark, **size).collect())
    assert rows(block_chars=10) == rows()
    assert len(rows()) == 4
