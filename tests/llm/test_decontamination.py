"""Benchmark passages in documents, against a search of every window in every text."""

import random
import re

import numpy as np

from pingsmith.llm import decontamination as D

WORDS = "alpha beta gamma delta ölf 7 don t end".split()


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items, window):
    mine = words(text)
    hit, found = [False] * len(mine), set()
    for name, item in items:
        theirs = words(item)
        size = min(window, len(theirs))
        for i in range(len(theirs) - size + 1 if theirs else 0):
            for j in range(len(mine) - size + 1):
                if mine[j : j + size] == theirs[i : i + size]:
                    hit[j : j + size] = [True] * size
                    found |= {name} - {None}
    return len(mine), sum(hit), sorted(found)


def made_up(seed):
    """Random texts over few words, so that windows repeat, with odd rows among them."""
    chosen = random.Random(seed)
    text = lambda low, high: " ".join(chosen.choices(WORDS, k=chosen.randint(low, high)))
    items = [(str(i), text(1, 9)) for i in range(8)] + [("3", "Alpha, BETA!"), ("x", None), ("y", " .. "), (None, "end end end")]
    docs = [(i, text(0, 60)) for i in range(60)] + [(100, None), (101, ""), (5, "end-end'end"), (102, "ALPHA beta")]
    return docs, items


def test_equals_a_search_of_every_window(spark):
    docs, items = made_up(1)
    table = spark.createDataFrame([(i, t, "kept") for i, t in docs], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = D.contaminated_words(table, benchmark, window=4).collect()
    want = [(i, *expected(t, items, 4)) for i, t in docs]
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got) == sorted(want)
    for r in got:
        assert int(np.unpackbits(np.frombuffer(r.hits or b"", np.uint8)).sum()) == r.n_hit

    clean = D.without_contaminated(table, benchmark, window=4)
    assert clean.columns == table.columns
    assert sorted(map(repr, clean.collect())) == sorted(repr(r) for r in table.collect() if not expected(r.text, items, 4)[1])


def test_a_large_benchmark_is_searched_in_parts(spark, monkeypatch):
    docs, items = made_up(2)
    monkeypatch.setattr(D, "PART_BYTES", 60)
    table, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")
    got = D.contaminated_words(table, benchmark, window=4).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got) == sorted((i, *expected(t, items, 4)) for i, t in docs)


def test_longest_match_and_its_place(spark):
    docs = spark.createDataFrame([(1, "one two three four five"), (2, "zero one two three four five six nine"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "x one two three four five six seven"), (8, "nothing of this is there")], "item_id long, text string")
    got = [tuple(r) for r in D.longest_matches(docs, items, window=3).collect()]
    assert got == [("7", 6, 1, 2, 1)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert D.contaminated_words(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in D.contaminated_words(docs, items.limit(0)).collect()] == [0]
    assert D.longest_matches(docs, items.limit(0)).count() == 0


def test_suffixes_are_sorted():
    chosen = np.random.default_rng(3)
    for values, depth in ((2, 40), (300, 3), (1, 50)):
        row = chosen.integers(1, values + 1, 120)
        order = D.sorted_suffixes(row, depth)
        beginnings = [tuple(row[i : i + depth]) for i in order]
        assert sorted(order) == list(range(120)) and all(a <= b for a, b in zip(beginnings, beginnings[1:]))
