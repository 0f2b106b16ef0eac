"""The search for repetitive stretches against a plain comparison of all words and periods."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from kpiforge.llm import periods


def plain_runs(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(2 * period, shortest):
                found.setdefault((start, at - start + period), period)
            at += at == start
    return sorted((start, length, period) for (start, length), period in found.items())


def runs_of(words, shortest):
    numbers = {word: i + 1 for i, word in enumerate(dict.fromkeys(words))}
    runs = periods.find_runs(np.array([numbers[w] for w in words], np.uint64), shortest)
    return list(zip(runs.starts.tolist(), (runs.ends - runs.starts).tolist(), runs.periods.tolist()))


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_every_short_sequence_of_two_words(shortest):
    for size in range(11):
        for words in itertools.product("ab", repeat=size):
            assert runs_of(words, shortest) == plain_runs(words, shortest)


def test_nearly_periodic_roots():
    draw = random.Random(3)
    for _ in range(3000):
        period = draw.randint(2, 40)
        part = draw.randint(1, period)
        root = [draw.choice("ab") for _ in range(part)] * period
        root = root[:period]
        root[draw.randrange(period)] = draw.choice("abc")
        words = [*draw.choices("abd", k=draw.randint(0, 5)), *root, *root, *root[:draw.randint(0, 3)], "x", *root]
        assert runs_of(words, 12) == plain_runs(words, 12)


def test_odd_rows(spark):
    line = "one two three four"
    texts = {1: None, 2: "", 3: " \n\t ", 4: f"{line} {line}\n{line} end", 5: "ha " * 50_000, 6: "no repeats here",
             7: "é ü " * 12, 8: " ".join(str(i % 4999) for i in range(20_000)), 9: "x" * 300_000}
    rows = [(i, text, "kept out", 1) for i, text in texts.items()] + [(4, texts[4], "again", 2)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string, n_words int")
    found = {}
    for row in periods.repetitive_stretches(docs).collect():
        result = (row["n_words"], [tuple(run) for run in row["runs"]], row["collapsed"])
        assert found.setdefault(row["doc_id"], result) == result
    assert found[1] == found[2] == found[3] == (0, [], "")
    assert found[4] == (13, [(0, 12, 4)], f"{line} end")
    assert found[5] == (50_000, [(0, 50_000, 1)], "ha")
    assert found[6] == (3, [], "no repeats here")
    assert found[7] == (12, [(0, 12, 1)], "é ü")
    assert found[8][1] == [(0, 20_000, 4999)]
    assert found[9] == (1, [], "x" * 300_000)
    report = {row["doc_id"]: row for row in periods.run_report(docs).collect()}
    assert report[8][1:6] == (1, 0, 20_000, 4999, 4000)
    assert report[6][1:6] == (0, None, None, None, None)
    assert periods.run_report(docs.limit(0)).isEmpty()
