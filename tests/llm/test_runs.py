"""Runs of repeated words, against a search that tries every period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from crashlens.llm import queries, runs


def every_run(words, min_length, min_repeats):
    """(start, period, length) by comparing the words with themselves, shifted."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(min_length, min_repeats * period):
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted((start, period, length) for (start, length), period in found.items())


@pytest.mark.parametrize("min_length, min_repeats", [(2, 2), (6, 3), (6, 4)])
def test_runs_are_those_of_an_exhaustive_search(min_length, min_repeats):
    chance = random.Random(min_length + min_repeats)
    for _ in range(300):
        texts = []
        for _ in range(chance.randint(1, 5)):
            words = [chance.randrange(chance.choice([1, 2, 5])) for _ in range(chance.randint(0, 50))]
            period, place = chance.randint(1, 6), chance.randint(0, 50)
            texts.append([words[i] if i < place + period else words[place + (i - place) % period] for i in range(len(words))])
        counts = np.array([len(words) for words in texts])
        firsts = np.cumsum(counts) - counts
        start, length, period = runs.find_runs(np.array(sum(texts, []), np.int64), counts, min_length, min_repeats)
        want = [
            (first + start, period, length)
            for first, words in zip(firsts, texts) for start, period, length in every_run(words, min_length, min_repeats)
        ]
        assert list(zip(start, period, length)) == want


def test_long_run_of_one_word():
    start, length, period = runs.find_runs(np.zeros(300_000, np.int64), np.array([100_000, 200_000]))
    assert (start.tolist(), length.tolist(), period.tolist()) == ([0, 100_000], [100_000, 200_000], [1, 1])


def test_texts_are_written_without_their_repetition(spark):
    rows = [
        (1, " so\tit goes it goes it goes it goes  on\n", "x"),
        (2, "no no no no no no no no no no", "x"),  # five words, each holding a no-break space
        (None, "la " * 6, "x"),
        (None, "la " * 6, "x"),
        (5, None, None),
        (6, "", "x"),
        (7, " \n ", "x"),
    ]
    found = runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    got = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in found.collect()]
    assert sorted(got, key=repr) == sorted([
        (1, 10, [(1, 8, 2)], "so it goes on"),
        (2, 5, [], "no no no no no no no no no no"),
        (None, 6, [(0, 6, 1)], "la"), (None, 6, [(0, 6, 1)], "la"),
        (5, 0, [], ""), (6, 0, [], ""), (7, 0, [], ""),
    ], key=repr)


def test_run_that_repeats_most_often(spark):
    text = "a b a b a b a b x c c c c c c y d d d d d d"  # the second of two equally good runs is left
    row = queries.repeated_runs(spark.createDataFrame([(1, text), (2, "plain")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 9, 6, 1, 6000)
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None)


def test_empty_table(spark):
    assert queries.repeated_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
