"""Corpus stages on documents made up here, with null and repeated ids."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, source string, text string"


def test_one_row_of_each_group_of_copies_stays_whatever_its_id(spark):
    rows = [
        (None, "a", "a text that nothing else is like"), (7, "a", "two rows share this id and text"),
        (7, "a", "two rows share this id and text"), (7, "a", "the same id over quite another story"),
        (None, "a", "copied once with and once without its id"), (9, "a", "copied once with and once without its id"),
        (None, "b", "copied twice and never given any id"), (None, "b", "copied twice and never given any id"),
    ]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[1], rows[3], rows[5], rows[6]])


def test_rows_that_share_an_id_are_mixed_one_by_one(spark):
    rows = [(5, "a", f"word{n}") for n in range(4)] + [(None, "a", f"other{n}") for n in range(4)]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), "")
    copies = Counter(map(tuple, mixed.collect()))
    # Half as much again as there is: each row once, and half of them once more.
    assert sum(copies.values()) == 12 and set(copies) == set(rows) and max(copies.values()) == 2
