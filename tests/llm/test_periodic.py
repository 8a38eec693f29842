"""Periodic runs against a search of every period at every word."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arrears.llm.periodic import periodic_runs, run_report, runs_of, scan
from arrears.llm.text import text_session


def every_run(words, shortest):
    """All maximal runs, found by trying every period and dropping those that are not the smallest."""
    n, found = len(words), []
    for period in range(1, n // 3 + 1):
        start = 0
        for end in range(n - period + 1):
            if end == n - period or words[end] != words[end + period]:
                length = end - start + period
                if end > start and length >= max(shortest, 3 * period):
                    part = words[start : start + length]
                    if not any(part[q:] == part[:-q] for q in range(1, period)):
                        found.append((start, length, period))
                start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=80), st.integers(0, 20), st.integers(1, 12), st.sampled_from([3, 10, 24]))
def test_runs_equal_a_search_of_every_period(words, at, period, shortest):
    words = words[:at] + (words[at : at + period] * 30)[: len(words)] + words[at:]
    got = runs_of(np.array([*words, -1]), shortest)
    assert [tuple(map(int, r)) for r in got] == every_run(words, shortest)


def test_texts_of_a_batch_do_not_run_into_each_other():
    alone = scan(["x y " * 20], 24)
    together = scan(["x y " * 20, None, "x y " * 20, " \t\n", "x y " * 20], 24)
    assert together["starts"].map(list).tolist() == [[0], [], [0], [], [0]]
    assert together["collapsed"].tolist() == ["x y", "", "x y", "", "x y"] and alone["lengths"][0].tolist() == [40]


def test_a_million_equal_words_are_one_run():
    row = scan(["ha " * 1_000_000], 24).iloc[0]
    assert (row.starts.tolist(), row.lengths.tolist(), row.periods.tolist(), row.collapsed) == ([0], [1_000_000], [1], "ha")


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows; ``start`` and ``found`` clash with names of the result. Only ASCII white space divides words."""
    text_session(spark)
    rng = random.Random(3)
    mixed = " ".join(rng.choice("abcdefgh") for _ in range(50))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a\x0bb\x0cc " * 10), (4, "a\x0bb\x0cc " * 10), (None, "one two\xa0three " * 12), (6, mixed + " ho ho" * 15 + " " + mixed)]
    return spark.createDataFrame([(*r, "s", 1.0) for r in rows], "doc_id long, text string, start string, found double").repartition(3)


def test_report_on_odd_rows(spark, docs):
    rows = {(r.doc_id, r.n_runs): r for r in run_report(docs).collect()}
    assert set(rows) == {(1, 0), (2, 0), (3, 0), (4, 1), (None, 1), (6, 1)} and run_report(docs).count() == 7
    assert rows[1, 0].start is None and rows[1, 0].runs_sha256 == rows[1, 0].collapsed_sha256 == rows[2, 0].collapsed_sha256
    assert (rows[4, 1].start, rows[4, 1].length, rows[4, 1].period, rows[4, 1].exponent_milli) == (0, 30, 3, 10_000)
    assert (rows[None, 1].length, rows[None, 1].period) == (24, 2)
    assert (rows[6, 1].start, rows[6, 1].length, rows[6, 1].period) == (50, 30, 1)
    assert run_report(docs.limit(0)).collect() == []


def test_collapsed_text_keeps_the_first_period(spark, docs):
    left = [r.t for r in docs.where("doc_id = 4").select(periodic_runs("text")["collapsed"].alias("t")).collect()]
    assert left == ["a b c"] * 2
