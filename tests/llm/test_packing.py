"""Packing: whole documents of small sources, wanted mixtures over all windows, and large ids."""

from __future__ import annotations

import random
from collections import Counter

import pandas as pd
import pytest

from arrears.llm import jobs, packing, text
from arrears.llm.text import text_session

SCHEMA = "doc_id long, text string, source string"


def corpus(spark, sizes, seed=1):
    """Made-up documents of one-token words, in mixed order."""
    text_session(spark)
    rng = random.Random(seed)
    rows = [(0, "the " * rng.randrange(20, 400), s) for s, n in sizes.items() for _ in range(n)]
    rng.shuffle(rows)
    return spark.createDataFrame([(k, *r[1:]) for k, r in enumerate(rows)], SCHEMA).repartition(5)


@pytest.fixture
def small_segments(monkeypatch):
    monkeypatch.setattr(packing, "SEGMENT_SEQUENCES", 8)
    monkeypatch.setattr(packing, "WINDOW_SEQUENCES", 4)


def test_documents_of_a_small_source_are_cut_only_at_sequence_ends(spark, small_segments):
    rows = packing.pack(corpus(spark, {"big": 900, "tiny": 3}), jobs.vocabulary(), 2, sequence_tokens=512).collect()
    assert len({r.sequence_id >> 20 for r in rows}) > 20
    for r in rows:
        assert r.start == 0 or r.offset == 0
        assert r.start + r.length == r.doc_tokens or r.offset + r.length == 512
    padding = 512 * len({r.sequence_id for r in rows}) - sum(r.length for r in rows)
    assert padding < 0.1 * sum(r.length for r in rows)


def test_every_window_has_the_wanted_mixture(spark, small_segments):
    targets = {"a": 0.6, "b": 0.3, "c": 0.1}
    rows = packing.pack(corpus(spark, {"a": 300, "b": 600, "c": 300, "other": 50}), jobs.vocabulary(), 2, targets, 1024).collect()
    order = sorted(rows, key=lambda r: (r.sequence_id, r.offset))
    left, sent, seen = Counter(), Counter(), 0
    for r in order:
        left[r.source] += r.length
    total = Counter(left)
    # Up to the moment at which the first source runs dry, every window follows the targets.
    for r in order:
        sent[r.source] += r.length
        left[r.source] -= r.length
        seen += r.length
        if min(left[s] for s in targets) < 0.05 * total["a"]:
            break
        assert sent["other"] == 0
        # A source is never further from its share than one window and one document of credit.
        assert all(abs(sent[s] - t * seen) <= 4 * 1024 + 400 for s, t in targets.items()), (seen, sent)
    assert seen > 40_000


def test_ids_beside_a_null_come_back_unchanged(spark):
    text_session(spark)
    docs = spark.createDataFrame([(2**53 + 1, "a", "s"), (None, "b", None), (None, "b", None)], SCHEMA).coalesce(1)
    assert Counter(r.doc_id for r in packing.pack(docs, jobs.vocabulary(), 2).collect()) == {2**53 + 1: 1, None: 2}


def test_a_document_longer_than_a_segment_is_whole(spark, small_segments):
    text_session(spark)
    docs = spark.createDataFrame([(1, "the " * 9000, "s"), (2, "a", "s")], SCHEMA)
    rows = sorted(packing.pack(docs, jobs.vocabulary(), 2, sequence_tokens=256).where("doc_id = 1").collect(), key=lambda r: r.start)
    assert sum(r.length for r in rows) == 9001 == rows[0].doc_tokens
    assert all(a.start + a.length == b.start for a, b in zip(rows, rows[1:]))


def test_remembered_words_are_given_back_before_sequences_are_filled():
    text.encoder_for(jobs.vocabulary()).encode("some words")
    ids = b"\x01\0\0\0\x02\0\0\0"
    rows = pd.DataFrame([(0, 0.0, "s", "7", 0, 0, 2, ids)], columns=["segment", "due", "source", "doc_id", "begin", "start", "doc_tokens", "ids"])
    assert list(packing.pack_segment(rows, None, 4)["ids"]) == [ids]
    assert not text._ENCODERS
