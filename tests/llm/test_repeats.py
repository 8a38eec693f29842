"""Repeated passages against a count of every window of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from arrears.llm import repeats
from arrears.llm.repeats import drop_repeats
from arrears.llm.text import stage, text_session

SCHEMA = "doc_id long, text string, kept string, id double"


def plain(texts, window):
    """(words, removed words, text left) of each text."""
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[k : k + window]) for w in split for k in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = {j for k in range(len(w) - window + 1) if seen[tuple(w[k : k + window])] > 1 for j in range(k, k + window)}
        out.append((len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return out


def corpus(seed):
    """Texts that share passages of many lengths, among them copies, odd rows and repeated ids."""
    rng = random.Random(seed)
    passages = [" ".join(f"w{rng.randrange(400)}" for _ in range(rng.choice([5, 34, 35, 36, 50, 120]))) for _ in range(12)]
    texts = []
    for _ in range(60):
        parts = [" ".join(f"w{rng.randrange(400)}" for _ in range(rng.randrange(40))) if rng.random() < 0.5 else rng.choice(passages) for _ in range(rng.randrange(6))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(parts))
    texts += [None, "", " \n", "la " * 200, "la " * 34, texts[0], "x\xa0y \x0b" * 40, "x\xa0y \x0c" * 36, " ".join(texts) * 3]
    return [(None if k % 9 == 0 else k // 2, t) for k, t in enumerate(texts)] + [(7, "same row " * 20)] * 3


@pytest.mark.parametrize(("seed", "window"), [(1, 35), (2, 35), (3, 8), (4, 1)])
def test_removed_words_equal_a_count_of_every_window(spark, seed, window):
    text_session(spark)
    rows = corpus(seed)
    docs = spark.createDataFrame([(*r, "clash", 0.5) for r in rows], SCHEMA).repartition(4)
    got = Counter(tuple(r) for r in drop_repeats(docs, window).collect())
    assert got == Counter((r[0], *left) for r, left in zip(rows, plain([r[1] for r in rows], window)))


def test_an_empty_table_has_no_rows(spark):
    assert drop_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_no_table_that_grows_with_the_corpus_is_broadcast(spark, monkeypatch):
    joined = []
    monkeypatch.setattr(repeats, "stage", lambda df, purpose: joined.append(df) or stage(df, purpose))
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    docs = session.createDataFrame([(*r, "clash", 0.5) for r in corpus(5)], SCHEMA)
    joined.append(drop_repeats(docs, 8))
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in joined]
    assert any("SortMergeJoin" in p for p in plans)
    assert not any("BroadcastHashJoin" in p for p in plans)
