"""Periodic runs of words: text in which one phrase repeats again and again.

Words arrive from left to right. As soon as a block of 2^k words is complete, a
catcher keeps its hash and watches the words appended after it: when the last
2^k words equal the block at a distance of 2^k to 2^(k+1) - 1, a square with
that period is caught. Every run of three or more periods holds such a block.
Caught squares grow to both sides as far as the period holds, so all squares of
one run merge into it. One array operation advances all catchers of a block
size over the words of a whole batch, in time n log n.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run holds at least this many periods. Fewer would not always hold a complete block.
PERIODS = 3
#: Lengths of the word sequences whose hashes are kept to extend a square.
STRIDES = (1, 8, 64, 512, 4096)

FOUND = "starts array<long>, lengths array<long>, periods array<long>, collapsed string"


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of sequences twice as long, from those of their halves."""
    h = left * np.uint64(0x9E3779B97F4A7C15) + right
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


def _caught(hashes: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of squares that the catchers of one block size report.

    ``hashes`` holds one hash per sequence of ``block`` words. Of neighbouring
    blocks that report the same period only the first is returned.
    """
    rows = -(-len(hashes) // block)
    words = np.zeros(rows * block, np.uint64)
    words[: len(hashes)] = hashes
    words = words.reshape(rows, block)
    same = words[1:] == words[:-1, :1]
    same[1:] &= ~same[:-1]
    row, column = np.nonzero(same)
    return row * block, column + block


def _extended(at: np.ndarray, period: np.ndarray, hashes: dict[int, np.ndarray], forward: bool) -> np.ndarray:
    """How far words keep equalling those one period later, from ``at`` to the right or to the left."""
    at = at.copy()
    for size in reversed(STRIDES):
        if size not in hashes:
            continue
        h, going = hashes[size], np.arange(len(at))
        while len(going):
            a = at[going] if forward else at[going] - size
            going, a = (x[(a >= 0) & (a + period[going] < len(h))] for x in (going, a))
            more = h[a] == h[a + period[going]]
            going = going[more]
            at[going] += size if forward else -size
    return at


def runs_of(words: np.ndarray, shortest: int, longest_text: int | None = None) -> np.ndarray:
    """Rows (start, length, period) of all maximal runs, by start and period.

    ``words`` holds one integer per word; texts of one batch are divided by
    integers that occur once. ``longest_text`` bounds the periods worth a look.
    """
    hashes, kept, found = _joined(words.astype(np.uint64), np.uint64(1)), {}, []
    longest, block = longest_text or len(words), 1
    while len(hashes):
        if block in STRIDES:
            kept[block] = hashes
        if PERIODS * block <= longest:
            found.append(_caught(hashes, block))
        elif block > STRIDES[-1] or block > longest:
            break
        hashes = _joined(hashes[:-block], hashes[block:])
        block *= 2
    if not found:
        return np.zeros((0, 3), np.int64)
    at, period = (np.concatenate(x) for x in zip(*found))
    start, end = _extended(at, period, kept, False), _extended(at, period, kept, True) + period
    runs = pd.DataFrame({"start": start, "length": end - start, "period": period})
    runs = runs[runs["length"] >= np.maximum(shortest, PERIODS * period)]
    # A run also shows multiples of its period; they cover the same words.
    return runs.groupby(["start", "length"], as_index=False)["period"].min().sort_values(["start", "period"]).to_numpy()


def scan(texts: Iterable[str | None], shortest: int) -> pd.DataFrame:
    """Runs and collapsed text of each text."""
    split = [(t or "").encode("utf-8", "replace").split() for t in texts]
    ids: dict[bytes, int] = defaultdict()
    ids.default_factory = ids.__len__
    sizes = np.array([len(w) + 1 for w in split], np.int64)
    firsts = np.cumsum(sizes) - sizes
    words = np.empty(sizes.sum(), np.int64)
    for k, (first, own) in enumerate(zip(firsts, split)):
        words[first : first + len(own)] = np.fromiter(map(ids.__getitem__, own), np.int64, len(own))
        words[first + len(own)] = -1 - k
    runs = runs_of(words, shortest, int(sizes.max(initial=0)))
    bounds = np.searchsorted(runs[:, 0], np.r_[firsts, len(words)])
    out = []
    for own, first, a, b in zip(split, firsts, bounds, bounds[1:]):
        starts, lengths, periods = (runs[a:b] - (first, 0, 0)).T
        if b > a:
            dropped = np.zeros(len(own) + 1, np.int64)
            np.add.at(dropped, starts + periods, 1)
            np.add.at(dropped, starts + lengths, -1)
            own = [own[k] for k in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
        out.append((starts, lengths, periods, b" ".join(own).decode()))
    return pd.DataFrame(out, columns=["starts", "lengths", "periods", "collapsed"])


def periodic_runs(text: str | Column, shortest: int = 24) -> Column:
    """Runs of at least three periods and ``shortest`` words, and the text with each run cut to its first period.

    A struct of ``starts``, ``lengths`` and ``periods`` (one entry per run, by
    start and period, counted in words from 0) and ``collapsed``, the words left,
    joined by single spaces. Words are divided by ASCII white space. NULL, empty
    and blank texts have no runs and an empty ``collapsed``. Rows are judged one
    by one, so repeated rows and other columns do not matter.
    """

    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.DataFrame:
        return scan(texts, shortest)

    return found(text)


def run_report(docs: DataFrame, shortest: int = 24) -> DataFrame:
    """Per document: number of runs, the run with most periods, and checksums of all runs and of the collapsed text."""
    found = docs.select("doc_id", periodic_runs("text", shortest).alias("found")).select("doc_id", "found.*")
    runs = F.arrays_zip("starts", "lengths", "periods")
    lines = F.transform(runs, lambda r: F.format_string("%d,%d,%d\n", r["starts"], r["lengths"], r["periods"]))
    # Smallest first: most periods, then the smallest start and period.
    ranked = F.transform(
        runs, lambda r: F.struct((-r["lengths"] / r["periods"]).alias("rank"), r["starts"].alias("start"), r["periods"].alias("period"), r["lengths"].alias("length"))
    )
    top = found.withColumn("top", F.array_min(ranked))
    return top.select(
        "doc_id",
        F.size("starts").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
