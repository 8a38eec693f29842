"""Long passages that a corpus holds more than once, found in a compacted de Bruijn graph of words.

An edge of the graph is a window of consecutive words; it leads from all but its
last word to all but its first. Walking a text along its windows walks a path.
Each window names an anchor, the word sequence with the smallest hash among the
shorter ones inside it, and neighbouring windows mostly name the same. So a text
is cut into short paths of one anchor each, and equal windows always meet there.

1. Paths are grouped by anchor. Where all paths of a repeated anchor are equal,
   nothing branches off, and the path stays one row.
2. Paths that branch are unfolded into their edges, which are counted one by one.
3. Repeated paths and edges go back to the places they came from, where the
   words they cover make up the repeated spans.

Counts combine before every shuffle, so a passage in a third of all documents
costs one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.text import stage

#: For join sides that grow with the corpus: sent to every executor, they would all pass through the driver.
SORTED = "merge"

#: An odd multiplier and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: Words whose hashes a Python worker remembers.
MOST_WORDS = 500_000


class WordHashes(dict):
    """Word -> its 64-bit hash, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        if len(self) >= MOST_WORDS:
            self.clear()
        value = self[word] = xxh64_intdigest(word)
        return value


WORDS = WordHashes()


class Sequences:
    """Hashes of any word sequence of some texts laid end to end."""

    def __init__(self, texts: list[str | None]):
        split = [(t or "").encode("utf-8", "replace").split() for t in texts]
        self.sizes = np.array([len(w) for w in split], np.int64)
        self.firsts = np.cumsum(self.sizes) - self.sizes
        n = int(self.sizes.sum())
        words = np.fromiter((h for own in split for h in map(WORDS.__getitem__, own)), np.uint64, n)
        powers = np.full(n + 1, BASE, np.uint64)
        powers[0] = 1
        self._back = np.full(n + 1, INVERSE, np.uint64)
        self._back[0] = 1
        np.cumprod(powers, out=powers)
        np.cumprod(self._back, out=self._back)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(words * powers[:-1], out=self._sums[1:])

    def hashes(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Mixed 64-bit hash of each sequence."""
        h = (self._sums[start + length] - self._sums[start]) * self._back[start]
        h ^= h >> np.uint64(31)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        return h ^ (h >> np.uint64(29))


class Paths(NamedTuple):
    """Stretches of neighbouring windows with one anchor: text, first window, number of windows, and hashes."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    words: np.ndarray


def paths_of(texts: list[str | None], window: int) -> tuple[Paths, Sequences]:
    """All windows of the texts, as paths. ``start`` counts from the text's first word."""
    seq, short = Sequences(texts), max(1, window // 3)
    starts = np.arange(max(0, int(seq.sizes.sum()) - short + 1))
    hashes = seq.hashes(starts, short)
    # The upper half of a hash ranks it; its place breaks ties, so equal windows choose alike.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)
    span, width = window - short + 1, 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: width - span], least[span - width :])
    counts = np.maximum(seq.sizes - window + 1, 0)
    text = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(text)) + np.repeat(seq.firsts - (np.cumsum(counts) - counts), counts)
    chosen = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    head = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])][: len(text)])
    n = np.diff(np.r_[head, len(text)])
    first = at[head]
    words = seq.hashes(first, n + window - 1) + (chosen[head] - first).astype(np.uint64)
    return Paths(text[head], first - seq.firsts[text[head]], n, hashes[chosen[head]], words), seq


#: ``id`` and ``print`` name a text: its document's id, and a hash that tells documents with one id apart.
PLACE = "id long, print long"


def _placed(docs: DataFrame) -> DataFrame:
    text_hash = F.xxhash64(F.col("doc_id").isNull(), "text").alias("print")
    return docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), text_hash, "text")


def _all_paths(docs: DataFrame, window: int) -> DataFrame:
    """Every path of every text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, _ = paths_of(batch.column("text").to_pylist(), window)
            place = [batch.column(c).take(pa.array(paths.text)) for c in ("id", "print")]
            numbers = [paths.start.astype(np.int32), paths.windows.astype(np.int32), paths.anchor.view(np.int64), paths.words.view(np.int64)]
            yield pa.RecordBatch.from_arrays([*place, *map(pa.array, numbers)], names=["id", "print", "start", "windows", "anchor", "words"])

    return docs.select("id", "print", "text").mapInArrow(cut, f"{PLACE}, start int, windows int, anchor long, words long")


def _edges(docs: DataFrame, window: int) -> DataFrame:
    """Every window of the paths listed in each text's ``branching`` column."""

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seq = Sequences(batch.column("text").to_pylist())
            listed = batch.column("branching")
            text = np.repeat(np.arange(batch.num_rows), listed.value_lengths().to_numpy(zero_copy_only=False))
            start, n, anchor = (listed.flatten().field(c).to_numpy(zero_copy_only=False) for c in ("start", "windows", "anchor"))
            of = np.repeat(np.arange(len(n)), n)
            at = start[of] + np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
            edge = seq.hashes(at + seq.firsts[text[of]], window).view(np.int64)
            place = [batch.column(c).take(pa.array(text[of])) for c in ("id", "print")]
            yield pa.RecordBatch.from_arrays([*place, *map(pa.array, (at.astype(np.int32), anchor[of], edge))], names=["id", "print", "start", "anchor", "edge"])

    return docs.select("id", "print", "text", "branching").mapInArrow(unfold, f"{PLACE}, start int, anchor long, edge long")


def _spans(texts: pd.Series, paths: pd.Series, edges: pd.Series, window: int) -> pd.DataFrame:
    """Number of words, of repeated words, and the words left of each text."""
    out = []
    for text, whole, single in zip(texts, paths, edges):
        words = (text or "").encode("utf-8", "replace").split()
        n, change = len(words), np.zeros(len(words) + 1, np.int64)
        for start, windows in [(r["start"], r["windows"]) for r in (() if whole is None else whole)] + [(s, 1) for s in (() if single is None else single)]:
            change[start] += 1
            change[start + windows + window - 1] -= 1
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        out.append((n, n - len(kept), b" ".join(words if len(kept) == n else [words[k] for k in kept]).decode()))
    return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])


def drop_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """doc_id, n_words, n_removed and ``kept``: each text without its repeated passages.

    A word goes if a window of ``window`` words covers it whose words also start
    at another place of the corpus, in the same document or another. All copies
    go. Words are divided by ASCII white space and those left are joined by
    single spaces. NULL, empty and blank texts have no words. Rows are told apart
    by place, so documents that repeat, or lack, an id are compared as any other.
    Columns other than doc_id and text are not read.
    """
    placed = _placed(docs)
    paths = stage(_all_paths(placed, window), "paths")
    groups = paths.groupBy("anchor").agg(F.count("*").alias("n"), F.min("words").alias("low"), F.max("words").alias("high")).where("n > 1")
    # Stored first, so that the join may split a hot anchor over several tasks.
    groups = stage(groups.select("anchor", (F.col("low") == F.col("high")).alias("whole")), "anchors")
    shared = paths.join(groups.hint(SORTED), "anchor")
    path = F.struct("start", "windows", "anchor")
    places = stage(
        shared.groupBy("id", "print").agg(F.collect_set(F.when(F.col("whole"), F.struct("start", "windows"))).alias("paths"), F.collect_set(F.when(~F.col("whole"), path)).alias("branching")),
        "repeated-paths",
    )
    edges = stage(_edges(placed.join(places.where(F.size("branching") > 0).drop("paths").hint(SORTED), ["id", "print"]), window), "edges")
    often = stage(edges.groupBy("anchor", "edge").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-edges")
    single = edges.join(often.hint(SORTED), ["anchor", "edge"]).groupBy("id", "print").agg(F.collect_set("start").alias("edges"))
    found = stage(places.drop("branching").join(single.hint(SORTED), ["id", "print"], "left").where("size(paths) > 0 or edges is not null"), "repeated-spans")

    def left(texts: pd.Series, whole: pd.Series, one: pd.Series) -> pd.DataFrame:
        return _spans(texts, whole, one, window)

    kept = F.pandas_udf(left, "n_words long, n_removed long, kept string")("text", "paths", "edges").alias("left")
    return placed.join(found.hint(SORTED), ["id", "print"], "left").select("doc_id", kept).select("doc_id", "left.*")


def repeat_report(docs: DataFrame, window: int = 35) -> DataFrame:
    """The result of ``drop_repeats`` with a checksum in place of each text."""
    return drop_repeats(docs, window).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
