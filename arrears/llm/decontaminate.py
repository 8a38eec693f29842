"""Benchmark passages leaked into documents, found by latent semantic retrieval.

Benchmark passages become TF-IDF vectors, with word rarity counted over all
documents. Passages of similar length are dealt to blocks, and a randomised
singular value decomposition of each block gives the latent space its passages
span. Spaces have as many dimensions as passages, so none is blurred however
large the benchmark is. Every stretch of every document is folded into each
space and compared with the block's passages by cosine. A stretch that is close enough is then
checked word by word: the longest common subsequence must cover most of the
passage, and for a paraphrase most of its answer (its last sentence) as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Benchmark passages that one search holds; their words and vectors go to every task.
MOST_PASSAGES = 100_000
#: Most passages that share a latent space, which has a dimension for each, and extra dimensions of the random sketch.
RANK, EXTRA = 128, 16
#: Share of its length that every passage must keep in its latent space.
WHOLE = 0.99
#: Cosine from which a stretch is checked word by word.
CANDIDATE_COSINE = 0.42
#: Share of the passage's words, in order, that a copy and a paraphrase hold.
COPY, PARAPHRASE = 0.85, 0.65
#: Share of the answer's words that a paraphrase holds.
ANSWER = 0.5

#: ASCII punctuation becomes white space.
PLAIN = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))
SHORTEST_WINDOW = 8
#: A window moves by its length over this.
STEPS = 8
LEAKS = "array<struct<item_id:long,similarity:double>>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(PLAIN).split()


def common_subsequence(masks: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence of ``words`` and a sequence given as a bit mask of positions for each word."""
    row = full = (1 << length) - 1
    for w in words:
        if mask := masks.get(w):
            hit = row & mask
            row = (row + hit | row - hit) & full
    return length - row.bit_count()


def _masks(words: list[int]) -> dict[int, int]:
    found: dict[int, int] = {}
    for k, w in enumerate(words):
        found[w] = found.get(w, 0) | 1 << k
    return found


def word_rarity(docs: DataFrame, vocabulary: dict[bytes, int]) -> np.ndarray:
    """Weight of each vocabulary word from its frequency over all words of all documents; index 0 is for any other word.

    The logarithm of the inverse frequency is squared, so that common words, which
    any text shares with a passage, hardly count.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                found = np.fromiter(map(vocabulary.get, words_of(text), repeat(0)), np.int64)
                total += np.bincount(found, minlength=len(total))
        yield pd.DataFrame({"word": np.arange(len(total)), "n": total})

    rows = docs.select("text").mapInPandas(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(len(vocabulary) + 1)
    n[rows["word"]] = rows["n"]
    # A word outside the vocabulary is as rare as the outside words are on average, at a million distinct ones.
    n[0] /= 1e6
    return np.log((n.sum() + n[0] * 1e6 + 2) / (n + 1)) ** 2


def latent_space(passages: list[np.ndarray], rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of a block of passages, and the right singular vectors (words x dimensions) of its TF-IDF matrix.

    The random sketch is wider than the block has passages, so the space holds
    every passage whole.
    """
    words, column = np.unique(np.concatenate(passages), return_inverse=True)
    row = np.repeat(np.arange(len(passages)), [len(p) for p in passages])
    matrix = np.zeros((len(passages), len(words)))
    np.add.at(matrix, (row, column), rarity[words[column]])
    matrix /= np.sqrt([(rarity[p] ** 2).sum() or 1.0 for p in passages])[:, None]  # each passage counts alike
    basis = np.linalg.qr(np.random.default_rng(7).normal(size=(len(words), min(len(passages) + EXTRA, len(words)))))[0]
    for _ in range(2):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
    values, turn = np.linalg.eigh((matrix @ basis).T @ (matrix @ basis))
    space = basis @ turn[:, values > 1e-9]
    if (np.linalg.norm(matrix @ space, axis=1) < WHOLE * np.linalg.norm(matrix, axis=1)).any():
        raise ArithmeticError("the latent space does not hold every passage")
    return words, space.astype(np.float32)


def latent_spaces(blocks: DataFrame, rarity: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """``latent_space`` of every row (block, passages as arrays of vocabulary positions), each worked out where the row lies."""

    def factorise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, passages in zip(batch["block"], batch["passages"]):
                words, space = latent_space([np.asarray(p, np.int64) for p in passages], rarity)
                yield pd.DataFrame({"block": [block], "words": [words.tobytes()], "space": [space.tobytes()]})

    rows = blocks.mapInPandas(factorise, "block int, words binary, space binary").toLocalIterator()
    spaces = {}
    for r in rows:
        words = np.frombuffer(r["words"], np.int64)
        spaces[r["block"]] = words, np.frombuffer(r["space"], np.float32).reshape(len(words), -1)
    return spaces


def window_for(length: int) -> int:
    """The shortest window, of 8, 12, 16, 24, 32, 48 and so on words, that holds a passage of ``length`` words."""
    power = max(SHORTEST_WINDOW, 1 << (length - 1).bit_length())
    return power * 3 // 4 if length <= power * 3 // 4 and power > SHORTEST_WINDOW else power


def blocks_of(items: list[tuple[int, list[int], list[int]]]) -> list[tuple[int, list[int]]]:
    """(window length, positions in ``items``) of passages that share a latent space, at most ``RANK`` to each."""
    groups: dict[int, list[int]] = {}
    for k, (_, words, _) in enumerate(items):
        groups.setdefault(window_for(len(words)), []).append(k)
    return [(window, members[k : k + RANK]) for window, members in sorted(groups.items()) for k in range(0, len(members), RANK)]


@dataclass
class LeakSearch:
    """Benchmark passages in latent space, ready to be searched for in texts."""

    vocabulary: dict[bytes, int]
    rarity: np.ndarray
    items: list[tuple[int, list[int], list[int]]]
    #: Words and latent space of each of the passages' blocks.
    spaces: dict[int, tuple[np.ndarray, np.ndarray]]

    def __post_init__(self) -> None:
        """Fold the passages of each block into its space."""
        self._blocks = []
        for k, (window, members) in enumerate(blocks_of(self.items)):
            words, space = self.spaces[k]
            weighted = (self.rarity[words][:, None] * space).astype(np.float32)
            vectors = [weighted[np.searchsorted(words, p)].sum(axis=0) / (np.sqrt((self.rarity[p] ** 2).sum()) or 1.0) for p in (self.items[m][1] for m in members)]
            self._blocks.append((window, members, words, weighted, np.array(vectors, np.float32)))
        self._lookup = [(_masks(words), _masks(answer)) for _, words, answer in self.items]

    def find(self, texts: list[str | None]) -> list[list[tuple[int, float]]]:
        """(item_id, share of the passage found) of every benchmark passage in each text."""
        found: list[dict[int, float]] = [{} for _ in texts]
        per_text = [np.fromiter(map(self.vocabulary.get, words_of(t), repeat(0)), np.int32) for t in texts]
        sizes = np.array([len(w) for w in per_text], np.int64)
        if not self.items or not sizes.sum():
            return [[] for _ in texts]
        ends = np.cumsum(sizes)
        words = np.concatenate(per_text)
        energy = self.rarity[words] ** 2
        total = np.r_[0, np.cumsum(energy)]
        for window, members, own, weighted, vectors in self._blocks:
            place = np.full(len(self.rarity), -1, np.int32)
            place[own] = np.arange(len(own))
            terms = place[words]
            known = np.r_[0, np.cumsum(np.where(terms >= 0, energy, 0))]
            start = np.arange(0, len(words), window // STEPS)
            stop = np.minimum(start + window, len(words))
            # A cosine can't exceed the share of a stretch's weight that the block's words have.
            whole = np.maximum(total[stop] - total[start], 1e-9)
            likely = known[stop] - known[start] >= CANDIDATE_COSINE**2 * whole
            start, stop, whole = start[likely], stop[likely], whole[likely]
            for part in np.array_split(np.arange(len(start)), len(start) // 2000 + 1):
                if not len(part):
                    continue
                at = np.minimum(start[part][:, None] + np.arange(window), len(words) - 1)
                inside = (np.arange(window) < (stop - start)[part][:, None]) & (terms[at] >= 0)
                row, column = np.nonzero(inside)
                folded = np.zeros((len(part), weighted.shape[1]), np.float32)
                filled, first = np.unique(row, return_index=True)
                if len(filled):
                    folded[filled] = np.add.reduceat(weighted[terms[at[row, column]]], first, axis=0)
                cosine = folded @ vectors.T / np.sqrt(whole[part])[:, None]
                for r, m in zip(*np.nonzero(cosine >= CANDIDATE_COSINE)):
                    self._check(members[m], int(start[part[r]]), window, words, ends, sizes, found)
        return [sorted(x.items()) for x in found]

    def _check(self, item: int, start: int, window: int, words: np.ndarray, ends: np.ndarray, sizes: np.ndarray, found: list[dict[int, float]]) -> None:
        """Compare the passage with the stretch and half a window on either side, in every text the stretch touches."""
        item_id, passage, answer = self.items[item]
        masks, answer_masks = self._lookup[item]
        text = int(np.searchsorted(ends, start, side="right"))
        while text < len(ends) and ends[text] - sizes[text] < start + window:
            if found[text].get(item_id) == 1:
                text += 1
                continue
            low = max(start - window // 2, ends[text] - sizes[text])
            stretch = words[low : min(start + window + window // 2, ends[text])].tolist()
            share = common_subsequence(masks, len(passage), stretch) / len(passage)
            if share >= COPY or share >= PARAPHRASE and common_subsequence(answer_masks, len(answer), stretch) >= ANSWER * len(answer):
                found[text][item_id] = max(share, found[text].get(item_id, 0.0))
            text += 1


def prepare_search(docs: DataFrame, benchmark: DataFrame) -> LeakSearch:
    """Build the retrieval spaces of ``benchmark`` (item_id, text) with word statistics of all ``docs``.

    Passages without words, or with a NULL id, can't leak. More than
    ``MOST_PASSAGES`` must be searched for in several runs, which is an error here.
    """
    rows = benchmark.select("item_id", "text").dropna().limit(MOST_PASSAGES + 1).collect()
    if len(rows) > MOST_PASSAGES:
        raise ValueError(f"search for at most {MOST_PASSAGES} benchmark passages at a time")
    vocabulary: dict[bytes, int] = {}
    items = []
    for item_id, text in sorted(rows):
        words = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)]
        sentences = [s for s in re.split(r"[.!?\n]+", text) if words_of(s)]
        if words:
            items.append((item_id, words, [vocabulary[w] for w in words_of(sentences[-1])] if sentences else words))
    rarity = word_rarity(docs, vocabulary)
    if not items:
        return LeakSearch({}, rarity, [], {})
    blocks = [(k, [items[m][1] for m in members]) for k, (_, members) in enumerate(blocks_of(items))]
    spaces = latent_spaces(docs.sparkSession.createDataFrame(blocks, "block int, passages array<array<int>>"), rarity)
    return LeakSearch(vocabulary, rarity, items, spaces)


def leaks(search: LeakSearch, text: str | Column = "text") -> Column:
    """Benchmark passages that a whole text contains: array of (item_id, similarity); empty for NULL and clean texts."""

    @F.pandas_udf(LEAKS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item_id": i, "similarity": s} for i, s in x] for x in search.find(list(texts))])

    return find.asNondeterministic()(text)
