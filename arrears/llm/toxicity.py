"""Toxicity from a weighted finite-state grammar over clauses.

Words are first mapped to symbols by a weighted lexicon: insults and threats
(learned words and stems, plus a few fixed threats), words naming a target,
negations, and verbs that report someone else's speech. Small transducers read
a clause's symbols in step, one each for negation, reported speech, target and
match; ``compose`` joins them into one table. Each match leaves the table with
its context, and a document's score is a logistic function of the weighted
matches in each context, not of isolated words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.text import stage
from arrears.llm.training import fit_logistic, labelled_sample

#: Labelled documents that the lexicon and the weights are fitted on, at most.
TRAINING_DOCS = 20_000

#: Closed word classes of the grammar, in the languages of the corpus.
TARGETS = "you your yours yourself u ur he she they him her them his their du dich dir ihr euch sie tu toi te vous lui elle tú ti usted ustedes ellos".split()
NEGATIONS = "not never no none nor cannot don't isn't aren't wasn't nicht kein keine nie pas jamais aucun nunca jamás ningún".split()
REPORTS = "said says say told tells called calls wrote writes quoted claimed accused sagte sagt nannte schrieb dit disait écrit dijo dice llamó escribió".split()
THREATS = "kill killing murder stab shoot strangle töten umbringen erschießen tuer égorger matar matarte".split()

OTHER, TARGET, NEGATION, REPORT, THREAT, INSULT, END = range(7)
WORD = re.compile(r"\w+(?:'\w+)?|[.!?;:\n]+")
#: Words after a negation that it still covers.
NEGATION_REACH = 3

Transducer = dict[tuple[int, int], tuple[int, int]]


def transducer(states: int, step) -> Transducer:
    """Table (state, symbol) -> (next state, output) over all symbols; END always leads back to state 0."""
    return {(s, x): step(s, x) for s in range(states) for x in range(END + 1)}


NEGATED = transducer(NEGATION_REACH + 1, lambda s, x: (NEGATION_REACH if x == NEGATION else 0 if x == END else max(s - 1, 0), int(s > 0)))
REPORTED = transducer(2, lambda s, x: (0 if x == END else int(s or x == REPORT), s))
AIMED = transducer(2, lambda s, x: (0 if x == END else int(s or x == TARGET), s))
MATCHED = transducer(1, lambda s, x: (0, {INSULT: 1, THREAT: 2}.get(x, 0)))


def compose(*parts: Transducer) -> dict[tuple[tuple[int, ...], int], tuple[tuple[int, ...], tuple[int, ...]]]:
    """One table that runs ``parts`` in step on the same symbols and returns all their outputs."""
    states = [sorted({s for s, _ in p}) for p in parts]
    table = {}
    for state in product(*states):
        for x in range(END + 1):
            moves = [p[s, x] for p, s in zip(parts, state)]
            table[state, x] = (tuple(m[0] for m in moves), tuple(m[1] for m in moves))
    return table


GRAMMAR = compose(NEGATED, REPORTED, AIMED, MATCHED)
START = (0, 0, 0, 0)
#: One feature for each context of a match: kind x negated x reported x aimed.
CONTEXTS = 16
#: Weights before any training row: plain matches count most, negated and reported ones less.
PRIOR = np.array([(2.0 + t) * (0.4 if n else 1) * (0.5 if r else 1) * (1.3 if a else 1) for t, n, r, a in product((0, 1), (0, 1), (0, 1), (0, 1))] + [-3.0])


@dataclass
class Grammar:
    """Lexicon of weighted insults (whole words and stems) and the weights of matches in context."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: PRIOR)

    def __post_init__(self) -> None:
        self._fixed = {w: (k, 1.0) for k, ws in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (THREAT, THREATS)) for w in ws}
        self._lengths = sorted({len(s) for s in self.stems})
        self._seen: dict[str, int] = {}

    def symbol(self, word: str) -> tuple[int, float]:
        """What a lower-case token means to the grammar, and its weight."""
        if word in self.words:
            return INSULT, self.words[word]
        for n in self._lengths:
            if word[:n] in self.stems and len(word) >= n:
                return INSULT, self.stems[word[:n]]
        if word in self._fixed:
            return self._fixed[word]
        return (OTHER, 0.0) if word[0].isalnum() or word[0] == "_" else (END, 0.0)

    def matches(self, text: str | None) -> np.ndarray:
        """Weighted matches of a whole text in each context, damped by a logarithm."""
        found = np.zeros(CONTEXTS)
        tokens = WORD.findall((text or "").lower())
        seen = self._seen
        try:
            symbols = bytes(map(seen.__getitem__, tokens))
        except KeyError:
            if len(seen) > 200_000:
                seen.clear()
            seen.update({t: self.symbol(t)[0] for t in set(tokens)})
            symbols = bytes(map(seen.__getitem__, tokens))
        at = 0
        for clause in symbols.split(bytes([END])):
            if INSULT in clause or THREAT in clause:
                self._read_clause(clause, tokens[at : at + len(clause)], found)
            at += len(clause) + 1
        return np.log1p(found)

    def _read_clause(self, clause: bytes, tokens: list[str], found: np.ndarray) -> None:
        state, hits = START, []
        for x, token in zip(clause, tokens):
            state, (negated, reported, _, kind) = GRAMMAR[state, x]
            if kind:
                hits.append((kind - 1, negated, reported, self.symbol(token)[1]))
        aimed = state[2]  # a target may follow the insult, so it is known at the clause's end
        for kind, negated, reported, weight in hits:
            found[kind * 8 + negated * 4 + reported * 2 + aimed] += weight

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_seen": {}}

    def score(self, texts: list[str | None]) -> np.ndarray:
        x = np.array([self.matches(t) for t in texts]).reshape(-1, CONTEXTS)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def _signature(words: list[str]) -> int:
    """The smallest hash of a text's five-word shingles: copies share it, other texts do not."""
    return min(map(hash_of, zip(words, words[1:], words[2:], words[3:], words[4:])), default=hash_of(tuple(words)))


def hash_of(words: tuple[str, ...]) -> int:
    from xxhash import xxh32_intdigest

    return xxh32_intdigest(" ".join(words).encode("utf-8", "replace"))


def learn_lexicon(sample: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Words and stems that mark toxic documents, weighted by their log-odds.

    A stem is learned where several different words share it; both must be too
    frequent in toxic documents to be chance, given how many candidates there
    are. Copies of a document count once.
    """
    spark = sample.sparkSession

    def one_per_copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [[w for w in WORD.findall((t or "").lower()) if w[0].isalpha()] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "signature": [_signature(w) for w in words], "words": [list(set(w)) for w in words]})

    schema = "doc_id long, label int, signature long, words array<string>"
    docs = sample.mapInPandas(one_per_copy, schema).groupBy("signature", "label").agg(F.min_by("words", "doc_id").alias("words"))
    docs = stage(docs, "toxicity-sample")
    size = docs.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if not size[0] or not size[1]:
        return {}, {}
    counted = stage(
        docs.select("label", F.explode("words").alias("word")).groupBy("word").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")),
        "toxicity-words",
    )
    stems = (
        counted.select(F.explode(F.expr("transform(sequence(3, least(8, greatest(3, char_length(word) - 1))), n -> left(word, n))")).alias("word"), "toxic", "clean")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count("*").alias("forms"))
        .where("forms > 2")
    )
    both = counted.withColumn("forms", F.lit(1)).unionByName(stems).where("toxic >= 3")
    base = size[0] / (size[0] + size[1])
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log(share / base) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0)
    limit = log(max(counted.count(), 1) * 20)
    rows = (
        both.withColumn("surprise", surprise)
        .where((F.col("surprise") > limit) & (share > max(0.6, 2 * base / (1 + base))))
        .orderBy(F.desc("surprise"), F.desc(F.length("word")), "word", "forms")
        .collect()
    )
    words: dict[str, float] = {}
    known: dict[str, float] = {}
    for r in rows:
        weight = min(log((r["toxic"] + 0.5) / (r["clean"] + 0.5) / (size[0] / size[1])) / 3, 3.0)
        covered = any(r["word"][:k] in known for k in range(3, len(r["word"]) + 1))
        if covered or r["forms"] > 1 and any(w.startswith(r["word"]) for w in (*known, *words)):
            continue
        (words if r["forms"] == 1 else known)[r["word"]] = weight
    return words, known


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> Grammar:
    """Learn the lexicon and the context weights from at most ``most`` labelled documents.

    ``labels`` holds doc_id and toxic (1 or 0). Without labelled documents of
    both kinds, only the fixed threats and prior weights remain.
    """
    sample = stage(labelled_sample(docs, labels, "toxic", most), "toxicity-labels")
    words, stems = learn_lexicon(sample)
    grammar = Grammar(words, stems)

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "x": [grammar.matches(t).tolist() for t in batch["text"]]})

    rows = sample.mapInPandas(contexts, "label int, x array<double>").groupBy("label", "x").count().toPandas()
    x = np.array([list(v) for v in rows["x"]], float).reshape(-1, CONTEXTS)
    grammar.weights = fit_logistic(x, rows["label"].to_numpy(), PRIOR, 0.5, rows["count"].to_numpy())
    return grammar


def toxicity_score(grammar: Grammar, text: str | Column = "text") -> Column:
    """Probability that a whole text is toxic. A text without matches, as any NULL or empty one, gets the base score."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(grammar.score(list(texts)))

    return score.asNondeterministic()(text)
