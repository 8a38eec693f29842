"""Chat transcripts to canonical turns by a hidden Markov model over their lines.

A line either starts a turn of some role or continues it. What can be seen is
the speaker marker at its beginning (``User:``, ``[assistant]``, ``Q:`` or a
name), whether the line before was blank, and how long the line is. Viterbi
finds the likeliest roles of all lines together, so an unknown or missing
marker is settled by the turns around it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLES = ["system", "user", "assistant"]
#: State 2r starts a turn of role r, state 2r + 1 continues it.
STATES = 2 * len(ROLES)

MARKER = re.compile(r"\s*(?:[\[<(*#]+\s*(?P<framed>[\w][\w .'-]{0,23}?)\s*[\]>)*:]+:?|(?P<plain>[\w][\w .'-]{0,23}?)\s*:)(?:\s+|$)")
#: Marker words kept in the model; others count as unknown names.
MARKERS_KEPT = 500
FEATURES = ["marker", "after_blank", "length"]


def observe(lines: list[str]) -> list[tuple[str, str, str]]:
    """What the model sees of each line: its marker (empty: none), a blank line before it, and its length class."""
    seen, blank = [], True
    for line in lines:
        m = MARKER.match(line)
        seen.append(((m["framed"] or m["plain"]).lower() if m else "", str(blank), str(min(len(line).bit_length(), 12))))
        blank = not line.strip()
    return seen


@dataclass
class TurnModel:
    """Log-probabilities of first states, of state changes, and of each feature's values in each state."""

    first: np.ndarray
    change: np.ndarray
    values: list[dict[str, np.ndarray]]
    unseen: list[np.ndarray]

    def states(self, lines: list[str]) -> list[int]:
        """The likeliest state of every line, by Viterbi."""
        emit = np.array([sum(v.get(x, u) for v, u, x in zip(self.values, self.unseen, seen)) for seen in observe(lines)])
        score, back = self.first + emit[0], []
        for e in emit[1:]:
            ways = score[:, None] + self.change
            back.append(ways.argmax(axis=0))
            score = ways.max(axis=0) + e
        path = [int(score.argmax())]
        for b in reversed(back):
            path.append(int(b[path[-1]]))
        return path[::-1]

    def turns(self, text: str | None) -> list[tuple[str, str]]:
        """(role, text without its marker) of every turn."""
        if not (text or "").strip():
            return []
        lines = text.strip("\n").split("\n")
        found: list[tuple[str, list[str]]] = []
        for line, state in zip(lines, self.states(lines)):
            if state % 2 == 0 or not found:
                m = MARKER.match(line)
                found.append((ROLES[state // 2], [line[m.end() :] if m else line]))
            else:
                found[-1][1].append(line)
        return [(role, "\n".join(x).strip()) for role, x in found]


def train(turns: DataFrame) -> TurnModel:
    """Count the model from labelled turns: conv_id, turn, role and text as it stands in the transcript, marker included.

    Rows with a NULL role or text, or a role other than the three known, are left
    out. Counts are summed in Spark; only the most frequent markers are kept.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for role, text in zip(batch["role"], batch["text"]):
                for k, seen in enumerate(observe(text.split("\n"))):
                    state = 2 * ROLES.index(role) + (k > 0)
                    total.update((state, f, x) for f, x in zip(FEATURES, seen) if k or f != "after_blank")
        yield pd.DataFrame([(*k, n) for k, n in total.items()], columns=["state", "feature", "value", "n"])

    known = turns.where(F.col("role").isin(ROLES) & F.col("text").isNotNull())
    counted = known.select("role", "text").mapInPandas(count, "state int, feature string, value string, n long")
    rows = counted.groupBy("state", "feature", "value").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "feature", "value", "state").limit(MARKERS_KEPT * STATES).collect()
    after = F.lead("role").over(Window.partitionBy("conv_id").orderBy("turn"))
    followed = known.select("role", after.alias("next"), F.coalesce(F.col("turn") == 0, F.lit(False)).alias("opens")).groupBy("role", "next", "opens").count().collect()

    first, change = np.full(STATES, 0.01), np.full((STATES, STATES), 0.01)
    lines = np.zeros(STATES)
    for r in rows:
        lines[r["state"]] += r["n"] if r["feature"] == "length" else 0
    for r in followed:
        role = 2 * ROLES.index(r["role"])
        first[role] += r["count"] * r["opens"]
        if r["next"]:
            # Any line of a turn may be its last.
            change[role : role + 2, 2 * ROLES.index(r["next"])] += r["count"] / 2
    for role in range(0, STATES, 2):
        change[role : role + 2, role + 1] += (lines[role + 1] + 1) / 2
    values: list[dict[str, np.ndarray]] = [{} for _ in FEATURES]
    for r in rows:
        values[FEATURES.index(r["feature"])].setdefault(r["value"], np.full(STATES, 0.1))[r["state"]] += r["n"]
    # A start line may carry any name, a later line hardly ever does.
    unseen = [np.tile([0.5, 0.05], len(ROLES)) for _ in FEATURES]
    for v, u in zip(values, unseen):
        total = sum(v.values(), u.copy())
        for x in v:
            v[x] = np.log(v[x] / total)
        u[:] = np.log(u / total)
    return TurnModel(np.log(first / first.sum()), np.log(change / change.sum(axis=1, keepdims=True)), values, unseen)


#: pandas would round long ids beside a NULL, so they pass through it as text.
ID_AS_TEXT = "CAST(conv_id AS STRING) AS conv_id"


def _by_text_id(df: DataFrame) -> DataFrame:
    return df.withColumn("conv_id", F.col("conv_id").cast("long"))


def parse(transcripts: DataFrame, model: TurnModel) -> DataFrame:
    """One row per turn of every transcript (conv_id, text): conv_id, turn, role, text.

    NULL, empty and blank transcripts have no turns; rows that repeat a conv_id are
    each parsed whole. Other columns are not read.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(c, k, role, text) for c, t in zip(batch["conv_id"], batch["text"]) for k, (role, text) in enumerate(model.turns(t))]
            yield pd.DataFrame(rows, columns=["conv_id", "turn", "role", "text"])

    return _by_text_id(transcripts.selectExpr(ID_AS_TEXT, "text").mapInPandas(split, "conv_id string, turn int, role string, text string"))


def render(turns: list[tuple[str, str]]) -> str:
    """Canonical chat text of (role, text) turns."""
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns)


def format_chats(transcripts: DataFrame, model: TurnModel) -> DataFrame:
    """Every transcript in canonical form: conv_id, roles, chat; an empty chat for one without turns."""

    def rendered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [model.turns(t) for t in batch["text"]]
            yield pd.DataFrame({"conv_id": batch["conv_id"], "roles": [[r for r, _ in x] for x in turns], "chat": [render(x) for x in turns]})

    return _by_text_id(transcripts.selectExpr(ID_AS_TEXT, "text").mapInPandas(rendered, "conv_id string, roles array<string>, chat string"))
