"""Repair of damaged conversations as the lightest derivation of a well-formed one.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user's and an assistant's turn. Each turn may be kept, given another
role or deleted, and empty turns may be inserted, all at a price. The repairs
form weighted deductions:

* an axiom ``turn k: state -> state'`` for every edit of turn k,
* a rule that joins ``reached k, state`` with such an axiom to ``reached k + 1, state'``.

A weight is (cost, audit), where the audit holds the edits' initials. Knuth's
agenda pops the lightest item first. Joining adds costs and appends audits, which
never makes an item lighter, so an item is final when popped, and the search
stops at its goal. Long conversations are divided into blocks of turns. A
block's own goals serve as axioms for the conversation, by the same rule.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.text import stage

#: Turns of one block, by their numbers. Repeated numbers share a block.
BLOCK_TURNS = 1024

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: States: nothing yet; a user's turn must follow; an assistant's must follow; a whole pair is done.
STATES = START, USER, ASSISTANT, DONE = range(4)
#: State after a turn whose role starts with a letter.
NEXT = {(START, "s"): USER, (START, "u"): ASSISTANT, (USER, "u"): ASSISTANT, (DONE, "u"): ASSISTANT, (ASSISTANT, "a"): DONE}
WANTED = {START: "user", USER: "user", DONE: "user", ASSISTANT: "assistant"}
GOALS = (START, DONE)

SPACE = " \t\n\v\f\r"
FAULTS = ("blank", "duplicate", "truncated")

Weight = tuple[int, str]
Step = dict[tuple[int, int], Weight]


def lightest(steps: list[Step], start: int, insert: bool = True) -> tuple[dict[int, Weight], dict[tuple[int, int], int]]:
    """Lightest weight of each state that can hold after all steps, and the state before each final item.

    A step maps (state, next state) to the weight of passing it. With ``insert``
    an empty turn may be added before, between and after the steps.
    """
    agenda: list[tuple[int, str, int, int, int]] = [(0, "", 0, start, start)]
    final: dict[tuple[int, int], int] = {}
    found: dict[int, Weight] = {}
    while agenda and len(found) < len(STATES):
        cost, audit, k, state, before = heapq.heappop(agenda)
        if (k, state) in final:
            continue
        final[k, state] = before
        if k == len(steps):
            found[state] = cost, audit
        else:
            for (here, there), (more, edits) in steps[k].items():
                if here == state and (k + 1, there) not in final:
                    heapq.heappush(agenda, (cost + more, audit + edits, k + 1, there, state))
        if insert:
            heapq.heappush(agenda, (cost + INSERT, audit + "I", k, NEXT[state, WANTED[state][0]], state))
    return found, final


def turn_step(role: str, fault: str | None) -> Step:
    """The edits that one turn allows."""
    step: Step = {(s, s): (DELETE, "D") for s in STATES}
    if fault in ("blank", "duplicate"):
        return step
    extra = TRUNCATED if fault == "truncated" else 0
    for s in STATES:
        edits = [(REROLE + extra, "R", NEXT[s, WANTED[s][0]])]
        if (s, role[:1]) in NEXT:
            edits.append((KEEP + extra, "K", NEXT[s, role[:1]]))
        for cost, letter, there in edits:
            step[s, there] = min(step.get((s, there), (cost, letter)), (cost, letter))
    return step


def faults_of(texts: list[str], digests: list[str], earlier: Iterable[str]) -> list[str | None]:
    """First fault of each turn; ``earlier`` holds digests of turns in the blocks before."""
    seen, out = set(earlier), []
    for text, digest in zip(texts, digests):
        said = text.rstrip(SPACE)
        out.append("blank" if not said else "duplicate" if digest in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add(digest)
    return out


def apply_edits(turns: list[tuple[str, str]], state: int, audit: str) -> list[dict[str, str]]:
    """Turns after the edits that an audit lists, from the state before them."""
    given, out = iter(turns), []
    for edit in audit:
        role, text = (WANTED[state], "") if edit == "I" else next(given)
        if edit != "D":
            role = WANTED[state] if edit == "R" else role
            state = NEXT[state, role[0]]
            out.append({"role": role, "text": text})
    return out


def _blocks(turns: DataFrame) -> DataFrame:
    """One row per conversation and block of turn numbers, with its turns in order.

    ``key`` and ``block`` stand for NULL ids and numbers as well, so they can be joined on.
    """
    text, role = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("text", "role"))
    key = F.coalesce(F.col("conv_id").cast("string"), F.lit("none")).alias("key")
    block = F.coalesce(F.expr(f"floor(turn / {BLOCK_TURNS})"), F.lit(-(1 << 62))).alias("block")
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text", F.md5(F.concat_ws("\x00", "role", "text")).alias("digest"))))
    return turns.select("conv_id", key, block, "turn", role, text).groupBy("conv_id", "key", "block").agg(ordered.alias("turns"))


def _earlier(blocks: DataFrame) -> DataFrame:
    """Per block, the digests of its turns that an earlier block of the conversation holds as well.

    Only conversations of several blocks take part.
    """
    long = blocks.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    held = blocks.join(long, "key", "left_semi").select("key", "block", F.explode(F.array_distinct("turns.digest")).alias("digest"))
    first = held.groupBy("key", "digest").agg(F.min("block").alias("first"))
    return held.join(first, ["key", "digest"]).where("block > first").groupBy("key", "block").agg(F.collect_set("digest").alias("earlier"))


COUNTS = (*FAULTS, "illegal")
#: A block's steps are JSON rows of state, next state, cost and audit.
SUMMARY = "steps string, " + ", ".join(c + " long" for c in COUNTS)
CHOICE = "cost long, audit string, edits array<struct<state int, audit string>>"
TURNS = "array<struct<role string, text string>>"


def illegal_pairs(roles: list[str]) -> int:
    """Neighbouring turns whose roles may not follow each other."""
    return sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def _summary(blocks: pd.Series, known: pd.Series) -> pd.DataFrame:
    """Lightest repairs of each block from every state to every other, and its counts of faults."""
    out = []
    for rows, before in zip(blocks, known):
        roles, texts, digests = ([r[c] for r in rows] for c in ("role", "text", "digest"))
        faults = faults_of(texts, digests, () if before is None else before)
        steps = [turn_step(*x) for x in zip(roles, faults)]
        best = [(s, t, *w) for s in STATES for t, w in lightest(steps, s)[0].items()]
        out.append((json.dumps(best), *map(faults.count, FAULTS), illegal_pairs(roles)))
    return pd.DataFrame(out, columns=["steps", *COUNTS])


def _choice(conversations: pd.Series) -> pd.DataFrame:
    """The lightest repair of each conversation, and each block's part of it, from the blocks' summaries."""
    out = []
    for blocks in conversations:
        steps = [{(here, there): (cost, audit) for here, there, cost, audit in json.loads(b)} for b in blocks]
        found, before = lightest(steps, START, insert=False)
        (cost, audit), state = min((found[g], g) for g in GOALS if g in found)
        edits = []
        for k in range(len(steps), 0, -1):
            there, state = state, before[k, state]
            edits.append({"state": state, "audit": steps[k - 1][state, there][1]})
        out.append((cost, audit, edits[::-1]))
    return pd.DataFrame(out, columns=["cost", "audit", "edits"])


def _edited(blocks: pd.Series, states: pd.Series, audits: pd.Series) -> pd.Series:
    """Repaired turns of each block."""
    return pd.Series([apply_edits([(r["role"], r["text"]) for r in b], s, a) for b, s, a in zip(blocks, states, audits)])


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Report on each conversation, and its repaired turns.

    ``turns`` has conv_id, turn, role and text; other columns are not read. Turns
    are taken by number, those without one first, and within a number by role
    and text. A NULL role or text counts as one space. Rows with a NULL conv_id
    form one conversation. The report holds ``gaps`` (turn numbers missing
    between the smallest and the largest), the number of turns whose first fault
    is ``blank``, ``duplicate`` or ``truncated``, ``illegal`` neighbours, and
    ``cost`` and ``audit`` of the lightest repair. The repaired turns come as one
    row per conversation and ``block`` of turn numbers, each with an array of
    ``turns``; ``key`` is the id as text, also where it is NULL. An empty table gives two empty ones.
    """
    blocks = stage(_blocks(turns), "turn-blocks")
    summed = blocks.join(_earlier(blocks), ["key", "block"], "left").select(
        "conv_id",
        "key",
        "block",
        F.struct(F.array_min("turns.turn").alias("low"), F.array_max("turns.turn").alias("high"), F.size(F.array_distinct(F.array_compact("turns.turn"))).alias("n")).alias("numbers"),
        F.array(F.left(F.element_at("turns.role", 1), F.lit(1)), F.left(F.element_at("turns.role", -1), F.lit(1))).alias("ends"),
        F.pandas_udf(_summary, SUMMARY)("turns", "earlier").alias("found"),
    )
    parts = F.array_sort(F.collect_list(F.struct("block", "ends", "found.steps")))
    whole = summed.groupBy("conv_id", "key").agg(
        F.coalesce(F.max("numbers.high") - F.min("numbers.low") + 1 - F.sum("numbers.n"), F.lit(0)).alias("gaps"),
        *(F.sum(f"found.{c}").alias(c) for c in COUNTS),
        parts.alias("parts"),
    )
    # Neighbours in two blocks: the last role of one and the first of the next.
    between = F.expr("size(filter(sequence(1, size(parts)), k -> k > 1 and concat(parts[k - 2].ends[1], parts[k - 1].ends[0]) not in ('su', 'ua', 'au')))")
    chosen = whole.withColumn("illegal", F.col("illegal") + between).select("*", F.pandas_udf(_choice, CHOICE)("parts.steps").alias("best"))
    chosen = stage(chosen.select("conv_id", "key", "gaps", *COUNTS, "best.cost", "best.audit", F.arrays_zip("parts.block", "best.edits").alias("edits")), "repairs")
    edits = chosen.select("key", F.explode("edits").alias("e")).select("key", "e.block", "e.edits.*")
    repaired = blocks.join(edits, ["key", "block"]).select("conv_id", "key", "block", F.pandas_udf(_edited, TURNS)("turns", "state", "audit").alias("turns"))
    return chosen.drop("edits"), repaired


def text_digests(repaired: DataFrame) -> DataFrame:
    """key and SHA-256 of each conversation's ``role:text`` lines, read block after block."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_one, digest = None, None
        for batch in batches:
            done = []
            for key, lines in zip(batch["key"], batch["lines"]):
                if key != open_one:
                    done += [(open_one, digest.hexdigest())] if digest else []
                    open_one, digest, first = key, hashlib.sha256(), True
                for line in lines:
                    digest.update((line if first else "\n" + line).encode("utf-8", "replace"))
                    first = False
            yield pd.DataFrame(done, columns=["key", "repaired_sha256"])
        if digest:
            yield pd.DataFrame([(open_one, digest.hexdigest())], columns=["key", "repaired_sha256"])

    lines = F.transform("turns", lambda t: F.concat_ws(":", t["role"], t["text"])).alias("lines")
    ordered = repaired.select("key", "block", lines).repartition("key").sortWithinPartitions("key", "block")
    return ordered.select("key", "lines").mapInPandas(digests, "key string, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """The report of ``repair`` with a checksum of each repaired conversation."""
    report, repaired = repair(turns)
    return report.join(text_digests(repaired), "key").drop("key")
