"""Mixture-controlled packing of documents into fixed-length token sequences.

Each source is a queue of documents. Deficit round-robin fills one window of
sequences after another: in every window a source is credited its share of the
window's tokens and sends documents while its credit covers them, and unused
credit carries over. Sharing by plain proportion tells when each document is due
in the whole corpus, so it can be dealt to the segment of sequences that is packed
at that time. Segments are packed independently. A source that sent more than its
share before a segment begins there with that debt, so deficits pass from one
segment, and so from one task, to the next.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.llm.text import encoder_for, release_memory, sent_if_small, stage

SEQUENCE_TOKENS = 4096
#: Sequences that one round of credits fills.
WINDOW_SEQUENCES = 16
#: Sequences of one segment, about. Only documents longer than that are divided between segments.
SEGMENT_SEQUENCES = 512

PIECES = "sequence_id long, offset long, doc_id string, source string, start long, length long, doc_tokens long, ids binary"


def tokenized(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Stored table of documents' ids, with each document's place in its source's queue.

    Columns: part (the task that wrote the row), source, doc_id, at (ids of the
    same source before it in that part), n, ids (little-endian 32-bit). Ids of
    documents are text here, since pandas would round long ones beside a NULL.
    """
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release_memory(encoders=False)
        encoder, part = encoder_for(spec.value), TaskContext.get().partitionId()
        queued: dict[str, int] = defaultdict(int)
        for batch in batches:
            ids = [encoder.encode(t) + end for t in batch["text"]]
            at = []
            for source, x in zip(batch["source"], ids):
                at.append(queued[source])
                queued[source] += len(x) // 4
            yield pd.DataFrame({"part": part, "source": batch["source"], "doc_id": batch["doc_id"], "at": at, "n": [len(x) // 4 for x in ids], "ids": ids})

    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("source", F.lit("")).alias("source"), "text")
    return stage(rows.mapInPandas(encode, "part int, source string, doc_id string, at long, n long, ids binary"), "tokens")


def round_robin(queues: dict[str, deque], shares: dict[str, float], window_tokens: int, debts: dict[str, float] | None = None) -> Iterator[tuple]:
    """Deficit round-robin: yields the queued (length, item) in sending order until all queues are empty.

    ``debts`` holds the tokens that sources sent beyond their share before.
    """
    credit = {s: -(debts or {}).get(s, 0.0) for s in queues}
    while queues:
        total = sum(shares[s] for s in queues)
        for source in sorted(queues):
            queue = queues[source]
            credit[source] += window_tokens * (shares[source] / total if total else 1 / len(queues))
            while queue and queue[0][0] <= credit[source] + 1e-6:
                credit[source] -= queue[0][0]
                yield queue.popleft()
        queues = {s: q for s, q in queues.items() if q}


def pack_segment(rows: pd.DataFrame, targets: dict[str, float] | None, sequence_tokens: int) -> pd.DataFrame:
    """Pack the pieces of one segment; sequences are filled to the last token except the segment's last."""
    release_memory()  # all texts are encoded by now
    rows = rows.sort_values(["source", "begin", "doc_id"], kind="stable").reset_index(drop=True)
    lengths = rows["ids"].map(len).to_numpy() // 4
    queues: dict[str, deque] = defaultdict(deque)
    for k, (source, n) in enumerate(zip(rows["source"], lengths)):
        queues[source].append((int(n), k))
    supply = {s: float(sum(n for n, _ in q)) for s, q in queues.items()}
    shares = supply if targets is None else {s: targets.get(s, 0.0) for s in queues}
    # Tokens packed since the segment's begin when a source's first document is due, times its share.
    owing = sum(shares.values()) or 1.0
    debts = {s: d * shares[s] / owing for s, d in rows.groupby("source")["due"].min().items()}
    first = int(rows["segment"].iloc[0]) << 20
    out, position = [], 0
    for n, k in round_robin(dict(queues), shares, WINDOW_SEQUENCES * sequence_tokens, debts):
        doc_id, source, start, doc_tokens, ids = (rows.at[k, c] for c in ("doc_id", "source", "start", "doc_tokens", "ids"))
        done = 0
        while done < n:
            offset = position % sequence_tokens
            take = min(n - done, sequence_tokens - offset)
            out.append((first + position // sequence_tokens, offset, doc_id, source, start + done, take, doc_tokens, ids[4 * done : 4 * (done + take)]))
            done += take
            position += take
    return pd.DataFrame(out, columns=["sequence_id", "offset", "doc_id", "source", "start", "length", "doc_tokens", "ids"])


def due_time(totals: dict[str, int], every: int, targets: dict[str, float] | None) -> Column:
    """Tokens of the whole corpus that are packed before a document, from its place ``begin`` in its source's queue.

    Sources send in proportion to their targets until they run dry, and those
    without a target follow in proportion to their length. ``totals`` holds the
    tokens of sources that have a target, and ``every`` those of all.
    """
    wanted = {s: t for s, t in (targets or {}).items() if t > 0 and totals.get(s)}
    rest = every - sum(totals[s] for s in wanted)
    late = F.lit(float(every - rest)) + F.col("begin") / F.col("queued") * rest
    if not wanted:
        return late
    # While a source with target t sends x tokens, each other sends x / t times its own target, or all it has.
    target = F.element_at(F.create_map(*(F.lit(x) for s, t in wanted.items() for x in (s, float(t)))), F.col("source"))
    others = F.array(*(F.struct(F.lit(float(totals[s])).alias("n"), F.lit(float(t)).alias("t")) for s, t in wanted.items()))
    sent = F.aggregate(others, F.lit(0.0), lambda total, x: total + F.least(x["n"], F.col("begin") / target * x["t"]))
    return F.when(F.col("source").isin(list(wanted)), sent).otherwise(late)


def pack(docs: DataFrame, vocabulary: str, end_id: int, targets: dict[str, float] | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every document (ids, then ``end_id``) into sequences of at most ``sequence_tokens`` tokens.

    Returns one row per piece: sequence_id, offset in the sequence, doc_id,
    source, start in the document, length, doc_tokens and ids. ``targets`` gives
    each source's wanted share of tokens; without it, windows follow the shares
    of the corpus. A source that runs dry leaves its share to the others; a source
    without a target comes last. Documents are cut only where a sequence ends, but
    for those longer than a segment. Nothing is dropped: NULL and empty texts are
    packed as their end id alone, a NULL source is a queue of its own with the
    empty name, and repeated rows are packed as often as they occur. Columns
    other than doc_id, source and text are not read. No rows give no pieces.
    """
    tokens = tokenized(docs, vocabulary, end_id)
    totals = tokens.groupBy("part", "source").agg(F.sum("n").alias("n"))
    queue = Window.partitionBy("source")
    before = F.coalesce(F.sum("n").over(queue.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = stage(totals.select("part", "source", before.alias("base"), F.sum("n").over(queue).alias("queued"), "n"), "queues")
    every = offsets.agg(F.sum("n")).first()[0] or 0
    # As many rows as there are targets.
    known = offsets.where(F.col("source").isin(list(targets or {}))).groupBy("source").agg(F.sum("n").alias("n")).collect()
    segment_tokens = SEGMENT_SEQUENCES * sequence_tokens
    offsets = sent_if_small(offsets.select("part", "source", "base", "queued"), "queue-offsets")
    placed = tokens.join(offsets, ["part", "source"]).withColumn("start", F.explode(F.expr(f"sequence(0L, n - 1, {segment_tokens}L)")))
    timed = placed.withColumn("begin", F.col("base") + F.col("at") + F.col("start")).withColumn("time", due_time({r["source"]: r["n"] for r in known}, every, targets))
    pieces = timed.withColumn("segment", F.floor(F.col("time") / segment_tokens)).select(
        "segment",
        (F.col("time") - F.col("segment") * segment_tokens).alias("due"),
        "source",
        "doc_id",
        "begin",
        "start",
        F.col("n").alias("doc_tokens"),
        F.substring("ids", (4 * F.col("start") + 1).cast("int"), F.lit(4 * segment_tokens)).alias("ids"),
    )
    packed = pieces.groupBy("segment").applyInPandas(lambda rows: pack_segment(rows, targets, sequence_tokens), PIECES)
    return packed.withColumn("doc_id", F.col("doc_id").cast("long"))
