"""SimHash near-duplicates: bit-sliced comparison of document fingerprints.

A fingerprint holds the majority of every bit over the hashes of a text's word
shingles. Two fingerprints that differ in at most ``radius`` of 64 bits agree on
all but ``radius`` of any ``radius + 3`` bit ranges, so every close pair meets
in a bucket keyed by three equal ranges. Inside a bucket the bits are stored
as vertical planes, 64 fingerprints to a machine word. One query fingerprint is
compared with 64 others at a time by carry-save counters, and a word of
candidates is abandoned once all of them exceed the radius.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.graph import components
from arrears.llm.text import stage

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

#: A bucket with more fingerprints than this is compared in pairs of blocks.
BLOCK = 4096

#: Planes compared between two looks at which candidates are still close.
PLANES_PER_LOOK = 8


def text_fingerprint(text: str | None, words_per_shingle: int) -> int:
    """64-bit SimHash of a text; 0 for one without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    n = words_per_shingle
    shingles = map(b" ".join, zip(*(words[k:] for k in range(n)))) if len(words) > n else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64)
    total = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k : k + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > len(hashes)).tobytes(), "big")


def fingerprint_of(text: str | Column, words_per_shingle: int) -> Column:
    """Fingerprint of a whole text as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, words_per_shingle) for t in texts], np.uint64).view(np.int64))

    return fingerprint(text).alias("fingerprint")


def _ranges(radius: int) -> list[int]:
    """Bit masks, one for each choice of three of ``radius + 3`` ranges."""
    edges = np.linspace(0, 64, radius + 4).astype(int)
    parts = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(parts, 3)]


def close_pairs(prints: np.ndarray, cells: np.ndarray, left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of fingerprints in one cell, i in its left and j in its right block, at most ``radius`` bits apart.

    ``cells`` is sorted. Each cell starts a new 64-lane word, so that one row of
    the planes never mixes cells.
    """
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    sizes = np.diff(np.r_[starts, len(cells)])
    words = -(-sizes // 64)
    first_word = np.r_[0, np.cumsum(words)[:-1]]
    within = np.arange(len(cells)) - np.repeat(starts, sizes)
    word, lane = np.repeat(first_word, sizes) + within // 64, within % 64
    planes = np.zeros((64, int(words.sum())), np.uint64)
    bit = np.uint64(1) << lane.astype(np.uint64)
    for k in range(64):
        on = (prints >> np.uint64(k)) & np.uint64(1) == 1
        np.bitwise_or.at(planes[k], word[on], bit[on])
    open_lanes = np.zeros(planes.shape[1], np.uint64)
    np.bitwise_or.at(open_lanes, word[right], bit[right])
    at = np.zeros((planes.shape[1], 64), np.int64)
    at[word, lane] = np.arange(len(cells))

    queries = np.flatnonzero(left)
    per_query = np.repeat(words, sizes)[queries]
    found_i, found_j = [], []
    for part in np.array_split(np.arange(len(queries)), max(1, int(per_query.sum()) // 500_000)):
        n = per_query[part]
        q = np.repeat(queries[part], n)
        w = np.repeat(np.repeat(first_word, sizes)[queries[part]], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        far = ~open_lanes[w]
        counters = [np.zeros(len(q), np.uint64) for _ in range(radius.bit_length())]
        for k in range(0, 64, PLANES_PER_LOOK):
            for p in range(k, k + PLANES_PER_LOOK):
                carry = planes[p][w] ^ (np.uint64(0) - ((prints[q] >> np.uint64(p)) & np.uint64(1)))
                # The lanes' counters gain one where the bits differ. A lane that passes the radius stays far.
                at_radius = ~np.uint64(0)
                for b, c in enumerate(counters):
                    at_radius = at_radius & (c if radius >> b & 1 else ~c)
                far |= carry & at_radius
                for b in range(len(counters)):
                    counters[b], carry = counters[b] ^ carry, counters[b] & carry
            near = far != ~np.uint64(0)
            q, w, far, counters = q[near], w[near], far[near], [c[near] for c in counters]
        if len(q):
            lanes = np.unpackbits((~far).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            row, lane_no = np.nonzero(lanes)
            found_i.append(q[row])
            found_j.append(at[w[row], lane_no])
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *found_i]), np.concatenate([empty, *found_j])


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """(a, b) for distinct fingerprints at most ``radius`` bits apart.

    ``prints`` has one column of distinct signed 64-bit fingerprints.
    """
    spark = prints.sparkSession
    masks = [m - (1 << 64) if m >> 63 else m for m in _ranges(radius)]
    tables = F.explode(F.array(*(F.struct(F.lit(k).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for k, m in enumerate(masks))))
    keyed = prints.select("fingerprint", tables.alias("x")).select("fingerprint", "x.t", "x.key")
    shared = keyed.groupBy("t", "key").agg(F.count("*").alias("n")).where("n > 1")
    # A large bucket is dealt to all pairs of its blocks, a small one is its only block.
    own = keyed.join(shared, ["t", "key"]).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    own = own.withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
    dealt = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = dealt.select(
        "fingerprint",
        "own",
        F.least("own", "other").alias("i"),
        F.greatest("own", "other").alias("j"),
        F.xxhash64("t", "key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("cell", kind="stable")
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        own, i, j = (rows[c].to_numpy() for c in ("own", "i", "j"))
        a, b = close_pairs(values, rows["cell"].to_numpy(), own == i, own == j, radius)
        once = values[a].view(np.int64) != values[b].view(np.int64)
        a, b = values[a[once]].view(np.int64), values[b[once]].view(np.int64)
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions")) * 4
    return cells.groupBy(F.pmod("cell", F.lit(tasks)).alias("task")).applyInPandas(compare, "a long, b long").distinct()


def _grouped(docs: DataFrame, words_per_shingle: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, fingerprint) of every row, and (fingerprint, component, component_id) of every fingerprint.

    component_id is NULL where no row of the component has a doc_id.
    """
    prints = stage(docs.select("doc_id", fingerprint_of("text", words_per_shingle)), "fingerprints")
    firsts = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    links = fingerprint_links(firsts.select("fingerprint"), radius)
    member = components(links)
    named = firsts.join(member, firsts["fingerprint"] == member["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints, named.join(least, "component").select("fingerprint", "component", "component_id")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints link at ``radius`` or fewer differing bits.

    Returns one row per row of ``docs``: doc_id, fingerprint (16 hex digits),
    component_id (the smallest doc_id reachable over links, itself included).
    NULL, empty and blank texts share fingerprint zero. Columns of ``docs``
    other than doc_id and text are not read. An empty table gives no rows.
    """
    prints, groups = _grouped(docs, words_per_shingle, radius)
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first_of_each_group(docs: DataFrame, words_per_shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` without near-duplicates: the row with the smallest doc_id of each group stays.

    All columns are returned unchanged. Rows that repeat a doc_id stay together.
    Of a group in which no row has a doc_id, one row stays.
    """
    prints, groups = _grouped(docs, words_per_shingle, radius)
    first = prints.join(groups, "fingerprint").where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").select(docs.columns)
    if prints.where("doc_id IS NULL").isEmpty():
        return kept
    rows = docs.where("doc_id IS NULL").select(F.struct(*docs.columns).alias("row"), fingerprint_of("text", words_per_shingle))
    nameless = rows.join(groups.where("component_id IS NULL"), "fingerprint")
    return kept.union(nameless.groupBy("component").agg(F.min_by("row", F.xxhash64("row.text")).alias("row")).select("row.*"))
