"""Token ids of a corpus as wavelet matrices, one per shard, in compressed Parquet files.

A wavelet matrix stores a sequence as one bit plane per binary digit of its
ids; each plane holds the digits in the order left by a stable partition on the
digits before. With counts of ones at regular steps, any token can be read, any
id counted up to a position, and its occurrences found, all from the planes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from arrears.llm.text import encoder_for

#: Tokens of one shard, about: a plane is worked on within a core's cache. A longer document is a shard of its own.
SHARD_TOKENS = 250_000
#: Bits between two stored counts of ones.
STEP = 512

SHARDS = "part int, shard int, n_tokens long, planes array<binary>, ones array<binary>, doc_ids binary, no_id binary, doc_ends binary"


@dataclass
class WaveletMatrix:
    """Succinct sequence of unsigned ids: packed bit planes, highest digit first, and counts of ones."""

    n: int
    planes: list[np.ndarray]
    ones: list[np.ndarray]

    @classmethod
    def build(cls, ids: np.ndarray, digits: int) -> WaveletMatrix:
        kind = np.uint16 if digits <= 16 else np.uint32
        a = ids.astype(kind)
        planes, ones = [], []
        for k in range(digits - 1, -1, -1):
            bits = (a & kind(1 << k)) != 0
            packed = np.zeros(-(-len(a) // STEP) * STEP // 8, np.uint8)
            packed[: -(-len(a) // 8)] = np.packbits(bits, bitorder="little")
            planes.append(packed)
            per_step = np.bitwise_count(packed.view(np.uint64)).reshape(-1, STEP // 64).sum(axis=1)
            ones.append(np.r_[0, np.cumsum(per_step)].astype("<u4"))
            a = np.concatenate([np.compress(~bits, a), np.compress(bits, a)])
        return cls(len(ids), planes, ones)

    def _rank(self, level: int, i: int) -> int:
        """Ones in the plane before position i."""
        block = i // STEP
        part = self.planes[level][block * STEP // 8 : -(-i // 8)]
        bits = int.from_bytes(part.tobytes(), "little") & ((1 << (i - block * STEP)) - 1)
        return int(self.ones[level][block]) + bits.bit_count()

    def access(self, i: int) -> int:
        """The id at position i."""
        value = 0
        for k, plane in enumerate(self.planes):
            bit = int(plane[i // 8]) >> (i % 8) & 1
            value, ones = value << 1 | bit, self._rank(k, i)
            i = self.n - int(self.ones[k][-1]) + ones if bit else i - ones
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        low, high = 0, end
        for k in range(len(self.planes)):
            a, b = self._rank(k, low), self._rank(k, high)
            zeros = self.n - int(self.ones[k][-1])
            low, high = (zeros + a, zeros + b) if token >> (len(self.planes) - 1 - k) & 1 else (low - a, high - b)
        return low, high

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of an id before position ``end`` (default: in all)."""
        if token >> len(self.planes):
            return 0
        low, high = self._range(token, self.n if end is None else end)
        return high - low

    def select(self, token: int, k: int) -> int:
        """Position of the k-th occurrence (from 0) of an id."""
        if not 0 <= k < self.count(token):
            raise IndexError(k)
        i = self._range(token, self.n)[0] + k
        for level in range(len(self.planes) - 1, -1, -1):
            zeros = self.n - int(self.ones[level][-1])
            bit = token >> (len(self.planes) - 1 - level) & 1
            want, low, high = (i - zeros if bit else i), 0, self.n
            while low < high:  # the position whose digit is the wanted one and has ``want`` such before it
                mid = (low + high) // 2
                ones = self._rank(level, mid + 1)
                if (ones if bit else mid + 1 - ones) <= want:
                    low = mid + 1
                else:
                    high = mid
            i = low
        return i

    def decode(self) -> np.ndarray:
        """All ids in order, rebuilt from the lowest digit up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        value = np.zeros(self.n, kind)
        for k, plane in enumerate(reversed(self.planes)):
            bits = np.unpackbits(plane, count=self.n, bitorder="little").view(bool)
            one, zero = np.flatnonzero(bits), np.flatnonzero(~bits)
            above = np.empty(self.n, kind)
            above[zero], above[one] = value[: len(zero)], value[len(zero) :] | kind(1 << k)
            value = above
        return value.astype("<u4")


def _shard_row(part: int, shard: int, docs: list[tuple[int | None, bytes]], digits: int) -> dict:
    matrix = WaveletMatrix.build(np.frombuffer(b"".join(x for _, x in docs), "<u4"), digits)
    return {
        "part": part,
        "shard": shard,
        "n_tokens": matrix.n,
        "planes": [p.tobytes() for p in matrix.planes],
        "ones": [o.tobytes() for o in matrix.ones],
        "doc_ids": np.array([0 if d is None else d for d, _ in docs], "<i8").tobytes(),
        "no_id": np.array([d is None for d, _ in docs]).tobytes(),
        "doc_ends": np.cumsum([len(x) // 4 for _, x in docs]).astype("<i8").tobytes(),
    }


def matrix_of(row) -> WaveletMatrix:
    """The wavelet matrix of a stored shard."""
    return WaveletMatrix(int(row.n_tokens), [np.frombuffer(p, np.uint8) for p in row.planes], [np.frombuffer(o, "<u4") for o in row.ones])


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int, vocabulary_size: int) -> None:
    """Encode every whole text, append ``end_id`` and write the ids in ascending doc_id order to ``path``.

    The new folder gets one compressed file per range of ids, with a row per shard.
    NULL and empty texts are their end id alone; rows without an id come first;
    rows that repeat an id are all kept. Only doc_id and text are read.
    """
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary)
    digits = (vocabulary_size - 1).bit_length()
    end = np.array([end_id], "<u4").tobytes()

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = encoder_for(spec.value), TaskContext.get().partitionId()
        shard, held, tokens = 0, [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                held.append((None if doc_id is None else int(doc_id), encoder.encode(text) + end))
                tokens += len(held[-1][1]) // 4
                if tokens >= SHARD_TOKENS:
                    yield pd.DataFrame([_shard_row(part, shard, held, digits)])
                    shard, held, tokens = shard + 1, [], 0
        if held:
            yield pd.DataFrame([_shard_row(part, shard, held, digits)])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # pandas would round long ids beside a NULL, so they reach it as text.
    ordered = ordered.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    ordered.mapInPandas(build, SHARDS).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ids from a folder of shards.

    Columns: doc_id, start (ids of all documents before it), n_tokens, ids_crc32
    (of the little-endian 32-bit ids).
    """
    shards = spark.read.schema(SHARDS).parquet(path)
    sizes = shards.select("part", "shard", "n_tokens")

    def before(column: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # Only one row per file is summed in one task; shards are summed file by file.
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", before("n", Window.orderBy("part")).alias("part_base"))
    within = before("n_tokens", Window.partitionBy("part").orderBy("shard"))
    bases = sizes.withColumn("within_part", within).join(parts, "part").select("part", "shard", (F.col("part_base") + F.col("within_part")).alias("base"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = memoryview(matrix_of(row).decode().tobytes())
                ends = np.frombuffer(row.doc_ends, "<i8")
                starts = np.r_[0, ends[:-1]]
                yield pd.DataFrame(
                    {
                        "part": row.part,
                        "shard": row.shard,
                        "doc_id": pd.array(np.frombuffer(row.doc_ids, "<i8"), "Int64").copy(),
                        "within": starts,
                        "n_tokens": ends - starts,
                        "ids_crc32": [crc32(ids[4 * a : 4 * b]) for a, b in zip(starts, ends)],
                    }
                ).assign(doc_id=lambda x: x["doc_id"].mask(np.frombuffer(row.no_id, bool)))

    rows = shards.mapInPandas(decode, "part int, shard int, doc_id long, within long, n_tokens long, ids_crc32 long")
    return rows.join(bases, ["part", "shard"]).select("doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def token_positions(spark: SparkSession, path: str, token: int) -> DataFrame:
    """(part, shard, position) of every occurrence of an id, looked up in each shard's planes."""

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                matrix = matrix_of(row)
                yield pd.DataFrame({"part": row.part, "shard": row.shard, "position": [matrix.select(token, k) for k in range(matrix.count(token))]})

    return spark.read.schema(SHARDS).parquet(path).mapInPandas(look_up, "part int, shard int, position long")
