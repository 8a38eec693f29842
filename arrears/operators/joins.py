"""Join helpers that keep skewed or NULL-heavy keys from landing in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of shuffle buckets NULL join keys are spread over.
NULL_SPREAD = 256


def active(df: DataFrame) -> DataFrame:
    """Rows whose ``is_active`` is exactly 1; NULL, 0 and other values drop out."""
    return df.where(F.col("is_active") == 1)


def join_spreading_nulls(
    left: DataFrame,
    right: DataFrame,
    pairs: list[tuple[str, str]],
    how: str = "left",
    spreader: Column | None = None,
) -> DataFrame:
    """Equi-join ``left`` to ``right`` on ``pairs`` (left column, right column).

    Rows whose left key is NULL can never match, yet hash partitioning would
    send all of them to a single task. A salt column, zero for keyed rows and a
    hash bucket for NULL-keyed rows, is added to both sides' join keys: keyed
    rows partition exactly as before and NULL-keyed rows spread evenly. The
    result equals the plain join. ``spreader`` (default: all left columns)
    picks the bucket.
    """
    salt_l, salt_r = "__salt_l", "__salt_r"
    spreader = spreader if spreader is not None else F.struct(*[F.col(c) for c in left.columns])
    any_null = reduce(lambda a, b: a | b, [F.col(lc).isNull() for lc, _ in pairs])
    lhs = left.withColumn(salt_l, F.when(any_null, F.pmod(F.hash(spreader), F.lit(NULL_SPREAD))).otherwise(F.lit(0)))
    # Zero for every right row, written so the optimizer cannot fold it into a
    # constant: a folded salt would stop being a hash key of the shuffle.
    rhs = right.withColumn(salt_r, F.pmod(F.hash(*[F.col(rc) for _, rc in pairs]), F.lit(1)))
    cond = [lhs[lc] == rhs[rc] for lc, rc in pairs] + [lhs[salt_l] == rhs[salt_r]]
    return lhs.join(rhs, cond, how).drop(salt_l, salt_r)
