"""Customer records that belong to the same debtor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.session import fresh_folder


def plain_number(phone: str | Column) -> Column:
    """A phone number's digits with the country code written as 0; NULL where none are left."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.nullif(F.regexp_replace(digits, "^62", "0"), F.lit(""))


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder, so that lost executors repeat one step and plans stay short."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(members: DataFrame) -> DataFrame:
    """(node, component) of all nodes that share keys, directly or through others; component is the smallest.

    ``members`` holds (node, key). In each round a node joins the first of all nodes
    it shares a key with, in a random order that is new each time. Joined nodes go on
    as one, and keys that hold a single node are left out, so each round has a
    fraction of the rows of the one before, also on long chains. Only minima move, so
    a key shared by very many nodes costs one row per task.
    """
    members = _stored(members.dropna().distinct(), "members")
    left, steps = members, []
    while True:
        place = F.struct(F.xxhash64("node", F.lit(len(steps))).alias("rank"), F.col("node").alias("first"))
        keys = left.groupBy("key").agg(F.min(place).alias("least"), F.max(place).alias("most"))
        keys = _stored(keys.where("least <> most").select("key", "least"), "keys")
        if keys.isEmpty():
            break
        shared = _stored(left.join(keys, "key"), "shared")
        steps.append(_stored(shared.groupBy("node").agg(F.min("least").alias("least")).select("node", "least.first"), "steps"))
        left = _stored(shared.join(steps[-1], "node").select(F.col("first").alias("node"), "key").distinct(), "left")
    nodes = members.select("node").distinct()
    if not steps:
        return nodes.select("node", F.col("node").alias("component"))
    found = steps.pop()
    while steps:
        later = found.select(F.col("node").alias("first"), F.col("first").alias("last"))
        found = _stored(steps.pop().join(later, "first", "left").select("node", F.coalesce("last", "first").alias("first")), "found")
    smallest = found.groupBy("first").agg(F.min("node").alias("component"))
    return nodes.join(found.join(smallest, "first"), "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def debtor_identities(customers: DataFrame) -> DataFrame:
    """customer_id, identity_id and number of customers of each record's debtor.

    Records are linked by an equal loan id, or an equal phone number however it is
    written. NULL and empty values link nothing. The identity is the smallest id
    that can be reached; a record without links is its own.
    """
    loans = F.concat(F.lit("loan "), F.nullif("loan_id", F.lit("")))
    keys = F.explode(F.array_compact(F.array(loans, F.concat(F.lit("phone "), plain_number("phone_number")))))
    shared = connected(customers.select(F.col("id").alias("node"), keys.alias("key")))
    found = customers.select(F.col("id").alias("customer_id")).join(shared.withColumnRenamed("node", "customer_id"), "customer_id", "left")
    found = found.select("customer_id", F.coalesce("component", "customer_id").alias("identity_id"))
    sizes = found.groupBy("identity_id").agg(F.count("*").alias("customers"))
    return found.join(sizes, "identity_id").select("customer_id", "identity_id", "customers")
