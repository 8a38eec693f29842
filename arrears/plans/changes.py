"""What changed in a table between two snapshots of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(before: DataFrame, after: DataFrame, table: str) -> DataFrame:
    """Rows of ``table`` that were added, removed or changed: table_name, id, change, changed_columns.

    Both snapshots have the same columns, and rows with one id are copies of each
    other. They are brought together by one aggregate on the id, which combines
    copies before the shuffle. NULL equals NULL; text is compared exactly.
    """
    columns = [c for c in before.columns if c != "id"]
    row = F.struct(*columns)
    both = before.select("id", row.alias("old"), F.lit(None).cast(before.select(row).schema[0].dataType).alias("new")).unionByName(
        after.select("id", F.lit(None).cast(after.select(row).schema[0].dataType).alias("old"), row.alias("new"))
    )
    paired = both.groupBy("id").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    differing = F.array_compact(F.array(*(F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), c) for c in columns)))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size("differing") > 0, "changed")
    return (
        paired.withColumn("differing", differing)
        .select(F.lit(table).alias("table_name"), "id", change.alias("change"), F.when(change == "changed", F.col("differing")).alias("changed_columns"))
        .where("change IS NOT NULL")
    )
