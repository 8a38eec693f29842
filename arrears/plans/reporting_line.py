"""Totals over whole teams, following the reporting line through all its levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.session import fresh_folder

REACHED = "company_id long, manager_id long, user_id long, level int"


def all_reports(managers: DataFrame) -> DataFrame:
    """Every user below each manager of a company, with the fewest links between them as ``level``.

    Each pass follows one more link from the users found last and keeps those not
    found before, so cycles end and the number of passes is the depth of the
    deepest team. Passes are written to the shared folder, one partition a level.
    """
    spark = managers.sparkSession
    folder = fresh_folder(spark, "reports")
    links = managers.where("manager_id <> user_id AND company_id IS NOT NULL").select("company_id", "manager_id", "user_id").distinct()
    links.write.parquet(f"{folder}/level=1")
    reached = spark.read.schema(REACHED).parquet(folder)
    step = reached.where("level = 1").select("company_id", F.col("manager_id").alias("via"), F.col("user_id").alias("next"))
    level = 1
    while not reached.where(F.col("level") == level).isEmpty():
        last = reached.where(F.col("level") == level).withColumnRenamed("user_id", "via")
        further = last.join(step, ["company_id", "via"]).where("next <> manager_id").select("company_id", "manager_id", F.col("next").alias("user_id"))
        new = further.distinct().join(reached, ["company_id", "manager_id", "user_id"], "left_anti")
        level += 1
        new.write.parquet(f"{folder}/level={level}")
        reached = spark.read.schema(REACHED).parquet(folder)
    return reached


def reporting_tree_totals(managers: DataFrame, funnel_rows: DataFrame) -> DataFrame:
    """Team size, depth and message totals per company and manager.

    ``funnel_rows`` is the message funnel per campaign detail and user; each report
    counts once, however many ways lead to it.
    """
    counts = ["num_sent", "num_delivered", "num_read"]
    per_user = funnel_rows.groupBy("user_id").agg(*(F.sum(c).alias(c) for c in counts))
    team = all_reports(managers).join(per_user, "user_id", "left")
    return team.groupBy("company_id", "manager_id").agg(
        F.count_if(F.col("level") == 1).alias("direct_reports"),
        F.count("*").alias("all_reports"),
        F.max("level").alias("levels"),
        *(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts),
    )
