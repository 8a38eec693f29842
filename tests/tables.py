"""Small operational tables built by the tests, with the full audit envelope."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from arrears.schemas import AUDIT_COLUMNS, SNAPSHOT_COLUMNS

T0 = dt.datetime(2026, 1, 5, 9, 0, 0)

TYPES = {
    "id": T.LongType(), "is_active": T.IntegerType(), "created_at": T.TimestampNTZType(),
    "created_by": T.LongType(), "updated_at": T.TimestampNTZType(), "updated_by": T.LongType(),
    "deleted_at": T.TimestampNTZType(), "deleted_by": T.LongType(),
    "loan_amount": T.DecimalType(18, 2), "outstanding_amount": T.DecimalType(18, 2),
    "birth_date": T.DateType(), "start_date": T.DateType(), "end_date": T.DateType(), "due_date": T.DateType(),
    "is_superadmin": T.IntegerType(), "is_agent": T.IntegerType(), "step": T.IntegerType(),
    "priority": T.IntegerType(), "total_unread": T.IntegerType(), "active_chat_limit": T.IntegerType(),
    "unread_replies": T.IntegerType(), "is_self": T.IntegerType(),
}
TIME_COLUMNS = {"expiration_time", "start_time", "end_time", "last_interact_time", "room_expiration_time",
                "init_by_self_timestamp", "sent_timestamp", "delivered_timestamp", "read_timestamp"}
ID_COLUMNS = {"company_id", "user_id", "role_id", "manager_id", "campaign_id", "customer_id", "campaign_flow_id",
              "wa_template_id", "channel_specific_id", "batch_id", "company_template_id", "wa_account_id",
              "wa_chat_room_id", "wa_campaign_detail_id", "campaign_flow_customer_id"}


def column_type(name: str) -> T.DataType:
    if name in TYPES:
        return TYPES[name]
    if name in TIME_COLUMNS:
        return T.TimestampNTZType()
    if name in ID_COLUMNS:
        return T.LongType()
    return T.StringType()


def schema_of(table: str) -> T.StructType:
    return T.StructType([T.StructField(c, column_type(c)) for c in AUDIT_COLUMNS + SNAPSHOT_COLUMNS[table]])


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Rows given as dicts; unspecified columns are NULL, ``is_active`` defaults to 1."""
    schema = schema_of(name)
    full = []
    for r in rows:
        r = {"is_active": 1, "created_at": T0, **r}
        full.append(tuple(r.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)
