"""Column layouts shared by the snapshot, model and call-report code.

Operational tables all start with the same audit envelope; the snapshot
copies that envelope and then a fixed list of business columns per table.
The call-report feed has a 23-header workbook layout and a 25-column
typed layout shared by the converted CSV files, the bronze log and the fact.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Audit envelope that leads every operational table and every bronze snapshot.
AUDIT_COLUMNS = [
    "id",
    "is_active",
    "created_at",
    "created_by",
    "updated_at",
    "updated_by",
    "deleted_at",
    "deleted_by",
]

# Business columns copied after the audit envelope, per operational table.
SNAPSHOT_COLUMNS: dict[str, list[str]] = {
    "users": ["email", "phone", "full_name", "gender", "birth_place", "birth_date", "is_superadmin"],
    "users_roles": ["user_id", "role_id", "company_id", "unique_id"],
    "roles": ["company_id", "name", "is_agent"],
    "companies_users_managers": ["company_id", "user_id", "manager_id"],
    "companies": ["name", "type", "client_type", "project_name"],
    "customers": [
        "batch_id", "loan_id", "company_id", "company_template_id", "name",
        "phone_number", "loan_amount", "outstanding_amount", "due_date",
    ],
    "campaigns": [
        "company_id", "name", "description", "start_date", "end_date",
        "latest_status", "daily_start_time", "daily_end_time",
    ],
    "campaign_customers": ["campaign_id", "customer_id", "status", "expiration_time", "priority"],
    "campaign_flows": [
        "channel_specific_id", "name", "campaign_id", "step", "status",
        "start_time", "end_time", "post_condition", "channel_specific_type",
    ],
    "campaign_flow_customers": [
        "campaign_flow_id", "customer_id", "user_id", "status",
        "expiration_time", "total_unread", "last_interact_time",
    ],
    "wa_accounts": [
        "company_id", "phone_number", "active_chat_limit", "provider_type",
        "status", "wa_phone_number_id",
    ],
    "wa_templates": [
        "company_id", "type", "provider_type", "name", "content", "file_key",
        "status", "meta_template_name", "rejected_reason",
    ],
    "wa_campaign_details": ["campaign_id", "wa_template_id", "type", "provider_type"],
    "wa_chats": [
        "wa_message_id", "wa_chat_room_id", "is_self", "message", "status",
        "sent_timestamp", "delivered_timestamp", "read_timestamp",
        "wa_campaign_detail_id", "user_id", "type", "failed_reason", "raw",
    ],
    "wa_chat_rooms": [
        "wa_account_id", "phone_number", "unread_replies",
        "room_expiration_time", "init_by_self_timestamp",
    ],
    "wa_agent_customer_rooms": ["campaign_flow_customer_id", "wa_chat_room_id"],
    "campaign_flow_agents": ["campaign_flow_id", "user_id", "status"],
}

# Tables the hourly warehouse refresh snapshots, in write order.
WAREHOUSE_SNAPSHOTS = [
    "users", "users_roles", "roles", "companies_users_managers", "companies",
    "customers", "campaigns", "campaign_customers", "campaign_flows",
    "campaign_flow_customers", "wa_accounts", "wa_templates",
    "wa_campaign_details", "wa_chats", "wa_chat_rooms", "wa_agent_customer_rooms",
]

# Workbook headers every call report must carry after header normalisation.
# The second USERID column arrives as USERID.1; TL is the only optional header.
CALL_REPORT_HEADERS = [
    "USERID",
    "TL",
    "COLLECTORNAME",
    "NAMEPROJECT",
    "USERID.1",
    "CAMPAIGN",
    "DEBTORNAME",
    "DPD",
    "AMOUNTDUE",
    "STATUS",
    "SUBSTATUS",
    "CALLDURATION",
    "CALLDATE",
    "TIMEDATE",
    "ACTIVITYCODE",
    "PTPAMOUNT",
    "PTPDATE",
    "SPOKEWITH",
    "CONTACTEDNUMBER",
    "REMARKS",
    "LOANTYPE",
    "BUCKETR",
    "CASEID2",
]
OPTIONAL_CALL_HEADERS = {"TL"}
REQUIRED_CALL_HEADERS = [h for h in CALL_REPORT_HEADERS if h not in OPTIONAL_CALL_HEADERS]


def call_column_name(header: str) -> str:
    """Typed column that holds a report header: lower case, no dot."""
    return header.lower().replace(".", "")


# Typed call-result layout: the CSV files, the bronze log and the fact share it.
# Time of day stays a validated HH:MM:SS[.ffffff] string.
CALL_RESULT_SCHEMA = T.StructType(
    [
        T.StructField(call_column_name(h), T.DateType() if h == "CALLDATE" else T.StringType())
        for h in CALL_REPORT_HEADERS
    ]
    + [
        T.StructField("filename", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
CALL_RESULT_COLUMNS = [f.name for f in CALL_RESULT_SCHEMA.fields]

# Decoded workbook rows: one row per sheet row, cells as text.
SHEET_ROW_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("row_number", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
