"""Gold marts: every row repeated for each viewer who may see it.

The marts read the stored visibility table (``dim_user_view``) and keep the
duplicates and NULLs the visibility rules produce; deduplication happens only
on the projections named below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.operators.funnel import message_funnel, room_reply_counts

OVERVIEW_COLUMNS = [
    "user_view_as_id", "user_view_as_email", "campaign_id", "campaign_name", "campaign_status",
    "customer_id", "customer_name", "customer_phone_number", "customer_loan_amount",
    "customer_outstanding_amount", "customer_status",
]


def _customer_columns(prefix: str) -> list:
    return [
        F.col(f"{prefix}.id").alias("customer_id"),
        F.col(f"{prefix}.name").alias("customer_name"),
        F.col(f"{prefix}.phone_number").alias("customer_phone_number"),
        F.col(f"{prefix}.loan_amount").alias("customer_loan_amount"),
        F.col(f"{prefix}.outstanding_amount").alias("customer_outstanding_amount"),
        F.col(f"{prefix}.status").alias("customer_status"),
    ]


def mv_campaign_overview(user_view: DataFrame, assignments: DataFrame, customers: DataFrame) -> DataFrame:
    """Debtors visible per viewer and campaign.

    Agent viewers (``user_view_is_agent = 1``) see the debtors assigned to each
    user they see in that campaign (themselves and direct reports); other
    viewers (flag 0) see every debtor of the campaign; a NULL flag sees
    nothing. The two branches are a bag union and are not deduplicated.
    """
    # Each "viewer LEFT JOIN debtors" is written as (debtors INNER JOIN
    # viewers) plus (viewers with no debtor): the same rows, but a campaign or
    # agent holding a large share of all debtors sits in an inner join, whose
    # skewed partitions adaptive execution splits; the preserved-side rule of
    # a left join would keep them in one task.
    agent_view = (
        user_view.where(F.col("user_view_is_agent") == 1)
        .select("user_view_as_id", "user_view_as_email", "user_view_is_agent", "user_id",
                "company_id", "campaign_id", "campaign_name", "campaign_status")
        .distinct()
        .alias("v")
    )
    assigned = assignments.select("agent_id", "company_id", "campaign_id", "customer_id").distinct().alias("a")
    k = customers.alias("k")
    no_customer = [F.lit(None).cast(customers.schema[c].dataType).alias(a)
                   for c, a in [("id", "customer_id"), ("name", "customer_name"),
                                ("phone_number", "customer_phone_number"), ("loan_amount", "customer_loan_amount"),
                                ("outstanding_amount", "customer_outstanding_amount"), ("status", "customer_status")]]
    view_cols = ["user_view_as_id", "user_view_as_email", "campaign_id", "campaign_name", "campaign_status"]
    on_assignment = (F.col("v.user_id") == F.col("a.agent_id")) & (F.col("v.campaign_id") == F.col("a.campaign_id"))
    agent_matched = (
        assigned.join(agent_view, on_assignment, "inner")
        .join(
            k,
            (F.col("a.customer_id") == F.col("k.id")) & (F.col("a.campaign_id") == F.col("k.campaign_id")),
            "left",
        )
        .select(*[F.col(f"v.{c}") for c in view_cols], *_customer_columns("k"))
    )
    assigned_keys = assigned.select("agent_id", "campaign_id").distinct().alias("a")
    agent_alone = agent_view.join(assigned_keys, on_assignment, "left_anti").select(
        *[F.col(f"v.{c}") for c in view_cols], *no_customer
    )
    other_view = (
        user_view.where(F.col("user_view_is_agent") == 0)
        .select("user_view_as_id", "user_view_as_email", "user_view_is_agent", "campaign_id",
                "campaign_name", "campaign_status")
        .distinct()
        .alias("o")
    )
    on_campaign = F.col("o.campaign_id") == F.col("k.campaign_id")
    other_matched = k.join(other_view, on_campaign, "inner").select(
        *[F.col(f"o.{c}") for c in view_cols], *_customer_columns("k")
    )
    debtor_campaigns = customers.select("campaign_id").distinct().alias("k")
    other_alone = other_view.join(debtor_campaigns, on_campaign, "left_anti").select(
        *[F.col(f"o.{c}") for c in view_cols], *no_customer
    )
    agent_branch = agent_matched.unionByName(agent_alone)
    other_branch = other_matched.unionByName(other_alone)
    return agent_branch.unionByName(other_branch).select(*OVERVIEW_COLUMNS)


CHAT_VIEW_COLUMNS = [
    "user_view_as_id", "user_view_as_email", "user_view_is_agent", "user_id", "email", "full_name",
    "is_agent", "company_id", "company_name", "campaign_id", "campaign_name", "campaign_status",
    "campaign_type",
]


def mv_waba_chat(user_view: DataFrame, campaigns: DataFrame, chats: DataFrame) -> DataFrame:
    """Sent, delivered, read and reply counts per visibility row and channel detail.

    ``campaigns`` is ``dim_campaigns`` and ``chats`` is ``dim_waba_chat``. Each
    visibility row is paired with every detail of its campaign; the funnel is
    attached on (detail, user) and the replied-room count on the funnel's own
    pair. Pairs with no messages keep NULL counts. The two aggregates run
    before any join, so the large message table is reduced first.
    """
    v = user_view.select(*CHAT_VIEW_COLUMNS).alias("v")
    c = campaigns.select(F.col("id").alias("c_campaign_id"), "details_id")
    funnel = message_funnel(chats).select(
        F.col("wa_campaign_detail_id").alias("f_detail"), F.col("user_id").alias("f_user"),
        "num_sent", "num_delivered", "num_read",
    )
    replies = room_reply_counts(chats).select(
        F.col("wa_campaign_detail_id").alias("r_detail"), F.col("user_id").alias("r_user"), "num_reply",
    )
    return (
        v.join(c, F.col("v.campaign_id") == F.col("c_campaign_id"), "left")
        .join(funnel, (F.col("details_id") == F.col("f_detail")) & (F.col("v.user_id") == F.col("f_user")), "left")
        .join(replies, (F.col("f_detail") == F.col("r_detail")) & (F.col("f_user") == F.col("r_user")), "left")
        .select(*[F.col(f"v.{c}") for c in CHAT_VIEW_COLUMNS], "num_sent", "num_delivered", "num_read", "num_reply")
    )


VIEWER_USER_COLUMNS = [
    "user_view_as_id", "user_view_as_email", "user_id", "full_name", "email", "company_id", "company_name",
]


def mv_wa_accounts(user_view: DataFrame, accounts: DataFrame) -> DataFrame:
    """Messaging accounts of each visible user's company, per viewer;
    NULL account columns when the company has none."""
    v = user_view.select(*VIEWER_USER_COLUMNS).distinct().alias("v")
    a = accounts.alias("a")
    return v.join(a, F.col("v.company_id") == F.col("a.company_id"), "left").select(
        *[F.col(f"v.{c}") for c in VIEWER_USER_COLUMNS],
        F.col("a.id").alias("wa_account_id"),
        "a.wa_phone_number_id", "a.phone_number", "a.active_chat_limit", "a.provider_type", "a.status",
    )


def mv_wa_templates(user_view: DataFrame, templates: DataFrame) -> DataFrame:
    """Message templates of each visible user's company with review status
    and rejection reason, per viewer; NULL template columns when none."""
    v = user_view.select(*VIEWER_USER_COLUMNS).distinct().alias("v")
    t = templates.alias("t")
    return v.join(t, F.col("v.company_id") == F.col("t.company_id"), "left").select(
        *[F.col(f"v.{c}") for c in VIEWER_USER_COLUMNS],
        F.col("t.id").alias("wa_template_id"),
        F.col("t.type").alias("wa_template_type"),
        F.col("t.provider_type").alias("wa_template_provider_type"),
        F.col("t.name").alias("wa_template_name"),
        F.col("t.status").alias("wa_template_status"),
        F.col("t.meta_template_name").alias("wa_meta_template_name"),
        F.col("t.rejected_reason").alias("wa_template_rejected_reason"),
    )


def mv_agent_status(user_view: DataFrame, flows: DataFrame, agents: DataFrame) -> DataFrame:
    """Each visible user's status in each campaign flow step, per viewer.

    Flows and agent rows are unfiltered: every distinct recorded status shows,
    inactive rows included, not only the latest. Users with no flow or no
    agent row drop out.
    """
    v = user_view.select(
        "user_view_as_id", "user_view_as_email", "user_id", "full_name", "email",
        "campaign_id", "campaign_name", "campaign_status",
    ).distinct().alias("v")
    f = flows.select("id", "campaign_id", "name", "step").distinct().alias("f")
    a = agents.select("user_id", "campaign_flow_id", "status").distinct().alias("a")
    return (
        v.join(f, F.col("v.campaign_id") == F.col("f.campaign_id"), "inner")
        .join(a, (F.col("v.user_id") == F.col("a.user_id")) & (F.col("f.id") == F.col("a.campaign_flow_id")), "inner")
        .select(
            "v.user_view_as_id", "v.user_view_as_email", "v.user_id", "v.full_name", "v.email",
            "v.campaign_id", "v.campaign_name", "v.campaign_status",
            F.col("f.name").alias("campaign_flow_name"),
            F.col("f.step").alias("campaign_flow_step"),
            F.col("a.status").alias("status"),
        )
    )
