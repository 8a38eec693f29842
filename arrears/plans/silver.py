"""Silver dimensions and facts: current-state tables, recomputed whole.

Each model is a pure function of DataFrames. Soft deletes are applied only
where the model says so (``is_active = 1``); ``deleted_at`` is never tested,
duplicates are kept, and every join is a plain equi-join on which NULL keys
never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.operators.joins import active, join_spreading_nulls


def dim_users(users: DataFrame) -> DataFrame:
    """Active staff accounts with their profile columns, text unchanged."""
    return active(users).select(
        "id", "created_at", "updated_at", "email", "phone", "full_name",
        "gender", "birth_place", "birth_date", "is_superadmin",
    )


def dim_companies(companies: DataFrame) -> DataFrame:
    """Active client companies."""
    return active(companies).select(
        "id", "created_at", "updated_at", "name", "type", "client_type", "project_name"
    )


def dim_roles(users_roles: DataFrame, roles: DataFrame, companies: DataFrame,
              managers: DataFrame) -> DataFrame:
    """One row per active role grant and manager link.

    Only the grant is filtered. The role must belong to the grant's company,
    otherwise company, role name and agent flag are NULL. A grant with k
    manager rows gives k rows, and one row with a NULL manager if it has none.
    """
    g = active(users_roles).alias("g")
    r = roles.select("id", "company_id", "name", "is_agent").alias("r")
    c = companies.select("id").alias("c")
    m = managers.select("company_id", "user_id", "manager_id").alias("m")
    return (
        g.join(r, (F.col("r.id") == F.col("g.role_id")) & (F.col("r.company_id") == F.col("g.company_id")), "left")
        .join(c, F.col("c.id") == F.col("g.company_id"), "left")
        .join(m, (F.col("m.company_id") == F.col("g.company_id")) & (F.col("m.user_id") == F.col("g.user_id")), "left")
        .select(
            F.col("g.unique_id").alias("users_roles_unique_id"),
            F.col("r.company_id").alias("company_id"),
            F.col("g.user_id").alias("user_id"),
            F.col("m.manager_id").alias("manager_id"),
            F.col("r.name").alias("role_name"),
            F.col("r.is_agent").alias("is_agent"),
        )
    )


def dim_campaigns(campaigns: DataFrame, details: DataFrame) -> DataFrame:
    """Active campaigns paired with each active messaging channel detail.

    A campaign with no active detail is absent; one with n details has n rows.
    """
    k = active(campaigns).alias("k")
    w = active(details).select("id", "campaign_id", "type", "provider_type").alias("w")
    return k.join(w, F.col("w.campaign_id") == F.col("k.id"), "inner").select(
        "k.id", "k.company_id", "k.name", "k.description", "k.start_date", "k.end_date",
        "k.latest_status", "k.daily_start_time", "k.daily_end_time",
        F.col("w.type").alias("type"),
        F.col("w.provider_type").alias("wa_provider_type"),
        F.col("w.id").alias("details_id"),
    )


def dim_customers(campaign_customers: DataFrame, customers: DataFrame) -> DataFrame:
    """Debtors per campaign membership with their loans; neither side filtered.

    ``id`` is the customer's and repeats across memberships; ``status`` is the
    membership's.
    """
    cc = campaign_customers.alias("cc")
    cu = customers.alias("cu")
    return cc.join(cu, F.col("cu.id") == F.col("cc.customer_id"), "inner").select(
        F.col("cc.customer_id").alias("id"),
        F.col("cc.campaign_id").alias("campaign_id"),
        F.col("cu.company_id").alias("company_id"),
        "cu.name", "cu.phone_number", "cu.loan_amount", "cu.outstanding_amount", "cu.due_date",
        F.col("cc.status").alias("status"),
    )


def dim_user_view(roles: DataFrame, users: DataFrame, companies: DataFrame,
                  campaigns: DataFrame) -> DataFrame:
    """Visibility table: who may see which user, company and campaign rows.

    Inputs are ``dim_roles``, ``dim_users``, ``dim_companies`` and
    ``dim_campaigns``. A role row is shown to its own user and, if it names a
    manager, to that manager, whose email and agent flag come from their own
    active account and role in that company (NULL when absent, one row per
    matching role). What a viewer sees is company wide and one level deep, so the
    viewers of every role row are settled first, on tables of staff size, and
    the company's campaigns join last.
    """
    account = users.select(F.col("id").alias("viewer"), F.col("email").alias("viewer_email"))
    flags = roles.select(F.col("user_id").alias("viewer"), "company_id", F.col("is_agent").alias("viewer_is_agent"))
    # Each manager is looked up once per company, however many people report to them.
    managers = (
        roles.where("manager_id IS NOT NULL").select(F.col("manager_id").alias("viewer"), "company_id").distinct()
        .join(account, "viewer", "left")
        .join(flags, ["viewer", "company_id"], "left")
    )
    staff = users.select(F.col("id").alias("user_id"), "email", "full_name", "is_superadmin")
    firms = companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"))
    seats = roles.join(staff, "user_id").join(firms, "company_id")
    to_self = seats.select("*", F.col("user_id").alias("viewer"), F.col("email").alias("viewer_email"), F.col("is_agent").alias("viewer_is_agent"))
    to_manager = seats.withColumn("viewer", F.col("manager_id")).join(managers, ["viewer", "company_id"])
    offers = campaigns.select(
        "company_id", F.col("id").alias("campaign_id"), F.col("name").alias("campaign_name"),
        F.col("latest_status").alias("campaign_status"), F.col("type").alias("campaign_type"),
    )
    return to_self.unionByName(to_manager).join(offers, "company_id").select(
        F.col("viewer").alias("user_view_as_id"), F.col("viewer_email").alias("user_view_as_email"),
        F.col("viewer_is_agent").alias("user_view_is_agent"),
        "user_id", "manager_id", "email", "full_name", "is_superadmin", "company_id", "company_name",
        F.col("users_roles_unique_id").alias("role_id"), "role_name", "is_agent",
        "campaign_id", "campaign_name", "campaign_status", "campaign_type",
    )


def dim_waba_chat(chats: DataFrame, users: DataFrame, rooms: DataFrame) -> DataFrame:
    """Active messages with their room's account and phone fields and the
    sender's email. Users and rooms are unfiltered; copies stay copies.

    Inbound messages carry no user and a few carry no room; those NULL keys
    are spread over many tasks instead of one (see ``join_spreading_nulls``).
    """
    m = active(chats).select(
        "id", "wa_message_id", "wa_chat_room_id", "is_self", "message", "status",
        "sent_timestamp", "delivered_timestamp", "read_timestamp",
        "wa_campaign_detail_id", "user_id",
    )
    u = users.select(F.col("id").alias("u_id"), F.col("email").alias("user_email"))
    rm = rooms.select(
        F.col("id").alias("room_id"), "wa_account_id",
        F.col("phone_number").alias("room_phone_number"), "unread_replies", "room_expiration_time",
    )
    spreader = F.col("id")
    joined = join_spreading_nulls(m, u, [("user_id", "u_id")], "left", spreader)
    joined = join_spreading_nulls(joined, rm, [("wa_chat_room_id", "room_id")], "left", spreader)
    return joined.select(
        "wa_message_id", "wa_chat_room_id", "wa_account_id",
        F.col("room_phone_number").alias("phone_number"),
        "unread_replies", "room_expiration_time", "is_self", "message", "status",
        "sent_timestamp", "delivered_timestamp", "read_timestamp",
        "wa_campaign_detail_id", "user_id", "user_email",
    )


def dim_wa_accounts(accounts: DataFrame) -> DataFrame:
    """Active messaging accounts per company."""
    return active(accounts).select(
        "id", "company_id", "phone_number", "active_chat_limit", "provider_type",
        "status", "wa_phone_number_id",
    )


def dim_wa_templates(templates: DataFrame) -> DataFrame:
    """Active message templates with review status and rejection reason."""
    return active(templates).select(
        "id", "company_id", "type", "provider_type", "name", "content", "file_key",
        "status", "meta_template_name", "rejected_reason",
    )


def fact_agent_assignments(agents: DataFrame, assignments: DataFrame, flows: DataFrame,
                           campaigns: DataFrame) -> DataFrame:
    """Agent and debtor pairs per campaign flow, plus idle agents and
    unassigned debtors, with campaign and company.

    Both sides are filtered to active rows before the full join, so an idle
    agent has NULL debtor fields and an unassigned debtor a NULL agent (or the
    agent named on the debtor row when that agent row is inactive).
    """
    a = active(agents).select(
        F.col("campaign_flow_id").alias("a_flow"), F.col("user_id").alias("a_user"),
        F.col("status").alias("agent_status"),
    )
    c = active(assignments).select(
        F.col("campaign_flow_id").alias("c_flow"), F.col("user_id").alias("c_user"),
        "customer_id", F.col("status").alias("customer_status"), "expiration_time",
        "total_unread", "last_interact_time",
    )
    # The full join is written as (debtor rows left-joined to agent rows) plus
    # (agent rows with no debtor row): the same rows, but the large debtor
    # side is the preserved side of a left join, which adaptive execution can
    # split when one agent holds a large share of all debtors. A full outer
    # join could not be split. Debtor rows with no agent are spread by salt.
    with_agent = join_spreading_nulls(
        c, a, [("c_flow", "a_flow"), ("c_user", "a_user")], "left", F.col("customer_id")
    )
    idle = a.join(
        c.select("c_flow", "c_user").distinct(),
        (F.col("a_flow") == F.col("c_flow")) & (F.col("a_user") == F.col("c_user")),
        "left_anti",
    )
    debtor_cols = ["customer_id", "customer_status", "expiration_time", "total_unread", "last_interact_time"]
    pairs = with_agent.select(
        F.coalesce("a_flow", "c_flow").alias("campaign_flow_id"),
        F.coalesce("a_user", "c_user").alias("agent_id"),
        "agent_status", *debtor_cols,
    ).unionByName(
        idle.select(
            F.col("a_flow").alias("campaign_flow_id"), F.col("a_user").alias("agent_id"), "agent_status",
            *[F.lit(None).cast(c.schema[n].dataType).alias(n) for n in debtor_cols],
        )
    )
    f = flows.select(F.col("id").alias("f_id"), F.col("campaign_id").alias("campaign_id"))
    k = campaigns.select(F.col("id").alias("k_id"), F.col("company_id").alias("company_id"))
    return (
        pairs.join(f, F.col("campaign_flow_id") == F.col("f_id"), "left")
        .join(k, F.col("campaign_id") == F.col("k_id"), "left")
        .select(
            "company_id", "campaign_id", "campaign_flow_id", "agent_id", "agent_status",
            "customer_id", "customer_status", "expiration_time", "total_unread", "last_interact_time",
        )
    )
