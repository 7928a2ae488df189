"""Keyed changes to ledger tables: updates, account edits with their audit trail,
and account deletion with its cascades.

Parquet tables are immutable, so every change produces a new snapshot
DataFrame; the jobs in :mod:`duesbook.plans.change_jobs` write it to a fresh
folder and never overwrite the table being read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook.functions.ledger import norm_enum
from duesbook.functions.text import fold
from duesbook.operators.graph import connected_components
from duesbook.workspace import materialize

EDITABLE_ACCOUNT_COLUMNS = ["username", "full_name", "email", "phone", "role", "is_active"]


def update_rows(df: DataFrame, changes: DataFrame, key: str = "id", now: Column | None = None,
                stamp: str = "updated_at", always_stamp: bool = False) -> DataFrame:
    """Apply at most one change per key; stamp ``stamp`` where a value really changed.

    ``changes`` holds ``key`` and the new values of some columns.  A matched row
    takes every given value, NULL included (a match flag, not ``coalesce``, so a
    value can be cleared).  With ``always_stamp`` every matched row is stamped,
    changed or not, as the account-update trigger does.
    """
    now = F.current_timestamp() if now is None else now
    cols = [c for c in changes.columns if c != key]
    ch = changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in cols],
                        F.lit(True).alias("_hit"))
    j = df.join(ch, key, "left")
    hit = F.col("_hit").isNotNull()
    changed = reduce(lambda a, b: a | b,
                     [~F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in cols], F.lit(False))
    stamped = hit if always_stamp else (hit & changed)
    out = []
    for c in df.columns:
        if c in cols:
            out.append(F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == stamp:
            out.append(F.when(stamped, now).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def resolve_user_edits(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Edits that apply, in order: those naming an account whose new username no other
    account holds (case/accent/trailing-space blind) at the edit's moment.

    Whether an edit applies depends on which earlier edits applied, but only among accounts
    that compete for a name.  Such accounts are grouped, directly or through others, and the
    edits of each group are decided one after another in one pass; all other edits apply.
    """
    ids = users.select(F.col("id").alias("user_id"))
    edits = materialize(updates.join(ids, "user_id", "left_semi")
                        .withColumn("o", F.struct(F.col("changed_at").alias("t"), F.col("change_id").alias("c"))))
    name = fold(F.col("username")).alias("key")
    wanted = edits.select("user_id", name, "change_id").unionByName(
        users.select(F.col("id").alias("user_id"), name, F.lit(None).cast("long").alias("change_id")))
    # Names that an edit wants and that more than one account has or wants, numbered by an edit.
    contested = materialize(wanted.groupBy("key").agg(
        F.min("change_id").alias("name"), F.min("user_id").alias("a"), F.max("user_id").alias("b"))
        .where("a != b and name is not null").select("key", "name"))
    rivals = wanted.join(contested, "key").select(F.col("user_id").alias("id"), F.col("name").alias("key")).distinct()
    groups = connected_components(rivals).withColumnRenamed("id", "user_id")
    steps = edits.select("user_id", name, "changed_at", "change_id").unionByName(
        users.select(F.col("id").alias("user_id"), name, F.lit(None).cast("timestamp").alias("changed_at"),
                     F.lit(None).cast("long").alias("change_id")))
    steps = steps.join(groups, "user_id").join(contested, "key", "left").select(
        "group_id", "changed_at", "change_id", "user_id", "name")
    refused = (steps.repartition("group_id").sortWithinPartitions("group_id", "changed_at", "change_id")
               .select("group_id", "change_id", "user_id", "name")
               .mapInPandas(_refused_edits, "change_id long"))
    return edits.join(refused, "change_id", "left_anti")


def _refused_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ids of edits that want a name another account holds.

    Rows come group by group: first the accounts with the contested name they start with, if
    any, then the edits in order.  Only the names of the group at hand are remembered.
    """
    current, name_of, holders = None, {}, {}
    for batch in batches:
        refused = []
        whole = batch.astype("object").where(batch.notna(), None)
        for group, change, user, name in whole.itertuples(index=False, name=None):
            if group != current:
                current, name_of, holders = group, {}, {}
            if change is not None and holders.get(name, set()) - {user}:
                refused.append(int(change))
                continue
            if name_of.get(user) is not None:
                holders[name_of[user]].discard(user)
            name_of[user] = name
            if name is not None:
                holders.setdefault(name, set()).add(user)
        yield pd.DataFrame({"change_id": refused}, dtype="int64")


def apply_user_updates(users: DataFrame, applied: DataFrame) -> DataFrame:
    """Users snapshot: each edited account takes its last applied edit's after-image and
    updated_at = that edit's changed_at, even when nothing changed."""
    last = (applied.groupBy("user_id")
            .agg(F.max(F.struct("o", *[F.col(c) for c in EDITABLE_ACCOUNT_COLUMNS],
                                F.col("changed_at"))).alias("_e"))
            .select(F.col("user_id").alias("id"),
                    *[F.col(f"_e.{c}").alias(c) for c in EDITABLE_ACCOUNT_COLUMNS],
                    F.col("_e.changed_at").alias("updated_at")))
    return update_rows(users, last, key="id", stamp="__none__").select(*users.columns)


def _snapshot(username: Column, role: Column, is_active: Column) -> Column:
    return F.to_json(F.struct(username.alias("username"), role.alias("role"),
                              is_active.cast("int").alias("is_active")))


def user_change_audit(users: DataFrame, applied: DataFrame) -> DataFrame:
    """Audit rows for applied edits that change username (folded), role or active flag."""
    from duesbook.operators.ordered import previous_row

    e = applied.select("change_id", "user_id", "o", "changed_at", "username", "role", "is_active")
    e = previous_row(e, "user_id", "changed_at", "change_id", ["o", "username", "role", "is_active"], "_p")
    e = e.select("*", *[F.col(f"_p.{c}").alias(f"prev_{c}") for c in ("o", "username", "role", "is_active")]
                 ).drop("_p")
    orig = users.select(F.col("id").alias("user_id"), F.col("username").alias("o_username"),
                        F.col("role").alias("o_role"), F.col("is_active").alias("o_is_active"))
    e = e.join(orig, "user_id")
    first = F.col("prev_o").isNull()
    bu = F.when(first, F.col("o_username")).otherwise(F.col("prev_username"))
    br = F.when(first, F.col("o_role")).otherwise(F.col("prev_role"))
    ba = F.when(first, F.col("o_is_active")).otherwise(F.col("prev_is_active"))
    changed = ((fold(bu) != fold(F.col("username"))) | (norm_enum(br) != norm_enum(F.col("role")))
               | (ba != F.col("is_active")))
    return (e.filter(F.coalesce(changed, F.lit(True)))
            .select("change_id", "user_id", "username",
                    F.lit("UPDATE").alias("action"), F.lit("users").alias("table_name"),
                    F.col("user_id").alias("record_id"),
                    _snapshot(bu, br, ba).alias("old_value"),
                    _snapshot(F.col("username"), F.col("role"), F.col("is_active")).alias("new_value"),
                    F.col("changed_at").alias("created_at")))


# Rows owned by an account (removed with it) and references to it (cleared).
CASCADES = {"monthly_contributions": "member_id", "penalties": "member_id",
            "notifications": "user_id"}
SET_NULL = {"expenses": ["created_by"], "penalties": ["created_by"],
            "monthly_contributions": ["verified_by"], "backup_history": ["created_by"]}
DELETION_TABLES = ["users", "monthly_contributions", "penalties", "notifications", "expenses",
                   "backup_history"]


def deleted_accounts(deletions: DataFrame, users: DataFrame) -> DataFrame:
    return (deletions.select(F.col("user_id").alias("_gone")).distinct()
            .join(users.select(F.col("id").alias("_gone")), "_gone", "left_semi"))


def delete_accounts(tables: dict[str, DataFrame], gone: DataFrame) -> dict[str, DataFrame]:
    """New snapshots of the six tables with a ``_removed``/``_nullified`` flag per row.

    Filter the flag out (``~_removed``) to get the surviving table.
    """
    g = gone.withColumn("_hit", F.lit(True))
    out = {}
    for name in DELETION_TABLES:
        df = tables[name]
        cols = df.columns
        owner = "id" if name == "users" else CASCADES.get(name)
        if owner is not None:
            df = df.join(g.withColumnRenamed("_gone", owner), owner, "left") \
                .withColumn("_removed", F.col("_hit").isNotNull()).drop("_hit")
        else:
            df = df.withColumn("_removed", F.lit(False))
        nullified = F.lit(False)
        for ref in SET_NULL.get(name, []):
            df = df.join(g.withColumnRenamed("_gone", ref).withColumnRenamed("_hit", f"_hit_{ref}"),
                         ref, "left")
            nullified = nullified | F.col(f"_hit_{ref}").isNotNull()
        df = df.withColumn("_nullified", nullified & ~F.col("_removed"))
        for ref in SET_NULL.get(name, []):
            df = df.withColumn(ref, F.when(F.col(f"_hit_{ref}").isNull(), F.col(ref))).drop(f"_hit_{ref}")
        out[name] = df.select(*cols, "_removed", "_nullified")
    return out


def deletion_counts(flagged: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.sum(F.col("_removed").cast("long")).alias("removed_rows"),
                    F.sum(F.col("_nullified").cast("long")).alias("nullified_rows"),
                    F.sum((~F.col("_removed")).cast("long")).alias("remaining_rows"))
             .select(F.lit(name).alias("table_name"),
                     *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                       for c in ("removed_rows", "nullified_rows", "remaining_rows")])
             for name, df in flagged.items()]
    return reduce(DataFrame.unionByName, parts)


def audit_user_changes(before: DataFrame, after: DataFrame, now: Column | None = None) -> DataFrame:
    """Audit rows for accounts whose username (folded), role or active flag differs
    between two snapshots, with JSON snapshots of the three fields before and after.
    Inserted and deleted accounts are not audited (inner join on id)."""
    now = F.current_timestamp() if now is None else now
    b = before.select("id", *[F.col(c).alias(f"b_{c}") for c in ("username", "role", "is_active")])
    a = after.select("id", "username", "role", "is_active")
    j = b.join(a, "id")
    changed = ((fold(F.col("b_username")) != fold(F.col("username")))
               | (norm_enum(F.col("b_role")) != norm_enum(F.col("role")))
               | (F.col("b_is_active") != F.col("is_active")))
    return (j.filter(F.coalesce(changed, F.lit(True)))
            .select(F.col("id").alias("user_id"), "username", F.lit("UPDATE").alias("action"),
                    F.lit("users").alias("table_name"), F.col("id").alias("record_id"),
                    _snapshot(F.col("b_username"), F.col("b_role"), F.col("b_is_active")).alias("old_value"),
                    _snapshot(F.col("username"), F.col("role"), F.col("is_active")).alias("new_value"),
                    now.alias("created_at")))


def update_users(users: DataFrame, changes: DataFrame, now: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Keyed account update as the account-update trigger does it: every matched account
    is stamped, changed or not; returns (new users snapshot, audit rows)."""
    now = F.current_timestamp() if now is None else now
    after = update_rows(users, changes, key="id", now=now, always_stamp=True)
    return after, audit_user_changes(users, after, now)


def cascade_delete(tables: dict[str, DataFrame], user_ids: DataFrame) -> dict[str, DataFrame]:
    """Remove the accounts in ``user_ids`` (column ``_gone``) and the rows they own."""
    flagged = delete_accounts(tables, user_ids)
    return {n: df.filter(~F.col("_removed")).drop("_removed", "_nullified") for n, df in flagged.items()}


def nullify_references(tables: dict[str, DataFrame], user_ids: DataFrame) -> dict[str, DataFrame]:
    """Clear created_by / verified_by values that name the accounts in ``user_ids``,
    leaving every row in place (use with :func:`cascade_delete`)."""
    g = user_ids.withColumn("_hit", F.lit(True))
    out = {}
    for name, df in tables.items():
        cols = df.columns
        for ref in SET_NULL.get(name, []):
            df = (df.join(g.withColumnRenamed("_gone", ref).withColumnRenamed("_hit", "_h"), ref, "left")
                  .withColumn(ref, F.when(F.col("_h").isNull(), F.col(ref))).drop("_h"))
        out[name] = df.select(*cols)
    return out
