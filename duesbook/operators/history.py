"""The ledger over time: accounts as they were, who acted on what standing, and how
reported months moved afterwards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duesbook.functions.ledger import month_key, norm_enum, status_is, utc_date
from duesbook.functions.text import fold, is_json
from duesbook.operators.changes import EDITABLE_ACCOUNT_COLUMNS
from duesbook.operators.ordered import latest_until, next_row, previous_row, rank_rows
from duesbook.operators.prep import drop_copies


def account_versions(users: DataFrame, applied: DataFrame) -> DataFrame:
    """Every version of every account with the time it was valid.

    Version 1 is the stored account; each of the ``applied`` edits that changes a profile
    column starts another.  The last version is valid until NULL.
    """
    profile = F.struct(*EDITABLE_ACCOUNT_COLUMNS)
    edits = applied.select("user_id", "changed_at", "change_id", profile.alias("profile"))
    edits = previous_row(edits, "user_id", "changed_at", "change_id", ["profile"], "before")
    first = users.select(F.col("id").alias("user_id"), "created_at", profile.alias("stored"))
    edits = edits.join(first.drop("created_at"), "user_id")
    edits = edits.where(~F.col("profile").eqNullSafe(F.coalesce("before.profile", "stored"))).drop("before", "stored")
    edits = rank_rows(edits, "user_id", "changed_at", "change_id", "rank")
    edits = next_row(edits, "user_id", "changed_at", "change_id", ["changed_at"], "next")
    since = edits.where("rank = 1").select("user_id", F.col("changed_at").alias("valid_to"))

    def columns(version: Column, start: str, end: str, values: str) -> list[Column]:
        return [F.col("user_id"), version.cast("int").alias("version"), F.col(start).alias("valid_from"),
                F.col(end).alias("valid_to"), *[F.col(f"{values}.{c}").alias(c) for c in EDITABLE_ACCOUNT_COLUMNS]]

    return (first.join(since, "user_id", "left").select(*columns(F.lit(1), "created_at", "valid_to", "stored"))
            .unionByName(edits.select(*columns(F.col("rank") + 1, "changed_at", "next.changed_at", "profile"))))


# Who entered or confirmed a row, and when: table, account column, time column.
ACTS = [("monthly_contributions", "verified_by", "verified_at"), ("penalties", "created_by", "created_at"),
        ("expenses", "created_by", "created_at")]


def authority_findings(tables: dict[str, DataFrame], versions: DataFrame) -> DataFrame:
    """Acts of accounts that were not active admins at that moment, whatever they became later."""
    acts = reduce(DataFrame.unionByName, [
        drop_copies(tables[t].select("id", F.col(account).alias("user_id"), F.col(time).alias("acted_at"))
                    .where(F.col(account).isNotNull() & F.col(time).isNotNull()))
        .withColumn("table_name", F.lit(t)) for t, account, time in ACTS])
    states = versions.select("user_id", "version", "valid_from", "role", "is_active")
    judged = latest_until(acts, states, "user_id", "acted_at", "valid_from", "version", "standing")
    finding = (F.when(~F.col("standing_known"), "no_account")
               .when(F.col("standing").isNull(), "before_account")
               .when(~F.coalesce(F.col("standing.is_active"), F.lit(False)), "inactive")
               .when(~norm_enum("standing.role").eqNullSafe(F.lit("admin")), "not_admin"))
    return judged.withColumn("finding", finding).where("finding is not null").select(
        "table_name", "id", "user_id", "acted_at", "finding", F.col("standing.role").alias("role"))


def balance_restatements(contributions: DataFrame, penalties: DataFrame, expenses: DataFrame) -> DataFrame:
    """Each month's net balance by the calendar month in which its paid entries were recorded.

    Entries without a recording time come first.
    """
    entered = F.date_format(utc_date("created_at"), "yyyy-MM")
    parts = [drop_copies(df.where(status_is("paid")).select(
        "id", month_key().alias("month"), entered.alias("entered"), (F.col("amount") * sign).alias("amount")))
        for df, sign in ((contributions, 1), (penalties, 1), (expenses, -1))]
    groups = reduce(DataFrame.unionByName, [p.drop("id") for p in parts]).groupBy("month", "entered").agg(
        F.sum("amount").cast("decimal(38,2)").alias("change"))
    # One row per pair of months, so a month's window is as long as the calendar at most.
    so_far = Window.partitionBy("month").orderBy(F.col("entered").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return groups.withColumn("balance", F.sum("change").over(so_far).cast("decimal(38,2)"))


def _logged(value: str) -> Column:
    """The account fields of an audit row's JSON snapshot; NULL where missing or not JSON."""
    text = F.when(is_json(F.col(value)), F.col(value))
    active = F.get_json_object(text, "$.is_active")
    return F.struct(F.get_json_object(text, "$.username").alias("username"), F.get_json_object(text, "$.role").alias("role"),
                    F.when(active.isin("1", "true"), "1").when(active.isin("0", "false"), "0").alias("is_active"))


def audit_trail_gaps(users: DataFrame, audit_logs: DataFrame) -> DataFrame:
    """Account fields that changed between one logged edit and the next, or since the last one.

    The state after each logged edit is compared with the state before the account's next one,
    that after the last edit with the account itself, if it still exists.
    """
    trail = audit_logs.where("action = 'UPDATE' and table_name = 'users' and record_id is not null").select(
        F.col("record_id").alias("user_id"), F.col("id").alias("after_id"), _logged("old_value").alias("old"),
        _logged("new_value").alias("expected"))
    following = F.lead(F.struct("after_id", "old")).over(Window.partitionBy("user_id").orderBy("after_id"))
    account = users.select(F.col("id").alias("user_id"), F.struct(
        "username", "role", F.col("is_active").cast("int").cast("string").alias("is_active")).alias("account"))
    pairs = (trail.withColumn("next", following).join(account, "user_id", "left")
             .withColumn("found", F.when(F.col("next").isNotNull(), F.col("next.old")).otherwise(F.col("account")))
             .where("found is not null"))
    same = {"username": fold, "role": norm_enum, "is_active": lambda c: c}
    gaps = [F.when(~compared(F.col(f"expected.{field}")).eqNullSafe(compared(F.col(f"found.{field}"))),
                   F.struct(F.lit(field).alias("field"), F.col(f"expected.{field}").alias("expected"), F.col(f"found.{field}").alias("found")))
            for field, compared in same.items()]
    return (pairs.select("user_id", "after_id", F.col("next.after_id").alias("before_id"), F.explode(F.array(*gaps)).alias("gap"))
            .where("gap is not null").select("user_id", "after_id", "before_id", "gap.*"))
