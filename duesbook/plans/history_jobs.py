"""Jobs that look at the ledger over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duesbook.operators import changes as X
from duesbook.operators import history as H
from duesbook.sources.tables import read_table
from duesbook.workspace import new_output_dir


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every account with the period it was valid."""
    users = read_table(spark, root, "users")
    return H.account_versions(users, X.resolve_user_edits(users, read_table(spark, root, "user_updates")))


def ledger_authority_check(spark: SparkSession, root: str) -> DataFrame:
    """Dues verifications, penalties and expenses entered by an account that was not an active admin at that moment."""
    folder = new_output_dir(spark, "account_versions")
    account_history(spark, root).write.parquet(folder)
    return H.authority_findings({t: read_table(spark, root, t) for t, _, _ in H.ACTS}, spark.read.parquet(folder))


def balance_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each month's net balance moved as entries for it were recorded later."""
    return H.balance_restatements(*[read_table(spark, root, t) for t in ("monthly_contributions", "penalties", "expenses")])


def audit_trail_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Account changes that the audit trail does not explain."""
    return H.audit_trail_gaps(read_table(spark, root, "users"), read_table(spark, root, "audit_logs"))
