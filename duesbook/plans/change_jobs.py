"""Jobs that change tables: keyed updates, account edits, account deletion."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook.functions.ledger import norm_enum
from duesbook.operators import changes as X
from duesbook.operators.prep import distinct_by
from duesbook.plans.audit_log import append_events
from duesbook.sources.tables import read_table
from duesbook.workspace import materialize, new_output_dir

# Fixed change time used by the table-maintenance jobs, so reruns give equal snapshots.
MAINTENANCE_TIME = datetime(2026, 2, 1, tzinfo=timezone.utc)


def _write_read(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    out = new_output_dir(spark, job)
    df.write.parquet(out)
    return spark.read.parquet(out)


def _applied_edits(spark: SparkSession, root: str):
    users = read_table(spark, root, "users")
    applied = X.resolve_user_edits(users, read_table(spark, root, "user_updates"))
    return users, applied


def apply_user_updates(spark: SparkSession, root: str) -> DataFrame:
    """Apply queued account edits in order; write the users snapshot and the change audit."""
    users, applied = _applied_edits(spark, root)
    append_events(spark, root, X.user_change_audit(users, applied), cause="change_id")
    return _write_read(spark, X.apply_user_updates(users, applied), "users")


def user_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows for applied edits that change username, role or active flag."""
    users, applied = _applied_edits(spark, root)
    return X.user_change_audit(users, applied)


def delete_members(spark: SparkSession, root: str) -> DataFrame:
    """Delete requested accounts with their owned rows and clear references to them;
    writes new snapshots of the six tables and returns per-table counts."""
    tables = {n: read_table(spark, root, n) for n in X.DELETION_TABLES}
    gone = X.deleted_accounts(read_table(spark, root, "user_deletions"), tables["users"])
    flagged = X.delete_accounts(tables, materialize(gone))
    for name, df in flagged.items():
        df.filter(~F.col("_removed")).drop("_removed", "_nullified").write.parquet(new_output_dir(spark, name))
    # Counting reads only ids and references, so the tables are not stored a second time for it.
    return X.deletion_counts(flagged)


def update_rows_changed_only(spark: SparkSession, root: str) -> DataFrame:
    """Canonicalize the status and payment method of dues, penalties and expenses as keyed
    updates: values are lower-cased and trimmed, and only rows whose values really change are
    stamped with the maintenance time.  Writes new snapshots; returns the two values and the
    stamp of every row."""
    parts = []
    for name in ("monthly_contributions", "penalties", "expenses"):
        rows = distinct_by(read_table(spark, root, name))
        changes = rows.select("id", norm_enum("status").alias("status"),
                              norm_enum("payment_method").alias("payment_method"))
        updated = _write_read(spark, X.update_rows(rows, changes, now=F.lit(MAINTENANCE_TIME)), name)
        parts.append(updated.select(F.lit(name).alias("table_name"), "id", "status", "payment_method", "updated_at"))
    return reduce(DataFrame.unionByName, parts)
