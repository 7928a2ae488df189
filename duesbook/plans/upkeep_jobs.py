"""Jobs that load, repair and extend a ledger."""

from __future__ import annotations

import secrets
from datetime import datetime, timezone
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook.operators import closing as C
from duesbook.operators import loading as L
from duesbook.operators import merging as G
from duesbook.operators import month_store as S
from duesbook.operators.inserts import insert_rows
from duesbook.operators.reminders import dues_reminders
from duesbook.operators.sharing import SHARED_TABLES, shared_copy
from duesbook.plans.added_rows import add_rows, ledger_folder, read_current
from duesbook.sources.tables import ALL_TABLES, LEDGER_TABLES, NOTIFICATIONS, empty_table, read_table, table_path
from duesbook.workspace import list_folders, materialize, new_output_dir

LEDGERS = ("monthly_contributions", "penalties", "expenses")
UPKEEP_TIME = datetime(2026, 2, 1, tzinfo=timezone.utc)


def load_export(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load the exported accounts and ledgers at ``root`` into empty tables under ``out``.

    ``<out>/<table>`` holds the inserted rows and, apart from them, the rejected ones with
    their reason; :func:`loaded_table` reads the inserted ones.  Returns one outcome per row.
    """
    outcomes = []
    for name in L.LOAD_ORDER:
        rows, spec = read_table(spark, root, name), LEDGER_TABLES[name]
        judged = L.judge_accounts(rows) if name == "users" else L.judge_entries(rows, spec, loaded_table(spark, out, "users"))
        inserted = F.col("reason").isNull()
        judged.withColumn("inserted", inserted).write.partitionBy("inserted").parquet(f"{out}/{name}")
        written = spark.read.schema("id bigint, reason string").parquet(f"{out}/{name}")
        outcomes.append(written.select(F.lit(name).alias("table_name"), "id", inserted.alias("inserted"), "reason"))
    return reduce(DataFrame.unionByName, outcomes)


def loaded_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The rows that :func:`load_export` inserted into a table."""
    if "inserted=true" not in list_folders(spark, f"{out}/{name}"):
        return empty_table(spark, name)
    return spark.read.schema(ALL_TABLES[name].schema).parquet(f"{out}/{name}/inserted=true")


def load_ledger_export(spark: SparkSession, root: str) -> DataFrame:
    """Insert exported accounts, dues, penalties and expenses into empty tables that enforce every rule."""
    return load_export(spark, root, new_output_dir(spark, "loaded_ledger"))


def merge_duplicate_accounts(spark: SparkSession, root: str, now: datetime = UPKEEP_TIME) -> DataFrame:
    """Merge accounts that share a username into the one with the lowest id; writes new
    snapshots of the six tables and returns the moved references."""
    out = new_output_dir(spark, "merged_ledger")
    users = read_table(spark, root, "users")
    tables = {t: read_table(spark, root, t) for t in dict.fromkeys(t for t, _ in G.USER_REFERENCES)}
    merged = materialize(G.merged_accounts(users))
    users.join(merged.select(F.col("old_user_id").alias("id")), "id", "left_anti").write.parquet(f"{out}/users.parquet")
    for name, rows in tables.items():
        G.move_references(rows, name, merged, F.lit(now)).write.parquet(f"{out}/{name}.parquet")
    return G.reference_moves(tables, merged, F.lit(now))


def send_dues_reminders(spark: SparkSession, root: str, now: datetime = UPKEEP_TIME) -> DataFrame:
    """Queue a notification for every active account with overdue dues and no unread reminder.

    The new rows are added to the ledger's notifications, so running the job again right away
    adds and returns nothing.
    """
    waiting, users = read_current(spark, root, "notifications"), read_table(spark, root, "users")
    rows = dues_reminders(users, read_table(spark, root, "monthly_contributions"), waiting)
    accepted, _ = insert_rows(waiting, rows, NOTIFICATIONS, ["user_id"], F.lit(now), users)
    accepted = materialize(accepted)
    add_rows(spark, root, "notifications", accepted)
    return accepted


def store_ledger_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Keep the three ledgers stored by month, rewriting only months whose rows changed;
    returns rows and amount per month as read back from the store."""
    store = ledger_folder(spark, root, "ledger_by_month")
    S.save_by_month(store, {t: read_table(spark, root, t) for t in LEDGERS})
    return reduce(DataFrame.unionByName, [
        S.read_all_months(spark, store, t).groupBy(F.col("month_year").alias("month"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("amount").cast("decimal(38,2)").alias("amount"))
        .select(F.lit(t).alias("table_name"), "month", "row_count", "amount") for t in LEDGERS])


def close_ledger_month(spark: SparkSession, root: str, out: str, month: str, dues: Decimal, fine: Decimal,
                       now: datetime = UPKEEP_TIME) -> DataFrame:
    """Close ``month`` of the ledger at ``root``; the dues and penalties as they are afterwards
    are written under ``out``.  Returns one row per ledger row changed or added."""
    users, contributions, penalties = [read_table(spark, root, t) for t in ("users", "monthly_contributions", "penalties")]
    fines = materialize(C.late_fines(users, contributions, penalties, month, fine, F.lit(now)))
    bills = materialize(C.next_bills(users, contributions, month, dues, F.lit(now)))
    (C.mark_overdue(contributions, month, F.lit(now)).unionByName(bills)
     .write.parquet(table_path(out, "monthly_contributions")))
    penalties.unionByName(fines).write.parquet(table_path(out, "penalties"))
    return C.closing_changes(contributions, fines, bills, month)


def close_month(spark: SparkSession, root: str, month: str = "2025-12", dues: Decimal = Decimal("500.00"),
                fine: Decimal = Decimal("100.00")) -> DataFrame:
    """Turn the month's unpaid dues overdue, fine the accounts that owe them, and bill every
    active member for the next month."""
    return close_ledger_month(spark, root, new_output_dir(spark, "closed_month"), month, dues, fine)


def write_shared_copy(spark: SparkSession, root: str, out: str, secret: str) -> None:
    """Write a copy of the ledger at ``root`` that names nobody under ``out``."""
    for name in SHARED_TABLES:
        shared_copy(read_table(spark, root, name), name, secret).write.parquet(table_path(out, name))


def share_ledger_copy(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Copy the ledger without names, contact details or free text; returns the copy's accounts.

    The same secret gives the same copy.  Without one, ``spark.duesbook.copySecret`` is taken,
    and where that is unset too, a new secret that nobody knows.
    """
    out = new_output_dir(spark, "shared_ledger")
    secret = secret or spark.conf.get("spark.duesbook.copySecret", None) or secrets.token_hex(32)
    write_shared_copy(spark, root, out, secret)
    return read_table(spark, out, "users").select(
        "id", "username", "full_name", "email", "phone", "role", "is_active", "created_at")
