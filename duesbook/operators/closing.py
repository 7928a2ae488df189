"""Closing a month: unpaid dues become overdue, late members are fined, and the next month is billed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook.functions.ledger import norm_enum, status_is
from duesbook.operators.inserts import apply_defaults, assign_ids
from duesbook.operators.prep import drop_copies, month_filter
from duesbook.sources.tables import MONTHLY_CONTRIBUTIONS, PENALTIES, TableSpec

LATE_FINE = "Late Payment"


def falls_overdue(month: str) -> Column:
    """Dues that are still pending when ``month`` closes."""
    return month_filter(month) & status_is("pending")


def mark_overdue(contributions: DataFrame, month: str, now: Column) -> DataFrame:
    """The dues table with the month's pending dues overdue; only these rows are stamped.

    Each row is judged alone, so the table is read and written without a shuffle.
    """
    late = falls_overdue(month)
    return contributions.withColumns({"status": F.when(late, "overdue").otherwise(F.col("status")),
                                      "updated_at": F.when(late, now).otherwise(F.col("updated_at"))})


def _new_rows(existing: DataFrame, members: DataFrame, spec: TableSpec, values: dict[str, Column], now: Column) -> DataFrame:
    rows = members.withColumns({c: v.cast(spec.schema[c].dataType) for c, v in values.items()})
    return assign_ids(existing, apply_defaults(rows, spec, now), ["member_id"]).select(*spec.columns)


def late_fines(users: DataFrame, contributions: DataFrame, penalties: DataFrame, month: str, fine: Decimal,
               now: Column) -> DataFrame:
    """A pending penalty, due on the month's last day, for each account that owes dues of the
    month and has no late-payment penalty for it yet."""
    overdue = contributions.where(month_filter(month) & norm_enum("status").isin("pending", "overdue"))
    owing = (drop_copies(overdue.select("id", "member_id", "amount")).groupBy("member_id")
             .agg(F.sum("amount").alias("owed")).where("owed > 0").select("member_id"))
    fined = penalties.where(month_filter(month) & (norm_enum("penalty_type") == LATE_FINE.lower()))
    members = (owing.join(users.select(F.col("id").alias("member_id")), "member_id", "left_semi")
               .join(fined.select("member_id"), "member_id", "left_anti"))
    return _new_rows(penalties, members, PENALTIES, {
        "month_year": F.lit(month), "penalty_type": F.lit(LATE_FINE), "amount": F.lit(fine),
        "due_date": F.last_day(F.lit(f"{month}-01").cast("date"))}, now)


def next_bills(users: DataFrame, contributions: DataFrame, month: str, dues: Decimal, now: Column) -> DataFrame:
    """Pending dues of the month after ``month`` for each active member who has none for it."""
    year, number = divmod(int(month[:4]) * 12 + int(month[5:]), 12)
    following = f"{year:04d}-{number + 1:02d}"
    members = users.where(F.col("is_active") & (norm_enum("role") == "member")).select(F.col("id").alias("member_id")).distinct()
    members = members.join(contributions.where(month_filter(following)).select("member_id"), "member_id", "left_anti")
    return _new_rows(contributions, members, MONTHLY_CONTRIBUTIONS, {"month_year": F.lit(following), "amount": F.lit(dues)}, now)


def closing_changes(contributions: DataFrame, fines: DataFrame, bills: DataFrame, month: str) -> DataFrame:
    """One row per ledger row that closing ``month`` changes or adds."""
    parts = [("overdue", drop_copies(contributions.where(falls_overdue(month)).select("id", "member_id", "amount"))),
             ("fine", fines), ("bill", bills)]
    overdue, fine, bill = [df.select(F.lit(change).alias("change"), "id", "member_id", "amount") for change, df in parts]
    return overdue.unionByName(fine).unionByName(bill)
