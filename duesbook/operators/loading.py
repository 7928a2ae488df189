"""Loading exported tables into an empty ledger that enforces every declared rule.

A row is judged by the first rule it breaks: those of its columns, then the unique account
name, then its references.  Accounts go first, since a rejected account takes the rows that
name it along.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook.functions.ledger import norm_enum
from duesbook.functions.text import fold
from duesbook.operators.integrity import USER_REFERENCES, row_reason
from duesbook.operators.prep import distinct_by
from duesbook.sources.tables import USERS, TableSpec

LOAD_ORDER = ("users", "monthly_contributions", "penalties", "expenses")


def _canonical(rows: DataFrame, spec: TableSpec, reason: Column) -> DataFrame:
    """Rows with ``reason``; of those to insert, enum text in its stored form."""
    judged = rows.withColumn("reason", reason)
    return judged.withColumns({c: F.when(F.col("reason").isNull(), norm_enum(c)).otherwise(F.col(c))
                               for c in spec.enums}).select(*spec.columns, "reason")


def judge_accounts(users: DataFrame) -> DataFrame:
    """Accounts, once each, with the ``reason`` they are rejected for, or NULL.

    Of the accounts that keep the column rules, the lowest id of each name gets in; names
    compare without case, accents and trailing spaces.
    """
    rows = distinct_by(users).withColumn("broken", row_reason(USERS))
    first = (users.where(row_reason(USERS).isNull()).groupBy(fold(F.col("username")))
             .agg(F.min("id").alias("id")).select("id", F.lit(True).alias("first")))
    reason = F.coalesce("broken", F.when(F.col("first").isNull(), "unique"))
    return _canonical(rows.join(first, "id", "left"), USERS, reason)


def judge_entries(rows: DataFrame, spec: TableSpec, accounts: DataFrame) -> DataFrame:
    """Rows of a ledger, once each, with the ``reason`` they are rejected for, or NULL.

    ``accounts`` are those that got in.  Only ids that name none of them, few as a rule, are
    joined to the rows, so an officer who entered most rows does not slow the join down.
    """
    judged = distinct_by(rows)
    unknown = []
    for table, column in USER_REFERENCES:
        if table == spec.name:
            missing = (rows.select(column).where(F.col(column).isNotNull()).distinct()
                       .join(accounts.select(F.col("id").alias(column)), column, "left_anti")
                       .withColumn(f"no_{column}", F.lit(True)))
            judged = judged.join(missing, column, "left")
            unknown.append(F.col(f"no_{column}").isNotNull())
    return _canonical(judged, spec, F.coalesce(
        row_reason(spec), F.when(reduce(Column.__or__, unknown, F.lit(False)), "foreign_key")))
