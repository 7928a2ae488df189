"""Accounts that share a username become one, and their rows follow."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook.functions.text import fold
from duesbook.operators.integrity import USER_REFERENCES


def merged_accounts(users: DataFrame) -> DataFrame:
    """(old_user_id, new_user_id) of accounts whose name, without case, accents and trailing
    spaces, an account with a lower id has; the lowest id stays."""
    name = fold(F.col("username")).alias("name")
    shared = users.groupBy(name).agg(F.min("id").alias("new_user_id"), F.max("id").alias("last")).where("last > new_user_id")
    return (users.select(F.col("id").alias("old_user_id"), name).join(shared, "name")
            .where("old_user_id > new_user_id").select("old_user_id", "new_user_id"))


def _references(table: str) -> list[str]:
    return [c for t, c in USER_REFERENCES if t == table]


def move_references(df: DataFrame, table: str, merged: DataFrame, now: Column) -> DataFrame:
    """The table with references to merged accounts moved; only rows that changed are stamped."""
    moved = F.lit(False)
    out = df
    for c in _references(table):
        out = out.join(merged.select(F.col("old_user_id").alias(c), F.col("new_user_id").alias(f"_new_{c}")), c, "left")
        moved = moved | F.col(f"_new_{c}").isNotNull()
    stamp = {"updated_at": F.when(moved, now).otherwise(F.col("updated_at"))} if "updated_at" in df.columns else {}
    return out.withColumns(stamp | {c: F.coalesce(f"_new_{c}", c) for c in _references(table)}).select(*df.columns)


def reference_moves(tables: dict[str, DataFrame], merged: DataFrame, now: Column) -> DataFrame:
    """One row per moved reference, with the account before and after and the row's new stamp."""
    parts = []
    for table, c in USER_REFERENCES:
        stamp = now if "updated_at" in tables[table].columns else F.lit(None)
        parts.append(tables[table].select("id", F.col(c).alias("old_user_id")).join(merged, "old_user_id").distinct()
                     .select(F.lit(table).alias("table_name"), "id", F.lit(c).alias("column_name"),
                             "old_user_id", "new_user_id", stamp.cast("timestamp").alias("updated_at")))
    return reduce(DataFrame.unionByName, parts)
