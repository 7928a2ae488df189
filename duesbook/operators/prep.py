"""Preparation shared by the reports: column pruning, copy removal, normalization.

Fact tables may hold exact copies of a row (export replays); rows that share an
``id`` are identical, so one row per id is kept.  The copy removal runs on the
narrowest possible projection: it is a shuffle on ``id``, which spreads evenly
whatever the skew of months or members, and it is done once per table per job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesbook.functions.ledger import month_key, norm_enum


def distinct_by(df: DataFrame, key: str | list[str] = "id") -> DataFrame:
    """One row per key. Rows sharing a key are copies, so which one survives does not matter.

    Use on wide rows: the shuffle is keyed on ``key`` alone.
    """
    return df.dropDuplicates([key] if isinstance(key, str) else key)


def drop_copies(df: DataFrame) -> DataFrame:
    """One row per group of exact copies, on a narrow projection that includes the key.

    Rows that share an id are exact copies of each other, so a whole-row distinct
    keeps one row per id.  It runs as a hash aggregate on all columns, whereas a
    keyed ``dropDuplicates`` keeps the other columns with ``first()``, which falls
    back to a sort aggregate for string columns.
    """
    return df.distinct()


def month_filter(month: str, c: str = "month_year") -> Column:
    """Rows of one month, trailing spaces ignored.

    The prefix test is pushed to the Parquet scan (row-group pruning when the
    table is clustered by month); the exact test runs after it.
    """
    col = F.col(c)
    return col.startswith(month) & (month_key(col) == F.lit(month))


def ledger_rows(df: DataFrame, columns: list[str], month: str | None = None) -> DataFrame:
    """Pruned, copy-free rows with ``month_year`` trimmed and ``status`` normalized.

    ``columns`` must include ``id``; an optional month filter is applied before
    the copy removal (copies share their month), so it reaches the scan.
    """
    out = df
    if month is not None:
        out = out.filter(month_filter(month))
    out = drop_copies(out.select(*columns))
    repl = {}
    if "month_year" in columns:
        repl["month_year"] = month_key("month_year")
    if "status" in columns:
        repl["status"] = norm_enum("status")
    return out.withColumns(repl) if repl else out


DEC = "decimal(38,2)"


def money(c) -> Column:
    """Report amounts are decimal(38,2): exact, and wide enough for any ledger."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(DEC)


def sum_if(cond: Column, amount: str = "amount") -> Column:
    """Sum of ``amount`` where ``cond`` holds; 0 when nothing matches."""
    return F.coalesce(F.sum(F.when(cond, F.col(amount))), F.lit(0)).cast(DEC)
