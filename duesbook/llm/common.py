"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, data_root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_root.rstrip('/')}/{table}.parquet")


def utf8(column: str | Column) -> Column:
    """The text's UTF-8 bytes; a null text reads as empty."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(c, F.lit("")).cast("binary")


def row_key(*columns: str) -> Column:
    """A hash that rows share only when they agree in all of ``columns``."""
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in columns])


def training_rows(df: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, chosen by the hash of ``key``, so a rerun gets the same ones."""
    return df.orderBy(F.xxhash64(F.col(key)), F.col(key)).limit(limit)


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str], least: int,
                 work: Callable[[pd.DataFrame], pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Re-cut a partition sorted by ``keys`` so that ``work`` sees only whole groups.

    Groups are handed on together until ``least`` rows have gathered, which keeps both
    the number of calls and the memory of one call small.
    """
    held: list[pd.DataFrame] = []
    rows = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        rows += len(batch)
        if rows < least:
            continue
        table = pd.concat(held, ignore_index=True)
        last = (table[keys] == table[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(table) - int(last[::-1].argmin()) if not last.all() else 0
        if cut:
            yield work(table.iloc[:cut])
        held, rows = [table.iloc[cut:]], len(table) - cut
    if rows:
        yield work(pd.concat(held, ignore_index=True))
