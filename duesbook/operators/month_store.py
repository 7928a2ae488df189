"""The three ledgers stored by month.

A store is a folder with two parts.  ``rows/<ledger>`` holds the rows, in folders by the run
that wrote them and by month.  ``index/<run>`` lists, for each month, the run that wrote its
rows last, with a digest of them.  A run writes only months whose digest changed, then its
index; nothing is ever overwritten, so readers of an older index are not disturbed and a run
that breaks off leaves the store as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from duesbook.functions.ledger import month_key
from duesbook.operators.prep import distinct_by
from duesbook.sources.tables import ALL_TABLES
from duesbook.workspace import list_folders, materialize

INDEX_TYPE = "table_name string, month string, run int, row_count bigint, digest decimal(38,0)"


def _digest(columns: list[str]):
    """Sum of row hashes; NULLs are hashed by their place, since a hash function passes over them."""
    gaps = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return F.sum(F.xxhash64(gaps, *columns).cast("decimal(38,0)")).alias("digest")


def _runs(spark: SparkSession, store: str) -> list[int]:
    """Finished runs, oldest first."""
    return sorted(int(name) for name in list_folders(spark, f"{store}/index", finished=True))


def read_index(spark: SparkSession, store: str) -> DataFrame:
    """Which run wrote each month of each ledger last."""
    runs = _runs(spark, store)
    if not runs:
        return spark.createDataFrame([], INDEX_TYPE)
    return spark.read.schema(INDEX_TYPE).parquet(f"{store}/index/{runs[-1]}")


def save_by_month(store: str, tables: dict[str, DataFrame]) -> None:
    """Bring the store to exactly the rows of ``tables``, rewriting only months that changed.

    Rows that share an id are stored once, and ``month_year`` loses its trailing spaces.
    """
    spark = next(iter(tables.values())).sparkSession
    # A run that broke off may have left rows, so its number is not used again.
    begun = [int(n.removeprefix("run=")) for t in tables for n in list_folders(spark, f"{store}/rows/{t}")]
    run = max([0, *_runs(spark, store), *begun]) + 1
    before = read_index(spark, store)
    rows = {t: distinct_by(df).withColumn("month_year", month_key()) for t, df in tables.items()}
    now = materialize(reduce(DataFrame.unionByName, [
        df.groupBy(F.col("month_year").alias("month")).agg(F.count(F.lit(1)).alias("row_count"), _digest(df.columns))
        .withColumn("table_name", F.lit(t)) for t, df in rows.items()]))
    kept = now.join(before, ["table_name", "month", "row_count", "digest"], "left")
    if before.count() == now.count() and kept.where("run is null").isEmpty():
        return
    changed = materialize(kept.where("run is null").select("table_name", "month"))
    for t, df in rows.items():
        months = changed.where(F.col("table_name") == t).select(F.col("month").alias("month_year"))
        if months.isEmpty():
            continue
        # The folder's name has a letter before the month, since an empty one would read back as NULL.
        # Range partitioning spreads a large month over several writers.
        (df.join(months, "month_year", "left_semi").withColumns({"run": F.lit(run), "month": F.concat(F.lit("m"), "month_year")})
         .repartitionByRange("month", "id").select(*tables[t].columns, "run", "month")
         .write.mode("append").partitionBy("run", "month").parquet(f"{store}/rows/{t}"))
    (kept.withColumn("run", F.coalesce("run", F.lit(run))).select(*[c.split()[0] for c in INDEX_TYPE.split(", ")])
     .coalesce(1).write.parquet(f"{store}/index/{run}"))


def read_month(spark: SparkSession, store: str, table: str, month: str) -> DataFrame:
    """The rows of one month; no other month's files are read."""
    found = read_index(spark, store).where((F.col("table_name") == table) & (F.col("month") == month)).first()
    rows = _rows(spark, store, table)
    at = F.lit(False) if found is None else (F.col("run") == found["run"]) & (F.col("month") == f"m{month}")
    return rows.where(at).drop("run", "month")


def read_all_months(spark: SparkSession, store: str, table: str) -> DataFrame:
    """All stored rows of a ledger."""
    current = read_index(spark, store).where(F.col("table_name") == table).select(
        "run", F.concat(F.lit("m"), "month").alias("month"))
    return _rows(spark, store, table).join(current, ["run", "month"], "left_semi").drop("run", "month")


def _rows(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Rows of all runs, with the run and month of their folder."""
    places = StructType([*ALL_TABLES[table].schema.fields, StructField("run", IntegerType()), StructField("month", StringType())])
    folder = f"{store}/rows/{table}"
    if not list_folders(spark, folder):
        return spark.createDataFrame([], places)
    return spark.read.schema(places).parquet(folder)
