"""Per-month paid totals kept current while the three ledgers arrive as streams.

Two chained streaming queries:

1. dues, penalties and expenses are streamed file by file, narrowed to
   (kind, id, month, amount, status), and de-duplicated on (kind, id) - a copy
   arriving in any later batch adds nothing - into an append-only table;
2. that table is streamed into a per-month aggregate in complete mode; the
   aggregate has one row per month (bounded by the calendar), and each
   micro-batch writes its full snapshot to its own folder.

The current result is the latest snapshot, labelled like the batch report.
The de-duplication state holds one key per ledger row; on a cluster use the
RocksDB state store so it lives on local disk rather than the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook.functions.ledger import norm_enum
from duesbook.operators.prep import sum_if
from duesbook.operators.reports import label_balance
from duesbook.streaming.runner import run_available, table_stream
from duesbook.workspace import new_output_dir

_KINDS = {"monthly_contributions": "d", "penalties": "p", "expenses": "e"}


def ledger_rows_stream(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for table, kind in _KINDS.items():
        s = table_stream(spark, root, table)
        parts.append(s.select(F.lit(kind).alias("kind"), "id", "month_year",
                              F.col("amount").cast("decimal(12,2)").alias("amount"), "status"))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u


def dedupe_ledger_rows(spark: SparkSession, root: str, out_dir: str, checkpoint: str) -> None:
    rows = ledger_rows_stream(spark, root).dropDuplicates(["kind", "id"])
    run_available(rows.writeStream.format("parquet").option("path", out_dir)
                  .option("checkpointLocation", checkpoint).outputMode("append"))


def monthly_totals_stream(spark: SparkSession, rows_dir: str, out_dir: str, checkpoint: str) -> DataFrame:
    schema = spark.read.parquet(rows_dir).schema
    s = spark.readStream.schema(schema).parquet(rows_dir)
    paid = norm_enum("status") == "paid"
    k = F.col("kind")
    agg = (s.groupBy(F.rtrim("month_year").alias("month"))
           .agg(sum_if((k == "d") & paid).alias("total_contributions"),
                sum_if((k == "e") & paid).alias("total_expenses"),
                sum_if((k == "p") & paid).alias("total_penalties")))

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    run_available(agg.writeStream.outputMode("complete")
                  .option("checkpointLocation", checkpoint).foreachBatch(write_snapshot))
    snaps = spark.read.parquet(out_dir)
    latest = snaps.filter(F.col("batch") == snaps.select(F.max("batch")).scalar()).drop("batch")
    return label_balance(latest)


def stream_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Paid totals, net balance and label per month, maintained from the ledger streams."""
    rows, rows_ck = new_output_dir(spark, "ledger_rows"), new_output_dir(spark, "ledger_rows_checkpoint")
    dedupe_ledger_rows(spark, root, rows, rows_ck)
    out, ck = new_output_dir(spark, "monthly_totals_stream"), new_output_dir(spark, "monthly_totals_checkpoint")
    return monthly_totals_stream(spark, rows, out, ck)
