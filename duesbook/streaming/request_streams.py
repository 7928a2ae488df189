"""Streaming jobs over the request log.

Bronze -> silver -> gold: the raw log is streamed file by file and appended to a typed
table, a folder per micro-batch.  Copies of a request are found among the rows already
stored for the same arrival times, so nothing depends on the order of the files and no
state grows.  The windowed reports stream that typed table.

Windows are tumbling UTC hours of ``ts``.  A row is late, and ignored, when it
was received more than one day after its window ended; that rule is applied per
row, so results do not depend on batching.  The event-time watermark on ``ts``
is 26 hours, which keeps every row the rule accepts while the log arrives in
``received_at`` order and lets Spark finalize windows: they are emitted in
append mode, once each, when the watermark passes them, and their state is dropped.
When an older file arrives after newer ones, the windows it adds to are counted anew
from the typed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook.functions.text import fold, is_blank, strip_white
from duesbook.operators.accounts import MAX_LOGIN_ATTEMPTS, accounts_by_folded_name, login_outcomes, route_of
from duesbook.sources.requests import PARSED_COLUMNS, parse_request_bodies
from duesbook.sources.tables import read_table
from duesbook.streaming.runner import run_append, run_available, table_stream, unseen_requests
from duesbook.workspace import materialize, new_output_dir, path_exists

EVENT_DELAY = "26 hours"
LATENESS = "1 day"


def ingest_requests(spark: SparkSession, root: str, out_dir: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the raw log into a typed request table, once per request; resumable."""
    def store(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_requests(spark, batch, batch_id, out_dir)
        parse_request_bodies(fresh).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    raw = table_stream(spark, root, "requests", max_files_per_trigger)
    run_available(raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store))
    return spark.read.parquet(out_dir).select(*PARSED_COLUMNS)


def _typed_stream(spark: SparkSession, typed_dir: str) -> DataFrame:
    schema = spark.read.parquet(typed_dir).schema
    return spark.readStream.schema(schema).parquet(typed_dir)


def _windowed(rows: DataFrame) -> DataFrame:
    """Hourly windows of ``ts`` with the lateness rule applied per row (works on a
    stream, where it also sets the event-time watermark, and on a batch)."""
    s = rows.withWatermark("ts", EVENT_DELAY).withColumn("window", F.window("ts", "1 hour"))
    return s.filter(F.col("received_at") <= F.col("window.end") + F.expr(f"INTERVAL {LATENESS}"))


def _route_counts(rows: DataFrame) -> DataFrame:
    return (_windowed(rows)
            .groupBy("window", route_of(F.col("method"), F.col("action")).alias("route"))
            .agg(F.count(F.lit(1)).alias("requests")))


def _login_counts(rows: DataFrame) -> DataFrame:
    """Logins per window and address, counted by all that decides their outcome.

    Of a password only whether one was given matters, so none is kept.  Accounts are looked
    up once per counted name, however often a name is tried.
    """
    s = _windowed(rows).filter((F.col("method") == "POST") & (F.col("action") == "login"))
    given = F.when(~is_blank("password"), "given").alias("password")
    return (s.groupBy("window", "ip_address", "username", given, "password_ok")
            .agg(F.count(F.lit(1)).alias("attempts")))


def _recount_late(rows: DataFrame, build, batches: list[int], read_at) -> DataFrame | None:
    """Whole windows, counted by ``build``, that the watermark ``read_at`` has passed and that
    hold rows of the typed ``batches``; None if there are none.  Windows still open are left
    to the stream, since more rows may come for them."""
    added = _windowed(rows.filter(F.col("batch").isin(batches))).filter(F.col("window.end") <= F.lit(read_at))
    touched = materialize(added.select(F.col("window").alias("touched")).distinct())
    span = touched.agg(F.min("touched.start").alias("first"), F.max("touched.end").alias("last")).first()
    if span["first"] is None:
        return None
    rows = rows.filter((F.col("ts") >= F.lit(span["first"])) & (F.col("ts") < F.lit(span["last"])))
    return build(rows).join(touched, F.col("window") == F.col("touched"), "left_semi")


def _closed_then_open(spark: SparkSession, typed_dir: str, build, out_dir: str,
                      checkpoint: str, on_closed=None) -> DataFrame:
    """Run ``build`` over the typed stream in append mode, so each window is written
    once, when the watermark has passed it; count anew the closed windows that rows came
    for too late; then complete the windows that are still open because the input ran out.

    Open windows are recomputed in batch from the rows of the last hour before the
    final watermark onward, which bounds that work by the watermark delay rather
    than by the history.  ``on_closed(rows, batch_id)`` sees each batch of closed
    windows as it is emitted, with batch id -1 the windows completed at the end, and with
    ids from -2 down those counted anew, later ones lower.
    """
    closed_dir, late_dir, counted_dir = f"{out_dir}/closed", f"{out_dir}/late", f"{out_dir}/counted"

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{closed_dir}/batch={batch_id}")
        if on_closed is not None:
            on_closed(spark.read.parquet(f"{closed_dir}/batch={batch_id}"), batch_id)

    # Typed batches no finished run has counted; listed first, so one that arrives meanwhile is looked at next time.
    stored = {r.batch for r in spark.read.parquet(typed_dir).select("batch").distinct().collect()}
    counted = {r.batch for r in spark.read.parquet(counted_dir).collect()} if path_exists(spark, counted_dir) else set()
    new = sorted(stored - counted)
    watermark, read_at = run_append(build(_typed_stream(spark, typed_dir)), checkpoint, emit)
    rows = spark.read.parquet(typed_dir)
    if read_at is None:  # nothing new came in, so an earlier run stopped before it had counted its batches
        read_at = watermark or rows.agg(F.max("ts") - F.expr(f"INTERVAL {EVENT_DELAY}")).first()[0]
    if new and read_at is not None and read_at.timestamp() > 0:  # a first run has no watermark to be late for
        late = _recount_late(rows, build, new, read_at)
        if late is not None:
            late.write.mode("overwrite").parquet(f"{late_dir}/batch={new[-1]}")
            if on_closed is not None:
                on_closed(spark.read.parquet(f"{late_dir}/batch={new[-1]}"), -2 - new[-1])

    closed = spark.read.parquet(closed_dir).drop("batch") if path_exists(spark, closed_dir) else None
    if path_exists(spark, late_dir):
        late = spark.read.parquet(late_dir)
        last = late.groupBy("window").agg(F.max("batch").alias("batch"))
        late = late.join(last, ["window", "batch"], "left_semi").drop("batch")
        closed = late if closed is None else closed.join(last, "window", "left_anti").unionByName(late)
    if watermark is not None:
        rows = rows.filter(F.col("ts") >= F.lit(watermark) - F.expr("INTERVAL 1 HOUR"))
    pending = build(rows)
    if closed is not None:  # all rows of a window close together
        pending = pending.join(closed.select("window").distinct(), "window", "left_anti")
    pending.write.mode("overwrite").parquet(f"{out_dir}/completed")
    completed = spark.read.parquet(f"{out_dir}/completed")
    if on_closed is not None:
        on_closed(completed, -1)
    if new:
        spark.createDataFrame([(b,) for b in new], "batch int").coalesce(1).write.mode("append").parquet(counted_dir)
    return completed if closed is None else closed.unionByName(completed)


def request_volume(spark: SparkSession, typed_dir: str, out_dir: str, checkpoint: str) -> DataFrame:
    got = _closed_then_open(spark, typed_dir, _route_counts, out_dir, checkpoint)
    return got.select(F.col("window.start").alias("window_start"), "route", "requests")


def login_failures(spark: SparkSession, typed_dir: str, users: DataFrame, out_dir: str,
                   checkpoint: str) -> DataFrame:
    counts = _closed_then_open(spark, typed_dir, _login_counts, out_dir, checkpoint)
    failed = F.when(F.col("success"), 0).otherwise(F.col("attempts"))
    return (login_outcomes(counts, users).groupBy(F.col("window.start").alias("window_start"), "ip_address")
            .agg(F.sum("attempts").alias("attempts"), F.sum(failed).alias("failures")))


def alerts_from_counts(logins: DataFrame, accounts_by_name: DataFrame,
                       threshold: int = MAX_LOGIN_ATTEMPTS) -> DataFrame:
    """Addresses with at least ``threshold`` failed logins in a window, and how many names they tried."""
    failed = (login_outcomes(logins.filter(F.col("ip_address").isNotNull()), None, accounts_by_name=accounts_by_name)
              .filter(~F.col("success")))
    per_name = (failed.groupBy("window", "ip_address", fold(strip_white(F.col("username"))).alias("name"))
                .agg(F.sum("attempts").alias("failures")))
    return (per_name.groupBy(F.col("window.start").alias("window_start"), "ip_address")
            .agg(F.sum("failures").alias("failures"), F.count("name").alias("accounts"))
            .filter(F.col("failures") >= threshold))


def login_alerts(spark: SparkSession, typed_dir: str, users: DataFrame, out_dir: str,
                 checkpoint: str, alerts_dir: str) -> DataFrame:
    """Alerts are written to ``alerts_dir`` as their windows close (all logins of a
    window close together, so each batch of closed rows holds whole windows).  Of a window
    counted anew the last alerts hold."""
    by_name = materialize(accounts_by_folded_name(users))

    def write_alerts(closed: DataFrame, batch_id: int) -> None:
        alerts_from_counts(closed, by_name).write.mode("overwrite").parquet(f"{alerts_dir}/batch={batch_id}")

    _closed_then_open(spark, typed_dir, _login_counts, out_dir, checkpoint, on_closed=write_alerts)
    latest = F.max_by(F.struct("failures", "accounts"), F.greatest(-F.col("batch"), F.lit(0))).alias("latest")
    return (spark.read.parquet(alerts_dir).groupBy("window_start", "ip_address").agg(latest)
            .select("window_start", "ip_address", "latest.failures", "latest.accounts"))


# Jobs: (spark, data_root) -> DataFrame, each a fresh, self-contained run.

def _fresh(spark: SparkSession, name: str) -> tuple[str, str]:
    return new_output_dir(spark, name), new_output_dir(spark, f"{name}_checkpoint")


def _ingest(spark: SparkSession, root: str) -> str:
    out, ck = _fresh(spark, "requests_typed")
    ingest_requests(spark, root, out, ck)
    return out


def ingest_request_stream(spark: SparkSession, root: str) -> DataFrame:
    """Typed request table built by the ingest stream."""
    out, ck = _fresh(spark, "requests_typed")
    return ingest_requests(spark, root, out, ck)


def request_volume_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Hourly request counts per route."""
    out, ck = _fresh(spark, "request_volume")
    return request_volume(spark, _ingest(spark, root), out, ck)


def login_failures_by_window(spark: SparkSession, root: str) -> DataFrame:
    """Hourly login attempts and failures per source address."""
    out, ck = _fresh(spark, "login_failures")
    return login_failures(spark, _ingest(spark, root), read_table(spark, root, "users"), out, ck)


def suspicious_sources(spark: SparkSession, root: str) -> DataFrame:
    """Sources with at least five failed logins in an hour; alerts written as windows close."""
    out, ck = _fresh(spark, "failed_login_names")
    return login_alerts(spark, _ingest(spark, root), read_table(spark, root, "users"), out, ck,
                        new_output_dir(spark, "login_alerts"))
