"""Apply the request log as an endless stream, keeping accounts and the audit log current.

Each micro-batch of new requests (de-duplicated under a watermark on
``received_at``, as in the ingest stream) is applied with the batch account
operators against the accounts as they stood after the previous batch:

* registrations are decided in request order and their accounts are visible to
  later registrations, logins and session checks of the same batch;
* logins see the last-login time left by earlier logins;
* outcomes and the new users snapshot are written to folders named by the batch id.  A
  replayed batch rewrites the same folders from the same inputs, so replays and restarts
  change nothing;
* audit rows are appended to the ledger's one audit log, each event once.

State lives in tables, never in the driver.  A batch writes only the accounts it
created or logged into (``users_delta/batch=N``); every ``full_snapshot_every``
batches it writes the whole table instead (``users/batch=N``).  The accounts
seen by batch N are the latest full snapshot before N overlaid with the deltas
written after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook.operators import accounts as A
from duesbook.plans.audit_log import append_events
from duesbook.sources.requests import parse_request_bodies
from duesbook.sources.tables import USERS, read_table
from duesbook.streaming.runner import run_available, table_stream, unseen_requests
from duesbook.workspace import list_folders, materialize, new_output_dir, path_exists


def _batches(spark: SparkSession, folder: str) -> list[int]:
    """Batches whose folder is complete, in order."""
    return sorted(int(name.removeprefix("batch=")) for name in list_folders(spark, folder, finished=True)
                  if name.startswith("batch="))


class RequestProcessor:
    """foreachBatch handler; ``state_dir`` holds users and outcomes by batch."""

    def __init__(self, spark: SparkSession, root: str, state_dir: str, full_snapshot_every: int = 20):
        self.spark, self.root, self.state = spark, root, state_dir
        self.full_snapshot_every = full_snapshot_every

    def _users_before(self, batch_id: int) -> DataFrame:
        """Accounts as they stood after the batches before ``batch_id``: the latest full
        snapshot, overlaid with the changed-account deltas written after it."""
        full = [b for b in _batches(self.spark, f"{self.state}/users") if b < batch_id]
        base_batch = full[-1] if full else -1
        if full:
            base = self.spark.read.schema(USERS.schema).parquet(f"{self.state}/users/batch={base_batch}")
        else:
            base = read_table(self.spark, self.root, "users")
        deltas = [b for b in _batches(self.spark, f"{self.state}/users_delta") if base_batch < b < batch_id]
        if not deltas:
            return base
        changed = None
        for b in deltas:
            d = (self.spark.read.schema(USERS.schema).parquet(f"{self.state}/users_delta/batch={b}")
                 .withColumn("_batch", F.lit(b)))
            changed = d if changed is None else changed.unionByName(d)
        # An account changed in several batches keeps its latest row (at most one row
        # per batch since the last full snapshot, so the group is bounded).
        latest = (changed.groupBy("id").agg(F.max_by(F.struct(*USERS.columns), "_batch").alias("_u"))
                  .select("_u.*"))
        return base.join(latest.select("id"), "id", "left_anti").unionByName(latest)

    def _index_before(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """The account-name index (active accounts by folded name) and the taken names as
        they stood before ``batch_id``: the latest full index overlaid with later deltas.
        Maintaining them saves regrouping every account in every micro-batch."""
        spark = self.spark
        full = [b for b in _batches(spark, f"{self.state}/names") if b < batch_id]
        if full:
            names = spark.read.parquet(f"{self.state}/names/batch={full[-1]}")
            taken = spark.read.parquet(f"{self.state}/taken/batch={full[-1]}")
            since = full[-1]
        else:
            names, taken = self._base_index()
            since = -1
        deltas = [b for b in _batches(spark, f"{self.state}/names_delta") if since < b < batch_id]
        if not deltas:
            return names, taken
        changed = None
        for b in deltas:
            d = spark.read.parquet(f"{self.state}/names_delta/batch={b}").withColumn("_batch", F.lit(b))
            changed = d if changed is None else changed.unionByName(d)
            taken = taken.unionByName(spark.read.parquet(f"{self.state}/taken_delta/batch={b}"))
        cols = [c for c in names.columns]
        latest = (changed.groupBy("key").agg(F.max_by(F.struct(*[c for c in cols if c != "key"]), "_batch")
                                                .alias("_n"))
                  .select("key", "_n.*"))
        return names.join(latest.select("key"), "key", "left_anti").unionByName(latest), taken

    def _base_index(self) -> tuple[DataFrame, DataFrame]:
        base = f"{self.state}/names_base"
        if not path_exists(self.spark, base):
            users = read_table(self.spark, self.root, "users")
            A.accounts_by_folded_name(users).write.mode("overwrite").parquet(f"{base}/names")
            A.taken_names(users).write.mode("overwrite").parquet(f"{base}/taken")
        return (self.spark.read.parquet(f"{base}/names"), self.spark.read.parquet(f"{base}/taken"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        # The batch feeds five operators; parse it once and keep it on shared storage.
        parsed = materialize(A.hide_passwords(parse_request_bodies(
            unseen_requests(spark, batch, batch_id, f"{self.state}/seen"))))
        parsed.select("request_id", "received_at").write.mode("overwrite").parquet(f"{self.state}/seen/batch={batch_id}")
        if parsed.isEmpty():
            return  # later batches read the latest earlier snapshot, so nothing else needs writing
        users = self._users_before(batch_id)
        names, taken = self._index_before(batch_id)
        regs = A.register_members(parsed, users, taken_keys=taken)
        regs = _write_read(spark, regs, f"{self.state}/registrations/batch={batch_id}")
        new_accounts = (A.registered_accounts(regs)
                        .join(regs.select(F.col("user_id").alias("id"), "request_id"), "id")
                        .withColumn("visible_from", F.struct(F.col("created_at").alias("received_at"),
                                                             F.col("request_id")))
                        .drop("request_id"))
        # Logins feed the outcomes, the users snapshot and the audit rows: compute once.
        logins = materialize(A.resolve_logins(parsed, users, new_accounts, accounts_by_name=names))
        sessions = A.validate_sessions(parsed, users, new_accounts)
        logouts = A.record_logouts(parsed)
        routes = A.classify_requests(parsed).select("request_id", "route")

        answered = (regs.select("request_id", "success", "message", "user_id")
                    .unionByName(logins.select("request_id", "success", "message", "user_id"))
                    .unionByName(sessions.select("request_id", "success", "message", "user_id"))
                    .unionByName(logouts.select("request_id", "success", "message",
                                                F.lit(None).cast("long").alias("user_id"))))
        r = F.col("route")
        outcomes = (routes.join(answered, "request_id", "left")
                    .select("request_id", "route",
                            F.when(r.isin("preflight", "check", "users"), True)
                            .when(r.isin("invalid", "refused"), False)
                            .otherwise(F.col("success")).alias("success"),
                            F.when(r.isin("invalid", "refused"), routes_message())
                            .otherwise(F.col("message")).alias("message"),
                            "user_id"))
        outcomes.write.mode("overwrite").parquet(f"{self.state}/outcomes/batch={batch_id}")

        all_users = users.unionByName(A.registered_accounts(regs))
        new_keys = A.taken_names(A.registered_accounts(regs))
        if (batch_id + 1) % self.full_snapshot_every == 0:
            updated = A.apply_last_login(all_users, logins)
            updated.write.mode("overwrite").parquet(f"{self.state}/users/batch={batch_id}")
            written = self.spark.read.parquet(f"{self.state}/users/batch={batch_id}")
            A.accounts_by_folded_name(written).write.mode("overwrite").parquet(
                f"{self.state}/names/batch={batch_id}")
            A.taken_names(written).write.mode("overwrite").parquet(f"{self.state}/taken/batch={batch_id}")
        else:
            # Only accounts created or logged into in this batch are written, and only
            # their entries of the name index: a login always lands on its name's entry,
            # and new accounts bring new names.
            touched = (regs.filter("success").select(F.col("user_id").alias("id"))
                       .unionByName(logins.filter("success").select(F.col("user_id").alias("id")))
                       .distinct())
            changed = A.apply_last_login(all_users.join(touched, "id", "left_semi"), logins)
            delta_dir = f"{self.state}/users_delta/batch={batch_id}"
            changed.write.mode("overwrite").parquet(delta_dir)
            A.accounts_by_folded_name(self.spark.read.parquet(delta_dir)).write.mode("overwrite").parquet(
                f"{self.state}/names_delta/batch={batch_id}")
            new_keys.write.mode("overwrite").parquet(f"{self.state}/taken_delta/batch={batch_id}")

        # Appending reads the events several times; they are joined once.
        append_events(spark, self.root, materialize(A.account_audit_events(parsed, regs, logins, logouts)))


def routes_message():
    return (F.when(F.col("route") == "invalid", F.lit(A.MSG_INVALID_ACTION))
            .when(F.col("route") == "refused", F.lit(A.MSG_METHOD_NOT_ALLOWED)))


def _write_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def current_users(spark: SparkSession, root: str, state_dir: str) -> DataFrame:
    """The accounts table as the request stream has left it."""
    return RequestProcessor(spark, root, state_dir)._users_before(2 ** 62)


def run_request_stream(spark: SparkSession, root: str, state_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       tables_root: str | None = None, full_snapshot_every: int = 20) -> DataFrame:
    """Process every request file that arrived since the last run; returns all outcomes.

    Requests stream from ``root``; the starting users and audit tables are read
    from ``tables_root`` (default: the same folder).
    """
    raw = table_stream(spark, root, "requests", max_files_per_trigger)
    run_available(raw.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(RequestProcessor(spark, tables_root or root, state_dir,
                                                 full_snapshot_every)))
    return spark.read.parquet(f"{state_dir}/outcomes").drop("batch")


def process_request_stream(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every request, applied in order with accounts and audit kept current."""
    state = new_output_dir(spark, "request_processing")
    ck = new_output_dir(spark, "request_processing_checkpoint")
    return run_request_stream(spark, root, state, ck)
