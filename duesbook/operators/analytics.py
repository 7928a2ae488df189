"""Operational analytics over the ledger, the audit log and the request log.

Every operator here is an aggregate with a partial (map-side) phase, so hot
members, months or sources never concentrate raw rows in one task; windows
run only over already-aggregated rows whose count is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesbook.functions.ledger import month_index, norm_enum, utc_date, valid_month
from duesbook.functions.text import strip_white
from duesbook.operators.prep import distinct_by, drop_copies, ledger_rows, money, sum_if


def expenses_by_category(expenses: DataFrame) -> DataFrame:
    """Spending per (month, category): all statuses and paid only."""
    e = ledger_rows(expenses, ["id", "month_year", "category", "amount", "status"])
    return (e.groupBy("month_year", F.lower(strip_white(F.col("category"))).alias("category"))
            .agg(F.count(F.lit(1)).alias("expense_count"),
                 money(F.sum("amount")).alias("total_amount"),
                 sum_if(F.col("status") == "paid").alias("paid_amount")))


def _members(users: DataFrame) -> DataFrame:
    return users.filter(norm_enum("role") == "member")


def member_arrears(users: DataFrame, contributions: DataFrame) -> DataFrame:
    """Members with pending or overdue dues, the amounts and the months involved."""
    d = (ledger_rows(contributions, ["id", "month_year", "member_id", "amount", "status"])
         .filter(F.col("status").isin("pending", "overdue"))
         .groupBy("member_id")
         .agg(sum_if(F.col("status") == "pending").alias("pending_amount"),
              sum_if(F.col("status") == "overdue").alias("overdue_amount"),
              F.count_distinct("month_year").alias("months_in_arrears")))
    m = _members(users).select(F.col("id").alias("member_id"), "username", "full_name")
    return m.join(d, "member_id").select("member_id", "username", "full_name", "pending_amount",
                                         "overdue_amount", "months_in_arrears")


def unpaid_penalties_by_member(penalties: DataFrame) -> DataFrame:
    """Pending penalties per member id: count, amount, oldest due date."""
    p = ledger_rows(penalties, ["id", "member_id", "amount", "status", "due_date"])
    return (p.filter(F.col("status") == "pending").groupBy("member_id")
            .agg(F.count(F.lit(1)).alias("pending_count"), money(F.sum("amount")).alias("pending_amount"),
                 F.min("due_date").alias("oldest_due_date")))


def missing_dues(users: DataFrame, contributions: DataFrame, month: str) -> DataFrame:
    """Active members, created before the month ended, with no paid or partial dues for it."""
    from duesbook.operators.reports import next_month_start

    paid = (ledger_rows(contributions, ["id", "month_year", "member_id", "status"], month)
            .filter(F.col("status").isin("paid", "partial"))
            .select(F.col("member_id").alias("id")))
    cutoff = F.lit(next_month_start(month))
    m = _members(users).filter((F.col("is_active") == F.lit(True)) & (F.col("created_at") < cutoff))
    return (m.join(paid, "id", "left_anti")
            .select(F.col("id").alias("member_id"), "username", "full_name"))


def top_contributors(contributions: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` member ids with the largest lifetime paid dues (ties: smaller id first).

    The ranking window sees one row per member after the aggregate, and the
    top-n limit is pushed into a partial per-partition top-n by Spark.
    """
    d = ledger_rows(contributions, ["id", "member_id", "amount", "status"])
    totals = (d.filter(F.col("status") == "paid").groupBy("member_id")
              .agg(money(F.sum("amount")).alias("paid_total")))
    top = totals.orderBy(F.desc("paid_total"), "member_id").limit(n)
    w = Window.orderBy(F.desc("paid_total"), "member_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "member_id", "paid_total")


def penalty_type_summary(penalties: DataFrame) -> DataFrame:
    """Count and amount of penalties per (kind, status), both normalized."""
    p = drop_copies(penalties.select("id", "penalty_type", "status", "amount"))
    return (p.groupBy(F.lower(strip_white(F.col("penalty_type"))).alias("penalty_type"),
                      F.lower(strip_white(F.col("status"))).alias("status"))
            .agg(F.count(F.lit(1)).alias("penalty_count"), money(F.sum("amount")).alias("amount")))


def payment_method_mix(contributions: DataFrame, penalties: DataFrame,
                       expenses: DataFrame) -> DataFrame:
    """Paid money per (month, payment method) from each ledger."""
    def pick(df: DataFrame, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), "id", "month_year", "payment_method",
                         F.col("amount").cast("decimal(12,2)").alias("amount"), "status")

    u = drop_copies(pick(contributions, "d").unionByName(pick(penalties, "p"))
                   .unionByName(pick(expenses, "e")))
    u = u.filter(norm_enum("status") == "paid")
    k = F.col("kind")
    return (u.groupBy(F.rtrim("month_year").alias("month_year"),
                      F.lower(F.rtrim("payment_method")).alias("payment_method"))
            .agg(sum_if(k == "d").alias("dues_paid"), sum_if(k == "p").alias("penalties_paid"),
                 sum_if(k == "e").alias("expenses_paid")))


def login_activity_daily(audit: DataFrame) -> DataFrame:
    """Per (UTC day, action): audit rows and distinct accounts."""
    a = audit.filter(F.col("created_at").isNotNull())
    return (a.groupBy(utc_date("created_at").alias("day"), "action")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("accounts")))


def member_payment_streaks(contributions: DataFrame) -> DataFrame:
    """Longest run of consecutive paid calendar months per member, and where it ends.

    Runs are found with the gaps-and-islands trick on distinct (member, month)
    rows: month index minus its rank is constant along a run.
    """
    d = ledger_rows(contributions, ["id", "month_year", "member_id", "status"])
    months = (d.filter((F.col("status") == "paid") & valid_month(F.col("month_year")))
              .select("member_id", "month_year").distinct()
              .withColumn("mi", month_index(F.col("month_year"))))
    w = Window.partitionBy("member_id").orderBy("mi")
    runs = (months.withColumn("grp", F.col("mi") - F.row_number().over(w))
            .groupBy("member_id", "grp")
            .agg(F.count(F.lit(1)).alias("len"), F.max("mi").alias("end_mi"),
                 F.max("month_year").alias("end_month")))
    best = runs.groupBy("member_id").agg(F.max(F.struct("len", "end_mi", "end_month")).alias("b"))
    return best.select("member_id", F.col("b.len").cast("int").alias("longest_streak"),
                       F.col("b.end_month").alias("streak_end"))


def member_statement(users: DataFrame, contributions: DataFrame, penalties: DataFrame) -> DataFrame:
    """Per (member, month): dues billed/paid, penalties charged/paid, and the open amount."""
    def pick(df: DataFrame, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), "id", "month_year", "member_id", "amount", "status")

    u = drop_copies(pick(contributions, "d").unionByName(pick(penalties, "p")))
    u = u.withColumns({"month_year": F.rtrim("month_year"), "status": norm_enum("status")})
    u = u.join(users.select(F.col("id").alias("member_id")), "member_id", "left_semi")
    k, s = F.col("kind"), F.col("status")
    g = (u.groupBy("member_id", "month_year")
         .agg(sum_if(k == "d").alias("dues_total"),
              sum_if((k == "d") & (s == "paid")).alias("dues_paid"),
              sum_if((k == "p") & s.isin("pending", "paid")).alias("penalties_total"),
              sum_if((k == "p") & (s == "paid")).alias("penalties_paid")))
    return g.withColumn("open_amount", money(F.col("dues_total") - F.col("dues_paid")
                                             + F.col("penalties_total") - F.col("penalties_paid")))


def dues_collection_rate(contributions: DataFrame) -> DataFrame:
    """Share of each month's billed dues that is paid, by amount and by entries."""
    d = ledger_rows(contributions, ["id", "month_year", "amount", "status"])
    paid = F.col("status") == "paid"
    g = (d.groupBy("month_year")
         .agg(money(F.sum("amount")).alias("billed"), sum_if(paid).alias("paid"),
              F.count(F.lit(1)).alias("entries"), F.count(F.when(paid, 1)).alias("paid_entries")))
    return g.select("month_year", "billed", "paid", "entries", "paid_entries",
                    F.when(F.col("billed") != 0, F.col("paid").cast("double") / F.col("billed").cast("double"))
                    .alias("amount_rate"),
                    (F.col("paid_entries") / F.col("entries")).cast("double").alias("entry_rate"))


def penalty_payment_lag(penalties: DataFrame) -> DataFrame:
    """Days between due date and payment for paid penalties, per month."""
    p = ledger_rows(penalties, ["id", "month_year", "status", "due_date", "paid_date"])
    p = p.filter((F.col("status") == "paid") & F.col("paid_date").isNotNull())
    lag = F.datediff("paid_date", "due_date")
    return (p.groupBy("month_year")
            .agg(F.count(F.lit(1)).alias("paid_count"), F.avg(lag).cast("double").alias("avg_lag_days"),
                 F.max(lag).cast("int").alias("max_lag_days"),
                 F.count(F.when(F.col("paid_date") > F.col("due_date"), 1)).alias("late_count")))


def inactive_accounts_with_open_items(users: DataFrame, contributions: DataFrame,
                                      penalties: DataFrame) -> DataFrame:
    """Deactivated accounts that still owe dues or have pending penalties."""
    def pick(df: DataFrame, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), "id", "member_id", "amount", "status")

    u = drop_copies(pick(contributions, "d").unionByName(pick(penalties, "p")))
    s = norm_enum("status")
    k = F.col("kind")
    open_d = (k == "d") & s.isin("pending", "partial", "overdue")
    open_p = (k == "p") & (s == "pending")
    g = (u.filter(open_d | open_p).groupBy("member_id")
         .agg(sum_if(open_d).alias("open_dues"), sum_if(open_p).alias("pending_penalties")))
    inactive = users.filter(F.col("is_active") == F.lit(False)).select(
        F.col("id").alias("member_id"), "username")
    return inactive.join(g, "member_id").select(F.col("member_id").alias("user_id"), "username",
                                                "open_dues", "pending_penalties")


def backup_health(backups: DataFrame) -> DataFrame:
    """Per backup type: runs by outcome, last successful run, stored bytes."""
    ok = norm_enum("status") == "success"
    return (backups.groupBy(norm_enum("backup_type").alias("backup_type"))
            .agg(F.count(F.lit(1)).alias("runs"), F.count(F.when(ok, 1)).alias("succeeded"),
                 F.count(F.when(norm_enum("status") == "failed", 1)).alias("failed"),
                 F.max(F.when(ok, F.col("created_at"))).alias("last_success"),
                 F.coalesce(F.sum(F.when(ok, F.col("file_size"))), F.lit(0)).cast("long")
                 .alias("stored_bytes")))


def late_requests(requests: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Requests received more than ``threshold_seconds`` after they were sent."""
    r = drop_copies(requests.select("request_id", "ts", "received_at"))
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")
    return (r.filter(delay_us > F.lit(threshold_seconds * 1_000_000))
            .select("request_id", "ts", "received_at",
                    F.floor(delay_us / F.lit(1_000_000)).cast("long").alias("delay_seconds")))


def sample_requests(requests: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample of distinct requests decided by a hash of (request_id, seed):
    reproducible, independent per request, and stratified by route because every
    route is sampled at the same rate.  Sampling runs before parsing, so only the
    sampled bodies are parsed."""
    buckets = 1_000_000
    keep = F.pmod(F.xxhash64(F.col("request_id"), F.lit(seed)), F.lit(buckets)) < F.lit(int(fraction * buckets))
    return distinct_by(requests.filter(keep), "request_id")


def heavy_hitter_sources(requests: DataFrame, top: int = 10, min_share: float = 0.01) -> DataFrame:
    """Addresses with the most requests (at most ``top``), each with at least
    ``min_share`` of all requests.  Counts come from a partial aggregate per task,
    so memory per task is bounded by the distinct addresses it sees."""
    r = drop_copies(requests.select("request_id", "ip_address"))
    # One aggregate serves both the per-address counts and the total (the NULL-address
    # group included), so the raw rows are shuffled once.
    per_ip = r.groupBy("ip_address").agg(F.count(F.lit(1)).alias("c"))
    n = per_ip.select(F.sum("c")).scalar()
    counts = per_ip.filter(F.col("ip_address").isNotNull())
    return (counts.filter(F.col("c") >= F.lit(min_share) * n)
            .orderBy(F.desc("c"), "ip_address").limit(top)
            .select("ip_address", F.col("c").cast("double").alias("requests_est")))


def approx_distinct_members_per_month(contributions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct listed and paying members per month."""
    d = contributions.select(F.rtrim("month_year").alias("month_year"), "member_id", "status")
    paid = norm_enum("status") == "paid"
    return (d.groupBy("month_year")
            .agg(F.approx_count_distinct("member_id", rsd).cast("double").alias("members_est"),
                 F.approx_count_distinct(F.when(paid, F.col("member_id")), rsd).cast("double")
                 .alias("paying_est")))


def approx_dues_quantiles(contributions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of dues amounts per month from a quantile sketch
    (rank error at most n/accuracy)."""
    d = drop_copies(contributions.select("id", "month_year", "amount"))
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (d.groupBy(F.rtrim("month_year").alias("month_year"))
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("month_year", "rows", F.col("q")[0].cast("decimal(10,2)").alias("median"),
                    F.col("q")[1].cast("decimal(10,2)").alias("p90")))


def approx_daily_login_names(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Login attempts per UTC day and a HyperLogLog++ estimate of distinct names tried
    (names trimmed, compared case and accent blind)."""
    a = parsed.filter((F.col("method") == "POST") & (F.col("action") == "login")
                      & F.col("username").isNotNull())
    name = F.collate(strip_white(F.col("username")), "UNICODE_CI_AI")
    return (a.groupBy(utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.approx_count_distinct(name, rsd).cast("double").alias("names_est")))
