"""Operational analytics, sketches and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duesbook.operators import accounts as A
from duesbook.operators import analytics as N
from duesbook.operators import graph as G
from duesbook.operators import models as M
from duesbook.sources.requests import parse_request_bodies, parse_requests
from duesbook.sources.tables import read_table
from duesbook.workspace import new_output_dir

DEFAULT_MONTH = "2024-03"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def expenses_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Spending per month and normalized category, all and paid."""
    return N.expenses_by_category(_t(spark, root, "expenses"))


def member_arrears(spark: SparkSession, root: str) -> DataFrame:
    """Members with dues still pending or overdue."""
    return N.member_arrears(_t(spark, root, "users"), _t(spark, root, "monthly_contributions"))


def unpaid_penalties_by_member(spark: SparkSession, root: str) -> DataFrame:
    """Open penalties per member."""
    return N.unpaid_penalties_by_member(_t(spark, root, "penalties"))


def missing_dues(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Active members who paid nothing for the month."""
    return N.missing_dues(_t(spark, root, "users"), _t(spark, root, "monthly_contributions"), month)


def top_contributors(spark: SparkSession, root: str) -> DataFrame:
    """The 100 members with the largest lifetime paid dues."""
    return N.top_contributors(_t(spark, root, "monthly_contributions"), 100)


def penalty_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Penalties per kind and status."""
    return N.penalty_type_summary(_t(spark, root, "penalties"))


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Paid money per month and payment method across the three ledgers."""
    return N.payment_method_mix(_t(spark, root, "monthly_contributions"), _t(spark, root, "penalties"),
                                _t(spark, root, "expenses"))


def login_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily audit-log activity per action."""
    return N.login_activity_daily(_t(spark, root, "audit_logs"))


def member_payment_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive paid months per member."""
    return N.member_payment_streaks(_t(spark, root, "monthly_contributions"))


def member_statement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statement per member."""
    return N.member_statement(_t(spark, root, "users"), _t(spark, root, "monthly_contributions"),
                              _t(spark, root, "penalties"))


def dues_collection_rate(spark: SparkSession, root: str) -> DataFrame:
    """Paid share of each month's billed dues."""
    return N.dues_collection_rate(_t(spark, root, "monthly_contributions"))


def penalty_payment_lag(spark: SparkSession, root: str) -> DataFrame:
    """Settlement lag of paid penalties per month."""
    return N.penalty_payment_lag(_t(spark, root, "penalties"))


def inactive_accounts_with_open_items(spark: SparkSession, root: str) -> DataFrame:
    """Deactivated accounts with open dues or pending penalties."""
    return N.inactive_accounts_with_open_items(_t(spark, root, "users"),
                                               _t(spark, root, "monthly_contributions"),
                                               _t(spark, root, "penalties"))


def backup_health(spark: SparkSession, root: str) -> DataFrame:
    """Backup outcomes per type."""
    return N.backup_health(_t(spark, root, "backup_history"))


def late_request_report(spark: SparkSession, root: str) -> DataFrame:
    """Requests that arrived over an hour after they were sent, written to a quarantine table."""
    out = new_output_dir(spark, "late_requests")
    N.late_requests(_t(spark, root, "requests")).write.parquet(out)
    return spark.read.parquet(out)


def sample_requests_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible 1% sample of requests with their route."""
    sample = N.sample_requests(_t(spark, root, "requests"))
    routes = A.classify_requests(parse_request_bodies(sample))
    return sample.join(routes, "request_id").select("request_id", "route", "ts", "method", "body")


def heavy_hitter_sources(spark: SparkSession, root: str) -> DataFrame:
    """Source addresses sending the most requests."""
    return N.heavy_hitter_sources(_t(spark, root, "requests"))


def approx_distinct_members_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listed and paying members per month."""
    return N.approx_distinct_members_per_month(_t(spark, root, "monthly_contributions"))


def approx_dues_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of dues per month."""
    return N.approx_dues_quantiles(_t(spark, root, "monthly_contributions"))


def approx_daily_login_names(spark: SparkSession, root: str) -> DataFrame:
    """Login attempts and estimated distinct names tried per day."""
    return N.approx_daily_login_names(parse_requests(_t(spark, root, "requests")))


def duplicate_account_groups(spark: SparkSession, root: str) -> DataFrame:
    """Accounts linked by shared email, phone or look-alike username."""
    return G.duplicate_account_groups(_t(spark, root, "users"))


def dues_default_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per-member risk that a dues entry ends overdue; the model and scores are written."""
    model, feats = M.fit_default_risk(_t(spark, root, "monthly_contributions"), _t(spark, root, "users"))
    model.write().save(new_output_dir(spark, "dues_risk_model"))
    out = new_output_dir(spark, "dues_risk_scores")
    M.score_default_risk(model, feats).write.parquet(out)
    return spark.read.parquet(out)


def member_dues_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Paid dues to expect from each member in the next month."""
    return M.dues_forecast(_t(spark, root, "monthly_contributions"))


def expense_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next month's paid expenses per category."""
    return M.expense_forecast(_t(spark, root, "expenses"))


def login_anomaly_score(spark: SparkSession, root: str) -> DataFrame:
    """Per source and day, how unusual the failed logins are for that source."""
    return M.login_anomaly_score(parse_requests(_t(spark, root, "requests")), _t(spark, root, "audit_logs"))
