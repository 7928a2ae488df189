"""Report jobs over the ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duesbook.operators import reports as R
from duesbook.sources.tables import read_table

DEFAULT_MONTH = "2024-03"


def _facts(spark: SparkSession, root: str):
    return (read_table(spark, root, "monthly_contributions"),
            read_table(spark, root, "penalties"),
            read_table(spark, root, "expenses"))


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-month summary with the operational view's join inflation reproduced."""
    return R.monthly_summary(*_facts(spark, root), fanout=True)


def monthly_summary_unfanned(spark: SparkSession, root: str) -> DataFrame:
    """Per-month summary with true sums; balances agree with monthly_totals."""
    return R.monthly_summary(*_facts(spark, root), fanout=False)


def member_financial_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime dues and penalties per member, join inflation reproduced."""
    c, p, _ = _facts(spark, root)
    return R.member_financial_summary(read_table(spark, root, "users"), c, p, fanout=True)


def member_financial_summary_unfanned(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime dues and penalties per member with true sums."""
    c, p, _ = _facts(spark, root)
    return R.member_financial_summary(read_table(spark, root, "users"), c, p, fanout=False)


def monthly_report(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Dues rows of one month with member names and same-month penalties, by name."""
    c, p, _ = _facts(spark, root)
    return R.monthly_report(read_table(spark, root, "users"), c, p, month=month)


def monthly_report_all_months(spark: SparkSession, root: str) -> DataFrame:
    """The monthly report for every month in one pass."""
    c, p, _ = _facts(spark, root)
    return R.monthly_report(read_table(spark, root, "users"), c, p, month=None)


def monthly_totals(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Paid totals, net balance and label for one month (always one row)."""
    return R.monthly_totals(*_facts(spark, root), month=month)


def monthly_totals_all_months(spark: SparkSession, root: str) -> DataFrame:
    """Paid totals, net balance and label for every month in any ledger."""
    return R.monthly_totals_all_months(*_facts(spark, root))


def monthly_summary_inflation(spark: SparkSession, root: str) -> DataFrame:
    """Inflated view balance against the true balance, per month with dues."""
    return R.monthly_summary_inflation(*_facts(spark, root))


def running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Month-by-month net balance with the cumulative cash position."""
    return R.running_balance(R.monthly_totals_all_months(*_facts(spark, root)))


def user_directory(spark: SparkSession, root: str) -> DataFrame:
    """The account listing without passwords, newest first."""
    return R.user_directory(read_table(spark, root, "users"))


def user_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of accounts."""
    return R.user_count(read_table(spark, root, "users"))


def export_user_directory_json(spark: SparkSession, root: str) -> DataFrame:
    """Write the account listing (no passwords) as JSON objects with NULL fields kept,
    and return the folder read back with the listing's schema."""
    from duesbook.sources.files import export_json, read_json
    from duesbook.workspace import new_output_dir

    listing = R.user_directory(read_table(spark, root, "users"))
    out = new_output_dir(spark, "user_directory_json")
    export_json(listing, out)
    return read_json(spark, out, listing.schema)
