"""Financial reports over the ledger.

The two summary views of the operational database join unaggregated one-to-many
tables, which multiplies every sum by the row counts of the other joined tables.
Those numbers are reproduced here without running the join: each table is
aggregated first and the sums are multiplied by the counts afterwards (eager
aggregation), which is linear in the input instead of quadratic per month/member.
``fanout=False`` gives the true sums instead.

All reports share one plan shape: prune -> one shuffle on id to drop copies ->
partial aggregate by the report key -> small final aggregate -> small joins.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesbook.functions.ledger import month_key, norm_enum
from duesbook.operators.prep import DEC, drop_copies, ledger_rows, money, month_filter, sum_if

_FACT_COLS = ["id", "month_year", "member_id", "amount", "status"]


def _tagged_facts(contributions: DataFrame, penalties: DataFrame, expenses: DataFrame,
                  month: str | None = None, member: bool = True) -> DataFrame:
    """Dues (d), penalties (p) and expenses (e) as one narrow union, one row per (kind, id).

    A single shuffle on (kind, id) removes copies from all three tables at once.
    """
    def pick(df: DataFrame, kind: str, has_member: bool) -> DataFrame:
        if month is not None:
            df = df.filter(month_filter(month))
        cols = [F.lit(kind).alias("kind"), "id", "month_year",
                (F.col("member_id") if has_member else F.lit(None).cast("long")).alias("member_id"),
                F.col("amount").cast("decimal(12,2)").alias("amount"), "status"]
        return df.select(*cols)

    u = (pick(contributions, "d", True)
         .unionByName(pick(penalties, "p", True))
         .unionByName(pick(expenses, "e", False)))
    u = drop_copies(u)
    return u.withColumns({"month_year": F.rtrim("month_year"), "status": norm_enum("status")})


def monthly_summary(contributions: DataFrame, penalties: DataFrame, expenses: DataFrame,
                    fanout: bool = True) -> DataFrame:
    """Per-month dues, paid penalties, paid expenses and balance.

    One row per month that has dues.  With ``fanout=True`` the numbers equal a
    left join of dues to paid penalties and paid expenses on month, summed:
    dues sums are multiplied by P'*E', penalty sums by M*E', expense sums by
    M*P' (M dues rows, P paid penalties, E paid expenses, primes floored at 1),
    and the balance is NULL when the month has no paid expense.
    """
    return _summarize(_month_facts(contributions, penalties, expenses), fanout).orderBy(F.desc("month_year"))


def _month_facts(contributions: DataFrame, penalties: DataFrame, expenses: DataFrame) -> DataFrame:
    """Row counts, member counts and plain sums of every month that has dues."""
    f = _tagged_facts(contributions, penalties, expenses)
    is_d, is_p, is_e = (F.col("kind") == "d"), (F.col("kind") == "p"), (F.col("kind") == "e")
    paid = F.col("status") == "paid"
    return (f.filter(is_d | ((is_p | is_e) & paid))
            .groupBy("month_year")
            .agg(F.count(F.when(is_d, 1)).alias("M"),
                 F.count(F.when(is_p, 1)).alias("P"),
                 F.count(F.when(is_e, 1)).alias("E"),
                 F.count_distinct(F.when(is_d, F.col("member_id"))).alias("total_members"),
                 F.count_distinct(F.when(is_p, F.col("member_id"))).alias("members_with_penalties"),
                 F.sum(F.when(is_d, F.col("amount"))).alias("d_all"),
                 F.sum(F.when(is_d & paid, F.col("amount"))).alias("d_paid"),
                 F.sum(F.when(is_d & (F.col("status") == "pending"), F.col("amount"))).alias("d_pend"),
                 F.sum(F.when(is_p, F.col("amount"))).alias("p_paid"),
                 F.sum(F.when(is_e, F.col("amount"))).alias("e_paid"))
            .filter(F.col("M") > 0))


def _summarize(facts: DataFrame, fanout: bool, *more: str) -> DataFrame:
    """The summary's columns from :func:`_month_facts`, with the columns ``more`` kept."""
    if fanout:
        pf = F.greatest(F.col("P"), F.lit(1)).cast("decimal(20,0)")
        ef = F.greatest(F.col("E"), F.lit(1)).cast("decimal(20,0)")
        mf = F.col("M").cast("decimal(20,0)")
    else:
        pf = ef = mf = F.lit(1).cast("decimal(20,0)")
    zero = F.lit(0).cast(DEC)
    out = facts.select(
        "month_year", *more,
        "total_members",
        money(F.col("d_all") * pf * ef).alias("total_contributions"),
        money(F.coalesce(F.col("d_paid"), zero) * pf * ef).alias("paid_contributions"),
        money(F.coalesce(F.col("d_pend"), zero) * pf * ef).alias("pending_contributions"),
        "members_with_penalties",
        money(F.col("p_paid") * mf * ef).alias("total_penalties"),
        money(F.col("e_paid") * mf * pf).alias("total_expenses"),
    )
    expenses_term = F.col("total_expenses") if fanout else F.coalesce(F.col("total_expenses"), zero)
    return out.withColumn(
        "monthly_balance",
        money(F.col("paid_contributions") + F.coalesce(F.col("total_penalties"), zero) - expenses_term))


def member_financial_summary(users: DataFrame, contributions: DataFrame, penalties: DataFrame,
                             fanout: bool = True) -> DataFrame:
    """Lifetime dues and penalties per member-role account (inactive ones included).

    With ``fanout=True`` dues sums are multiplied by P' and penalty sums by C',
    as the left join of users to dues and penalties on member id would give.
    """
    d = (ledger_rows(contributions, ["id", "month_year", "member_id", "amount", "status"])
         .groupBy("member_id")
         .agg(F.count("*").alias("C"),
              F.count_distinct("month_year").alias("total_months"),
              F.sum("amount").alias("c_all"),
              F.sum(F.when(F.col("status") == "paid", F.col("amount"))).alias("c_paid")))
    p = (ledger_rows(penalties, ["id", "member_id", "amount", "status"])
         .groupBy("member_id")
         .agg(F.count("*").alias("P"),
              F.sum("amount").alias("p_all"),
              F.sum(F.when(F.col("status") == "paid", F.col("amount"))).alias("p_paid")))
    members = (users.filter(norm_enum("role") == "member")
               .select(F.col("id").alias("member_id"), "username", "full_name"))
    j = members.join(d, "member_id", "left").join(p, "member_id", "left")
    if fanout:
        pf = F.greatest(F.coalesce(F.col("P"), F.lit(0)), F.lit(1)).cast("decimal(20,0)")
        cf = F.greatest(F.coalesce(F.col("C"), F.lit(0)), F.lit(1)).cast("decimal(20,0)")
    else:
        pf = cf = F.lit(1).cast("decimal(20,0)")
    zero = F.lit(0).cast(DEC)
    return j.select(
        "member_id", "username", "full_name",
        F.coalesce(F.col("total_months"), F.lit(0)).cast("long").alias("total_months"),
        money(F.col("c_all") * pf).alias("total_contributions"),
        money(F.coalesce(F.col("c_paid"), zero) * pf).alias("paid_contributions"),
        F.coalesce(F.col("P"), F.lit(0)).cast("long").alias("total_penalties"),
        money(F.col("p_all") * cf).alias("total_penalty_amount"),
        money(F.coalesce(F.col("p_paid"), zero) * cf).alias("paid_penalties"),
    )


def monthly_report(users: DataFrame, contributions: DataFrame, penalties: DataFrame,
                   month: str | None = None) -> DataFrame:
    """Each dues row with its member's name and the member's penalties of the same month.

    ``month=None`` runs every month at once.  Penalties are aggregated per
    (member, month) before the join, so a member with many dues rows does not
    multiply the penalty rows.  Sorted by name (case and accent blind) when a
    month is given.
    """
    dues = contributions
    if month is not None:
        dues = dues.filter(month_filter(month))
    # Status and payment date are returned as stored, so only the month is normalized.
    d = (drop_copies(dues.select("id", "month_year", "member_id", "amount", "status",
                                 "payment_date"))
         .withColumn("month_year", month_key("month_year")))
    p = (ledger_rows(penalties, ["id", "month_year", "member_id", "amount"], month)
         .groupBy("member_id", "month_year")
         .agg(F.sum("amount").alias("pen_sum"), F.count("*").alias("pen_n")))
    names = users.select(F.col("id").alias("member_id"), "full_name")
    j = (d.join(names, "member_id", "inner")
         .join(p, ["member_id", "month_year"], "left"))
    out = j.select(
        "month_year", "full_name",
        F.col("amount").alias("contribution"),
        F.col("status").alias("contribution_status"),
        "payment_date",
        money(F.coalesce(F.col("pen_sum"), F.lit(0))).alias("penalties"),
        F.coalesce(F.col("pen_n"), F.lit(0)).cast("long").alias("penalty_count"),
        F.col("id").alias("_id"),
    )
    if month is not None:
        out = out.orderBy(F.collate(F.col("full_name"), "UNICODE_CI_AI"), "_id")
    return out.drop("_id")


def monthly_totals(contributions: DataFrame, penalties: DataFrame, expenses: DataFrame,
                   month: str) -> DataFrame:
    """Paid totals, net balance and label for one month; exactly one row, even when empty."""
    f = _tagged_facts(contributions, penalties, expenses, month=month)
    paid = F.col("status") == "paid"
    k = F.col("kind")
    agg = f.filter(paid).agg(
        sum_if(k == "d").alias("total_contributions"),
        sum_if(k == "e").alias("total_expenses"),
        sum_if(k == "p").alias("total_penalties"),
    )
    return label_balance(agg.select(F.lit(month).alias("month"), "*"))


def monthly_totals_all_months(contributions: DataFrame, penalties: DataFrame,
                              expenses: DataFrame) -> DataFrame:
    """Paid totals, net balance and label for every month found in any of the three ledgers."""
    f = _tagged_facts(contributions, penalties, expenses)
    paid = F.col("status") == "paid"
    k = F.col("kind")
    agg = (f.groupBy(F.col("month_year").alias("month"))
           .agg(sum_if((k == "d") & paid).alias("total_contributions"),
                sum_if((k == "e") & paid).alias("total_expenses"),
                sum_if((k == "p") & paid).alias("total_penalties")))
    return label_balance(agg)


def label_balance(df: DataFrame) -> DataFrame:
    """Add net_balance (dues + penalties - expenses) and its Surplus/Deficit/Balanced label."""
    net = money(F.col("total_contributions") + F.col("total_penalties") - F.col("total_expenses"))
    return (df.withColumn("net_balance", net)
            .withColumn("financial_status",
                        F.when(F.col("net_balance") > 0, "Surplus")
                        .when(F.col("net_balance") < 0, "Deficit")
                        .otherwise("Balanced")))


def monthly_summary_inflation(contributions: DataFrame, penalties: DataFrame,
                              expenses: DataFrame) -> DataFrame:
    """How far the inflated summary balance departs from the true paid balance, per month."""
    dues, fines, spent = (F.coalesce(F.col(c), F.lit(0)) for c in ("d_paid", "p_paid", "e_paid"))
    facts = (_month_facts(contributions, penalties, expenses)
             .withColumn("true_balance", money(dues + fines - spent)))
    return (_summarize(facts, True, "true_balance")
            .select("month_year", F.col("monthly_balance").alias("view_balance"), "true_balance")
            .withColumn("inflation", money(F.col("view_balance") - F.col("true_balance"))))


def running_balance(totals: DataFrame) -> DataFrame:
    """Cumulative cash position over the per-month totals.

    ``totals`` has one row per month (bounded by the calendar, a few hundred rows),
    so the ordered window runs on a single small partition by design.
    """
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return totals.select("month", "net_balance",
                         money(F.sum("net_balance").over(w)).alias("cumulative_balance"))


def user_directory(users: DataFrame) -> DataFrame:
    """All accounts without the password, newest first (NULL creation times last)."""
    return (users.select("id", "username", "full_name", "email", "phone", "role",
                         "created_at", "last_login", "is_active")
            .orderBy(F.col("created_at").desc_nulls_last(), "id"))


def user_count(users: DataFrame) -> DataFrame:
    """Number of accounts, admins and inactive ones included."""
    return users.agg(F.count(F.lit(1)).alias("total"))


def next_month_start(month: str) -> datetime:
    y, m = int(month[:4]), int(month[5:7])
    y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return datetime(y, m, 1, tzinfo=timezone.utc)
