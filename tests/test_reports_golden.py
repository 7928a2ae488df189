"""Reports on a hand-built ledger whose expected values were worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from duesbook.operators import reports as R
from duesbook.sources.tables import EXPENSES, MONTHLY_CONTRIBUTIONS, PENALTIES, USERS


def _frame(spark, spec, rows, cols):
    full = []
    for r in rows:
        d = dict(zip(cols, r))
        full.append(tuple(d.get(c) for c in spec.columns))
    return spark.createDataFrame(full, spec.schema)


@pytest.fixture(scope="module")
def ledger(spark):
    users = _frame(spark, USERS, [
        (1, "admin", "Root Admin", "admin", True), (2, "ana", "Ana Reyes", "member", True),
        (3, "ben", "Ben Cruz", "member", False), (4, "cy", "Cy Dela", "member", True),
        (5, "dee", "Dee Eng", "member", True)],
        ["id", "username", "full_name", "role", "is_active"])
    d = dt.date
    dues = _frame(spark, MONTHLY_CONTRIBUTIONS, [
        (1, "2024-01", 2, D("500.00"), "paid", d(2024, 1, 5)),
        (2, "2024-01", 2, D("500.00"), "pending", None),
        (3, "2024-02", 2, D("300.00"), "paid", d(2024, 2, 5)),
        (4, "2024-02 ", 3, D("200.00"), "Partial", None),
        (4, "2024-02 ", 3, D("200.00"), "Partial", None),   # an exact copy
        (5, "2024-03", 1, D("400.00"), "paid ", d(2024, 3, 5))],
        ["id", "month_year", "member_id", "amount", "status", "payment_date"])
    pens = _frame(spark, PENALTIES, [
        (1, "2024-01", 2, D("100.00"), "paid"), (2, "2024-01", 2, D("200.00"), "pending"),
        (3, "2024-02", 5, D("50.00"), "PAID"), (4, "2024-02", 3, D("70.00"), "waived")],
        ["id", "month_year", "member_id", "amount", "status"])
    exps = _frame(spark, EXPENSES, [
        (1, "2024-01", D("2500.00"), "paid"), (2, "2024-01", D("1500.00"), "paid"),
        (3, "2024-01", D("3000.00"), "paid"), (4, "2024-02", D("90.00"), "reimbursed"),
        (5, "2024-03", D("400.00"), "paid"), (6, "2024-04", D("60.00"), "paid")],
        ["id", "month_year", "amount", "status"])
    return users, dues, pens, exps


def test_monthly_summary_inflated(ledger):
    _, dues, pens, exps = ledger
    got = [tuple(r) for r in R.monthly_summary(dues, pens, exps).collect()]
    assert got == [
        ("2024-03", 1, D("400.00"), D("400.00"), D("0.00"), 0, None, D("400.00"), D("0.00")),
        ("2024-02", 2, D("500.00"), D("300.00"), D("0.00"), 1, D("100.00"), None, None),
        ("2024-01", 1, D("3000.00"), D("1500.00"), D("1500.00"), 1, D("600.00"), D("14000.00"), D("-11900.00")),
    ]


def test_monthly_summary_true_sums_agree_with_totals(ledger):
    _, dues, pens, exps = ledger
    got = {r.month_year: r.monthly_balance for r in R.monthly_summary(dues, pens, exps, fanout=False).collect()}
    assert got == {"2024-03": D("0.00"), "2024-02": D("350.00"), "2024-01": D("-6400.00")}
    for m, bal in got.items():
        assert R.monthly_totals(dues, pens, exps, m).first().net_balance == bal


def test_member_summary_inflated(ledger):
    users, dues, pens, _ = ledger
    got = {r.member_id: tuple(r)[3:] for r in R.member_financial_summary(users, dues, pens).collect()}
    assert got == {
        2: (2, D("2600.00"), D("1600.00"), 2, D("900.00"), D("300.00")),
        3: (1, D("200.00"), D("0.00"), 1, D("70.00"), D("0.00")),
        4: (0, None, D("0.00"), 0, None, D("0.00")),
        5: (0, None, D("0.00"), 1, D("50.00"), D("50.00")),
    }


def test_monthly_report_rows_and_order(ledger):
    users, dues, pens, _ = ledger
    jan = [tuple(r) for r in R.monthly_report(users, dues, pens, "2024-01").collect()]
    assert sorted(jan, key=str) == sorted([
        ("2024-01", "Ana Reyes", D("500.00"), "paid", dt.date(2024, 1, 5), D("300.00"), 2),
        ("2024-01", "Ana Reyes", D("500.00"), "pending", None, D("300.00"), 2)], key=str)
    feb = [tuple(r) for r in R.monthly_report(users, dues, pens, "2024-02").collect()]
    assert feb == [("2024-02", "Ana Reyes", D("300.00"), "paid", dt.date(2024, 2, 5), D("0.00"), 0),
                   ("2024-02", "Ben Cruz", D("200.00"), "Partial", None, D("70.00"), 1)]
    assert R.monthly_report(users, dues, pens, "2024-04").count() == 0


@pytest.mark.parametrize("month,row", [
    ("2024-01", (D("500.00"), D("7000.00"), D("100.00"), D("-6400.00"), "Deficit")),
    ("2024-02", (D("300.00"), D("0.00"), D("50.00"), D("350.00"), "Surplus")),
    ("2024-03", (D("400.00"), D("400.00"), D("0.00"), D("0.00"), "Balanced")),
    ("2024-04", (D("0.00"), D("60.00"), D("0.00"), D("-60.00"), "Deficit")),
    ("2024-05", (D("0.00"), D("0.00"), D("0.00"), D("0.00"), "Balanced")),
])
def test_monthly_totals(ledger, month, row):
    _, dues, pens, exps = ledger
    got = R.monthly_totals(dues, pens, exps, month).collect()
    assert len(got) == 1 and tuple(got[0]) == (month, *row)


def test_name_order_ignores_case_and_accents(spark):
    users = _frame(spark, USERS, [(1, "z", "Zed"), (2, "a", "ana"), (3, "j", "José")],
                   ["id", "username", "full_name"])
    dues = _frame(spark, MONTHLY_CONTRIBUTIONS, [(i, "2024-01", i, D("1.00")) for i in (1, 2, 3)],
                  ["id", "month_year", "member_id", "amount"])
    pens = _frame(spark, PENALTIES, [], ["id"])
    names = [r.full_name for r in R.monthly_report(users, dues, pens, "2024-01").collect()]
    assert names == ["ana", "José", "Zed"]


def test_user_directory_newest_first_nulls_last(spark):
    t = dt.datetime
    users = _frame(spark, USERS, [(1, "a", "A", t(2024, 1, 1)), (2, "b", "B", None), (3, "c", "C", t(2025, 1, 1)),
                                  (4, "d", "D", t(2023, 6, 1))],
                   ["id", "username", "full_name", "created_at"])
    out = R.user_directory(users)
    assert "password" not in out.columns
    assert [r.id for r in out.collect()] == [3, 1, 4, 2]
    assert R.user_count(users).first().total == 4
