"""Loading, merging, reminders and the store by month."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from duesbook.operators import models as M
from duesbook.operators import month_store as S
from duesbook.plans import upkeep_jobs as U
from duesbook.sources.tables import LEDGER_TABLES, MONTHLY_CONTRIBUTIONS, PENALTIES, USERS, read_table
from tests.conftest import data_root
from tests.test_reports_golden import _frame


def test_loading_made_up_rows(spark, tmp_path):
    """A rejected account takes its rows along, and stored enum text is canonical."""
    day = dt.date(2025, 1, 31)
    _frame(spark, USERS, [(1, "Ana", "x", "A", "Admin ", True), (2, "ána ", "x", "B", "member", True), (3, "cy", "x", "C", "boss", True)],
           ["id", "username", "password", "full_name", "role", "is_active"]).write.parquet(str(tmp_path / "in/users.parquet"))
    _frame(spark, PENALTIES, [(1, "2025-01", 1, "late", D("1.00"), day, "PAID ", None), (2, "2025-01", 2, "late", D("1.00"), day, None, None),
                              (3, "2025-01", 1, "late", D("1.00"), day, None, 3), (3, "2025-01", 1, "late", D("1.00"), day, None, 3),
                              (4, None, 3, "late", D("1.00"), day, "odd", 3)],
           ["id", "month_year", "member_id", "penalty_type", "amount", "due_date", "status", "created_by"]
           ).write.parquet(str(tmp_path / "in/penalties.parquet"))
    for t in ("monthly_contributions", "expenses"):
        spark.createDataFrame([], LEDGER_TABLES[t].schema).write.parquet(str(tmp_path / f"in/{t}.parquet"))
    got = U.load_export(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(map(tuple, got.collect())) == [
        ("penalties", 1, True, None), ("penalties", 2, False, "foreign_key"), ("penalties", 3, False, "foreign_key"),
        ("penalties", 4, False, "not_null"), ("users", 1, True, None), ("users", 2, False, "unique"), ("users", 3, False, "enum")]
    assert [(r.id, r.status) for r in U.loaded_table(spark, str(tmp_path / "out"), "penalties").collect()] == [(1, "paid")]
    assert [r.role for r in U.loaded_table(spark, str(tmp_path / "out"), "users").collect()] == ["admin"]
    assert U.loaded_table(spark, str(tmp_path / "out"), "expenses").count() == 0


def test_second_round_of_reminders_adds_nothing(spark, tmp_path):
    root = str(tmp_path)  # a ledger of its own, since what is added to it lasts
    for table in ("users", "monthly_contributions", "notifications"):
        os.symlink(os.path.join(data_root("sf0.001"), f"{table}.parquet"), os.path.join(root, f"{table}.parquet"))
    first = U.send_dues_reminders(spark, root)
    assert first.count() > 0
    assert U.send_dues_reminders(spark, root).count() == 0
    added = U.read_current(spark, root, "notifications")
    assert added.count() == read_table(spark, root, "notifications").count() + first.count()


def dues(spark, rows):
    return _frame(spark, MONTHLY_CONTRIBUTIONS, rows, ["id", "month_year", "member_id", "amount", "status"])


def test_store_rewrites_only_changed_months(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = [(1, "2025-01 ", 1, D("1.00"), "paid"), (1, "2025-01 ", 1, D("1.00"), "paid"), (2, "2025-02", 1, D("2.00"), None),
            (3, "2025-02", 2, D("3.00"), "paid"), (4, "", 2, D("4.00"), "paid"), (5, "a/b=c", 2, D("5.00"), "paid")]

    def state():
        return {r.month: (r.run, r.row_count) for r in S.read_index(spark, store).collect()}

    def stored():
        return sorted((r.id, r.month_year, r.amount) for r in S.read_all_months(spark, store, "monthly_contributions").collect())

    S.save_by_month(store, {"monthly_contributions": dues(spark, rows)})
    assert state() == {"2025-01": (1, 1), "2025-02": (1, 2), "": (1, 1), "a/b=c": (1, 1)}
    S.save_by_month(store, {"monthly_contributions": dues(spark, rows[::-1])})
    assert state() == {"2025-01": (1, 1), "2025-02": (1, 2), "": (1, 1), "a/b=c": (1, 1)}
    # Row 3 moves to January, row 4 goes, and the status of row 5 moves to where it was NULL before.
    later = [rows[0], rows[2], (3, "2025-01", 2, D("3.00"), "paid"), rows[5]]
    S.save_by_month(store, {"monthly_contributions": dues(spark, later)})
    assert state() == {"2025-01": (2, 2), "2025-02": (2, 1), "a/b=c": (1, 1)}
    assert stored() == [(1, "2025-01", D("1.00")), (2, "2025-02", D("2.00")), (3, "2025-01", D("3.00")), (5, "a/b=c", D("5.00"))]
    month = S.read_month(spark, store, "monthly_contributions", "2025-01")
    assert sorted(r.id for r in month.collect()) == [1, 3]
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run" in plan and "= m2025-01" in plan
    S.save_by_month(store, {"monthly_contributions": dues(spark, [])})
    assert stored() == [] and state() == {}
    assert S.read_month(spark, store, "monthly_contributions", "2025-01").count() == 0


def test_forecast_beats_the_flat_average(spark):
    rows = read_table(spark, data_root("sf0.1"), "monthly_contributions").dropDuplicates(["id"]).withColumn("month", F.rtrim("month_year"))
    rows = rows.where(F.col("month").rlike("^[0-9]{4}-[0-9]{2}$"))
    last = rows.agg(F.max("month")).first()[0]
    past = rows.where(F.col("month") < last)
    paid = F.lower(F.rtrim("status")) == "paid"
    actual = {r.member_id: float(r.paid) for r in rows.where((F.col("month") == last) & paid).groupBy("member_id").agg(F.sum("amount").alias("paid")).collect()}
    forecast = M.dues_forecast(past).collect()
    assert {r.month for r in forecast} == {last} and min(r.expected_paid for r in forecast) >= 0
    months = past.select("month").distinct().count()
    flat = float(past.where(paid).agg(F.sum("amount")).first()[0]) / months / len(forecast)
    error = sum((r.expected_paid - actual.get(r.member_id, 0)) ** 2 for r in forecast)
    assert error < 0.95 * sum((flat - actual.get(r.member_id, 0)) ** 2 for r in forecast)
    totals = [float(r.t) for r in past.where(paid).groupBy("month").agg(F.sum("amount").alias("t")).orderBy(F.desc("month")).limit(12).collect()]
    assert min(totals) / 2 <= sum(r.expected_paid for r in forecast) <= 2 * max(totals)


def test_forecast_of_made_up_histories(spark):
    assert M.dues_forecast(dues(spark, [])).count() == 0
    got = {r.member_id: r for r in M.dues_forecast(dues(spark, [
        (1, "2025-11", 1, D("100.00"), "paid"), (2, "2025-12 ", 1, D("100.00"), "Paid "), (3, "2025-11", 2, D("100.00"), "paid"),
        (4, "2025-12", 2, D("100.00"), "paid"), (5, "2025-12", 3, D("9.00"), "pending"), (6, "2025-13", 4, D("9.00"), "paid")])).collect()}
    assert set(got) == {1, 2, 3} and got[1].month == "2026-01"
    assert got[1].expected_paid == got[2].expected_paid > got[3].expected_paid >= 0


def test_closing_a_closed_month_changes_nothing(spark, tmp_path):
    root, first = data_root("sf0.01"), str(tmp_path / "first")
    terms = ("2025-12", D("500.00"), D("100.00"))
    changes = U.close_ledger_month(spark, root, first, *terms).collect()
    assert {c.change for c in changes} == {"overdue", "fine", "bill"}
    read_table(spark, root, "users").write.parquet(f"{first}/users.parquet")
    assert U.close_ledger_month(spark, first, str(tmp_path / "second"), *terms).count() == 0
    before = {r.id: r for r in read_table(spark, root, "monthly_contributions").collect()}
    overdue = {c.id for c in changes if c.change == "overdue"}
    for r in read_table(spark, first, "monthly_contributions").collect():
        if r.id in overdue:
            assert (r.status, r.updated_at) == ("overdue", dt.datetime(2026, 2, 1))
        elif r.id in before:
            assert r == before[r.id]
        else:
            assert (r.month_year, r.status, r.payment_method, r.created_at) == ("2026-01", "pending", "cash", dt.datetime(2026, 2, 1))
    fines = [r for r in read_table(spark, first, "penalties").collect() if r.id in {c.id for c in changes if c.change == "fine"}]
    assert fines and {(r.month_year, r.due_date, r.status) for r in fines} == {("2025-12", dt.date(2025, 12, 31), "pending")}
